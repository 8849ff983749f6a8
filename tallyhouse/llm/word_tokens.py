"""Token ids of whole texts from a tokenizer whose words don't depend on their neighbours.

Text repeats its words, so each task encodes a word once and looks it up from
then on.  This gives the ids of encoding the whole text wherever the tokenizer
drops white space and never merges across it.
"""

from __future__ import annotations

import os
from array import array

import regex
from tokenizers import Tokenizer

# What the tokenizer's own splitting pattern finds in a word of plain Latin characters.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters that normalising to NFC leaves alone and that are no white space.
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xac\xae-įĲ-˿]+")


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class WordTokens(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit integers.

    Holds `limit` words at most, in two generations: once half are new, those
    that nobody asked for since the last such moment are forgotten.
    """

    def __init__(self, tokenizer_file: str, limit: int = 1_200_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.limit = limit
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._new(word)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _new(self, word: bytes) -> bytes:
        if word.isalpha() and word.islower():
            return array("I", [t.id for t in self.model.tokenize(word.decode())]).tobytes()
        text = word.decode("utf-8", "replace")
        if not _PLAIN.fullmatch(text) or "<|" in text:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = [p.encode() for p in _PIECES.findall(text.lower())]
        if pieces != [word]:
            return b"".join([self[p] for p in pieces])
        written = word.decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, 4 bytes each."""
        return b"".join(map(self.__getitem__, text.split()))


_OPEN: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The task process's encoder for a tokenizer file; what it has learnt serves later tasks too."""
    if tokenizer_file not in _OPEN:
        _OPEN[tokenizer_file] = WordTokens(tokenizer_file)
    return _OPEN[tokenizer_file]

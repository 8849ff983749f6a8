"""Byte-level BPE by a prefix-sharing trie.

The last token of a prefix's encoding decides the whole encoding: before it
stands the encoding of what is left.  So a word's encoding follows from one
last token per prefix.  The distinct words of a lot of texts go into a trie, and
one depth-first walk settles the last token of every node, once for all words
that share the prefix.

A token may end a prefix if it would survive next to the last token of what is
left: undoing both tokens' merges, latest first, must never show a pair across
the boundary that merging would have joined earlier.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.texts import only
from tallyhouse.llm.word_tokens import byte_letters

# How byte-level vocabularies of this kind split text before merging.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space that touches other white space.
_SPACES_MEET = re.compile(r" (?:(?=\s)|(?<=\s ))")
_NEVER = 1 << 60


class TrieBpe:
    """Encodes and decodes as a byte-level BPE tokenizer file says, special tokens included."""

    def __init__(self, tokenizer_file: str, limit: int = 500_000):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        raw = lambda token: bytes(map(byte_of.__getitem__, token))
        vocabulary = spec["model"]["vocab"]
        self.bytes_of = {i: raw(t) for t, i in vocabulary.items()}
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.longest = max(map(len, self.id_of))
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: rank of its merge, left part, right part
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[left + right], (rank, *pair))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.fits: dict[tuple[int, int], bool] = {}
        self.words = {t: array("I", [i]).tobytes() for t, i in self.special.items()}
        self.runs: dict[str, bytes] = {}  # ids of a run of characters after a space
        self.limit = limit

    def stand_together(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined bytes are merged from scratch."""
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, until = left, right, _NEVER
        while True:
            # Pairs ranked below `until` would have been merged before the merge just undone.
            # Equal merges happen from left to right, so the right token's is undone first.
            if self.rank.get((a, b), _NEVER) < until:
                fits = False
                break
            rank_a, rank_b = self.parts.get(a, (-1,))[0], self.parts.get(b, (-1,))[0]
            if rank_a < 0 and rank_b < 0:
                fits = True
                break
            if rank_a > rank_b:
                until, a = rank_a, self.parts[a][2]
            else:
                until, b = rank_b + 1, self.parts[b][1]
        if len(self.fits) >= 2 * self.limit:
            self.fits.clear()
        self.fits[left, right] = fits
        return fits

    def learn(self, words: list[str]) -> None:
        """Encodes distinct words together and remembers their ids."""
        id_of, longest = self.id_of, self.longest
        # In sorted order the words visit the trie's nodes depth first; the path to the current node is kept.
        path, last = b"", []
        for raw, word in sorted((w.encode(), w) for w in words):
            shared, most = 0, min(len(path), len(raw))
            while shared < most and path[shared] == raw[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, len(raw) + 1):
                for start in range(max(0, end - longest), end):
                    token = id_of.get(raw[start:end])
                    if token is not None and (not start or self.stand_together(last[start - 1], token)):
                        last.append(token)
                        break
            path, at, ids = raw, len(raw), []
            while at:
                ids.append(last[at - 1])
                at -= len(self.bytes_of[ids[-1]])
            self.words[word] = array("I", reversed(ids)).tobytes()

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that are merged on their own, special tokens among them."""
        parts = self.split_special.split(text) if self.split_special else [text]
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else _PIECES.findall(part))]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # A space between two other characters always starts a piece, so most texts can be cut there and each
        # distinct run, with the space before it, be split and looked up once.
        split = [[text] if _SPACES_MEET.search(text) else text.split(" ") for text in texts]
        runs = set().union(*[parts[1:] for parts in split])
        if len(self.runs) + len(runs) > self.limit:
            self.runs.clear()
        new = {run: self.pieces(" " + run) for run in runs if run not in self.runs}
        firsts = [self.pieces(parts[0]) for parts in split]
        words = set().union(*new.values(), *firsts).difference(self.special)
        if len(self.words) + len(words) > self.limit:
            self.words.clear()
            self.words |= {t: array("I", [i]).tobytes() for t, i in self.special.items()}
        self.learn([w for w in words if w not in self.words])
        of = self.words.__getitem__
        self.runs |= {run: b"".join(map(of, pieces)) for run, pieces in new.items()}
        return [b"".join([*map(of, first), *map(self.runs.__getitem__, parts[1:])]) for first, parts in zip(firsts, split)]

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


_OPEN: dict[str, TrieBpe] = {}


def trie_bpe(tokenizer_file: str) -> TrieBpe:
    """The task process's encoder for a tokenizer file."""
    if tokenizer_file not in _OPEN:
        _OPEN[tokenizer_file] = TrieBpe(tokenizer_file)
    return _OPEN[tokenizer_file]


def _lots(texts: list[str], characters: int = 4_000_000) -> Iterator[list[str]]:
    lot, size = [], 0
    for text in texts:
        lot.append(text)
        size += len(text)
        if size >= characters:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


def _coded(tokenizer_file: str, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = trie_bpe(tokenizer_file)
        for batch in batches:
            at = 0
            for lot in _lots([t or "" for t in batch.column(1).to_pylist()]):
                ids = bpe.encode_all(lot)
                texts = map(bpe.decode, ids)
                if digests:
                    columns = [
                        pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
                    ]
                else:
                    columns = [pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at : at + len(lot)], pa.array([len(i) // 4 for i in ids], pa.int64()), *columns],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )
                at += len(lot)

    return run


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document `doc_id`, `n_tokens`, `ids` (little-endian unsigned 32-bit integers) and the text `decoded` from them.

    Needs `doc_id` and `text`; other columns are ignored.  A null or empty text
    has no ids and decodes to an empty text.  Each row gives one row.
    """
    return only(docs, "doc_id", "text").mapInArrow(_coded(tokenizer_file, False), "doc_id long, n_tokens long, ids binary, decoded string")


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`encode_and_decode` with the SHA-256 of `ids` and of `decoded` (UTF-8) in their place, as lowercase hex."""
    return only(docs, "doc_id", "text").mapInArrow(_coded(tokenizer_file, True), "doc_id long, n_tokens long, ids string, decoded string")

"""Small helpers that the text operators share inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty.

    `bytes.split()` then gives words as runs of anything but space, tab, line
    feed, vertical tab, form feed and carriage return.
    """
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hashes of words, the same in every process; forgets all words once `limit` are held."""

    def __init__(self, limit: int = 400_000, seed: int = 0):
        super().__init__()
        self.limit = limit
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def salt(i: int) -> np.uint64:
    """A different 64-bit value for each small number."""
    return np.uint64(i * int(MIX) & 0xFFFFFFFFFFFFFFFF)


def mixed(a: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    a = (a ^ (a >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    a = (a ^ (a >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return a ^ (a >> np.uint64(31))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of `size` consecutive words, from the hashes of the words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, words, 1
    while done < size:  # joins runs whose lengths are powers of two
        if size & width:
            part = power[done : done + n]
            out = mixed(part + MIX) if out is None else mixed(out * MIX + part)
            done += width
        if done < size:
            power = mixed(power[:-width] * MIX + power[width:] + np.uint64(width))
            width *= 2
    return out


def signed(a: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed type Spark has."""
    return pa.array(a.view(np.int64))


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns alone, so that other columns can't clash with those an operator adds."""
    return df.select(*[df[n] for n in names])


def fold(column: Column | str, of: int) -> Column:
    """A row's fold from 0 to `of` - 1, from the crc32 of its id as text."""
    return F.crc32(F.col(column).cast("string") if isinstance(column, str) else column.cast("string")) % of

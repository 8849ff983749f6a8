"""Packing token sequences into training windows with little padding.

Best-fit decreasing: pieces are placed from the longest to the shortest, each
into the fullest open window that still has room.  Every task packs the
documents it reads, so no token is shuffled and no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyhouse.llm.texts import only, raw_texts
from tallyhouse.llm.word_tokens import word_tokens

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]
        self.count = [0] * (2 * self.leaves)  # open windows under each node

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.open[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes the window with the least room of at least `size`, and returns it with that room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right is under an ancestor's sibling
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Per piece its window and its offset there, and how many windows there are.

    Each length must be between 1 and `capacity`.  Equal lengths are placed in the order given.
    """
    windows, offsets, n = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    space = OpenWindows(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        window, room = space.take(size) or (n, capacity)
        n = max(n, window + 1)
        windows[i], offsets[i] = window, capacity - room
        if room > size:
            space.put(window, room - size)
    return windows, offsets, n


def _packed(tokenizer_file: str, end_id: int, capacity: int, held_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer_file)
        task = TaskContext.get()
        first = (task.partitionId() if task else 0) << 33
        held: list[tuple] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first, held, tokens
            windows, offsets, n = best_fit_decreasing(np.array([len(h[3]) // 4 for h in held], np.int64), capacity)
            for at in range(0, len(held), 20_000):
                doc, start, total, ids = zip(*held[at : at + 20_000])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(total, pa.int64()),
                        pa.array(first + windows[at : at + 20_000]), pa.array(offsets[at : at + 20_000]),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )
            first, held, tokens = first + n, [], 0

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    held.append((doc, start, total, ids[4 * start : 4 * (start + capacity)]))
                tokens += total
                if tokens >= held_tokens:
                    yield from flush()
        if held:
            yield from flush()

    return run


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096, held_tokens: int = 8_000_000
) -> DataFrame:
    """Cuts and packs the tokens of all documents into sequences of at most `capacity` tokens.

    Returns a row per piece: `doc_id`, `start` (the document's tokens before
    the piece), `length`, `doc_tokens` (all tokens of the document, with the
    `end_id` that closes it), `sequence_id`, `offset` in that sequence, and
    `ids` as little-endian unsigned 32-bit integers.  Sequences have no gaps.

    Documents longer than a window are first cut into full windows; only what
    remains shares one.  A task packs about `held_tokens` at a time, which
    bounds its memory; each such lot can leave a few windows that aren't full.

    Needs `doc_id` and `text`; other columns are ignored.  A null or empty text
    is the end id alone.  Repeated rows are packed each; no rows give none.
    """
    return only(docs, "doc_id", "text").mapInArrow(_packed(tokenizer_file, end_id, capacity, held_tokens), _SCHEMA)

"""Removing every 20-word window that already stands earlier in the corpus.

The corpus is its own index: of every text the blocks of ten words at places 0,
10, 20 and so on, which don't overlap.  Every rolling run of ten words is looked
up there.  A copied window holds a whole block of the text it was copied from, so
each copy is hit at least once, wherever it starts.

Hits are then extended.  All 20-word windows that hold a block found again are
compared with each other as wholes, and those with an earlier copy go.  Where
they overlap they add up to maximal repeats.

Both look-ups send what a task read to the bucket of its hash, packed into a few
bytes each.  What repeats within a task is settled there and leaves it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks_of_groups import units
from tallyhouse.llm.texts import WordHashes, mixed, only, raw_texts, window_hashes
from tallyhouse.plans.storage import materialize

BLOCK = 10
WINDOW = 2 * BLOCK  # long enough to hold a whole block of the index wherever it starts
_LOT_WORDS = 1_500_000
_BUCKET_HITS = 200_000  # in one bucket of windows; each hit has at most eleven windows around it
_PACKED = "bucket int, hashes binary, windows binary"
_PLACES = "doc_id long, places binary"


def squeezed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed after sorting their bytes by weight; `restored` undoes it."""
    return len(values).to_bytes(8, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def restored(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    values = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(values.reshape(8, -1).T).view(np.uint64).ravel()


def _first_of_doc(steps: np.ndarray) -> np.ndarray:
    new = steps != 0
    new[:1] = True
    return new


def window_list(docs: np.ndarray, places: np.ndarray) -> bytes:
    """Windows, best in ascending order: steps from document to document, and from place to place within one."""
    steps = np.diff(docs, prepend=0)
    return squeezed(np.concatenate([steps, np.where(_first_of_doc(steps), places, np.diff(places, prepend=0))]))


def listed_windows(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The documents and places that `window_list` was given."""
    steps, places = np.split(restored(data).view(np.int64), 2)
    total, new = np.cumsum(places), _first_of_doc(steps)
    return np.cumsum(steps), total - (total - places)[new][np.cumsum(new) - 1]


def _groups(order: np.ndarray, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in an order a new hash begins, and the number of each element's hash."""
    new = np.zeros(len(order), bool)
    new[:1] = True
    for h in hashes:
        new[1:] |= h[order][1:] != h[order][:-1]
    return new, np.cumsum(new) - 1


def later_copies(docs: np.ndarray, places: np.ndarray, *hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the windows, and whether each in that order has an equal at an earlier place."""
    order = np.lexsort((places, docs, *hashes))
    new, group = _groups(order, *hashes)
    d, p = docs[order], places[order]
    first = np.flatnonzero(new)[group]
    return order, (d != d[first]) | (p != p[first])


def blocks_again(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One block per hash, from the index if it holds one; the blocks that share a hash; and those that share it with the index."""
    order = np.lexsort((places % BLOCK != 0, hashes))
    new, group = _groups(order, hashes)
    shared = np.bincount(group)[group] > 1
    indexed = (places[order[new]] % BLOCK == 0)[group]
    return np.sort(order[new]), np.sort(order[shared]), order[shared & indexed]


def _binned(docs: np.ndarray, places: np.ndarray, bins: int) -> pa.RecordBatch:
    """Removed windows, a row per bin of documents rather than per document."""
    home = (mixed(docs.view(np.uint64)) % np.uint64(bins)).astype(np.int32)
    order = np.lexsort((places, docs, home))
    docs, places, home = docs[order], places[order], home[order]
    cuts = np.flatnonzero(np.diff(home, prepend=-1))
    rows = [window_list(docs[a:b], places[a:b]) for a, b in zip(cuts, [*cuts[1:], len(docs)])]
    return pa.RecordBatch.from_arrays([pa.array(home[cuts]), pa.array(rows, pa.binary())], ["bin", "windows"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for unit in units(batches):
        docs, places = map(np.concatenate, zip(*map(listed_windows, unit.column(1).to_pylist())))
        order = np.lexsort((places, docs))
        docs, places = docs[order], places[order].astype("<u4")
        cuts = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
        rows = [places[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(docs)])]
        yield pa.RecordBatch.from_arrays([pa.array(docs[cuts]), pa.array(rows, pa.binary())], ["doc_id", "places"])


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows as (doc_id, words, other columns), in lots of about `_LOT_WORDS` words by doc_id; texts shorter than a window are left out."""
    rows, held = [], 0
    for batch in batches:
        columns = batch.column(0).to_pylist(), raw_texts(batch.column(1)), *(c.to_pylist() for c in batch.columns[2:])
        for doc, text, *more in zip(*columns):
            words = text.split()
            if len(words) < WINDOW:
                continue
            rows.append((doc, words, *more))
            held += len(words)
            if held >= _LOT_WORDS:
                yield sorted(rows, key=lambda row: row[0])
                rows, held = [], 0
    if rows:
        yield sorted(rows, key=lambda row: row[0])


def _dealt(
    buckets: int, hashes: np.ndarray, kept: list[np.ndarray], docs: np.ndarray, places: np.ndarray, sent: np.ndarray, settled: np.ndarray
) -> pa.RecordBatch:
    """A row per bucket of `hashes` with what is `kept` of those `sent`, and one without hashes for what is `settled`."""
    bucket = (hashes[sent] % np.uint64(buckets)).astype(np.int32)
    sent = sent[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    parts = enumerate(np.split(sent, ends[:-1]))
    rows = [(b, squeezed(np.concatenate([k[s] for k in kept])), window_list(docs[s], places[s])) for b, s in parts if len(s)]
    if len(settled):
        rows.append((int(hashes[0] % np.uint64(buckets)), None, window_list(docs[settled], places[settled])))
    kinds = pa.int32(), pa.binary(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "hashes", "windows"])


def _blocks(buckets: int, bits: int):
    """Every run of ten words: the blocks of the index and what is looked up in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words = WordHashes()
        for lot in _lots(batches):
            own = [window_hashes(of_words.of(words), BLOCK) for _, words in lot]
            docs = np.repeat([doc for doc, _ in lot], [len(h) for h in own])
            places, hashes = np.concatenate([np.arange(len(h)) for h in own]), np.concatenate(own)
            sent, settled, _ = blocks_again(places, hashes)
            # The bucket tells the hash's remainder.  Of the rest some bits do, as false hits are found out later.
            rest = hashes // np.uint64(buckets) & np.uint64(2**bits - 1)
            yield _dealt(buckets, hashes, [rest], docs, places, sent, settled)

    return run


def windows_around(hits: np.ndarray, n_words: int) -> np.ndarray:
    """Places of all windows in a text of `n_words` words that hold a block which starts at one of `hits`."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, np.maximum(hits.astype(np.int64) - (WINDOW - BLOCK), 0), 1)
    np.add.at(change, hits + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: n_words - WINDOW + 1])


def _windows(buckets: int):
    """The windows around every hit, by 96 bits of hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_words = WordHashes(), WordHashes(seed=1)
        for lot in _lots(batches):
            at = [windows_around(np.frombuffer(hits, "<u4"), len(words)) for _, words, hits in lot]
            docs, places = np.repeat([doc for doc, *_ in lot], [len(a) for a in at]), np.concatenate(at)
            if not len(places):
                continue
            a, b = (np.concatenate([window_hashes(h.of(words), WINDOW)[p] for (_, words, _), p in zip(lot, at)]) for h in of_words)
            order, later = later_copies(docs, places, a, b)
            yield _dealt(buckets, a, [a // np.uint64(buckets), b & np.uint64(2**32 - 1)], docs, places, np.sort(order[~later]), np.sort(order[later]))

    return run


def _found(bins: int, parts: int, chosen: Callable[..., np.ndarray]):
    """What is `chosen` among the places in each bucket, from their documents, places and `parts` hashes, and what was settled before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, places, held = [], [], 0
        for unit in units(batches):
            own = []
            for h, windows in zip(unit.column(1).to_pylist(), unit.column(2).to_pylist()):
                d, p = listed_windows(windows)
                if h is None:
                    docs.append(d)
                    places.append(p)
                    held += len(d)
                else:
                    own.append((d, p, *np.split(restored(h), parts)))
            if own:
                d, p, *hashes = map(np.concatenate, zip(*own))
                found = chosen(d, p, *hashes)
                docs.append(d[found])
                places.append(p[found])
                held += len(found)
            if held > 4_000_000:
                yield _binned(np.concatenate(docs), np.concatenate(places), bins)
                docs, places, held = [], [], 0
        if held:
            yield _binned(np.concatenate(docs), np.concatenate(places), bins)

    return run


def _hit(docs: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return blocks_again(places, hashes)[2]


def _later(docs: np.ndarray, places: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    order, later = later_copies(docs, places, *hashes)
    return order[later]


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, parts in zip(raw_texts(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            kept = words
            if parts:  # where windows to remove start
                gone = np.zeros(len(words) + 1, np.int64)
                starts = np.frombuffer(parts, "<u4")
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + WINDOW, -1)
                kept = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, kept = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_windows(docs: DataFrame, bits: int = 32) -> DataFrame:
    """Per document `doc_id`, `n_words`, `n_removed` and `kept`, its remaining words joined by single spaces.

    A word is removed if a window of 20 consecutive words covers it whose words
    also start earlier: at a smaller doc_id, or before in the same text.  All
    windows are judged on the texts as given.

    Needs `doc_id` and `text`; other columns are ignored.  Words are split at
    white space and compared as they are, whole windows by 96-bit hashes.  Null
    and empty texts have no words.  Rows that repeat a doc_id must repeat its text,
    and are all returned; a null doc_id is dropped.

    Blocks are looked up by `bits` bits of their hash beside those that tell its
    bucket.  Fewer take less room and cause more false hits, but never change the result.
    """
    texts = only(docs, "doc_id", "text").where("doc_id is not null")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets, bins = 16 * partitions, 2 * partitions  # every task may return a row per bin, so there are fewer of them

    def by_document(packed: DataFrame, parts: int, chosen: Callable[..., np.ndarray]) -> DataFrame:
        dealt = packed.repartition("bucket").sortWithinPartitions("bucket")
        found = dealt.mapInArrow(_found(bins, parts, chosen), "bin int, windows binary")
        return found.repartition("bin").sortWithinPartitions("bin").mapInArrow(_by_document, _PLACES)

    hits = materialize(by_document(texts.mapInArrow(_blocks(buckets, bits), _PACKED), 1, _hit))
    n_hits = (hits.agg(F.sum(F.octet_length("places"))).first()[0] or 0) // 4
    # Both joins read the texts from one shuffle.
    around = texts.join(hits, "doc_id").select("doc_id", "text", "places").mapInArrow(_windows(n_hits // _BUCKET_HITS + 1), _PACKED)
    joined = texts.join(by_document(around, 2, _later), "doc_id", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")

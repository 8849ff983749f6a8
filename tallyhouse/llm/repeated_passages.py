"""Passages that occur more than once in a corpus, by a sparse suffix array.

A suffix is kept only where a window's smallest eight-word hash starts (a
minimiser), so two copies of a passage keep the same suffixes whatever stands
around them.  Suffixes whose first eight words occur once are dropped.  The rest
is sorted over the whole cluster, which brings suffixes that begin alike
together.  Among these every window of a passage's least length is looked up by
its hash, so a copy is found however many other suffixes lie between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import WordHashes, only, raw_texts, window_hashes
from tallyhouse.plans.storage import materialize

SEED_WORDS = 8
_WORD = re.compile(rb"[^\x20\x09-\x0d]+")


def minimisers(seeds: np.ndarray, span: int) -> np.ndarray:
    """Positions that hold the smallest seed, the first on ties, of some run of `span` consecutive seeds."""
    if len(seeds) < span:
        return np.zeros(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(seeds, span)
    return np.unique(np.arange(len(runs)) + runs.argmin(axis=1))


def _anchors(min_words: int, span: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            seeds, docs, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                words = text.split()
                if len(words) < min_words:
                    continue
                own = window_hashes(hashes.of(words), SEED_WORDS)
                at = minimisers(own, span)
                seeds.append(own[at])
                docs.append(np.full(len(at), doc))
                places.append(at)
            if seeds:
                columns = np.concatenate(seeds).view(np.int64), np.concatenate(docs), np.concatenate(places).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "doc_id", "place"])

    return run


def _suffixes(known: int, around: int):
    """Per anchor the `known` words from it on, by which suffixes are sorted, and `around` words before and after those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
                words = text.split()
                for p in places:
                    end = p + known
                    if end <= len(words):
                        cut = words[p:end], words[max(0, p - around) : p], words[end : end + around]
                        rows.append((*map(b" ".join, cut), doc, p))
                if len(rows) >= 20_000:
                    yield _rows(rows)
                    rows = []
            if rows:
                yield _rows(rows)

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.int32()
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["words", "before", "after", "doc_id", "place"])


def _windows(row: tuple, size: int) -> Iterator[tuple[bytes, int]]:
    """Hash and place of each run of `size` words around a suffix's start; the hash also tells where in the run that start is."""
    words, before, after, _, place = row
    left = before.split()
    around = left + words.split() + after.split()
    text, at = b" ".join(around), [0, *accumulate(len(w) + 1 for w in around)]
    for i in range(len(around) - size + 1):
        yield xxhash.xxh3_128_digest(text[at[i] : at[i + size] - 1], seed=len(left) - i), place - len(left) + i


_MATCH = "doc_id long, start long, length long, earlier_doc_id long, earlier_start long"


def _matches(min_words: int, held: int = 200_000):
    """What of each sorted suffix's surroundings stands earlier among those that begin alike.

    Suffixes that begin alike can go on in the next task, and no more than about
    `held` windows are kept in memory.  So where they may be cut apart, the
    first copy of each window in a part is returned too, with its hash in
    `window`, to be compared with the other parts.
    """
    names = [*(c.split()[0] for c in _MATCH.split(", ")), "window"]
    kinds = [*[pa.int64()] * 5, pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        seen: dict[bytes, tuple[int, int]] = {}

        def look_up(row: tuple) -> None:
            doc, found = row[3], []
            for window, start in _windows(row, min_words):
                if seen.get(window, (doc, start)) != (doc, start):
                    found.append((start, seen[window]))
                else:
                    seen[window] = doc, start
            if found:  # all windows of a suffix overlap, so they are one match
                out.append((doc, found[0][0], found[-1][0] - found[0][0] + min_words, *found[0][1], None))

        def end_part() -> None:
            out.extend((doc, start, None, None, None, window) for window, (doc, start) in seen.items())
            seen.clear()

        def returned() -> Iterator[pa.RecordBatch]:
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                out.clear()

        last = None  # not looked up yet, as most suffixes have only exact copies or none
        cut = True  # the first suffixes may go on from the task before
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if last and row[:3] == last[:3]:
                    left, length = len(row[1].split()), sum(len(part.split()) for part in row[:3])
                    if length >= min_words and row[3:] != last[3:]:  # a repeated row is no copy of itself
                        out.append((row[3], row[4] - left, length, last[3], last[4] - left, None))
                    continue
                if last and row[0] == last[0]:
                    look_up(last)
                    if len(seen) > held:
                        end_part()
                        cut = True
                elif last:
                    if seen or cut:
                        look_up(last)
                    if cut:
                        end_part()
                    seen.clear()
                    cut = False
                last = row
            yield from returned()
        if last:
            look_up(last)
            end_part()
            yield from returned()

    return run


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least `min_words` words that also occur earlier: at a smaller doc_id, or before in the same text.

    A row per passage: `doc_id`, `start` (words before it), `length` in words,
    and `earlier_doc_id` and `earlier_start`, where a copy of its first part
    stands.  Overlapping matches of a text are joined into one passage.

    Needs `doc_id` and `text`; other columns are ignored.  Words are split at
    white space and compared as they are.  Null, empty and shorter texts have no
    passages.  A null doc_id is dropped.  Rows that repeat a doc_id and its text
    are one document; equal places of different texts under one doc_id count once.
    """
    span = min_words // 2  # a passage has an anchor in its first half, so the suffix from there is at least `known` words
    known = min_words - span + 1
    texts = only(docs, "doc_id", "text").where("doc_id is not null")
    anchors = materialize(texts.mapInArrow(_anchors(min_words, span), "seed long, doc_id long, place int"))
    # Stored before it is joined, as Spark then splits the anchors of a very common seed.
    again = materialize(anchors.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"))
    wanted = anchors.join(again, "seed").groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("places"))
    suffixes = texts.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _suffixes(known, min_words - known), "words binary, before binary, after binary, doc_id long, place int"
    )
    order = "words", "doc_id", "place"
    compared = materialize(
        suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches(min_words), f"{_MATCH}, window binary")
    )
    # Suffixes that were cut apart: a row per window and part.
    copies = "over (partition by window order by doc_id, start)"
    across = compared.where("window is not null").selectExpr(
        "doc_id", "start", f"{min_words}L as length", f"first(doc_id) {copies} as earlier_doc_id", f"first(start) {copies} as earlier_start"
    )
    across = across.where("doc_id <> earlier_doc_id or start <> earlier_start")
    matches = compared.where("window is null").drop("window").union(across)

    # Joins what overlaps: a passage begins where no earlier match reaches.
    in_order = "partition by doc_id order by start, length desc, earlier_doc_id, earlier_start"
    reach = F.expr(f"max(start + length) over ({in_order} rows between unbounded preceding and 1 preceding)")
    begins = matches.withColumn("begins", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    numbered = begins.withColumn("passage", F.expr(f"sum(begins) over ({in_order} rows between unbounded preceding and current row)"))
    return (
        numbered.groupBy("doc_id", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("length")).alias("end"),
            F.min(F.struct("start", "earlier_doc_id", "earlier_start")).alias("first"),
        )
        .select("doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "first.earlier_doc_id", "first.earlier_start")
    )


def without_words(text: bytes, passages: list[tuple[int, int]]) -> bytes:
    """The text without the words of the passages (start, length) and the white space within and after them."""
    places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, length in sorted(passages):
        kept.append(text[at : places[min(start, len(places) - 1)]])
        at = places[min(start + length, len(places) - 1)]
    return b"".join([*kept, text[at:]])


def _cut(names: list[str]):
    """Cuts the texts in the column before the last by the passages in the last, and gives the other columns back as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts, cuts = batch.column(at).cast(pa.binary()).to_pylist(), batch.column(len(names)).to_pylist()
            new = [without_words(t, [(c["start"], c["length"]) for c in p]) if p and t else t for t, p in zip(texts, cuts)]
            columns = [pa.array(new, pa.binary()).cast(pa.string()) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def cut_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with every repeated passage cut but for its first copy; all columns and rows stay.

    Rows that repeat a doc_id and its text are cut alike, and their own copies are
    no reason to cut them.  Different texts under one doc_id stay as they are, and
    so do those without a doc_id.
    """
    text = F.xxhash64("text")
    several = only(docs, "doc_id", "text").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b")).where("a <> b")
    passages = repeated_passages(docs, min_words).join(several, "doc_id", "left_anti")
    name = "_".join(["cuts", *docs.columns])  # longer than any of theirs
    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_list(F.struct("start", "length")).alias(name))
    joined = docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left").select(*[docs[c] for c in docs.columns], name)
    return joined.mapInArrow(_cut(docs.columns), docs.schema)

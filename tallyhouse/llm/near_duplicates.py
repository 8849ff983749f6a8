"""Near-duplicate documents by weighted MinHash over multisets of word shingles.

Every shingle with its count is a set of Poisson processes in time, one per
range of weights, the ranges doubling in size.  A point belongs to one signature
component and to one weight level; it counts for a text whose shingle weighs at
least that much.  The earliest point of each component is the signature, and two
texts agree in a component with a probability equal to their weighted Jaccard
similarity.  Few points come early, so the work is that of reading the shingles
once, not once per component.

Signatures are cut into bands; texts that share a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks_of_groups import block_pairs, local_components, units
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.texts import MIX, WordHashes, mixed, only, raw_texts, salt, window_hashes
from tallyhouse.plans.storage import materialize

SHINGLE, BANDS, ROWS = 5, 25, 5
_BLOCK = 200
_SLOTS = 1 << 27
_SIZE = BANDS * ROWS


def weighted_shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles and their counts, from the hashes of the words."""
    return np.unique(window_hashes(words, SHINGLE), return_counts=True)


def signatures(shingles: list[tuple[np.ndarray, np.ndarray]], size: int = _SIZE) -> np.ndarray:
    """A row of `size` signature values per multiset (distinct hashes, counts); none may be empty."""
    result = np.zeros((len(shingles), size), np.uint64)
    weight = np.array([c.sum() for _, c in shingles], np.float64)
    todo, patience = np.arange(len(shingles)), 5.0
    while len(todo):
        hashes = np.concatenate([shingles[i][0] for i in todo])
        counts = np.concatenate([shingles[i][1] for i in todo])
        owner = np.repeat(np.arange(len(todo)), [len(shingles[i][0]) for i in todo])
        # Points later than this are not needed unless a component is still empty by then.
        until = size * (np.log(size) + patience) / weight[todo]
        slots, times, marks = [], [], []
        low, width, level = 0, 1, 0
        while (counts > low).any():
            mine = counts > low
            seed, doc, most = mixed(hashes[mine] + salt(level + 1)), owner[mine], counts[mine]
            time, step = np.zeros(len(seed)), 0
            while len(seed):
                step += 1
                point = mixed(seed + salt(step))
                time = time - np.log1p(-((point >> np.uint64(11)) * 2.0**-53)) / width
                early = time < until[doc]
                seed, doc, most, time, point = seed[early], doc[early], most[early], time[early], point[early]
                mark = mixed(point)
                at = low + 1 + ((mark >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
                counted = at <= most
                slots.append((doc * size + (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % size)[counted])
                times.append(time[counted])
                marks.append(mark[counted])
            low, width, level = low + width, max(1, low + width), level + 1
        order = np.argsort(-np.concatenate(times))  # the earliest point is written last and stays
        found, filled = np.zeros(len(todo) * size, np.uint64), np.zeros(len(todo) * size, bool)
        slot = np.concatenate(slots)[order]
        found[slot], filled[slot] = np.concatenate(marks)[order], True
        result[todo] = found.reshape(-1, size)
        todo, patience = todo[~filled.reshape(-1, size).all(1)], patience * 4
    return result


def _signed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        ids, texts = batch.column(0), raw_texts(batch.column(1))
        for at in range(0, len(texts), 500):
            words = [t.split() for t in texts[at : at + 500]]
            bands: list = [None] * len(words)
            long = [i for i, w in enumerate(words) if len(w) >= SHINGLE]
            if long:
                rows = signatures([weighted_shingles(hashes.of(words[i])) for i in long]).reshape(len(long), BANDS, ROWS)
                value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for r in range(ROWS):
                    value = mixed(value * MIX + rows[:, :, r])
                for i, v in zip(long, value.view(np.int64)):
                    bands[i] = v
            same = [xxhash.xxh3_128_digest(b" ".join(w)) if w else None for w in words]
            weights = pa.array([max(0, len(w) - SHINGLE + 1) for w in words], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids[at : at + 500], pa.array(same, pa.binary()), weights, pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "same", "weight", "bands"],
            )


def _similar(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            known: dict[int, tuple] = {}  # neighbouring rows share their first text
            keep = []
            for a, one, other in zip(batch.column(0).to_pylist(), raw_texts(batch.column(2)), raw_texts(batch.column(3))):
                if a not in known:
                    known = {a: weighted_shingles(hashes.of(one.split()))}
                (x, n), (y, m) = known[a], weighted_shingles(hashes.of(other.split()))
                _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
                common = int(np.minimum(n[i], m[j]).sum())
                keep.append(common >= least * (int(n.sum() + m.sum()) - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def common_weight(shingles: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The size of the multiset intersection of every two texts."""
    n = len(shingles)
    owner = np.repeat(np.arange(n), [c.sum() for _, c in shingles])
    # The second occurrence of a shingle is an element of its own, and so on: sets then do for multisets.
    elements = [
        mixed(np.repeat(h, c) + MIX * (np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c)).astype(np.uint64)) for h, c in shingles
    ]
    _, column, held = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    of_two = held[column] > 1
    owner, column = owner[of_two], np.unique(column[of_two], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):  # bounded pieces of a long texts' table
        here = slice(*np.searchsorted(column, [start, start + 4096]))
        table = np.zeros((n, 4096), np.float32)
        table[owner[here], column[here] - start] = 1
        common += table @ table.T
    return common


def _joined(least: float):
    """Links between the parts (components so far) of each unit of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for unit in units(batches):
            part = unit.column(1).to_numpy()
            if (part == part[0]).all():
                continue
            shingles = [weighted_shingles(hashes.of(t.split())) for t in raw_texts(unit.column(2).combine_chunks())]
            common, weight = common_weight(shingles), np.array([c.sum() for _, c in shingles])
            i, j = np.nonzero(common >= least * (weight[:, None] + weight[None, :] - common) - 1e-3)
            _, own = np.unique(part, return_inverse=True)
            label = local_components(len(part), np.concatenate([i, np.arange(len(part))]), np.concatenate([j, np.unique(own, return_index=True)[1][own]]))
            linked = part != part[label]
            yield pa.RecordBatch.from_arrays([pa.array(part[linked]), pa.array(part[label][linked])], ["a", "b"])

    return run


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose `doc_id` is among `ids`, and some more.

    Ids are marked in a bitmap of fixed size, so this moves no text.  The more ids
    there are, the more other texts pass; the joins that follow drop them.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))
    maps = ids.groupBy(F.shiftright(slot, 15).alias("at")).agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"))
    marked = np.zeros((_SLOTS >> 15, 1 << 12), np.uint8)
    for at, bits in maps.collect():  # at most _SLOTS / 8 bytes
        marked[at] = np.frombuffer(bits, np.uint8)
    marked = marked.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(marked[slots >> 3] >> (slots & 7).astype(np.uint8) & 1, pa.uint8()).cast(pa.bool_()))

    return texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, text string")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts are similar enough."""
    b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    both = b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
    return both.select("a", "b", "one", "other").mapInArrow(_similar(least), "a long, b long")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Per document `doc_id`, `component_id` and `kept`.

    Documents are linked if their words are the same, or if the weighted Jaccard
    similarity of their five-word shingles is at least `least`; `component_id`
    is the smallest doc_id that links reach, and `kept` marks that document.

    Each band's texts are first compared with the smallest among them.  Where
    that leaves a band's texts in several components, all of them are compared
    with each other, in blocks, so no link between components is lost.

    Needs `doc_id` and `text`; other columns are ignored.  Texts under five words
    match only texts of the same words; null and empty texts match nothing.  Rows
    that share a doc_id count as one document; a null doc_id is dropped.
    """
    texts = only(docs, "doc_id", "text").where("doc_id is not null")
    signed_texts = materialize(texts.mapInArrow(_signed_texts, "doc_id long, same binary, weight long, bands array<long>"))
    # Aggregates are stored before they are joined, as Spark then splits the rows of a hot key.
    first = materialize(signed_texts.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first")))
    copies = signed_texts.join(first, "same").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # Only one document of those with the same words goes on.
    bands = materialize(
        signed_texts.join(first, [signed_texts["same"] == first["same"], signed_texts["doc_id"] == first["first"]], "left_semi")
        .select("doc_id", "weight", F.explode("bands").alias("band"))
        .distinct()
    )
    shared = bands.groupBy("band").agg(F.min(F.struct("doc_id", "weight")).alias("a"), F.max("doc_id").alias("b")).where("a.doc_id < b")
    shared = bands.join(materialize(shared.select("band", "a")), "band")
    # The similarity is at most the ratio of the texts' numbers of shingles.
    alike = F.least("weight", "a.weight") >= least * F.greatest("weight", "a.weight") - 1e-9
    shared = materialize(shared.select("band", F.col("a.doc_id").alias("a"), F.col("doc_id").alias("b"), alike.alias("alike")))
    pairs = materialize(shared.where("a < b and alike").select("a", "b").distinct())
    compared = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    links = materialize(copies.union(_verified(pairs, compared, least)))
    found = connected_components(links)

    part = shared.join(found.withColumnRenamed("node", "b"), "b", "left").select(
        "band", F.col("b").alias("doc_id"), F.coalesce("component_id", "b").alias("part")
    )
    split = part.groupBy("band").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y").select("band")
    open_bands = materialize(part.join(split, "band"))
    compared = _texts_of(texts, open_bands.select("doc_id"))
    across = block_pairs(open_bands, "band", "doc_id", _BLOCK).join(compared, "doc_id").select("unit", "part", "text")
    across = across.repartition("unit").sortWithinPartitions("unit").mapInArrow(_joined(least), "a long, b long")
    found = connected_components(across.union(found))
    component = F.coalesce("component_id", "doc_id")
    return (
        texts.select("doc_id").distinct()
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents without near-duplicates of a smaller doc_id, with all their columns.

    Rows that share a doc_id stay or go together; a null doc_id is dropped.
    """
    kept = near_duplicates(docs, least).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)

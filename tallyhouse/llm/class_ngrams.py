"""Scoring texts with a language model of word classes.

Exchange clustering deals words to classes so that neighbouring classes predict
each other well.  A text's probability is then that of its sequence of classes,
times each word's share of its class.

Frequent words are clustered one by one; rarer ones go together by their last two
bytes.  So the units to cluster are few, whatever the size of the corpus, while
each word keeps its own exact count.

Texts are read once and kept as lots of numbered words.  Counts of words are
added up in buckets of their hashes, which answer each lot with the corpus'
counts of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blocks_of_groups import units as rows_of_each
from tallyhouse.llm.texts import WordHashes, fold, only, raw_texts
from tallyhouse.plans.storage import materialize, remove_created, source_folder

CLASSES, ROUNDS = 64, 8
# Words below this share of all training tokens are clustered by their endings.
FREQUENT = 1e-5
# Taken from each rare word's count for the words not seen in training.
DISCOUNT = 0.75
_LOT_WORDS = 500_000
_ENDINGS = 1 << 16
_CHUNK = 256  # units whose neighbours are counted in one row
END = np.uint64((1 << 64) - 1)  # no text's word ends in these bytes


class WordKeys(WordHashes):
    """64-bit keys of words: 48 bits of hash above the last two bytes."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = (xxhash.xxh64_intdigest(word) << 16 | int.from_bytes(word[-2:], "big")) & 0xFFFFFFFFFFFFFFFF
        return value


def packed(values: np.ndarray) -> bytes:
    """Numbers, compressed after sorting their bytes by weight; `unpacked` undoes it."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(width, -1).T).view(kind).ravel()


_LOT = "docs binary, sizes binary, tokens binary, words binary, counts binary, trained long"


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as numbers of the lot's own words, with those words' keys and counts in training texts."""
    keys = WordKeys()
    docs: list[tuple] = []
    words: list[np.ndarray] = []
    held = 0

    def lot() -> pa.RecordBatch:
        sizes = np.array([len(w) for w in words])
        training = np.array([d[2] for d in docs])
        own, tokens = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(tokens[np.repeat(training, sizes)], minlength=len(own))
        ids = np.array([(d[0] or 0, d[0] is None, d[1], d[2]) for d in docs], np.int64)
        parts = ids.tobytes(), sizes.tobytes(), packed(tokens.astype(np.uint32)), packed(own), packed(counts.astype(np.uint32))
        return pa.RecordBatch.from_arrays(
            [*(pa.array([p], pa.binary()) for p in parts), pa.array([int(counts.sum())])], [c.split()[0] for c in _LOT.split(", ")]
        )

    for batch in batches:
        for doc, text, held_out in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
            docs.append((doc, held_out, not held_out))
            words.append(np.append(keys.of(text.lower().split()), END))
            held += len(words[-1])
            if held >= _LOT_WORDS:
                yield lot()
                docs.clear()
                words.clear()
                held = 0
    if docs:
        yield lot()


def _dealt(buckets: int):
    """Each lot's words and their counts, by the bucket of their key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lot, words, counts in zip(*(batch.column(c).to_pylist() for c in range(3))):
                words, counts = unpacked(words, np.uint64), unpacked(counts, np.uint32)
                order, ends = _by_bucket(words, buckets)
                rows = [(b, lot, packed(words[o]), packed(counts[o])) for b, o in enumerate(np.split(order, ends[:-1])) if len(o)]
                kinds = pa.int32(), pa.int64(), pa.binary(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["bucket", "lot", "words", "counts"])

    return run


def _by_bucket(words: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words by bucket, and where each bucket ends in it."""
    bucket = ((words >> np.uint64(16)) % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.cumsum(np.bincount(bucket, minlength=buckets))


_ANSWER = "lot long, bucket int, totals binary, unit long, n long, words long"


def _answers(frequent: float):
    """The corpus' count of each word a lot asked for, and the units that the bucket's words make."""
    names, kinds = [c.split()[0] for c in _ANSWER.split(", ")], [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rows_of_each(batches):
            asked = [unpacked(w, np.uint64) for w in table.column(2).to_pylist()]
            counts = np.concatenate([unpacked(c, np.uint32) for c in table.column(3).to_pylist()])
            own, place = np.unique(np.concatenate(asked), return_inverse=True)
            total = np.bincount(place, counts, len(own)).astype(np.int64)
            ends = np.cumsum([len(a) for a in asked])
            bucket = table.column(0)[0].as_py()
            rows = [(lot, bucket, packed(total[p]), None, None, None) for lot, p in zip(table.column(1).to_pylist(), np.split(place, ends[:-1]))]
            often = total >= frequent
            rows += [(None, None, None, w, n, 1) for w, n in zip(own[often].view(np.int64).tolist(), total[often].tolist())]
            rare = ~often & (total > 0)
            ending = (own[rare] & np.uint64(_ENDINGS - 1)).astype(np.int64)
            n, words = np.bincount(ending, total[rare], _ENDINGS).astype(np.int64), np.bincount(ending, minlength=_ENDINGS)
            rows += [(None, None, None, int(e), int(n[e]), int(words[e])) for e in np.flatnonzero(words)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


_KNOWN = "docs binary, sizes binary, tokens binary, totals binary, units binary"


def _known_lots(frequent: np.ndarray, buckets: int):
    """Lots with the corpus' count and the unit of each of their words; units are the frequent words, then the endings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, sizes, tokens, words, answers = (c[i].as_py() for c in batch.columns)
                words = unpacked(words, np.uint64)
                totals = np.zeros(len(words), np.int64)
                totals[_by_bucket(words, buckets)[0]] = np.concatenate([unpacked(a["totals"], np.int64) for a in answers])
                units = (words & np.uint64(_ENDINGS - 1)).astype(np.int32) + len(frequent)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                    units = np.where(frequent[at] == words, at, units).astype(np.int32)
                parts = docs, sizes, tokens, packed(totals), packed(units)
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], [c.split()[0] for c in _KNOWN.split(", ")])

    return run


def _neighbours(classes: np.ndarray, k: int):
    """How often each unit follows and precedes each class in a task's training texts, a row per chunk of units."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = -(-len(classes) // _CHUNK) * _CHUNK
        found = np.zeros((2, size * k), np.int64)
        for batch in batches:
            for docs, sizes, tokens, units in zip(*(batch.column(c).to_pylist() for c in range(4))):
                training = np.frombuffer(docs, np.int64).reshape(-1, 4)[:, 3].astype(bool)
                seen = np.repeat(training, np.frombuffer(sizes, np.int64))
                unit = unpacked(units, np.int32)[unpacked(tokens, np.uint32)[seen]].astype(np.int64)
                if len(unit):
                    own = classes[unit]
                    # Every text follows the end of another one; the lot's first follows its last.
                    found[0] += np.bincount(unit * k + np.roll(own, 1), minlength=size * k)
                    found[1] += np.bincount(unit * k + np.roll(own, -1), minlength=size * k)
        chunks = found.reshape(2, -1, _CHUNK * k)
        for i in np.flatnonzero(chunks.any(axis=(0, 2))):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([packed(chunks[:, i].ravel())], pa.binary())], ["chunk", "counts"])

    return run


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each chunk's counts, from rows sorted by chunk."""
    chunk, total = None, None
    for batch in batches:
        for i, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if i != chunk:
                if chunk is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([packed(total)], pa.binary())], ["chunk", "counts"])
                chunk, total = i, 0
            total = total + unpacked(counts, np.int64)
    if chunk is not None:
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([packed(total)], pa.binary())], ["chunk", "counts"])


def _pairs_of_classes(classes: np.ndarray, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k), np.int64)
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                after = unpacked(counts, np.int64).reshape(2, _CHUNK, k)[0]
                own = classes[i * _CHUNK : (i + 1) * _CHUNK]
                np.add.at(total, (slice(None), own), after[: len(own)].T)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "n"])

    return run


def _information(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def best_classes(before: np.ndarray, after: np.ndarray, own: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class in which each unit adds most to the likelihood of the pairs of classes.

    `before` and `after` count the classes around each unit, `own` is its class now,
    and `pairs[i, j]` counts class j after class i.
    """
    at, size = np.arange(len(own)), before.sum(axis=1)
    gain = np.zeros((len(own), len(pairs)))
    for around, table in ((before, pairs), (after, pairs.T)):
        # A unit is first taken out of its class; what that loses, staying gains.
        gain += (_information(table[None] + around[:, :, None]) - _information(table)[None]).sum(axis=1)
        there = table[:, own].T
        gain[at, own] += (_information(there) - _information(np.maximum(there - around, 0))).sum(axis=1) - (
            _information(there + around) - _information(there)
        ).sum(axis=1)
        total = table.sum(axis=0)
        gain -= _information(total[None] + size[:, None]) - _information(total)[None]
        gain[at, own] -= (_information(total[own]) - _information(np.maximum(total[own] - size, 0))) - (
            _information(total[own] + size) - _information(total[own])
        )
    best = gain.argmax(axis=1)
    return np.where(gain[at, best] > gain[at, own] + 1e-9, best, own)


def _exchanged(classes: np.ndarray, pairs: np.ndarray, turn: int, turns: int):
    """New classes for one of `turns` parts of the units, as all others are taken to stay; for all of class 0 in turn 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                before, after = unpacked(counts, np.int64).reshape(2, _CHUNK, len(pairs)).astype(np.float64)
                unit = np.arange(i * _CHUNK, min((i + 1) * _CHUNK, len(classes)))
                before, after = before[: len(unit)], after[: len(unit)]
                moving = (before.sum(axis=1) > 0) & (unit % turns == turn % turns if turn else classes[unit] == 0)
                unit, before, after = unit[moving], before[moving], after[moving]
                for at in range(0, len(unit), 32):
                    part = slice(at, at + 32)
                    new = best_classes(before[part], after[part], classes[unit[part]], pairs)
                    yield pa.RecordBatch.from_arrays([pa.array(unit[part]), pa.array(new)], ["unit", "class"])

    return run


def likelihood(pairs: np.ndarray) -> float:
    """How well classes predict each other; what words add doesn't depend on their classes."""
    return float(_information(pairs).sum() - _information(pairs.sum(axis=0)).sum() - _information(pairs.sum(axis=1)).sum())


def _counted(lots: DataFrame, classes: np.ndarray, k: int) -> tuple[DataFrame, np.ndarray]:
    """Every unit's neighbours, and how often each class follows each."""
    counts = lots.select("docs", "sizes", "tokens", "units").mapInArrow(_neighbours(classes, k), "chunk int, counts binary")
    counts = materialize(counts.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_added_up, "chunk int, counts binary"))
    pairs = np.zeros(k * k)
    for place, n in counts.mapInArrow(_pairs_of_classes(classes, k), "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        pairs[place] = n
    return counts, pairs.reshape(k, k)


def clustered(lots: DataFrame, sizes: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """A class for each unit, and how often each class follows each.

    The most frequent units start in classes of their own and the rest in class 0,
    which then joins the classes it fits best.  Units that move at the same time
    don't see each other do so.  Where that made things worse, they go back, and
    from then on fewer move at a time.
    """
    trial = np.zeros(len(sizes), np.int64)
    trial[np.argsort(-sizes, kind="stable")[: k - 1]] = np.arange(1, min(k, len(sizes) + 1))
    classes = counts = pairs = None
    turns = 2
    for turn in range(rounds + 1):
        new_counts, new_pairs = _counted(lots, trial, k)
        if classes is None or likelihood(new_pairs) >= likelihood(pairs):
            classes, counts, pairs, done = trial, new_counts, new_pairs, counts
        else:
            turns, done = 2 * turns, new_counts
        if done is not None:
            remove_created(lots.sparkSession, source_folder(done) or "")
        if turn < rounds:
            moved = counts.mapInArrow(_exchanged(classes, pairs, turn, turns), "unit long, class long").toArrow()
            trial = classes.copy()
            trial[moved["unit"].to_numpy()] = moved["class"].to_numpy()
    remove_created(lots.sparkSession, source_folder(counts) or "")
    return classes, pairs


_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _scored(n: int, vocabulary: int, n_frequent: int, classes: np.ndarray, steps: np.ndarray, size: np.ndarray, rare_words: np.ndarray):
    """Scores of each lot's documents; `steps` holds the logs of class probabilities, `size` and `rare_words` are per class."""
    unseen = np.log10((DISCOUNT * rare_words + 1) / (size + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, sizes, tokens, totals, units in zip(*(batch.column(c).to_pylist() for c in range(5))):
                docs, sizes = np.frombuffer(docs, np.int64).reshape(-1, 4), np.frombuffer(sizes, np.int64)
                tokens, total, unit = unpacked(tokens, np.uint32), unpacked(totals, np.int64), unpacked(units, np.int32)
                own = classes[unit]
                left = np.where(unit < n_frequent, total, total - DISCOUNT)
                share = np.where(total > 0, np.log10(np.maximum(left, 0.01) / (size[own] + 1)), unseen[own])
                base = np.log10((total + 1) / (n + vocabulary + 1))
                sequence = own[tokens]
                # Every text ends alike, so the end of the text before also starts this one.
                step = steps[np.roll(sequence, 1), sequence]
                first = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(v, first) for v in ((total > 0)[tokens].astype(np.int64), base[tokens], share[tokens] + step)]
                columns = pa.array(docs[:, 0], mask=docs[:, 1].astype(bool)), pa.array(docs[:, 2].astype(bool)), pa.array(sizes), *map(pa.array, sums)
                yield pa.RecordBatch.from_arrays(list(columns), [c.split()[0] for c in _SCORES.split(", ")])

    return run


def held_out_scores(docs: DataFrame, classes: int = CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """log10 probabilities of whole texts, by a model that never saw a seventh of them.

    Letters A-Z are lower-cased, words are split at white space, and an end follows
    the last one.  Documents whose id's crc32 leaves 2 when divided by 7 are held out.

    Returns per document `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens that
    occur in training), `train_tokens` (all of those), `base_score` (each token by
    its share of training tokens, plus one) and `score` (by classes).  In both, all
    words that a model can't tell apart for want of training count as one.

    Needs `doc_id` and `text`; other columns are ignored.  Null and empty texts have
    an end alone.  Rows that repeat count and return each time; a null doc_id is
    part of training.
    """
    texts = only(docs, "doc_id", "text").withColumn("held_out", F.coalesce(fold("doc_id", 7) == 2, F.lit(False)))
    spark = docs.sparkSession
    lots = materialize(texts.mapInArrow(_lots, _LOT).withColumn("lot", F.monotonically_increasing_id()))
    n = lots.agg(F.sum("trained")).first()[0] or 0

    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = lots.select("lot", "words", "counts").mapInArrow(_dealt(buckets), "bucket int, lot long, words binary, counts binary")
    answers = materialize(asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_answers(max(1, FREQUENT * n)), _ANSWER))
    # At most 1 / FREQUENT words and all endings.
    units = answers.where("unit is not null").groupBy("unit").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toArrow()
    unit, tokens, words = (units[c].to_numpy() for c in ("unit", "n", "words"))
    single = (unit < 0) | (unit >= _ENDINGS)
    frequent = np.sort(unit[single].view(np.uint64))
    at = np.where(single, np.searchsorted(frequent, unit.view(np.uint64)), len(frequent) + unit)
    size, rare_words = np.zeros(len(frequent) + _ENDINGS, np.int64), np.zeros(len(frequent) + _ENDINGS, np.int64)
    size[at], rare_words[at] = tokens, np.where(single, 0, words)

    answered = answers.where("lot is not null").groupBy("lot").agg(F.sort_array(F.collect_list(F.struct("bucket", "totals"))).alias("answers"))
    known = lots.join(answered, "lot").select("docs", "sizes", "tokens", "words", "answers").mapInArrow(_known_lots(frequent, buckets), _KNOWN)
    known = materialize(known)
    for done in (lots, answers):
        remove_created(spark, source_folder(done) or "")

    found, pairs = clustered(known, size, classes, rounds)
    of_class = np.bincount(found, size, classes)
    usual = (of_class + 1) / (of_class.sum() + classes)
    steps = np.log10((pairs + classes * usual) / (pairs.sum(axis=1, keepdims=True) + classes))
    score = _scored(n, int(words.sum()), len(frequent), found, steps, of_class, np.bincount(found, rare_words, classes))
    return known.mapInArrow(score, _SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )

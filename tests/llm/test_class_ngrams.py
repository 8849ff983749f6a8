"""The class model: exact counts, exchanges that raise the likelihood, and better scores of held-out texts.

All texts are made up for the tests.
"""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import class_ngrams
from tallyhouse.llm.class_ngrams import best_classes, likelihood

SCHEMA = "doc_id long, text string, held_out string, lot int"


def sentences(seed, n):
    """Words of three kinds that follow each other in turn."""
    r = random.Random(seed)
    return " ".join(f"{kind}{r.randrange(30)}" for _ in range(n) for kind in ("the", "Dog", "ran"))


def tokens_of(text):
    return (text or "").encode().lower().split() + [b" "]


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "ÄB\x1fc Ä  ß"), (904, "new" * 500), (905, sentences(5, 9000)), (906, "the1 Dog2"), (906, "the1 Dog2"), (None, "the1")]


def test_counts_and_base_scores_are_exact(spark):
    rows = [(i, sentences(i, 20)) for i in range(150)] + ODD
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows]
    count = Counter(w for (_, text), h in zip(rows, held) if not h for w in tokens_of(text))
    n, v = sum(count.values()), len(count)
    expected = sorted(
        (str(i), h, len(tokens_of(t)), sum(count[w] > 0 for w in tokens_of(t)), n, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens_of(t)))
        for (i, t), h in zip(rows, held)
    )
    scored = class_ngrams.held_out_scores(docs, classes=8, rounds=4).collect()
    got = sorted((str(r.doc_id), *r[1:6]) for r in scored)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])
    unseen = [r for r in scored if r.held_out and r.doc_id < 900]
    assert len(unseen) > 10 and sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)


def test_no_rows_and_no_training_texts(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2], "doc_id long, text string")
    assert class_ngrams.held_out_scores(docs.where("false")).count() == 0
    rows = class_ngrams.held_out_scores(docs, rounds=1).collect()
    assert len(rows) == docs.count() and {(r.n_known, r.train_tokens, r.base_score) for r in rows} == {(0, 0, 0.0)}


def test_probabilities_of_all_words_add_up_to_one():
    # Two frequent words (units 0 and 1) and an ending (unit 2) with three words; the last two are unseen.
    totals, units = np.array([50, 30, 4, 2, 1, 0, 0]), np.array([0, 1, 2, 2, 2, 2, 0], np.int32)
    classes, size, rare = np.array([0, 1, 0]), np.array([57, 30]), np.array([3, 0])
    steps = np.log10(np.array([[0.7, 0.3], [0.2, 0.8]]))
    score = class_ngrams._scored(87, 5, 2, classes, steps, size, rare)
    docs = np.array([(i, 0, 0, 1) for i in range(7)])
    parts = docs.tobytes(), np.ones(7, np.int64).tobytes(), *(class_ngrams.packed(x) for x in (np.arange(7, dtype=np.uint32), totals, units))
    (out,) = score(iter([pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in parts], list("abcde"))]))
    own = classes[units]
    share = 10 ** (out.column("score").to_numpy() - steps[np.roll(own, 1), own])
    assert share[[0, 2, 3, 4, 5]].sum() == pytest.approx(1)  # class 0, its unseen words being one


def test_a_unit_goes_where_the_likelihood_rises_most():
    r = np.random.default_rng(2)
    # Units never stand beside their own class, so that the change of the whole likelihood can be worked out plainly.
    pairs = r.integers(20, 90, (5, 5)).astype(float)
    before, after = r.integers(0, 9, (1, 5)).astype(float), r.integers(0, 9, (1, 5)).astype(float)
    before[0, 0] = after[0, 0] = 0
    after[0, 1] += before.sum() - after.sum() + 20
    before[0, 2] += 20

    scores = []
    for to in range(5):
        table = pairs.copy()
        table[:, 0] -= before[0]
        table[0] -= after[0]
        table[:, to] += before[0]
        table[to] += after[0]
        scores.append(likelihood(table))
    chosen = best_classes(before, after, np.array([0]), pairs)[0]
    # Pairs of the class with itself are taken apart in both directions, which shifts a score slightly.
    assert scores[chosen] > max(scores) - 1


def test_packing_round_trip():
    for values in (np.array([], np.int64), np.array([-5, 1 << 60, 0]), np.arange(9, dtype=np.uint32)):
        assert (class_ngrams.unpacked(class_ngrams.packed(values), values.dtype.type) == values).all()

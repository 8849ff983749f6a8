"""Quality rules over documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy (a named, versioned choice of
rules) is a bit mask, and changing it, or asking what each rule contributes,
never reads a text again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import only, raw_texts

SYMBOLS = b"#*$%&|<>"
_NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
_CONTINUATION = bytes(range(0x80, 0xC0))
_LETTERLESS = re.compile(rb"[^A-Za-z\x80-\xff]+")

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letterless", "n_distinct_words",
)
_SCHEMA = "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)


@dataclass(frozen=True)
class Rule:
    """A rule fails where `fails` holds; `bit` is its place in the ledger and never changes meaning."""

    bit: int
    name: str
    fails: Column


def rules() -> list[Rule]:
    """All rules, in the order of their bits.  Sums and shares are in whole numbers, so results are exact."""
    c = F.col
    return [
        Rule(0, "too_short", c("n_words") < 50),
        Rule(1, "repeated_phrases", 100 * c("n_repeat_words") > 50 * c("n_words")),
        Rule(2, "short_words", c("word_chars") < 2 * c("n_words")),
        Rule(3, "long_words", c("word_chars") > 12 * c("n_words")),
        Rule(4, "symbols", 10 * c("n_symbols") > c("n_words")),
        Rule(5, "repeated_lines", 2 * c("n_dup_lines") > c("n_lines")),
        Rule(6, "few_letters", 5 * c("n_letterless") > c("n_words")),
        Rule(7, "few_distinct_words", 10 * c("n_distinct_words") < c("n_words")),
    ]


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    def mask(self) -> int:
        bits = {r.name: 1 << r.bit for r in rules()}
        return sum(bits[name] for name in self.rules)


BASE = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD = Policy("standard-1", BASE.rules + ("short_words", "long_words", "symbols", "repeated_lines", "few_letters"))


def repeated_word_count(words: list[bytes], size: int = 3) -> int:
    """Words inside a run of `size` words that the text holds at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    runs = ids[:n]
    for i in range(1, size):  # numbers each run exactly, without hashing
        runs = np.unique(runs * len(seen) + ids[i : i + n], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i : i + n] |= again
    return int(covered.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (
        len(words),
        len(joined.translate(None, _CONTINUATION)),
        len(text.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_word_count(words),
        len(lines),
        sum(map(bool, map(_LETTERLESS.fullmatch, words))),
        len(set(words)),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(t) for t in raw_texts(batch.column(1))]
        columns = zip(*rows) if rows else [[] for _ in MEASURES]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *MEASURES]
        )


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the measurements, and `failed`, a bit per failed rule.

    Needs `doc_id` and `text`; other columns are ignored, whatever their names.
    A null or empty text has all measurements 0 and fails `too_short` alone.
    Repeated rows each get a row.
    """
    measured = only(docs, "doc_id", "text").mapInArrow(_measured, _SCHEMA)
    failed = F.lit(0).cast("long")
    for rule in rules():
        failed = failed.bitwiseOR(F.when(rule.fails, F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def passes(policy: Policy) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask()).cast("long")) == 0


def ablation(recorded: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy rejects, from the ledger alone.

    Per rule: `n_failed` documents fail it, and `n_only` fail it and no other
    rule of the policy, which is how many more would stay without it.  One pass
    groups the ledger by its masked bits; there are at most 2 ** rules groups.
    """
    patterns = (
        recorded.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask()).cast("long")).alias("bits")).count()
    )
    chosen = [r for r in rules() if r.name in policy.rules]
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in chosen]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.select("bits", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("count"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only"),
        )
    )


def judged(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with `base_failed` (fails the base policy) and `kept` (fails neither base nor `policy`)."""
    return ledger(docs).select("*", (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(policy)).alias("kept"))


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that `policy` keeps, with all their columns.

    A row whose doc_id is null is dropped.  Rows that share a doc_id stay only
    if each of their texts is kept.
    """
    kept = ledger(docs).groupBy("doc_id").agg(F.min(passes(BASE) & passes(policy)).alias("kept"))
    return docs.join(kept.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)

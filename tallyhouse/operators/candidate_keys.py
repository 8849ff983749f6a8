"""Which sets of columns identify a table's rows.

Two different rows that agree in some columns prove that these are no key, nor is
any set within them.  A key must therefore hold a column outside each such set.
The search tests the smallest sets that do, each with one grouped pass over the
table.  A set that fails brings new proof; once none fails, they are all the
candidate keys.  So most of the many sets of columns are never tested.

What holds against a key among a few rows holds in the whole table.  So the first
rows are searched alone, and the whole table is asked only about the sets that
they leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.concurrency import run_together
from tallyhouse.plans.storage import materialize

Columns = frozenset[str]
REPORT_SCHEMA = "table_name string, key_columns string, column_count int"


def agreements(df: DataFrame, columns: Columns) -> set[Columns]:
    """The sets of columns, `columns` among them, in which groups of different rows agree; none if `columns` are a key.

    NULLs are equal, and rows equal in every column count as one.
    """
    others = [c for c in df.columns if c not in columns]
    differs = {c: (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*"))) for c in others}
    if not others:
        return set()
    groups = df.groupBy(*sorted(columns)).agg(*[F.coalesce(differs[c], F.lit(False)).alias(f"differs_{i}") for i, c in enumerate(others)])
    flags = [F.col(f"differs_{i}") for i in range(len(others))]
    found = groups.where(reduce(lambda a, b: a | b, flags)).select(F.array(*flags).alias("differs")).distinct().collect()
    return {columns | {c for c, d in zip(others, r.differs) if not d} for r in found}


def smallest_hitting(sets: list[Columns]) -> set[Columns]:
    """The smallest sets that share a member with each of the given ones."""
    hitting = {frozenset()}
    for members in sets:
        grown = {h if h & members else h | {m} for h in hitting for m in members}
        hitting = {h for h in grown if not any(other < h for other in grown)}
    return hitting


def is_key(df: DataFrame, columns: Columns) -> bool:
    """Whether no two different rows agree in `columns`.  Rows are told apart by a 64-bit hash of all values and of which are NULL."""
    row = F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])
    groups = df.groupBy(*sorted(columns)).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return groups.where("low < high").isEmpty()


def search(df: DataFrame, agreed: set[Columns]) -> set[Columns]:
    """`agreed` and all further sets of agreeing columns that it takes to tell the candidate keys of `df`."""
    everything = frozenset(df.columns)
    mostly_keys = bool(agreed)  # then the short test comes first
    agreed = agreed or agreements(df, frozenset())
    keys: set[Columns] = set()
    while agreed:
        asked = smallest_hitting([everything - a for a in agreed]) - keys
        if not asked:
            break
        for columns in asked:
            found = set() if mostly_keys and is_key(df, columns) else agreements(df, columns)
            agreed = agreed | found
            if not found:
                keys.add(columns)
    return agreed


def candidate_keys(df: DataFrame, first_rows: int = 200_000) -> list[Columns]:
    """All smallest sets of columns in which no two different rows agree; none for a table with fewer than two of them.

    `first_rows` are searched before the whole table; their number changes the time, not the result.
    """
    first = materialize(df.limit(first_rows))
    agreed = search(first, set())
    if first.count() == first_rows:
        agreed = search(df, agreed)
    if not agreed:
        return []
    everything = frozenset(df.columns)
    return sorted(smallest_hitting([everything - a for a in agreed]), key=lambda k: (len(k), sorted(k)))


def candidate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per table and candidate key, its columns in table order."""
    found = run_together({name: (lambda df=df: candidate_keys(df)) for name, df in tables.items()})
    rows = [(name, ",".join(c for c in tables[name].columns if c in key), len(key)) for name, keys in found.items() for key in keys]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, REPORT_SCHEMA)

"""Row selection and numbering over ordered groups.

* `latest_per_key` keeps one winning row per key with an aggregate, so a hot
  key is reduced on the map side before any shuffle.
* `next_start_end_date` rebuilds validity ends from the next version's start.
* `number_rows` numbers a whole table 1..N without gaps, with no
  single-partition window: rows are range-bucketed, counted per bucket, and
  each bucket adds the (broadcast, bucket-count sized) running offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.storage import materialize

_LOCAL_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def latest_rank(df: DataFrame, keys: Sequence[str], newest: str, ties: Sequence[str]) -> Column:
    """A struct whose minimum per key is the winning row: largest `newest` (NULL losing),
    then the smallest `ties` in code-point order with NULLs first.  The row's other
    columns ride along in the field `_row`."""
    payload = [c for c in df.columns if c not in keys]
    return F.struct(
        F.col(newest).isNull().alias("_missing"),
        _age(F.col(newest), dict(df.dtypes)[newest]).alias("_age"),
        *[F.col(c).alias(f"_tie_{i}") for i, c in enumerate(ties)],
        F.struct(*[F.col(c) for c in payload]).alias("_row"),
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    ties: Sequence[str],
) -> DataFrame:
    """One row per key: the largest `newest` (NULL losing to any value), then the
    smallest `ties` in code-point order with NULLs first.

    Expressed as `min(struct(...))` per key: partial aggregation keeps one
    candidate per key and partition before the shuffle, so a key that holds a
    third of the rows costs no more than any other.
    """
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(latest_rank(df, keys, newest, ties)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]).select(*df.columns)


def _age(c: Column, dtype: str) -> Column:
    """A number that grows as `c` gets older, free of any session time zone."""
    if dtype == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", c, F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"))
    if dtype == "date":
        return F.datediff(F.lit("2000-01-01").cast("date"), c)
    return F.negative(c)


def next_value(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    value: str,
    name: str,
    buckets: int | None = None,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Adds `name`: `value` of the next row with the same `key` in `order` (NULL for the last).

    Exact like `lead(value) over (partition by key order by ...)`, but no key
    has to fit in one task:

    1. Range-partition by (key, order) and sort each bucket, so a key holding
       a third of the rows spans several balanced buckets; positions come
       from `monotonically_increasing_id` and are fixed by one write.
    2. Within a bucket, `lead` over (bucket, key) finds the next row.
    3. A key's last row in a bucket continues into the first row of the next
       non-empty bucket when that row has the same key; bucket heads are one
       row per bucket, broadcast.

    NULL keys form one group, as in a window partition.  `order` should be
    total for the result to be repeatable.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << _LOCAL_INDEX_BITS) - 1
    sort = [F.col(key).asc_nulls_first(), *order]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    fixed = write(ranged).select(
        "*",
        F.shiftright(F.col("_rid"), _LOCAL_INDEX_BITS).alias("_bucket"),
        F.col("_rid").bitwiseAND(F.lit(mask)).alias("_pos"),
    )
    within = Window.partitionBy("_bucket", key).orderBy("_pos")
    staged = fixed.select(
        "*",
        F.lead(F.col(value)).over(within).alias("_next"),
        F.lead(F.col("_pos")).over(within).isNotNull().alias("_has_next"),
    )
    heads = fixed.groupBy("_bucket").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.col("_pos")).alias("_head")
    )
    following = heads.select(
        "_bucket", F.lead("_head").over(Window.orderBy("_bucket")).alias("_following")
    )
    joined = staged.join(F.broadcast(following), "_bucket", "left")
    crosses = F.col("_following").isNotNull() & F.col(key).eqNullSafe(F.col("_following.k"))
    result = F.when(F.col("_has_next"), F.col("_next")).when(crosses, F.col("_following.v"))
    return joined.withColumn(name, result).drop("_rid", "_bucket", "_pos", "_next", "_has_next", "_following")


def previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    name: str,
    buckets: int | None = None,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Adds `name`: `value` of the previous row with the same `key`, rows ascending by `order` (NULLs first)."""
    reverse = [F.col(c).desc_nulls_last() for c in order]
    return next_value(df, key, reverse, value, name, buckets, write)


def with_next_start_end_date(
    df: DataFrame, key: str, start: str, order: Sequence[str], name: str, buckets: int | None = None
) -> DataFrame:
    """Adds `name`, the day before the next row's start within `key`, rows ordered by `order`.

    NULL for the last row of a key or when the next start is NULL.
    """
    ordered = [F.col(c).asc_nulls_first() for c in order]
    out = next_value(df, key, ordered, start, "_next_start", buckets)
    return out.withColumn(name, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    buckets: int | None = None,
    write: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Adds `name`, numbering all rows 1..N without gaps in the given total order.

    1. Range-partition by the order and sort each bucket; take each row's
       bucket and position from `monotonically_increasing_id`.
    2. Write that once, so buckets and positions are fixed (`write`).
    3. Count rows per bucket, turn counts into running offsets (one row per
       bucket, broadcast), and add offset + position + 1.

    The order should be total (break ties on every column) for the numbers to
    be repeatable.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mask = (1 << _LOCAL_INDEX_BITS) - 1
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    fixed = write(ranged).select(
        "*",
        F.shiftright(F.col("_rid"), _LOCAL_INDEX_BITS).alias("_bucket"),
        F.col("_rid").bitwiseAND(F.lit(mask)).alias("_pos"),
    )
    sizes = fixed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_offset"),
    )
    numbered = fixed.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return numbered.drop("_rid", "_bucket", "_pos", "_offset")

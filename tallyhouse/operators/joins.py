"""Joins to lookup tables, broadcast only behind a checked size.

A dimension is broadcast when its row count times an estimated row width fits
in the session's `spark.sql.autoBroadcastJoinThreshold`.  Otherwise the join
shuffles: adaptive execution splits partitions made hot by a frequent key,
and rows whose key is NULL (which can never match, yet would all hash to one
partition) are spread by a hash of their contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    ShortType,
    StringType,
)

_DEFAULT_WIDTH = 8


def _width(dtype: DataType) -> int:
    if isinstance(dtype, StringType):
        return 48
    if isinstance(dtype, (BooleanType, ByteType)):
        return 1
    if isinstance(dtype, ShortType):
        return 2
    if isinstance(dtype, (IntegerType, DateType)):
        return 4
    return _DEFAULT_WIDTH


def estimated_bytes(df: DataFrame, rows: int) -> int:
    row = 16 + sum(_width(f.dataType) for f in df.schema.fields)
    return rows * row


def broadcast_limit(df: DataFrame) -> int:
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = text.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """True when `df` is proven small enough to copy to every executor.

    `rows` is the row count when already known (for instance stored with a
    published table); otherwise it is counted.
    """
    limit = broadcast_limit(df)
    if limit <= 0:
        return False
    return estimated_bytes(df, df.count() if rows is None else rows) <= limit


NULL_KEY_SPREAD = 1 << 16


def _spread_null_keys(left: DataFrame, on: Column, keys: tuple[Column, Column]) -> Column:
    """`on` plus `coalesce(left_key, salt) = right_key`, which changes no match.

    Where the left key is NULL, `on` is never true; the extra equality only
    gives those rows a varied partitioning key.  The salt is a hash of the
    row, so a retried task routes every row as before.
    """
    left_key, right_key = keys
    dtype = left.select(left_key.alias("_k")).schema["_k"].dataType
    salt = (F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]) % NULL_KEY_SPREAD).cast(dtype)
    return on & (F.coalesce(left_key, salt) == right_key)


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Column | str | list,
    how: str = "left",
    right_rows: int | None = None,
    keys: tuple[Column, Column] | None = None,
) -> DataFrame:
    """`left` joined to a lookup `right`; `right` is broadcast only when its size is checked small.

    `keys` names the (left, right) equality inside `on`; when given, a
    shuffle join spreads the left rows whose key is NULL.
    """
    if fits_broadcast(right, right_rows):
        return left.join(F.broadcast(right), on, how)
    if keys is not None and isinstance(on, Column) and how in ("left", "left_outer", "left_anti"):
        on = _spread_null_keys(left, on, keys)
    return left.join(right, on, how)

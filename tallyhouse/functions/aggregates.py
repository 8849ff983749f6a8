"""Aggregates with the warehouse's integer semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.cleanse import col_of


def int_avg(c) -> Column:
    """Mean of an integer column truncated toward zero: sum div count, NULL without values."""
    c = col_of(c)
    return F.call_function("div", F.sum(c), F.nullif(F.count(c), F.lit(0))).cast("long")


def long_sum(c) -> Column:
    return F.sum(col_of(c)).cast("long")

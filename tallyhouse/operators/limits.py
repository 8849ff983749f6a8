"""The declared limits of the silver tables: text width, dates that must exist, and the range of amounts.

A row's faults are an array of (`column`, `reason`); rows without any are fit to load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions import cleanse as C
from tallyhouse.operators.silver import SILVER_BUILDERS, silver_sales

FAULTS = WIDE_TEXT, BAD_DATE, OVERFLOW = "wide text", "bad date", "overflow"
_INT_RANGE = -(1 << 31), (1 << 31) - 1


def _fault(broken: Column, column: str, reason: str) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column"), F.lit(reason).alias("reason")))


def _sales_faults() -> Column:
    """What raw sales values break: dates that don't exist, and repaired amounts that don't fit."""
    raw = "sls_sales", "sls_quantity", "sls_price"
    dates = [_fault(C.is_impossible_date(c), c, BAD_DATE) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    exact = {"sls_sales": C.exact_sales(*raw), "sls_price": C.exact_price(*raw)}
    return F.array(*dates, *[_fault(~value.between(*_INT_RANGE), c, OVERFLOW) for c, value in exact.items()])


def checked_silver(name: str, bronze: DataFrame, as_of: str, width: int) -> DataFrame:
    """The silver table of a source with each row's `faults`."""
    if name == "crm_sales_details":
        silver = silver_sales(bronze, as_of, extra=[_sales_faults().alias("faults")])
    else:
        silver = SILVER_BUILDERS[name](bronze, as_of)
    texts = [f.name for f in silver.schema.fields if isinstance(f.dataType, StringType)]
    faults = F.array(*[_fault(F.char_length(c) > width, c, WIDE_TEXT) for c in texts])
    if "faults" in silver.columns:
        faults = F.concat("faults", faults)
    return silver.withColumn("faults", F.array_compact(faults))


def failing_on_fault(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, but reading one with a fault fails, naming table, column and reason."""
    first = F.col("faults")[0]
    error = F.raise_error(F.concat(F.lit(f"{name}."), first["column"], F.lit(": "), first["reason"]))
    return rows.withColumn("faults", F.when(F.size("faults") > 0, error.cast(rows.schema["faults"].dataType)).otherwise(F.col("faults")))

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

from tallyhouse.sources.schemas import SOURCE_SCHEMAS


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def duckdb_result(source_dir: str, sql: str):
    con = duckdb.connect()
    names = list(SOURCE_SCHEMAS) + ["crm_sales_extract"]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(df, source_dir: str, sql: str):
    cols, expected = duckdb_result(source_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )

"""Descriptions of relations: columns with types and NULL counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_inventory(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type and NULL count.

    All NULL counts come from one aggregate over the relation, unpivoted and
    joined to the schema description.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    long = counts.unpivot([], [f"c{i}" for i in range(len(fields))], "_slot", "null_count")
    described = spark.createDataFrame(
        [(f"c{i}", f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "_slot string, column_name string, ordinal_position int, data_type string",
    )
    return described.join(long, "_slot").select("column_name", "ordinal_position", "data_type", "null_count")

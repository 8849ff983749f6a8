"""CSV extracts read by position into declared types.

The header is skipped, whatever it says, spaces are kept, an empty field is NULL,
and the first row that does not fit the schema fails the read.  Quotes are
ordinary characters unless a quote is named.  CRLF line ends are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, quote: str = "") -> DataFrame:
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", quote)
        .option("escape", quote)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")
        .csv(path)
    )
    if not quote:
        return df
    texts = {f.name for f in schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in df.columns])

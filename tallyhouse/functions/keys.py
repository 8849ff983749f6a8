"""Natural-key matching across sources.

The source systems compare text keys ignoring letter case and trailing
spaces, so joins and partitions on string keys use this normalized form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.cleanse import col_of


def match_key(c) -> Column:
    """The key upper-cased with trailing spaces removed."""
    return F.upper(F.rtrim(col_of(c)))

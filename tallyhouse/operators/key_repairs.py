"""Known keys that are one typo away from a key without a partner.

Two keys one typo apart become equal when a character is left out of one or
both.  So each key is filed under all its forms with one character missing, and
keys meet only where they share a form: the work follows the number of keys, not
that of their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.analytics import key_links, linked_keys


def _forms(keys: DataFrame, key: str, at: str, gone: str) -> DataFrame:
    """Each key whole (`at` is 0), and once without each of its characters."""
    whole = F.struct(F.col(key).alias("form"), F.lit(0).alias(at), F.lit("").alias(gone))
    without = F.transform(
        F.sequence(F.lit(1), F.char_length(key)),
        lambda i: F.struct(
            F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.char_length(key))).alias("form"),
            i.alias(at), F.substring(key, i, F.lit(1)).alias(gone),
        ),
    )
    forms = F.when(F.char_length(key) > 0, F.concat(F.array(whole), without)).otherwise(F.array(whole))
    return keys.select("*", F.explode(forms).alias("_f")).select(*keys.columns, "_f.*")


def one_typo_apart(orphans: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs of `orphan_key` and `known_key` of one `link` with a character inserted, removed or replaced, or two neighbours swapped."""
    a, b = _forms(orphans, "orphan_key", "i", "x"), _forms(known, "known_key", "j", "y").withColumnRenamed("link", "known_link")
    i, j = F.col("i"), F.col("j")
    one_missing = (i == 0) != (j == 0)
    replaced = (i > 0) & (i == j)
    swapped = (i > 0) & (j > 0) & (F.abs(i - j) == 1) & (F.col("x") == F.col("y"))
    # A key has more forms than characters, so their table outgrows the size that Spark expects; dealing both sides keeps it off the driver.
    met = a.join(b.withColumnRenamed("form", "known_form").hint("merge"), (F.col("link") == F.col("known_link")) & (F.col("form") == F.col("known_form")))
    return met.where(one_missing | replaced | swapped).where("orphan_key <> known_key").select("link", "orphan_key", "known_key").distinct()


def suggest_key_repairs(silver, products_dim: DataFrame, products_rows: int | None = None) -> DataFrame:
    """For each link between the sources, the keys without a partner beside the known keys they may be typos of.

    Keys are text, upper-case and without trailing spaces.  `orphan_rows` counts
    the rows that hold the orphan key, and `suggestions` the known keys found for it.
    """
    orphans = known = None
    for link in key_links(silver, products_dim, products_rows):
        name = F.lit(link.name).alias("link")
        lost = linked_keys(link).where("_child is not null and _parent is null")
        lost = lost.select(name, F.col("_child").cast("string").alias("orphan_key"), F.col("_rows").alias("orphan_rows"))
        keys = link.parent.select(link.parent_key.alias("_known")).where("_known is not null").distinct()
        keys = keys.select(name, F.col("_known").cast("string").alias("known_key"))
        orphans = lost if orphans is None else orphans.union(lost)
        known = keys if known is None else known.union(keys)
    pairs = one_typo_apart(orphans.select("link", "orphan_key"), known)
    found = pairs.groupBy("link", "orphan_key").agg(F.collect_list("known_key").alias("known_keys"), F.count("*").alias("suggestions"))
    return orphans.join(found, ["link", "orphan_key"]).select(
        "link", "orphan_key", F.explode("known_keys").alias("suggested_key"), "orphan_rows", "suggestions"
    )

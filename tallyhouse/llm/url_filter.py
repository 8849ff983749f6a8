"""Judging URLs by host rules, and by boosted trees where no rule speaks.

The trees learn from the URLs that the rules decide, on lexical features alone,
so a page can be judged before it is fetched.  Everything is DataFrame
expressions and Spark's own gradient-boosted trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import only

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = (
    "length", "host_length", "host_depth", "path_depth", "digit_share", "hyphens", "parameters", "entropy", "suffix_share",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (ASCII letters only) and the path; both empty without `://`."""
    # Wildcards must match line feeds too: (?s).
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (`host/path`) that fits a URL, or null.

    A rule fits its host and all hosts below it, if the URL's path starts with the rule's.
    """
    def fits(rule: str) -> Column:
        domain, _, start = rule.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in ordered], F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character, from how often each character occurs; 0 for an empty text."""
    n = F.char_length(text)
    characters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    share = lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / n
    return F.coalesce(F.aggregate(characters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))), F.lit(0.0))


def _features(pages: DataFrame) -> DataFrame:
    """`suffix` (the host's last label) and all features but its share of blocked URLs."""
    url = F.coalesce(F.col("url"), F.lit(""))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    digits = F.char_length(F.regexp_replace(url, "[^0-9]", ""))
    return pages.select(
        "*",
        F.element_at(F.split("host", r"\."), -1).alias("suffix"),
        F.char_length(url).cast("double").alias("length"),
        F.char_length("host").cast("double").alias("host_length"),
        count(F.col("host"), r"\.").alias("host_depth"),
        count(F.col("path"), "/").alias("path_depth"),
        F.coalesce(F.try_divide(digits, F.char_length(url)), F.lit(0.0)).alias("digit_share"),
        count(url, "-").alias("hyphens"),
        count(url, "[?&][^?&#]").alias("parameters"),
        entropy(url).alias("entropy"),
    )


def judge(
    pages: DataFrame, rules: dict[str, str], max_labelled: int = 20_000, trees: int = 20, depth: int = 4
) -> DataFrame:
    """Per page `page_id`, `host`, `path`, the `rule` that fits (or null) and the `verdict`, allow or block.

    `rules` maps rules like `example.com/de/` to a verdict.  Where none fits,
    the trees decide; they learn from at most `max_labelled` different URLs that
    rules decide, those that hash lowest.  If these are all of one verdict, or none,
    every other page gets that verdict, or allow.

    Needs `page_id` and `url`; other columns are ignored.  A null URL has an
    empty host and path.  Each row gives one row.
    """
    host, path = host_and_path(F.col("url"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    with_rule = lambda df: df.select("*", host.alias("host"), path.alias("path")).withColumn("rule", rule)
    ruled = with_rule(only(pages, "page_id", "url"))
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), F.lit("")))

    # Copies of a URL hash alike, so one URL could fill the sample.
    urls = ruled.where(verdict.isNotNull()).select("url").distinct()
    labelled = (
        _features(with_rule(urls).withColumn("ruled", verdict))
        .withColumn("blocked", (F.col("ruled") == "block").cast("double"))
        .drop("host", "path")
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_labelled)
        .persist()
    )
    kinds = [r.ruled for r in labelled.select("ruled").distinct().collect()]
    if len(kinds) < 2:
        result = ruled.withColumn("verdict", F.coalesce(verdict, F.lit(kinds[0] if kinds else "allow")))
        return result.select("page_id", "host", "path", "rule", "verdict")

    # As many rows as the sample has suffixes, at most. Adding the overall share steadies rare ones.
    mean = labelled.agg(F.avg("blocked")).first()[0]
    suffixes = labelled.groupBy("suffix").agg(((F.sum("blocked") + 10 * mean) / (F.count("*") + 10)).alias("share"))
    shared = lambda df: df.join(F.broadcast(suffixes), "suffix", "left").withColumn("suffix_share", F.coalesce("share", F.lit(mean)))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    learner = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=1)
    model = learner.fit(vectors.transform(shared(labelled)).select("features", "blocked"))
    featured = _features(ruled.withColumn("ruled", verdict))
    learnt = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return model.transform(vectors.transform(shared(featured))).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict")
    )

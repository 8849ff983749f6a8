"""Customer segments by recency, frequency and spend (RFM) with k-means.

Features are standardized with population statistics.  Spark ML's k-means
(k-means|| initialisation) finds the centres, and grouped means move them until
they rest.  Then customers are assigned, and reassigned if any lies nearer another
segment's mean, so the result is a true k-means fixed point.  Between steps only
the k centres (k x 3 numbers) are kept; customers are written once they rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.storage import materialize, remove_created, source_folder

FEATURES = (("recency_months", "recency_z"), ("total_orders", "frequency_z"), ("total_sales", "monetary_z"))
Z = tuple(z for _, z in FEATURES)


def standardized_rfm(summary: DataFrame) -> DataFrame:
    """Customers with all three features, each as (x - mean) / population stddev (0 when that is 0)."""
    known = summary.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c, _ in FEATURES]))
    stats = known.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{i}") for i, (c, _) in enumerate(FEATURES)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s_{i}") for i, (c, _) in enumerate(FEATURES)],
    ).first()
    cols = [F.col("customer_key")]
    for i, (c, z) in enumerate(FEATURES):
        mean, sd = stats[f"_m_{i}"], stats[f"_s_{i}"]
        if sd is None or sd == 0:
            cols.append(F.lit(0.0).alias(z))
        else:
            cols.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(z))
    return known.select(*cols)


def _sq_distance(center) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(z) - F.lit(float(v))) ** 2 for z, v in zip(Z, center)])


def _nearest(centers: list, current: Column | None) -> Column:
    """Index of the nearest centre; a point moves only for a gain over 1e-9, so Lloyd steps terminate."""
    dists = [_sq_distance(c) for c in centers]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    if current is None:
        return best
    own = F.element_at(F.array(*dists), current + 1)
    return F.when(own <= best_d + 1e-9, current).otherwise(best)


def _discard(df: DataFrame) -> None:
    """Removes an intermediate assignment this job wrote and no longer reads."""
    folder = source_folder(df)
    if folder is not None:
        remove_created(df.sparkSession, folder)


def _settled(points: DataFrame, centers: list, steps: int = 50) -> list:
    """The centres after moving each to its customers' mean, until none moves, one has no customers left, or `steps` are done."""
    for _ in range(steps):
        means = points.groupBy(_nearest(centers, None).alias("segment")).agg(*[F.avg(z).alias(z) for z in Z]).collect()
        if len(means) < len(centers):
            break
        new = [[r[z] for z in Z] for r in sorted(means, key=lambda r: r["segment"])]
        still = all(abs(a - b) < 1e-12 for old, now in zip(centers, new) for a, b in zip(old, now))
        centers = new
        if still:
            break
    return centers


def customer_segments(summary: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    points = materialize(standardized_rfm(summary))
    n = points.count()
    if n == 0:
        return points.withColumn("segment", F.lit(None).cast("int"))
    k = min(k, n)
    vectors = VectorAssembler(inputCols=list(Z), outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centers) == k:
        centers = _settled(points, centers)
    assigned = materialize(points.withColumn("segment", _nearest(centers, None).cast("int")))
    _discard(points)
    while True:
        means = assigned.groupBy("segment").agg(*[F.avg(z).alias(z) for z in Z], F.count("*").alias("size")).collect()
        by_segment = {r["segment"]: [r[z] for z in Z] for r in means}
        empty = [s for s in range(k) if s not in by_segment]
        if empty:
            # The customer farthest from the centre of a segment it shares founds the empty one.
            shared = [r["segment"] for r in means if r["size"] > 1]
            own = reduce(lambda c, r: c.when(F.col("segment") == r["segment"], _sq_distance(by_segment[r["segment"]])), means, F.when(F.lit(False), 0.0))
            far = assigned.where(F.col("segment").isin(shared)).agg(F.max_by("customer_key", F.struct(own, "customer_key")).alias("key")).first()["key"]
            founded = materialize(
                assigned.withColumn("segment", F.when(F.col("customer_key") == far, F.lit(empty[0])).otherwise(F.col("segment")))
            )
            _discard(assigned)
            assigned = founded
            continue
        centers = [by_segment[s] for s in range(k)]
        moved = assigned.withColumn("_next", _nearest(centers, F.col("segment")).cast("int"))
        if moved.where(F.col("_next") != F.col("segment")).isEmpty():
            break
        moved = materialize(moved.drop("segment").withColumnRenamed("_next", "segment"))
        _discard(assigned)
        assigned = moved
    return assigned.select("customer_key", *Z, "segment")

"""Risk segmentation of scored cells with k-means (MLlib), refined to a stable partition.

Features are min-max scaled over gold (a constant feature becomes 0).  MLlib's
k-means|| gives the starting centroids; Lloyd rounds written as DataFrame
aggregations then run until no cell changes segment, so that every cell's segment
mean is its nearest centroid (ties go to the smaller segment) and equal feature
vectors always share a segment.  A segment left empty is reseeded with the cell
farthest from its centroid, so all k segments are used whenever gold has at least k
distinct vectors.  Only the k centroids (k x 6 numbers) reach the driver per round.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.session import ensure_checkpoint_dir

SEGMENT_FEATURES = [
    "fire_count",
    "numero_dias_sem_chuva",
    "risco_fogo",
    "area_desmatamento",
    "area_conservacao",
    "terra_indigena",
]
CELL = "h3_10_id"


def _scaled(gold: DataFrame, features):
    stats = gold.agg(*[F.min(c).alias(f"min_{c}") for c in features], *[F.max(c).alias(f"max_{c}") for c in features]).first()
    lo = {c: float(stats[f"min_{c}"] or 0.0) for c in features}
    hi = {c: float(stats[f"max_{c}"] or 0.0) for c in features}
    cols = []
    for c in features:
        span = hi[c] - lo[c]
        expr = F.lit(0.0) if span == 0 else (F.col(c).cast("double") - F.lit(lo[c])) / F.lit(span)
        cols.append(expr.alias(c))
    return gold.select(CELL, *cols), lo, hi


def _assign(df: DataFrame, centroids, features) -> DataFrame:
    dists = []
    for j, cen in enumerate(centroids):
        d = None
        for c, v in zip(features, cen):
            term = (F.col(c) - F.lit(float(v))) ** 2
            d = term if d is None else d + term
        dists.append(F.struct(d.alias("d"), F.lit(j).alias("s")))
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    return df.withColumn("_best", best).select("*", F.col("_best.s").alias("segment"), F.col("_best.d").alias("_dist")).drop("_best")


def segment_cells(gold: DataFrame, k: int = 4, seed: int = 7):
    """(cells with ``segment`` 0..k-1, centroid table with the scaling).

    Rounds go on until no cell changes its segment.
    """
    spark = gold.sparkSession
    ensure_checkpoint_dir(spark)
    features = SEGMENT_FEATURES
    scaled, lo, hi = _scaled(gold, features)
    scaled = scaled.checkpoint()
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(scaled)
    n_distinct = scaled.select(*features).distinct().limit(k).count()
    kk = max(1, min(k, n_distinct))
    model = KMeans(k=kk, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centroids) < kk:
        centroids.append(list(centroids[-1]))

    cells = scaled.withColumn("_was", F.lit(-1))
    while True:
        assigned = _assign(cells, centroids, features).checkpoint()
        if assigned.where("segment <> _was").isEmpty():
            break
        cells = assigned.select(CELL, *features, F.col("segment").alias("_was"))
        means = {r["segment"]: r for r in assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in features]).collect()}
        empty = [j for j in range(kk) if j not in means]
        if empty:
            far = assigned.orderBy(F.col("_dist").desc(), F.col(CELL).asc()).limit(len(empty)).collect()
            new_centroids = [[means[j][c] for c in features] if j in means else None for j in range(kk)]
            for j, row in zip(empty, far):
                new_centroids[j] = [row[c] for c in features]
            centroids = [c if c is not None else centroids[i] for i, c in enumerate(new_centroids)]
            continue
        centroids = [[float(means[j][c]) for c in features] for j in range(kk)]
    rows = [
        tuple([j] + list(cen) + [lo[c] for c in features] + [hi[c] for c in features])
        for j, cen in enumerate(centroids)
    ]
    schema = (
        "segment int, "
        + ", ".join(f"{c} double" for c in features)
        + ", "
        + ", ".join(f"min_{c} double" for c in features)
        + ", "
        + ", ".join(f"max_{c} double" for c in features)
    )
    centroid_df = spark.createDataFrame(rows, schema)
    return assigned.select(CELL, "segment", *features), centroid_df

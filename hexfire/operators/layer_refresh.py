"""Brings the stored cells of a polygon layer up to a new release, filling only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.operators.polyfill import fill_polygons
from hexfire.session import stored

CELL = "h3_10_id"


def refresh_cells(release: DataFrame, table: str, key: str, partition: str) -> DataFrame:
    """Updates ``table``, the cells of an earlier release of a layer, to those of ``release``.

    ``key`` tells features apart (rows that share it are copies), and ``partition`` is a column that is never
    null, by which the table is laid out.  What each feature looked like is kept in ``<table>_features``, so
    unchanged features are not filled again, and partitions without a change are not written.  The first
    release fills all.  After a stop, the next call finishes the work.

    Returns, per feature of either release, the ``key``, ``change`` (added, removed, changed or unchanged), and
    its number of distinct cells ``cells_before`` and ``cells_after``.
    """
    spark = release.sparkSession
    features = f"{table}_features"
    look = F.sha2(F.to_json(F.struct(*[F.col(c) for c in release.columns]), {"ignoreNullFields": "false"}), 256)
    new = stored(release.select(key, look.alias("look")).groupBy(key).agg(F.min("look").alias("look"), F.count(F.lit(1)).alias("copies")), "release")
    old = _old_features(spark, features, new)
    both = old.select(key, F.struct("look", "copies", "cells").alias("old")).join(new.select(key, F.struct("look", "copies").alias("new")), key, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old.look") != F.col("new.look"), "changed").otherwise("unchanged")
    compared = stored(both.withColumn("change", change), "compared")
    # a feature that now has more or fewer copies looks the same, but has other rows
    moved = compared.where("change != 'unchanged' OR old.copies != new.copies").select(key)
    filled = stored(fill_polygons(release.join(moved, key, "left_semi")).select(*release.columns, CELL), "filled")
    if spark.catalog.tableExists(table):
        catalog.replace_rows(table, moved, filled, partition)
    else:
        filled.write.partitionBy(partition).saveAsTable(table)
    counts = filled.groupBy(key).agg(F.count_distinct(CELL).alias("counted"))
    kept = compared.join(moved.withColumn("moved", F.lit(True)), key, "left").join(counts, key, "left")
    after = F.coalesce(F.when(F.col("moved"), F.col("counted")).otherwise(F.col("old.cells")), F.lit(0))
    result = stored(kept.withColumn("cells_after", after), "refreshed")
    catalog.overwrite(result.where("new IS NOT NULL").select(key, "new.look", "new.copies", F.col("cells_after").alias("cells")), features)
    return result.select(key, "change", F.coalesce("old.cells", F.lit(0)).cast("long").alias("cells_before"), F.col("cells_after").cast("long").alias("cells_after"))


def _old_features(spark: SparkSession, features: str, new: DataFrame) -> DataFrame:
    if spark.catalog.tableExists(features):
        return spark.table(features)
    return new.limit(0).withColumn("cells", F.lit(0).cast("long"))

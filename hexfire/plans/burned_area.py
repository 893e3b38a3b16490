"""Burned-area scars from satellite images, indexed on the grid and compared with fire detections."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from hexfire import catalog
from hexfire.functions.geometry import mercator_to_degrees
from hexfire.operators import gold as G
from hexfire.operators.fires import month_of
from hexfire.operators.polyfill import fill_polygons
from hexfire.sources.shapefile_archives import SCAR_FIELDS, scan_archives
from hexfire.sources.tables import read_table

BRONZE_SCARS = "bronze_shp_area_queimada"
SILVER_SCARS = "silver_h3_area_queimada"
# how coordinate systems that are Web Mercator are called
MERCATOR = r"(?i)(web|pseudo|popular visuali[sz]ation).?mercator|3857"


@arrow_udf(StringType())
def _degrees(geometry: pa.Array) -> pa.Array:
    return pa.array([None if g is None else mercator_to_degrees(g) for g in geometry.to_pylist()], pa.string())


def in_degrees(geometry: str, crs: str) -> Column:
    """WKT in degrees: converted where the name of its coordinate system is one of Web Mercator."""
    projected = F.coalesce(F.col(crs).rlike(MERCATOR), F.lit(False))
    return F.when(projected, _degrees(F.when(projected, F.col(geometry)))).otherwise(F.col(geometry))


def index_scars(archives: DataFrame, namespace: str) -> DataFrame:
    """Stores the scars of zipped shapefiles, and the cells that each burned with the month of its date.

    Scars without a date or a shape burn no cells.  Both tables are replaced; the second one is returned.
    """
    spark = archives.sparkSession
    bronze, silver = (catalog.table_name(namespace, t) for t in (BRONZE_SCARS, SILVER_SCARS))
    catalog.overwrite(scan_archives(archives, SCAR_FIELDS), bronze)
    dated = spark.table(bronze).where("burn_date IS NOT NULL AND geometry IS NOT NULL")
    scars = dated.select("scar_id", month_of(F.col("burn_date")).alias("month"), in_degrees("geometry", "crs").alias("geometry"))
    catalog.overwrite(fill_polygons(scars, keep=["scar_id", "month"]), silver)
    return spark.table(silver)


def compare_months(burned: DataFrame, fires: DataFrame) -> DataFrame:
    """Per month, the distinct cells that each source has and those that both have.

    Both inputs have ``month`` and ``h3_10_id``.
    """
    cells = burned.select("month", G.CELL, F.lit(1).alias("scar"), F.lit(0).alias("fire")).union(fires.select("month", G.CELL, F.lit(0), F.lit(1)))
    found = cells.groupBy("month", G.CELL).agg(F.max("scar").alias("scar"), F.max("fire").alias("fire"))
    return found.groupBy("month").agg(F.sum("scar").alias("burned_cells"), F.sum("fire").alias("fire_cells"), F.sum(F.col("scar") * F.col("fire")).alias("both_cells"))


def burned_area_vs_fires(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """How many cells burned each month by scars, by detections of all biomes, and by both."""
    ns = catalog.ensure_namespace(spark, namespace or catalog.namespace_for(base_dir))
    burned = index_scars(read_table(spark, base_dir, "shapefile_archives"), ns)
    fires = G.index_points(read_table(spark, base_dir, "fire_detections"), columns=["data_hora_gmt"], drop_missing=True)
    return compare_months(burned, fires.withColumn("month", month_of(F.col("data_hora_gmt"))))

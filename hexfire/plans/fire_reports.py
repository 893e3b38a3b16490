"""Fire and layer reports that need no grid: time range, rollups, rankings, feeds, audits.

Each public function takes a session and the folder of raw tables and returns a lazy
DataFrame; library-level helpers take DataFrames so they can run on any input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.operators.bronze_load import BRONZE_FIRES
from hexfire.operators.fires import FIRE_COLUMNS, bronze_fires, month_of, plain_name
from hexfire.operators.outlines import simplify_outlines
from hexfire.sources.tables import read_table


def raw_fires(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fire_detections")


def bronze(spark: SparkSession, base_dir: str, first: str = "2024-01", end: str = "2024-12") -> DataFrame:
    return bronze_fires(raw_fires(spark, base_dir), first, end)


# ---------------------------------------------------------------------------- fires


def time_range(fires: DataFrame) -> DataFrame:
    """Latest and earliest detection time; one row, nulls when there are no fires."""
    return fires.agg(F.max("data_hora_gmt").alias("max_time"), F.min("data_hora_gmt").alias("min_time"))


def fire_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load check: the period covered by the loaded bronze fires."""
    return time_range(bronze(spark, base_dir))


def fires_by_municipality_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fires per municipality code and detection month, with radiative power."""
    return (
        bronze(spark, base_dir)
        .groupBy("municipio_id", month_of(F.col("data_hora_gmt")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("fire_count"),
            F.sum("frp").alias("total_frp"),
            F.max("frp").alias("max_frp"),
        )
    )


def fire_rollup_state_municipality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire counts by state and municipality with state subtotals and a grand total.

    ``level`` tells a subtotal row (1: per state, 2: grand total) from a group whose
    code is null in the data (level 0).
    """
    g = (
        bronze(spark, base_dir)
        .rollup("estado_id", "municipio_id")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("fire_count"),
            F.sum("frp").alias("total_frp"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "estado_id", "municipio_id", "fire_count", "total_frp")


def top_municipalities_by_fire(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k municipality codes with the most bronze fires, ties to the smaller code."""
    counts = (
        bronze(spark, base_dir)
        .where(F.col("municipio_id").isNotNull())
        .groupBy("municipio_id")
        .agg(F.count(F.lit(1)).alias("fire_count"))
    )
    top = counts.orderBy(F.col("fire_count").desc(), F.col("municipio_id").asc()).limit(k)
    w = Window.orderBy(F.col("fire_count").desc(), F.col("municipio_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "municipio_id", "fire_count")


def daily_fire_counts_by_satellite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw detections per GMT day and satellite, with distinct ids, across all biomes."""
    return (
        raw_fires(spark, base_dir)
        .where(F.col("data_hora_gmt").isNotNull())
        .groupBy(F.to_date("data_hora_gmt").alias("day"), "satelite")
        .agg(F.count(F.lit(1)).alias("fire_count"), F.count_distinct("id").alias("distinct_ids"))
    )


def fire_point_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points for the fire map: position, municipality and radiative power."""
    return bronze(spark, base_dir).select("lat", "lon", "municipio", "frp")


def swapped_coordinates(
    fires: DataFrame, lat_min=-34.0, lat_max=6.0, lon_min=-74.0, lon_max=-34.0
) -> DataFrame:
    """Rows outside the country box as given but inside it with lat and lon exchanged."""

    def inside(la, lo):
        return la.between(lat_min, lat_max) & lo.between(lon_min, lon_max)

    lat, lon = F.col("lat"), F.col("lon")
    usable = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return fires.where(usable & ~inside(lat, lon) & inside(lon, lat)).select(
        "id", "source_file", "lat", "lon", lon.alias("fixed_lat"), lat.alias("fixed_lon")
    )


def swapped_coordinate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fire rows whose latitude and longitude look swapped."""
    return swapped_coordinates(raw_fires(spark, base_dir))


def quarantine_reason(lat="lat", lon="lon", ts="data_hora_gmt"):
    """Why a raw fire row cannot be used (first rule that applies), or null."""
    lat, lon, ts = F.col(lat), F.col(lon), F.col(ts)
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = (F.abs(lat) > 90) | (F.abs(lon) > 180)
    return (
        F.when(missing, "missing_coordinate")
        .when(out_of_range, "coordinate_out_of_range")
        .when(ts.isNull(), "missing_time")
    )


def split_quarantine(fires: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, unusable rows with ``reason``); together they are the input."""
    tagged = fires.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def fire_quarantine(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Load usable raw fire rows and set aside unusable ones with a reason.

    Usable rows replace the bronze fire table and unusable rows, with their reason,
    replace ``fire_quarantine`` in the namespace; together they are the input.  Returns
    the quarantined rows.
    """
    ns = catalog.ensure_namespace(spark, namespace or catalog.namespace_for(base_dir))
    good, bad = split_quarantine(raw_fires(spark, base_dir))
    # the layout of the monthly loads, so that a month can be replaced afterwards
    good.write.partitionBy("source_file").mode("overwrite").saveAsTable(catalog.table_name(ns, BRONZE_FIRES))
    catalog.overwrite(bad, catalog.table_name(ns, "fire_quarantine"))
    return spark.table(catalog.table_name(ns, "fire_quarantine")).select(
        "id", "source_file", "lat", "lon", "data_hora_gmt", "reason"
    )


def latest_copy_per_id(fires: DataFrame) -> DataFrame:
    """One row per detection id: the copy from the greatest source file name."""
    cols = [c for c in fires.columns if c != "id"]
    picked = fires.groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("source_file")).alias("_row")
    )
    return picked.select("id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def fire_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw fire rows reduced to one per id, keeping the copy from the latest file."""
    return latest_copy_per_id(raw_fires(spark, base_dir)).select(*FIRE_COLUMNS)


def approx_frp_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile radiative power per reported biome and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error 1/accuracy of n)
    and merges sketches across partitions, so no group is ever sorted whole.
    """
    fires = raw_fires(spark, base_dir)
    frp = F.col("frp")
    q = F.percentile_approx(frp, [0.5, 0.9, 0.99], accuracy)
    g = (
        fires.where(frp.isNotNull() & ~F.isnan(frp) & F.col("data_hora_gmt").isNotNull())
        .groupBy(plain_name(F.col("bioma")).alias("biome"), month_of(F.col("data_hora_gmt")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    )
    return g.select(
        "biome", "month", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# ---------------------------------------------------------------------------- layers


def layer_preview(spark: SparkSession, base_dir: str, layer: str = "indigenous_lands", n: int = 5) -> DataFrame:
    """The first n features of a layer by feature id (a top-n, not a full sort)."""
    df = read_table(spark, base_dir, layer)
    key = df.columns[0]
    return df.orderBy(F.col(key).asc()).limit(n)


def polygon_layer_feed(
    spark: SparkSession, base_dir: str, layer: str = "biomes", category: str = "cod_bioma"
) -> DataFrame:
    """Outlines and the category that colours them, for a polygon map."""
    return read_table(spark, base_dir, layer).select(F.col(category).alias("category"), "geometry")


def deforestation_by_year_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patches and cleared area per detection year and state; repeated patches once."""
    patches = read_table(spark, base_dir, "deforestation_patches")
    per_patch = patches.groupBy("uid", "year", "state").agg(F.first("area_km", ignorenulls=True).alias("area_km"))
    return per_patch.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("patch_count"), F.sum("area_km").alias("area_km")
    )


def map_outlines(spark: SparkSession, base_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Biomes and subdistricts with lighter outlines for web maps; neighbours keep a common border."""
    layers = {"biomes": "cod_bioma", "subdistricts": "cd_subdist"}
    parts = [read_table(spark, base_dir, layer).select(F.lit(layer).alias("layer"), F.col(key).alias("feature_id"), "geometry") for layer, key in layers.items()]
    return simplify_outlines(parts[0].union(parts[1]), "layer", tolerance)

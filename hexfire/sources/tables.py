"""Reading the raw layer tables (Parquet, one table per file in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexfire.session import ensure_package

LAYERS = (
    "fire_detections",
    "fire_files",
    "deforestation_patches",
    "indigenous_lands",
    "conservation_units",
    "biomes",
    "subdistricts",
)

# first column of each polygon layer: its feature id
FEATURE_ID = {
    "indigenous_lands": "gid",
    "conservation_units": "gid",
    "deforestation_patches": "uid",
    "biomes": "cod_bioma",
    "subdistricts": "cd_subdist",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A raw table stored as ``<base_dir>/<name>.parquet``."""
    ensure_package(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")

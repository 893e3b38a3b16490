"""What is known of each municipality's land from all layers together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.operators import gold as G
from hexfire.operators.polyfill import fill_polygons
from hexfire.plans import burned_area, grid_jobs
from hexfire.sources.tables import read_table

STATES = ["protected", "cleared", "burned"]


def land_report(land: DataFrame, fires: DataFrame, **cells: DataFrame) -> DataFrame:
    """Counts the cells of each municipality, and those of them in each state.

    ``land`` has ``cd_mun`` and a cell, ``fires`` a cell for each fire, and ``cells`` a table of cells
    for each of ``STATES``; repeated rows count once, but for fires.  A cell that two municipalities
    claim counts in both.  Land without ``cd_mun`` is left out.
    """
    per_cell = fires.groupBy(G.CELL).agg(F.count(F.lit(1)).alias("fires"))
    known = [per_cell.select(G.CELL, "fires", *[F.lit(False).alias(s) for s in STATES])]
    known += [cells[own].select(G.CELL, F.lit(0).alias("fires"), *[F.lit(s == own).alias(s) for s in STATES]) for own in STATES]
    # one row per cell before the join, however many features, months or fires it has
    states = reduce(DataFrame.union, known).groupBy(G.CELL).agg(F.sum("fires").alias("fires"), *[F.max(s).alias(s) for s in STATES])
    towns = land.select(F.col("cd_mun").cast("string"), G.CELL).where(f"cd_mun IS NOT NULL AND {G.CELL} IS NOT NULL").distinct()
    return (
        towns.join(states, G.CELL, "left")
        .groupBy("cd_mun")
        .agg(
            F.count(F.lit(1)).alias("land_cells"),
            *[F.count_if(s).alias(f"{s}_cells") for s in STATES],
            F.count_if(F.col("protected") & (F.col("cleared") | F.col("burned"))).alias("damaged_protected_cells"),
            F.coalesce(F.sum("fires"), F.lit(0)).cast("bigint").alias("fire_count"),
        )
    )


def municipality_land_report(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """How much land of each municipality is protected, cleared and burned, and the fires on it.

    Stores the scars of the zipped shapefiles and their cells on the way, as ``burned_area.index_scars`` does.
    """
    ns = catalog.ensure_namespace(spark, namespace or catalog.namespace_for(base_dir))
    layer = lambda name: grid_jobs.layer_cell_ids(spark, base_dir, name)
    return land_report(
        fill_polygons(read_table(spark, base_dir, "subdistricts"), keep=["cd_mun"]),
        grid_jobs.fire_cells(spark, base_dir, []),
        protected=layer("indigenous_lands").union(layer("conservation_units")),
        cleared=layer("deforestation_patches"),
        burned=burned_area.index_scars(read_table(spark, base_dir, "shapefile_archives"), ns),
    )

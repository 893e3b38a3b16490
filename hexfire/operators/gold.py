"""From indexed fires and polygon layers to the per-cell profile and the gold scores.

All steps are keyed by the cell id.  Fires and clearings are stacked and summed up per cell.  Protected
land has far more cells than burn, so it is kept as areas of 49 cells with a bit for each: overlapping
features cannot multiply rows, every shuffle is combined map-side, and no layer is broadcast.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hexfire.functions import _hexgrid as grid
from hexfire.functions.cells import cell_parent
from hexfire.functions.scores import critical_score, impact_score

CELL = "h3_10_id"

PROFILE_COLUMNS = [
    CELL,
    "fire_count",
    "area",
    "area_desmatamento",
    "area_conservacao",
    "terra_indigena",
    "numero_dias_sem_chuva",
    "risco_fogo",
]
GOLD_COLUMNS = PROFILE_COLUMNS + ["impact_score", "critical_score"]
# fire columns the scores read
SCORE_INPUTS = ["numero_dias_sem_chuva", "risco_fogo"]


def index_points(
    fires: DataFrame,
    res: int = 10,
    cell_col: str = CELL,
    columns: list[str] | None = None,
    drop_missing: bool = False,
) -> DataFrame:
    """Fire rows plus the cell holding (lon, lat); null for unusable coordinates.

    Runs as one ``mapInArrow`` pass, so the cell is computed exactly once per row even
    when later filters or join keys test it (a scalar UDF would be re-evaluated below
    such filters).  ``columns`` limits the columns carried through (lat and lon are
    always read); ``drop_missing`` drops rows without a cell in the same pass.
    """
    cols = list(columns) if columns is not None else list(fires.columns)
    needed = cols + [c for c in ("lat", "lon") if c not in cols]
    src = fires.select(*needed)
    out_schema = StructType(list(src.schema.fields) + [StructField(cell_col, LongType(), True)])
    keep_idx = [needed.index(c) for c in cols] + [len(needed)]

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lat = batch.column("lat").to_numpy(zero_copy_only=False).astype(np.float64)
            lon = batch.column("lon").to_numpy(zero_copy_only=False).astype(np.float64)
            h = grid.geo_to_cell(lat, lon, res)
            out = batch.append_column(cell_col, pa.array(h, type=pa.int64(), mask=h < 0))
            if drop_missing:
                out = out.filter(pa.array(h >= 0))
            yield out

    indexed = src.mapInArrow(add_cells, out_schema)
    return indexed.select(*[indexed.columns[i] for i in keep_idx])


def non_negative(c: Column) -> Column:
    """The value when it is a non-negative number, else null (NaN and -999 excluded)."""
    d = c.cast("double")
    return F.when(d.isNotNull() & ~F.isnan(d) & (d >= 0), c)


def fires_per_cell(indexed_fires: DataFrame, cell_col: str = CELL) -> DataFrame:
    """One row per cell: fire count, largest non-negative dry days and fire risk."""
    return (
        indexed_fires.where(F.col(cell_col).isNotNull())
        .groupBy(F.col(cell_col).alias(CELL))
        .agg(
            F.count(F.lit(1)).alias("fire_count"),
            F.max(non_negative(F.col("numero_dias_sem_chuva"))).cast("bigint").alias("max_dias_sem_chuva"),
            F.max(non_negative(F.col("risco_fogo"))).cast("double").alias("max_risco_fogo"),
        )
    )


LAYER_FLAGS = ("area_desmatamento", "area_conservacao", "terra_indigena")


def _flagged_cells(layers: tuple[DataFrame, ...]) -> DataFrame:
    """The cells of all layers below each other, each with the flag of its layer set to 1."""
    rows = [
        cells.where(F.col(CELL).isNotNull()).select(CELL, *[F.lit(1 if f == flag else None).cast("int").alias(f) for f in LAYER_FLAGS])
        for cells, flag in zip(layers, LAYER_FLAGS)
    ]
    return reduce(DataFrame.union, rows)


def _area(cell: str = CELL) -> Column:
    """The ancestor two resolutions coarser than a cell of resolution 10."""
    return cell_parent(cell, 8)


def with_flags(cells: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with a 0/1 column for each layer, which tells whether the layer has the row's cell.

    ``layers`` are tables with cells of resolution 10; repeats do not matter.
    """
    # the last two digits of a cell are its place among the 64 bits of its area
    place = F.shiftright(CELL, 15).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    rows = [
        layer.where(F.col(CELL).isNotNull()).select(_area().alias("_area"), *[(bit if f == flag else F.lit(0).cast("long")).alias(f) for f in layers])
        for flag, layer in layers.items()
    ]
    areas = reduce(DataFrame.union, rows).groupBy("_area").agg(*[F.bit_or(f).alias(f) for f in layers])
    found = cells.withColumn("_area", _area()).join(areas.hint("merge"), "_area", "left")
    has = lambda flag: F.coalesce(F.call_function("getbit", F.col(flag), place), F.lit(0)).cast("int")
    return found.select(*cells.columns, *[has(f).alias(f) for f in layers])


def risk_percent(max_risk: Column) -> Column:
    """Fire risk 0..1 as a whole percentage, rounded half up: floor(100 r + 0.5)."""
    return F.floor(max_risk * 100.0 + 0.5).cast("int")


def cell_profile(
    fire_cells: DataFrame,
    deforestation_cells: DataFrame,
    conservation_cells: DataFrame,
    indigenous_cells: DataFrame,
) -> DataFrame:
    """The per-cell view: one row per cell with a fire or a deforestation cell.

    ``fire_cells`` is the output of :func:`fires_per_cell`; the three layers are indexed
    polygon tables (any columns plus the cell id).
    """
    cleared = deforestation_cells.where(F.col(CELL).isNotNull()).select(CELL, F.lit(1).alias("area_desmatamento"))
    measures = [c for c in fire_cells.columns if c != CELL]
    burnt_or_cleared = (
        fire_cells.unionByName(cleared, allowMissingColumns=True)
        .groupBy(CELL)
        .agg(*[F.max(c).alias(c) for c in [*measures, "area_desmatamento"]])
    )
    base = with_flags(burnt_or_cleared, {"area_conservacao": conservation_cells, "terra_indigena": indigenous_cells})
    fire_count = F.coalesce(F.col("fire_count"), F.lit(0)).cast("bigint")
    return base.select(
        F.col(CELL),
        fire_count.alias("fire_count"),
        F.when(fire_count > 0, 1).otherwise(0).cast("int").alias("area"),
        F.coalesce(F.col("area_desmatamento"), F.lit(0)).cast("int").alias("area_desmatamento"),
        "area_conservacao",
        "terra_indigena",
        F.coalesce(F.col("max_dias_sem_chuva"), F.lit(0)).cast("int").alias("numero_dias_sem_chuva"),
        F.coalesce(risk_percent(F.col("max_risco_fogo")), F.lit(0)).cast("int").alias("risco_fogo"),
    )


def cell_scores(profile: DataFrame) -> DataFrame:
    """Profile rows plus impact_score and critical_score (32-bit integers)."""
    return profile.select(
        *PROFILE_COLUMNS,
        impact_score("area_conservacao", "numero_dias_sem_chuva", "terra_indigena").alias("impact_score"),
        critical_score("area", "area_desmatamento", "risco_fogo").alias("critical_score"),
    )


def merge_fire_month(gold: DataFrame, month_fire_cells: DataFrame, layer_flags: DataFrame) -> DataFrame:
    """Gold after adding one more month of fires, without rebuilding from all fires.

    Counts add up; the largest dry days and the rounded risk combine by max (both are
    monotone in the underlying maximum, and 0 stands for none).  Cells new to gold take
    their layer flags from ``layer_flags`` (cell, area_desmatamento, area_conservacao,
    terra_indigena).
    """
    new = month_fire_cells.select(
        F.col(CELL),
        F.col("fire_count").alias("new_count"),
        F.coalesce(F.col("max_dias_sem_chuva"), F.lit(0)).cast("int").alias("new_dias"),
        F.coalesce(risk_percent(F.col("max_risco_fogo")), F.lit(0)).cast("int").alias("new_risco"),
    )
    joined = gold.join(new, on=CELL, how="full_outer").join(
        layer_flags.withColumnsRenamed(
            {
                "area_desmatamento": "l_desm",
                "area_conservacao": "l_cons",
                "terra_indigena": "l_indi",
            }
        ),
        on=CELL,
        how="left",
    )
    fire_count = (F.coalesce(F.col("fire_count"), F.lit(0)) + F.coalesce(F.col("new_count"), F.lit(0))).cast("bigint")
    profile = joined.select(
        F.col(CELL),
        fire_count.alias("fire_count"),
        F.when(fire_count > 0, 1).otherwise(0).cast("int").alias("area"),
        F.coalesce(F.col("area_desmatamento"), F.col("l_desm"), F.lit(0)).cast("int").alias("area_desmatamento"),
        F.coalesce(F.col("area_conservacao"), F.col("l_cons"), F.lit(0)).cast("int").alias("area_conservacao"),
        F.coalesce(F.col("terra_indigena"), F.col("l_indi"), F.lit(0)).cast("int").alias("terra_indigena"),
        F.greatest(
            F.coalesce(F.col("numero_dias_sem_chuva"), F.lit(0)), F.coalesce(F.col("new_dias"), F.lit(0))
        ).cast("int").alias("numero_dias_sem_chuva"),
        F.greatest(F.coalesce(F.col("risco_fogo"), F.lit(0)), F.coalesce(F.col("new_risco"), F.lit(0)))
        .cast("int")
        .alias("risco_fogo"),
    )
    return cell_scores(profile)


def layer_flags(
    deforestation_cells: DataFrame, conservation_cells: DataFrame, indigenous_cells: DataFrame
) -> DataFrame:
    """One row per cell of any layer with its three 0/1 layer flags."""
    layers = _flagged_cells((deforestation_cells, conservation_cells, indigenous_cells))
    return layers.groupBy(CELL).agg(*[F.coalesce(F.max(f), F.lit(0)).cast("int").alias(f) for f in LAYER_FLAGS])

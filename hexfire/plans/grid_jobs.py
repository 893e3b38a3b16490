"""Jobs on the hexagonal grid: silver tables, masks, cell reports, gold and its feeds.

Fires are indexed with an Arrow UDF (point to cell) and polygon layers with the
distributed band fill; everything after that is joins and aggregations keyed by the
cell id.  Spark estimates a layer's cells from the size of its polygons, which is far too little:
joins with them ask for a merge join, so that no layer is broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.functions.cells import cell_centre, cell_label, cell_parent, grid_disk
from hexfire.operators import gold as G
from hexfire.operators.compact_masks import compact
from hexfire.operators.connected import label_tiled_components
from hexfire.operators.fires import month_of
from hexfire.operators.polyfill import (
    fill_polygons,
    geometry_cells,
    geometry_keys,
    outline_cells_of,
    polygon_cell_arrays,
    touching_cells,
)
from hexfire.plans.fire_reports import bronze
from hexfire.operators.spatial_join import fillable as fillable_flag
from hexfire.session import ensure_checkpoint_dir
from hexfire.sources.tables import read_table

CELL = G.CELL

SILVER_FIRES = "silver_h3_queimadas"
SILVER_INDIGENOUS = "silver_h3_terra_indigena_v2"
SILVER_TERRITORY = "silver_h3_terra_indigena"
SILVER_CONSERVATION = "silver_h3_conservation_units"
SILVER_DEFORESTATION = "silver_h3_desmatamento"
SILVER_BIOME = "silver_h3_bioma"
SILVER_SUBDISTRICTS = "silver_h3_subdistritos"
COMPACT_MASKS = "silver_h3_compact_masks"
GOLD = "gold_h3_score"


def _ns(spark: SparkSession, base_dir: str, namespace: str | None) -> str:
    return catalog.ensure_namespace(spark, namespace or catalog.namespace_for(base_dir))


# ---------------------------------------------------------------------------- inputs


FIRE_MEASURES = ["data_hora_gmt", "numero_dias_sem_chuva", "risco_fogo", "frp", "municipio_id"]


def indexed_fires(spark: SparkSession, base_dir: str, first="2024-01", end="2024-12") -> DataFrame:
    """Bronze fires, every column, with their resolution-10 cell (null when unusable)."""
    return G.index_points(bronze(spark, base_dir, first, end))


def fire_cells(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Bronze fires that have a cell: the cell plus a few measure columns."""
    cols = FIRE_MEASURES if columns is None else columns
    return G.index_points(bronze(spark, base_dir), columns=cols, drop_missing=True)


def layer_cell_ids(spark: SparkSession, base_dir: str, layer: str) -> DataFrame:
    """Cells covered by any feature of a layer (one row per distinct geometry and cell).

    Enough for presence flags: no feature columns are joined back to the cells.
    """
    return geometry_cells(read_table(spark, base_dir, layer)).select(CELL)


def layer_cells(spark: SparkSession, base_dir: str, layer: str, keep: list[str] | None = None) -> DataFrame:
    """A polygon layer filled with cells: its columns (or only ``keep``) plus ``h3_10_id``."""
    return fill_polygons(read_table(spark, base_dir, layer), keep=keep)


# ---------------------------------------------------------------------------- silver


def index_fire_points(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Silver fire table: bronze fires plus their cell, replacing an older table."""
    name = catalog.table_name(_ns(spark, base_dir, namespace), SILVER_FIRES)
    catalog.overwrite(indexed_fires(spark, base_dir), name)
    return spark.table(name)


def _index_layer(spark, base_dir, layer, table, namespace):
    name = catalog.table_name(_ns(spark, base_dir, namespace), table)
    catalog.overwrite(layer_cells(spark, base_dir, layer), name)
    return spark.table(name)


def index_indigenous_lands(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Silver indigenous-land cells: one row per feature and covered cell."""
    return _index_layer(spark, base_dir, "indigenous_lands", SILVER_INDIGENOUS, namespace)


def index_conservation_units(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Silver conservation-unit cells: one row per feature and covered cell."""
    return _index_layer(spark, base_dir, "conservation_units", SILVER_CONSERVATION, namespace)


def index_deforestation(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Silver deforestation cells: one row per patch and covered cell (rebuilt)."""
    return _index_layer(spark, base_dir, "deforestation_patches", SILVER_DEFORESTATION, namespace)


def subdistrict_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_polygons(
        read_table(spark, base_dir, "subdistricts"), keep=["cd_subdist", "cd_dist", "cd_mun", "sigla_uf"]
    )


def index_subdistricts(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Silver subdistrict cells: each cell with its subdistrict, municipality and state."""
    name = catalog.table_name(_ns(spark, base_dir, namespace), SILVER_SUBDISTRICTS)
    catalog.overwrite(subdistrict_cells(spark, base_dir), name)
    return spark.table(name)


# the layers of protected land and the column that names an area
PROTECTED_AREAS = {"indigenous_lands": "terrai_cod", "conservation_units": "cd_cnuc"}


def protected_area_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of every indigenous territory and conservation unit: ``layer``, ``area_code`` and the cell, once each."""
    parts = [
        layer_cells(spark, base_dir, layer, [code]).select(F.lit(layer).alias("layer"), F.col(code).cast("string").alias("area_code"), CELL)
        for layer, code in PROTECTED_AREAS.items()
    ]
    return reduce(DataFrame.union, parts).distinct()


def mask_cells(features: DataFrame, column: str, value) -> DataFrame:
    """One-column mask of the cells of the features with column == value (not de-duplicated)."""
    return fill_polygons(features.where(F.col(column) == F.lit(value)), keep=[])


def _mask_name(table: str, code, usual) -> str:
    """Each code has its own mask table; the usual one keeps the plain name."""
    return table if code == usual else f"{table}_{str(code).encode().hex()}"


def territory_mask(
    spark: SparkSession, base_dir: str, terrai_cod: int = 31101, namespace: str | None = None
) -> DataFrame:
    """Cells of one indigenous territory, stored only if its mask table does not exist."""
    name = catalog.table_name(_ns(spark, base_dir, namespace), _mask_name(SILVER_TERRITORY, terrai_cod, 31101))
    catalog.create_if_absent(mask_cells(read_table(spark, base_dir, "indigenous_lands"), "terrai_cod", terrai_cod), name)
    return spark.table(name)


def biome_mask(spark: SparkSession, base_dir: str, cod_bioma: str = "AMZ", namespace: str | None = None) -> DataFrame:
    """Cells of one biome outline, stored only if its mask table does not exist."""
    name = catalog.table_name(_ns(spark, base_dir, namespace), _mask_name(SILVER_BIOME, cod_bioma, "AMZ"))
    catalog.create_if_absent(mask_cells(read_table(spark, base_dir, "biomes"), "cod_bioma", cod_bioma), name)
    return spark.table(name)


def compact_area_masks(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Biomes, indigenous territories and conservation units as cells of mixed resolution, stored.

    Features that share a code are one area.  ``compact_masks.areas_with`` joins cells with the stored table.
    """
    codes = {"biomes": "cod_bioma", "indigenous_lands": "terrai_cod", "conservation_units": "gid"}
    parts = [
        layer_cells(spark, base_dir, layer, [code]).select(F.lit(layer).alias("layer"), F.col(code).cast("string").alias("area_code"), CELL)
        for layer, code in codes.items()
    ]
    name = catalog.table_name(_ns(spark, base_dir, namespace), COMPACT_MASKS)
    catalog.overwrite(compact(reduce(DataFrame.union, parts), ["layer", "area_code"]), name)
    return spark.table(name)


def polygon_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each indigenous land feature with the sorted array of cells whose centre it holds."""
    arrays = polygon_cell_arrays(read_table(spark, base_dir, "indigenous_lands"))
    return arrays.select(
        "gid",
        "terrai_cod",
        "cells",
        F.when(F.col("cells").isNotNull(), F.size("cells")).cast("bigint").alias("cell_count"),
    )


def polygon_touching_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cell each deforestation patch touches, so sub-cell patches are kept."""
    return touching_cells(read_table(spark, base_dir, "deforestation_patches"))


def cell_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Centre latitude and longitude of every cell of the silver fire table."""
    cells = fire_cells(spark, base_dir).select(CELL).distinct()
    return cells.select(CELL, cell_centre(CELL).alias("_c")).select(
        CELL, F.col("_c.lat").alias("center_lat"), F.col("_c.lon").alias("center_lon")
    )


# ---------------------------------------------------------------------------- fire cell reports


def monthly_fires_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fires and radiative power per detection month and cell."""
    return (
        fire_cells(spark, base_dir)
        .groupBy(month_of(F.col("data_hora_gmt")).alias("month"), CELL)
        .agg(F.count(F.lit(1)).alias("fire_count"), F.sum("frp").alias("total_frp"))
    )


def fire_frp_top_cells(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k cells with the greatest total radiative power, ties to the smaller id."""
    per_cell = (
        fire_cells(spark, base_dir)
        .where(F.col("frp").isNotNull())
        .groupBy(CELL)
        .agg(F.sum("frp").alias("total_frp"), F.count(F.lit(1)).alias("fire_count"))
    )
    order = [F.col("total_frp").desc(), F.col(CELL).asc()]
    top = per_cell.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), CELL, "total_frp", "fire_count")


def recurrent_fire_cells(spark: SparkSession, base_dir: str, m: int = 3) -> DataFrame:
    """Cells that burned in at least m different calendar months."""
    return (
        fire_cells(spark, base_dir)
        .groupBy(CELL)
        .agg(
            F.count_distinct(month_of(F.col("data_hora_gmt"))).cast("int").alias("months_with_fire"),
            F.count(F.lit(1)).alias("fire_count"),
            F.min("data_hora_gmt").alias("first_fire"),
            F.max("data_hora_gmt").alias("last_fire"),
        )
        .where(F.col("months_with_fire") >= m)
    )


def neighbourhood_sums(counts: DataFrame, value: str, k: int) -> DataFrame:
    """For each cell of ``counts``, the sum of ``value`` over all cells within distance k.

    Each cell sends its value to every cell of its disk (the disk relation is
    symmetric); sums are combined map-side before the shuffle.
    """
    spread = counts.select(F.explode(grid_disk(CELL, k)).alias("_target"), F.col(value).alias("_v"))
    sums = spread.groupBy("_target").agg(F.sum("_v").alias("_sum"))
    return counts.join(sums.withColumnRenamed("_target", CELL), on=CELL, how="left")


def hotspot_neighbourhood(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """Fires in each burning cell and in all cells within grid distance k of it."""
    own = fire_cells(spark, base_dir).groupBy(CELL).agg(F.count(F.lit(1)).alias("own_count"))
    out = neighbourhood_sums(own, "own_count", k)
    return out.select(CELL, "own_count", F.col("_sum").cast("bigint").alias("disk_count"))


# tile levels (coarse cell resolutions) used to solve fire clusters, fine to coarse;
# a resolution-4 tile holds at most 7**6 cells of resolution 10
CLUSTER_TILE_LEVELS = (4, 2, 0)


def fire_cluster_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's burning cells grouped into clusters of edge-adjacent cells."""
    fires = fire_cells(spark, base_dir).withColumn("month", month_of(F.col("data_hora_gmt")))
    ensure_checkpoint_dir(spark)
    # the burning cells feed the edges, the component rounds and the final counts
    nodes = fires.groupBy("month", CELL).agg(F.count(F.lit(1)).alias("fires")).checkpoint()
    nbrs = nodes.select("month", F.col(CELL).alias("src"), F.explode(grid_disk(CELL, 1)).alias("dst"))
    edges = nbrs.where(F.col("src") != F.col("dst")).join(
        nodes.select("month", F.col(CELL).alias("dst")), on=["month", "dst"], how="inner"
    )
    labels = label_tiled_components(
        nodes.select("month", F.col(CELL).alias("node")),
        edges,
        [lambda c, r=r: cell_parent(c, r) for r in CLUSTER_TILE_LEVELS],
        group_cols=["month"],
    )
    joined = nodes.join(labels.withColumnRenamed("node", CELL), on=["month", CELL])
    # summed and joined back, so that no task needs a whole cluster
    sizes = joined.groupBy("month", "label").agg(
        F.count(F.lit(1)).alias("cluster_cells"), F.sum("fires").cast("bigint").alias("cluster_fires")
    )
    return joined.join(sizes, on=["month", "label"]).select(
        "month", CELL, F.col("label").alias("cluster_id"), "cluster_cells", "cluster_fires"
    )


def approx_distinct_fire_cells(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct burning cells per month, estimated in one pass.

    The sketch keeps few values as they are, so small counts are exact; large ones have a
    relative error of about ``1.04 / sqrt(2 ** lg_k)``.
    """
    fires = fire_cells(spark, base_dir).withColumn("month", month_of(F.col("data_hora_gmt")))
    return fires.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(CELL, F.lit(lg_k))).alias("est_cells"), F.count(F.lit(1)).alias("fire_count")
    )


# ---------------------------------------------------------------------------- layers x fires


def _distinct_cells(df: DataFrame, *cols) -> DataFrame:
    return df.select(*cols, CELL).where(F.col(CELL).isNotNull()).distinct()


def fires_near_deforestation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: bronze fires with a cell, and those on or next to a deforested cell."""
    defo = _distinct_cells(layer_cell_ids(spark, base_dir, "deforestation_patches"))
    near = defo.select(F.explode(grid_disk(CELL, 1)).alias(CELL)).distinct().withColumn("_near", F.lit(1))
    # one row per (month, cell) before the join, so a hot cell is one row, not many
    fires = (
        fire_cells(spark, base_dir, ["data_hora_gmt"])
        .groupBy(month_of(F.col("data_hora_gmt")).alias("month"), CELL)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    tagged = fires.join(near.hint("merge"), on=CELL, how="left")
    return tagged.groupBy("month").agg(
        F.sum("_n").cast("bigint").alias("fires_total"),
        F.coalesce(F.sum(F.when(F.col("_near") == 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("fires_near"),
    )


def deforestation_cells_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleared cells per detection year, and those first cleared that year."""
    cy = _distinct_cells(layer_cells(spark, base_dir, "deforestation_patches", ["year"]), "year")
    cells = cy.groupBy("year").agg(F.count(F.lit(1)).alias("cells"))
    first = cy.groupBy(CELL).agg(F.min("year").alias("year")).groupBy("year").agg(F.count(F.lit(1)).alias("first_cells"))
    out = cells.join(first, on="year", how="left")
    return out.select(F.col("year").cast("int"), "cells", F.coalesce("first_cells", F.lit(0)).cast("bigint").alias("first_cells"))


def deforestation_in_territories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deforested cells inside each indigenous territory per detection year."""
    terr = _distinct_cells(layer_cells(spark, base_dir, "indigenous_lands", ["terrai_cod"]), "terrai_cod")
    defo = _distinct_cells(layer_cells(spark, base_dir, "deforestation_patches", ["year"]), "year")
    return (
        terr.join(defo.hint("merge"), on=CELL)
        .groupBy("terrai_cod", "year")
        .agg(F.count_distinct(CELL).alias("deforested_cells"))
        .select("terrai_cod", F.col("year").cast("int"), "deforested_cells")
    )


def fire_after_deforestation(spark: SparkSession, base_dir: str, fire_year: int = 2024) -> DataFrame:
    """Cells cleared before the fire year that burned in it, with first clearing and fire."""
    defo = (
        _distinct_cells(layer_cells(spark, base_dir, "deforestation_patches", ["year"]), "year")
        .where(F.col("year") < fire_year)
        .groupBy(CELL)
        .agg(F.min("year").cast("int").alias("first_clearing_year"))
    )
    fires = fire_cells(spark, base_dir).groupBy(CELL).agg(
        F.count(F.lit(1)).alias("fire_count"), F.min("data_hora_gmt").alias("first_fire")
    )
    return defo.hint("merge").join(fires, on=CELL).select(CELL, "first_clearing_year", "fire_count", "first_fire")


def fires_in_conservation_units_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze fires inside conservation units per unit category, through grid cells."""
    units = read_table(spark, base_dir, "conservation_units")
    cat_cells = _distinct_cells(fill_polygons(units, keep=["categoria"]), "categoria")
    # fires counted per cell before the join, so a hot cell is one row, not many
    fires = fire_cells(spark, base_dir, []).groupBy(CELL).agg(F.count(F.lit(1)).alias("_n"))
    hits = fires.join(cat_cells.hint("merge"), on=CELL).groupBy("categoria").agg(
        F.sum("_n").alias("fire_count"), F.count(F.lit(1)).alias("distinct_cells")
    )
    cats = units.select("categoria").distinct()
    out = cats.join(hits, on="categoria", how="left")
    return out.select(
        "categoria",
        F.coalesce("fire_count", F.lit(0)).cast("bigint").alias("fire_count"),
        F.coalesce("distinct_cells", F.lit(0)).cast("bigint").alias("distinct_cells"),
    )


def subdistrict_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells claimed by two or more subdistricts (an exact tiling gives none)."""
    return (
        subdistrict_cells(spark, base_dir)
        .groupBy(CELL)
        .agg(F.count_distinct("cd_subdist").alias("cover_count"))
        .where(F.col("cover_count") >= 2)
    )


# ---------------------------------------------------------------------------- gold


def profile_from(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.cell_profile(
        G.fires_per_cell(fire_cells(spark, base_dir)),
        layer_cell_ids(spark, base_dir, "deforestation_patches"),
        layer_cell_ids(spark, base_dir, "conservation_units"),
        layer_cell_ids(spark, base_dir, "indigenous_lands"),
    )


def fires_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per burning cell: fires, largest dry days and highest fire risk."""
    return G.fires_per_cell(fire_cells(spark, base_dir))


def cell_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-cell 360 view for every cell with a fire or deforestation."""
    return profile_from(spark, base_dir)


def gold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold rows computed from the raw tables (not stored)."""
    return G.cell_scores(profile_from(spark, base_dir))


def gold_cell_scores(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Score every cell with a fire or deforestation and create or replace the gold table.

    Registers the two score functions in the namespace, computes the scores with them
    (Spark inlines SQL functions) and returns the stored table.
    """
    from hexfire.functions.scores import register_score_functions

    ns = _ns(spark, base_dir, namespace)
    register_score_functions(spark, ns)
    profile = profile_from(spark, base_dir)
    scored = profile.select(
        *G.PROFILE_COLUMNS,
        F.expr(f"{ns}.impact_score(area_conservacao, numero_dias_sem_chuva, terra_indigena)").alias("impact_score"),
        F.expr(f"{ns}.critical_score(area, area_desmatamento, risco_fogo)").alias("critical_score"),
    )
    name = catalog.table_name(ns, GOLD)
    catalog.overwrite(scored, name)
    return spark.table(name)


def score_extract_of(gold: DataFrame, n: int = 5000) -> DataFrame:
    """The n most critical gold cells in a fixed order, with their rank."""
    order = [F.col("critical_score").desc(), F.col("impact_score").desc(), F.col(CELL).asc()]
    top = gold.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *G.GOLD_COLUMNS)


def score_extract(spark: SparkSession, base_dir: str, n: int = 5000) -> DataFrame:
    """The dashboard's slice of gold: the n most critical cells, in a fixed order."""
    return score_extract_of(gold_scores(spark, base_dir), n)


def hex_map_feed_of(extract: DataFrame) -> DataFrame:
    """Extract rows with labels, cell centres and a map centre taken from the data.

    The extract is bounded (n rows), so the map centre is a window over all of it.
    """
    c = extract.select(CELL, "impact_score", "critical_score", cell_centre(CELL).alias("_c"))
    c = c.select(
        CELL,
        cell_label(CELL).alias("h3_index"),
        "impact_score",
        "critical_score",
        F.col("_c.lat").alias("center_lat"),
        F.col("_c.lon").alias("center_lon"),
    )
    w = Window.partitionBy()
    return c.select(
        "*",
        ((F.min("center_lat").over(w) + F.max("center_lat").over(w)) / 2.0).alias("map_lat"),
        ((F.min("center_lon").over(w) + F.max("center_lon").over(w)) / 2.0).alias("map_lon"),
    )


def hex_map_feed(spark: SparkSession, base_dir: str, n: int = 5000) -> DataFrame:
    """Feed of the hexagon map, from the score extract."""
    return hex_map_feed_of(score_extract(spark, base_dir, n))


def score_scatter_feed(spark: SparkSession, base_dir: str, n: int = 5000) -> DataFrame:
    """Feed of the criticality-versus-impact chart, from the same extract as the map."""
    return score_extract(spark, base_dir, n).select(CELL, "impact_score", "critical_score")


RISK_BANDS = (("low", None, 34), ("medium", 34, 67), ("high", 67, None))


def risk_band(score, bands=RISK_BANDS):
    """Band of a critical score: [lower, upper) limits, in increasing order."""
    expr = None
    for name, lo, hi in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (score >= lo)
        if hi is not None:
            cond = cond & (score < hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gold cell with its band by critical score: low < 34 <= medium < 67 <= high."""
    gold = gold_scores(spark, base_dir)
    return gold.select(CELL, "critical_score", "impact_score", risk_band(F.col("critical_score")).alias("risk_band"))


def coarse_cell_rollup(spark: SparkSession, base_dir: str, res: int = 7) -> DataFrame:
    """Gold scores rolled up to parent cells at a coarser resolution."""
    gold = gold_scores(spark, base_dir)
    return (
        gold.groupBy(cell_parent(CELL, res).alias("parent_id"))
        .agg(
            F.count(F.lit(1)).alias("cell_count"),
            F.sum("fire_count").cast("bigint").alias("fire_count"),
            F.max("critical_score").alias("max_critical_score"),
            F.max("impact_score").alias("max_impact_score"),
            F.avg("critical_score").alias("avg_critical_score"),
        )
    )


def scores_by_subdistrict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold scores per subdistrict, with municipality and state, all subdistricts listed."""
    gold = gold_scores(spark, base_dir)
    sub_cells = subdistrict_cells(spark, base_dir).select("cd_subdist", CELL)
    agg = (
        sub_cells.join(gold.hint("merge"), on=CELL)
        .groupBy("cd_subdist")
        .agg(
            F.count(F.lit(1)).alias("gold_cells"),
            F.sum("fire_count").alias("fire_count"),
            F.max("critical_score").alias("max_critical_score"),
            F.avg("critical_score").alias("avg_critical_score"),
            F.avg("impact_score").alias("avg_impact_score"),
        )
    )
    subs = read_table(spark, base_dir, "subdistricts").select("cd_subdist", "cd_mun", "sigla_uf")
    out = subs.join(agg, on="cd_subdist", how="left")
    return out.select(
        "cd_subdist",
        "cd_mun",
        "sigla_uf",
        F.coalesce("gold_cells", F.lit(0)).cast("bigint").alias("gold_cells"),
        F.coalesce("fire_count", F.lit(0)).cast("bigint").alias("fire_count"),
        F.col("max_critical_score").cast("int"),
        "avg_critical_score",
        "avg_impact_score",
    )


def territory_ring(terr: DataFrame, k: int, outline: DataFrame | None = None) -> DataFrame:
    """Cells within grid distance k of a territory's cells but outside it.

    Only boundary cells (those with a neighbour outside the territory) can reach the
    ring, so the k-disk is taken around boundary candidates alone.  With ``outline``
    (cells the territory outline passes through), the candidates are the territory
    cells within distance 2 of the outline, so the work grows with the perimeter;
    without it, every cell's 1-disk is checked.
    """
    if outline is not None:
        near = outline.select("terrai_cod", F.explode(grid_disk(CELL, 2)).alias(CELL)).distinct()
        boundary = near.join(terr, on=["terrai_cod", CELL], how="left_semi")
    else:
        nbrs = terr.select("terrai_cod", F.col(CELL).alias("_src"), F.explode(grid_disk(CELL, 1)).alias(CELL))
        outside = nbrs.join(terr, on=["terrai_cod", CELL], how="left_anti")
        boundary = outside.select("terrai_cod", F.col("_src").alias(CELL)).distinct()
    return (
        boundary.select("terrai_cod", F.explode(grid_disk(CELL, k)).alias(CELL))
        .distinct()
        .join(terr, on=["terrai_cod", CELL], how="left_anti")
    )


def territory_fire_pressure(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Fires inside each territory and in a ring of cells around it, and cleared cells."""
    lands = read_table(spark, base_dir, "indigenous_lands")
    ensure_checkpoint_dir(spark)
    # the territory cells feed the ring, the inside counts and the clearing counts
    terr = _distinct_cells(fill_polygons(lands, keep=["terrai_cod"]), "terrai_cod").checkpoint()
    ring = territory_ring(terr, k, outline_cells_of(lands, ["terrai_cod"]))
    fires = fire_cells(spark, base_dir).groupBy(CELL).agg(F.count(F.lit(1)).alias("n"))
    defo = _distinct_cells(layer_cell_ids(spark, base_dir, "deforestation_patches")).withColumn("_d", F.lit(1))
    inside = (
        terr.join(fires, on=CELL, how="left")
        .join(defo.hint("merge"), on=CELL, how="left")
        .groupBy("terrai_cod")
        .agg(
            F.count(F.lit(1)).alias("territory_cells"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("fires_inside"),
            F.count("_d").alias("deforested_cells"),
        )
    )
    around = ring.join(fires, on=CELL).groupBy("terrai_cod").agg(F.sum("n").alias("fires_in_ring"))
    out = inside.join(around, on="terrai_cod", how="left")
    return out.select(
        "terrai_cod",
        F.col("territory_cells").cast("bigint"),
        F.col("fires_inside").cast("bigint"),
        F.coalesce("fires_in_ring", F.lit(0)).cast("bigint").alias("fires_in_ring"),
        F.col("deforested_cells").cast("bigint"),
    )


def cell_label_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gold cell with its hexadecimal label and scores, for map tools that key cells by text."""
    return gold_scores(spark, base_dir).select(CELL, cell_label(CELL).alias("h3_index"), "impact_score", "critical_score")


def fire_recurrence_by_territory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months with fire in each burning cell of each indigenous territory, to find chronically burning land.

    A cell counts once for a territory stored as several features, and under each territory that
    claims it.
    """
    territories = _distinct_cells(layer_cells(spark, base_dir, "indigenous_lands", ["terrai_cod"]), "terrai_cod")
    # one row per cell before the join, so a hot cell is one row, not many
    fires = fire_cells(spark, base_dir, ["data_hora_gmt"]).groupBy(CELL).agg(
        F.count_distinct(month_of(F.col("data_hora_gmt"))).cast("int").alias("months_with_fire"),
        F.count(F.lit(1)).alias("fire_count"),
    )
    return territories.hint("merge").join(fires, on=CELL).select("terrai_cod", CELL, "months_with_fire", "fire_count")


def protected_land_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of an indigenous territory and a conservation unit that claim the same cells.

    ``territory_share`` and ``unit_share`` tell how much of each is shared.
    """
    ensure_checkpoint_dir(spark)
    # both sets of cells are counted as a whole and joined with each other
    territories = _distinct_cells(layer_cells(spark, base_dir, "indigenous_lands", ["terrai_cod"]), "terrai_cod").checkpoint()
    units = _distinct_cells(layer_cells(spark, base_dir, "conservation_units", ["gid"]), "gid").checkpoint()
    shared = territories.join(units, on=CELL).groupBy("terrai_cod", "gid").agg(F.count(F.lit(1)).alias("shared_cells"))
    territory_size = territories.groupBy("terrai_cod").agg(F.count(F.lit(1)).alias("_territory"))
    unit_size = units.groupBy("gid").agg(F.count(F.lit(1)).alias("_unit"))
    return shared.join(territory_size, on="terrai_cod").join(unit_size, on="gid").select(
        "terrai_cod",
        "gid",
        "shared_cells",
        (F.col("shared_cells") / F.col("_territory")).alias("territory_share"),
        (F.col("shared_cells") / F.col("_unit")).alias("unit_share"),
    )


def score_history_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell scored separately for every detection month with fires."""
    fires = fire_cells(spark, base_dir).withColumn("month", month_of(F.col("data_hora_gmt")))
    per = fires.groupBy("month", CELL).agg(
        F.count(F.lit(1)).alias("fire_count"),
        F.max(G.non_negative(F.col("numero_dias_sem_chuva"))).alias("_dias"),
        F.max(G.non_negative(F.col("risco_fogo"))).alias("_risk"),
    )
    layers = {
        "area_desmatamento": layer_cell_ids(spark, base_dir, "deforestation_patches"),
        "area_conservacao": layer_cell_ids(spark, base_dir, "conservation_units"),
        "terra_indigena": layer_cell_ids(spark, base_dir, "indigenous_lands"),
    }
    dias = F.coalesce(F.col("_dias"), F.lit(0)).cast("int")
    risco = F.coalesce(G.risk_percent(F.col("_risk")), F.lit(0))
    return G.with_flags(per, layers).select(
        "month",
        CELL,
        "fire_count",
        (F.col("area_conservacao") + dias + F.col("terra_indigena")).cast("int").alias("impact_score"),
        (F.lit(1) + F.col("area_desmatamento") + risco).cast("int").alias("critical_score"),
    )


def deforestation_patch_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per deforestation patch: cells by the centre rule and by the touching rule.

    Patches smaller than a cell often hold no cell centre and so vanish from the silver
    table and from the gold deforestation flag; ``vanishes`` marks them, and
    ``touching_cells`` shows how many cells the touching rule would keep.  One row per
    distinct patch (repeated rows count once); patches with unusable geometry are left
    out.
    """
    patches = read_table(spark, base_dir, "deforestation_patches")
    keyed = patches.select("uid", "year", "area_km", *geometry_keys("geometry"), fillable_flag("geometry").alias("_ok"))
    keyed = keyed.where(F.col("_ok")).dropDuplicates(["uid"]).drop("_ok")
    centre = geometry_cells(patches).groupBy("_gk1", "_gk2").agg(F.count(F.lit(1)).alias("centre_cells"))
    touch = (
        touching_cells(patches.select("uid", "geometry"))
        .select("uid", CELL)
        .distinct()
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("touching_cells"))
    )
    out = keyed.join(centre, on=["_gk1", "_gk2"], how="left").join(touch, on="uid", how="left")
    centre_n = F.coalesce(F.col("centre_cells"), F.lit(0)).cast("bigint")
    return out.select(
        "uid",
        "year",
        "area_km",
        centre_n.alias("centre_cells"),
        F.coalesce(F.col("touching_cells"), F.lit(0)).cast("bigint").alias("touching_cells"),
        (centre_n == 0).alias("vanishes"),
    )


def regional_score_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold scores rolled up by state, municipality and subdistrict, with subtotals.

    ``level`` 0 is a subdistrict, 1 a municipality subtotal, 2 a state subtotal and 3
    the grand total; a null code in the data is a group of its own, told apart from a
    subtotal by ``level``.  Each gold cell counts in the subdistrict holding its centre, and
    cells outside the mesh in a group with null codes, so the grand total is all of gold.
    """
    gold = gold_scores(spark, base_dir)
    sub_cells = subdistrict_cells(spark, base_dir).select("sigla_uf", "cd_mun", "cd_subdist", CELL)
    joined = gold.join(sub_cells.hint("merge"), on=CELL, how="left")
    g = joined.rollup("sigla_uf", "cd_mun", "cd_subdist").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("gold_cells"),
        F.sum("fire_count").cast("bigint").alias("fire_count"),
        F.max("critical_score").alias("max_critical_score"),
        F.avg("critical_score").alias("avg_critical_score"),
        F.avg("impact_score").alias("avg_impact_score"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return g.select(
        level.cast("int").alias("level"),
        "sigla_uf",
        "cd_mun",
        "cd_subdist",
        "gold_cells",
        "fire_count",
        "max_critical_score",
        "avg_critical_score",
        "avg_impact_score",
    )

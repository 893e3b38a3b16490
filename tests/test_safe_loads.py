"""Loads, upserts and masks neither lose nor double rows; shapes with islands; totals that include all cells."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.functions.geometry import invalid_reason
from hexfire.plans import grid_jobs
from hexfire.sources.shapefile import polygon_wkt

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
HEADER = "id,lat,lon,data_hora_gmt,satelite,pais,estado,municipio,pais_id,estado_id,municipio_id,numero_dias_sem_chuva,precipitacao,risco_fogo,bioma,frp\n"


def month_file(folder, month, lat="-3.5", age_days=0):
    """A file with one made-up detection, last changed some days ago."""
    path = folder / f"focos_mensal_br_{month}.csv"
    path.write_text(HEADER + f"d{month},{lat},-60.1,2024-01-05 10:00:00,S1,Brasil,AM,X,33,13,1,3.0,0.1,0.5,Amazônia,1.5\n", encoding="utf-8")
    changed = path.stat().st_mtime - 86400 * age_days
    os.utime(path, (changed, changed))


def test_upserts_match_null_keys_and_whole_tables_are_not_replaced(spark):
    catalog.ensure_namespace(spark, "null_keys")
    for n in (1, 2):
        catalog.upsert(spark.createDataFrame([("a", None, n), ("a", 5, n)], "day string, code long, n int"), "null_keys.t", ["day", "code"])
    assert sorted((str(r.code), r.n) for r in spark.table("null_keys.t").collect()) == [("5", 2), ("None", 2)]
    catalog.overwrite(spark.range(3), "null_keys.plain")
    with pytest.raises(ValueError):
        catalog.overwrite_partitions(spark.range(1), "null_keys.plain")


def test_upserts_leave_one_file_for_each_bucket(spark):
    catalog.ensure_namespace(spark, "few_files")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in a stream, where tasks are not merged
    try:
        for n in (1, 2):
            catalog.upsert(spark.range(2000).withColumn("n", F.lit(n)), "few_files.t", ["id"])
            table = spark.table("few_files.t")
            assert len(table.inputFiles()) == catalog.UPSERT_BUCKETS
            assert table.groupBy("n").count().collect() == [(n, 2000)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_masks_follow_their_code(spark):
    cells = lambda df: {r[0] for r in df.collect()}
    usual = cells(grid_jobs.territory_mask(spark, SF, namespace="masks"))
    assert usual and not cells(grid_jobs.territory_mask(spark, SF, 99999, namespace="masks"))
    assert cells(grid_jobs.territory_mask(spark, SF, namespace="masks")) == usual
    amazon, savanna = (cells(grid_jobs.biome_mask(spark, SF, code, namespace="masks")) for code in ("AMZ", "CER"))
    assert amazon and savanna and not amazon & savanna


def test_a_hole_goes_to_the_smallest_shell_around_it():
    square = lambda low, high: [(low, low), (low, high), (high, high), (high, low), (low, low)]
    wkt = polygon_wkt([square(0, 9), square(2, 7), square(1, 8)[::-1], square(3, 6)[::-1]])
    outer, island = wkt.removeprefix("MULTIPOLYGON (").split(")), ((")
    assert outer.count("(") == 3 and "1.0 1.0" in outer and "3.0 3.0" in island


def test_lines_with_half_a_point_are_malformed():
    assert invalid_reason("LINESTRING (0 0, 1)") == "malformed"
    assert invalid_reason("LINESTRING (0 0, 1 1)") == "not_polygon"


def test_the_grand_total_is_all_of_gold(spark):
    total = grid_jobs.regional_score_rollup(spark, SF).where("level = 3").first()
    gold = grid_jobs.gold_scores(spark, SF).agg(F.count("*").alias("cells"), F.sum("fire_count").alias("fires")).first()
    assert (total.gold_cells, total.fire_count) == (gold.cells, gold.fires)

"""Laws of the fire reports that hold whatever the data."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import data
from hexfire import catalog
from hexfire.plans import fire_reports


def test_quarantine_and_loaded_rows_are_the_input(spark):
    base = data("odd")
    ns = catalog.ensure_namespace(spark, "quarantine_law")
    bad = fire_reports.fire_quarantine(spark, base, namespace=ns)
    good = spark.table(f"{ns}.bronze_shp_queimadas")
    raw = spark.read.parquet(f"{base}/fire_detections.parquet")
    key = ["id", "source_file", "lat", "lon", "data_hora_gmt"]

    def bag(df):
        return Counter(tuple(str(v) for v in r) for r in df.select(*key).collect())

    assert bag(good) + bag(bad) == bag(raw)
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "missing_coordinate",
        "coordinate_out_of_range",
        "missing_time",
    }


def test_rollup_levels_add_up(spark):
    roll = fire_reports.fire_rollup_state_municipality(spark, data("sf0.01"))
    totals = {r["level"]: r["n"] for r in roll.groupBy("level").agg(F.sum("fire_count").alias("n")).collect()}
    assert totals[0] == totals[1] == totals[2]


def test_regional_rollup_levels_add_up(spark):
    from hexfire.plans import grid_jobs

    base = data("sf0.01")
    roll = grid_jobs.regional_score_rollup(spark, base)
    totals = {r["level"]: r["n"] for r in roll.groupBy("level").agg(F.sum("gold_cells").alias("n")).collect()}
    assert totals[0] == totals[1] == totals[2] == totals[3]
    by_sub = {r["cd_subdist"]: r["gold_cells"] for r in roll.where("level = 0").collect()}
    direct = {
        r["cd_subdist"]: r["gold_cells"]
        for r in grid_jobs.scores_by_subdistrict(spark, base).where("gold_cells > 0").collect()
    }
    outside = by_sub.pop(None)  # cells beyond the mesh; test_safe_loads compares the total with gold
    assert outside == totals[3] - sum(direct.values())
    assert by_sub == direct

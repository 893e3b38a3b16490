"""Plan-level checks: unique keys, filters pushed into the scan, pruned columns."""

import contextlib
import io

from pyspark.sql import functions as F

from conftest import data
from hexfire.plans import grid_jobs


def test_gold_has_one_row_per_cell_on_odd_rows(spark):
    gold = grid_jobs.gold_scores(spark, data("odd"))
    assert gold.count() == gold.select("h3_10_id").distinct().count()
    assert gold.where(F.col("h3_10_id").isNull()).count() == 0


def test_bronze_filters_reach_the_scan(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        grid_jobs.fire_cells(spark, data("sf0.001"), ["frp"]).explain("formatted")
    plan = out.getvalue()
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert any("EqualTo(bioma" in line and "In(source_file" in line for line in pushed)
    # only the columns the job needs are read
    assert read and all("municipio" not in line and "satelite" not in line for line in read)

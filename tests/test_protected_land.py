"""Overlaps and recurring fires on protected land from small made-up tables, labels, and interrupted merges."""

import datetime as dt
import os

import pytest

from hexfire import catalog
from hexfire.functions.cells import cell_of
from hexfire.plans import grid_jobs
from pyspark.sql import functions as F

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def box(west, south, east, north):
    return f"POLYGON (({west} {south}, {west} {north}, {east} {north}, {east} {south}, {west} {south}))"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A territory in two features, a unit over its eastern half (stored twice) and one far away."""
    path = str(tmp_path_factory.mktemp("land"))
    lands = [(1, 10, box(-60.00, -6, -59.99, -5.99)), (2, 10, box(-59.99, -6, -59.98, -5.99)), (3, 11, None)]
    spark.createDataFrame(lands, "gid long, terrai_cod long, geometry string").write.parquet(f"{path}/indigenous_lands.parquet")
    units = [(5, box(-59.99, -6, -59.98, -5.99))] * 2 + [(6, box(-50, -6, -49.99, -5.99))]
    spark.createDataFrame(units, "gid long, geometry string").write.parquet(f"{path}/conservation_units.parquet")
    schema = spark.read.parquet(f"{SF}/fire_detections.parquet").schema
    fires = []
    for lon, day in ((-59.985, "2024-03-01"), (-59.985, "2024-03-30"), (-59.985, "2023-12-31"), (-59.5, "2024-03-01")):
        row = dict.fromkeys(schema.names) | {"id": "made up", "lat": -5.995, "lon": lon, "bioma": "Amazônia", "source_file": "focos_mensal_br_202403.csv"}
        fires.append(tuple((row | {"data_hora_gmt": dt.datetime.fromisoformat(day)}).values()))
    spark.createDataFrame(fires, schema).write.parquet(f"{path}/fire_detections.parquet")
    return path


def test_overlaps_count_shared_cells_once(spark, folder):
    (row,) = grid_jobs.protected_land_overlaps(spark, folder).collect()
    assert (row.terrai_cod, row.gid, row.unit_share) == (10, 5, 1.0)
    assert row.shared_cells > 50 and 0.45 < row.territory_share < 0.55


def test_months_with_fire_in_a_territory(spark, folder):
    (row,) = grid_jobs.fire_recurrence_by_territory(spark, folder).collect()
    cell = spark.range(1).select(cell_of(F.lit(-59.985), F.lit(-5.995), 10)).first()[0]
    assert tuple(row) == (10, cell, 2, 3)


def test_labels_are_the_cells_in_hexadecimal(spark):
    rows = grid_jobs.cell_label_feed(spark, SF).collect()
    assert rows and all(f"{r.h3_10_id:X}" == r.h3_index for r in rows)

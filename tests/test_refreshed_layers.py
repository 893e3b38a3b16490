"""Compact masks, published versions and partial updates against whole rebuilds."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexfire import catalog
from hexfire.functions import _hexgrid as grid
from hexfire.operators.compact_masks import areas_with, compact
from hexfire.operators.layer_refresh import refresh_cells
from hexfire.operators.polyfill import fill_polygons
from hexfire.plans import grid_jobs

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plain_compact(cells):
    """Replaces full families of siblings, level by level."""
    out, level = set(), set(cells)
    for res in range(10, 0, -1):
        parents = Counter(grid.cell_to_parent(np.array(sorted(level)), res - 1).tolist()) if level else {}
        size = {p: 6 if grid.BC_IS_PENT[p >> 45 & 127] and not (p >> 3 * (16 - res) & ((1 << 3 * (res - 1)) - 1)) else 7 for p in parents}
        full = {p for p, n in parents.items() if n == size[p]}
        out |= {(c, res) for c in level if int(grid.cell_to_parent(np.array([c]), res - 1)[0]) not in full}
        level = full
    return out | {(c, 0) for c in level}


def test_compact_sets_cover_the_same_cells(spark):
    centre = grid.geo_to_cell(np.array([-6.5]), np.array([-62.0]), 10)
    areas = {"disk": set(grid.grid_disk(centre, 12).ravel().tolist()), "one": {int(centre[0])}}
    rows = [(a, c, "x") for a, cells in areas.items() for c in cells] * 2 + [("none", None, "x")]
    table = spark.createDataFrame(rows, "area string, h3_10_id long, resolution string")
    masks = compact(table, ["area"])
    got = {}
    for r in masks.collect():
        got.setdefault(r.area, set()).add((r.cell_id, r.resolution))
    assert got == {a: plain_compact(cells) for a, cells in areas.items()}
    assert len(got["disk"]) < len(areas["disk"]) / 2
    near = spark.createDataFrame([(c,) for c in grid.grid_disk(centre, 14).ravel().tolist()], "h3_10_id long")
    assert {(r.area, r.h3_10_id) for r in areas_with(near, masks).collect()} == {(a, c) for a, cells in areas.items() for c in cells}


def test_stored_masks_of_all_areas(spark):
    masks = grid_jobs.compact_area_masks(spark, SF, "compact")
    lands = grid_jobs.layer_cells(spark, SF, "indigenous_lands", ["terrai_cod"]).select(F.col("terrai_cod").cast("string").alias("area_code"), "h3_10_id").distinct()
    found = areas_with(lands.select("h3_10_id").distinct(), masks.where("layer = 'indigenous_lands'")).select("area_code", "h3_10_id")
    assert found.exceptAll(lands).count() == lands.exceptAll(found).count() == 0
    assert masks.where("layer = 'biomes' AND resolution < 10").count() > 0


def test_readers_see_whole_versions_only(spark):
    catalog.ensure_namespace(spark, "versions")
    name = "versions.gold"
    first = catalog.publish(spark.range(5), name)
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        catalog.publish(broken, name)
    assert spark.table(name).count() == 5
    # a rebuild may read the version that it replaces
    second = catalog.publish(spark.table(name).union(spark.table(name)), name)
    assert (spark.table(name).count(), spark.table(first).count()) == (10, 5)
    assert catalog.versions(spark, name) == [first, second]
    catalog.make_current(spark, name, first)
    assert spark.table(name).count() == 5


def square(x, size=0.01):
    return f"POLYGON (({x} -6, {x} {-6 + size}, {x + size} {-6 + size}, {x + size} -6, {x} -6))"


def test_a_new_release_fills_only_changed_features(spark):
    schema = "uid long, year int, state string, geometry string"
    one = [(1, 2020, "AM", square(-62)), (2, 2020, None, square(-61)), (3, 2021, "AM", None), (4, 2022, "PA", square(-60)), (4, 2022, "PA", square(-60)), (7, 2023, "PA", square(-59))]
    two = [(1, 2020, "AM", square(-62)), (2, 2020, "AM", square(-61)), (3, 2021, "AM", square(-60.5)), (4, 2022, "PA", square(-60)), (5, 2024, "PA", square(-58, 1e-5))]
    catalog.ensure_namespace(spark, "refresh")
    files = lambda year: {r[0] for r in spark.table("refresh.cells").where(F.col("year") == year).select("_metadata.file_path").distinct().collect()}
    for release in (one, two, two):
        rows = spark.createDataFrame(release, schema)
        kept = files(2022) if release is two else None
        changes = {r.uid: (r.change, r.cells_before > 0, r.cells_after > 0) for r in refresh_cells(rows, "refresh.cells", "uid", "year").collect()}
        whole = fill_polygons(rows)
        found = spark.table("refresh.cells").select(*whole.columns)
        assert found.exceptAll(whole).count() == whole.exceptAll(found).count() == 0
        if release is one:
            assert {c for c, _, _ in changes.values()} == {"added"}
            first = changes
        elif first:
            assert changes == {
                1: ("unchanged", True, True), 2: ("changed", True, True), 3: ("changed", False, True),
                4: ("unchanged", True, True), 5: ("added", False, False), 7: ("removed", True, False),
            }
            first = None
        else:
            assert {c for c, _, _ in changes.values()} == {"unchanged"} and files(2022) == kept

"""The land report counted by hand on made-up cells, and against plain sets on a small folder."""

import os
from collections import Counter

from hexfire.plans import burned_area, grid_jobs
from hexfire.plans.land_report import land_report, municipality_land_report
from hexfire.sources.tables import read_table


def test_cells_count_once_and_fires_each_time(spark):
    cells = lambda *ids: spark.createDataFrame([(i,) for i in ids], "h3_10_id long")
    # cell 4 lies in two towns, cell 9 in none; town c has nothing on it
    land = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 4), ("b", 5), ("c", 6), (None, 7), ("d", None)], "cd_mun string, h3_10_id long")
    states = {"protected": cells(1, 1, 2, 4, 9), "cleared": cells(2, 3, 3), "burned": cells(4, 5, 2, None)}
    got = land_report(land, cells(1, 1, 1, 4, 9, 7), **states)
    assert got.columns == ["cd_mun", "land_cells", "protected_cells", "cleared_cells", "burned_cells", "damaged_protected_cells", "fire_count"]
    assert sorted(map(tuple, got.collect())) == [("a", 4, 3, 2, 2, 2, 4), ("b", 2, 1, 0, 2, 1, 1), ("c", 1, 0, 0, 0, 0, 0)]
    assert land_report(land.limit(0), cells(1), **states).count() == 0


def test_report_agrees_with_sets_of_the_stored_layers(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r.cd_mun: tuple(r)[1:] for r in municipality_land_report(spark, folder, "land_report").collect()}
    ids = lambda df: {r[0] for r in df.select("h3_10_id").distinct().toLocalIterator()}
    protected = ids(grid_jobs.index_indigenous_lands(spark, folder, "land_report")) | ids(grid_jobs.index_conservation_units(spark, folder, "land_report"))
    cleared = ids(grid_jobs.index_deforestation(spark, folder, "land_report"))
    burned = ids(burned_area.index_scars(read_table(spark, folder, "shapefile_archives"), "land_report"))
    fires = Counter(r[0] for r in grid_jobs.index_fire_points(spark, folder, "land_report").select("h3_10_id").collect())
    # only cells on which something is known are fetched: the land itself is counted by Spark
    land = grid_jobs.index_subdistricts(spark, folder, "land_report").select("cd_mun", "h3_10_id").distinct()
    sizes = {r.cd_mun: r["count"] for r in land.groupBy("cd_mun").count().collect()}
    known = spark.createDataFrame([(c,) for c in protected | cleared | burned | {c for c in fires if c}], "h3_10_id long")
    own = {}
    for r in land.join(known, "h3_10_id").collect():
        own.setdefault(r.cd_mun, set()).add(r.h3_10_id)
    assert got and any(v[-1] for v in got.values())
    for town, size in sizes.items():
        c = own.get(town, set())
        assert got.pop(town) == (size, len(c & protected), len(c & cleared), len(c & burned), len(c & protected & (cleared | burned)), sum(fires[x] for x in c))
    assert not got

"""Scars in each coordinate system burn the same cells; risk of next month uses earlier months only."""

import datetime as dt
import math

import numpy as np

from hexfire.functions import _hexgrid as grid
from hexfire.functions.geometry import EARTH_RADIUS, mercator_to_degrees
from hexfire.operators.fire_risk import fit_risk, forecast
from hexfire.operators.polyfill import fill_polygons
from hexfire.plans.burned_area import compare_months, in_degrees

RING = [(-62.0, -6.5), (-62.0, -6.49), (-61.99, -6.49), (-61.99, -6.5), (-62.0, -6.5)]


def wkt(points):
    return "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in points) + "))"


def metres(lon, lat):
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.asinh(math.tan(math.radians(lat)))


def test_scars_in_metres_and_degrees_burn_the_same_cells(spark):
    projected = wkt([metres(*p) for p in RING])
    assert mercator_to_degrees("POLYGON ((0 0, 1e-3 -2.5E+1, 0 0))").startswith("POLYGON ((0.0000000 0.0000000, ")
    rows = [(1, wkt(RING), "GCS_SIRGAS_2000"), (2, projected, "WGS_1984_Web_Mercator_Auxiliary_Sphere"), (3, projected, "WGS 84 / Pseudo-Mercator"), (4, wkt(RING), None), (5, None, "Web Mercator")]
    scars = spark.createDataFrame(rows, "scar_id int, geometry string, crs string").withColumn("geometry", in_degrees("geometry", "crs"))
    cells = {}
    for r in fill_polygons(scars, keep=["scar_id"]).collect():
        cells.setdefault(r.scar_id, set()).add(r.h3_10_id)
    assert set(cells) == {1, 2, 3, 4} and len(cells[1]) > 50
    assert cells[1] == cells[2] == cells[3] == cells[4]


def test_months_count_cells_once(spark):
    may, june, july = (dt.date(2024, m, 1) for m in (5, 6, 7))
    table = lambda rows: spark.createDataFrame(rows, "month date, h3_10_id long")
    got = compare_months(table([(may, 1), (may, 1), (may, 2), (june, 3)]), table([(may, 2), (may, 2), (june, 1), (july, 1)]))
    assert sorted(map(tuple, got.collect())) == [(may, 2, 1, 1), (june, 1, 1, 0), (july, 0, 1, 0)]


def burning(later):
    """Made-up months: areas far apart, of which the even ones burn every month and the odd ones burned once."""
    areas = grid.geo_to_cell(-3.0 - 0.5 * np.arange(12), np.full(12, -60.0), 7).tolist()
    rows = [(a, dt.date(2024, m, 1), 1) for k, a in enumerate(areas) for m in range(1, 7) if k % 2 == 0 or m == 1 + k // 4]
    odd = [(a, dt.date(2024, 1, 1), 40) for a in areas[1::2]]
    return rows + odd + [(areas[k], dt.date(2024, 7, 1), n) for k, n in later.items()]


def test_risk_is_learned_from_earlier_months_only(spark):
    target, risks = dt.date(2024, 7, 1), []
    for later in ({0: 1, 2: 1}, {1: 500, 3: 9, 5: 9}):
        monthly = spark.createDataFrame(burning(later), "h3_7_id long, month date, fires long").groupBy("h3_7_id", "month").sum("fires").withColumnRenamed("sum(fires)", "fires")
        rows = forecast(monthly, target, fit_risk(monthly, target)).collect()
        assert sum(r.burned for r in rows) == len(later) and all(0 <= r.fire_risk <= 1 for r in rows)
        risks.append({r.h3_7_id: round(r.fire_risk, 9) for r in rows})
    assert risks[0] == risks[1]
    steady = {a for a, month, _ in burning({}) if month == dt.date(2024, 6, 1)}
    # areas that burn every month rank before those with one month of many fires
    assert min(risks[0][a] for a in steady) > max(r for a, r in risks[0].items() if a not in steady)


def test_risk_without_anything_to_learn_from(spark):
    monthly = spark.createDataFrame([(0x871EC0000FFFFFF, dt.date(2024, 1, 1), 3)], "h3_7_id long, month date, fires long")
    assert fit_risk(monthly, dt.date(2024, 2, 1)) is None
    assert [(r.fires_before, r.burned, r.fire_risk) for r in forecast(monthly, dt.date(2024, 2, 1), None).collect()] == [(3, 0, 0.75)]
    assert forecast(monthly.limit(0), dt.date(2024, 2, 1), fit_risk(monthly.limit(0), dt.date(2024, 2, 1))).count() == 0

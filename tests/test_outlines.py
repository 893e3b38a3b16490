"""Lighter outlines stay near the old ones, fit their neighbours and never cross themselves."""

import os
from collections import Counter

import numpy as np
import pytest

from hexfire.functions.geometry import polygon_parts
from hexfire.operators.outlines import simplify_outlines
from hexfire.plans.fire_reports import map_outlines

FOLDER = os.environ["TEST_DATA_DIR"]


def edges(text):
    return [(tuple(a), tuple(b)) for part in polygon_parts(text) for r in part for a, b in zip(r.tolist(), r.tolist()[1:])]


def farthest(text, other):
    """The greatest distance of points along one outline from the other outline."""
    a, b = (np.array(x) for x in zip(*edges(text)))
    c, d = (np.array(x) for x in zip(*edges(other)))
    t = np.linspace(0, 1, 6)[:, None, None]
    points, way = (a + t * (b - a)).reshape(-1, 2), d - c
    worst = 0.0
    for p in points:
        s = np.clip(((p - c) * way).sum(1) / (way * way).sum(1), 0, 1)
        worst = max(worst, np.hypot(*(p - c - s[:, None] * way).T).min())
    return worst


def crosses(text):
    """Whether any two edges of an outline have a common point other than a common end, by plain comparison."""
    e = edges(text)
    side = lambda p, q, r: round((q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0]), 15)
    between = lambda p, q, r: side(p, q, r) == 0 and min(p, q) < r < max(p, q)
    for k, (a, b) in enumerate(e):
        for c, d in e[:k]:
            if side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0:
                return True
            if between(a, b, c) or between(a, b, d) or between(c, d, a) or between(c, d, b) or {a, b} == {c, d}:
                return True
    return False


def check(old, new, tolerance):
    """``old`` and ``new`` map features of one layer to their outlines."""
    for key, text in new.items():
        assert [len(p) for p in polygon_parts(text)] == [len(p) for p in polygon_parts(old[key])]
        assert farthest(text, old[key]) <= tolerance and farthest(old[key], text) <= tolerance
        assert not crosses(text)
    # edges that had a counterpart in another feature still have one, and no others do
    (old_shared, old_lone), (new_shared, new_lone) = borders(old), borders(new)
    assert new_shared <= old_shared and new_lone <= old_lone


def borders(layer):
    """The ends of edges that a neighbour has too, the other way round, and of all other edges."""
    found = {e for text in layer.values() for e in edges(text)}
    ends = lambda some: {p for e in some for p in e}
    return ends(e for e in found if e[::-1] in found), ends(e for e in found if e[::-1] not in found)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_given_layers_become_light(spark, scale):
    new = map_outlines(spark, os.path.join(FOLDER, scale)).collect()
    for layer, key in (("biomes", "cod_bioma"), ("subdistricts", "cd_subdist")):
        old = {r[key]: r.geometry for r in spark.read.parquet(f"{FOLDER}/{scale}/{layer}.parquet").collect()}
        mine = {r.feature_id: r.geometry for r in new if r.layer == layer}
        assert set(old) == set(mine)
        check(old, mine, 0.005)
        assert sum(len(edges(t)) for t in mine.values()) <= sum(len(edges(t)) for t in old.values()) / 2


def test_narrow_land_does_not_close(spark):
    """A made-up inlet between two wavy shores, an island that fills a hole, and odd geometry."""
    x = np.arange(0, 10.01, 0.25)
    wave = 0.4 * np.sin(3 * x)
    shore = lambda y: [f"{a:.2f} {b:.3f}" for a, b in zip(x, y)]
    inlet = ", ".join(["-1 -3", *shore(wave)[::-1][::-1], *shore(wave + 0.12)[::-1], "-1 3", "-2 3", "-2 -3", "-1 -3"])
    circle = [f"{5 + np.cos(a):.3f} {-9 + np.sin(a):.3f}" for a in np.arange(0, 6.2, 0.1)]
    ring = lambda k, way=1: ", ".join((circle[k:] + circle[:k] + circle[k : k + 1])[::way])
    rows = [
        ("inlet", f"POLYGON (({inlet}))"),
        ("around", f"POLYGON ((0 -12, 10 -12, 10 -6, 0 -6, 0 -12), ({ring(0)}))"),
        ("island", f"POLYGON (({ring(20, -1)}))"),
    ]
    odd = [("none", None), ("empty", "POLYGON EMPTY"), ("broken", "POLYGON ((0 0, 1"), ("point", "POINT (1 2)")]
    table = spark.createDataFrame([(k, g, 1, "x") for k, g in rows + odd], "name string, geometry string, part int, shape string")
    got = {r.name: r.geometry for r in simplify_outlines(table, "part", 0.3).collect()}
    assert all(got[k] == g for k, g in odd)
    check(dict(rows), {k: got[k] for k, _ in rows}, 0.3)
    assert len(edges(got["island"])) < 20
    assert simplify_outlines(table.limit(0), "part", 0.3).count() == 0

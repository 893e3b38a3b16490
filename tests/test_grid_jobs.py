"""Spark jobs on the grid, checked against brute force and hand-made cases."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data
from hexfire.functions import _hexgrid as g
from hexfire.functions import geometry as geo
from hexfire.functions.cells import cell_centre, cell_label, cell_of, cell_parent, grid_disk
from hexfire.operators import gold as G
from hexfire.operators import polyfill
from hexfire.operators.connected import label_components
from hexfire.operators.fires import dry_days_bigint, plain_name, plain_name_py
from hexfire.operators.polyfill import fill_polygons, polygon_cell_arrays

SQUARE = "POLYGON ((-60.2 -3.2, -60.15 -3.2, -60.15 -3.15, -60.2 -3.15, -60.2 -3.2))"
HOLED = (
    "POLYGON ((-60.1 -3.1, -60.05 -3.1, -60.05 -3.05, -60.1 -3.05, -60.1 -3.1), "
    "(-60.09 -3.09, -60.06 -3.09, -60.06 -3.06, -60.09 -3.06, -60.09 -3.09))"
)
CONCAVE_MULTI = (
    "MULTIPOLYGON (((-60.0 -3.0, -59.96 -3.0, -59.96 -2.96, -59.98 -2.98, -60.0 -2.96, -60.0 -3.0)), "
    "((-59.95 -3.0, -59.94 -3.0, -59.94 -2.99, -59.95 -2.99, -59.95 -3.0)))"
)
TINY = "POLYGON ((-60.3 -3.3, -60.2999 -3.3, -60.2999 -3.2999, -60.3 -3.3))"
EDGE_CROSSING = "POLYGON ((-63.3 -7.2, -62.7 -7.2, -62.7 -6.9, -63.3 -6.9, -63.3 -7.2))"
BAD = [None, "POLYGON EMPTY", "POLYGON ((-60 -3, -59 -3, -59", "LINESTRING (0 0, 1 1)"]


def brute_cells(wkt, res=10):
    parts = geo.polygon_parts(wkt)
    if not parts:
        return set()
    pts = np.concatenate([r for rings in parts for r in rings])
    cells, lat, lon = g.centres_in_box(pts[:, 0].min(), pts[:, 0].max(), pts[:, 1].min(), pts[:, 1].max() + 1e-9, res)
    keep = []
    for c, x, y in zip(cells, lon, lat):
        inside_any = False
        for rings in parts:
            crossings = 0
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
                    if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                        crossings += 1
            inside_any |= crossings % 2 == 1
        if inside_any:
            keep.append(int(c))
    return set(keep)


def test_fill_matches_brute_force(spark):
    shapes = [SQUARE, HOLED, CONCAVE_MULTI, TINY, EDGE_CROSSING] + BAD
    rows = [(i, w) for i, w in enumerate(shapes)] + [(100, SQUARE)]
    df = spark.createDataFrame(rows, "fid int, geometry string")
    got = defaultdict(list)
    for r in fill_polygons(df).collect():
        got[r["fid"]].append(r["h3_10_id"])
    for i, w in enumerate(shapes):
        cells = got.get(i, [])
        assert len(cells) == len(set(cells))
        assert set(cells) == brute_cells(w), i
    assert sorted(got[100]) == sorted(got[0])
    arrays = {r["fid"]: r["cells"] for r in polygon_cell_arrays(df).collect()}
    assert arrays[1] == sorted(brute_cells(HOLED))
    assert arrays[3] == []
    assert all(arrays[i] is None for i in range(5, 9))


def test_fill_of_adjacent_squares_shares_no_cell(spark):
    a = "POLYGON ((-60.2 -3.2, -60.1 -3.2, -60.1 -3.1, -60.2 -3.1, -60.2 -3.2))"
    b = "POLYGON ((-60.1 -3.2, -60.0 -3.2, -60.0 -3.1, -60.1 -3.1, -60.1 -3.2))"
    whole = "POLYGON ((-60.2 -3.2, -60.0 -3.2, -60.0 -3.1, -60.2 -3.1, -60.2 -3.2))"
    df = spark.createDataFrame([(1, a), (2, b), (3, whole)], "fid int, geometry string")
    cells = defaultdict(set)
    for r in fill_polygons(df).collect():
        cells[r["fid"]].add(r["h3_10_id"])
    assert not (cells[1] & cells[2])
    assert cells[1] | cells[2] == cells[3]


def test_cell_columns(spark):
    df = spark.createDataFrame([(40.689167, -74.044444), (None, 1.0), (float("nan"), 2.0)], "lat double, lon double")
    out = df.select(
        cell_of("lon", "lat").alias("h"),
    ).withColumn("label", cell_label("h")).withColumn("c", cell_centre("h")).withColumn("p", cell_parent("h", 7))
    rows = out.collect()
    assert rows[0]["h"] == 622236750694711295
    assert rows[0]["label"] == "8A2A1072B59FFFF"
    assert abs(rows[0]["c"]["lat"] - 40.6894) < 1e-3
    assert rows[0]["p"] == int(g.cell_to_parent(np.array([622236750694711295]), 7)[0])
    assert rows[1]["h"] is None and rows[2]["h"] is None and rows[1]["c"] is None
    disk = df.limit(1).select(grid_disk(cell_of("lon", "lat"), 1).alias("d")).first()["d"]
    assert len(disk) == 7 and 622236750694711295 in disk


def test_dry_days_and_names(spark):
    df = spark.createDataFrame([(3.0,), (3.9,), (float("nan"),), (None,), (-999.0,)], "d double")
    assert [r[0] for r in df.select(dry_days_bigint(F.col("d"))).collect()] == [3, 3, None, None, -999]
    # made-up spellings of one biome name
    names = ["Amazônia", " AMAZÔNIA", "Amazônia ", "Amazonia", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(plain_name(F.col("n"))).collect()]
    assert got == [plain_name_py(n) for n in names] == ["amazonia"] * 4 + [None]


def test_large_polygons_are_filled_by_testing_few_cells(monkeypatch):
    turn = np.linspace(0, 2 * np.pi, 60)
    far = 0.5 + 0.1 * np.cos(7 * turn)
    star = ", ".join(f"{-60 + x:.6f} {-3 + y:.6f}" for x, y in zip(far * np.cos(turn), far * np.sin(turn)))
    hole = "(-60.1 -3.1, -60.1 -3.0, -60.0 -3.0, -60.0 -3.1, -60.1 -3.1)"
    tested = []
    centres = g.cell_to_geo
    monkeypatch.setattr(g, "cell_to_geo", lambda cells: tested.append(len(cells)) or centres(cells))
    for text in (f"POLYGON (({star[: star.rindex(',')]}, {star.split(',')[0]}), {hole})", "POLYGON ((-61 -4, -60 -4, -60 -3.2, -61 -3.2, -61 -4))"):
        pieces = [dict(zip([f.name for f in polyfill.PIECE_FIELDS], p)) for p in polyfill.split_pieces(text, 10)]
        tested.clear()
        got = polyfill._cells_of(pieces, 10)
        assert 0 < sum(tested) < sum(map(len, got)) / 5
        for cells, want in zip(got, polyfill._fill_many(pieces, 10), strict=True):
            assert sorted(cells.tolist()) == sorted(want.tolist())


def squares(n):
    """Many small squares side by side, some smaller than a cell and some with a hole."""
    rng = np.random.default_rng(8)
    for i in range(n):
        x, y, w = -60 + 0.01 * (i % 20), -3 + 0.01 * (i // 20), rng.uniform(2e-4, 8e-3)
        ring = lambda a, b: f"({x + a:.6f} {y + a:.6f}, {x + b:.6f} {y + a:.6f}, {x + b:.6f} {y + b:.6f}, {x + a:.6f} {y + b:.6f}, {x + a:.6f} {y + a:.6f})"
        yield f"POLYGON ({ring(0, w)}{', ' + ring(w / 4, w / 2) if i % 3 == 0 else ''})"


def test_small_polygons_are_tested_together(monkeypatch):
    pieces = [dict(zip([f.name for f in polyfill.PIECE_FIELDS], p)) for text in squares(300) for p in polyfill.split_pieces(text, 10)]
    want = polyfill._fill_many(pieces, 10)
    monkeypatch.setattr(geo, "points_in_polygon", None)
    got = polyfill._cells_of(pieces, 10)
    assert [sorted(c.tolist()) for c in got] == [sorted(c.tolist()) for c in want]


def test_small_outlines_are_followed_together(spark):
    texts = [*squares(300), None, "POLYGON EMPTY"]
    cells = polyfill.outline_cells(spark.createDataFrame([(t,) for t in texts], "geometry string")).collect()
    alone = []
    for text in texts[:300]:
        x1, y1, x2, y2, _ = geo.edges_of(geo.polygon_parts(text))
        dense = np.linspace(0, 1, 400)[:, None]
        alone.append(set(g.geo_to_cell((y1 + dense * (y2 - y1)).ravel(), (x1 + dense * (x2 - x1)).ravel(), 10).tolist()))
    found = defaultdict(set)
    for r in cells:
        found[r["_gk1"]].add(r["h3_10_id"])
    # each outline has the cells of the points on it, and hardly any that are only touched at a corner
    assert len(cells) == sum(map(len, found.values())) and len(found) == 300
    assert all(any(points <= cells for cells in found.values()) for points in alone)
    assert len(cells) < 1.03 * sum(map(len, alone))


def test_outlines_share_their_calls(monkeypatch):
    calls = []
    locate = g.geo_to_cell
    monkeypatch.setattr(g, "geo_to_cell", lambda *a: calls.append(1) or locate(*a))
    edges = [geo.edges_of(geo.polygon_parts(t))[:4] for t in squares(50)]
    owner = np.repeat(np.arange(50), [len(e[0]) for e in edges])
    outlines, cells = polyfill._outline_cells(*map(np.concatenate, zip(*edges)), owner, 1e-4, 10)
    assert len(calls) == 1 and set(outlines.tolist()) == set(range(50)) and len(cells) == len(outlines)


def test_children_of_cells_know_their_parent():
    cells = np.unique(g.geo_to_cell(*np.random.default_rng(3).uniform(-80, 80, (2, 500)), 5))
    assert (g.cell_to_parent(g.cell_children(cells).ravel(), 5).reshape(-1, 7) == cells[:, None]).all()
    pentagons = g.cell_children(g.pack(0, np.flatnonzero(g.BC_IS_PENT), np.full((12, 15), 7)))
    assert (np.flatnonzero(pentagons.ravel() < 0) % 7 == 1).all() and (pentagons < 0).sum() == 12


def test_flags_tell_which_layers_have_a_cell(spark, capsys):
    near = np.unique(g.grid_disk(g.geo_to_cell(np.array([-3.0]), np.array([-60.0]), 10), 6)).tolist()
    table = lambda cells: spark.createDataFrame([(c,) for c in cells], "h3_10_id bigint")
    layers = {"a": near[::2] + near[:9] + [None], "b": near[::3], "c": []}
    flagged = G.with_flags(table(near), {name: table(cells) for name, cells in layers.items()})
    assert sorted(flagged.collect()) == [(c, *[int(c in cells) for cells in layers.values()]) for c in near]
    flagged.explain()
    # a shuffle gets one row for 49 cells
    assert "partial_bit_or" in capsys.readouterr().out


def test_gold_worked_example(spark):
    A, B, C, D = (int(x) for x in g.geo_to_cell(np.array([-3.0, -3.1, -3.2, -3.3]), np.array([-60.0] * 4), 10))
    fires = spark.createDataFrame(
        [(A, 12, 0.90), (A, 30, 0.40), (B, None, -999.0)],
        "h3_10_id bigint, numero_dias_sem_chuva bigint, risco_fogo double",
    )
    defo = spark.createDataFrame([(A,), (C,)], "h3_10_id bigint")
    cons = spark.createDataFrame([(A,), (A,), (D,)], "h3_10_id bigint")
    indi = spark.createDataFrame([(A,), (C,)], "h3_10_id bigint")
    gold = {r["h3_10_id"]: r for r in G.cell_scores(G.cell_profile(G.fires_per_cell(fires), defo, cons, indi)).collect()}
    assert set(gold) == {A, B, C}
    assert (gold[A]["impact_score"], gold[A]["critical_score"]) == (32, 92)
    assert (gold[B]["impact_score"], gold[B]["critical_score"]) == (0, 1)
    assert (gold[C]["impact_score"], gold[C]["critical_score"]) == (1, 1)
    assert gold[C]["fire_count"] == 0 and gold[A]["fire_count"] == 2


def test_incremental_merge_equals_rebuild(spark):
    cells = [int(x) for x in g.geo_to_cell(np.array([-3.0, -3.1, -3.2]), np.array([-60.0] * 3), 10)]
    old = spark.createDataFrame(
        [(cells[0], 5, 0.5), (cells[1], None, 0.2)], "h3_10_id bigint, numero_dias_sem_chuva bigint, risco_fogo double"
    )
    new = spark.createDataFrame(
        [(cells[0], 9, 0.1), (cells[2], 1, 0.3)], "h3_10_id bigint, numero_dias_sem_chuva bigint, risco_fogo double"
    )
    layer = spark.createDataFrame([(cells[2],)], "h3_10_id bigint")
    empty = spark.createDataFrame([], "h3_10_id bigint")
    before = G.cell_scores(G.cell_profile(G.fires_per_cell(old), empty, layer, empty))
    merged = G.merge_fire_month(before, G.fires_per_cell(new), G.layer_flags(empty, layer, empty))
    rebuilt = G.cell_scores(G.cell_profile(G.fires_per_cell(old.unionByName(new)), empty, layer, empty))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_connected_components_match_bfs(spark):
    edges = [(1, 2), (2, 3), (4, 5), (7, 8), (8, 9), (9, 10), (10, 11), (11, 12), (12, 13)]
    nodes = sorted({n for e in edges for n in e} | {6})
    ndf = spark.createDataFrame([("m", n) for n in nodes], "month string, node bigint")
    both = edges + [(b, a) for a, b in edges]
    edf = spark.createDataFrame([("m", a, b) for a, b in both], "month string, src bigint, dst bigint")
    got = {r["node"]: r["label"] for r in label_components(ndf, edf, ["month"]).collect()}
    adj = defaultdict(set)
    for a, b in both:
        adj[a].add(b)
    for n in nodes:
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        assert got[n] == min(seen)


def test_fire_cells_of_table_match_kernel(spark):
    from hexfire.plans import grid_jobs

    base = data("sf0.001")
    rows = grid_jobs.indexed_fires(spark, base).select("lat", "lon", "h3_10_id").collect()
    lat = np.array([np.nan if r["lat"] is None else r["lat"] for r in rows])
    lon = np.array([np.nan if r["lon"] is None else r["lon"] for r in rows])
    expected = g.geo_to_cell(lat, lon, 10)
    got = [r["h3_10_id"] for r in rows]
    assert got == [None if e < 0 else int(e) for e in expected]


def test_territory_ring_from_outline_equals_full_disk(spark):
    from hexfire.functions.cells import grid_disk as disk
    from hexfire.operators.polyfill import outline_cells_of
    from hexfire.plans.grid_jobs import territory_ring

    lands = spark.createDataFrame([(1, HOLED), (1, SQUARE), (2, CONCAVE_MULTI)], "terrai_cod int, geometry string")
    terr = fill_polygons(lands, keep=["terrai_cod"]).distinct()
    full = (
        terr.select("terrai_cod", F.explode(disk("h3_10_id", 2)).alias("h3_10_id"))
        .distinct()
        .join(terr, on=["terrai_cod", "h3_10_id"], how="left_anti")
    )
    got = territory_ring(terr, 2, outline_cells_of(lands, ["terrai_cod"]))
    assert set(map(tuple, got.collect())) == set(map(tuple, full.collect()))
    assert set(map(tuple, territory_ring(terr, 2).collect())) == set(map(tuple, full.collect()))


def test_points_on_a_shared_edge_go_to_exactly_one_side():
    from hexfire.functions import geometry as gm

    # two triangles sharing a slanted edge, and points placed on that edge
    a = gm.edges_of(gm.polygon_parts("POLYGON ((0 0, 3 1, 0 2, 0 0))"))
    b = gm.edges_of(gm.polygon_parts("POLYGON ((0 0, 3 0, 3 1, 0 0))"))
    t = np.linspace(0.05, 0.95, 37)
    px, py = 3.0 * t, 1.0 * t
    ina = gm.points_in_polygon(px, py, *a)
    inb = gm.points_in_polygon(px, py, *b)
    assert (ina ^ inb).all()

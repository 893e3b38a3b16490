"""Grid reports checked against brute force and against the laws they promise."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from conftest import data
from hexfire.functions import _hexgrid as g
from hexfire.plans import fire_reports, grid_jobs

BASE = data("sf0.01")


def fire_rows(spark):
    rows = grid_jobs.fire_cells(spark, BASE, ["data_hora_gmt", "frp"]).collect()
    return [(r["h3_10_id"], r["data_hora_gmt"], r["frp"]) for r in rows]


def test_approx_distinct_within_bound(spark):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for cell, ts, _ in fire_rows(spark):
        m = ts.date().replace(day=1)
        exact[m].add(cell)
        counts[m] += 1
    got = {r["month"]: r for r in grid_jobs.approx_distinct_fire_cells(spark, BASE).collect()}
    assert set(got) == set(exact)
    for m, cells in exact.items():
        est = got[m]["est_cells"]
        assert got[m]["fire_count"] == counts[m]
        if len(cells) < 100:
            assert est == len(cells)
        else:
            assert abs(est - len(cells)) <= 0.05 * len(cells)


def test_frp_quantiles_rank_error(spark):
    from hexfire.operators.fires import plain_name_py

    raw = spark.read.parquet(f"{BASE}/fire_detections.parquet").select("bioma", "data_hora_gmt", "frp").collect()
    groups = defaultdict(list)
    for r in raw:
        if r["frp"] is None or np.isnan(r["frp"]) or r["data_hora_gmt"] is None:
            continue
        groups[(plain_name_py(r["bioma"]), r["data_hora_gmt"].date().replace(day=1))].append(r["frp"])
    got = {(r["biome"], r["month"]): r for r in fire_reports.approx_frp_quantiles(spark, BASE).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        v = np.sort(np.array(values))
        n = len(v)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[key][col]
            lo = np.searchsorted(v, x, side="left") + 1
            hi = np.searchsorted(v, x, side="right")
            assert hi >= lo, "value not in the group"
            tol = max(1.0, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol


def test_hotspot_matches_brute_force(spark):
    own = defaultdict(int)
    for cell, _, _ in fire_rows(spark):
        own[cell] += 1
    cells = np.array(sorted(own), dtype=np.int64)
    disks = g.grid_disk(cells, 1)
    expected = {int(c): sum(own.get(int(n), 0) for n in set(d.tolist())) for c, d in zip(cells, disks)}
    got = {r["h3_10_id"]: (r["own_count"], r["disk_count"]) for r in grid_jobs.hotspot_neighbourhood(spark, BASE).collect()}
    assert set(got) == set(expected)
    for c, (o, d) in got.items():
        assert o == own[c] and d == expected[c]


def test_clusters_match_bfs(spark):
    by_month = defaultdict(lambda: defaultdict(int))
    for cell, ts, _ in fire_rows(spark):
        by_month[ts.date().replace(day=1)][cell] += 1
    got = {(r["month"], r["h3_10_id"]): r for r in grid_jobs.fire_cluster_components(spark, BASE).collect()}
    for month, fires in by_month.items():
        cells = np.array(sorted(fires), dtype=np.int64)
        nbrs = {int(c): set(d.tolist()) & set(fires) for c, d in zip(cells, g.grid_disk(cells, 1))}
        seen = set()
        for start in fires:
            if start in seen:
                continue
            comp, todo = {start}, [start]
            while todo:
                for m in nbrs[todo.pop()]:
                    if m not in comp:
                        comp.add(m)
                        todo.append(m)
            seen |= comp
            for c in comp:
                r = got[(month, c)]
                assert r["cluster_id"] == min(comp)
                assert r["cluster_cells"] == len(comp)
                assert r["cluster_fires"] == sum(fires[x] for x in comp)


def test_coarse_rollup_counts_every_gold_cell(spark):
    gold = grid_jobs.gold_scores(spark, BASE)
    roll = grid_jobs.coarse_cell_rollup(spark, BASE)
    assert roll.agg(F.sum("cell_count")).first()[0] == gold.count()
    assert roll.agg(F.sum("fire_count")).first()[0] == gold.agg(F.sum("fire_count")).first()[0]

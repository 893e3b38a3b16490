"""Cells that outlines pass through, against very dense points along them."""

import numpy as np

from hexfire.functions import _hexgrid as grid
from hexfire.operators.polyfill import geometry_keys, outline_cells


def test_no_cell_that_an_outline_crosses_is_missed(spark):
    rng = np.random.default_rng(4)
    rows, dense = [], {}
    for _ in range(150):
        corners = rng.uniform([-62, -6.5], [-61.9, -6.4]) + rng.uniform(0, 0.006, (3, 2))
        ring = np.vstack([corners, corners[:1]])
        text = "POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in ring.tolist()) + "))"
        t = np.linspace(0, 1, 20_001)[:, None]
        points = np.vstack([a + t * (b - a) for a, b in zip(ring, ring[1:])])
        rows.append((text,))
        dense[text] = set(grid.geo_to_cell(points[:, 1], points[:, 0], 10).tolist())
    shapes = spark.createDataFrame(rows, "geometry string")
    keys = {r._gk1: r.geometry for r in shapes.select("geometry", *geometry_keys()).collect()}
    found = {text: set() for text in dense}
    for r in outline_cells(shapes).collect():
        found[keys[r._gk1]].add(r.h3_10_id)
    assert all(dense[text] <= found[text] for text in dense)
    # points may step over a corner that an outline only just cuts
    assert sum(len(found[text] - dense[text]) for text in dense) <= 2

"""Lighter outlines for maps in which neighbours still fit together.

Outlines are cut where borders meet.  The stretch between two such places is simplified by itself, always
in one direction, so both features beside it get the same new border without being compared.  Where new
borders of a feature would cross or touch, the stretches involved keep more points, in every feature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfire.functions.geometry import polygon_parts
from hexfire.session import stored

HALVINGS = 5  # of the tolerance of a stretch; after them it keeps all its points
PAIRS = 2_000_000
NO_DISTANCE = 1e-12


def simplify_outlines(features: DataFrame, group: str, tolerance: float, geometry: str = "geometry") -> DataFrame:
    """``features`` with lighter outlines; neighbours are those of one ``group`` that share border vertices.

    New outlines lie within ``tolerance``, in the units of the coordinates, of the old ones, and old ones
    within it of the new ones.  Every piece and hole stays, and rings of a feature do not cross.  Geometry
    that is null or no valid polygon stays as it is.
    """
    rows = stored(features.withColumn("_row", F.monotonically_increasing_id()), "features")
    shapes = rows.select("_row", F.col(group).cast("string").alias("_group"), F.col(geometry).alias("_shape")).where("_shape IS NOT NULL")
    vertices = stored(shapes.mapInArrow(_vertices, "_row long, _group string, x double, y double, before struct<x: double, y: double>, after struct<x: double, y: double>"), "vertices")
    place = ["_group", "x", "y"]
    # a vertex inside a border has two neighbours in all features together
    meeting = vertices.select(*place, F.explode(F.array("before", "after")).alias("next")).groupBy(place).agg(F.count_distinct("next").alias("n")).where("n != 2")
    nodes = vertices.select("_row", *place).join(meeting.drop("n"), place).groupBy("_row").agg(F.collect_set(F.struct("x", "y")).alias("nodes"))
    cut = stored(shapes.drop("_group").join(nodes, "_row", "left").withColumn("less", F.lit(None).cast("map<string, int>")), "cut")

    crossed = []
    while True:
        simpler = stored(cut.mapInArrow(_simplified(tolerance), "_row long, shape string, stretches array<string>, crossing array<string>"), "simpler")
        crossed.append(simpler.select(F.explode("crossing").alias("stretch")).distinct())
        if crossed[-1].isEmpty():
            break
        times = reduce(DataFrame.union, crossed).groupBy("stretch").agg(F.count(F.lit(1)).cast("int").alias("times"))
        stretches = simpler.select("_row", F.explode("stretches").alias("stretch")).distinct().join(times, "stretch")
        less = stretches.groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("stretch", "times"))).alias("less"))
        cut = cut.drop("less").join(less, "_row", "left")
    new = F.coalesce("_lighter", geometry)
    return rows.join(simpler.select("_row", F.col("shape").alias("_lighter")), "_row", "left").select(*[new.alias(c) if c == geometry else F.col(c) for c in features.columns])


def _vertices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vertex of each ring with the ones before and after it."""
    point = lambda p: pa.StructArray.from_arrays([pa.array(p[:, 0].copy()), pa.array(p[:, 1].copy())], ["x", "y"])
    for batch in batches:
        for k, text in enumerate(batch.column("_shape").to_pylist()):
            rings = [_apart(r) for part in polygon_parts(text) or [] for r in part]
            if not rings:
                continue
            own, before, after = (np.concatenate([np.roll(r, shift, 0) for r in rings]) for shift in (0, 1, -1))
            same = [batch.column(c).take(pa.array(np.full(len(own), k))) for c in ("_row", "_group")]
            yield pa.RecordBatch.from_arrays([*same, *point(own).flatten(), point(before), point(after)], ["_row", "_group", "x", "y", "before", "after"])


def _apart(ring: np.ndarray) -> np.ndarray:
    """The vertices of a closed ring, each once in a row."""
    return ring[1:][(ring[1:] != ring[:-1]).any(1)]


def _stretches(points: np.ndarray, nodes: np.ndarray) -> Iterator[np.ndarray]:
    """A ring cut at its nodes.  One with fewer than two is also cut at its first vertex, by x and y, and at
    the one farthest from there, so that a ring gives the same stretches wherever it begins."""
    n, z = len(points), points[:, 0] + 1j * points[:, 1]
    at = np.flatnonzero(np.isin(z, nodes))
    rank = np.empty(n, np.int64)
    rank[np.lexsort((points[:, 1], points[:, 0]))] = np.arange(n)
    if len(at) < 2:
        first = at[0] if len(at) else int(rank.argmin())
        at = np.array(sorted({int(first), int(np.lexsort((rank, -abs(z - z[first])))[0])}))
    for start, stop in zip(at, [*at[1:], at[0] + n]):
        yield points[np.arange(start, stop + 1) % n]


def _lighter(points: np.ndarray, tolerance: float) -> np.ndarray:
    """The points that a line needs to stay within ``tolerance``: the farthest one, then those of each half."""
    keep = np.zeros(len(points), bool)
    keep[[0, -1]] = True
    todo = [(0, len(points) - 1)]
    while todo:
        i, j = todo.pop()
        if j - i > 1:
            way, off = points[j] - points[i], points[i + 1 : j] - points[i]
            along = np.clip(off @ way / max(way @ way, NO_DISTANCE**2), 0, 1)
            far = np.hypot(*(off - along[:, None] * way).T)
            k = int(far.argmax())
            if far[k] > tolerance:
                keep[i + 1 + k] = True
                todo += [(i, i + 1 + k), (i + 1 + k, j)]
    return points[keep]


def _simplified(tolerance: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shape(text: str, nodes: list[dict] | None, less: dict[str, int]) -> tuple[str | None, list[str], list[str]]:
        parts = polygon_parts(text)
        if not parts:
            return None, [], []
        cuts = np.array([complex(p["x"], p["y"]) for p in nodes or []])
        names, new, owner = [], [], []
        for part in parts:
            new.append([])
            for ring in part:
                line = []
                for stretch in _stretches(_apart(ring), cuts):
                    forward = stretch.tolist() <= stretch[::-1].tolist()
                    stretch = stretch if forward else stretch[::-1]
                    name = hashlib.sha256(np.ascontiguousarray(stretch)).hexdigest()
                    times = less.get(name, 0)
                    kept = stretch if times >= HALVINGS else _lighter(stretch, 0.999 * tolerance / 2**times)
                    line.append((kept if forward else kept[::-1])[:-1])
                    owner += [len(names)] * len(line[-1])
                    names.append(name)
                new[-1].append(np.concatenate([*line, line[0][:1]]))
        rings = [r for part in new for r in part]
        hit = _crossing(np.concatenate([r[:-1] for r in rings]), np.concatenate([r[1:] for r in rings]))
        crossing = {names[owner[k]] for k in hit.tolist()}
        return _wkt(new), names, [c for c in crossing if less.get(c, 0) < HALVINGS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            found = [shape(t, n, dict(s or [])) for t, n, s in zip(rows["_shape"], rows["nodes"], rows["less"])]
            texts, names, crossing = zip(*found) if found else ([], [], [])
            lists = [pa.array(x, pa.list_(pa.string())) for x in (names, crossing)]
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(texts, pa.string()), *lists], ["_row", "shape", "stretches", "crossing"])

    return run


def _wkt(parts: list[list[np.ndarray]]) -> str:
    ring = lambda r: "(" + ", ".join(f"{x!r} {y!r}" for x, y in r.tolist()) + ")"
    bodies = ["(" + ", ".join(map(ring, part)) + ")" for part in parts]
    return f"POLYGON {bodies[0]}" if len(bodies) == 1 else f"MULTIPOLYGON ({', '.join(bodies)})"


def _crossing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the segments from ``a`` to ``b`` cross, touch or cover another one, other than end to end."""
    order = np.argsort(np.minimum(a[:, 0], b[:, 0]), kind="stable")
    a, b = a[order], b[order]
    left, right = np.minimum(a[:, 0], b[:, 0]), np.maximum(a[:, 0], b[:, 0])
    others = np.searchsorted(left, right, "right") - np.arange(len(a)) - 1
    upto, first, found = np.concatenate([[0], np.cumsum(others)]), 0, []
    while first < len(a):
        last = max(first + 1, int(np.searchsorted(upto, upto[first] + PAIRS, "right")) - 1)
        i = np.repeat(np.arange(first, last), others[first:last])
        j = i + 1 + np.arange(len(i)) - (upto[i] - upto[first])
        near = np.maximum(np.minimum(a[i, 1], b[i, 1]), np.minimum(a[j, 1], b[j, 1])) <= np.minimum(np.maximum(a[i, 1], b[i, 1]), np.maximum(a[j, 1], b[j, 1]))
        i, j = i[near], j[near]
        hit = _meet(a[i], b[i], a[j], b[j])
        found += [i[hit], j[hit]]
        first = last
    return order[np.unique(np.concatenate(found))] if found else order[:0]


def _meet(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """True where segments a-b and c-d meet other than end to end."""

    def place(p: np.ndarray, q: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far ``x`` lies beside the line p-q, and whether it lies on the line between both ends."""
        way, off = q - p, x - p
        length = np.maximum(np.hypot(*way.T), NO_DISTANCE)
        beside, along = (way[:, 0] * off[:, 1] - way[:, 1] * off[:, 0]) / length, (way * off).sum(1) / length
        return beside, (abs(beside) <= NO_DISTANCE) & (along > NO_DISTANCE) & (along < length - NO_DISTANCE)

    (s1, on1), (s2, on2), (s3, on3), (s4, on4) = place(a, b, c), place(a, b, d), place(c, d, a), place(c, d, b)
    through = (s1 * s2 < 0) & (s3 * s4 < 0) & (np.minimum(np.minimum(abs(s1), abs(s2)), np.minimum(abs(s3), abs(s4))) > NO_DISTANCE)
    same = ((a == c) & (b == d)).all(1) | ((a == d) & (b == c)).all(1)
    return through | on1 | on2 | on3 | on4 | same

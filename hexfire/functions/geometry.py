"""Polygon helpers used inside Spark tasks: WKT parsing and checks, edges, point in polygon.

Geometry is WKT with x = longitude and y = latitude in degrees; edges are straight in
degrees.  Parsing yields a list of parts, each a list of closed rings (n x 2 arrays).
"""

from __future__ import annotations

import re

import numpy as np

_HEAD = re.compile(r"^\s*([A-Za-z]+)\s*(ZM|Z|M)?\s*", re.IGNORECASE)
_PAREN = re.compile(r"[()]")
_POLYGONAL = {"POLYGON", "MULTIPOLYGON"}
_KNOWN = {
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
    "GEOMETRYCOLLECTION",
    "TRIANGLE",
    "TIN",
    "POLYHEDRALSURFACE",
    "CIRCULARSTRING",
    "COMPOUNDCURVE",
    "CURVEPOLYGON",
    "MULTICURVE",
    "MULTISURFACE",
}


class WktError(ValueError):
    """Raised for text that is not well-formed WKT."""


def _coords(text: str, dims: int) -> np.ndarray:
    parts = [p.split() for p in text.split(",")]
    if any(len(p) != dims for p in parts):
        raise WktError("odd coordinate count")
    try:
        arr = np.array(parts, dtype=np.float64)
    except ValueError as exc:
        raise WktError("bad number") from exc
    return arr[:, :2]


def _structure(body: str):
    """Nested lists of coordinate strings from a parenthesised WKT body."""
    stack: list[list] = [[]]
    pos = 0
    last_close = False
    for m in _PAREN.finditer(body):
        between = body[pos : m.start()]
        if m.group() == "(":
            if between.strip(" \t\r\n,") and not last_close:
                raise WktError("text before '('")
            if last_close and "," not in between:
                raise WktError("missing comma")
            stack.append([])
            last_close = False
        else:
            if len(stack) < 2:
                raise WktError("unbalanced parentheses")
            node = stack.pop()
            if node:
                if between.strip(" \t\r\n,"):
                    raise WktError("mixed nesting")
            else:
                if not between.strip():
                    raise WktError("empty list")
                node = between
            stack[-1].append(node)
            last_close = True
        pos = m.end()
    if len(stack) != 1 or body[pos:].strip():
        raise WktError("unbalanced parentheses")
    if len(stack[0]) != 1:
        raise WktError("trailing text")
    return stack[0][0]


def parse_wkt(text):
    """Parse WKT; returns (type name, parts) where parts is a list of ring lists.

    Non-polygonal types come back with an empty part list.  Raises WktError for text
    that is not well-formed, and for rings that are not closed or have under 4 points.
    """
    if text is None:
        raise WktError("null")
    m = _HEAD.match(text)
    if not m:
        raise WktError("no geometry type")
    kind = m.group(1).upper()
    if kind not in _KNOWN:
        raise WktError("unknown geometry type")
    dims = 2 + len(m.group(2) or "")
    body = text[m.end() :].strip()
    if body.upper() == "EMPTY":
        return kind, None
    if not body.startswith("("):
        raise WktError("missing '('")
    tree = _structure(body)
    if kind not in _POLYGONAL:
        _check_nesting(tree, kind)
        for leaf in _leaves(tree):
            _coords(leaf, dims)
        return kind, []
    if kind == "POLYGON":
        polys = [tree]
    else:
        if not isinstance(tree, list) or any(not isinstance(p, list) for p in tree):
            raise WktError("bad multipolygon nesting")
        polys = tree
    parts = []
    for poly in polys:
        if not isinstance(poly, list) or any(not isinstance(r, str) for r in poly):
            raise WktError("bad polygon nesting")
        rings = []
        for ring_text in poly:
            ring = _coords(ring_text, dims)
            if len(ring) < 4 or not np.array_equal(ring[0], ring[-1]):
                raise WktError("ring not closed")
            rings.append(ring)
        parts.append(rings)
    return kind, parts


def _leaves(tree):
    """The coordinate texts of a nested structure."""
    if isinstance(tree, str):
        return [tree]
    return [leaf for node in tree for leaf in _leaves(node)]


def _check_nesting(tree, kind):
    depth = {"POINT": 0, "LINESTRING": 0, "MULTIPOINT": 1, "MULTILINESTRING": 1}
    want = depth.get(kind)
    if want is None:
        return
    node = tree
    for _ in range(want):
        if not isinstance(node, list):
            raise WktError("bad nesting")
        node = node[0]


def _checked(text):
    """(reason, parts): reason is None and parts the polygon parts when fillable."""
    if text is None:
        return "null", None
    try:
        kind, parts = parse_wkt(text)
    except WktError:
        return "malformed", None
    if parts is None:
        return "empty", None
    if kind not in _POLYGONAL:
        return "not_polygon", None
    for rings in parts:
        for ring in rings:
            if (np.abs(ring[:, 0]) > 180.0).any() or (np.abs(ring[:, 1]) > 90.0).any():
                return "out_of_range", None
    return None, parts


def invalid_reason(text):
    """Why a feature geometry cannot be filled, or None when it can."""
    return _checked(text)[0]


def polygon_parts(text):
    """Parts of a fillable polygon or multipolygon, or None if it cannot be filled."""
    return _checked(text)[1]


def edges_of(parts):
    """Edge arrays (x1, y1, x2, y2, part) of every ring of every part."""
    xs1, ys1, xs2, ys2, ps = [], [], [], [], []
    for pi, rings in enumerate(parts):
        for ring in rings:
            xs1.append(ring[:-1, 0])
            ys1.append(ring[:-1, 1])
            xs2.append(ring[1:, 0])
            ys2.append(ring[1:, 1])
            ps.append(np.full(len(ring) - 1, pi, dtype=np.int32))
    if not xs1:
        z = np.zeros(0)
        return z, z, z, z, np.zeros(0, dtype=np.int32)
    return (
        np.concatenate(xs1),
        np.concatenate(ys1),
        np.concatenate(xs2),
        np.concatenate(ys2),
        np.concatenate(ps),
    )


def points_in_polygon(px, py, x1, y1, x2, y2, part):
    """Even-odd test of points against edges; a point is inside when inside any part.

    A point crosses an edge when the edge spans its latitude half-open
    (min <= y < max) and lies east of it.  Points are sorted by latitude so that each
    edge only touches the points in its latitude range.
    """
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    n = len(px)
    if n == 0 or len(x1) == 0:
        return np.zeros(n, dtype=bool)
    # orient every edge upwards, so that an edge shared by two polygons (walked in
    # opposite directions) gives bit-identical crossings for both
    flip = y1 > y2
    x1, x2 = np.where(flip, x2, x1), np.where(flip, x1, x2)
    y1, y2 = np.where(flip, y2, y1), np.where(flip, y1, y2)
    order = np.argsort(py, kind="stable")
    spy = py[order]
    spx = px[order]
    n_parts = int(part.max()) + 1
    parity = np.zeros((n_parts, n), dtype=bool)
    ylo = np.minimum(y1, y2)
    yhi = np.maximum(y1, y2)
    lo_idx = np.searchsorted(spy, ylo, side="left")
    hi_idx = np.searchsorted(spy, yhi, side="left")
    for e in np.nonzero(hi_idx > lo_idx)[0]:
        a, b = lo_idx[e], hi_idx[e]
        ey = spy[a:b]
        xint = x1[e] + (ey - y1[e]) * (x2[e] - x1[e]) / (y2[e] - y1[e])
        hit = spx[a:b] < xint
        parity[part[e], a:b] ^= hit
    inside_sorted = parity.any(axis=0)
    out = np.empty(n, dtype=bool)
    out[order] = inside_sorted
    return out


def near_edges(px, py, rx, ry, x1, y1, x2, y2):
    """True for points with part of an edge within ``rx`` to the west or east and ``ry`` to the south or north."""
    px, rx = np.asarray(px, dtype=np.float64), np.broadcast_to(rx, np.shape(px))
    order = np.argsort(py, kind="stable")
    spx, spy, srx = px[order], np.asarray(py, dtype=np.float64)[order], rx[order]
    flip = y1 > y2
    x1, x2 = np.where(flip, x2, x1), np.where(flip, x1, x2)
    y1, y2 = np.where(flip, y2, y1), np.where(flip, y1, y2)
    lo_idx = np.searchsorted(spy, y1 - ry, side="left")
    hi_idx = np.searchsorted(spy, y2 + ry, side="right")
    near = np.zeros(len(spx), dtype=bool)
    for e in np.nonzero(hi_idx > lo_idx)[0]:
        a, b = lo_idx[e], hi_idx[e]
        if y1[e] == y2[e]:
            west, east = min(x1[e], x2[e]), max(x1[e], x2[e])
        else:
            # where the edge enters and leaves the latitudes around each point
            slope = (x2[e] - x1[e]) / (y2[e] - y1[e])
            enters = x1[e] + (np.maximum(spy[a:b] - ry, y1[e]) - y1[e]) * slope
            leaves = x1[e] + (np.minimum(spy[a:b] + ry, y2[e]) - y1[e]) * slope
            west, east = np.minimum(enters, leaves), np.maximum(enters, leaves)
        near[a:b] |= (west <= spx[a:b] + srx[a:b]) & (east >= spx[a:b] - srx[a:b])
    out = np.empty(len(near), dtype=bool)
    out[order] = near
    return out


_PAIR = re.compile(r"(-?[\d.]+(?:[eE][-+]?\d+)?) (-?[\d.]+(?:[eE][-+]?\d+)?)")
EARTH_RADIUS = 6378137.0  # metres, of the sphere that Web Mercator projects


def mercator_to_degrees(text: str) -> str:
    """WKT in Web Mercator metres (EPSG:3857) as WKT in degrees, with seven decimals."""
    x, y = np.array(_PAIR.findall(text), np.float64).reshape(-1, 2).T / EARTH_RADIUS
    lon, lat = np.degrees(x), np.degrees(2 * np.arctan(np.exp(y)) - np.pi / 2)
    pairs = iter([f"{a:.7f} {b:.7f}" for a, b in zip(lon.tolist(), lat.tolist())])
    return _PAIR.sub(lambda _: next(pairs), text)

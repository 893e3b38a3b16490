"""Filling polygons with grid cells, as a distributed Spark job.

A feature covers the cells whose centre lies inside its polygon or multipolygon
(outside holes).  Large polygons would make one huge array per feature, so each
distinct geometry is cut into latitude bands ("pieces") that hold a bounded number of
cells; a piece carries only the edges that cross its band.  Pieces are spread over
the cluster with a round-robin repartition and filled independently: every cell
centre falls in exactly one half-open band, so no de-duplication is needed.  Pieces carry
the columns of their feature, and a piece's cells are one array until the last step, so
no join or shuffle ever handles single cells.
"""

from __future__ import annotations

import itertools
import math
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from hexfire.functions import _hexgrid as grid
from hexfire.functions import geometry as geo
from hexfire.functions.cells import DEFAULT_RES

# average cell area at resolution 0 in square degrees at the equator; each finer
# resolution divides it by 7
_RES0_CELL_DEG2 = 4.357e6 / (111.32 * 111.32)
TARGET_CELLS_PER_PIECE = 1_000_000
# small pieces are filled together up to this many cells
CELLS_AT_ONCE = 200_000
MIN_BAND_DEG = 1e-4
MAX_BAND_DEG = 0.5

KEY_COLS = ("_gk1", "_gk2")

_NUMBERS = ("lat_lo", "lat_hi", "lon_lo", "lon_hi")
_EDGES = ("x1", "y1", "x2", "y2")
PIECE_FIELDS = [
    StructField("band", LongType()),
    *[StructField(c, DoubleType()) for c in _NUMBERS],
    *[StructField(c, ArrayType(DoubleType())) for c in _EDGES],
    StructField("part", ArrayType(IntegerType())),
]


def geometry_keys(geometry_col: str = "geometry"):
    """Two hash columns that identify a geometry text (64 + 32 bits)."""
    g = F.col(geometry_col)
    return [F.xxhash64(g).alias("_gk1"), F.hash(g).alias("_gk2")]


def cell_area_deg2(res: int) -> float:
    return _RES0_CELL_DEG2 / (7.0**res)


def _band_height(width: float, res: int) -> float:
    target = TARGET_CELLS_PER_PIECE * cell_area_deg2(res)
    return float(min(MAX_BAND_DEG, max(MIN_BAND_DEG, target / max(width, 1e-9))))


def split_pieces(text, res: int, band_deg: float | None = None):
    """Cut one geometry into latitude-band pieces; empty list if it cannot be filled.

    With ``band_deg`` the bands sit on a fixed global grid (band = floor(lat / band_deg))
    so that points can be matched to them; otherwise the band height adapts to the
    polygon's width.
    """
    parts = geo.polygon_parts(text)
    if not parts:
        return []
    x1, y1, x2, y2, part = geo.edges_of(parts)
    # level edges decide no cell, but tell where the polygon ends; bands of a fixed grid do without them
    keep = y1 != y2 if band_deg is not None or (y1 == y2).all() else np.ones(len(y1), dtype=bool)
    ymin_all = float(min(y1.min(), y2.min()))
    ymax_all = float(max(y1.max(), y2.max()))
    x1, y1, x2, y2, part = x1[keep], y1[keep], x2[keep], y2[keep], part[keep]
    if len(x1) == 0:
        return []
    ylo = np.minimum(y1, y2)
    yhi = np.maximum(y1, y2)
    if band_deg is None:
        width = float(max(x1.max(), x2.max()) - min(x1.min(), x2.min()))
        h = _band_height(width, res)
        origin = ymin_all
    else:
        h = float(band_deg)
        origin = 0.0
    b_lo = np.floor((ylo - origin) / h).astype(np.int64)
    b_hi = np.floor((yhi - origin) / h).astype(np.int64)
    if band_deg is None and b_hi.max() == 0:
        # the whole polygon fits in one band: one piece with every edge
        xs = np.concatenate([x1, x2])
        return [
            (0, ymin_all, float(np.nextafter(ymax_all, np.inf)), float(xs.min()), float(xs.max()),
             x1, y1, x2, y2, part.astype(np.int32))
        ]
    counts = b_hi - b_lo + 1
    idx = np.repeat(np.arange(len(x1)), counts)
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    band = b_lo[idx] + (np.arange(len(idx)) - starts)
    order = np.argsort(band, kind="stable")
    band = band[order]
    idx = idx[order]
    bounds = np.nonzero(np.diff(band))[0] + 1
    pieces = []
    for seg_band, seg in zip(band[np.r_[0, bounds]], np.split(idx, bounds)):
        lat_lo = origin + seg_band * h
        lat_hi = origin + (seg_band + 1) * h
        ex = np.concatenate([x1[seg], x2[seg]])
        pieces.append(
            (
                int(seg_band),
                float(max(lat_lo, ymin_all)) if band_deg is None else float(lat_lo),
                float(min(lat_hi, np.nextafter(ymax_all, np.inf))) if band_deg is None else float(lat_hi),
                float(ex.min()),
                float(ex.max()),
                x1[seg],
                y1[seg],
                x2[seg],
                y2[seg],
                part[seg].astype(np.int32),
            )
        )
    return pieces


def _list_array(chunks, pa_type):
    offsets = np.zeros(len(chunks) + 1, dtype=np.int32)
    if chunks:
        offsets[1:] = np.cumsum([len(c) for c in chunks])
        flat = np.concatenate(chunks) if offsets[-1] else np.zeros(0)
    else:
        flat = np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa_type))


def _piece_columns(pieces) -> list[pa.Array]:
    """The columns of ``PIECE_FIELDS``."""
    columns = list(zip(*pieces))
    numbers = [pa.array(columns[0], type=pa.int64())] + [pa.array(c, type=pa.float64()) for c in columns[1:5]]
    return numbers + [_list_array(c, pa.float64()) for c in columns[5:9]] + [_list_array(columns[9], pa.int32())]


def polygon_pieces(
    geometries: DataFrame, res: int = DEFAULT_RES, band_deg: float | None = None, keys: tuple[str, ...] = KEY_COLS
) -> DataFrame:
    """Pieces of the column ``geometry``, each with the ``keys`` columns of its row."""
    names = [*keys, *[f.name for f in PIECE_FIELDS]]
    source = geometries.select(*keys, "geometry")

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                found = [split_pieces(text, res, band_deg) for text in rows.column(len(keys)).to_pylist()]
                if any(found):
                    row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                    carried = [rows.column(n).take(row) for n in range(len(keys))]
                    yield pa.RecordBatch.from_arrays(carried + _piece_columns(itertools.chain(*found)), names=names)

    schema = StructType(source.schema.fields[:-1] + PIECE_FIELDS)
    return source.mapInArrow(to_pieces, schema)


SMALL_DISK_K = 10


def _small_pieces_cells(rows, res):
    """Cells of many small pieces at once: one grid disk around each piece's centre cell.

    Every centre inside a piece's box lies within the disk, whose radius is taken from
    the local spacing of cell centres; the disks of all pieces are built and projected
    in one vectorised pass, then each piece keeps the centres in its box and polygon.
    Returns a list of cell arrays (or None where the disk would be too large).
    """
    lon_c = np.array([(r["lon_lo"] + r["lon_hi"]) / 2 for r in rows])
    lat_c = np.array([(r["lat_lo"] + r["lat_hi"]) / 2 for r in rows])
    c0 = grid.geo_to_cell(lat_c, lon_c, res)
    ring = grid.grid_disk(c0, 1)
    rlat, rlon = grid.cell_to_geo(ring.ravel())
    rlat = rlat.reshape(ring.shape)
    rlon = rlon.reshape(ring.shape)
    clat, clon = grid.cell_to_geo(c0)
    dy = rlat - clat[:, None]
    dx = (rlon - clon[:, None]) * np.cos(np.radians(clat))[:, None]
    d = np.hypot(dx, dy)
    spacing = np.where(d > 0, d, np.inf).min(axis=1)
    half_w = np.array([(r["lon_hi"] - r["lon_lo"]) / 2 for r in rows]) * np.cos(np.radians(lat_c))
    half_h = np.array([(r["lat_hi"] - r["lat_lo"]) / 2 for r in rows])
    # the grid is stretched by up to 1.26, so a cell reaches 0.73 spacings from its centre and rings are 0.8 apart
    k = np.ceil((np.hypot(half_w, half_h) + 0.75 * spacing) / (0.8 * spacing)).astype(np.int64)
    out = [None] * len(rows)
    for kk in np.unique(k[k <= SMALL_DISK_K]):
        idx = np.nonzero(k == kk)[0]
        disk = grid.grid_disk(c0[idx], int(kk))
        dlat, dlon = grid.cell_to_geo(np.where(disk >= 0, disk, c0[idx][:, None]).ravel())
        dlat = dlat.reshape(disk.shape)
        dlon = dlon.reshape(disk.shape)
        boxes = np.array([[rows[i][c] for c in _NUMBERS] for i in idx])
        lat_lo, lat_hi, lon_lo, lon_hi = boxes.T[:, :, None]
        piece, place = np.nonzero((disk >= 0) & (dlat >= lat_lo) & (dlat < lat_hi) & (dlon >= lon_lo) & (dlon <= lon_hi))
        inside = _inside_own_piece([rows[i] for i in idx], piece, dlon[piece, place], dlat[piece, place])
        piece, cells = piece[inside], disk[piece, place][inside]
        order = np.lexsort((cells, piece))
        piece, cells = piece[order], cells[order]
        new = np.r_[True, (piece[1:] != piece[:-1]) | (cells[1:] != cells[:-1])][: len(cells)]
        bounds = np.searchsorted(piece[new], np.arange(len(idx) + 1))
        for i, start, stop in zip(idx, bounds, bounds[1:]):
            out[i] = cells[new][start:stop] if stop > start else cells[:0]
    return out


# pieces with more cells in their box are filled from coarse to fine
LARGE_PIECE_CELLS = 10_000
# they start from cells this many resolutions coarser, each with 343 cells
COARSE_STEPS = 3
COARSE_CELLS_AT_ONCE = 1024
# how far the centres of cells 1, 2 and 3 resolutions finer are from that of the cell they lie in, in roots of its
# area: at most 0.442, 0.602 and 0.664 anywhere on the grid
REACH = (0.0, 0.47, 0.63, 0.7)


def _reach(level: int, res: int) -> float:
    return REACH[res - level] * math.sqrt(cell_area_deg2(level))


def _large_piece_cells(piece: dict, res: int) -> np.ndarray:
    """Cells of one piece, from coarse to fine.

    A coarse cell that no edge comes near lies inside or outside as a whole.  Only the others are divided, so
    the tests grow with the length of the outline, not with the area.
    """
    edges = [piece[c] for c in _EDGES]
    coarse = max(res - COARSE_STEPS, 0)
    reach = _reach(coarse, res)
    wide = _reach_in_longitude(reach, np.array([piece["lat_lo"], piece["lat_hi"]])).max()
    box = (piece["lon_lo"] - wide, piece["lon_hi"] + wide, piece["lat_lo"] - reach, piece["lat_hi"] + reach)
    _, *lattice, _, _ = grid.centres_in_boxes([box], coarse)
    start = grid.face_ijk_to_cell(*lattice, coarse)
    found = []
    for a in range(0, len(start), COARSE_CELLS_AT_ONCE):
        cells = start[a : a + COARSE_CELLS_AT_ONCE]
        for level in range(coarse, res):
            lat, lon = grid.cell_to_geo(cells)
            reach = _reach(level, res)
            divided = (lat - reach < piece["lat_lo"]) | (lat + reach >= piece["lat_hi"])
            beyond = (lat + reach < piece["lat_lo"]) | (lat - reach >= piece["lat_hi"])
            divided |= geo.near_edges(lon, lat, _reach_in_longitude(reach, lat), reach, *edges)
            whole = ~divided
            whole[whole] = geo.points_in_polygon(lon[whole], lat[whole], *edges, piece["part"])
            found.append(_cells_within(cells[whole], res - level))
            cells = _cells_within(cells[divided & ~beyond], 1)
        lat, lon = grid.cell_to_geo(cells)
        inside = (lat >= piece["lat_lo"]) & (lat < piece["lat_hi"])
        inside[inside] = geo.points_in_polygon(lon[inside], lat[inside], *edges, piece["part"])
        found.append(cells[inside])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64)


def _reach_in_longitude(reach: float, lat: np.ndarray) -> np.ndarray:
    return np.minimum(reach / np.cos(np.radians(np.minimum(np.abs(lat) + reach, 89.9))), 360.0)


def _cells_within(cells: np.ndarray, steps: int) -> np.ndarray:
    """The cells ``steps`` resolutions finer that lie in cells of one resolution."""
    for _ in range(steps):
        cells = grid.cell_children(cells).ravel()
        cells = cells[cells >= 0]
    return cells


EDGE_TESTS_AT_ONCE = 2_000_000


def _inside_own_piece(pieces: list[dict], piece: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether each point lies in its piece; ``geometry.points_in_polygon`` for many pieces at once."""
    count = np.array([len(p["x1"]) for p in pieces])
    first = np.cumsum(count) - count
    x1, y1, x2, y2, part = (np.concatenate([p[c] for p in pieces]) for c in (*_EDGES, "part"))
    up = y1 <= y2
    x1, y1, x2, y2 = np.where(up, x1, x2), np.where(up, y1, y2), np.where(up, x2, x1), np.where(up, y2, y1)
    parts = int(part.max()) + 1
    inside = np.zeros(len(x), dtype=bool)
    tests = np.cumsum(count[piece])
    for some in np.split(np.arange(len(x)), np.flatnonzero(np.diff(tests // EDGE_TESTS_AT_ONCE)) + 1):
        edges = count[piece[some]]
        point = np.repeat(np.arange(len(some)), edges)
        edge = np.arange(len(point)) + np.repeat(first[piece[some]] - np.cumsum(edges) + edges, edges)
        py = y[some][point]
        spans = (y1[edge] <= py) & (py < y2[edge])
        point, edge, py = point[spans], edge[spans], py[spans]
        crossed = x[some][point] < x1[edge] + (py - y1[edge]) * (x2[edge] - x1[edge]) / (y2[edge] - y1[edge])
        crossings = np.bincount(point[crossed] * parts + part[edge[crossed]], minlength=len(some) * parts)
        inside[some] = (crossings.reshape(-1, parts) % 2 == 1).any(axis=1)
    return inside


def _fill_many(rows, res):
    """Cells of several pieces, with projection and id conversion done in one pass."""
    boxes = [(r["lon_lo"], r["lon_hi"], r["lat_lo"], r["lat_hi"]) for r in rows]
    bi, fa, ni, nj, nk, lat, lon = grid.centres_in_boxes(boxes, res)
    order = np.argsort(bi, kind="stable")
    bi, fa, ni, nj, nk, lat, lon = (a[order] for a in (bi, fa, ni, nj, nk, lat, lon))
    bounds = np.searchsorted(bi, np.arange(len(rows) + 1))
    inside = np.zeros(len(bi), dtype=bool)
    for p, r in enumerate(rows):
        a, b = bounds[p], bounds[p + 1]
        if b > a:
            inside[a:b] = geo.points_in_polygon(
                lon[a:b], lat[a:b],
                np.asarray(r["x1"]), np.asarray(r["y1"]), np.asarray(r["x2"]), np.asarray(r["y2"]),
                np.asarray(r["part"], dtype=np.int32),
            )
    cells = grid.face_ijk_to_cell(fa[inside], ni[inside], nj[inside], nk[inside], res)
    kept = bi[inside]
    split = np.searchsorted(kept, np.arange(len(rows) + 1))
    return [cells[split[p] : split[p + 1]] for p in range(len(rows))]


def _piece_rows(batch: pa.RecordBatch) -> list[dict]:
    """The pieces of a batch, with their edges as arrays."""
    columns = {c: batch.column(c).to_numpy() for c in _NUMBERS}
    for c in (*_EDGES, "part"):
        column = batch.column(c)
        columns[c] = np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())[:-1])
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def _cells_of(rows: list[dict], res: int) -> list[np.ndarray]:
    """Cells of each piece; large pieces are filled a bounded number of cells at a time."""
    out: list = [None] * len(rows)
    small = [n for n, r in enumerate(rows) if max(r["lon_hi"] - r["lon_lo"], r["lat_hi"] - r["lat_lo"]) < 0.01]
    if small:
        for n, cells in zip(small, _small_pieces_cells([rows[n] for n in small], res)):
            out[n] = cells
    together, size = [], 0.0
    for n, r in enumerate(rows):
        if out[n] is None:
            cells = (r["lon_hi"] - r["lon_lo"]) * (r["lat_hi"] - r["lat_lo"]) / cell_area_deg2(res)
            if cells > LARGE_PIECE_CELLS:
                out[n] = _large_piece_cells(r, res)
            else:
                together.append(n)
                size += cells
        if together and (size > CELLS_AT_ONCE or n == len(rows) - 1):
            for m, cells in zip(together, _fill_many([rows[m] for m in together], res)):
                out[m] = cells
            together, size = [], 0.0
    return out


def fill_pieces(pieces: DataFrame, res: int = DEFAULT_RES, keys: tuple[str, ...] = KEY_COLS) -> DataFrame:
    """Each piece's ``keys`` and the array ``cells``; pieces without a cell give no row."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("x1").value_lengths().to_numpy()
            # few pieces at a time if they are large, so that their cells fit in memory
            wide = (batch.column("lon_hi").to_numpy() - batch.column("lon_lo").to_numpy()) * (batch.column("lat_hi").to_numpy() - batch.column("lat_lo").to_numpy())
            part = np.cumsum(wide / cell_area_deg2(res) + size) // CELLS_AT_ONCE
            bounds = np.unique(np.concatenate([np.flatnonzero(np.diff(part)) + 1, np.arange(0, len(part), 1024), [len(part)]]))
            for a, b in itertools.pairwise(bounds.tolist()):
                rows = batch.slice(a, b - a)
                cells = _cells_of(_piece_rows(rows), res)
                some = pa.array([len(c) > 0 for c in cells])
                filled = pa.RecordBatch.from_arrays([*rows.columns[: len(keys)], _list_array(cells, pa.int64())], names=[*keys, "cells"])
                yield filled.filter(some)

    schema = StructType(pieces.schema.fields[: len(keys)] + [StructField("cells", ArrayType(LongType()))])
    return pieces.mapInArrow(fill, schema)


def _cells_batch(a1, a2, ac):
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate(a1), type=pa.int64()),
            pa.array(np.concatenate(a2), type=pa.int32()),
            pa.array(np.concatenate(ac), type=pa.int64()),
        ],
        names=["_gk1", "_gk2", "h3_10_id"],
    )


def _spread(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(n, 1))


def _distinct_geometries(features: DataFrame, geometry: str) -> DataFrame:
    return (
        features.where(F.col(geometry).isNotNull())
        .select(*geometry_keys(geometry), F.col(geometry).alias("geometry"))
        .distinct()
    )


def geometry_cells(features: DataFrame, geometry: str = "geometry", res: int = DEFAULT_RES) -> DataFrame:
    """Cells of each distinct geometry text: rows (_gk1, _gk2, h3_10_id)."""
    pieces = _spread(polygon_pieces(_distinct_geometries(features, geometry), res))
    return fill_pieces(pieces, res).select(*KEY_COLS, F.explode("cells").alias("h3_10_id"))


def fill_polygons(
    features: DataFrame,
    geometry: str = "geometry",
    res: int = DEFAULT_RES,
    cell_col: str = "h3_10_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per feature row and covered cell: the feature's columns plus the cell id.

    Features whose geometry is null, empty, malformed or not polygonal, and features
    holding no cell centre, give no rows.  Identical feature rows each get the cells.
    ``keep`` limits the feature columns carried to the output (the geometry text is
    then not copied onto every cell).
    """
    cols = list(keep) if keep is not None else features.columns
    keys = ("feature",) if cols else ()
    rows = features.where(F.col(geometry).isNotNull()).select(*[F.struct(*cols).alias(k) for k in keys], F.col(geometry).alias("geometry"))
    filled = fill_pieces(_spread(polygon_pieces(rows, res, keys=keys)), res, keys)
    return filled.select(*keys, F.explode("cells").alias(cell_col)).select(*[F.col("feature")[c].alias(c) for c in cols], cell_col)


def polygon_cell_arrays(
    features: DataFrame,
    geometry: str = "geometry",
    res: int = DEFAULT_RES,
) -> DataFrame:
    """Each feature row with ``cells``: sorted distinct cell ids whose centre it holds.

    A fillable polygon holding no centre gets an empty array; unusable geometry null.
    """
    filled = fill_pieces(_spread(polygon_pieces(_distinct_geometries(features, geometry), res)), res)
    arrays = filled.groupBy(*KEY_COLS).agg(F.sort_array(F.flatten(F.collect_list("cells"))).alias("_cells"))
    keyed = features.select("*", *geometry_keys(geometry), _fillable(geometry).alias("_ok"))
    # Spark takes the arrays for small and would broadcast them
    out = keyed.join(arrays.hint("merge"), on=list(KEY_COLS), how="left")
    cells_col = F.when(F.col("_ok"), F.coalesce(F.col("_cells"), F.array().cast("array<bigint>")))
    return out.select(*features.columns, cells_col.alias("cells"))


def _fillable(geometry: str):
    from pyspark.sql.functions import arrow_udf
    from pyspark.sql.types import BooleanType

    @arrow_udf(BooleanType())
    def ok(text: pa.Array) -> pa.Array:
        return pa.array([geo.invalid_reason(t) is None for t in text.to_pylist()], type=pa.bool_())

    return ok(F.col(geometry))


def outline_cells(features: DataFrame, geometry: str = "geometry", res: int = DEFAULT_RES) -> DataFrame:
    """Cells the outline of each distinct geometry passes through: (_gk1, _gk2, h3_10_id).

    The outline is sampled at an eighth of the cell spacing, so every cell the outline
    crosses is found or is next to a found one; all of these are tested exactly.  Work
    grows with the perimeter only.
    """
    distinct = _distinct_geometries(features, geometry)
    step = math.sqrt(cell_area_deg2(res)) / 8.0

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in KEY_COLS]
            edges, owners, samples = [], [], 0
            for n, text in enumerate(batch.column("geometry").to_pylist()):
                parts = geo.polygon_parts(text)
                if parts:
                    edges.append(geo.edges_of(parts)[:4])
                    owners.append(np.full(len(edges[-1][0]), n))
                    x1, y1, x2, y2 = edges[-1]
                    samples += len(x1) + np.hypot(x2 - x1, y2 - y1).sum() / step
                # many small outlines are cheaper together
                if edges and (samples > OUTLINE_SAMPLES_AT_ONCE or n == batch.num_rows - 1):
                    owner, cells = _outline_cells(*map(np.concatenate, zip(*edges)), np.concatenate(owners), step, res)
                    yield _cells_batch(*[[key[owner]] for key in keys], [cells])
                    edges, owners, samples = [], [], 0

    return distinct.mapInArrow(outline, "_gk1 bigint, _gk2 int, h3_10_id bigint")


OUTLINE_SAMPLES_AT_ONCE = 50_000


def _outline_cells(x1, y1, x2, y2, owner, step, res) -> tuple[np.ndarray, np.ndarray]:
    """Outlines and the cells that one of their edges passes through, each pair once; ``owner`` is each edge's outline."""
    n = np.maximum(1, np.ceil(np.hypot(x2 - x1, y2 - y1) / step).astype(np.int64))
    e = np.repeat(np.arange(len(x1)), n + 1)
    t = (np.arange(len(e)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)) / n[e]
    cell = grid.geo_to_cell(y1[e] + t * (y2[e] - y1[e]), x1[e] + t * (x2[e] - x1[e]), res)
    edge, cells = _crossed_cells(x1, y1, x2, y2, e, cell)
    order = np.lexsort((cells, owner[edge]))
    owner, cells = owner[edge][order], cells[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (cells[1:] != cells[:-1])][: len(cells)]
    return owner[new], cells[new]


def _crossed_cells(x1, y1, x2, y2, edge, cell) -> tuple[np.ndarray, np.ndarray]:
    """Edges and the cells they pass through, out of each edge's sampled cells and their neighbours."""
    edge, cell = edge[cell >= 0], cell[cell >= 0]
    new = np.r_[True, (edge[1:] != edge[:-1]) | (cell[1:] != cell[:-1])][: len(cell)]
    edge, cell = edge[new], cell[new]
    near = grid.grid_disk(cell, 1)
    edge, near = np.repeat(edge, near.shape[1])[near.ravel() >= 0], near.ravel()[near.ravel() >= 0]
    cells, place = np.unique(near, return_inverse=True)
    pairs = np.unique(edge * len(cells) + place)
    edge, place = np.divmod(pairs, max(len(cells), 1))

    corner_x, corner_y, whole = _corners(cells)
    ax, ay, bx, by = (a[edge][:, None] for a in (x1, y1, x2, y2))
    cx, cy = corner_x[place], corner_y[place]
    dx, dy = np.roll(cx, -1, 1) - cx, np.roll(cy, -1, 1) - cy
    # how far inside of each side both ends of the edge lie, and the stretch of it that is inside of all
    start, stop = dx * (ay - cy) - dy * (ax - cx), dx * (by - cy) - dy * (bx - cx)
    change = stop - start
    at = -start / np.where(change == 0, 1, change)
    enters = np.where(change > 0, at, 0).max(1)
    leaves = np.where(change < 0, at, 1).min(1)
    crossed = (np.maximum(enters, 0) <= np.minimum(leaves, 1)) & ((change != 0) | (start >= 0)).all(1)
    crossed |= ~whole[place]
    return edge[crossed], cells[place[crossed]]


def _corners(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corners of cells, counter-clockwise: each is the mean of three cell centres that surround it.

    The last array is false for the twelve pentagons, whose corners are not given.
    """
    ring = grid.grid_disk(cells, 1)
    ring = ring[ring != cells[:, None]].reshape(len(cells), 6)
    whole = (ring >= 0).all(1)
    lat, lon = grid.cell_to_geo(cells)
    ring_lat, ring_lon = grid.cell_to_geo(np.where(ring >= 0, ring, cells[:, None]).ravel())
    dx, dy = ring_lon.reshape(ring.shape) - lon[:, None], ring_lat.reshape(ring.shape) - lat[:, None]
    order = np.argsort(np.arctan2(dy, dx), axis=1)
    dx, dy = np.take_along_axis(dx, order, 1), np.take_along_axis(dy, order, 1)
    return lon[:, None] + (dx + np.roll(dx, -1, 1)) / 3, lat[:, None] + (dy + np.roll(dy, -1, 1)) / 3, whole


def outline_cells_of(features: DataFrame, keep: list[str], geometry: str = "geometry", res: int = DEFAULT_RES) -> DataFrame:
    """Outline cells of each feature with the ``keep`` columns of the feature."""
    cells = outline_cells(features, geometry, res)
    keyed = features.select(*keep, *geometry_keys(geometry))
    return keyed.join(cells.hint("merge"), on=list(KEY_COLS)).select(*keep, "h3_10_id")


def touching_cells(features: DataFrame, geometry: str = "geometry", res: int = DEFAULT_RES) -> DataFrame:
    """Cells a polygon touches: centre-in-polygon cells plus the cells its outline crosses.

    A patch smaller than a cell still yields the cell(s) it lies in.
    """
    cols = features.columns
    fill = geometry_cells(features, geometry, res)
    edge_cells = outline_cells(features, geometry, res)
    cells = fill.unionByName(edge_cells).distinct()
    keyed = features.select("*", *geometry_keys(geometry))
    out = keyed.join(cells.hint("merge"), on=list(KEY_COLS), how="inner")
    return out.select(*[F.col(c) for c in cols], F.col("h3_10_id"))


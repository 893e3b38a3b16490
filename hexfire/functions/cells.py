"""Hexagonal grid functions as Spark columns.

Point-to-cell, cell centres and grid disks run as Arrow UDFs over whole record batches
with the NumPy kernels of ``_hexgrid``; 64-bit cell ids never pass through floating
point.  Parent cells and labels are plain Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hexfire.functions import _hexgrid as grid

DEFAULT_RES = 10

_CENTRE_TYPE = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])


def _int64_array(values: np.ndarray, invalid: np.ndarray) -> pa.Array:
    return pa.array(values, type=pa.int64(), mask=invalid)


@functools.lru_cache(maxsize=None)
def _point_cell_udf(res: int):
    @arrow_udf(LongType())
    def point_cell(lat: pa.Array, lon: pa.Array) -> pa.Array:
        la = lat.to_numpy(zero_copy_only=False).astype(np.float64)
        lo = lon.to_numpy(zero_copy_only=False).astype(np.float64)
        h = grid.geo_to_cell(la, lo, res)
        return _int64_array(h, h < 0)

    return point_cell


def cell_of(lon: Column | str, lat: Column | str, res: int = DEFAULT_RES) -> Column:
    """Cell id at resolution ``res`` holding the point (lon, lat) in degrees.

    Keyword order is longitude first; the result is null when either coordinate is null
    or NaN, or latitude is outside [-90, 90] or longitude outside [-180, 180].
    """
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    return _point_cell_udf(int(res))(lat_c.cast("double"), lon_c.cast("double"))


def _cells_in(arr: pa.Array):
    invalid = arr.is_null().to_numpy(zero_copy_only=False)
    h = arr.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return h, invalid


@arrow_udf(_CENTRE_TYPE)
def _centre_udf(cell: pa.Array) -> pa.Array:
    h, invalid = _cells_in(cell)
    lat = np.full(len(h), np.nan)
    lon = np.full(len(h), np.nan)
    ok = ~invalid & (h > 0)
    if ok.any():
        lat[ok], lon[ok] = grid.cell_to_geo(h[ok])
    mask = ~ok
    return pa.StructArray.from_arrays(
        [pa.array(lat, mask=mask), pa.array(lon, mask=mask)], names=["lat", "lon"], mask=pa.array(mask)
    )


def cell_centre(cell: Column | str) -> Column:
    """Centre of a cell as struct<lat, lon> in degrees."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return _centre_udf(c.cast("bigint"))


@functools.lru_cache(maxsize=None)
def _disk_udf(k: int):
    @arrow_udf(ArrayType(LongType()))
    def disk(cell: pa.Array) -> pa.Array:
        h, invalid = _cells_in(cell)
        ok = ~invalid & (h > 0)
        width = len(grid.hex_disk_offsets(k))
        rings = np.full((len(h), width), -1, dtype=np.int64)
        if ok.any():
            rings[ok] = grid.grid_disk(h[ok], k)
        # distinct cells per row, ascending, without a Python loop over rows
        rings = np.sort(rings, axis=1)
        keep = rings >= 0
        keep[:, 1:] &= rings[:, 1:] != rings[:, :-1]
        counts = keep.sum(axis=1)
        offsets = np.zeros(len(h) + 1, dtype=np.int32)
        offsets[1:] = np.cumsum(counts)
        flat = rings[keep]
        return pa.ListArray.from_arrays(
            pa.array(offsets, type=pa.int32()), pa.array(flat, type=pa.int64()), mask=pa.array(~ok)
        )

    return disk


def grid_disk(cell: Column | str, k: int = 1) -> Column:
    """Distinct cells within grid distance k of a cell, itself included, as an array."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return _disk_udf(int(k))(c.cast("bigint"))


def cell_parent(cell: Column | str, res: int) -> Column:
    """Ancestor cell at a coarser resolution, as a bit expression on the id."""
    c = F.col(cell) if isinstance(cell, str) else cell
    res = int(res)
    clear_res = ~(0xF << 52)
    fill = 0
    for r in range(res, grid.MAX_RES):
        fill |= 7 << (3 * (grid.MAX_RES - 1 - r))
    return c.bitwiseAND(F.lit(clear_res)).bitwiseOR(F.lit((res << 52) | fill))


def cell_resolution(cell: Column | str) -> Column:
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.shiftright(c, 52).bitwiseAND(F.lit(0xF)).cast("int")


def cell_label(cell: Column | str) -> Column:
    """Cell id as upper-case hexadecimal text, no prefix and no padding."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.upper(F.hex(c))

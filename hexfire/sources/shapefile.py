"""Zipped ESRI shapefiles as a Spark data source: one row per feature, geometry as WKT.

``spark.read.format("zipped_shapefile").option("path", "a.zip,b.zip").load()``

The driver reads only the headers (field list from the ``.dbf``, record count from
the ``.shx``); each task opens the archive and reads its own range of records, using
the ``.shx`` offsets to seek in the ``.shp`` and the fixed record size of the ``.dbf``.
Polygon rings are grouped into polygons by orientation (outer rings clockwise, holes
counter-clockwise, each hole going to the shell that contains it).  Layers in a
projected coordinate system are rejected: coordinates must be degrees.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import struct
import zipfile
from typing import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hexfire.sources.paths import open_store

RECORDS_PER_PARTITION = 20_000

# shape type codes of the format
NULL_SHAPE = 0
POINT_TYPES = {1, 11, 21}
POLYLINE_TYPES = {3, 13, 23}
POLYGON_TYPES = {5, 15, 25}
MULTIPOINT_TYPES = {8, 18, 28}


class ShapefileError(ValueError):
    """Raised for archives that are not usable shapefiles."""


def _open(path: str):
    fs, inner = open_store(path)
    return fs.open_input_file(inner)


class _Archive:
    """The members of one layer inside a zip archive."""

    def __init__(self, path: str, layer: str | None = None):
        self.path = path
        self._fh = _open(path)
        self.zip = zipfile.ZipFile(self._fh)
        names = self.zip.namelist()
        shps = [n for n in names if n.lower().endswith(".shp") and not posixpath.basename(n).startswith(".")]
        if layer:
            shps = [n for n in shps if posixpath.splitext(posixpath.basename(n))[0] == layer]
        if not shps:
            raise ShapefileError(f"no .shp member in {path}")
        if len(shps) > 1:
            raise ShapefileError(f"{path} has several layers; choose one by 'layer': {', '.join(sorted(shps))}")
        stem = posixpath.splitext(sorted(shps)[0])[0]
        lower = {n.lower(): n for n in names}
        self.member = {ext: lower.get((stem + "." + ext).lower()) for ext in ("shp", "shx", "dbf", "cpg", "prj")}
        self.encoding = "utf-8"
        if self.member["cpg"]:
            self.encoding = _codec(self.zip.read(self.member["cpg"]).decode("ascii", "ignore").strip())
        if self.member["prj"]:
            prj = self.zip.read(self.member["prj"]).decode("latin-1", "ignore").upper()
            if prj.lstrip().startswith("PROJCS") or "PROJCRS" in prj:
                raise ShapefileError(f"{path}: projected coordinate system; coordinates must be degrees")

    def close(self):
        self.zip.close()
        self._fh.close()

    def record_count(self) -> int:
        if self.member["shx"]:
            info = self.zip.getinfo(self.member["shx"])
            return max(0, (info.file_size - 100) // 8)
        if self.member["dbf"]:
            return _dbf_header(self.zip.read(self.member["dbf"])[:32])[0]
        raise ShapefileError(f"{self.path}: neither .shx nor .dbf")

    def fields(self):
        if not self.member["dbf"]:
            return []
        with self.zip.open(self.member["dbf"]) as f:
            head = f.read(32)
            _, header_len, _ = _dbf_header(head)
            desc = f.read(header_len - 32)
        return _dbf_fields(desc)


def _codec(name: str) -> str:
    """The Python codec of an encoding as ``.cpg`` files name it: by name or code page number, perhaps after
    "ANSI", "OEM" or "Windows".  Unknown names give ISO-8859-1, which reads any byte."""
    plain = re.sub("^(ANSI|OEM|WINDOWS|CP)[ _-]*", "", name.strip().upper())
    plain = re.sub(r"^(?:ISO[ _-]*)?(?:8859|2859)[ _-]?(\d+)$", r"ISO8859-\1", plain)
    for guess in ("UTF-8" if plain == "65001" else f"CP{plain}", plain):
        try:
            b"x".decode(guess)
            return guess
        except LookupError:
            continue
    return "ISO8859-1"


def _dbf_header(head: bytes):
    n_records, header_len, record_len = struct.unpack("<IHH", head[4:12])
    return n_records, header_len, record_len


def _dbf_fields(desc: bytes):
    out = []
    for off in range(0, len(desc) - 31, 32):
        if desc[off] == 0x0D:
            break
        raw = desc[off : off + 32]
        name = raw[:11].split(b"\x00")[0].decode("ascii", "ignore").strip()
        kind = chr(raw[11])
        length = raw[16]
        decimals = raw[17]
        out.append((name, kind, length, decimals))
    return out


def _spark_type(kind: str, length: int, decimals: int):
    if kind in ("N", "F"):
        return LongType() if (decimals == 0 and length <= 18 and kind == "N") else DoubleType()
    if kind == "D":
        return DateType()
    if kind == "L":
        return BooleanType()
    return StringType()


def _value(raw: bytes, kind: str, decimals: int, encoding: str):
    if kind == "C" or kind not in ("N", "F", "D", "L"):
        try:
            text = raw.decode(encoding)
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        text = text.rstrip(" \x00")
        return text
    text = raw.decode("ascii", "ignore").strip(" \x00*")
    if not text:
        return None
    if kind in ("N", "F"):
        try:
            return int(text) if (decimals == 0 and kind == "N" and "." not in text) else float(text)
        except ValueError:
            return None
    if kind == "D":
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))
        except ValueError:
            return None
    if kind == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text[:1].upper())
    return None


# ------------------------------------------------------------------------------ geometry


def _fmt(v: float) -> str:
    return repr(float(v))


def _coords(points, number=_fmt) -> str:
    return ", ".join(f"{number(x)} {number(y)}" for x, y in points)


def _signed_area(ring) -> float:
    s = 0.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        s += x1 * y2 - x2 * y1
    return s / 2.0


def _inside(pt, ring) -> bool:
    x, y = pt
    c = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            c = not c
    return c


def polygon_wkt(rings, number=_fmt) -> str | None:
    """WKT of shapefile rings: clockwise rings are shells, the others holes of a shell.

    ``number`` writes a coordinate as text.
    """
    rings = [r for r in rings if len(r) >= 4]
    if not rings:
        return None
    shells, holes = [], []
    for r in rings:
        (shells if _signed_area(r) <= 0 else holes).append(r)
    if not shells:
        shells, holes = holes, []
    polys = [[s] for s in shells]
    for h in holes:
        # with islands in holes several shells contain the hole; its own is the smallest
        around = [p for p in polys if _inside(h[0], p[0])]
        owner = min(around, key=lambda p: abs(_signed_area(p[0])), default=None)
        if owner is None:
            polys.append([h])
        else:
            owner.append(h)
    body = ["(" + ", ".join("(" + _coords(r, number) + ")" for r in p) + ")" for p in polys]
    if len(body) == 1:
        return "POLYGON " + body[0]
    return "MULTIPOLYGON (" + ", ".join(body) + ")"


def shape_wkt(content: bytes, number=_fmt) -> str | None:
    """WKT of one .shp record's content (x, y only); None for a null shape.

    ``number`` writes a polygon's coordinates as text.
    """
    if len(content) < 4:
        return None
    (kind,) = struct.unpack("<i", content[:4])
    if kind == NULL_SHAPE:
        return None
    if kind in POINT_TYPES:
        x, y = struct.unpack("<2d", content[4:20])
        return f"POINT ({_fmt(x)} {_fmt(y)})"
    if kind in MULTIPOINT_TYPES:
        (n,) = struct.unpack("<i", content[36:40])
        pts = struct.unpack(f"<{2 * n}d", content[40 : 40 + 16 * n])
        return "MULTIPOINT (" + ", ".join(f"({_fmt(pts[2*i])} {_fmt(pts[2*i+1])})" for i in range(n)) + ")"
    if kind in POLYLINE_TYPES or kind in POLYGON_TYPES:
        n_parts, n_points = struct.unpack("<2i", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44 : 44 + 4 * n_parts])) + [n_points]
        base = 44 + 4 * n_parts
        flat = struct.unpack(f"<{2 * n_points}d", content[base : base + 16 * n_points])
        pts = [(flat[2 * i], flat[2 * i + 1]) for i in range(n_points)]
        rings = [pts[parts[i] : parts[i + 1]] for i in range(n_parts)]
        if kind in POLYGON_TYPES:
            return polygon_wkt(rings, number)
        if len(rings) == 1:
            return "LINESTRING (" + _coords(rings[0]) + ")"
        return "MULTILINESTRING (" + ", ".join("(" + _coords(r) + ")" for r in rings) + ")"
    return None


# ------------------------------------------------------------------------------ data source


class _Range(InputPartition):
    def __init__(self, path: str, start: int, stop: int):
        self.path = path
        self.start = start
        self.stop = stop


class ZippedShapefileDataSource(DataSource):
    """Options: ``path`` (comma-separated archives), ``layer`` (a .shp name inside),
    ``recordsPerPartition``."""

    @classmethod
    def name(cls):
        return "zipped_shapefile"

    def _paths(self):
        return [p.strip() for p in self.options.get("path", "").split(",") if p.strip()]

    def schema(self):
        paths = self._paths()
        if not paths:
            raise ShapefileError("option 'path' is required")
        arch = _Archive(paths[0], self.options.get("layer"))
        try:
            fields = arch.fields()
        finally:
            arch.close()
        cols = [StructField(n, _spark_type(k, ln, dec), True) for n, k, ln, dec in fields]
        return StructType(cols + [StructField("geometry", StringType(), True)])

    def reader(self, schema):
        return _Reader(self._paths(), self.options, schema)


class _Reader(DataSourceReader):
    def __init__(self, paths, options, schema):
        self.paths = paths
        self.layer = options.get("layer")
        self.per_part = int(options.get("recordsPerPartition", RECORDS_PER_PARTITION))
        self.schema = schema

    def partitions(self):
        parts = []
        for p in self.paths:
            arch = _Archive(p, self.layer)
            try:
                n = arch.record_count()
            finally:
                arch.close()
            for start in range(0, max(n, 1), self.per_part):
                parts.append(_Range(p, start, min(n, start + self.per_part)))
        return parts

    def read(self, partition: _Range) -> Iterator[tuple]:
        arch = _Archive(partition.path, self.layer)
        try:
            yield from _read_range(arch, partition.start, partition.stop, len(self.schema.fields) - 1)
        finally:
            arch.close()


def _member_bytes(arch: _Archive, member: str, offset: int, size: int) -> bytes:
    """One contiguous byte range of a member (members are read one at a time)."""
    with arch.zip.open(member) as f:
        f.seek(offset)
        return f.read(size)


def _read_range(arch: _Archive, start: int, stop: int, n_attrs: int):
    if stop <= start:
        return
    count = stop - start
    geoms = [None] * count
    if arch.member["shx"] and arch.member["shp"]:
        index = _member_bytes(arch, arch.member["shx"], 100 + 8 * start, 8 * count)
        entries = [struct.unpack(">2i", index[8 * i : 8 * i + 8]) for i in range(len(index) // 8)]
        if entries:
            first = 2 * entries[0][0]
            last = max(2 * off + 8 + 2 * ln for off, ln in entries)
            block = _member_bytes(arch, arch.member["shp"], first, last - first)
            for i, (off, ln) in enumerate(entries):
                a = 2 * off - first + 8
                geoms[i] = shape_wkt(block[a : a + 2 * ln])
    rows = [None] * count
    if arch.member["dbf"]:
        head = _member_bytes(arch, arch.member["dbf"], 0, 32)
        _, header_len, record_len = _dbf_header(head)
        fields = _dbf_fields(_member_bytes(arch, arch.member["dbf"], 32, header_len - 32))
        data = _member_bytes(arch, arch.member["dbf"], header_len + start * record_len, count * record_len)
        for i in range(count):
            rec = data[i * record_len : (i + 1) * record_len]
            if len(rec) < record_len or rec[:1] == b"\x1a":
                rows[i] = "end"
                continue
            if rec[:1] == b"*":
                rows[i] = "deleted"
                continue
            pos, attrs = 1, []
            for _, kind, length, dec in fields:
                attrs.append(_value(rec[pos : pos + length], kind, dec, arch.encoding))
                pos += length
            rows[i] = tuple(attrs)
    for i in range(count):
        if rows[i] in ("end", "deleted"):
            continue
        attrs = rows[i] if rows[i] is not None else (None,) * n_attrs
        yield tuple(attrs) + (geoms[i],)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ZippedShapefileDataSource)


def read_shapefiles(spark: SparkSession, paths: list[str], layer: str | None = None) -> DataFrame:
    """Features of zipped shapefiles with their attributes and WKT geometry."""
    from hexfire.session import ensure_package

    ensure_package(spark)
    register(spark)
    reader = spark.read.format("zipped_shapefile").option("path", ",".join(paths))
    if layer:
        reader = reader.option("layer", layer)
    return reader.load()


def shapefile_to_table(spark: SparkSession, source: str, table: str, download_dir: str | None = None, layer: str | None = None) -> str:
    """Load one zipped shapefile (a path, or a URL fetched first) into a bronze table.

    The table is overwritten; returns its name.  ``layer`` is the name of the ``.shp`` file to read, needed if
    the archive has several.
    """
    from hexfire import catalog

    path = source
    if source.startswith(("http://", "https://")):
        from hexfire.session import run_dir
        from hexfire.sources.fetch import fetch

        target = download_dir or run_dir(spark, "shapefiles")
        listing = spark.createDataFrame([(source,)], "url string")
        row = fetch(listing, target).first()
        if row["error"]:
            raise ShapefileError(f"{source}: {row['error']}")
        path = f"{target}/{row['file_name']}"
    catalog.overwrite(read_shapefiles(spark, [path], layer), table)
    return table


__all__ = [
    "ShapefileError",
    "ZippedShapefileDataSource",
    "polygon_wkt",
    "read_shapefiles",
    "register",
    "shape_wkt",
    "shapefile_to_table",
]

"""Zipped polygon shapefiles held in a table: one archive a row, its bytes in a column.

Archives are spread over tasks and each is read on its own, so many archives load at once.  Those that
cannot be opened give no features; ``unreadable`` lists them with the reason.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexfire import catalog
from hexfire.session import ensure_package
from hexfire.sources.shapefile import POLYGON_TYPES, POLYLINE_TYPES, ShapefileError, _codec, _dbf_fields, _dbf_header, _value, shape_wkt
from hexfire.sources.tables import read_table

SCAR_FIELDS = "scar_id long, burn_date date, municipio string, area_km2 double"
UNREADABLE = "bronze_shp_unreadable"
ROWS_PER_BATCH = 2_000


def scan_archives(archives: DataFrame, fields: str) -> DataFrame:
    """One row per feature of the archives in ``archives`` (``file_name``, ``content``).

    Returns ``file_name``, ``record_no`` (from 1), the ``fields`` wanted from the attribute table, by
    name and null where a layer lacks them, ``crs`` (name of the coordinate system) and ``geometry`` as
    WKT in the coordinates of the file.  Blank attributes and null shapes are null; records marked
    deleted are left out.  Text without a stated encoding is ISO-8859-1.
    """
    spark = archives.sparkSession
    ensure_package(spark)
    wanted = StructType.fromDDL(fields).names
    schema = StructType.fromDDL(f"file_name string, record_no long, {fields}, crs string, geometry string")
    columns = to_arrow_schema(schema)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                try:
                    members = _members(content.as_py())
                except ShapefileError:
                    continue
                rows = []
                for row in _features(members, wanted):
                    rows.append((name, *row))
                    if len(rows) == ROWS_PER_BATCH:
                        yield _batch(rows, columns)
                        rows = []
                if rows:
                    yield _batch(rows, columns)

    return _spread(archives).mapInArrow(features, schema)


def unreadable(archives: DataFrame) -> DataFrame:
    """``file_name`` and ``error`` of each archive that ``scan_archives`` cannot open."""
    ensure_package(archives.sparkSession)

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file_name").to_pylist(), batch.column("content")):
                try:
                    _members(content.as_py())
                except ShapefileError as e:
                    yield pa.RecordBatch.from_arrays([pa.array([name], pa.string()), pa.array([str(e)])], ["file_name", "error"])

    return _spread(archives).mapInArrow(errors, "file_name string, error string")


def shapefile_scan(spark: SparkSession, base_dir: str, namespace: str | None = None) -> DataFrame:
    """Burned-area scars of all monthly archives; archives that cannot be opened go to a table of their own."""
    archives = read_table(spark, base_dir, "shapefile_archives")
    ns = catalog.ensure_namespace(spark, namespace or catalog.namespace_for(base_dir))
    catalog.overwrite(unreadable(archives), catalog.table_name(ns, UNREADABLE))
    return scan_archives(archives, SCAR_FIELDS)


def _spread(archives: DataFrame) -> DataFrame:
    """Archives are few and large, so each gets a place of its own."""
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("file_name", "content").repartition(tasks)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema.names)


def _members(content: bytes | None) -> dict[str, bytes]:
    """The files of the layer in an archive, by extension in lower case."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = [n for n in archive.namelist() if not posixpath.basename(n).startswith(".")]
            found = {posixpath.splitext(n)[1].lower(): archive.read(n) for n in names if not n.endswith("/")}
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError) as e:
        raise ShapefileError(str(e)) from e
    if ".shp" not in found:
        raise ShapefileError("no .shp member")
    if sum(n.lower().endswith(".shp") for n in names) > 1:
        raise ShapefileError("more than one layer")
    _check_whole(found)
    return found


def _check_whole(members: dict[str, bytes]) -> None:
    """Raises an error if the shapes or the attribute table end too early, as after a broken copy."""
    shapes, at = members[".shp"], 100
    while at < len(shapes):
        try:
            content = at + 8
            at = content + 2 * struct.unpack_from(">i", shapes, at + 4)[0]
            kind = struct.unpack_from("<i", shapes, content)[0]
            parts, points = struct.unpack_from("<2i", shapes, content + 36) if kind in POLYGON_TYPES | POLYLINE_TYPES else (0, 0)
        except struct.error as e:
            raise ShapefileError("the .shp member is cut short") from e
        if max(at, content + 4 + bool(points) * (40 + 4 * parts + 16 * points)) > len(shapes) or at <= content:
            raise ShapefileError("the .shp member is cut short")
    table = members.get(".dbf")
    if table is not None:
        count, header, width = _dbf_header(table) if len(table) >= 32 else (1, 0, 0)
        if len(table) < header + count * width or not header:
            raise ShapefileError("the .dbf member is cut short")


def _features(members: dict[str, bytes], wanted: list[str]) -> Iterator[tuple]:
    crs = re.search('"([^"]*)"', members.get(".prj", b"").decode("latin-1"))
    encoding = _codec(members[".cpg"].decode("ascii", "ignore").strip()) if members.get(".cpg", b"").strip() else "latin-1"
    attributes = _attributes(members.get(".dbf"), wanted, encoding)
    shapes, at, number = members[".shp"], 100, 0
    while at + 8 <= len(shapes):
        size = 2 * struct.unpack_from(">i", shapes, at + 4)[0]
        number += 1
        values = next(attributes, (None,) * len(wanted))
        if values is not None:
            yield number, *values, crs and crs[1], shape_wkt(shapes[at + 8 : at + 8 + size], _six_decimals)
        at += 8 + size


def _attributes(table: bytes | None, wanted: list[str], encoding: str) -> Iterator[tuple | None]:
    """The wanted values of each record in turn; None for a deleted one."""
    if not table:
        return
    count, header, width = _dbf_header(table[:32])
    places, at = {}, 1
    for name, kind, length, decimals in _dbf_fields(table[32:header]):
        places[name.lower()] = (at, at + length, kind, decimals)
        at += length
    for start in range(header, min(header + count * width, len(table)), width):
        record = table[start : start + width]
        if record[:1] == b"*":
            yield None
            continue
        values = []
        for name in wanted:
            first, last, kind, decimals = places.get(name.lower(), (0, 0, "C", 0))
            value = _value(record[first:last], kind, decimals, encoding)
            values.append(None if value == "" else value)
        yield tuple(values)


def _six_decimals(value: float) -> str:
    text = f"{value:.6f}".rstrip("0").rstrip(".")
    return "0" if text == "-0" else text

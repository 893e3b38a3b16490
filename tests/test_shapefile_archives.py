"""Shapefiles held in a table, from archives made here byte by byte and from the given ones."""

import datetime as dt
import io
import os
import re
import struct
import zipfile

from hexfire import catalog
from hexfire.sources.shapefile_archives import SCAR_FIELDS, UNREADABLE, scan_archives, shapefile_scan, unreadable

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
SQUARE = [(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)]
HOLE = [(1, 1), (2.5, 1), (2.5, 2.1234567), (1, 1)]


def polygon(*rings):
    points = [p for r in rings for p in r]
    starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
    return struct.pack(f"<i4d2i{len(rings)}i", 5, 0, 0, 4, 4, len(rings), len(points), *starts) + b"".join(struct.pack("<2d", *p) for p in points)


def archive(records, stem="LAYER/SCARS", cpg=None, cut=None):
    """``records``: deleted or not, id, date, name and shape.  ``cut`` names a member to break off halfway."""
    shapes = b"".join(struct.pack(">2i", k + 1, len(r[4]) // 2) + r[4] for k, r in enumerate(records))
    fields = [(b"municipio", b"C", 8, 0), (b"scar_id", b"N", 6, 0), (b"burn_date", b"D", 8, 0)]
    described = b"".join(struct.pack("<11sc4xBB14x", *f) for f in fields) + b"\r"
    rows = b"".join((b"*" if gone else b" ") + name.encode("latin-1").ljust(8) + str(i).rjust(6).encode() + day.ljust(8).encode() for gone, i, day, name, _ in records)
    table = struct.pack("<4xIHH20x", len(records), 32 + len(described), 23) + described + rows
    out = io.BytesIO()
    members = {"SHP": bytes(100) + shapes, "DBF": table, "PRJ": b'GEOGCS["Some degrees",DATUM["x"]]'} | ({"CPG": cpg} if cpg else {})
    with zipfile.ZipFile(out, "w") as z:
        for kind, data in members.items():
            z.writestr(f"{stem}.{kind}", data[: len(data) - 20] if kind == cut else data)
    return out.getvalue()


def test_features_of_archives_in_a_table(spark):
    whole = archive([(False, 7, "20240305", "Belém", polygon(SQUARE, HOLE)), (True, 8, "", "x", polygon(SQUARE)), (False, "", "", "", struct.pack("<i", 0))])
    rows = [("a.zip", whole, 1), ("cut.zip", whole[:150], 2), ("none.zip", None, 3)]
    table = spark.createDataFrame(rows, "file_name string, content binary, crs int")
    got = sorted(map(tuple, scan_archives(table, SCAR_FIELDS).collect()), key=lambda r: r[1])
    shape = "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0), (1 1, 2.5 1, 2.5 2.123457, 1 1))"
    assert got == [
        ("a.zip", 1, 7, dt.date(2024, 3, 5), "Belém", None, "Some degrees", shape),
        ("a.zip", 3, None, None, None, None, "Some degrees", None),
    ]
    assert {r.file_name for r in unreadable(table).collect()} == {"cut.zip", "none.zip"}
    assert scan_archives(table.limit(0), SCAR_FIELDS).count() == 0


def test_archives_with_a_broken_member_are_listed_and_do_not_stop_others(spark):
    records = [(False, 7, "20240305", "Belém", polygon(SQUARE, HOLE)), (False, 8, "", "x", polygon(SQUARE))]
    rows = [("good.zip", archive(records)), ("shp.zip", archive(records, cut="SHP")), ("dbf.zip", archive(records, cut="DBF"))]
    table = spark.createDataFrame(rows, "file_name string, content binary")
    assert {r.file_name for r in scan_archives(table, SCAR_FIELDS).collect()} == {"good.zip"}
    assert {r.file_name: r.error for r in unreadable(table).collect()} == {"shp.zip": "the .shp member is cut short", "dbf.zip": "the .dbf member is cut short"}


def test_encodings_as_tools_name_them(spark):
    record = [(False, 7, "20240305", "Belém", polygon(SQUARE))]
    names = [b"ANSI 1252", b"88591", b"ISO-8859-1", b"windows-1252", b"OEM 1252", b"no such encoding", b" "]
    table = spark.createDataFrame([(str(k), archive(record, cpg=n)) for k, n in enumerate(names)], "file_name string, content binary")
    assert [r.municipio for r in scan_archives(table, SCAR_FIELDS).collect()] == ["Belém"] * len(names)


def test_given_archives_are_read_whole(spark):
    rows = shapefile_scan(spark, SF, "scars").collect()
    assert len({(r.file_name, r.record_no) for r in rows}) == len(rows)
    known = [r.scar_id for r in rows if r.scar_id is not None]
    assert len(set(known)) == len(known) > 50
    files = {r.file_name for r in spark.read.parquet(f"{SF}/shapefile_archives.parquet").select("file_name").collect()}
    lost = {r.file_name for r in spark.table(catalog.table_name("scars", UNREADABLE)).collect()}
    assert len(lost) == 1 and {r.file_name for r in rows} == files - lost
    # text read in the wrong encoding has these signs in place of accented letters
    assert not [r for r in rows if r.municipio and re.search("�|Ã[\x80-\xbf]", r.municipio)]

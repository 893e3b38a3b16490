"""The zipped shapefile source, on archives assembled byte by byte from the format."""

import datetime as dt
import struct
import zipfile

import pytest

from hexfire.sources.shapefile import ShapefileError, read_shapefiles

# made-up features for the test: a square with a hole, two squares, a null shape and a
# record marked deleted
SHELL = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]          # clockwise
HOLE = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]           # counter-clockwise
SQ_A = [(10.0, 10.0), (10.0, 11.0), (11.0, 11.0), (11.0, 10.0), (10.0, 10.0)]
SQ_B = [(20.0, 20.0), (20.0, 21.0), (21.0, 21.0), (21.0, 20.0), (20.0, 20.0)]


def polygon_content(rings):
    pts = [p for r in rings for p in r]
    xs, ys = [p[0] for p in pts], [p[1] for p in pts]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    out = struct.pack("<i", 5) + struct.pack("<4d", min(xs), min(ys), max(xs), max(ys))
    out += struct.pack("<2i", len(rings), len(pts)) + struct.pack(f"<{len(rings)}i", *starts)
    return out + b"".join(struct.pack("<2d", x, y) for x, y in pts)


def shp_and_shx(contents):
    records, index, offset = b"", b"", 50
    for i, c in enumerate(contents, start=1):
        records += struct.pack(">2i", i, len(c) // 2) + c
        index += struct.pack(">2i", offset, len(c) // 2)
        offset += 4 + len(c) // 2

    def head(words):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i", 1000, 5) + b"\x00" * 64

    return head(50 + len(records) // 2) + records, head(50 + len(index) // 2) + index


def dbf(fields, rows, deleted=()):
    rec_len = 1 + sum(f[2] for f in fields)
    out = struct.pack("<4BIHH20x", 3, 124, 1, 1, len(rows), 32 + 32 * len(fields) + 1, rec_len)
    for name, kind, length, dec in fields:
        out += name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    out += b"\x0d"
    for i, row in enumerate(rows):
        out += (b"*" if i in deleted else b" ") + b"".join(v.ljust(f[2]) for v, f in zip(row, fields))
    return out + b"\x1a"


FIELDS = [("NAME", "C", 12, 0), ("CODE", "N", 6, 0), ("AREA", "F", 9, 2), ("DAY", "D", 8, 0), ("OK", "L", 1, 0)]
ROWS = [
    ["Jaú".encode("latin-1"), b"31101", b"12.50", b"20240131", b"T"],
    [b"two parts", b"7", b"", b"", b"F"],
    [b"nothing", b"", b"3.25", b"        ", b"?"],
    [b"gone", b"9", b"1.00", b"20200101", b"T"],
]


def archive(path, prj="GEOGCS[\"WGS 84\"]", with_dbf=True):
    shp, shx = shp_and_shx(
        [polygon_content([SHELL, HOLE]), polygon_content([SQ_A, SQ_B]), struct.pack("<i", 0), polygon_content([SQ_A])]
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("data/lands.shp", shp)
        z.writestr("data/lands.shx", shx)
        if with_dbf:
            z.writestr("data/lands.dbf", dbf(FIELDS, ROWS, deleted={3}))
            z.writestr("data/lands.cpg", "ISO-8859-1")
        z.writestr("data/lands.prj", prj)
    return str(path)


def test_reads_features_attributes_and_wkt(spark, tmp_path):
    df = read_shapefiles(spark, [archive(tmp_path / "lands.zip")])
    assert df.columns == ["NAME", "CODE", "AREA", "DAY", "OK", "geometry"]
    rows = {r["NAME"]: r for r in df.collect()}
    assert set(rows) == {"Jaú", "two parts", "nothing"}
    first = rows["Jaú"]
    assert (first["CODE"], first["AREA"], first["DAY"], first["OK"]) == (31101, 12.5, dt.date(2024, 1, 31), True)
    assert first["geometry"] == (
        "POLYGON ((0.0 0.0, 0.0 4.0, 4.0 4.0, 4.0 0.0, 0.0 0.0), (1.0 1.0, 2.0 1.0, 2.0 2.0, 1.0 2.0, 1.0 1.0))"
    )
    assert rows["two parts"]["geometry"].startswith("MULTIPOLYGON (((10.0 10.0")
    assert rows["two parts"]["AREA"] is None and rows["two parts"]["DAY"] is None
    assert rows["nothing"]["geometry"] is None and rows["nothing"]["OK"] is None


def test_without_dbf_gives_geometry_only(spark, tmp_path):
    df = read_shapefiles(spark, [archive(tmp_path / "bare.zip", with_dbf=False)])
    assert df.columns == ["geometry"]
    assert df.count() == 4


def test_projected_layer_is_rejected(spark, tmp_path):
    path = archive(tmp_path / "utm.zip", prj='PROJCS["SIRGAS 2000 / UTM zone 21S"]')
    with pytest.raises(Exception, match="projected"):
        read_shapefiles(spark, [path]).collect()
    assert issubclass(ShapefileError, ValueError)


def test_split_by_record_range(spark, tmp_path):
    path = archive(tmp_path / "split.zip")
    df = spark.read.format("zipped_shapefile").option("path", path).option("recordsPerPartition", 1).load()
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 3

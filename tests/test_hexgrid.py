"""The grid kernel: published known answers and properties of the grid."""

import numpy as np
import pytest

from hexfire.functions import _hexgrid as g


@pytest.mark.parametrize(
    "lat,lon,res,cell",
    [
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (37.775938728915946, -122.41795063018799, 9, "8928308280fffff"),
        (37.3615593, -122.0553238, 5, "85283473fffffff"),
    ],
)
def test_known_answers(lat, lon, res, cell):
    h = g.geo_to_cell(np.array([lat]), np.array([lon]), res)[0]
    assert format(int(h), "x") == cell


def test_base_cells_numbered_north_to_south_and_antipodal():
    cells = g.pack(0, np.arange(122), np.full((122, 15), 7))
    lat, _ = g.cell_to_geo(cells)
    assert (np.diff(lat) < 0).all()
    assert np.allclose(lat, -lat[::-1])
    assert g.BC_IS_PENT.sum() == 12


def test_cell_count_formula_at_resolution_0():
    # 2 + 120 * 7**0 cells at resolution 0
    assert len(set(g.FACE_IJK_BC.ravel().tolist()) - {-1}) == 122


@pytest.mark.parametrize("res", [0, 1, 2, 5, 7, 10])
def test_point_cell_centre_round_trip(res):
    rng = np.random.default_rng(res)
    n = 50_000
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
    lon = rng.uniform(-180, 180, n)
    h = g.geo_to_cell(lat, lon, res)
    clat, clon = g.cell_to_geo(h)
    assert (g.geo_to_cell(clat, clon, res) == h).all()
    # the centre is within about one edge length of the point
    la1, lo1, la2, lo2 = map(np.radians, (lat, lon, clat, clon))
    hav = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
    d = 2 * np.arcsin(np.sqrt(hav))
    edge = 1107.7 / 6371.0 / np.sqrt(7) ** res
    assert (d < 1.4 * edge).all()


def test_unusable_points_have_no_cell():
    lat = np.array([np.nan, 91.0, 10.0, 0.0])
    lon = np.array([0.0, 0.0, 181.0, np.nan])
    assert (g.geo_to_cell(lat, lon, 10) == -1).all()


def test_parent_and_label():
    h = int("8a2a1072b59ffff", 16)
    assert h == 622236750694711295
    p = g.cell_to_parent(np.array([h]), 9)[0]
    assert (int(p) >> 52) & 0xF == 9
    assert (int(p) & 0x7) == 7


def test_disk_has_seven_cells_and_is_symmetric():
    rng = np.random.default_rng(3)
    lat = rng.uniform(-30, 10, 200)
    lon = rng.uniform(-75, -35, 200)
    h = g.geo_to_cell(lat, lon, 10)
    disk = g.grid_disk(h, 1)
    for row, c in zip(disk, h):
        u = set(row.tolist())
        assert c in u and len(u) == 7
        for nb in u - {c}:
            assert c in set(g.grid_disk(np.array([nb]), 1)[0].tolist())


def test_pentagon_has_five_neighbours():
    pent = g.pack(10, np.array([97]), np.concatenate([np.zeros((1, 10)), np.full((1, 5), 7)], axis=1).astype(int))
    assert len(set(g.grid_disk(pent, 1)[0].tolist())) == 6


@pytest.mark.parametrize(
    "box",
    [(-62.2, -61.9, -6.7, -6.4, 10), (-64.0, -62.0, -8.0, -6.0, 7), (-63.5, -62.5, -7.5, -6.5, 8)],
)
def test_box_centres_complete_and_unique(box):
    lo0, lo1, la0, la1, res = box
    cells, lat, lon = g.centres_in_box(lo0, lo1, la0, la1, res)
    assert len(cells) == len(np.unique(cells))
    assert (g.geo_to_cell(lat, lon, res) == cells).all()
    rng = np.random.default_rng(0)
    pl = rng.uniform(la0, la1, 100_000)
    po = rng.uniform(lo0, lo1, 100_000)
    pc = g.geo_to_cell(pl, po, res)
    plat, plon = g.cell_to_geo(pc)
    inside = (plat >= la0) & (plat < la1) & (plon >= lo0) & (plon <= lo1)
    assert set(np.unique(pc[inside]).tolist()) <= set(cells.tolist())

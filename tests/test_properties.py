"""Property tests of the grid kernel and the WKT helpers over generated inputs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hexfire.functions import _hexgrid as g
from hexfire.functions import geometry as geo

lat_s = st.floats(min_value=-89.9, max_value=89.9, allow_nan=False)
lon_s = st.floats(min_value=-179.9, max_value=179.9, allow_nan=False)


@settings(max_examples=300, deadline=None)
@given(lat=lat_s, lon=lon_s, res=st.integers(min_value=0, max_value=12))
def test_centre_maps_back_to_its_cell(lat, lon, res):
    h = g.geo_to_cell(np.array([lat]), np.array([lon]), res)
    clat, clon = g.cell_to_geo(h)
    assert g.geo_to_cell(clat, clon, res)[0] == h[0]
    assert (int(h[0]) >> 52) & 0xF == res


@settings(max_examples=200, deadline=None)
@given(lat=lat_s, lon=lon_s, res=st.integers(min_value=1, max_value=12))
def test_parent_contains_the_child_centre_nearby(lat, lon, res):
    h = g.geo_to_cell(np.array([lat]), np.array([lon]), res)
    p = g.cell_to_parent(h, res - 1)
    assert (int(p[0]) >> 52) & 0xF == res - 1
    assert (int(p[0]) >> 45) & 0x7F == (int(h[0]) >> 45) & 0x7F


@settings(max_examples=200, deadline=None)
@given(
    x0=st.floats(min_value=-170, max_value=170),
    y0=st.floats(min_value=-80, max_value=80),
    w=st.floats(min_value=1e-4, max_value=5),
    h=st.floats(min_value=1e-4, max_value=5),
    spaces=st.sampled_from(["", " ", "  "]),
    upper=st.booleans(),
)
def test_rectangle_wkt_parses_and_holds_its_centre(x0, y0, w, h, spaces, upper):
    pts = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)]
    kind = "POLYGON" if upper else "polygon"
    text = f"{kind}{spaces}((" + f",{spaces}".join(f"{x!r} {y!r}" for x, y in pts) + "))"
    assert geo.invalid_reason(text) is None
    x1, y1, x2, y2, part = geo.edges_of(geo.polygon_parts(text))
    inside = geo.points_in_polygon(np.array([x0 + w / 2]), np.array([y0 + h / 2]), x1, y1, x2, y2, part)
    outside = geo.points_in_polygon(np.array([x0 - 1.0]), np.array([y0 + h / 2]), x1, y1, x2, y2, part)
    assert inside[0] and not outside[0]


@given(text=st.text(max_size=40))
def test_validator_never_raises(text):
    assert geo.invalid_reason(text) in (None, "null", "empty", "malformed", "not_polygon", "out_of_range")

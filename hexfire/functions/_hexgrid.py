"""Vectorised NumPy kernels of the public H3 hexagonal grid.

The H3 grid projects the sphere gnomonically onto the 20 faces of an icosahedron,
lays an aperture-7 hexagonal lattice on each face and numbers cells from 122 base
cells.  This module implements only the published definition:

* the icosahedron face centres and the azimuth of each face's i-axis,
* the 122 base cells with their home face and lattice position,

and derives every other lookup (face adjacency, the per-face base-cell table) from
that geometry when the module is imported.  All functions take and return NumPy
arrays so that a Spark task converts a whole Arrow batch at once.

Cell ids are 64-bit integers: mode 1 in bits 59-62, resolution in bits 52-55,
base cell in bits 45-51 and fifteen 3-bit digits below (unused digits are 7).
"""

from __future__ import annotations

import numpy as np

# Icosahedron face centres of the H3 grid: (latitude, longitude) in radians, faces 0..19.
FACE_CENTER_GEO = np.array(
    [
        (0.803582649718989942, 1.248397419617396099),
        (1.307747883455638156, 2.536945009877921159),
        (1.054751253523952054, -1.347517358900396623),
        (0.600191595538186799, -0.450603909469755746),
        (0.491715428198773866, 0.401988202911306943),
        (0.172745327415618701, 1.678146885280433686),
        (0.605929321571350690, 2.953923329812411617),
        (0.427370518328979641, -1.888876200336285401),
        (-0.079066118549212831, -0.733429513380867741),
        (-0.230961644455383637, 0.506495587332349035),
        (0.079066118549212831, 2.408163140208925497),
        (0.230961644455383637, -2.635097066257444203),
        (-0.172745327415618701, -1.463445768309359553),
        (-0.605929321571350690, -0.187669323777381622),
        (-0.427370518328979641, 1.252716453253507838),
        (-0.600191595538186799, 2.690988744120037492),
        (-0.491715428198773866, -2.739604450678486295),
        (-0.803582649718989942, -1.893195233972397139),
        (-1.307747883455638156, -0.604647643711872080),
        (-1.054751253523952054, 1.794075294689396615),
    ]
)

# Azimuth (radians, clockwise from north) of the Class II i-axis at each face centre,
# faces 0..19.  The j- and k-axes follow at -120 and -240 degrees.
FACE_AXIS_AZ = np.array(
    [
        5.619958268523939882,
        5.760339081714187279,
        0.780213654393430055,
        0.430469363979999913,
        6.130269123335111400,
        2.692877706530642877,
        2.982963003477243874,
        3.532912002790141181,
        3.494305004259568154,
        3.003214169499538391,
        5.930472956509811562,
        0.138378484090254847,
        0.448714947059150361,
        0.158629650112549365,
        5.891865957979238535,
        2.711123289609793325,
        3.294508837434268316,
        3.804819692245439833,
        3.664438879055192436,
        2.361378999196363184,
    ]
)

# The 122 base cells in id order: home face, (i, j, k) on that face at resolution 0,
# and for the 12 pentagons the two faces whose lattice is offset clockwise
# (None for hexagons; (-1, -1) for the two pentagons without such faces).
BASE_CELLS = [
    (1, (1, 0, 0), None), (2, (1, 1, 0), None), (1, (0, 0, 0), None), (2, (1, 0, 0), None),
    (0, (2, 0, 0), (-1, -1)), (1, (1, 1, 0), None), (1, (0, 0, 1), None), (2, (0, 0, 0), None),
    (0, (1, 0, 0), None), (2, (0, 1, 0), None), (1, (0, 1, 0), None), (1, (0, 1, 1), None),
    (3, (1, 0, 0), None), (3, (1, 1, 0), None), (11, (2, 0, 0), (2, 6)), (4, (1, 0, 0), None),
    (0, (0, 0, 0), None), (6, (0, 1, 0), None), (0, (0, 0, 1), None), (2, (0, 1, 1), None),
    (7, (0, 0, 1), None), (2, (0, 0, 1), None), (0, (1, 1, 0), None), (6, (0, 0, 1), None),
    (10, (2, 0, 0), (1, 5)), (6, (0, 0, 0), None), (3, (0, 0, 0), None), (11, (1, 0, 0), None),
    (4, (1, 1, 0), None), (3, (0, 1, 0), None), (0, (0, 1, 1), None), (4, (0, 0, 0), None),
    (5, (0, 1, 0), None), (0, (0, 1, 0), None), (7, (0, 1, 0), None), (11, (1, 1, 0), None),
    (7, (0, 0, 0), None), (10, (1, 0, 0), None), (12, (2, 0, 0), (3, 7)), (6, (1, 0, 1), None),
    (7, (1, 0, 1), None), (4, (0, 0, 1), None), (3, (0, 0, 1), None), (3, (0, 1, 1), None),
    (4, (0, 1, 0), None), (6, (1, 0, 0), None), (11, (0, 0, 0), None), (8, (0, 0, 1), None),
    (5, (0, 0, 1), None), (14, (2, 0, 0), (0, 9)), (5, (0, 0, 0), None), (12, (1, 0, 0), None),
    (10, (1, 1, 0), None), (4, (0, 1, 1), None), (12, (1, 1, 0), None), (7, (1, 0, 0), None),
    (11, (0, 1, 0), None), (10, (0, 0, 0), None), (13, (2, 0, 0), (4, 8)), (10, (0, 0, 1), None),
    (11, (0, 0, 1), None), (9, (0, 1, 0), None), (8, (0, 1, 0), None), (6, (2, 0, 0), (11, 15)),
    (8, (0, 0, 0), None), (9, (0, 0, 1), None), (14, (1, 0, 0), None), (5, (1, 0, 1), None),
    (16, (0, 1, 1), None), (8, (1, 0, 1), None), (5, (1, 0, 0), None), (12, (0, 0, 0), None),
    (7, (2, 0, 0), (12, 16)), (12, (0, 1, 0), None), (10, (0, 1, 0), None), (9, (0, 0, 0), None),
    (13, (1, 0, 0), None), (16, (0, 0, 1), None), (15, (0, 1, 1), None), (15, (0, 1, 0), None),
    (16, (0, 1, 0), None), (14, (1, 1, 0), None), (13, (1, 1, 0), None), (5, (2, 0, 0), (10, 19)),
    (8, (1, 0, 0), None), (14, (0, 0, 0), None), (9, (1, 0, 1), None), (14, (0, 0, 1), None),
    (17, (0, 0, 1), None), (12, (0, 0, 1), None), (16, (0, 0, 0), None), (17, (0, 1, 1), None),
    (15, (0, 0, 1), None), (16, (1, 0, 1), None), (9, (1, 0, 0), None), (15, (0, 0, 0), None),
    (13, (0, 0, 0), None), (8, (2, 0, 0), (13, 17)), (13, (0, 1, 0), None), (17, (1, 0, 1), None),
    (19, (0, 1, 0), None), (14, (0, 1, 0), None), (19, (0, 1, 1), None), (17, (0, 1, 0), None),
    (13, (0, 0, 1), None), (17, (0, 0, 0), None), (16, (1, 0, 0), None), (9, (2, 0, 0), (14, 18)),
    (15, (1, 0, 1), None), (15, (1, 0, 0), None), (18, (0, 1, 1), None), (18, (0, 0, 1), None),
    (19, (0, 0, 1), None), (17, (1, 0, 0), None), (19, (0, 0, 0), None), (18, (0, 1, 0), None),
    (18, (1, 0, 1), None), (19, (2, 0, 0), (-1, -1)), (19, (1, 0, 0), None), (18, (0, 0, 0), None),
    (19, (1, 0, 1), None), (18, (1, 0, 0), None),
]

# Grid constants of the published definition.
RES0_U_GNOMONIC = 0.38196601125010500003
SQRT7 = 2.6457513110645905905016157536392604257102
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389
SIN60 = 0.8660254037844386467637231707529361834714
RSIN60 = 1.1547005383792515290182975610039149112953
EPSILON = 0.0000000000000001
TWO_PI = 2.0 * np.pi

MAX_RES = 15
NUM_BASE_CELLS = 122
INVALID_DIGIT = 7
H3_MODE_CELL = 1

# digit directions as (i, j, k) unit vectors, digit = 4*i + 2*j + k
UNIT_VECS = np.array([(d >> 2 & 1, d >> 1 & 1, d & 1) for d in range(7)], dtype=np.int64)
K_DIGIT, J_DIGIT, JK_DIGIT, I_DIGIT, IK_DIGIT, IJ_DIGIT = 1, 2, 3, 4, 5, 6
# digit after one 60-degree rotation, counter-clockwise and clockwise (index = digit)
_ROT_CCW = np.array([0, 5, 3, 1, 6, 4, 2, 7], dtype=np.int64)
_ROT_CW = np.array([0, 3, 6, 2, 5, 1, 4, 7], dtype=np.int64)


def _rot_power(table: np.ndarray, n: int) -> np.ndarray:
    out = np.arange(8, dtype=np.int64)
    for _ in range(n):
        out = table[out]
    return out


ROT_CCW_N = np.stack([_rot_power(_ROT_CCW, n) for n in range(6)])


def is_class_iii(res):
    return (np.asarray(res) % 2) == 1


def max_dim_class_ii(res: int) -> int:
    """Largest coordinate sum of a Class II lattice point still on its face."""
    return 2 * 7 ** (res // 2)


def unit_scale_class_ii(res: int) -> int:
    return 7 ** (res // 2)


# --------------------------------------------------------------------------------------
# lattice arithmetic on (i, j, k) integer arrays


def normalize(i, j, k):
    i = np.asarray(i, dtype=np.int64)
    j = np.asarray(j, dtype=np.int64)
    k = np.asarray(k, dtype=np.int64)
    m = np.minimum(np.minimum(i, j), k)
    return i - m, j - m, k - m


def _lround(v):
    return np.where(v >= 0, np.floor(v + 0.5), -np.floor(-v + 0.5)).astype(np.int64)


def up_ap7(i, j, k):
    ii, jj = i - k, j - k
    ni = _lround((3 * ii - jj) / 7.0)
    nj = _lround((ii + 2 * jj) / 7.0)
    return normalize(ni, nj, np.zeros_like(ni))


def up_ap7r(i, j, k):
    ii, jj = i - k, j - k
    ni = _lround((2 * ii + jj) / 7.0)
    nj = _lround((3 * jj - ii) / 7.0)
    return normalize(ni, nj, np.zeros_like(ni))


def down_ap7(i, j, k):
    return normalize(3 * i + j, 3 * j + k, i + 3 * k)


def down_ap7r(i, j, k):
    return normalize(3 * i + k, i + 3 * j, j + 3 * k)


def rotate_ijk_ccw(i, j, k, n=1):
    n = np.asarray(n) % 6
    out_i, out_j, out_k = np.asarray(i), np.asarray(j), np.asarray(k)
    for step in range(1, 6):
        sel = n >= step
        ri, rj, rk = normalize(out_i + out_k, out_i + out_j, out_j + out_k)
        out_i = np.where(sel, ri, out_i)
        out_j = np.where(sel, rj, out_j)
        out_k = np.where(sel, rk, out_k)
    return normalize(out_i, out_j, out_k)


def rotate_ijk_cw(i, j, k):
    return normalize(i + j, j + k, i + k)


def ijk_to_hex2d(i, j, k):
    ii = (i - k).astype(np.float64)
    jj = (j - k).astype(np.float64)
    return ii - 0.5 * jj, jj * SIN60


def hex2d_to_ijk(x, y):
    """Round plane coordinates to the nearest lattice point (normalised i, j, k)."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    a1 = np.abs(x)
    a2 = np.abs(y)
    x2 = a2 * RSIN60
    x1 = a1 + x2 / 2.0
    m1 = np.floor(x1).astype(np.int64)
    m2 = np.floor(x2).astype(np.int64)
    r1 = x1 - m1
    r2 = x2 - m2

    lo = r1 < 0.5
    lo_a = lo & (r1 < 1.0 / 3.0)
    lo_b = lo & ~(r1 < 1.0 / 3.0)
    hi = ~lo
    hi_a = hi & (r1 < 2.0 / 3.0)
    hi_b = hi & ~(r1 < 2.0 / 3.0)

    i = np.empty_like(m1)
    j = np.empty_like(m2)
    # r1 < 1/3
    j = np.where(lo_a, np.where(r2 < (1.0 + r1) / 2.0, m2, m2 + 1), j)
    i = np.where(lo_a, m1, i)
    # 1/3 <= r1 < 1/2
    j = np.where(lo_b, np.where(r2 < (1.0 - r1), m2, m2 + 1), j)
    i = np.where(lo_b, np.where(((1.0 - r1) <= r2) & (r2 < 2.0 * r1), m1 + 1, m1), i)
    # 1/2 <= r1 < 2/3
    j = np.where(hi_a, np.where(r2 < (1.0 - r1), m2, m2 + 1), j)
    i = np.where(hi_a, np.where(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1, m1 + 1), i)
    # r1 >= 2/3
    j = np.where(hi_b, np.where(r2 < r1 / 2.0, m2, m2 + 1), j)
    i = np.where(hi_b, m1 + 1, i)

    # fold across the axes
    neg_x = x < 0.0
    even = (j % 2) == 0
    axis_even = j // 2
    axis_odd = (j + 1) // 2
    i = np.where(neg_x & even, i - 2 * (i - axis_even), i)
    i = np.where(neg_x & ~even, i - (2 * (i - axis_odd) + 1), i)
    neg_y = y < 0.0
    i = np.where(neg_y, i - (2 * j + 1) // 2, i)
    j = np.where(neg_y, -j, j)
    return normalize(i, j, np.zeros_like(i))


# --------------------------------------------------------------------------------------
# sphere <-> face plane


def _pos_angle(a):
    tmp = np.where(a < 0.0, a + TWO_PI, a)
    return np.where(a >= TWO_PI, tmp - TWO_PI, tmp)


def geo_to_xyz(lat, lng):
    cl = np.cos(lat)
    return np.stack([cl * np.cos(lng), cl * np.sin(lng), np.sin(lat)], axis=-1)


FACE_XYZ = geo_to_xyz(FACE_CENTER_GEO[:, 0], FACE_CENTER_GEO[:, 1])


def _azimuth(lat1, lng1, lat2, lng2):
    return np.arctan2(
        np.cos(lat2) * np.sin(lng2 - lng1),
        np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lng2 - lng1),
    )


def closest_face(lat, lng, faces=None):
    """Index of the nearest face centre (the face whose triangle holds the point)."""
    xyz = geo_to_xyz(lat, lng)
    cand = np.arange(20) if faces is None else np.asarray(faces)
    d2 = ((xyz[:, None, :] - FACE_XYZ[cand][None, :, :]) ** 2).sum(axis=2)
    pos = np.argmin(d2, axis=1)
    return cand[pos], d2[np.arange(len(pos)), pos]


def geo_to_hex2d_on_face(lat, lng, face, res):
    """Plane coordinates of points on a given face's lattice at resolution res."""
    xyz = geo_to_xyz(lat, lng)
    sqd = ((xyz - FACE_XYZ[face]) ** 2).sum(axis=-1)
    r = np.arccos(np.clip(1.0 - sqd / 2.0, -1.0, 1.0))
    flat = FACE_CENTER_GEO[face, 0]
    flng = FACE_CENTER_GEO[face, 1]
    theta = _pos_angle(FACE_AXIS_AZ[face] - _pos_angle(_azimuth(flat, flng, lat, lng)))
    theta = np.where(is_class_iii(res), _pos_angle(theta - AP7_ROT_RADS), theta)
    r = np.tan(r) / RES0_U_GNOMONIC * (SQRT7 ** np.asarray(res, dtype=np.float64))
    small = r < EPSILON
    x = np.where(small, 0.0, r * np.cos(theta))
    y = np.where(small, 0.0, r * np.sin(theta))
    return x, y


def _az_distance(lat1, lng1, az, dist):
    """Point at a given azimuth and angular distance from a start point."""
    az = _pos_angle(az)
    sinlat = np.sin(lat1) * np.cos(dist) + np.cos(lat1) * np.sin(dist) * np.cos(az)
    sinlat = np.clip(sinlat, -1.0, 1.0)
    lat = np.arcsin(sinlat)
    coslat = np.cos(lat)
    with np.errstate(divide="ignore", invalid="ignore"):
        sinlng = np.clip(np.sin(az) * np.sin(dist) / coslat, -1.0, 1.0)
        coslng = np.clip(
            (np.cos(dist) - np.sin(lat1) * np.sin(lat)) / np.cos(lat1) / coslat, -1.0, 1.0
        )
    lng = lng1 + np.arctan2(sinlng, coslng)
    # due north or south
    north = az < EPSILON
    south = np.abs(az - np.pi) < EPSILON
    lat = np.where(north, lat1 + dist, np.where(south, lat1 - dist, lat))
    lng = np.where(north | south, lng1, lng)
    pole_n = np.abs(lat - np.pi / 2) < EPSILON
    pole_s = np.abs(lat + np.pi / 2) < EPSILON
    lat = np.where(pole_n, np.pi / 2, np.where(pole_s, -np.pi / 2, lat))
    lng = np.where(pole_n | pole_s, 0.0, lng)
    lng = np.where(lng > np.pi, lng - TWO_PI, np.where(lng < -np.pi, lng + TWO_PI, lng))
    return lat, lng


def hex2d_to_geo(x, y, face, res):
    """Inverse of geo_to_hex2d_on_face: (lat, lng) radians of plane points of a face."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    face = np.asarray(face)
    r = np.hypot(x, y)
    theta = np.arctan2(y, x)
    r = r / (SQRT7 ** np.asarray(res, dtype=np.float64))
    r = np.arctan(r * RES0_U_GNOMONIC)
    theta = np.where(is_class_iii(res), _pos_angle(theta + AP7_ROT_RADS), theta)
    theta = _pos_angle(FACE_AXIS_AZ[face] - theta)
    lat, lng = _az_distance(FACE_CENTER_GEO[face, 0], FACE_CENTER_GEO[face, 1], theta, r)
    at_centre = r < EPSILON
    lat = np.where(at_centre, FACE_CENTER_GEO[face, 0], lat)
    lng = np.where(at_centre, FACE_CENTER_GEO[face, 1], lng)
    return lat, lng


# --------------------------------------------------------------------------------------
# tables derived from the face geometry

IJ_QUAD, KI_QUAD, JK_QUAD = 1, 2, 3
_QUAD_CENTRE = {IJ_QUAD: (2, 2, 0), KI_QUAD: (2, 0, 2), JK_QUAD: (0, 2, 2)}
_QUAD_MIDPOINT = {IJ_QUAD: (1, 1, 0), KI_QUAD: (1, 0, 1), JK_QUAD: (0, 1, 1)}


def _derive_face_neighbours():
    """For each face and edge quadrant: adjacent face, translation and ccw rotation.

    The adjacent face is the nearest face to the lattice point two units across the
    edge; the rotation is the angle of this face's i-axis measured in the adjacent
    face's plane at the shared edge midpoint, where both projections agree.
    """
    neigh_face = np.zeros((20, 4), dtype=np.int64)
    neigh_rot = np.zeros((20, 4), dtype=np.int64)
    neigh_trans = np.zeros((20, 4, 3), dtype=np.int64)
    for f in range(20):
        neigh_face[f, 0] = f
        for q in (IJ_QUAD, KI_QUAD, JK_QUAD):
            ci, cj, ck = (np.array([v]) for v in _QUAD_CENTRE[q])
            x, y = ijk_to_hex2d(ci, cj, ck)
            lat, lng = hex2d_to_geo(x, y, f, 0)
            g, _ = closest_face(lat, lng, [h for h in range(20) if h != f])
            g = int(g[0])
            mi, mj, mk = (np.array([v]) for v in _QUAD_MIDPOINT[q])
            mx, my = ijk_to_hex2d(mi, mj, mk)
            eps = 1e-6
            lat_a, lng_a = hex2d_to_geo(mx, my, f, 0)
            lat_b, lng_b = hex2d_to_geo(mx + eps, my, f, 0)
            ax, ay = geo_to_hex2d_on_face(lat_a, lng_a, g, 0)
            bx, by = geo_to_hex2d_on_face(lat_b, lng_b, g, 0)
            angle = np.degrees(np.arctan2(by - ay, bx - ax))[0]
            rot = int(np.round(angle / 60.0)) % 6
            ri, rj, rk = rotate_ijk_ccw(ci, cj, ck, rot)
            ti, tj, tk = normalize(-ri, -rj, -rk)
            neigh_face[f, q] = g
            neigh_rot[f, q] = rot
            neigh_trans[f, q] = (ti[0], tj[0], tk[0])
    return neigh_face, neigh_rot, neigh_trans


FACE_NEIGH_FACE, FACE_NEIGH_ROT, FACE_NEIGH_TRANS = _derive_face_neighbours()

BC_HOME_FACE = np.array([b[0] for b in BASE_CELLS], dtype=np.int64)
BC_HOME_IJK = np.array([b[1] for b in BASE_CELLS], dtype=np.int64)
BC_IS_PENT = np.array([b[2] is not None for b in BASE_CELLS], dtype=bool)
BC_CW_OFFSET = np.array(
    [b[2] if b[2] is not None else (-1, -1) for b in BASE_CELLS], dtype=np.int64
)


def _quadrant(i, j, k):
    return KI_QUAD if (k > 0 and j == 0) else (JK_QUAD if k > 0 else IJ_QUAD)


def _to_neighbour(face, ijk, quad):
    g = int(FACE_NEIGH_FACE[face, quad])
    rot = int(FACE_NEIGH_ROT[face, quad])
    i, j, k = (np.array([v]) for v in ijk)
    ri, rj, rk = rotate_ijk_ccw(i, j, k, rot)
    t = FACE_NEIGH_TRANS[face, quad]
    ni, nj, nk = normalize(ri + t[0], rj + t[1], rk + t[2])
    return g, (int(ni[0]), int(nj[0]), int(nk[0])), rot


def _derive_base_cell_lookup():
    """Base cell and ccw rotation into its home frame for every face and res-0 (i, j, k).

    Hexagons: cross the face edges until reaching the home face, adding up the edge
    rotations.  Pentagons (icosahedron vertices, shared by five faces): walk around the
    vertex from the viewing face to the home face, adding up the edge rotations.
    """
    owned = {}
    for bc, (face, ijk, _) in enumerate(BASE_CELLS):
        owned[(face, tuple(ijk))] = bc

    bc_tab = np.full((20, 3, 3, 3), -1, dtype=np.int64)
    rot_tab = np.zeros((20, 3, 3, 3), dtype=np.int64)

    def resolve_hex(face, ijk, rot, depth=0):
        if (face, ijk) in owned:
            return owned[(face, ijk)], rot % 6
        if depth > 3:
            raise ValueError("unresolved base cell position")
        g, gijk, r = _to_neighbour(face, ijk, _quadrant(*ijk))
        return resolve_hex(g, gijk, rot + r, depth + 1)

    for f in range(20):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    ni, nj, nk = (int(v[0]) for v in normalize([i], [j], [k]))
                    p = (ni, nj, nk)
                    if max(p) > 2:
                        continue
                    if sorted(p) == [0, 0, 2]:
                        bc, rot = _pentagon_position(f, p, owned)
                    else:
                        bc, rot = resolve_hex(f, p, 0)
                    bc_tab[f, i, j, k] = bc
                    rot_tab[f, i, j, k] = rot
    return bc_tab, rot_tab


def _pentagon_position(face, vertex, owned):
    """Pentagon at a face vertex and the rotation from a clockwise walk to its home face."""
    rot = 0
    f, v = face, vertex
    for _ in range(6):
        if (f, v) in owned:
            bc = owned[(f, v)]
            # seen from one of its clockwise-offset faces, a pentagon's sectors are
            # numbered one 60-degree step further round
            if face in BASE_CELLS[bc][2]:
                rot += 1
            return bc, rot % 6
        # the clockwise neighbour around this vertex is across the edge that joins it
        # to the next vertex counter-clockwise on this face: i->j, j->k, k->i
        if v == (2, 0, 0):
            quad = IJ_QUAD
        elif v == (0, 2, 0):
            quad = JK_QUAD
        else:
            quad = KI_QUAD
        g, _, r = _to_neighbour(face=f, ijk=(1, 1, 1), quad=quad)
        # position of the same vertex in the neighbour's frame
        vi, vj, vk = (np.array([c]) for c in v)
        ri, rj, rk = rotate_ijk_ccw(vi, vj, vk, r)
        t = FACE_NEIGH_TRANS[f, quad]
        gi, gj, gk = normalize(ri + t[0], rj + t[1], rk + t[2])
        v = (int(gi[0]), int(gj[0]), int(gk[0]))
        rot += r
        f = g
    raise ValueError("pentagon home face not found")


FACE_IJK_BC, FACE_IJK_ROT = _derive_base_cell_lookup()


# --------------------------------------------------------------------------------------
# index packing


def pack(res, base_cell, digits):
    """Build cell ids from resolution, base cells and an (n, 15) digit array."""
    n = len(base_cell)
    h = np.full(n, H3_MODE_CELL << 59, dtype=np.int64)
    h |= np.int64(res) << 52 if np.isscalar(res) else np.asarray(res, np.int64) << 52
    h |= np.asarray(base_cell, dtype=np.int64) << 45
    for r in range(MAX_RES):
        h |= digits[:, r].astype(np.int64) << (3 * (MAX_RES - 1 - r))
    return h


def unpack(h):
    h = np.asarray(h, dtype=np.int64)
    res = (h >> 52) & 0xF
    bc = (h >> 45) & 0x7F
    digits = np.stack([(h >> (3 * (MAX_RES - 1 - r))) & 7 for r in range(MAX_RES)], axis=1)
    return res, bc, digits


def _leading_nonzero(digits, res):
    """First non-zero digit among resolutions 1..res (0 if none)."""
    res = np.asarray(res)
    cols = np.arange(MAX_RES)[None, :] < (res[..., None] if res.ndim else res)
    nz = (digits != 0) & cols
    idx = np.argmax(nz, axis=1)
    lead = digits[np.arange(digits.shape[0]), idx]
    return np.where(nz.any(axis=1), lead, 0)


def _rotate_digits(digits, res, table, mask):
    cols = np.arange(MAX_RES)[None, :] < np.asarray(res)[..., None]
    sel = cols & mask[:, None]
    return np.where(sel, table[digits], digits)


def _rotate_pent_ccw(digits, res, mask):
    digits = _rotate_digits(digits, res, _ROT_CCW, mask)
    again = mask & (_leading_nonzero(digits, res) == K_DIGIT)
    return _rotate_digits(digits, res, _ROT_CCW, again)


# --------------------------------------------------------------------------------------
# face lattice -> cell id

# points handled at a time, so that the arrays of all steps stay in a core's cache
SLICE = 8192


def face_ijk_to_cell(face, i, j, k, res):
    """Cell ids of lattice points (normalised i, j, k) of given faces at resolution res.

    Returns -1 where the point lies too far beyond its face to have a base cell.
    """
    face = np.asarray(face, dtype=np.int64)
    if len(face) <= SLICE:
        return _lattice_cells(face, i, j, k, res)
    parts = [slice(a, a + SLICE) for a in range(0, len(face), SLICE)]
    return np.concatenate([_lattice_cells(face[p], i[p], j[p], k[p], res) for p in parts])


def _lattice_cells(face, i, j, k, res):
    i, j, k = normalize(i, j, k)
    n = len(face)
    digits = np.full((n, MAX_RES), INVALID_DIGIT, dtype=np.int64)
    for r in range(res - 1, -1, -1):
        li, lj, lk = i, j, k
        if (r + 1) % 2 == 1:
            i, j, k = up_ap7(i, j, k)
            ci, cj, ck = down_ap7(i, j, k)
        else:
            i, j, k = up_ap7r(i, j, k)
            ci, cj, ck = down_ap7r(i, j, k)
        di, dj, dk = normalize(li - ci, lj - cj, lk - ck)
        unit = (di <= 1) & (dj <= 1) & (dk <= 1)
        digits[:, r] = np.where(unit, 4 * di + 2 * dj + dk, INVALID_DIGIT)
    ok = (i <= 2) & (j <= 2) & (k <= 2)
    ci = np.clip(i, 0, 2)
    cj = np.clip(j, 0, 2)
    ck = np.clip(k, 0, 2)
    bc = FACE_IJK_BC[face, ci, cj, ck]
    rot = FACE_IJK_ROT[face, ci, cj, ck]
    pent = BC_IS_PENT[bc]

    if res > 0 and pent.any():
        # pentagons: leave the deleted k-axes sub-sequence
        lead_k = pent & (_leading_nonzero(digits, res) == K_DIGIT)
        cw_off = (BC_CW_OFFSET[bc, 0] == face) | (BC_CW_OFFSET[bc, 1] == face)
        digits = _rotate_digits(digits, res, _ROT_CW, lead_k & cw_off)
        digits = _rotate_digits(digits, res, _ROT_CCW, lead_k & ~cw_off)
        for step in range(1, 6):
            sel = pent & (rot >= step)
            if sel.any():
                digits = _rotate_pent_ccw(digits, res, sel)
    if res > 0:
        # hexagons: one table lookup per digit for the whole rotation
        turn = np.where(pent, 0, rot)
        if turn.any():
            cols = np.arange(MAX_RES)[None, :] < res
            digits = np.where(cols, ROT_CCW_N[turn[:, None], digits], digits)
    h = pack(res, bc, digits)
    return np.where(ok, h, -1)


def geo_to_cell(lat_deg, lng_deg, res):
    """Cell ids at resolution res of points given in degrees; -1 for unusable input."""
    lat_deg = np.asarray(lat_deg, dtype=np.float64)
    lng_deg = np.asarray(lng_deg, dtype=np.float64)
    valid = (
        np.isfinite(lat_deg)
        & np.isfinite(lng_deg)
        & (np.abs(lat_deg) <= 90.0)
        & (np.abs(lng_deg) <= 180.0)
    )
    lat = np.radians(np.where(valid, lat_deg, 0.0))
    lng = np.radians(np.where(valid, lng_deg, 0.0))
    face, _ = closest_face(lat, lng)
    x, y = geo_to_hex2d_on_face(lat, lng, face, res)
    i, j, k = hex2d_to_ijk(x, y)
    h = face_ijk_to_cell(face, i, j, k, res)
    return np.where(valid, h, -1)


# --------------------------------------------------------------------------------------
# cell id -> face lattice -> sphere


def _adjust_overage(face, i, j, k, res, pent_leading4):
    """Move lattice points beyond their face onto the adjacent face (Class II res)."""
    max_dim = max_dim_class_ii(res)
    over = (i + j + k) > max_dim
    quad = np.where(k > 0, np.where(j > 0, JK_QUAD, KI_QUAD), IJ_QUAD)
    # pentagon with leading 4: rotate around the pentagon centre first
    fix = over & pent_leading4 & (quad == KI_QUAD)
    ti, tj, tk = normalize(i - max_dim, j, k)
    ri, rj, rk = rotate_ijk_cw(ti, tj, tk)
    ai, aj, ak = normalize(ri + max_dim, rj, rk)
    i = np.where(fix, ai, i)
    j = np.where(fix, aj, j)
    k = np.where(fix, ak, k)
    new_face = FACE_NEIGH_FACE[face, quad]
    rot = FACE_NEIGH_ROT[face, quad]
    trans = FACE_NEIGH_TRANS[face, quad] * unit_scale_class_ii(res)
    ri, rj, rk = rotate_ijk_ccw(i, j, k, rot)
    ni, nj, nk = normalize(ri + trans[:, 0], rj + trans[:, 1], rk + trans[:, 2])
    face = np.where(over, new_face, face)
    i = np.where(over, ni, i)
    j = np.where(over, nj, j)
    k = np.where(over, nk, k)
    return face, i, j, k, over


def cell_to_face_ijk(h):
    """Face and lattice coordinates of cells, on the face that holds their centre."""
    h = np.asarray(h, dtype=np.int64)
    res_arr, bc, digits = unpack(h)
    res_values = np.unique(res_arr)
    face = np.zeros(len(h), dtype=np.int64)
    oi = np.zeros(len(h), dtype=np.int64)
    oj = np.zeros(len(h), dtype=np.int64)
    ok = np.zeros(len(h), dtype=np.int64)
    for res in res_values:
        sel = res_arr == res
        f, i, j, k = _cell_to_face_ijk_res(bc[sel], digits[sel], int(res))
        face[sel], oi[sel], oj[sel], ok[sel] = f, i, j, k
    return face, oi, oj, ok, res_arr


def _cell_to_face_ijk_res(bc, digits, res):
    pent = BC_IS_PENT[bc]
    lead = _leading_nonzero(digits, res)
    digits = _rotate_digits(digits, res, _ROT_CW, pent & (lead == IK_DIGIT))
    face = BC_HOME_FACE[bc].copy()
    i = BC_HOME_IJK[bc, 0].copy()
    j = BC_HOME_IJK[bc, 1].copy()
    k = BC_HOME_IJK[bc, 2].copy()
    at_origin = (i == 0) & (j == 0) & (k == 0)
    possible = pent | ~((res == 0) | at_origin)
    for r in range(1, res + 1):
        if r % 2 == 1:
            i, j, k = down_ap7(i, j, k)
        else:
            i, j, k = down_ap7r(i, j, k)
        d = digits[:, r - 1]
        i, j, k = normalize(i + UNIT_VECS[d, 0], j + UNIT_VECS[d, 1], k + UNIT_VECS[d, 2])
    if not possible.any():
        return face, i, j, k
    oi, oj, ok_ = i, j, k
    work_res = res
    if res % 2 == 1:
        i, j, k = down_ap7r(i, j, k)
        work_res = res + 1
    lead = _leading_nonzero(digits, res)
    pent4 = pent & (lead == I_DIGIT)
    nf, ni, nj, nk, over = _adjust_overage(face, i, j, k, work_res, pent4)
    over &= possible
    # pentagons may need a second hop
    for _ in range(3 if pent.any() else 0):
        pf, pi, pj, pk, again = _adjust_overage(
            nf, ni, nj, nk, work_res, np.zeros_like(pent4)
        )
        again &= over & pent
        nf = np.where(again, pf, nf)
        ni = np.where(again, pi, ni)
        nj = np.where(again, pj, nj)
        nk = np.where(again, pk, nk)
    if work_res != res:
        ui, uj, uk = up_ap7r(ni, nj, nk)
        ni = np.where(over, ui, oi)
        nj = np.where(over, uj, oj)
        nk = np.where(over, uk, ok_)
        nf = np.where(over, nf, face)
    else:
        ni = np.where(over, ni, oi)
        nj = np.where(over, nj, oj)
        nk = np.where(over, nk, ok_)
        nf = np.where(over, nf, face)
    return nf, ni, nj, nk


def cell_to_geo(h):
    """Centre (lat, lng) in degrees of cells."""
    face, i, j, k, res = cell_to_face_ijk(h)
    x, y = ijk_to_hex2d(i, j, k)
    lat, lng = hex2d_to_geo(x, y, face, res)
    return np.degrees(lat), np.degrees(lng)


def cell_to_parent(h, parent_res):
    """Ancestor ids at a coarser resolution (digits below it set to 7)."""
    h = np.asarray(h, dtype=np.int64)
    out = (h & ~(np.int64(0xF) << 52)) | (np.int64(parent_res) << 52)
    for r in range(parent_res, MAX_RES):
        out |= np.int64(7) << (3 * (MAX_RES - 1 - r))
    return out


def cell_children(h):
    """Cells of the next finer resolution within cells of one resolution, as an (n, 7) array.

    The part that a pentagon lacks is -1.
    """
    h = np.asarray(h, dtype=np.int64)
    res = int(h[0] >> 52 & 15) if len(h) else 0
    shift = 3 * (MAX_RES - 1 - res)
    out = ((h + (1 << 52)) & ~(7 << shift))[:, None] | (np.arange(7, dtype=np.int64) << shift)
    pentagon = BC_IS_PENT[h >> 45 & 127] & ((h & ((1 << 45) - 1)) == (1 << (shift + 3)) - 1)
    out[pentagon, 1] = -1
    return out


def hex_disk_offsets(k: int):
    """Lattice offsets (i, j, k) of every point within grid distance k of the origin."""
    pts = []
    for a in range(-k, k + 1):
        for b in range(-k, k + 1):
            c = 0
            # axial distance in (a, b) with k = 0
            if max(abs(a), abs(b), abs(a - b)) <= k:
                pts.append((a, b, c))
    arr = np.array(pts, dtype=np.int64)
    return arr


def grid_disk(h, k: int):
    """Cells within grid distance k of each cell, as an (n, m) array.

    Neighbours are lattice offsets on the face holding the cell centre, indexed
    directly (the lattice of a face continues across its edges, which is how points
    near an edge are indexed too).  Rows whose cell or a neighbour lies in a pentagon
    base cell, where the lattice has a gap, go through :func:`grid_disk_geometric`.
    """
    h = np.asarray(h, dtype=np.int64)
    face, i, j, kk, res = cell_to_face_ijk(h)
    offs = hex_disk_offsets(k)
    n, m = len(h), len(offs)
    out = np.full((n, m), -1, dtype=np.int64)
    for r in np.unique(res):
        sel = np.nonzero(res == r)[0]
        ni = (i[sel][:, None] + offs[None, :, 0]).ravel()
        nj = (j[sel][:, None] + offs[None, :, 1]).ravel()
        nk = (kk[sel][:, None] + offs[None, :, 2]).ravel()
        cells = face_ijk_to_cell(np.repeat(face[sel], m), ni, nj, nk, int(r))
        out[sel] = cells.reshape(len(sel), m)
    _, bc_h, _ = unpack(h)
    _, bc_n, _ = unpack(np.where(out >= 0, out, 0))
    bad = BC_IS_PENT[bc_h] | (BC_IS_PENT[bc_n] | (out < 0)).any(axis=1)
    if bad.any():
        out[bad] = grid_disk_geometric(h[bad], k)
    return out


def grid_disk_geometric(h, k: int):
    """Cells within grid distance k of each cell, as an (n, m) array (-1 padded).

    Neighbouring lattice points are taken in the plane of the face holding the cell
    centre, turned back into points on the sphere and re-indexed, so cells across a
    face edge or next to a pentagon come out right.  All offsets of all cells are
    converted in one vectorised pass.
    """
    h = np.asarray(h, dtype=np.int64)
    face, i, j, kk, res = cell_to_face_ijk(h)
    offs = hex_disk_offsets(k)
    n, m = len(h), len(offs)
    x0, y0 = ijk_to_hex2d(i, j, kk)
    ox, oy = ijk_to_hex2d(offs[:, 0], offs[:, 1], offs[:, 2])
    px = (x0[:, None] + ox[None, :]).ravel()
    py = (y0[:, None] + oy[None, :]).ravel()
    pf = np.repeat(face, m)
    pr = np.repeat(res, m)
    out = np.full(n * m, -1, dtype=np.int64)
    for r in np.unique(res):
        sel = pr == r
        lat, lng = hex2d_to_geo(px[sel], py[sel], pf[sel], int(r))
        out[sel] = _geo_rad_to_cell(lat, lng, np.full(int(sel.sum()), r))
    return out.reshape(n, m)


def _geo_rad_to_cell(lat, lng, res_arr):
    res_arr = np.asarray(res_arr)
    out = np.empty(len(lat), dtype=np.int64)
    for res in np.unique(res_arr):
        sel = res_arr == res
        face, _ = closest_face(lat[sel], lng[sel])
        x, y = geo_to_hex2d_on_face(lat[sel], lng[sel], face, int(res))
        i, j, k = hex2d_to_ijk(x, y)
        out[sel] = face_ijk_to_cell(face, i, j, k, int(res))
    return out


# --------------------------------------------------------------------------------------
# cell centres inside a longitude/latitude box

VERTEX_ANGLE = float(np.arctan(2.0 * RES0_U_GNOMONIC))


def _vertex_owner():
    """Lowest face index among the five faces meeting at each face vertex (i, j, k)."""
    faces_of = {}
    for f in range(20):
        for v, (i, j, k) in enumerate(((2, 0, 0), (0, 2, 0), (0, 0, 2))):
            faces_of.setdefault(int(FACE_IJK_BC[f, i, j, k]), []).append(f)
    owner = np.zeros((20, 3), dtype=np.int64)
    for f in range(20):
        for v, (i, j, k) in enumerate(((2, 0, 0), (0, 2, 0), (0, 0, 2))):
            owner[f, v] = min(faces_of[int(FACE_IJK_BC[f, i, j, k])])
    return owner


VERTEX_OWNER = _vertex_owner()


def _owned(face, i, j, k, res):
    """True where a lattice point of this face is the face's own cell centre.

    Points strictly inside the face triangle are owned; points on an edge belong to the
    lower-numbered of the two faces, vertices to the lowest of their five faces.
    """
    if res % 2 == 1:
        i, j, k = down_ap7r(i, j, k)
        res = res + 1
    max_dim = max_dim_class_ii(res)
    s = i + j + k
    zeros = (i == 0).astype(int) + (j == 0) + (k == 0)
    quad = np.where(k == 0, IJ_QUAD, np.where(j == 0, KI_QUAD, JK_QUAD))
    edge_ok = face < FACE_NEIGH_FACE[face, quad]
    vert = np.where(i > 0, 0, np.where(j > 0, 1, 2))
    vert_ok = VERTEX_OWNER[face, vert] == face
    on_edge = s == max_dim
    return (s < max_dim) | (on_edge & (zeros == 1) & edge_ok) | (on_edge & (zeros == 2) & vert_ok)



def _rows_in_outline(x, y, margin):
    """Axial lattice points (i, j) covering a closed outline in the plane, row by row.

    For each lattice row the outline's x-extent on that row (widened by ``margin``
    units) is enumerated, so a long thin strip at any angle costs about its area.
    """
    ymin, ymax = y.min() - margin, y.max() + margin
    j = np.arange(int(np.floor(ymin / SIN60)) - 1, int(np.ceil(ymax / SIN60)) + 2)
    yr = j * SIN60
    x1, y1 = x, y
    x2, y2 = np.roll(x, -1), np.roll(y, -1)
    lo_x = np.full(len(j), np.inf)
    hi_x = np.full(len(j), -np.inf)
    step = 4096
    for a in range(0, len(x1), step):
        ex1, ey1, ex2, ey2 = x1[a : a + step], y1[a : a + step], x2[a : a + step], y2[a : a + step]
        # edges within margin of the row: take the x of the segment clamped to the row band
        e_lo = np.minimum(ey1, ey2) - margin
        e_hi = np.maximum(ey1, ey2) + margin
        hit = (yr[:, None] >= e_lo[None, :]) & (yr[:, None] <= e_hi[None, :])
        xs_lo = np.minimum(ex1, ex2)[None, :]
        xs_hi = np.maximum(ex1, ex2)[None, :]
        lo_x = np.minimum(lo_x, np.where(hit, xs_lo, np.inf).min(axis=1))
        hi_x = np.maximum(hi_x, np.where(hit, xs_hi, -np.inf).max(axis=1))
    # rows strictly inside the outline but between edges: fill from neighbours
    ok = np.isfinite(lo_x)
    if not ok.any():
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = _rows_inside(yr, x, y)
    lo_x = np.where(ok, lo_x, np.inf)
    hi_x = np.where(ok, hi_x, -np.inf)
    for r in np.nonzero(inside & ~ok)[0]:
        lo_x[r], hi_x[r] = x.min(), x.max()
    keep = np.isfinite(lo_x)
    j = j[keep]
    lo_x = lo_x[keep] - margin
    hi_x = hi_x[keep] + margin
    start = np.floor(lo_x + 0.5 * j).astype(np.int64) - 1
    stop = np.ceil(hi_x + 0.5 * j).astype(np.int64) + 1
    counts = np.maximum(stop - start + 1, 0)
    jj = np.repeat(j, counts)
    offs = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ii = np.repeat(start, counts) + offs
    return ii, jj


def _rows_inside(yr, x, y):
    return (yr >= y.min()) & (yr <= y.max())


def _box_faces_and_outline(lon_lo, lon_hi, lat_lo, lat_hi):
    """Faces whose triangle may meet a box, and the box outline (radians) for projection."""
    clat = np.radians((lat_lo + lat_hi) / 2.0)
    clon = np.radians((lon_lo + lon_hi) / 2.0)
    corners_lat = np.radians(np.array([lat_lo, lat_lo, lat_hi, lat_hi]))
    corners_lon = np.radians(np.array([lon_lo, lon_hi, lon_lo, lon_hi]))
    c_xyz = geo_to_xyz(np.array([clat]), np.array([clon]))[0]
    k_xyz = geo_to_xyz(corners_lat, corners_lon)
    half_diag = float(np.max(np.arccos(np.clip(k_xyz @ c_xyz, -1.0, 1.0))))
    face_ang = np.arccos(np.clip(FACE_XYZ @ c_xyz, -1.0, 1.0))
    cand = np.nonzero(face_ang <= VERTEX_ANGLE + half_diag + np.radians(0.5))[0]
    n_lon = int(min(4000, max(9, np.ceil((lon_hi - lon_lo) / 0.02))))
    n_lat = int(min(4000, max(9, np.ceil((lat_hi - lat_lo) / 0.02))))
    t_lon = np.linspace(0.0, 1.0, n_lon)
    t_lat = np.linspace(0.0, 1.0, n_lat)
    s_lat = np.concatenate(
        [np.full_like(t_lon, lat_lo), lat_lo + t_lat * (lat_hi - lat_lo),
         np.full_like(t_lon, lat_hi), lat_hi - t_lat * (lat_hi - lat_lo)]
    )
    s_lon = np.concatenate(
        [lon_lo + t_lon * (lon_hi - lon_lo), np.full_like(t_lat, lon_hi),
         lon_hi - t_lon * (lon_hi - lon_lo), np.full_like(t_lat, lon_lo)]
    )
    return cand, np.radians(s_lat), np.radians(s_lon)


def centres_in_boxes(boxes, res):
    """Lattice centres of many boxes at once: (box index, face, i, j, k, lat, lon).

    Enumeration is per box; ownership, projection to the sphere and the box test run
    once over all boxes' points.  Cell ids are left to the caller (see
    :func:`face_ijk_to_cell`), so points can be filtered further before paying for them.
    """
    idx_parts, f_parts, i_parts, j_parts = [], [], [], []
    for b, (lon_lo, lon_hi, lat_lo, lat_hi) in enumerate(boxes):
        cand, s_lat, s_lon = _box_faces_and_outline(lon_lo, lon_hi, lat_lo, lat_hi)
        for f in cand:
            f = int(f)
            x, y = geo_to_hex2d_on_face(s_lat, s_lon, np.full(len(s_lat), f), res)
            ii, jj = _rows_in_outline(x, y, margin=2.0)
            if len(ii):
                idx_parts.append(np.full(len(ii), b, dtype=np.int64))
                f_parts.append(np.full(len(ii), f, dtype=np.int64))
                i_parts.append(ii)
                j_parts.append(jj)
    if not idx_parts:
        z = np.zeros(0, dtype=np.int64)
        return z, z, z, z, z, np.zeros(0), np.zeros(0)
    b = np.asarray(boxes, dtype=np.float64).reshape(-1, 4)
    parts = []
    for bi, fa, ii, jj in zip(idx_parts, f_parts, i_parts, j_parts):
        for a in range(0, len(bi), SLICE):
            part = slice(a, a + SLICE)
            parts.append(_centres_within(b, bi[part], fa[part], ii[part], jj[part], res))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _centres_within(boxes, bi, fa, ii, jj, res):
    """The lattice points that their face owns and whose centre lies in their box."""
    ni, nj, nk = normalize(ii, jj, 0)
    keep = _owned(fa, ni, nj, nk, res)
    bi, fa, ni, nj, nk = bi[keep], fa[keep], ni[keep], nj[keep], nk[keep]
    hx, hy = ijk_to_hex2d(ni, nj, nk)
    lat, lng = hex2d_to_geo(hx, hy, fa, res)
    lat = np.degrees(lat)
    lng = np.degrees(lng)
    b = boxes
    inbox = (lat >= b[bi, 2]) & (lat < b[bi, 3]) & (lng >= b[bi, 0]) & (lng <= b[bi, 1])
    return bi[inbox], fa[inbox], ni[inbox], nj[inbox], nk[inbox], lat[inbox], lng[inbox]


def centres_in_box(lon_lo, lon_hi, lat_lo, lat_hi, res):
    """Cells whose centre lies in [lat_lo, lat_hi) x [lon_lo, lon_hi], in degrees.

    Returns (cell ids, centre latitudes, centre longitudes).  Each candidate face's
    lattice is enumerated over the box; a centre is kept only from the face that owns
    it, so cells on icosahedron edges appear once.
    """
    clat = np.radians((lat_lo + lat_hi) / 2.0)
    clon = np.radians((lon_lo + lon_hi) / 2.0)
    corners_lat = np.radians(np.array([lat_lo, lat_lo, lat_hi, lat_hi]))
    corners_lon = np.radians(np.array([lon_lo, lon_hi, lon_lo, lon_hi]))
    c_xyz = geo_to_xyz(np.array([clat]), np.array([clon]))[0]
    k_xyz = geo_to_xyz(corners_lat, corners_lon)
    half_diag = float(np.max(np.arccos(np.clip(k_xyz @ c_xyz, -1.0, 1.0))))
    face_ang = np.arccos(np.clip(FACE_XYZ @ c_xyz, -1.0, 1.0))
    cand = np.nonzero(face_ang <= VERTEX_ANGLE + half_diag + np.radians(0.5))[0]

    # box outline, sampled densely enough that chords stay within a cell of the curve
    n_lon = int(min(4000, max(9, np.ceil((lon_hi - lon_lo) / 0.02))))
    n_lat = int(min(4000, max(9, np.ceil((lat_hi - lat_lo) / 0.02))))
    t_lon = np.linspace(0.0, 1.0, n_lon)
    t_lat = np.linspace(0.0, 1.0, n_lat)
    s_lat = np.concatenate(
        [np.full_like(t_lon, lat_lo), lat_lo + t_lat * (lat_hi - lat_lo),
         np.full_like(t_lon, lat_hi), lat_hi - t_lat * (lat_hi - lat_lo)]
    )
    s_lon = np.concatenate(
        [lon_lo + t_lon * (lon_hi - lon_lo), np.full_like(t_lat, lon_hi),
         lon_hi - t_lon * (lon_hi - lon_lo), np.full_like(t_lat, lon_lo)]
    )
    s_lat = np.radians(s_lat)
    s_lon = np.radians(s_lon)

    out_cells, out_lat, out_lon = [], [], []
    for f in cand:
        f = int(f)
        x, y = geo_to_hex2d_on_face(s_lat, s_lon, np.full(len(s_lat), f), res)
        ii, jj = _rows_in_outline(x, y, margin=2.0)
        if len(ii) == 0:
            continue
        ni, nj, nk = normalize(ii, jj, np.zeros_like(ii))
        fa = np.full(len(ni), f, dtype=np.int64)
        keep = _owned(fa, ni, nj, nk, res)
        if not keep.any():
            continue
        ni, nj, nk, fa = ni[keep], nj[keep], nk[keep], fa[keep]
        hx, hy = ijk_to_hex2d(ni, nj, nk)
        lat, lng = hex2d_to_geo(hx, hy, fa, res)
        lat = np.degrees(lat)
        lng = np.degrees(lng)
        inbox = (lat >= lat_lo) & (lat < lat_hi) & (lng >= lon_lo) & (lng <= lon_hi)
        if not inbox.any():
            continue
        cells = face_ijk_to_cell(fa[inbox], ni[inbox], nj[inbox], nk[inbox], res)
        out_cells.append(cells)
        out_lat.append(lat[inbox])
        out_lon.append(lng[inbox])
    if not out_cells:
        z = np.zeros(0)
        return np.zeros(0, dtype=np.int64), z, z
    return np.concatenate(out_cells), np.concatenate(out_lat), np.concatenate(out_lon)

"""Column expressions over polygon geometry.

A shape is `array<array<array<struct<x:double,y:double>>>>`: polygons, then
rings (ring 0 is the shell, later rings are holes), then vertices, with x the
longitude. Every function here returns a Column built from Spark's
higher-order array functions, so the work stays inside the JVM and runs in
the task that holds the row; nothing is collected or evaluated in Python.

Measures are planar, in degrees. Sums of products are taken after shifting
each shape to a local origin (its first vertex), which keeps the precision of
tiny parcels whose coordinates sit near (-97, 28).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# Base-32 alphabet of the standard geohash.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable.

    Lambdas re-evaluate any outer expression they mention for every element;
    binding it through a one-element array computes it a single time.
    """
    return F.get(F.transform(F.array(value), body), 0)


# ---------------------------------------------------------------- rings ----

def close_ring(ring: Column) -> Column:
    """Append the first vertex when the last one differs; empty stays empty."""
    def body(r):
        n = F.size(r)
        first = F.get(r, 0)
        return F.when((n > 0) & ~first.eqNullSafe(F.get(r, n - 1)), F.concat(r, F.array(first))).otherwise(r)
    return let(ring, body)


def drop_repeated_vertices(ring: Column) -> Column:
    """Collapse runs of equal consecutive vertices into one vertex."""
    return F.filter(ring, lambda v, i: (i == 0) | ~v.eqNullSafe(F.get(ring, i - 1)))


def close_rings(shape) -> Column:
    """Close every ring of a shape; NULL stays NULL."""
    return F.transform(_c(shape), lambda poly: F.transform(poly, close_ring))


def clean_rings(shape) -> Column:
    """Remove repeated consecutive vertices, then close every ring."""
    return F.transform(_c(shape), lambda poly: F.transform(
        poly, lambda ring: close_ring(drop_repeated_vertices(ring))))


def all_vertices(shape) -> Column:
    return F.flatten(F.flatten(_c(shape)))


def bbox(shape) -> dict[str, Column]:
    """Bounding box columns; NULL for NULL or empty shapes."""
    pts = all_vertices(shape)
    return {
        "xmin": F.array_min(F.transform(pts, lambda p: p["x"])),
        "ymin": F.array_min(F.transform(pts, lambda p: p["y"])),
        "xmax": F.array_max(F.transform(pts, lambda p: p["x"])),
        "ymax": F.array_max(F.transform(pts, lambda p: p["y"])),
    }


def origin(shape) -> Column:
    """The first vertex of the shape, the local origin for products."""
    s = _c(shape)
    return F.get(F.get(F.get(F.filter(s, lambda p: F.size(F.get(p, 0)) > 0), 0), 0), 0)


def ring_edges(ring: Column, ox: Column | float = 0.0, oy: Column | float = 0.0) -> Column:
    """Edges of a ring, closed implicitly, shifted by (ox, oy)."""
    def body(closed):
        n = F.size(closed)
        return F.transform(
            F.slice(closed, 2, F.greatest(n - 1, F.lit(0))),
            lambda v, i: F.struct(
                (F.get(closed, i)["x"] - ox).alias("x1"), (F.get(closed, i)["y"] - oy).alias("y1"),
                (v["x"] - ox).alias("x2"), (v["y"] - oy).alias("y2")))
    return let(close_ring(ring), body)


def shape_edges(shape) -> Column:
    """All edges of all rings of a shape, unshifted, as one array."""
    return F.flatten(F.flatten(F.transform(
        _c(shape), lambda poly: F.transform(poly, lambda ring: ring_edges(ring)))))


# ------------------------------------------------------------- measures ----

def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """struct(a2, mx6, my6): twice the signed area and six times the first moments."""
    e = ring_edges(ring, ox, oy)
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx6"), F.lit(0.0).alias("my6"))

    def step(acc, ed):
        cross = ed["x1"] * ed["y2"] - ed["x2"] * ed["y1"]
        return F.struct((acc["a2"] + cross).alias("a2"),
                        (acc["mx6"] + (ed["x1"] + ed["x2"]) * cross).alias("mx6"),
                        (acc["my6"] + (ed["y1"] + ed["y2"]) * cross).alias("my6"))

    return F.aggregate(e, zero, step)


def ring_summaries(shape, o: Column | None = None) -> Column:
    """Per ring: shell flag, signed doubled area and moments, relative to origin o."""
    shape = _c(shape)

    def body(o):
        ox, oy = F.coalesce(o["x"], F.lit(0.0)), F.coalesce(o["y"], F.lit(0.0))
        return F.flatten(F.transform(shape, lambda poly: F.transform(
            poly, lambda ring, j: F.struct((j == 0).alias("shell"), _ring_moments(ring, ox, oy).alias("m")))))
    return let(origin(shape) if o is None else o, body)


def area(shape) -> Column:
    """Planar area: |shoelace| of shells minus |shoelace| of holes, summed over parts.

    Empty shapes give 0 and NULL shapes NULL; winding never matters.
    """
    rings = ring_summaries(shape)
    return F.aggregate(rings, F.lit(0.0), lambda acc, r: acc + F.when(r["shell"], 1.0).otherwise(-1.0)
                       * F.abs(r["m"]["a2"]) / 2.0)


def centroid(shape) -> dict[str, Column]:
    """Area-weighted centroid: shells add, holes subtract, whatever their winding.

    NULL when the net area is zero (or the shape is NULL or empty).
    """
    shape = _c(shape)
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx6"), F.lit(0.0).alias("my6"))

    def step(acc, r):
        role = F.when(r["shell"], 1.0).otherwise(-1.0)
        sgn = F.signum(r["m"]["a2"])
        return F.struct((acc["a2"] + role * F.abs(r["m"]["a2"])).alias("a2"),
                        (acc["mx6"] + role * sgn * r["m"]["mx6"]).alias("mx6"),
                        (acc["my6"] + role * sgn * r["m"]["my6"]).alias("my6"))

    def body(o):
        tot = F.aggregate(ring_summaries(shape, o), zero, step)
        den = F.when(tot["a2"] != 0, tot["a2"] * 3.0)
        return F.struct((o["x"] + tot["mx6"] / den).alias("ctr_x"), (o["y"] + tot["my6"] / den).alias("ctr_y"))

    c = let(origin(shape), body)
    return {"ctr_x": c["ctr_x"], "ctr_y": c["ctr_y"]}


# ------------------------------------------------------------ screening ----

def _within(a, b, c) -> Column:
    return (c >= F.least(a, b)) & (c <= F.greatest(a, b))


# A coordinate is off by half a unit in its last place at most, so a ring whose
# area is no larger than this share of its length times its largest coordinate
# has none.
AREA_ROUNDING = 2.0 ** -51
#: Mean number of open edges from which on a ring is swept with its open edges in order.
MANY_OPEN = 200


def _sides(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For edges a and b (rows x1, y1, x2, y2): the side of a on which each end of b lies (0: on its line)."""
    def side(x, y):
        return np.sign((a[2] - a[0]) * (y - a[1]) - (a[3] - a[1]) * (x - a[0]))
    return side(b[0], b[1]), side(b[2], b[3])


def edges_touch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the closed edges a[:, i] and b[:, i] share a point."""
    def on(edge, x, y):
        return ((np.minimum(edge[0], edge[2]) <= x) & (x <= np.maximum(edge[0], edge[2]))
                & (np.minimum(edge[1], edge[3]) <= y) & (y <= np.maximum(edge[1], edge[3])))
    a1, a2 = _sides(a, b)
    b1, b2 = _sides(b, a)
    return ((a1 * a2 < 0) & (b1 * b2 < 0) | (a1 == 0) & on(a, b[0], b[1]) | (a2 == 0) & on(a, b[2], b[3])
            | (b1 == 0) & on(b, a[0], a[1]) | (b2 == 0) & on(b, a[2], a[3]))


def crosses_itself(ring: np.ndarray) -> bool:
    """Whether two edges of a ring that are not neighbours share a point; edges stand in order of the ring.

    After Shamos and Hoey ("Geometric intersection problems", 1976): a line
    sweeps over the ring, the edges on it are kept from bottom to top, and
    only edges that come to lie next to each other are compared.
    """
    n, way = ring.shape[1], ring[2:] - ring[:2]
    after = np.roll(way, -1, axis=1)
    if ((way[0] * after[1] == way[1] * after[0]) & ((way * after).sum(axis=0) < 0)).any():
        return True  # an edge runs back along the one before it
    given = ring.T.tolist()
    edges = [(a, b, c, d) if (a, b) <= (c, d) else (c, d, a, b) for a, b, c, d in given]
    events = sorted([(e[0], e[1], 0, k) for k, e in enumerate(edges)] + [(e[2], e[3], 1, k) for k, e in enumerate(edges)])
    line: list[int] = []

    def side(edge: tuple, x: float, y: float) -> float:
        a, b, c, d = edge
        return (c - a) * (y - b) - (d - b) * (x - a)

    def on(edge: tuple, x: float, y: float) -> bool:
        a, b, c, d = edge
        return min(a, c) <= x <= max(a, c) and min(b, d) <= y <= max(b, d) and side(edge, x, y) == 0

    def place(x: float, y: float, new: int | None) -> int:
        """Number of edges below a point; from a shared starting point on, below the rest of the new edge."""
        low, high = 0, len(line)
        while low < high:
            k = (low + high) // 2
            above = side(edges[line[k]], x, y)
            if above == 0 and new is not None:
                above = side(edges[line[k]], *edges[new][2:])
            low, high = (k + 1, high) if above > 0 else (low, k)
        return low

    def touch(i: int, j: int) -> bool:
        if abs(i - j) in (1, n - 1):
            return False
        a, b = given[i], given[j]
        if all(low < 0 < high for low, high in (sorted((side(e, *f[:2]), side(e, *f[2:]))) for e, f in ((a, b), (b, a)))):
            return True
        return on(a, *b[:2]) or on(a, *b[2:]) or on(b, *a[:2]) or on(b, *a[2:])

    for x, y, ends, k in events:
        at = place(x, y, None if ends else k)
        if ends:
            near = [i for i in range(max(at - 3, 0), min(at + 4, len(line))) if line[i] == k]
            at = near[0] if near else line.index(k)
            del line[at]
            if 0 < at < len(line) and touch(line[at - 1], line[at]):
                return True
        else:
            if at > 0 and touch(line[at - 1], k) or at < len(line) and touch(line[at], k):
                return True
            line.insert(at, k)
    return False


def crossing_rings(ring: np.ndarray, place: np.ndarray, last: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Rings in which two edges that are not neighbours share a point.

    A sweep over all rings of a batch: edges are sorted by ring and left end,
    and each is compared with the ones after it that begin before it ends.
    Rings where these are too many are swept one by one instead, with the
    open edges kept in order.
    """
    left, right = np.minimum(edges[0], edges[2]), np.maximum(edges[0], edges[2])
    order = np.lexsort((left, ring))
    ring, place, last, edges, left, right = ring[order], place[order], last[order], edges[:, order], left[order], right[order]
    found, open_, step = [], np.arange(len(ring)), 1
    cuts = np.flatnonzero(np.diff(ring, prepend=-1, append=-1))
    for first, end in zip(cuts[:-1], cuts[1:]):
        if end - first > MANY_OPEN and (np.searchsorted(left[first:end], right[first:end], side="right") - np.arange(end - first)).mean() > MANY_OPEN:
            if crosses_itself(edges[:, first:end][:, np.argsort(place[first:end])]):
                found.append(ring[first : first + 1])
            open_ = open_[ring[open_] != ring[first]]
    while len(open_):
        open_ = open_[open_ + step < len(ring)]
        other = open_ + step
        near = (ring[open_] == ring[other]) & (left[other] <= right[open_])
        open_, other = open_[near], other[near]
        gap = np.abs(place[open_] - place[other])
        apart = (gap > 1) & (gap != last[open_])
        a, b = open_[apart], other[apart]
        found.append(ring[a[edges_touch(edges[:, a], edges[:, b])]])
        step += 1
    return np.unique(np.concatenate([np.empty(0, ring.dtype), *found]))


def list_items(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All items of some lists, the list that each is from, and the length of each list (0 for NULL)."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    items = lists.flatten() if sizes.any() else pa.array([], lists.type.value_type)
    return items, np.repeat(np.arange(len(lists)), sizes), sizes


def screen_reason(shapes: pa.Array) -> pa.Array:
    """First reason to set each cleaned shape of an Arrow batch aside, or NULL when it is sound.

    'empty': NULL or no polygon. 'degenerate': a polygon without rings, or a
    ring without area up to the rounding of its coordinates (which rings with
    fewer than three distinct vertices are). 'self_crossing': two edges of one
    ring that are not neighbours share a point.
    """
    polygons, row_of_polygon, n_polygons = list_items(shapes)
    rings, polygon_of_ring, n_rings = list_items(polygons)
    vertices, ring, _ = list_items(rings)
    row_of_ring = row_of_polygon[polygon_of_ring]
    xy = np.array([pc.struct_field(vertices, c).to_numpy(zero_copy_only=False) for c in ("x", "y")], float).reshape(2, -1)
    largest = np.zeros(len(rings))
    np.maximum.at(largest, ring, np.abs(xy).max(axis=0, initial=0))
    if len(ring):  # products are taken relative to the first vertex of each shape
        row = row_of_ring[ring]
        xy = xy - xy[:, np.searchsorted(row, row)]
    start = np.flatnonzero(ring[:-1] == ring[1:])
    edges, own = np.concatenate([xy[:, start], xy[:, start + 1]]), ring[start]
    twice = np.bincount(own, edges[0] * edges[3] - edges[2] * edges[1], len(rings))
    length = np.bincount(own, np.abs(edges[2:] - edges[:2]).sum(axis=0), len(rings))
    flat = np.abs(twice) <= AREA_ROUNDING * largest * length
    first = np.searchsorted(own, own)
    last = np.bincount(own, minlength=len(rings))[own] - 1
    reason = np.full(len(shapes), None, object)
    reason[row_of_ring[crossing_rings(own, np.arange(len(own)) - first, last, edges)]] = "self_crossing"
    reason[row_of_ring[flat]] = "degenerate"
    reason[row_of_polygon[n_rings == 0]] = "degenerate"
    reason[n_polygons == 0] = "empty"
    return pa.array(reason, pa.string())


# -------------------------------------------------------------- geohash ----

def _quantize(v: Column, lo: float, hi: float, nbits: int) -> Column:
    """Cell index of v among 2**nbits cells of [lo, hi], by interval bisection
    in double precision exactly as the standard encoder does it (a value on a
    midpoint goes to the lower half), folded into a bigint."""
    init = F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.lit(0).cast("bigint").alias("q"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        up = v > mid
        return F.struct(F.when(up, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(up, acc["hi"]).otherwise(mid).alias("hi"),
                        (acc["q"] * 2 + F.when(up, 1).otherwise(0)).alias("q"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(nbits)), init, step)["q"]


def _spread(v: Column) -> Column:
    """Spread the low 32 bits of v to the even bit positions (Morton order)."""
    masks = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
             (2, 0x3333333333333333), (1, 0x5555555555555555)]
    x = v.cast("bigint")
    for shift, mask in masks:
        x = x.bitwiseOR(F.shiftleft(x, shift)).bitwiseAND(F.lit(mask))
    return x


def _geohash_chars(qx: Column, qy: Column, precision: int) -> Column:
    """The precision-character geohash of quantized (qx, qy).

    The interleaved bit stream is built in chunks of at most ten characters
    (50 bits) by spreading bits, then written in base 32 with `conv`.
    """
    nx, ny = (precision * 5 + 1) // 2, precision * 5 // 2
    parts, done = [], 0
    while done < precision:
        m = min(10, precision - done)
        total = 5 * m
        bx0, by0 = (5 * done + 1) // 2, 5 * done // 2       # bits already used
        kx, ky = (total + 1) // 2, total // 2                 # bits in this chunk
        lon = F.shiftright(qx, nx - bx0 - kx).bitwiseAND(F.lit((1 << kx) - 1))
        lat = F.shiftright(qy, ny - by0 - ky).bitwiseAND(F.lit((1 << ky) - 1))
        if kx == ky:
            v = F.shiftleft(_spread(lon), 1).bitwiseOR(_spread(lat))
        else:
            v = _spread(lon).bitwiseOR(F.shiftleft(_spread(lat), 1))
        digits = F.translate(F.lower(F.conv(v.cast("string"), 10, 32)),
                             "0123456789abcdefghijklmnopqrstuv", GEOHASH_ALPHABET)
        parts.append(F.lpad(digits, m, "0"))
        done += m
    return F.concat(*parts)


def geohash(lon: Column, lat: Column, precision: int = 20) -> Column:
    """Standard geohash of a point: bits interleaved starting with longitude."""
    q = F.struct(_quantize(lon, -180.0, 180.0, (precision * 5 + 1) // 2).alias("x"),
                 _quantize(lat, -90.0, 90.0, precision * 5 // 2).alias("y"))
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  let(q, lambda v: _geohash_chars(v["x"], v["y"], precision)))


def _bit_length(v: Column) -> Column:
    return F.when(v == 0, 0).otherwise(F.length(F.bin(v)))


def _bisection_cells_udf(lo: float, hi: float, nbits: int):
    """A vectorised Pandas UDF: bisection cell index of each value.

    The same float64 bisection as `_quantize`, run over an Arrow batch with
    numpy (IEEE arithmetic, so the results are identical); NULL stays NULL.
    """
    @F.pandas_udf("long")
    def cells(v: pd.Series) -> pd.Series:
        x = v.to_numpy(dtype="float64", na_value=np.nan)
        a = np.full(x.shape, lo)
        b = np.full(x.shape, hi)
        q = np.zeros(x.shape, dtype="int64")
        for _ in range(nbits):
            mid = (a + b) / 2.0
            up = x > mid
            a = np.where(up, mid, a)
            b = np.where(up, b, mid)
            q = q * 2 + up
        out = pd.Series(q)
        out[np.isnan(x)] = None
        return out.astype("Int64")

    return cells


def bbox_geohash(shape, precision: int = 20) -> Column:
    """Geohash of the smallest cell holding the shape's bounding box: the
    longest common prefix of the precision-character geohashes of its
    lower-left and upper-right corners (possibly empty); NULL for NULL or
    empty shapes.

    The corner cells come from a vectorised bisection over Arrow batches; the
    interleaving and the common prefix are JVM expressions.
    """
    nx, ny = (precision * 5 + 1) // 2, precision * 5 // 2
    b = bbox(shape)
    lon_cells = _bisection_cells_udf(-180.0, 180.0, nx)
    lat_cells = _bisection_cells_udf(-90.0, 90.0, ny)
    q = F.struct(lon_cells(b["xmin"]).alias("x0"), lat_cells(b["ymin"]).alias("y0"),
                 lon_cells(b["xmax"]).alias("x1"), lat_cells(b["ymax"]).alias("y1"))
    same_x = F.lit(nx) - _bit_length(q["x0"].bitwiseXOR(q["x1"]))
    same_y = F.lit(ny) - _bit_length(q["y0"].bitwiseXOR(q["y1"]))
    common_bits = F.least(same_x * 2, same_y * 2 + 1, F.lit(precision * 5))
    nchars = F.floor(common_bits / 5).cast("int")
    return F.when(q["x0"].isNotNull(),
                  F.substring(_geohash_chars(q["x0"], q["y0"], precision), F.lit(1), nchars))


# ----------------------------------------------------- point in polygon ----

def point_position(px: Column, py: Column, edges: Column) -> dict[str, Column]:
    """Classify a point against a polygon's edges (any rings, any parts).

    Returns `boundary` (the point lies on an edge or vertex) and `inside`
    (odd count of half-open crossings of the ray towards +x). Parity over all
    rings handles holes and parts. Only cross products are used, no division.
    """
    def d(e):
        return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])

    boundary = F.exists(edges, lambda e: (d(e) == 0) & _within(e["x1"], e["x2"], px)
                        & _within(e["y1"], e["y2"], py))
    crossings = F.size(F.filter(edges, lambda e: ((e["y1"] > py) != (e["y2"] > py))
                                & ((d(e) > 0) == (e["y2"] > e["y1"]))))
    return {"boundary": boundary, "inside": (crossings % 2 == 1)}


def points_held(px: np.ndarray, py: np.ndarray, edges: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """What `point_position` gives, for many points at once: `inside` and `boundary` of each point and its own list of edges."""
    items, owner, _ = list_items(edges)
    x1, y1, x2, y2 = (items.field(c).to_numpy() for c in ("x1", "y1", "x2", "y2"))
    y = py[owner]
    level = np.flatnonzero((np.minimum(y1, y2) <= y) & (y <= np.maximum(y1, y2)))
    x1, y1, x2, y2, y, owner = (v[level] for v in (x1, y1, x2, y2, y, owner))
    x = px[owner]
    d = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
    on = (d == 0) & (np.minimum(x1, x2) <= x) & (x <= np.maximum(x1, x2))
    crossed = ((y1 > y) != (y2 > y)) & ((d > 0) == (y2 > y1))
    inside = np.bincount(owner[crossed], minlength=len(edges)) % 2 == 1
    return inside, np.bincount(owner[on], minlength=len(edges)) > 0

"""Geometry jobs over a polygon table: standardize, measure, screen, locate,
geohash and reproject. All are row-local projections over
`reachlab.functions.geometry` expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.functions import geometry as G


def standardize_geometry(layer: DataFrame, coords: str = "coords", keys: list[str] | None = None) -> DataFrame:
    """Every non-NULL shape as a closed MultiPolygon, with its bounding box.

    Rings are closed (first vertex appended when the last differs), otherwise
    unchanged. geom_type is 'MultiPolygon' for any non-NULL shape. Idempotent.
    """
    keys = keys if keys is not None else ["feature_id"]
    closed = layer.select(*keys, G.close_rings(coords).alias("coords"))
    b = G.bbox("coords")
    return closed.select(*keys, F.when(F.col("coords").isNotNull(), F.lit("MultiPolygon")).alias("geom_type"),
                         "coords", b["xmin"].alias("xmin"), b["ymin"].alias("ymin"),
                         b["xmax"].alias("xmax"), b["ymax"].alias("ymax"))


def measure_parcels(shapes: DataFrame, coords: str = "coords") -> DataFrame:
    """Planar area in square degrees: shells minus holes, summed over parts."""
    return shapes.select("feature_id", G.area(coords).alias("area"))


def _add_reason(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, G.screen_reason(batch["_clean"])], names=[*batch.schema.names, "reason"])


def screen_geometry(shapes: DataFrame, coords: str = "coords", keys: list[str] | None = None) -> DataFrame:
    """Clean rings and set aside unusable shapes with a reason.

    Cleaning collapses repeated consecutive vertices and closes rings.
    reason ('empty', 'degenerate', 'self_crossing', first that applies) is
    NULL for sound shapes; status is 'ok' or 'quarantined'; coords holds the
    cleaned shape when ok, else NULL; set_aside holds the original shape when
    quarantined, else NULL.
    """
    keys = keys if keys is not None else ["feature_id", "src"]
    cleaned = shapes.select(*keys, F.col(coords).alias("_given"), G.clean_rings(coords).alias("_clean"))
    sound = F.col("reason").isNull()
    return (cleaned.mapInArrow(_add_reason, StructType([*cleaned.schema]).add("reason", "string"))
            .select(*keys, F.when(sound, "ok").otherwise("quarantined").alias("status"), "reason",
                    F.when(sound, F.col("_clean")).alias("coords"), F.when(~sound, F.col("_given")).alias("set_aside")))


def locate(shapes: DataFrame, coords: str = "coords") -> DataFrame:
    """Add the area-weighted centroid (ctr_x, ctr_y) of each shape."""
    c = G.centroid(coords)
    return shapes.withColumns({"ctr_x": c["ctr_x"], "ctr_y": c["ctr_y"]})


def locate_parcels(screened: DataFrame) -> DataFrame:
    """Centroids of the shapes that screening kept."""
    ok = screened.where(F.col("status") == "ok")
    return locate(ok).select("feature_id", "ctr_x", "ctr_y")


def geohash_parcels(shapes: DataFrame, coords: str = "coords") -> DataFrame:
    """Geohash of the smallest cell holding each shape's bounding box."""
    return shapes.select("feature_id", G.bbox_geohash(coords).alias("geohash"))


def quarantine_summary(screened: DataFrame) -> DataFrame:
    """Per county and reason, the number of shapes set aside."""
    return (screened.where(F.col("status") == "quarantined")
            .groupBy("src", "reason").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------- projections ----

# GRS 80 ellipsoid (semi-major axis in metres, inverse flattening), the datum
# of the state plane systems.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101


def _lcc_constants(p: dict) -> dict:
    """Lambert conformal conic (two standard parallels) constants, Snyder 1987 (15-1..15-10)."""
    a = p.get("a", GRS80_A)
    f = 1.0 / p.get("inv_f", GRS80_INV_F)
    e = math.sqrt(2 * f - f * f)
    phi1, phi2, phi0 = (math.radians(p[k]) for k in ("lat_1", "lat_2", "lat_0"))

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - e * e * math.sin(phi) ** 2)

    def t(phi):
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2)

    n = (math.log(m(phi1)) - math.log(m(phi2))) / (math.log(t(phi1)) - math.log(t(phi2)))
    big_f = m(phi1) / (n * t(phi1) ** n)
    return {"a": a, "e": e, "n": n, "F": big_f, "rho0": a * big_f * t(phi0) ** n,
            "lon0": math.radians(p["lon_0"]), "x0": p.get("x_0", 0.0), "y0": p.get("y_0", 0.0),
            "unit": p.get("unit", 1.0)}


def lcc_forward(lon: Column, lat: Column, params: dict) -> tuple[Column, Column]:
    """Longitude/latitude in degrees to Lambert conformal conic x, y."""
    k = _lcc_constants(params)
    phi, lam = F.radians(lat), F.radians(lon)
    es = F.sin(phi) * k["e"]
    t = F.tan(math.pi / 4 - phi / 2) / F.pow((1 - es) / (1 + es), k["e"] / 2)
    rho = k["a"] * k["F"] * F.pow(t, k["n"])
    theta = (lam - k["lon0"]) * k["n"]
    x = (rho * F.sin(theta) + k["x0"]) / k["unit"]
    y = (k["rho0"] - rho * F.cos(theta) + k["y0"]) / k["unit"]
    return x, y


def lcc_inverse(x: Column, y: Column, params: dict, iterations: int = 6) -> tuple[Column, Column]:
    """Lambert conformal conic x, y back to longitude/latitude in degrees.

    Latitude by fixed-point iteration (Snyder 7-9), unrolled; six rounds
    converge far below a micro-degree.
    """
    k = _lcc_constants(params)
    dx = x * k["unit"] - k["x0"]
    dy = k["rho0"] - (y * k["unit"] - k["y0"])
    sign = 1.0 if k["n"] > 0 else -1.0
    rho = F.sqrt(dx * dx + dy * dy) * sign
    theta = F.atan2(dx * sign, dy * sign)
    t = F.pow(rho / (k["a"] * k["F"]), 1.0 / k["n"])
    phi = math.pi / 2 - 2 * F.atan(t)
    for _ in range(iterations):
        es = F.sin(phi) * k["e"]
        phi = math.pi / 2 - 2 * F.atan(t * F.pow((1 - es) / (1 + es), k["e"] / 2))
    lam = theta / k["n"] + k["lon0"]
    return F.degrees(lam), F.degrees(phi)


def map_vertices(coords: Column, fn) -> Column:
    """Apply fn(x, y) -> (x', y') to every vertex of a shape."""
    def vert(v):
        nx, ny = fn(v["x"], v["y"])
        return F.struct(nx.alias("x"), ny.alias("y"))
    return F.transform(coords, lambda poly: F.transform(poly, lambda ring: F.transform(ring, vert)))


def project_layer(layer: DataFrame, params: dict, coords: str = "coords") -> DataFrame:
    """Longitude/latitude shapes into a Lambert conformal conic projection."""
    return layer.withColumn(coords, map_vertices(F.col(coords), lambda x, y: lcc_forward(x, y, params)))


def reproject_layer(layer: DataFrame, crs_by_src: dict[str, dict | None], src_col: str = "src",
                    coords: str = "coords") -> DataFrame:
    """Bring each source's shapes to longitude/latitude in degrees.

    crs_by_src maps a source key to Lambert conformal conic parameters
    (lat_1, lat_2, lat_0, lon_0, x_0, y_0, unit; GRS 80 unless a/inv_f are
    given), or to None for sources already in longitude/latitude. The choice is
    a CASE over the source column, so the whole layer is one projection.
    """
    out = F.col(coords)
    for src, params in crs_by_src.items():
        if params:
            out = F.when(F.col(src_col) == src,
                         map_vertices(F.col(coords), lambda x, y, p=params: lcc_inverse(x, y, p))).otherwise(out)
    return layer.withColumn(coords, out)

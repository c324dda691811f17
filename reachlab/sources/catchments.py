"""Travel-time polygons ("catchments"): stored GeoJSON files and routing responses.

A catchment file is `<provider>/<unitid>-<opeid8>-<mode>-<minutes>.geojson`
(or without `-<minutes>`, meaning 30) holding one GeoJSON Feature with a
Polygon or MultiPolygon. Routing responses are the raw answers of the four
routing services, each with its own JSON layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.functions.geometry import SHAPE_TYPE
from reachlab.sources.files import write_named_files

PATH_PATTERN = r"^([^/]+)/([0-9]+)-([0-9]+)-([^-/.]+)(?:-([0-9]+))?\.geojson$"
DEFAULT_MINUTES = 30

# Provider used for each travel mode in the analysis, and the travel times analysed.
MODE_PROVIDERS = {"walk": "otp", "transit": "otp", "drive": "mapbox"}
ANALYSIS_MINUTES = [30, 45, 60]

# What each routing service is asked for: modes and travel times (minutes).
FETCH_SETTINGS = {
    "otp": {"modes": ["walk", "transit"], "minutes": list(range(15, 121, 15))},
    "mapbox": {"modes": ["drive"], "minutes": list(range(15, 61, 15))},
    "bing": {"modes": ["drive", "walk"], "minutes": [30]},
    "traveltime": {"modes": ["drive", "transit", "walk"], "minutes": [30]},
}
# Services whose file names carry no travel time (always 30 minutes).
UNTIMED_PROVIDERS = ["bing", "traveltime"]

_FEATURE_SCHEMA = ("struct<type:string, geometry:struct<type:string, coordinates:string>, "
                   "properties:struct<time:string>>")


def geometry_coords(geom_type: Column, coordinates: Column) -> Column:
    """GeoJSON Polygon/MultiPolygon coordinates text as a shape (x = first coordinate)."""
    def pt(v):
        return F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))
    poly = F.from_json(coordinates, "array<array<array<double>>>")
    multi = F.from_json(coordinates, "array<array<array<array<double>>>>")
    as_multi = (F.when(geom_type == "Polygon", F.array(poly))
                .when(geom_type == "MultiPolygon", multi))
    return F.transform(as_multi, lambda p: F.transform(p, lambda r: F.transform(r, pt))).cast(SHAPE_TYPE)


def parse_path(path: Column) -> dict[str, Column]:
    def g(i):
        return F.regexp_extract(path, PATH_PATTERN, i)
    ok = path.rlike(PATH_PATTERN)
    return {
        "ok": ok,
        "provider": F.when(ok, g(1)),
        "unitid_ipeds": F.when(ok, g(2).try_cast("bigint")),
        "opeid8": F.when(ok, g(3).try_cast("bigint")),
        "mode": F.when(ok, g(4)),
        "minutes": F.when(ok, F.coalesce(F.nullif(g(5), F.lit("")).try_cast("int"), F.lit(DEFAULT_MINUTES))),
    }


def parse_catchment_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (path, body) rows. Returns (catchments, rejected).

    catchments: path, provider, unitid_ipeds, opeid8, mode, minutes,
    geom_type, time_seconds, coords. rejected: path, reason ('path' or 'body').
    """
    p = parse_path(F.col("path"))
    feat = F.from_json("body", _FEATURE_SCHEMA)
    df = files.select("path", *[v.alias(k) for k, v in p.items()], feat.alias("_f"))
    gtype = F.col("_f.geometry.type")
    df = df.withColumn("coords", geometry_coords(gtype, F.col("_f.geometry.coordinates")))
    body_ok = ((F.col("_f.type") == "Feature") & gtype.isin("Polygon", "MultiPolygon")
               & F.col("coords").isNotNull())
    df = df.withColumn("_status", F.when(~F.col("ok") | F.col("unitid_ipeds").isNull() | F.col("opeid8").isNull(),
                                         "path").when(~F.coalesce(body_ok, F.lit(False)), "body"))
    good = df.where(F.col("_status").isNull()).select(
        "path", "provider", "unitid_ipeds", "opeid8", "mode", "minutes", gtype.alias("geom_type"),
        F.col("_f.properties.time").try_cast("bigint").alias("time_seconds"), "coords")
    rejected = df.where(F.col("_status").isNotNull()).select("path", F.col("_status").alias("reason"))
    return good, rejected


def read_catchment_dir(spark: SparkSession, root: str) -> DataFrame:
    """(path, body) of every `*.geojson` file below root; path is provider/file."""
    df = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.geojson")
          .text(root.rstrip("/"), wholetext=True))
    return df.select(F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("path"),
                     F.col("value").alias("body"))


def select_catchments(catchments: DataFrame, providers: dict[str, str] | None = None,
                      minutes: list[int] | None = None) -> DataFrame:
    """Keep the provider chosen for each mode and the wanted travel times."""
    providers = providers or MODE_PROVIDERS
    minutes = minutes or ANALYSIS_MINUTES
    chosen = F.lit(False)
    for mode, prov in providers.items():
        chosen = chosen | ((F.col("mode") == mode) & (F.col("provider") == prov))
    return catchments.where(chosen & F.col("minutes").isin(minutes))


def load_catchments(catchments: DataFrame, facilities: DataFrame) -> DataFrame:
    """Campus rows with their selected catchments (left join on both ids).

    A campus row with no kept file appears once with NULL provider, mode,
    minutes and coords; repeated campus rows give repeated rows.
    """
    kept = catchments.select("unitid_ipeds", "opeid8", "provider", "mode", "minutes", "coords")
    return (facilities.select("unitid_ipeds", "opeid8").join(kept, ["unitid_ipeds", "opeid8"], "left")
            .select("unitid_ipeds", "opeid8", "provider", "mode", "minutes", "coords"))


def catchment_path(provider: Column, unitid: Column, opeid8: Column, mode: Column, minutes: Column,
                   timed: Column | None = None) -> Column:
    base = F.concat_ws("-", unitid.cast("string"), opeid8.cast("string"), mode)
    timed = timed if timed is not None else F.lit(True)
    return F.concat(provider, F.lit("/"), F.when(timed, F.concat(base, F.lit("-"), minutes.cast("string")))
                    .otherwise(base), F.lit(".geojson"))


def feature_json(df: DataFrame) -> Column:
    """A GeoJSON Feature: MultiPolygon of coords, keys in properties."""
    coords = F.transform("coords", lambda p: F.transform(p, lambda r: F.transform(
        r, lambda v: F.array(v["x"], v["y"]))))
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct("unitid_ipeds", "opeid8", "provider", "mode", "minutes").alias("properties")))


def write_catchments(catchments: DataFrame, root: str) -> None:
    """One Feature file per row at provider/unitid-opeid8-mode-minutes.geojson."""
    out = catchments.select(
        catchment_path(F.col("provider"), F.col("unitid_ipeds"), F.col("opeid8"), F.col("mode"),
                       F.col("minutes")).alias("path"),
        feature_json(catchments).alias("body"))
    write_named_files(out, "path", "body", root)


# ------------------------------------------------------ routing answers ----

_RESPONSE_SCHEMAS = {
    "features": "struct<features:array<struct<geometry:struct<type:string, coordinates:string>>>>",
    "bing": ("struct<resourceSets:array<struct<resources:array<struct<polygons:"
             "array<struct<coordinates:array<array<array<double>>>>>>>>>>"),
    "traveltime": "struct<results:array<struct<shapes:array<struct<shell:array<struct<lat:double,lng:double>>>>>>>",
}


def response_shape(provider: Column, body: Column) -> Column:
    """The catchment shape held by a routing response, NULL when none.

    otp, mapbox: geometry of features[0]. bing: first ring of the first
    polygon, as [lat, lon] pairs. traveltime: shell of the first shape, as
    {lat, lng}.
    """
    feat = F.get(F.from_json(body, _RESPONSE_SCHEMAS["features"])["features"], 0)["geometry"]
    from_features = geometry_coords(feat["type"], feat["coordinates"])
    bing_ring = F.get(F.get(F.get(F.get(F.from_json(body, _RESPONSE_SCHEMAS["bing"])["resourceSets"], 0)
                                  ["resources"], 0)["polygons"], 0)["coordinates"], 0)
    bing = F.array(F.array(F.transform(bing_ring, lambda v: F.struct(F.get(v, 1).alias("x"),
                                                                     F.get(v, 0).alias("y")))))
    shell = F.get(F.get(F.from_json(body, _RESPONSE_SCHEMAS["traveltime"])["results"], 0)["shapes"], 0)["shell"]
    tt = F.array(F.array(F.transform(shell, lambda v: F.struct(v["lng"].alias("x"), v["lat"].alias("y")))))
    shape = (F.when(provider.isin("otp", "mapbox"), from_features)
             .when((provider == "bing") & bing_ring.isNotNull(), bing)
             .when((provider == "traveltime") & shell.isNotNull(), tt))
    return F.when(F.size(F.flatten(F.flatten(shape))) > 0, shape.cast(SHAPE_TYPE))


RESPONSE_KEY = ["provider", "unitid_ipeds", "opeid8", "mode", "minutes"]


def usable_responses(responses: DataFrame) -> DataFrame:
    """Successful responses with a parsed shape: key, requested_at, response_id, coords."""
    return (responses.where(F.col("status") == 200)
            .select(*RESPONSE_KEY, "requested_at", "response_id",
                    response_shape(F.col("provider"), F.col("body")).alias("coords"))
            .where(F.col("coords").isNotNull()))


def earliest_per_key(usable: DataFrame) -> DataFrame:
    """Per key, the row with the earliest requested_at (ties: lowest response_id)."""
    return (usable.groupBy(*RESPONSE_KEY)
            .agg(F.min_by(F.struct("response_id", "coords"), F.struct("requested_at", "response_id")).alias("r"))
            .select(*RESPONSE_KEY, "r.response_id", "r.coords"))


def normalize_catchment_responses(responses: DataFrame) -> DataFrame:
    """One catchment per (provider, unitid_ipeds, opeid8, mode, minutes)."""
    return earliest_per_key(usable_responses(responses))


def pending_catchments(facilities: DataFrame, existing_paths: DataFrame,
                       settings: dict | None = None) -> DataFrame:
    """Campus x provider x mode x time combinations whose file is absent.

    The settings are a short literal list exploded per campus (no join);
    absent files are found with an anti-join on the path.
    """
    settings = settings or FETCH_SETTINGS
    combos = [F.struct(F.lit(p).alias("provider"), F.lit(m).alias("mode"), F.lit(t).alias("minutes"))
              for p, spec in settings.items() for m in spec["modes"] for t in spec["minutes"]]
    wanted = (facilities.select("unitid_ipeds", "opeid8").distinct()
              .select("unitid_ipeds", "opeid8", F.explode(F.array(*combos)).alias("s"))
              .select("unitid_ipeds", "opeid8", "s.*"))
    wanted = wanted.withColumn("path", catchment_path(
        F.col("provider"), F.col("unitid_ipeds"), F.col("opeid8"), F.col("mode"), F.col("minutes"),
        ~F.col("provider").isin(UNTIMED_PROVIDERS)))
    return (wanted.join(existing_paths.select("path").distinct(), "path", "left_anti")
            .select("unitid_ipeds", "opeid8", "provider", "mode", F.col("minutes").cast("int")))


# Reference SQL (DuckDB) for combinations with no stored file.
PENDING_CATCHMENTS_SQL = """
WITH c AS (SELECT DISTINCT unitid_ipeds, opeid8 FROM campuses),
s AS (SELECT 'otp' AS provider, m.mode, r.range AS minutes
      FROM (VALUES ('walk'), ('transit')) m(mode), range(15, 121, 15) r
      UNION ALL SELECT 'mapbox', 'drive', r.range FROM range(15, 61, 15) r
      UNION ALL SELECT 'bing', m.mode, 30 FROM (VALUES ('drive'), ('walk')) m(mode)
      UNION ALL SELECT 'traveltime', m.mode, 30 FROM (VALUES ('drive'), ('transit'), ('walk')) m(mode))
SELECT c.unitid_ipeds, c.opeid8, s.provider, s.mode, CAST(s.minutes AS INTEGER) AS minutes
FROM c CROSS JOIN s
WHERE s.provider || '/' || c.unitid_ipeds || '-' || c.opeid8 || '-' || s.mode
      || CASE WHEN s.provider IN ('bing', 'traveltime') THEN '' ELSE '-' || s.minutes END || '.geojson'
      NOT IN (SELECT path FROM catchment_files)
"""

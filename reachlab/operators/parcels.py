"""Residential parcel jobs: key shapes by account, join them to the rolls,
remove duplicates and oversized parcels, then locate and apportion them.

Skew: one account may hold a third of all roll records (a large apartment
complex has one record per building). Jobs that only need one record per
account (`clean_parcels`) reduce the roll with a grouped aggregate first,
which combines map-side before any shuffle. Jobs whose output really is
many-to-many (`load_residential_parcels`) rely on adaptive execution's
skew-join splitting. Groupings never use a NULL key as a group: rows
without a key are made unique instead, so no task collects them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions import geometry as G
from reachlab.functions.text import digits_id, is_residential, normalize_code
from reachlab.operators import geometry as GO
from reachlab.operators.spatial_join import Grid, locate_points
from reachlab.sources.config import DEFAULT_ID_WIDTH

# Size rule: parcels above this many square degrees (about 0.32 km2 at 30N)
# are dropped unless their use code starts with the multifamily prefix.
MAX_AREA = 0.00003
MULTIFAMILY_PREFIX = "B"

PARCEL_COLS = ["feature_id", "src", "tax_id", "use_code", "units", "coords"]


def _county_ids(sources: DataFrame) -> DataFrame:
    return sources.select(F.col("county").alias("src"), "active", "has_roll",
                          F.coalesce("id_pad", F.lit(DEFAULT_ID_WIDTH)).alias("_width"))


def _padded_id(truncate: bool = False):
    return digits_id("parcel_ref", F.coalesce("_width", F.lit(DEFAULT_ID_WIDTH)), truncate=truncate)


def normalize_tax_ids(parcel_shapes: DataFrame, sources: DataFrame) -> DataFrame:
    """Account references as digit strings of the county's width.

    tax_id pads and keeps longer ids whole; tax_id_cut also cuts them to the
    width. Both are NULL for references with no digit.
    """
    df = parcel_shapes.join(_county_ids(sources), "src", "left")
    return df.select("feature_id", "src", _padded_id().alias("tax_id"), _padded_id(truncate=True).alias("tax_id_cut"))


def filter_residential(parcel_shapes: DataFrame) -> DataFrame:
    """Each parcel's own use code tested against the three residential rules."""
    code = normalize_code("land_use")
    return (parcel_shapes.where(F.col("land_use").isNotNull())
            .select("feature_id", code.alias("code"))
            .select("feature_id", "code",
                    is_residential("code", "default").alias("default_rule"),
                    is_residential("code", "abm").alias("abm_rule"),
                    is_residential("code", "no_roll").alias("no_roll_rule")))


def keyed_shapes(parcel_shapes: DataFrame, sources: DataFrame) -> DataFrame:
    """Shapes of active counties with their padded tax id and roll flag."""
    df = parcel_shapes.join(_county_ids(sources).where(F.col("active")), "src")
    return df.select("feature_id", "src", digits_id("parcel_ref", F.col("_width")).alias("tax_id"),
                     "land_use", "coords", "has_roll")


def _own_code_rows(shapes: DataFrame) -> DataFrame:
    """Parcels of counties without a roll, kept by their own use code."""
    code = normalize_code("land_use")
    return (shapes.where(~F.col("has_roll"))
            .withColumn("use_code", code)
            .where(is_residential("use_code", "no_roll"))
            .withColumn("units", F.lit(1)))


def load_residential_parcels(parcel_shapes: DataFrame, records: DataFrame, sources: DataFrame) -> DataFrame:
    """Active counties' shapes joined to their residential roll records.

    Counties with a roll: every pair of a shape and a record with equal
    (src, tax_id), repeats kept (many-to-many). Counties without: shapes
    whose own code passes the no-roll rule, one unit each.
    """
    shapes = keyed_shapes(parcel_shapes, sources)
    with_roll = (shapes.where(F.col("has_roll") & F.col("tax_id").isNotNull())
                 .join(records.select("src", "tax_id", "use_code", "units"), ["src", "tax_id"]))
    return with_roll.select(*PARCEL_COLS).unionByName(_own_code_rows(shapes).select(*PARCEL_COLS))


def roll_match_report(parcel_shapes: DataFrame, accounts: DataFrame, sources: DataFrame) -> DataFrame:
    """Per county with a roll: its shapes, those without an id, those whose id is an account of the roll, and the same for accounts.

    Shapes are counted per id before they meet the accounts, so an id that
    many shapes share costs one row.
    """
    shapes = (parcel_shapes.join(_county_ids(sources), "src").groupBy("src", _padded_id().alias("tax_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    met = shapes.join(accounts.withColumn("known", F.lit(True)), ["src", "tax_id"], "full")
    counts = {"shapes": F.sum("n"), "shapes_without_id": F.sum(F.when(F.col("tax_id").isNull(), F.col("n"))),
              "shapes_matched": F.sum(F.when(F.col("known"), F.col("n"))), "accounts": F.count("known"),
              "accounts_matched": F.count_if(F.col("known") & F.col("n").isNotNull())}
    found = met.groupBy("src").agg(*[c.alias(name) for name, c in counts.items()])
    return (sources.where("has_roll").select(F.col("county").alias("src")).join(found, "src", "left")
            .select("src", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in counts]))


def classify_parcels(parcel_shapes: DataFrame, codes: DataFrame, records: DataFrame, sources: DataFrame) -> DataFrame:
    """Every shape of an active county with all use codes of its account, whatever the use, and whether it is residential.

    codes: src, tax_id, use_code of all roll records; records: the residential
    ones. Both are reduced to one row per account before they meet the shapes.
    """
    shapes = keyed_shapes(parcel_shapes, sources).drop("coords")
    listed = (codes.where(F.length("use_code") > 0).groupBy("src", "tax_id").agg(F.array_sort(F.collect_set("use_code")).alias("_codes")))
    homes = records.select("src", "tax_id").distinct().withColumn("_home", F.lit(True))
    own = normalize_code("land_use")
    own_codes = F.when(F.length(own) > 0, F.array(own))
    return (shapes.join(listed, ["src", "tax_id"], "left").join(homes, ["src", "tax_id"], "left")
            .select("feature_id", "src", "tax_id",
                    F.coalesce(F.when(F.col("has_roll"), F.col("_codes")).otherwise(own_codes), F.array().cast("array<string>")).alias("use_codes"),
                    F.coalesce(F.when(F.col("has_roll"), F.col("_home")).otherwise(is_residential(own, "no_roll")), F.lit(False)).alias("residential")))


def dedup_parcels(parcel_shapes: DataFrame, sources: DataFrame) -> DataFrame:
    """Of shapes with equal tax id and equal geohash (any county), keep the
    lowest feature_id; shapes lacking either key are all kept."""
    df = (parcel_shapes.join(_county_ids(sources), "src", "left")
          .select("feature_id", "src", _padded_id().alias("tax_id"), G.bbox_geohash("coords").alias("geohash")))
    keyed = F.col("tax_id").isNotNull() & F.col("geohash").isNotNull()
    group = F.when(keyed, F.struct(F.col("tax_id").alias("t"), F.col("geohash").alias("g"),
                                   F.lit(None).cast("bigint").alias("f"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("t"), F.lit(None).cast("string").alias("g"),
                 F.col("feature_id").alias("f")))
    return (df.groupBy(group.alias("_g"))
            .agg(F.min(F.struct("feature_id", "src", "tax_id", "geohash")).alias("r"))
            .select("r.*"))


def drop_oversized(parcels: DataFrame, max_area: float = MAX_AREA, exempt: str = MULTIFAMILY_PREFIX) -> DataFrame:
    """Drop parcels larger than max_area unless the code starts with `exempt`.

    A NULL area or code keeps the row (the rule removes only what it proves).
    """
    with_area = parcels.withColumn("area", G.area("coords"))
    return with_area.where(~size_rule_drops(max_area, exempt)).drop("coords")


def size_rule_drops(max_area: float = MAX_AREA, exempt: str = MULTIFAMILY_PREFIX):
    return F.coalesce((F.col("area") > max_area) & ~F.col("use_code").startswith(exempt), F.lit(False))


def geohashed_shapes(parcel_shapes: DataFrame, sources: DataFrame) -> DataFrame:
    """Active counties' shapes with tax id, roll flag, bounding-box geohash and area, but without their coordinates."""
    return (keyed_shapes(parcel_shapes, sources)
            .withColumns({"geohash": G.bbox_geohash("coords"), "area": G.area("coords")}).drop("coords"))


def screened_shapes(parcel_shapes: DataFrame, sources: DataFrame) -> DataFrame:
    """What `geohashed_shapes` gives for shapes that may be residential, with the reason why screening sets a shape aside and its centre.

    Only shapes set aside keep their coordinates (set_aside).
    """
    own = is_residential(normalize_code("land_use"), "no_roll")
    keyed = (keyed_shapes(parcel_shapes, sources).where(F.when(F.col("has_roll"), F.col("tax_id").isNotNull()).otherwise(own))
             .withColumns({"geohash": G.bbox_geohash("coords"), "area": G.area("coords")}))
    keys = [c for c in keyed.columns if c != "coords"]
    return GO.locate(GO.screen_geometry(keyed, keys=keys)).select(*keys, "reason", "set_aside", "ctr_x", "ctr_y")


def clean_parcels(parcel_shapes: DataFrame, records: DataFrame, sources: DataFrame,
                  max_area: float = MAX_AREA, exempt: str = MULTIFAMILY_PREFIX,
                  shapes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Residential parcels with ids, duplicates and oversized parcels removed.

    Returns (parcels, audit). A duplicate group is rows of equal non-NULL
    tax_id and geohash; the first by county, use code, units and feature_id
    survives. Rows lacking a key all survive.
    `shapes` may pass a stored `geohashed_shapes` table. Survivors are
    chosen without coordinates, which they get back by feature_id at the end.
    """
    kept, audit = choose_parcels(geohashed_shapes(parcel_shapes, sources) if shapes is None else shapes, records, max_area, exempt)
    return kept.join(parcel_shapes.select("feature_id", "coords"), "feature_id").select(*kept.columns, "coords"), audit


def choose_parcels(shapes: DataFrame, records: DataFrame, max_area: float = MAX_AREA, exempt: str = MULTIFAMILY_PREFIX,
                   carry: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """What `clean_parcels` gives, without coordinates but with the columns of `shapes` named by `carry`.

    parcel_id is the feature_id, or a negative id for the rare extra rows of
    a key-less shape with several roll records. Three branches below read
    `shapes`, so it is best stored.
    """
    carry = carry or []
    roll_shapes = shapes.where(F.col("has_roll") & F.col("tax_id").isNotNull())
    keyed = F.col("geohash").isNotNull()

    # one record per account (map-side combined, so a hot account costs nothing)
    first_record = (records.groupBy("src", "tax_id")
                    .agg(F.min(F.struct("use_code", "units")).alias("_r"))
                    .select("src", "tax_id", "_r.use_code", "_r.units"))
    one_each = (roll_shapes.where(keyed).join(first_record, ["src", "tax_id"])
                .withColumn("_multi", F.lit(False)))
    # key-less shapes keep every pair with their records
    every_pair = (roll_shapes.where(~keyed)
                  .join(records.select("src", "tax_id", "use_code", "units"), ["src", "tax_id"])
                  .withColumn("_multi", F.lit(True)))
    own = _own_code_rows(shapes).withColumn("_multi", F.lit(False))
    cols = [*[c for c in PARCEL_COLS if c != "coords"], "geohash", "area", *carry, "_multi"]
    rows = one_each.select(*cols).unionByName(every_pair.select(*cols)).unionByName(own.select(*cols))

    rows = rows.withColumn("_uid", F.when(F.col("_multi"), F.monotonically_increasing_id()))
    group = F.when(F.col("tax_id").isNotNull() & keyed,
                   F.struct(F.col("tax_id").alias("t"), F.col("geohash").alias("g"),
                            F.lit(None).cast("bigint").alias("f"), F.lit(None).cast("bigint").alias("u"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("t"), F.lit(None).cast("string").alias("g"),
                 F.col("feature_id").alias("f"), F.col("_uid").alias("u")))
    survivors = (rows.groupBy(group.alias("_g"))
                 .agg(F.min(F.struct("src", "use_code", "units", "feature_id", "_uid", "tax_id", "area", *carry)).alias("r"))
                 .select("r.*")
                 .withColumn("parcel_id", F.when(F.col("_uid").isNull(), F.col("feature_id"))
                             .otherwise(-1 - F.col("_uid"))))
    drops = size_rule_drops(max_area, exempt)
    audit = deletion_audit(survivors.withColumn("_dropped", drops))
    return survivors.where(~drops).select("parcel_id", "feature_id", "src", "tax_id", "use_code", "units", "area", *carry), audit


def deletion_audit(flagged: DataFrame) -> DataFrame:
    """Per county: parcels entering the size rule, kept, and removed."""
    return (flagged.groupBy("src")
            .agg(F.count(F.lit(1)).alias("before"), F.count_if(~F.col("_dropped")).alias("after"))
            .withColumn("removed", F.col("before") - F.col("after"))
            .orderBy("src"))


def assign_tracts(points: DataFrame, tracts: DataFrame, key: str = "feature_id",
                  grid: Grid | None = None) -> DataFrame:
    """The tract covering each point (boundary included; lowest geoid on ties).

    points: key, ctr_x, ctr_y. tracts: geoid, coords. Points covered by no
    tract get NULL. One row per point.
    """
    return points.select(key).join(_covering_tracts(points, tracts, key, grid), key, "left")


def _covering_tracts(points: DataFrame, tracts: DataFrame, key: str, grid: Grid | None) -> DataFrame:
    return (locate_points(points.select(key, "ctr_x", "ctr_y"), tracts.select("geoid", "coords"), [key], ["geoid"], grid=grid)
            .groupBy(key).agg(F.min("geoid").alias("tract")))


def apportion_parcels(cleaned: DataFrame, tract_shapes: DataFrame, grid: Grid | None = None,
                      stage=None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Screen, locate and apportion cleaned parcels.

    Returns (apportioned, quarantined, tract_area). apportioned: parcel_id,
    src, use_code, area, ctr_x, ctr_y, tract, tract_pct, where tract_pct is
    the parcel's whole area over the residential area of its tract (parcels
    are not clipped). quarantined: parcel_id, feature_id, src, reason,
    coords (the shape as it was given).
    tract_area: tract, residential_area, n_parcels for tracts with parcels.
    `stage(name, df)` may store an intermediate table and return it read
    back; the screened shapes are stored so the geometry work runs once.
    """
    keys = ["parcel_id", "feature_id", "src", "use_code", "area"]
    screened = GO.screen_geometry(cleaned, keys=keys)
    screened = GO.locate(screened).select(*keys, "status", "reason", "set_aside", "ctr_x", "ctr_y")
    if stage is not None:
        screened = stage("parcels_screened", screened)
    quarantined = screened.where(F.col("status") == "quarantined").select(
        "parcel_id", "feature_id", "src", "reason", F.col("set_aside").alias("coords"))
    located = screened.where(F.col("status") == "ok").drop("status", "reason", "set_aside")
    apportioned, tract_area = apportion_located(located, tract_shapes, grid)
    return apportioned, quarantined, tract_area


def apportion_located(located: DataFrame, tract_shapes: DataFrame, grid: Grid | None = None) -> tuple[DataFrame, DataFrame]:
    """The apportioned parcels and tract areas that `apportion_parcels` gives, for parcels with a centre.

    Tract areas, one row for each of at most some ten thousand tracts, go to
    the parcels, so that these need not be dealt out by tract.
    """
    placed = located.join(_covering_tracts(located, tract_shapes, "parcel_id", grid), "parcel_id", "left")
    tract_area = (placed.where(F.col("tract").isNotNull()).groupBy("tract")
                  .agg(F.sum("area").alias("residential_area"), F.count(F.lit(1)).alias("n_parcels")))
    apportioned = (placed.join(F.broadcast(tract_area.select("tract", "residential_area")), "tract", "left")
                   .withColumn("tract_pct", F.when(F.col("tract").isNotNull(),
                                                   F.try_divide("area", "residential_area")))
                   .select("parcel_id", "src", "use_code", "area", "ctr_x", "ctr_y", "tract", "tract_pct"))
    return apportioned, tract_area


def tract_residential_area(apportioned: DataFrame, tract_shapes: DataFrame) -> DataFrame:
    """Residential area and parcel count per tract shape (NULL and 0 when none)."""
    sums = (apportioned.where(F.col("tract").isNotNull()).groupBy("tract")
            .agg(F.sum("area").alias("residential_area"), F.count(F.lit(1)).alias("n_parcels")))
    return (tract_shapes.select(F.col("geoid").alias("tract")).join(sums, "tract", "left")
            .select("tract", "residential_area", F.coalesce("n_parcels", F.lit(0)).cast("bigint").alias("n_parcels")))


POP_GROUPS = ["latinx", "white", "black", "all"]


def allocate_stats(apportioned: DataFrame, tract_stats: DataFrame) -> DataFrame:
    """Each tract's 18-64 counts spread over its parcels by tract_pct."""
    stats = tract_stats.select("tract", *[f"demog_pop_18_to_64_{g}" for g in POP_GROUPS])
    return (apportioned.where(F.col("tract").isNotNull()).select("parcel_id", "tract", "tract_pct")
            .join(stats, "tract", "left")
            .select("parcel_id", "tract", *[(F.col("tract_pct") * F.col(f"demog_pop_18_to_64_{g}")).alias(f"pop_{g}")
                                            for g in POP_GROUPS]))


# Reference SQL (DuckDB) for padded and cut account ids.
TAX_IDS_SQL = """
WITH w AS (SELECT county,
                  coalesce(TRY_CAST(json_extract_string(conf, '$.shp.id_pad') AS INTEGER), 20) AS width
           FROM county_sources),
     p AS (SELECT feature_id, src, regexp_replace(parcel_ref, '[^0-9]', '', 'g') AS d FROM parcel_shapes)
SELECT p.feature_id, p.src,
       CASE WHEN d IS NULL OR length(d) = 0 THEN NULL
            WHEN length(d) < coalesce(width, 20) THEN lpad(d, coalesce(width, 20), '0') ELSE d END AS tax_id,
       CASE WHEN d IS NULL OR length(d) = 0 THEN NULL
            WHEN length(d) < coalesce(width, 20) THEN lpad(d, coalesce(width, 20), '0')
            ELSE substr(d, 1, coalesce(width, 20)) END AS tax_id_cut
FROM p LEFT JOIN w ON p.src = w.county
"""

# Reference SQL (DuckDB) for the three residential rules on parcels' own codes.
RESIDENTIAL_RULES_SQL = """
WITH c AS (SELECT feature_id, upper(regexp_replace(land_use, '^\\s+|\\s+$', '', 'g')) AS code
           FROM parcel_shapes WHERE land_use IS NOT NULL)
SELECT feature_id, code,
       coalesce(length(code) > 0 AND (code LIKE 'A%' OR code LIKE 'B%' OR code IN ('F1M', 'M1', 'M3')), false)
           AS default_rule,
       coalesce(length(code) > 0 AND (code LIKE 'A%' OR code LIKE 'B%' OR code LIKE 'M%'), false) AS abm_rule,
       coalesce(length(code) > 0 AND (code LIKE 'A%' OR code LIKE 'B%'), false) AS no_roll_rule
FROM c
"""

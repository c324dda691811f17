"""Reach counting for every scenario from one spatial join.

A scenario is (sector group, campus type, mode, minutes). Instead of one
full-table spatial update per scenario, parcel centres are joined to all
selected catchments once; campus tags (at most six per campus) then turn
each (parcel, campus) hit into scenario counts with ordinary aggregates.
Reports only need, per scenario, tract and count k, the summed parcel
weight, because survey measures are constant within a tract; the k = 0 rows
are derived from tract totals, so the full parcel x scenario grid is never
built for reporting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions.text import FOUR_YEAR_SECTORS
from reachlab.operators.coverage import count_covering, tally
from reachlab.operators.spatial_join import Grid, locate_points
from reachlab.sources.catchments import ANALYSIS_MINUTES, MODE_PROVIDERS

CAMPUS_TYPES = ["all", "main", "branch"]
SCENARIO = ["sector", "campus_type", "mode", "minutes"]
CATCHMENT_KEY = ["unitid_ipeds", "opeid8", "mode", "minutes"]


def _settings(modes: dict[str, str] | None = None, minutes: list[int] | None = None):
    modes = modes or MODE_PROVIDERS
    minutes = minutes or ANALYSIS_MINUTES
    return F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(p).alias("provider"), F.lit(t).alias("minutes"))
                     for m, p in modes.items() for t in minutes])


def domain_settings(domain: DataFrame):
    """The (mode, minutes) pairs of a scenario domain, a few dozen at most, as a constant array."""
    rows = domain.select("mode", "minutes").distinct().orderBy("mode", "minutes").collect()
    return F.array(*[F.struct(F.lit(r.mode).alias("mode"), F.lit(r.minutes).alias("minutes")) for r in rows])


def tag_scenarios(facilities: DataFrame) -> DataFrame:
    """Per campus row, every (sector_group, type_group) it counts towards."""
    sectors = F.array_compact(F.array(
        F.lit("all"), F.col("sector_code"),
        F.when(F.col("sector_code").isin(FOUR_YEAR_SECTORS), F.lit("4yr"))))
    types = F.array_compact(F.array(F.lit("all"), F.when(F.col("campus_type").isin("main", "branch"),
                                                           F.col("campus_type"))))
    return (facilities.select("unitid_ipeds", "opeid8", F.explode(sectors).alias("sector_group"), types.alias("_t"))
            .select("unitid_ipeds", "opeid8", "sector_group", F.explode("_t").alias("type_group")))


def scenario_domain(facilities: DataFrame, modes: dict[str, str] | None = None,
                    minutes: list[int] | None = None) -> DataFrame:
    """Every reported scenario, with the number of campus rows it covers.

    Sector groups are 'all', '4yr' and each distinct sector code; types are
    'all', 'main', 'branch'; scenarios with no campus are listed with 0.
    """
    groups = (facilities.where(F.col("sector_code").isNotNull()).select(F.col("sector_code").alias("sector"))
              .unionByName(facilities.sparkSession.range(1).select(F.explode(F.array(F.lit("all"), F.lit("4yr")))
                                                                   .alias("sector")))
              .distinct())
    grid = (groups.select("sector", F.explode(F.array(*[F.lit(t) for t in CAMPUS_TYPES])).alias("campus_type"))
            .select("sector", "campus_type", F.explode(_settings(modes, minutes)).alias("s"))
            .select("sector", "campus_type", "s.mode", "s.provider", F.col("s.minutes").cast("int").alias("minutes")))
    counts = (tag_scenarios(facilities).groupBy(F.col("sector_group").alias("sector"),
                                                F.col("type_group").alias("campus_type"))
              .agg(F.count(F.lit(1)).alias("campuses_in_scenario")))
    return (grid.join(counts, ["sector", "campus_type"], "left")
            .select(*grid.columns, F.coalesce("campuses_in_scenario", F.lit(0)).cast("bigint")
                    .alias("campuses_in_scenario")))


def catchment_polygons(loaded: DataFrame) -> DataFrame:
    """Distinct catchment polygons (one per campus key, mode and time) of loaded rows."""
    return (loaded.where(F.col("coords").isNotNull())
            .dropDuplicates(CATCHMENT_KEY).select(*CATCHMENT_KEY, "coords"))


def reach_pairs(parcels: DataFrame, polygons: DataFrame, carry: list[str] | None = None,
                grid: Grid | None = None) -> DataFrame:
    """Every (parcel, catchment) pair whose catchment covers the parcel centre.

    Output: parcel_id, carried parcel columns, catchment key, inside, boundary.
    """
    carry = carry or []
    pts = parcels.where(F.col("ctr_x").isNotNull()).select("parcel_id", *carry, "ctr_x", "ctr_y")
    return locate_points(pts, polygons, ["parcel_id", *carry], CATCHMENT_KEY, grid=grid)


def campus_multiplicity(facilities: DataFrame) -> DataFrame:
    """Number of campus rows per (unitid_ipeds, opeid8); copies each count."""
    return facilities.groupBy("unitid_ipeds", "opeid8").agg(F.count(F.lit(1)).alias("n_rows"))


def _scenario_key(cols) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def count_reachable(parcels: DataFrame, pairs: DataFrame, facilities: DataFrame,
                    modes: dict[str, str] | None = None, minutes: list[int] | None = None) -> DataFrame:
    """Per parcel, mode and minutes: campus rows whose catchment covers the
    centre (boundary included); 0 when none.

    Counts are folded into one small map per parcel and joined at parcel
    grain; the nine (mode, minutes) rows per parcel are expanded locally.
    """
    setting = ["mode", "minutes"]
    counts = (pairs.join(campus_multiplicity(facilities), ["unitid_ipeds", "opeid8"])
              .groupBy("parcel_id", *setting).agg(F.sum("n_rows").alias("institution_count"))
              .groupBy("parcel_id")
              .agg(F.map_from_entries(F.collect_list(F.struct(_scenario_key(setting), "institution_count")))
                   .alias("_k")))
    return (parcels.select("parcel_id").join(counts, "parcel_id", "left")
            .select("parcel_id", "_k", F.explode(_settings(modes, minutes)).alias("s"))
            .select("parcel_id", "s.mode", F.col("s.minutes").cast("int").alias("minutes"), "_k")
            .select("parcel_id", "mode", "minutes",
                    F.coalesce(F.element_at("_k", _scenario_key(setting)), F.lit(0)).cast("bigint")
                    .alias("institution_count")))


def scenario_hits(pairs: DataFrame, facilities: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Per parcel and scenario with at least one hit: k = campus rows covering it."""
    carry = carry or []
    tags = tag_scenarios(facilities)
    return (pairs.join(tags, ["unitid_ipeds", "opeid8"])
            .groupBy("parcel_id", *carry, F.col("sector_group").alias("sector"),
                     F.col("type_group").alias("campus_type"), "mode", "minutes")
            .agg(F.count(F.lit(1)).alias("institution_count")))


def _numbered(domain: DataFrame, keys: list[str]) -> tuple[F.Column, int]:
    """The distinct `keys` of a scenario domain, a few hundred at most, as a constant array in order; and their number."""
    rows = domain.select(*keys).distinct().orderBy(*keys).collect()
    return F.array(*[F.struct(F.lit(no).alias("_no"), *[F.lit(r[c]).alias(c) for c in keys]) for no, r in enumerate(rows)]), len(rows)


def _counts(parcels: DataFrame, polygons: DataFrame, groups: DataFrame, listed: F.Column, n: int, keys: list[str],
            carry: list[str]) -> DataFrame:
    """Per parcel, `counts`: for every listed group the campus rows of the group whose catchment covers the centre.

    groups: one row per campus row and group that it counts towards.
    """
    slots = (polygons.select(*CATCHMENT_KEY).join(groups, ["unitid_ipeds", "opeid8"])
             .join(parcels.sparkSession.range(1).select(F.inline(listed)), keys)
             .groupBy(*CATCHMENT_KEY).agg(F.collect_list("_no").alias("slots")))
    return count_covering(parcels, polygons.join(slots, CATCHMENT_KEY), n, carry)


def _counted(parcels: DataFrame, polygons: DataFrame, groups: DataFrame, listed: F.Column, n: int, keys: list[str],
             carry: list[str]) -> DataFrame:
    """Per parcel and every listed group, 0 included: the campus rows of the group whose catchment covers the centre."""
    return (_counts(parcels, polygons, groups, listed, n, keys, ["parcel_id", *carry])
            .select("parcel_id", *carry, F.posexplode("counts").alias("_no", "_k"))
            .select("parcel_id", *carry, F.get(listed, F.col("_no")).alias("_s"), F.col("_k").cast("bigint").alias("institution_count"))
            .select("parcel_id", *carry, *[F.col("_s")[c].alias(c) for c in keys], "institution_count"))


def _scenario_groups(facilities: DataFrame) -> DataFrame:
    return tag_scenarios(facilities).withColumnsRenamed({"sector_group": "sector", "type_group": "campus_type"})


def count_scenarios(parcels: DataFrame, polygons: DataFrame, facilities: DataFrame, domain: DataFrame,
                    carry: list[str] | None = None) -> DataFrame:
    """k for every parcel and every scenario, 0 included, counted without a row for each pair of parcel and catchment."""
    return _counted(parcels, polygons, _scenario_groups(facilities), *_numbered(domain, SCENARIO), SCENARIO, carry or [])


def summarize_access(parcels: DataFrame, polygons: DataFrame, facilities: DataFrame, domain: DataFrame) -> DataFrame:
    """What `access_summary` gives for all scenarios, summed from each parcel's counts without a row for each parcel and scenario."""
    listed, n = _numbered(domain, SCENARIO)
    counts = _counts(parcels.where(F.col("tract").isNotNull()), polygons, _scenario_groups(facilities), listed, n, SCENARIO, ["tract", "tract_pct"])
    return (tally(counts, "tract", "tract_pct", n).withColumn("_s", F.get(listed, F.col("slot")))
            .select(*[F.col("_s")[c].alias(c) for c in SCENARIO], F.col("k").alias("institution_count"), "tract", "w", "n"))


def count_settings(parcels: DataFrame, polygons: DataFrame, facilities: DataFrame, domain: DataFrame) -> DataFrame:
    """Per parcel, mode and minutes what `count_reachable` gives, counted without a row for each pair of parcel and catchment."""
    keys = ["mode", "minutes"]
    return _counted(parcels, polygons, facilities.select("unitid_ipeds", "opeid8"), *_numbered(domain, keys), keys, [])


def parcel_access_counts(parcels: DataFrame, hits: DataFrame, domain: DataFrame) -> DataFrame:
    """k for every parcel and every scenario, 0 included.

    Scenarios, a few hundred, are numbered. Each parcel's hits are folded
    into one map of scenario number -> k and joined at parcel grain, and the
    parcel x scenario grid is then expanded locally.
    """
    scenarios = domain.select(*SCENARIO).distinct().orderBy(*SCENARIO).collect()
    listed = F.inline(F.array(*[F.struct(F.lit(no).alias("_no"), *[F.lit(r[c]).alias(c) for c in SCENARIO])
                                for no, r in enumerate(scenarios)]))
    per_parcel = (hits.join(parcels.sparkSession.range(1).select(listed), SCENARIO)
                  .groupBy("parcel_id").agg(F.map_from_entries(F.collect_list(F.struct("_no", "institution_count"))).alias("_k")))
    grid = parcels.select("parcel_id").join(per_parcel, "parcel_id", "left").select("parcel_id", "_k", listed)
    return grid.select("parcel_id", *SCENARIO, F.coalesce(F.element_at("_k", F.col("_no")), F.lit(0))
                       .cast("bigint").alias("institution_count"))


def access_summary(parcels: DataFrame, hits: DataFrame, domain: DataFrame,
                   stage: Callable[[str, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Per scenario, tract and k: summed tract_pct (w) and parcel count (n).

    parcels: parcel_id, tract, tract_pct (parcels without tract are left
    out). hits: scenario_hits carrying tract and tract_pct. Rows for k = 0
    come from tract totals minus covered parcels, emitted only when the
    integer count of uncovered parcels is positive. `stage` stores what is
    read twice.
    """
    covered = (hits.where(F.col("tract").isNotNull())
               .groupBy(*SCENARIO, "institution_count", "tract")
               .agg(F.sum("tract_pct").alias("w"), F.count(F.lit(1)).alias("n")))
    covered = stage("access_covered", covered) if stage else covered
    totals = (parcels.where(F.col("tract").isNotNull()).groupBy("tract")
              .agg(F.sum("tract_pct").alias("w_all"), F.count(F.lit(1)).alias("n_all")))
    per_tract = (covered.groupBy(*SCENARIO, "tract").agg(F.sum("w").alias("w_cov"), F.sum("n").alias("n_cov")))
    tract_grid = (totals.select("tract", "w_all", "n_all", F.explode(domain_settings(domain)).alias("s"))
                  .select("tract", "w_all", "n_all", "s.mode", F.col("s.minutes").cast("int").alias("minutes"))
                  .join(domain.select(*SCENARIO), ["mode", "minutes"]))
    zero = (tract_grid.join(per_tract, [*SCENARIO, "tract"], "left")
            .select(*SCENARIO, F.lit(0).cast("bigint").alias("institution_count"), "tract",
                    (F.col("w_all") - F.coalesce("w_cov", F.lit(0.0))).alias("w"),
                    (F.col("n_all") - F.coalesce("n_cov", F.lit(0))).alias("n"))
            .where(F.col("n") > 0))
    return covered.unionByName(zero)


_FACILITY_GROUPS_SQL = """
f AS (SELECT unitid_ipeds, opeid8, replace(replace(replace(replace(replace(replace(replace(lower(sector), 'private', 'priv'), 'public', 'pub'), '2-year', '2y'), '4-year', '4y'), 'not-for-profit', 'nonprofit'), 'for-profit', 'forprofit'), ' ', '') AS sc, lower(campus_type) AS ct FROM campuses),
s AS (SELECT unitid_ipeds, opeid8, ct, 'all' AS sector_group FROM f
      UNION ALL SELECT unitid_ipeds, opeid8, ct, sc FROM f WHERE sc IS NOT NULL
      UNION ALL SELECT unitid_ipeds, opeid8, ct, '4yr' FROM f WHERE sc IN ('pub4y', 'privnonprofit4y'))
"""

# Reference SQL (DuckDB) for campus tags.
SCENARIO_TAGS_SQL = "WITH " + _FACILITY_GROUPS_SQL + """
SELECT unitid_ipeds, opeid8, sector_group, 'all' AS type_group FROM s
UNION ALL
SELECT unitid_ipeds, opeid8, sector_group, ct AS type_group FROM s WHERE ct IN ('main', 'branch')
"""

# Reference SQL (DuckDB) for the scenario domain with campus counts.
SCENARIO_DOMAIN_SQL = "WITH " + _FACILITY_GROUPS_SQL + """,
g AS (SELECT DISTINCT sc AS sector FROM f WHERE sc IS NOT NULL UNION SELECT 'all' UNION SELECT '4yr'),
t AS (SELECT * FROM (VALUES ('all'), ('main'), ('branch')) v(campus_type)),
m AS (SELECT * FROM (VALUES ('walk', 'otp'), ('transit', 'otp'), ('drive', 'mapbox')) v(mode, provider)),
mi AS (SELECT * FROM (VALUES (30), (45), (60)) v(minutes)),
n AS (SELECT sector_group, type_group, count(*) AS k FROM (
        SELECT sector_group, 'all' AS type_group FROM s
        UNION ALL SELECT sector_group, ct FROM s WHERE ct IN ('main', 'branch')) GROUP BY ALL)
SELECT g.sector, t.campus_type, m.mode, m.provider, CAST(mi.minutes AS INTEGER) AS minutes,
       coalesce(n.k, 0) AS campuses_in_scenario
FROM g CROSS JOIN t CROSS JOIN m CROSS JOIN mi
LEFT JOIN n ON n.sector_group = g.sector AND n.type_group = t.campus_type
"""

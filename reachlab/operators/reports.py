"""Report families computed from the per-scenario access summary.

All three families read the same small summary (scenario, k, tract, w);
each applies its own tract filter and weighted ratios. Sums of doubles are
rounded before comparison by consumers; the 3-decimal families round half
away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlab.operators.access import SCENARIO, domain_settings
from reachlab.operators.coverage import sum_inside
from reachlab.operators.parcels import POP_GROUPS

POVERTY_BANDS = [f"povertylevel_{b}percent" for b in
                 ("50", "125", "150", "185", "200", "300", "400", "500", "over500")]
ATTAINMENT_GROUPS = [f"attainm_bach_to_higher_{g}" for g in POP_GROUPS]
KEY = [*SCENARIO, "institution_count"]


def region_totals(tract_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """One row: the four 18-64 populations summed over metro-area counties' tracts."""
    region = sources.where(F.col("msa")).select(F.col("fips").alias("county_fips")).distinct()
    return (tract_stats.join(region, "county_fips", "left_semi")
            .agg(*[F.sum(f"demog_pop_18_to_64_{g}").cast("double").alias(f"total_{g}") for g in POP_GROUPS]))


def _weighted(summary: DataFrame, tract_stats: DataFrame, measures: list[str], keep) -> DataFrame:
    stats = tract_stats.select("tract", *measures).where(keep)
    return summary.join(stats, "tract")


def population_by_access(summary: DataFrame, tract_stats: DataFrame, totals: DataFrame) -> DataFrame:
    """Per scenario and exact k: share of each 18-64 group, over the region total.

    Only tracts with demog_pop_18_to_64_all > 0 count; shares are unrounded
    and can exceed 1 (the numerator is not limited to the region).
    """
    measures = [f"demog_pop_18_to_64_{g}" for g in POP_GROUPS]
    sums = (_weighted(summary, tract_stats, measures, F.col("demog_pop_18_to_64_all") > 0)
            .groupBy(*KEY).agg(*[F.sum(F.col("w") * F.col(m)).alias(m) for m in measures]))
    # the region totals are four numbers (a global aggregate): used as constants
    t = totals.first()
    return sums.select(*KEY, *[F.try_divide(F.col(f"demog_pop_18_to_64_{g}"),
                                            F.lit(t[f"total_{g}"]).cast("double"))
                               .alias(f"pct_pop_18_to_64_{g}") for g in POP_GROUPS])


def accumulate_at_least(by_access: DataFrame) -> DataFrame:
    """Exactly-k shares to at-least-k shares: a suffix sum over k per scenario.

    Missing k stay missing. The input is never rewritten.
    """
    w = (Window.partitionBy(*SCENARIO).orderBy(F.desc("institution_count"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols = [c for c in by_access.columns if c.startswith("pct_pop_18_to_64_")]
    return by_access.select(*KEY, *[F.sum(c).over(w).alias(c) for c in cols])


def _ratio_report(summary: DataFrame, tract_stats: DataFrame, numerators: list[str], denominator: str,
                  extra_total: str | None = None) -> DataFrame:
    sums = (_weighted(summary, tract_stats, [*numerators, denominator], F.col(denominator) > 0)
            .groupBy(*KEY).agg(*[F.sum(F.col("w") * F.col(m)).alias(m) for m in numerators],
                               F.sum(F.col("w") * F.col(denominator)).alias("_den")))
    out = [F.round(F.round(F.try_divide(F.col(m), F.col("_den")), 9), 3).alias(m) for m in numerators]
    if extra_total:
        out.append(F.round(F.try_divide(F.col("_den"), F.col("_den")), 3).alias(extra_total))
    return sums.select(*KEY, *out)


def poverty_by_access(summary: DataFrame, tract_stats: DataFrame) -> DataFrame:
    """Per scenario and exact k: each income-to-poverty band's share, 3 decimals."""
    return _ratio_report(summary, tract_stats, POVERTY_BANDS, "poverty_pop_all", "pct_totpop")


def attainment_by_access(summary: DataFrame, tract_stats: DataFrame) -> DataFrame:
    """Per scenario and exact k: bachelor's holders per group over all adults 25+."""
    return _ratio_report(summary, tract_stats, ATTAINMENT_GROUPS, "attainm_pop_25_to_over_all")


def reach_by_county(summary: DataFrame, tract_stats: DataFrame, sources: DataFrame, domain: DataFrame) -> DataFrame:
    """Per metro-area county and scenario: the 18-64 groups within reach of any campus, and their share of the county.

    Only tracts with demog_pop_18_to_64_all > 0 count as reached; shares are
    over all tracts of the county. A county without parcels in the summary is
    unknown: all its measures are NULL.
    """
    groups = [f"pop_18_to_64_{g}" for g in POP_GROUPS]
    counties = sources.where(F.col("msa")).select("county", F.col("fips").alias("county_fips"))
    tracts = counties.join(tract_stats, "county_fips").select("county", "tract", *[F.col(f"demog_{g}").alias(g) for g in groups])
    totals = tracts.groupBy("county").agg(*[F.sum(g).alias(f"all_{g}") for g in groups])
    counts = (F.col("institution_count") > 0) & (F.col("pop_18_to_64_all") > 0)
    reached = (summary.join(tracts, "tract").groupBy("county", *SCENARIO)
               .agg(*[F.coalesce(F.sum(F.when(counts, F.col("w") * F.col(g))), F.lit(0.0)).alias(g) for g in groups]))
    grid = (counties.select("county", F.explode(domain_settings(domain)).alias("s")).select("county", "s.mode", "s.minutes")
            .join(domain.select(*SCENARIO), ["mode", "minutes"]))
    return (grid.join(reached, ["county", *SCENARIO], "left").join(totals, "county", "left")
            .select("county", *SCENARIO, *groups, *[F.try_divide(F.col(g), F.col(f"all_{g}")).alias(f"pct_{g}") for g in groups]))


def institution_reach_report(parcels: DataFrame, pairs: DataFrame, facilities: DataFrame,
                             tract_stats: DataFrame, totals: DataFrame,
                             modes: dict[str, str], minutes: int = 30) -> DataFrame:
    """Per campus system (opeid8) and mode: 18-64 population strictly inside
    any of its catchments at `minutes`, each parcel once; plus the region row.

    pairs: reach_pairs output carrying tract and tract_pct.
    """
    measures = [f"demog_pop_18_to_64_{g}" for g in POP_GROUPS]
    inside = (pairs.where(F.col("inside") & ~F.col("boundary") & (F.col("minutes") == minutes)
                          & F.col("tract").isNotNull())
              .select("opeid8", "mode", "parcel_id", "tract", "tract_pct").distinct())
    sums = (inside.join(tract_stats.select("tract", *measures), "tract", "left")
            .groupBy("opeid8", "mode").agg(*[F.sum(F.col("tract_pct") * F.col(m)).alias(m) for m in measures]))
    return list_systems(sums, facilities, totals, modes, minutes)


def people_inside(parcels: DataFrame, polygons: DataFrame, tract_stats: DataFrame) -> DataFrame:
    """Per campus system and mode: 18-64 population strictly inside any of its polygons, without a row for each pair of parcel and polygon."""
    measures = [f"demog_pop_18_to_64_{g}" for g in POP_GROUPS]
    people = (parcels.join(tract_stats.select("tract", *measures), "tract")
              .select("ctr_x", "ctr_y", *[(F.col("tract_pct") * F.col(m)).alias(m) for m in measures]))
    return sum_inside(people, polygons, ["opeid8", "mode"], measures)


def list_systems(sums: DataFrame, facilities: DataFrame, totals: DataFrame, modes: dict[str, str], minutes: int) -> DataFrame:
    """A row for every campus system and mode with its sums, and the region row."""
    measures = [f"demog_pop_18_to_64_{g}" for g in POP_GROUPS]
    mode_arr = F.array(*[F.struct(F.lit(m).alias("mode"), F.lit(p).alias("provider")) for m, p in modes.items()])
    grid = (facilities.select("opeid8").distinct()
            .select("opeid8", F.explode(mode_arr).alias("s")).select("opeid8", "s.mode", "s.provider"))
    per_system = (grid.join(sums, ["opeid8", "mode"], "left")
                  .select(F.col("opeid8").cast("string").alias("opeid8"), "mode", "provider",
                          F.lit(minutes).alias("time"), *measures))
    total_row = totals.select(F.lit("all").alias("opeid8"), F.lit("all").alias("mode"), F.lit("all").alias("provider"),
                              F.lit(99999).alias("time"),
                              *[F.col(f"total_{g}").alias(f"demog_pop_18_to_64_{g}") for g in POP_GROUPS])
    return per_system.unionByName(total_row)


# Reference SQL (DuckDB) for the metro-area population totals.
REGION_TOTALS_SQL = """
WITH s AS (SELECT CASE WHEN strpos(geo_id, 'US') > 0 THEN regexp_extract(geo_id, '^.*US(.*)$', 1)
                       ELSE geo_id END AS tract, *
           FROM tract_survey),
     t AS (SELECT geoid AS tract, statefp || countyfp AS county_fips FROM tract_shapes),
     r AS (SELECT DISTINCT json_extract_string(conf, '$.fips') AS fips FROM county_sources
           WHERE CAST(json_extract_string(conf, '$.msa') AS BOOLEAN))
SELECT sum(TRY_CAST(trim(s.demog_pop_18_to_64_latinx) AS DOUBLE)) AS total_latinx,
       sum(TRY_CAST(trim(s.demog_pop_18_to_64_white) AS DOUBLE)) AS total_white,
       sum(TRY_CAST(trim(s.demog_pop_18_to_64_black) AS DOUBLE)) AS total_black,
       sum(TRY_CAST(trim(s.demog_pop_18_to_64_all) AS DOUBLE)) AS total_all
FROM t JOIN s ON s.tract = t.tract
WHERE t.county_fips IN (SELECT fips FROM r)
"""

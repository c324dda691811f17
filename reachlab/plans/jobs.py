"""Runnable jobs: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` holds the raw tables as `<name>.parquet`. Jobs whose purpose is
to store something (a cleaned table, report files, an audit) write it under
a fresh folder in the shared working folder (`spark.checkpoint.dir`) and
return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.operators import access as A
from reachlab.operators import geometry as GO
from reachlab.operators import parcels as P
from reachlab.operators import reports as R
from reachlab.operators.quality import profile_field_offsets as _profile_offsets
from reachlab.plans.file_study import FileStudy
from reachlab.plans.study import Study
from reachlab.session import run_dir
from reachlab.sources import catchments as C
from reachlab.sources import layers, raw_files
from reachlab.sources import reports as RF
from reachlab.sources import rolls
from reachlab.sources.config import read_sources as _read_sources
from reachlab.sources.facilities import load_facilities as _load_facilities
from reachlab.sources.survey import duplicate_keys as _duplicate_keys
from reachlab.sources.tables import read_table


def _raw(spark, base, name):
    return read_table(spark, base, name)


def _shapes(spark, base):
    return read_table(spark, base, "parcel_shapes")


def _sources(spark, base):
    return _read_sources(_raw(spark, base, "county_sources"))


def _save(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    path = run_dir(spark, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


# ------------------------------------------------------------ sources ----

def read_sources(spark: SparkSession, base: str) -> DataFrame:
    """County configuration, one typed row per county."""
    return _sources(spark, base)


def read_roll_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Tab-separated roll records, lines of the wrong width dropped."""
    return rolls.read_roll_delimited(_raw(spark, base, "roll_lines"), _sources(spark, base))


def read_roll_csv(spark: SparkSession, base: str) -> DataFrame:
    """Comma-separated roll records, id and code columns named by the header."""
    return rolls.read_roll_csv(_raw(spark, base, "roll_lines"), _sources(spark, base))


def read_roll_fixed_width(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-width roll records cut from character positions."""
    return rolls.read_roll_fixed_width(_raw(spark, base, "roll_lines"), _sources(spark, base))


def read_roll_report(spark: SparkSession, base: str) -> DataFrame:
    """Printed-report roll records: heading account, first residential code."""
    return rolls.read_roll_report(_raw(spark, base, "roll_lines"), _sources(spark, base))


def roll_records(spark: SparkSession, base: str) -> DataFrame:
    """Residential roll records of every county, whatever the layout."""
    return rolls.roll_records(_raw(spark, base, "roll_lines"), _sources(spark, base))


def read_roll_files(spark: SparkSession, base: str) -> DataFrame:
    """Residential roll records, parsed from the roll files as downloaded; their lines are stored first, as each layout reads them."""
    files = _raw(spark, base, "source_files")
    sources = raw_files.county_configuration(files)
    lines = _save(spark, "roll_file_lines", raw_files.roll_file_lines(files, sources))
    return rolls.roll_records(lines, sources).withColumn("src", F.substring_index("src", "/", -1))


def read_campus_csv(spark: SparkSession, base: str) -> DataFrame:
    """Campus directory from its CSV files as downloaded."""
    return raw_files.read_campus_csv(_raw(spark, base, "source_files"))


def read_survey_csv(spark: SparkSession, base: str) -> DataFrame:
    """Clean survey measures per tract from the CSV files as downloaded; fails on repeated tracts."""
    return raw_files.read_survey_csv(_raw(spark, base, "source_files"))


def roll_match_report(spark: SparkSession, base: str) -> DataFrame:
    """Per county, how many parcel shapes and roll accounts find each other."""
    sources = _sources(spark, base)
    return P.roll_match_report(_shapes(spark, base), rolls.roll_accounts(_raw(spark, base, "roll_lines"), sources), sources)


def load_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Typed campus table, stored."""
    return _save(spark, "facilities", _load_facilities(_raw(spark, base, "campuses")))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Survey tract ids that repeat (must be empty before loading)."""
    return _duplicate_keys(_raw(spark, base, "tract_survey"))


def load_tract_stats(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned survey attached to tract shapes, stored; fails on repeated tracts."""
    return Study(spark, base).tract_stats


def read_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Every readable catchment file with keys from its path; unreadable paths stored aside."""
    good, rejected = C.parse_catchment_files(_raw(spark, base, "catchment_files"))
    _save(spark, "catchments_unreadable", rejected)
    return good


def select_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Files used by the analysis: one provider per mode, 30/45/60 minutes."""
    good, _ = C.parse_catchment_files(_raw(spark, base, "catchment_files"))
    return C.select_catchments(good).select("path", "provider", "unitid_ipeds", "opeid8", "mode", "minutes")


def load_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Campus rows with their selected catchments, stored."""
    s = Study(spark, base)
    _save(spark, "catchments_unreadable", s.catchment_read[1])
    return s.catchments_loaded


def ingest_routing_responses(spark: SparkSession, base: str) -> DataFrame:
    """Earliest usable routing response per key, exported as GeoJSON files."""
    best = _save(spark, "routing_catchments",
                 C.normalize_catchment_responses(_raw(spark, base, "routing_responses")))
    C.write_catchments(best, run_dir(spark, "routing_geojson"))
    return best


def write_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Export ingested catchments as Feature files and read them back."""
    best = C.normalize_catchment_responses(_raw(spark, base, "routing_responses"))
    root = run_dir(spark, "catchment_files_out")
    C.write_catchments(best, root)
    good, _ = C.parse_catchment_files(C.read_catchment_dir(spark, root))
    return good.select("path", "provider", "unitid_ipeds", "opeid8", "mode", "minutes", "coords")


def pending_catchments(spark: SparkSession, base: str) -> DataFrame:
    """Campus x provider x mode x time combinations with no stored file yet."""
    fac = _load_facilities(_raw(spark, base, "campuses"))
    return C.pending_catchments(fac, _raw(spark, base, "catchment_files"))


def _layers(spark: SparkSession, base: str) -> DataFrame:
    """Records of the polygon layers with their coordinate system; the paths of damaged layers are stored aside."""
    files = _raw(spark, base, "source_files")
    parsed = _save(spark, "layers", layers.parse_layers(files))
    _save(spark, "layers_damaged", layers.damaged_layers(parsed))
    return layers.named_layers(parsed, files)


def read_polygon_layers(spark: SparkSession, base: str) -> DataFrame:
    """Parcel and tract layers as downloaded, as one multipolygon table with their ids and use codes."""
    return _layers(spark, base).select(layers.LAYER_COLUMNS)


def reproject_layer(spark: SparkSession, base: str) -> DataFrame:
    """Parcel and tract layers as downloaded, in longitude and latitude; paths of unknown projection are stored aside."""
    degrees, unknown = layers.layers_in_degrees(_layers(spark, base))
    _save(spark, "layers_unprojected", unknown)
    return degrees


# --------------------------------------------------- parcel geometry ----

def standardize_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Parcel shapes as closed multipolygons with bounding boxes."""
    return GO.standardize_geometry(_shapes(spark, base))


def measure_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Planar parcel area in square degrees."""
    return GO.measure_parcels(_shapes(spark, base))


def screen_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned parcel shapes with set-aside reasons; set-aside rows stored."""
    screened = _save(spark, "screened_shapes", GO.screen_geometry(_shapes(spark, base)))
    _save(spark, "quarantined_shapes", screened.where(F.col("status") == "quarantined")
          .select("feature_id", "src", "reason", F.col("set_aside").alias("coords")))
    return screened.drop("set_aside")


def geometry_quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per county and reason, shapes set aside by screening."""
    return GO.quarantine_summary(GO.screen_geometry(_shapes(spark, base)))


def locate_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Area-weighted centre of every screened parcel shape."""
    return GO.locate_parcels(GO.screen_geometry(_shapes(spark, base)))


def geohash_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Geohash of each parcel's bounding box."""
    return GO.geohash_parcels(_shapes(spark, base))


def assign_tracts(spark: SparkSession, base: str) -> DataFrame:
    """The tract covering each screened parcel shape's centre."""
    located = GO.locate_parcels(GO.screen_geometry(_shapes(spark, base)))
    return P.assign_tracts(located, _raw(spark, base, "tract_shapes"), key="feature_id")


def normalize_tax_ids(spark: SparkSession, base: str) -> DataFrame:
    """Parcel account references padded (and cut) to the county width."""
    return P.normalize_tax_ids(_raw(spark, base, "parcel_shapes"), _sources(spark, base))


def filter_residential(spark: SparkSession, base: str) -> DataFrame:
    """Parcel use codes tested against the three residential rules."""
    return P.filter_residential(_raw(spark, base, "parcel_shapes"))


# ------------------------------------------------------------ parcels ----

def load_residential_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Active counties' residential parcels, stored by county."""
    s = Study(spark, base)
    df = P.load_residential_parcels(s.raw("parcel_shapes"), s.records, s.sources)
    return _save(spark, "parcels_residential", df, ["src"])


def refresh_county_parcels(spark: SparkSession, base: str, county: str | None = None) -> DataFrame:
    """Rebuild one county (default: the first key) in a stored parcels table.

    The table is first loaded for all counties, then the county's partition
    is replaced on its own.
    """
    from reachlab.plans.refresh import refresh_county
    s = Study(spark, base)
    if county is None:
        county = s.sources.agg(F.min("county")).first()[0]
    table = run_dir(spark, "parcels_table")
    P.load_residential_parcels(s.raw("parcel_shapes"), s.records, s.sources) \
        .write.partitionBy("src").parquet(table)
    return refresh_county(spark, base, table, county)


def dedup_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Parcel features with repeats of equal account and geohash removed."""
    return P.dedup_parcels(_raw(spark, base, "parcel_shapes"), _sources(spark, base))


def drop_oversized(spark: SparkSession, base: str) -> DataFrame:
    """Residential parcels without oversized non-multifamily ones."""
    s = Study(spark, base)
    return P.drop_oversized(P.load_residential_parcels(s.raw("parcel_shapes"), s.records, s.sources))


def clean_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated, size-filtered parcels with ids, stored; audit stored beside."""
    s = Study(spark, base)
    kept, audit = s.cleaned_and_audit
    _save(spark, "deletion_audit", audit)
    return kept


def deletion_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per county: parcels before, after and removed by the size rule (stored)."""
    s = Study(spark, base, materialize=False)
    return _save(spark, "deletion_audit", s.cleaned_and_audit[1]).orderBy("src")


def apportion_parcels(spark: SparkSession, base: str) -> DataFrame:
    """Located parcels with tract and area share; quarantine and tract areas stored."""
    s = Study(spark, base)
    app, quarantined, tract_area = s.apportion
    _save(spark, "quarantined_parcels", quarantined)
    _save(spark, "tract_residential_area", tract_area)
    return app


def tract_residential_area(spark: SparkSession, base: str) -> DataFrame:
    """Residential parcel area per tract, stored on the tract table."""
    s = Study(spark, base)
    out = P.tract_residential_area(s.apportioned, s.raw("tract_shapes"))
    _save(spark, "tracts_with_area", s.raw("tract_shapes").join(
        out.withColumnRenamed("tract", "geoid"), "geoid", "left"))
    return out


def allocate_stats(spark: SparkSession, base: str) -> DataFrame:
    """Tract 18-64 counts spread over parcels by area share."""
    s = Study(spark, base)
    return P.allocate_stats(s.apportioned, s.tract_stats)


# ------------------------------------------------------------- access ----

def scenario_domain(spark: SparkSession, base: str) -> DataFrame:
    """Every reported scenario with its campus count."""
    return A.scenario_domain(_load_facilities(_raw(spark, base, "campuses")))


def tag_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Sector and type groups of every campus row."""
    return A.tag_scenarios(_load_facilities(_raw(spark, base, "campuses")))


def count_reachable(spark: SparkSession, base: str) -> DataFrame:
    """Per parcel, mode and minutes: campus rows covering the parcel centre."""
    s = Study(spark, base)
    return A.count_settings(s.apportioned, s.polygons, s.facilities, s.domain)


def parcels_within_reach(spark: SparkSession, base: str) -> DataFrame:
    """Parcels strictly inside any catchment of a campus system, per mode and time."""
    s = Study(spark, base)
    return (s.pairs().where(F.col("inside") & ~F.col("boundary"))
            .select("opeid8", "mode", "minutes", "parcel_id").distinct())


def parcel_access_counts(spark: SparkSession, base: str) -> DataFrame:
    """k for every parcel and scenario, stored by scenario in files of about even size."""
    s = Study(spark, base)
    counts = s.scenario_counts.drop("tract", "tract_pct").hint("rebalance", *A.SCENARIO)
    return _save(spark, "access_counts", counts, A.SCENARIO)


def tract_access_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per scenario, tract and reachable count: summed parcel weight and parcel count, which every report is made of."""
    return Study(spark, base).summary.select(*A.SCENARIO, "tract", "institution_count", F.col("w").alias("parcel_weight"),
                                             F.col("n").alias("parcel_count"))


def reach_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Per metro-area county and scenario: population within reach of any campus, and its share of the county."""
    s = Study(spark, base)
    return R.reach_by_county(s.summary, s.tract_stats, s.sources, s.domain)


def region_totals(spark: SparkSession, base: str) -> DataFrame:
    """18-64 population totals of the metro-area counties."""
    return Study(spark, base, materialize=False).totals


def population_by_access(spark: SparkSession, base: str) -> DataFrame:
    """Exactly-k population shares per scenario."""
    return Study(spark, base).population_by_access()


def accumulate_at_least(spark: SparkSession, base: str) -> DataFrame:
    """At-least-k population shares per scenario; population reports written."""
    s = Study(spark, base)
    acc = _save(spark, "population_at_least", R.accumulate_at_least(s.population_by_access()))
    RF.write_reports({"population": acc}, None, run_dir(spark, "population_reports"), s.domain)
    return acc


def poverty_by_access(spark: SparkSession, base: str) -> DataFrame:
    """Per scenario and exact k: income-to-poverty band shares."""
    return Study(spark, base).poverty_by_access()


def attainment_by_access(spark: SparkSession, base: str) -> DataFrame:
    """Per scenario and exact k: bachelor's shares by group."""
    return Study(spark, base).attainment_by_access()


def transit_30_reach_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of the region's 18-64 population reaching at least k campuses by
    transit within 30 minutes."""
    s = Study(spark, base)
    summary = s.single_scenario_summary("all", "all", "transit", 30)
    acc = R.accumulate_at_least(s.population_by_access(summary))
    return acc.select("institution_count", F.col("pct_pop_18_to_64_all").alias("share_at_least"))


def institution_reach_report(spark: SparkSession, base: str) -> DataFrame:
    """Per campus system and mode: 18-64 population strictly within 30 minutes; TSV written."""
    s = Study(spark, base)
    reach = _save(spark, "institution_reach", s.institution_reach(30))
    RF.write_reports({}, reach, run_dir(spark, "reach_report"))
    return reach


def _all_reports(s: Study) -> tuple[dict[str, DataFrame], DataFrame]:
    return ({"population": R.accumulate_at_least(s.population_by_access()),
             "econ": s.poverty_by_access(),
             "attainment": s.attainment_by_access()},
            s.institution_reach(30))


def accessibility_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every report family for every scenario, in long form:
    family, scenario, institution_count, measure, value."""
    s = Study(spark, base)
    families, _ = _all_reports(s)
    parts = []
    for fam, df in families.items():
        measures = [c for c in df.columns if c not in R.KEY]
        parts.append(df.select(F.lit(fam).alias("family"), *R.KEY, F.explode(F.map_from_arrays(
            F.array(*[F.lit(m) for m in measures]), F.array(*[F.col(m).cast("double") for m in measures])))
            .alias("measure", "value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write every report file and describe them."""
    s = Study(spark, base)
    families, reach = _all_reports(s)
    return RF.write_reports(families, reach, run_dir(spark, "reports"), s.domain)


def _written_reports(spark: SparkSession, base: str) -> str:
    s = Study(spark, base)
    families, reach = _all_reports(s)
    root = run_dir(spark, "reports")
    RF.write_reports(families, reach, root, s.domain)
    return root


def read_reports(spark: SparkSession, base: str) -> DataFrame:
    """Population reports written and read back from their files."""
    return RF.read_reports(spark, _written_reports(spark, base))


def report_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Names of the report files a run produced."""
    return RF.report_manifest(spark, _written_reports(spark, base))


def check_report_growth(spark: SparkSession, base: str) -> DataFrame:
    """Report series whose row count falls as the time limit rises."""
    return RF.check_report_growth(spark, _written_reports(spark, base))


def find_duplicate_reports(spark: SparkSession, base: str) -> DataFrame:
    """Report files identical to another report file."""
    return RF.find_duplicate_reports(spark, _written_reports(spark, base))


def profile_field_offsets(spark: SparkSession, base: str) -> DataFrame:
    """End-offset histogram of known account numbers in fixed-width rolls."""
    return _profile_offsets(_raw(spark, base, "roll_lines"), _raw(spark, base, "parcel_shapes"),
                            _sources(spark, base))


def end_to_end_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every stage from the raw inputs and write every report."""
    from reachlab.plans.refresh import run_all
    return run_all(Study(spark, base))


def study_from_files(spark: SparkSession, base: str) -> DataFrame:
    """The whole study from the files as downloaded: exactly-k population shares, with every table and report written."""
    from reachlab.plans.refresh import run_all
    s = FileStudy(spark, base)
    run_all(s)
    return s.population_by_access()

"""The accessibility study as a chain of stages over one set of raw tables.

`Study` builds each stage lazily, once, from the raw tables under a base
folder. With `materialize=True` the expensive stage tables (cleaned and
apportioned parcels, tract statistics, catchments, the access summary) are
written as Parquet under a fresh folder in the shared working folder and read
back, which both cuts lineage (a lost executor recomputes from the stored
stage, not from the raw inputs) and lets several reports share one
computation.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlab.operators import access as A
from reachlab.operators import geometry as GO
from reachlab.operators import parcels as P
from reachlab.operators import reports as R
from reachlab.operators.spatial_join import Grid, choose_grid
from reachlab.session import run_dir
from reachlab.sources import catchments as C
from reachlab.sources import rolls
from reachlab.sources.config import read_sources
from reachlab.sources.facilities import load_facilities
from reachlab.sources.survey import load_tract_stats
from reachlab.sources.tables import read_table


class Study:
    """Stages of the study over the raw tables in `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str, materialize: bool = True,
                 modes: dict[str, str] | None = None, minutes: list[int] | None = None):
        self.spark = spark
        self.base = base_dir
        self.materialize = materialize
        self.modes = modes or C.MODE_PROVIDERS
        self.minutes = minutes or C.ANALYSIS_MINUTES

    # -------------------------------------------------------------- io --
    @cached_property
    def out(self) -> str:
        return run_dir(self.spark, "study")

    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a stage table under the run folder and read it back."""
        if not self.materialize:
            return df
        path = f"{self.out}/{name}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    # ----------------------------------------------------------- inputs --
    @cached_property
    def sources(self) -> DataFrame:
        return read_sources(self.raw("county_sources"))

    @cached_property
    def facilities(self) -> DataFrame:
        return self.stage("facilities", load_facilities(self.raw("campuses")))

    @cached_property
    def records(self) -> DataFrame:
        return self.stage("roll_records", rolls.roll_records(self.raw("roll_lines"), self.sources), ["src"])

    @cached_property
    def tract_stats(self) -> DataFrame:
        return self.stage("tract_stats", load_tract_stats(self.raw("tract_survey"), self.raw("tract_shapes")))

    @cached_property
    def tract_polygons(self) -> DataFrame:
        return self.raw("tract_shapes").select("geoid", "coords")

    # ---------------------------------------------------------- parcels --
    @cached_property
    def cleaned_and_audit(self) -> tuple[DataFrame, DataFrame]:
        shapes = self.stage("shapes_keyed", P.geohashed_shapes(self.raw("parcel_shapes"), self.sources))
        kept, audit = P.clean_parcels(self.raw("parcel_shapes"), self.records, self.sources, shapes=shapes)
        return self.stage("parcels_clean", kept, ["src"]), audit

    @property
    def cleaned(self) -> DataFrame:
        return self.cleaned_and_audit[0]

    @cached_property
    def screened_shapes(self) -> DataFrame:
        return self.stage("shapes_screened", P.screened_shapes(self.raw("parcel_shapes"), self.sources))

    @cached_property
    def located_and_audit(self) -> tuple[DataFrame, DataFrame]:
        """The cleaned parcels with their centres in place of coordinates, which later stages don't need; and the audit."""
        kept, audit = P.choose_parcels(self.screened_shapes, self.records, carry=["reason", "ctr_x", "ctr_y"])
        return self.stage("parcels_located", kept, ["src"]), audit

    @cached_property
    def apportion(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        parcels = self.located_and_audit[0]
        app, tract_area = P.apportion_located(parcels.where("reason IS NULL"), self.tract_polygons)
        app = self.stage("parcels_apportioned", app)
        given = self.screened_shapes.where("reason IS NOT NULL").select("feature_id", F.col("set_aside").alias("coords"))
        quarantined = (parcels.where("reason IS NOT NULL").join(given, "feature_id")
                       .select("parcel_id", "feature_id", "src", "reason", "coords"))
        return app, quarantined, tract_area

    @property
    def apportioned(self) -> DataFrame:
        return self.apportion[0]

    # ------------------------------------------------------- catchments --
    @cached_property
    def catchment_read(self) -> tuple[DataFrame, DataFrame]:
        return C.parse_catchment_files(self.raw("catchment_files"))

    @cached_property
    def catchments_loaded(self) -> DataFrame:
        selected = C.select_catchments(self.catchment_read[0], self.modes, self.minutes)
        return self.stage("catchments", C.load_catchments(selected, self.facilities))

    @cached_property
    def polygons(self) -> DataFrame:
        return A.catchment_polygons(self.catchments_loaded)

    @cached_property
    def grid(self) -> Grid:
        return choose_grid(self.polygons)

    # ----------------------------------------------------------- access --
    def pairs(self, polygons: DataFrame | None = None) -> DataFrame:
        """Parcel-catchment hits carrying each parcel's tract and weight."""
        return A.reach_pairs(self.apportioned, self.polygons if polygons is None else polygons,
                             carry=["tract", "tract_pct"], grid=self.grid)

    @cached_property
    def domain(self) -> DataFrame:
        return A.scenario_domain(self.facilities, self.modes, self.minutes)

    @cached_property
    def scenario_counts(self) -> DataFrame:
        """k for every parcel and scenario, 0 included."""
        return A.count_scenarios(self.apportioned, self.polygons, self.facilities, self.domain, carry=["tract", "tract_pct"])

    @property
    def hits(self) -> DataFrame:
        return self.scenario_counts.where("institution_count > 0")

    @cached_property
    def summary(self) -> DataFrame:
        return self.stage("access_summary", A.summarize_access(self.apportioned, self.polygons, self.facilities, self.domain))

    @cached_property
    def totals(self) -> DataFrame:
        return R.region_totals(self.tract_stats, self.sources)

    # ---------------------------------------------------------- reports --
    def population_by_access(self, summary: DataFrame | None = None) -> DataFrame:
        return R.population_by_access(self.summary if summary is None else summary, self.tract_stats, self.totals)

    def poverty_by_access(self) -> DataFrame:
        return R.poverty_by_access(self.summary, self.tract_stats)

    def attainment_by_access(self) -> DataFrame:
        return R.attainment_by_access(self.summary, self.tract_stats)

    def institution_reach(self, minutes: int = 30) -> DataFrame:
        polys = self.polygons.where(F.col("minutes") == minutes)
        return R.list_systems(R.people_inside(self.apportioned, polys, self.tract_stats), self.facilities, self.totals, self.modes, minutes)

    def single_scenario_summary(self, sector: str, campus_type: str, mode: str, minutes: int) -> DataFrame:
        """The access summary of one scenario, joining only its catchments."""
        polys = self.polygons.where((F.col("mode") == mode) & (F.col("minutes") == minutes))
        hits = A.scenario_hits(self.pairs(polys), self.facilities, carry=["tract", "tract_pct"]).where(
            (F.col("sector") == sector) & (F.col("campus_type") == campus_type))
        dom = self.domain.where((F.col("sector") == sector) & (F.col("campus_type") == campus_type)
                                & (F.col("mode") == mode) & (F.col("minutes") == minutes))
        return A.access_summary(self.apportioned, hits, dom)

    def screened(self) -> DataFrame:
        return GO.screen_geometry(self.raw("parcel_shapes"))

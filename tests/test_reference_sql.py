"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb
import pytest

from reachlab.operators.access import SCENARIO_DOMAIN_SQL, SCENARIO_TAGS_SQL
from reachlab.operators.parcels import RESIDENTIAL_RULES_SQL, TAX_IDS_SQL
from reachlab.operators.reports import REGION_TOTALS_SQL
from reachlab.plans import jobs
from reachlab.sources.catchments import PENDING_CATCHMENTS_SQL
from reachlab.sources.config import COUNTY_SOURCES_SQL
from reachlab.sources.facilities import FACILITIES_SQL
from reachlab.sources.survey import REPEATED_TRACT_IDS_SQL
from reachlab.sources.tables import RAW_TABLES

CASES = {
    "load_facilities": (jobs.load_facilities, FACILITIES_SQL),
    "duplicate_keys": (jobs.duplicate_keys, REPEATED_TRACT_IDS_SQL),
    "read_sources": (jobs.read_sources, COUNTY_SOURCES_SQL),
    "normalize_tax_ids": (jobs.normalize_tax_ids, TAX_IDS_SQL),
    "filter_residential": (jobs.filter_residential, RESIDENTIAL_RULES_SQL),
    "region_totals": (jobs.region_totals, REGION_TOTALS_SQL),
    "tag_scenarios": (jobs.tag_scenarios, SCENARIO_TAGS_SQL),
    "scenario_domain": (jobs.scenario_domain, SCENARIO_DOMAIN_SQL),
    "pending_catchments": (jobs.pending_catchments, PENDING_CATCHMENTS_SQL),
}


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(values):
    return sorted((tuple(norm(v) for v in r) for r in values), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got_df = job(spark, base)
    got = [tuple(r) for r in got_df.collect()]
    cols = [d[0] for d in con.execute(sql).description]
    assert cols == got_df.columns
    assert rows(got) == rows(want)

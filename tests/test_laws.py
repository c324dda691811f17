"""End-to-end properties of the study on the small raw tables."""

import os

import pytest
from pyspark.sql import functions as F

from reachlab.operators import access as A
from reachlab.operators import reports as R
from reachlab.plans import jobs
from reachlab.plans.study import Study
from reachlab.session import run_dir


@pytest.fixture(scope="module")
def study(spark, sf_small):
    return Study(spark, sf_small)


def test_tract_pct_sums_to_one(study):
    sums = (study.apportioned.where(F.col("tract").isNotNull()).groupBy("tract")
            .agg(F.sum("tract_pct").alias("s")).collect())
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_count_reachable_equals_all_all_scenario(study):
    counts = A.count_reachable(study.apportioned, study.pairs(), study.facilities)
    access = A.parcel_access_counts(study.apportioned, study.hits, study.domain).where(
        (F.col("sector") == "all") & (F.col("campus_type") == "all")).drop("sector", "campus_type")
    assert counts.exceptAll(access.select(*counts.columns)).count() == 0
    assert access.select(*counts.columns).exceptAll(counts).count() == 0
    assert counts.count() == 9 * study.apportioned.count()


def test_main_plus_branch_never_exceeds_all(study):
    acc = A.parcel_access_counts(study.apportioned, study.hits, study.domain)
    wide = (acc.groupBy("parcel_id", "sector", "mode", "minutes")
            .pivot("campus_type", ["all", "main", "branch"]).agg(F.first("institution_count")))
    assert wide.where(F.col("main") + F.col("branch") > F.col("all")).count() == 0


def test_within_reach_is_counted(study):
    inside = (study.pairs().where(F.col("inside") & ~F.col("boundary"))
              .select("parcel_id", "mode", "minutes").distinct())
    counts = A.count_reachable(study.apportioned, study.pairs(), study.facilities).where("institution_count > 0")
    assert inside.join(counts, ["parcel_id", "mode", "minutes"], "left_anti").count() == 0


def test_at_least_shares_never_rise(study):
    acc = R.accumulate_at_least(study.population_by_access()).collect()
    by = {}
    for r in acc:
        by.setdefault((r.sector, r.campus_type, r.mode, r.minutes), []).append((r.institution_count,
                                                                             r.pct_pop_18_to_64_all))
    for series in by.values():
        vals = [v for _, v in sorted(series)]
        assert all(a >= b - 1e-12 for a, b in zip(vals, vals[1:]))


def test_transit_share_laws(spark, sf_small):
    rows = sorted(jobs.transit_30_reach_share(spark, sf_small).collect())
    assert rows and rows[0].institution_count == 0
    vals = [r.share_at_least for r in rows]
    assert all(a >= b for a, b in zip(vals, vals[1:]))


def test_streams_match_batch(spark, data_root):
    from reachlab.sources import catchments as C
    from reachlab.sources.tables import read_table
    from reachlab.streaming import routing as SR
    base = os.path.join(data_root, "sf0.001")
    responses = read_table(spark, base, "routing_responses")
    root = run_dir(spark, "test_stream")
    ids = sorted(r.response_id for r in responses.select("response_id").collect())
    cut = ids[len(ids) // 2]
    # later-arriving half first, so late rows requested earlier must win afterwards
    responses.where(F.col("response_id") > cut).write.parquet(f"{root}/landing/a")
    SR.run_routing_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    responses.where(F.col("response_id") <= cut).write.parquet(f"{root}/landing/b")
    SR.run_routing_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    SR.run_routing_stream(spark, f"{root}/landing", f"{root}/table", f"{root}/ckpt")
    streamed = SR.read_catchment_table(spark, f"{root}/table")
    batch = C.normalize_catchment_responses(responses)
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert batch.select(*streamed.columns).exceptAll(streamed).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_pairwise_joins(study):
    for df in [study.pairs(), study.hits, A.count_reachable(study.apportioned, study.pairs(), study.facilities),
               study.population_by_access(), study.poverty_by_access(), study.institution_reach(30)]:
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_filters_reach_the_scan(spark, sf_small):
    from reachlab.sources.tables import read_table
    plan = _plan(read_table(spark, sf_small, "roll_lines").where(F.col("src") == "braton").select("line"))
    assert "PushedFilters: [IsNotNull(src), EqualTo(src,braton)]" in plan
    assert "ReadSchema: struct<src:string,line:string>" in plan


def test_catchment_files_round_trip_exactly(spark, sf_small):
    from reachlab.sources import catchments as C
    from reachlab.sources.tables import read_table
    best = C.normalize_catchment_responses(read_table(spark, sf_small, "routing_responses"))
    root = run_dir(spark, "test_catchment_files")
    C.write_catchments(best, root)
    good, rejected = C.parse_catchment_files(C.read_catchment_dir(spark, root))
    assert rejected.count() == 0 and C.read_catchment_dir(spark, root).count() == best.count()
    cols = ["provider", "unitid_ipeds", "opeid8", "mode", "minutes", "coords"]
    back = good.select(*cols)
    assert back.exceptAll(best.select(*cols)).count() == 0
    assert best.select(*cols).exceptAll(back).count() == 0
    # rewriting replaces the files rather than adding to them
    C.write_catchments(best, root)
    assert C.read_catchment_dir(spark, root).count() == best.count()


def test_field_offsets_equal_brute_force(spark, sf_small):
    import json
    import re

    import pandas as pd
    conf = pd.read_parquet(f"{sf_small}/county_sources.parquet")
    narrow = [r.county for r in conf.itertuples() if (json.loads(r.conf).get("bldg") or {}).get("layout") == "fixed_narrow"]
    shapes = pd.read_parquet(f"{sf_small}/parcel_shapes.parquet", columns=["src", "parcel_ref"])
    lines = pd.read_parquet(f"{sf_small}/roll_lines.parquet", columns=["src", "file_name", "line"])
    want = {}
    for src in narrow:
        ids = {re.sub(r"[^0-9]", "", p or "").lstrip("0") for p in shapes[shapes.src == src].parcel_ref}
        ids = {i for i in ids if len(i) >= 5}
        for row in lines[lines.src == src].itertuples():
            s = row.line.strip()
            if "A1" not in s:
                continue
            for i in ids:
                start = s.find(i)
                while start >= 0:
                    key = (src, row.file_name, start + len(i))
                    want[key] = want.get(key, 0) + 1
                    start = s.find(i, start + len(i))
    got = {(r.src, r.file_name, r.end_offset): r.n for r in jobs.profile_field_offsets(spark, sf_small).collect()}
    assert got == want and got


def test_report_rolls_equal_line_scan(spark, data_root):
    import json
    import re

    import pandas as pd
    base = os.path.join(data_root, "sf0.01")
    conf = pd.read_parquet(f"{base}/county_sources.parquet")
    report = [r.county for r in conf.itertuples() if (json.loads(r.conf).get("bldg") or {}).get("layout") == "report"]
    lines = pd.read_parquet(f"{base}/roll_lines.parquet").sort_values(["src", "file_name", "line_no"])

    def residential(code):
        return code[:1] in ("A", "B") or code in ("F1M", "M1", "M3")

    want = set()
    for (src, name), grp in lines[lines.src.isin(report)].groupby(["src", "file_name"]):
        head = None
        for row in grp.itertuples():
            text = row.line
            if "Effective Acres" in text and "Imp HS:" in text and "Market:" in text:
                head = (row.line_no, text.strip().split()[0])
                continue
            m = re.search(r"State Codes:(.*?)\s+Map ID:", text)
            if m and head is not None:
                codes = [c.strip().upper() for c in m.group(1).split(",")]
                first = next((c for c in codes if c and residential(c)), None)
                if first is not None:
                    digits = re.sub(r"[^0-9]", "", head[1])
                    want.add((src, name, head[0], digits.zfill(13) if digits else None, first))
                    head = None
    got = {(r.src, r.file_name, r.line_no, r.tax_id, r.use_code) for r in jobs.read_roll_report(spark, base).collect()}
    assert got == want and got

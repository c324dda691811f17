"""Data-quality jobs over raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.functions.text import strip

# Minimum length of a known account number when profiling fixed-width files,
# and the use code that marks the lines worth profiling.
MIN_ID_DIGITS = 5
PROFILE_MARKER = "A1"


def profile_field_offsets(roll_lines: DataFrame, parcel_shapes: DataFrame, sources: DataFrame,
                          layout: str = "fixed_narrow", marker: str = PROFILE_MARKER,
                          min_digits: int = MIN_ID_DIGITS) -> DataFrame:
    """Histogram of where known account numbers end in a fixed-width roll.

    Known ids are the county's parcel_ref digits without leading zeros (at
    least min_digits long). Lines are stripped; only lines containing the
    marker count. Every non-overlapping occurrence (scanning left to right) of
    a known id adds one at its end offset (0-based start + length).

    Rather than pairing every line with every id, each line lists the
    substrings of its runs of digits of the lengths ids can have, and those are equi-joined to the
    id set; occurrences of one id in one line are then thinned greedily.
    """
    counties = sources.where(F.col("layout") == layout).select(F.col("county").alias("src"))
    ids = (parcel_shapes.join(counties, "src", "left_semi")
           .select("src", F.regexp_replace(F.regexp_replace("parcel_ref", r"[^0-9]", ""), r"^0+", "").alias("id"))
           .where(F.length("id") >= min_digits).distinct())
    bounds = ids.agg(F.min(F.length("id")).alias("lo"), F.max(F.length("id")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return roll_lines.sparkSession.createDataFrame([], "src string, file_name string, end_offset int, n bigint")
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    lines = (roll_lines.join(counties, "src", "left_semi")
             .select("src", "file_name", "line_id", strip("line").alias("s"))
             .where(F.col("s").contains(marker)))
    # only places from which on there are as many digits as the shortest id has
    starts = F.filter(F.sequence(F.lit(0), F.greatest(F.length("s") - lo, F.lit(0))),
                      lambda st: F.substring("s", st + 1, F.lit(lo)).rlike(f"^[0-9]{{{lo}}}$"))
    subs = F.flatten(F.transform(starts, lambda st: F.transform(
        F.sequence(F.lit(lo), F.lit(hi)), lambda ln: F.struct(st.alias("start"), F.substring("s", st + 1, ln).alias("sub"),
                                                              ln.alias("len")))))
    cands = (lines.select("src", "file_name", "line_id", F.explode(F.filter(
        subs, lambda c: (F.length(c["sub"]) == c["len"]) & c["sub"].rlike("^[0-9]+$"))).alias("c"))
             .select("src", "file_name", "line_id", F.col("c.start").alias("start"), F.col("c.sub").alias("id")))
    hits = cands.join(ids, ["src", "id"])
    # greedy non-overlapping occurrences of one id within one line
    per = (hits.groupBy("src", "file_name", "line_id", "id")
           .agg(F.sort_array(F.collect_list("start")).alias("starts")))
    keep = F.aggregate("starts", F.struct(F.lit(-1).alias("end"), F.array().cast("array<int>").alias("kept")),
                       lambda acc, s: F.when(s >= acc["end"], F.struct((s + F.length("id")).alias("end"),
                                                                        F.array_append(acc["kept"], s).alias("kept")))
                       .otherwise(acc))["kept"]
    ends = per.select("src", "file_name", F.explode(keep).alias("start"), F.length("id").alias("len"))
    return (ends.groupBy("src", "file_name", (F.col("start") + F.col("len")).cast("int").alias("end_offset"))
            .agg(F.count(F.lit(1)).alias("n")))

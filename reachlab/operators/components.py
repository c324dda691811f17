"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces the links of a node by links to its smallest neighbour, so the
number of links never grows and the depth of every tree shrinks geometrically
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
smallest neighbours are stored before the links are joined with them: the join then
has shuffles of its own, which adaptive execution splits where a node has very many
links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlab.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")), "smallest")
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    low = stored(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    moved = links.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node of its component.

    `links` has two columns of ids of one type, in any order and with repeats;
    links with a null end and links of a node to itself are ignored. Returns
    (id, component_id), one row per node that is not itself the smallest.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = after
        links = stored(_small_star(stored(_large_star(links).distinct(), "links")).distinct(), "links")

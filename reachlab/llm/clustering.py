"""Clustering of vectors around moving centroids, with bounds that save most comparisons.

Components become whole numbers, so centroids and distances are exact and do not
depend on how rows are dealt out. Every vector keeps a lower bound of its distance
to all centroids but its own. When centroids have moved, the bound is loosened, and
a vector that is nearer to its own centroid than the bound cannot have changed
cluster; only the others are compared with every centroid.

A bound is loosened by less than the way that the centroids went. The members of a
cluster lie in a sphere around its old centroid. That centre and the old and the new
place of another centroid lie in one plane, where projecting the centre on the way
between the two places shows by how much the other centroid can have come nearer to
any point of the sphere: not at all if it moved away from all of it.

The first centroids are the vectors whose ids have the smallest hashes. Vectors that
are null, have another number of components, or null, non-finite or very large ones
(LARGEST or more, whose distances exceed a long) are left out. Repeated rows are
vectors of their own; of equally near centroids the first counts; with fewer vectors
than clusters each vector is a centroid; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachlab.session import stored
from reachlab.sources.tables import read_table

COMPONENTS, CLUSTERS, ROUNDS, SEED = 64, 40, 5, 2
#: Steps of a component for each unit.
STEPS = 256
LARGEST = 2 ** 18
#: Whole numbers up to this size are exact in floating point.
EXACT = 2 ** 53
#: Share by which bounds are tightened, above the error of any root or sum.
ROUNDING = 1e-9


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Usable rows of (vec_id, embedding) as vec_id and `v`, their components in whole steps."""
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return vectors.where(usable).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("v"))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, by how much any other centroid can have come nearer to a point of its sphere.

    The sphere has the old centroid as centre. For a point x and a centroid
    that went from p to q, |x-p| - |x-q| is 2 (x-(p+q)/2)(q-p) over
    |x-p| + |x-q|; both parts are bounded over the sphere.
    """
    way = new - old
    length = np.linalg.norm(way, axis=1)
    near = np.zeros(len(old))
    for k, centre in enumerate(old):
        ahead = ((centre - (old + new) / 2) * way).sum(axis=1) / np.maximum(length, 1e-300) + radius[k]
        apart = np.linalg.norm(centre - old, axis=1) + np.linalg.norm(centre - new, axis=1) - 2 * radius[k]
        gain = np.clip(2 * length * ahead / np.maximum(apart, np.maximum(length, 1e-300)), 0, length)
        gain[k] = 0
        near[k] = gain.max()
    return near * (1 + ROUNDING)


def compare(v: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, its squared distance, and the distance of the next one."""
    largest = int(max(np.abs(v).max(initial=0), np.abs(centroids).max()))
    kind = float if 4 * v.shape[1] * largest ** 2 < EXACT else np.int64
    a, b = v.astype(kind), centroids.astype(kind)
    squares = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    nearest, rows = squares.argmin(axis=1), np.arange(len(v))
    own = squares[rows, nearest].astype(np.int64)
    if len(centroids) == 1:
        return nearest, own, np.full(len(v), np.inf)
    return nearest, own, np.sqrt(np.partition(squares, 1, axis=1)[:, 1].astype(float))


def reassign(v: np.ndarray, cluster: np.ndarray, bound: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """New (cluster, squared distance, bound) of each vector, and which of them had to be compared with every centroid."""
    cluster, bound = cluster.copy(), bound.copy()
    distance = ((v - centroids[cluster]) ** 2).sum(axis=1)
    unclear = np.flatnonzero(~(np.sqrt(distance.astype(float)) * (1 + ROUNDING) < bound * (1 - ROUNDING)))
    cluster[unclear], distance[unclear], bound[unclear] = compare(v[unclear], centroids)
    return cluster, distance, bound, unclear


def _pass(centroids: np.ndarray, near: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch["v"].flatten().to_numpy().reshape(batch.num_rows, centroids.shape[1])
            cluster = batch["cluster"].to_numpy()
            made = reassign(v, cluster, batch["bound"].to_numpy() - near[cluster], centroids)
            columns = [pa.array(c.astype(t)) for c, t in zip(made, (np.int32, np.int64, float))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], *columns], names=["vec_id", "v", "cluster", "distance", "bound"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster and squared distance of each usable vector; the final centroids) after some rounds of moving centroids.

    Each pass is stored with its bounds. Only sums for each cluster, as many
    numbers as the centroids have, come to the driver.
    """
    state = stored(whole_vectors(vectors, components).select("*", F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound")), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.v for r in state.orderBy(digest, "v").limit(clusters).collect()]
    centroids = np.array(first, np.int64).reshape(-1, components)
    schema = StructType([state.schema["vec_id"], state.schema["v"]]).add("cluster", "integer").add("distance", "long").add("bound", "double")
    if not first:
        return state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance")), centroids
    near = np.zeros(len(centroids))
    for left in range(rounds, -1, -1):
        state = stored(state.select("vec_id", "v", "cluster", "bound").mapInArrow(_pass(centroids, near), schema), "assigned")
        if left:
            sums = state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *[F.sum(F.get("v", k)) for k in range(components)])
            moved, radius = centroids.copy(), np.zeros(len(centroids))
            for cluster, n, far, *total in sums.collect():
                moved[cluster], radius[cluster] = [t // n for t in total], np.sqrt(far) * (1 + ROUNDING)
            centroids, near = moved, loosening(centroids, moved, radius)
    return state.select("vec_id", "cluster", "distance"), centroids


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding's cluster and squared distance, with the sums of its cluster and of all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, base_dir, "embeddings"))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(digests)]
    own = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(own), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

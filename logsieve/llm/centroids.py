"""Exact k-means that measures only the vectors whose cluster may have changed.

Every vector keeps two bounds: its distance to its own centroid is at most ``upper``, the distance to any other
one at least ``lower``. After a round the centroids have moved. A vector can only have come nearer to another
centroid by as much as that one moved, and mostly by less: all vectors of a cluster lie in a sphere, and seen
from the middle of a centroid's path, the sphere lies in a cone. In the plane through the path and the centre of
the sphere, the angle between the path and the cone tells how much of the movement can have brought any of the
vectors nearer. ``lower`` is loosened by that much. Vectors whose bounds still part them from all other centroids
stay where they are; the others are measured against every centroid. The clusters are those of the plain method.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.staging import discard, stage
from logsieve.sources.tables import read_table

LARGEST = 1 << 27           # squared distances between smaller components fit in 64 bits (up to 64 of them)
EXACT_FLOAT = 1 << 21       # below this, floating-point products and their sums are exact as well

COMPONENTS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid; both hold whole numbers."""
    small = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < EXACT_FLOAT
    v, c = (x.astype(np.float64 if small else np.int64) for x in (vectors, centroids))
    # Whole numbers may overflow on the way; what remains at the end is right.
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster: how much nearer another centroid can have come to any of its vectors.

    The vectors of cluster i lie within ``radius[i]`` of ``before[i]``. When a
    centroid moves from a to b, a vector x comes nearer by at most |b - a| times
    the cosine of the angle at the middle of the way between b and x.
    """
    path = after - before
    length = np.sqrt((path * path).sum(axis=1))
    centre = before[:, None] - (before + after)[None] / 2       # from the middle of path j to the centre of sphere i
    away = np.sqrt((centre * centre).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((centre * path).sum(axis=2) / (away * length), -1, 1))
        cone = np.arcsin(np.clip(radius[:, None] / away, 0, 1))
    nearer = length * np.cos(np.clip(angle - cone, 0, np.pi / 2))
    nearer = np.where(away > radius[:, None], nearer, length)   # the middle lies within the sphere
    nearer = np.where(length == 0, 0.0, nearer)
    np.fill_diagonal(nearer, 0.0)
    return nearer.max(axis=1, initial=0.0)


def _assign(rows: DataFrame, centroids: np.ndarray, before: np.ndarray | None = None, radius: np.ndarray | None = None) -> DataFrame:
    """Gives every vector its nearest centroid (the first of equally near ones) and new bounds."""
    if before is not None:
        old, new = before.astype(float), centroids.astype(float)
        drift, loosen = np.sqrt(((new - old) ** 2).sum(axis=1)), loosening(old, new, radius)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
            cluster, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "lower"))
            if before is None:
                doubtful = np.arange(len(vectors))
            else:
                upper += drift[cluster]
                lower -= loosen[cluster]
                doubtful = np.flatnonzero(upper * (1 + 1e-9) + 1e-6 >= lower)      # the margins cover rounding
                own = vectors[doubtful] - centroids[cluster[doubtful]]
                upper[doubtful] = np.sqrt((own * own).sum(axis=1))
                doubtful = doubtful[upper[doubtful] * (1 + 1e-9) + 1e-6 >= lower[doubtful]]
            if len(doubtful):
                squares = squared_distances(vectors[doubtful], centroids)
                best = squares.argmin(axis=1)
                cluster[doubtful], at = best, np.arange(len(best))
                upper[doubtful] = np.sqrt(squares[at, best])
                squares[at, best] = np.iinfo(np.int64).max
                lower[doubtful] = np.sqrt(squares.min(axis=1))
            own = vectors - centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(cluster), pa.array(upper), pa.array(lower), pa.array((own * own).sum(axis=1)),
                 pa.array(np.isin(np.arange(len(vectors)), doubtful))], ["id", "v", "cluster", "upper", "lower", "distance", "measured"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"id {kind}, v array<int>, cluster int, upper double, lower double, distance long, measured boolean")


def cluster_vectors(vectors: DataFrame, start: list[list[int]], rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance, measured) of every row (id, v), the final centroids).

    ``v`` holds whole numbers, as many as every list in ``start``, each smaller
    than 2**27 in size. Each round assigns all vectors and then replaces every
    centroid that has vectors by their mean, rounded down; at the end they are
    assigned once more. ``distance`` is squared; ``measured`` tells whether the
    last assignment had to compare the vector with all centroids. Ids may repeat
    or be null.
    """
    dimensions = len(start[0])
    now, before, radius = np.array(start, np.int64), None, None
    rows = stage(vectors.select("id", F.col("v").cast("array<int>").alias("v"), F.lit(0).alias("cluster"),
                                F.lit(0.0).alias("upper"), F.lit(0.0).alias("lower")), "vectors")
    for i in range(rounds + 1):
        rows, last = stage(_assign(rows, now, before, radius), "vectors"), rows
        discard(last)
        if i == rounds:
            break
        # One row a cluster: its size, its sphere and the sum of its vectors.
        sums = rows.groupBy("cluster").agg(F.count("*").alias("n"), F.max("upper").alias("radius"),
                                           F.array(*[F.sum(F.get("v", F.lit(d))) for d in range(dimensions)]).alias("sums"))
        before, now, radius = now, now.copy(), np.zeros(len(now))
        for r in sums.collect():
            now[r.cluster] = [s // r.n for s in r.sums]
            radius[r.cluster] = r.radius * (1 + 1e-9) + 1e-6
    return rows.select("id", "cluster", "distance", "measured"), now


def whole_vectors(vectors: DataFrame, id_col: str, vector: str, dimensions: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """(id, v): usable vectors with every component x turned into floor(scale * x).

    Left out are vectors that are null, have another number of components, hold
    null or non-finite ones, or one of 2**27 / ``scale`` or more in size, for
    which squared distances would not fit in 64 bits.
    """
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return vectors.where((F.size(vector) == dimensions) & usable).select(F.col(id_col).alias("id"), scaled.cast("array<int>").alias("v"))


def cluster_embeddings(spark: SparkSession, folder: str, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """The cluster of every usable embedding, its squared distance, and the inertia and checksum of the clusters.

    The starting centroids are the vectors whose ids have the smallest hashes.
    With fewer vectors than clusters, each is a centroid; without any there is no result.
    """
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    order = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")).cast("binary"), 256)
    start = [list(r.v) for r in vectors.orderBy(order, "v").limit(clusters).collect()]
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    found, centroids = cluster_vectors(vectors, start, rounds)
    inertia = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    report = [(c, s, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for c, s in inertia.items()]
    # One row a cluster: as small as ``clusters`` says.
    about = spark.createDataFrame(report, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Clusters of embeddings around moving centroids, in whole numbers.

Every component x becomes the integer floor(scale * x), so all distances, sums
and centroids are exact, and a rerun over other partitions gives the same
result.

A vector finds its nearest centroid by a tournament.  The plane halfway between
two centroids is known by its integer normal and threshold; the side on which
the vector lies tells which of the two is farther and drops out.  One sign test
per further centroid leaves the winner; on the plane itself the smaller number
wins.  Only the winner's distance is computed.

Each round adds up the vectors of a partition per centroid before anything is
shuffled.  Only centroids, never vectors, reach the driver.

Vectors that are null, have another number of components, or hold a null or
non-finite one are left out.  With fewer vectors than wanted centroids each
vector starts one; without vectors the result is empty.  Repeated rows are
vectors of their own, and a null id counts as an empty one when starting points
are drawn.  A component too large for exact 64-bit distances fails the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import saved


@dataclass(frozen=True)
class ClusterSettings:
    components: int = 64
    scale: int = 1024
    centroids: int = 8
    rounds: int = 10
    #: Starting points are the vectors with the smallest SHA-256 of this text and their id.
    draw: str = "3:"


def largest_component(count: int) -> int:
    """Up to this size, squared distances of vectors with `count` components fit 64 bits."""
    return 1 << (60 - (count - 1).bit_length()) // 2 - 1


def whole_vectors(vectors: DataFrame, settings: ClusterSettings) -> DataFrame:
    """vec_id and the integer components of each vector that can be clustered."""
    x = F.col("embedding")
    usable = (F.size(x) == settings.components) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * settings.scale))
    fits = F.forall("components", lambda v: F.abs(v) <= largest_component(settings.components))
    whole = vectors.where(usable).select("vec_id", scaled.alias("components"))
    return whole.select("vec_id", F.when(fits, F.col("components")).otherwise(F.raise_error(F.lit("an embedding's component is too large"))).alias("components"))


def first_centroids(whole: DataFrame, settings: ClusterSettings) -> np.ndarray:
    drawn = F.sha2(F.concat(F.lit(settings.draw), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = whole.orderBy(drawn, "components").limit(settings.centroids).select("components").collect()
    return np.array([r.components for r in rows], np.int64).reshape(-1, settings.components)


class Tournament:
    """Nearest centroids by sign tests against the planes halfway between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        lengths = (centroids**2).sum(axis=1)
        # [i, j]: the side of centroid j is where normal * vector > threshold
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best

    def distances(self, vectors: np.ndarray, best: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[best]) ** 2).sum(axis=1)


def as_matrix(column: pa.Array) -> np.ndarray:
    flat = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def next_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's vectors averaged, rounded down; a centroid without vectors stays."""
    match = Tournament(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = as_matrix(batch.column(0))
            if len(vectors):
                best = match.winners(vectors)
                np.add.at(sums, best, vectors)
                counts += np.bincount(best, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(used, pa.int32()), "n": pa.array(counts[used]), "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))}
        )

    parts = whole.select("components").mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
    cells = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
    totals = cells.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for cell in totals.collect():
        moved[cell.cluster, cell.at] = int(cell.total) // cell.n
    return moved


def cluster_vectors(vectors: DataFrame, settings: ClusterSettings = ClusterSettings()) -> tuple[DataFrame, np.ndarray]:
    """Per clustered vector: vec_id, cluster and squared distance; and the final centroids."""
    whole = saved(whole_vectors(vectors, settings))
    centroids = first_centroids(whole, settings)
    for _ in range(settings.rounds if len(centroids) else 0):
        moved = next_centroids(whole, centroids)
        if np.array_equal(moved, centroids):
            break
        centroids = moved
    match = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = as_matrix(batch.column(1))
                best = match.winners(found)
                yield pa.RecordBatch.from_pydict(
                    {"vec_id": batch.column(0), "cluster": pa.array(best, pa.int32()), "distance": pa.array(match.distances(found, best))}
                )

    kind = whole.schema["vec_id"].dataType.simpleString()
    return saved(whole.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint")), centroids


def cluster_report(spark, location: str) -> DataFrame:
    """The cluster of each embedding, how far it lies from the centroid, and how tight the clusters are."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", "embedding"))
    spread = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(k, total, sum(spread.values()), digests[k]) for k, total in spread.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

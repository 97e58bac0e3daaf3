"""Exact k-means over vectors of whole numbers, with a progressive search for the nearest centroid.

Vectors and centroids go through a Walsh-Hadamard transform, whole additions
and subtractions alone. It keeps distances but for a constant factor and
gathers what is coarse in a vector in its first coefficients. The search adds
up squared differences from coarse to fine. A partial sum never exceeds the
whole, so a centroid whose partial sum is above the whole distance of another
is strictly worse and drops out; the rest see all coefficients. The result is
that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from fleetlens.llm.storage import stored
from fleetlens.session import scratch_dir

SIZE, SCALE = 64, 1024
CLUSTERS, ROUNDS, SEED = 8, 10, 3
# Distances between vectors of smaller components fit in 64 bits.
LARGEST = 1 << 27
# Sums of 64 squared coefficients stay exact in 64 bits below this size; larger vectors use unbounded integers.
_EXACT = 1 << 24
_STEPS = (0, 4, 16, SIZE)


def _coarse_to_fine(size: int) -> np.ndarray:
    """Rows of the Hadamard matrix by their number of sign changes."""
    rows = np.array([[bin(i & j).count("1") & 1 for j in range(size)] for i in range(size)])
    return np.argsort(np.abs(np.diff(rows, axis=1)).sum(axis=1), kind="stable")


_ORDER = _coarse_to_fine(SIZE)


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, coarse coefficients first."""
    out, half = vectors.copy(), 1
    while half < SIZE:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), SIZE)
        half *= 2
    return out[:, _ORDER]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every vector's nearest centroid, the smaller one on ties, and its squared distance."""
    kind = np.int64 if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT else object
    x, c = transform(vectors.astype(kind)), transform(centroids.astype(kind))
    everyone = np.arange(len(x))
    sums = np.zeros((len(x), len(c)), kind)
    for begin, end in zip(_STEPS, _STEPS[1:]):
        if begin:
            # The whole distance of the centroid that leads so far is what the others have to stay within.
            lead = sums.argmin(axis=1)
            limit = ((x - c[lead]) ** 2).sum(axis=1)
        for k in range(len(c)):
            left = np.flatnonzero(sums[:, k] <= limit) if begin else everyone
            sums[left, k] += ((x[left, begin:end] - c[k, begin:end]) ** 2).sum(axis=1)
    # A dropped centroid's sum already exceeds the least whole distance, so it is never the minimum.
    best = sums.argmin(axis=1)
    return best, sums[everyone, best] // SIZE


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def _sum_clusters(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and sum of the vectors nearest to each centroid: one row per centroid and task."""
    count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        vectors = _matrix(batch.column(0))
        best, _ = nearest(vectors, centroids)
        count += np.bincount(best, minlength=len(centroids))
        for k in np.unique(best):
            total[k] += vectors[best == k].sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
        ["cluster", "count", "total"],
    )


def _assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best, distance = nearest(_matrix(batch.column(1)), centroids)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(best.astype(np.int32)), pa.array(distance.astype(np.int64))], ["vec_id", "cluster", "distance"]
        )


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: components times 1024, rounded down, of the vectors that can be clustered."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    usable = (F.size("embedding") == SIZE) & F.forall(
        "embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < LARGEST // SCALE, F.lit(False))
    )
    return vectors.filter(usable).select("vec_id", x.alias("x"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster vectors of 64 components around ``clusters`` centroids in exact integer arithmetic.

    Reads ``vec_id`` and ``embedding``; other columns are ignored. Vectors that
    are null, have another length, or hold a component that is null, not finite
    or beyond 131,072 in size take no part. The first centroids are the vectors
    whose ``seed:vec_id`` has the smallest SHA-256 in hex; a vector without
    ``vec_id`` comes last there and is clustered like any other. Repeated rows
    count as often as they occur. With fewer vectors than ``clusters`` there
    are as many centroids as vectors.

    Returns per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of the centroid's components joined by
    commas). An empty table gives an empty result.

    Every round reads the vectors once and shuffles one sum per centroid and
    task; the driver holds the centroids alone.
    """
    spark = vectors.sparkSession
    with scratch_dir(spark, "clustering") as folder:
        whole = stored(whole_vectors(vectors), "whole-vectors", folder)
        rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        first = whole.orderBy(rank.asc_nulls_last(), "x").limit(clusters).collect()
        centroids = np.array([r["x"] for r in first], np.int64).reshape(-1, SIZE)
        for _ in range(rounds if len(first) else 0):
            sums = whole.select("x").mapInArrow(
                lambda batches, c=centroids: _sum_clusters(batches, c), "cluster int, count long, total array<long>"
            )
            sums = sums.select("cluster", "count", F.posexplode("total").alias("component", "total"))
            for r in sums.groupBy("cluster", "component").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).filter("count > 0").collect():
                centroids[r["cluster"], r["component"]] = r["total"] // r["count"]
        columns = whole.select("vec_id").schema.add("cluster", IntegerType()).add("distance", LongType())
        found = stored(whole.mapInArrow(lambda batches: _assign(batches, centroids), columns), "clustered-vectors")
    # One row per centroid.
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame(
        [(k, total, sum(sums.values()), digests[k]) for k, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

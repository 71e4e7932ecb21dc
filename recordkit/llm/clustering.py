"""Clusters of vectors around centroids, by exact integer products that are updated and never computed anew."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordkit.llm.storage import StoredVersions

# Squared distances of 64 components below this fit in 64 bits.
_TOO_LARGE = 1 << 27
_STATE = "vec_id long, vector array<int>, products array<long>, cluster int, distance long"


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down to a whole number.

    Only vectors with exactly ``size`` components, all finite, are returned. A component of 2^27 or more
    after scaling raises an error, as squared distances would no longer be exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    number = lambda x: F.floor(x * scale)
    checked = lambda x: F.when(F.abs(x) * scale < _TOO_LARGE, number(x)).otherwise(F.raise_error("a component is too large for exact distances"))
    return rows.where((F.size("embedding") == size) & finite).select("vec_id", F.transform("embedding", checked).cast("array<int>").alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` of moving them.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored, and :func:`whole_vectors`
    says which rows are kept. The first centroids are the vectors whose ids come first by the SHA-256 of
    ``seed:vec_id``; fewer vectors than clusters give fewer centroids, none an empty result. A round assigns
    every vector to the nearest centroid (ties: the smaller number) and moves each centroid that has
    vectors to their mean, rounded down. Repeated rows count as often as they occur; a row without an id
    is clustered but starts no centroid.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256``, a digest of the centroid's components as decimal numbers joined by commas.

    Every vector's product with every centroid is stored beside it. When centroids move, the products
    change by the vector times the components that moved, and only those are multiplied. Each round is a
    scan without a shuffle, followed by sums of one row per cluster and task.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, size, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)

    versions = StoredVersions()
    start = rows.select("*", F.lit([0] * len(centroids)).cast("array<long>").alias("products"))
    state = versions.store(_assign(start, np.zeros_like(centroids), centroids))
    for _ in range(rounds):
        moved = centroids.copy()
        sums = [F.sum(F.col("vector")[i]).alias(f"sum_{i}") for i in range(size)]
        for cluster, members, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
            moved[cluster] = [total // members for total in totals]
        state = versions.store(_assign(state, centroids, moved))
        centroids = moved

    inertia = dict(state.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    found = [(c, n, sum(inertia.values()), digest(centroids[c])) for c, n in inertia.items()]
    described = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _assign(state: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """Bring the products from the centroids ``before`` to those of ``now`` and choose the nearest."""
    change, squares = now - before, (now * now).sum(axis=1)
    moves = [(c, parts, change[c, parts]) for c in np.flatnonzero(change.any(axis=1)) for parts in [np.flatnonzero(change[c])]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(now):
                continue
            vectors = np.asarray(batch.column("vector").flatten()).reshape(len(batch), -1).astype(np.int64)
            products = np.array(batch.column("products").flatten()).reshape(len(batch), -1)
            for cluster, parts, by in moves:
                products[:, cluster] += vectors[:, parts] @ by
            distances = (vectors * vectors).sum(axis=1)[:, None] - 2 * products + squares
            nearest = distances.argmin(axis=1)
            ends = np.arange(0, products.size + 1, len(now), dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                "products": pa.ListArray.from_arrays(ends, products.ravel()),
                "cluster": nearest.astype(np.int32), "distance": distances[np.arange(len(batch)), nearest],
            })

    return state.select("vec_id", "vector", "products").mapInArrow(assign, _STATE)

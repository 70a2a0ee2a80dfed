"""Clusters of integer vectors around centroids, with exact arithmetic.

Every vector keeps its dot product with every centroid.  When centroids move, only
their components that changed add to the stored products, and the distance
``|x|^2 - 2 x.c + |c|^2`` to all centroids follows without going through the
vectors' other components.  All numbers are integers, so results do not depend on
how the vectors are dealt out.

Vectors lie in blocks, a row for each.  A round reads the blocks, updates their
products and writes them to a new folder together with the sums of each cluster;
the next centroids come from the sums alone.  The folder before is then removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.filters import broadcast
from tessera.session import remove_own, work_dir

SCALE = 1024
LARGEST = 1 << 27  # components beyond it are brought back to it, so that distances fit 64 bits
BLOCK_VECTORS = 4096
_BLOCKS = "ids array<long>, vectors binary, products binary, sums array<long>"
_LOW = (1 << 32) - 1


class Clusters(NamedTuple):
    """``blocks`` of assigned vectors, the centroids, and what is summed up for each cluster."""

    blocks: DataFrame
    centroids: np.ndarray
    inertia: list[int]


def _pack(dimensions: int):
    """Blocks of integer vectors, without products yet."""

    def rows(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(at, BLOCK_VECTORS)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                whole = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int32)
                yield pa.RecordBatch.from_pylist(
                    [{"ids": part.column(0).to_pylist(), "vectors": whole.tobytes(), "products": None, "sums": []}],
                    pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("products", pa.binary()), ("sums", pa.list_(pa.int64()))]),
                )

    return rows


def _distances(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * products + (centroids**2).sum(axis=1)


def _unpacked(batches, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    k, dimensions = centroids.shape
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            vectors = np.frombuffer(row["vectors"][0].as_buffer(), np.int32).reshape(-1, dimensions).astype(np.int64)
            stored = row["products"][0]
            products = np.frombuffer(stored.as_buffer(), np.int64) if stored.is_valid else np.zeros(len(vectors) * k, np.int64)
            yield row, vectors, products.reshape(-1, k)


def _moved(blocks: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """``blocks`` with the products and cluster sums for centroids that moved from ``before``."""
    shared = broadcast(blocks, (before, centroids))

    def rows(batches):
        before, centroids = shared.value
        for row, vectors, products in _unpacked(batches, centroids):
            products = products.copy()
            for number, change in enumerate(centroids - before):
                changed = np.flatnonzero(change)
                products[:, number] += vectors[:, changed] @ change[changed]
            distances = _distances(vectors, products, centroids)
            own = distances.argmin(axis=1)
            nearest = distances[np.arange(len(own)), own]
            sums = np.zeros((len(centroids), vectors.shape[1] + 3), np.int64)
            np.add.at(sums, own, np.column_stack((vectors, np.ones_like(own), nearest & _LOW, nearest >> 32)))
            columns = [row["ids"], row["vectors"], pa.array([products.tobytes()], pa.binary()), pa.array([sums.ravel().tolist()])]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "vectors", "products", "sums"])

    return blocks.mapInArrow(rows, _BLOCKS)


def _cluster_sums(blocks: DataFrame, k: int) -> list[list[int]]:
    """For each cluster the sums of its vectors' components, their number and their distances."""
    parts = blocks.select(F.posexplode("sums").alias("place", "part")).groupBy("place")
    found = parts.agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    totals = [int(row["total"]) for row in found]
    width = len(totals) // k
    return [totals[i * width : (i + 1) * width] for i in range(k)] if totals else []


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3) -> Clusters | None:
    """Assign ``vectors`` (vec_id, embedding) to ``k`` centroids that move ``rounds`` times.

    Components are multiplied by 1024 and rounded down.  The first centroids are the
    vectors whose ids have the smallest SHA-256 with ``seed``.  Vectors with another
    number of components, or with one that is null or not finite, are left out.
    Equal distances go to the smaller cluster number.  Repeated rows count each time.
    Fewer than ``k`` vectors give as many centroids as there are, and none give None.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    known = known.filter((F.size("embedding") == dimensions) & F.coalesce(finite, F.lit(False)))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = known.orderBy(draw, "embedding").limit(k).collect()
    if not first:
        return None
    centroids = np.clip(np.floor(SCALE * np.array([row["embedding"] for row in first])), -LARGEST, LARGEST).astype(np.int64)
    before = np.zeros_like(centroids)
    folder = work_dir(spark, "clusters")
    blocks = known.mapInArrow(_pack(dimensions), _BLOCKS)
    for number in range(rounds + 1):
        _moved(blocks, before, centroids).write.parquet(f"{folder}/{number}")
        blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/{number}")
        if number:
            remove_own(spark, f"{folder}/{number - 1}")
        sums = _cluster_sums(blocks, len(centroids))
        before, moved = centroids, centroids.copy()
        for i, (*components, n, _, _) in enumerate(sums):
            if n:
                moved[i] = [total // n for total in components]
        if number == rounds or (moved == centroids).all():
            break
        centroids = moved
    return Clusters(blocks, before, [low + (high << 32) for *_, low, high in sums])


def assigned(clusters: Clusters) -> DataFrame:
    """The cluster of every vector and the squared distance to its centroid."""
    shared = broadcast(clusters.blocks, clusters.centroids)

    def rows(batches):
        centroids = shared.value
        for row, vectors, products in _unpacked(batches, centroids):
            distances = _distances(vectors, products, centroids)
            own = distances.argmin(axis=1)
            columns = [row["ids"].flatten(), pa.array(own, pa.int32()), pa.array(distances[np.arange(len(own)), own])]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return clusters.blocks.mapInArrow(rows, "vec_id long, cluster int, distance long")


def embedding_clusters(spark, source: str) -> DataFrame:
    """Cluster of every embedding, how tight the clusters are, and a digest of their centroids.

    A sum of distances that passes 64 bits is null.
    """
    found = cluster(spark.read.parquet(f"{source}/embeddings.parquet"))
    summary = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if found is None:
        return spark.createDataFrame([], f"vec_id long, cluster int, distance long, {summary.split(', ', 1)[1]}")

    def fitting(total: int) -> int | None:
        return total if total < 1 << 63 else None

    figures = [
        (i, fitting(own), fitting(sum(found.inertia)), hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
        for i, (own, centroid) in enumerate(zip(found.inertia, found.centroids, strict=True))
    ]
    return assigned(found).join(F.broadcast(spark.createDataFrame(figures, summary)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

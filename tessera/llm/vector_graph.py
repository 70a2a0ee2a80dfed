"""Approximate nearest neighbours by robustly pruned directed graphs.

Distinct vectors are dealt out to shards, and each shard gets a graph of its own.
A vector's neighbours are proposed by a greedy search for it; pruning keeps a
neighbour only if no nearer one lies much closer to it, so the kept edges point in
diverse directions.  Queries search every shard with a beam, and the
best of all shards are merged.  The larger the table, the larger the shards, so that
their number grows more slowly than the table.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

SHARD_FACTOR = 20  # vectors of a shard for each unit of the square root of all vectors
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 48, 128
RELAXATION = 1.2
_BATCH = 256
_CONSIDERED = 96  # nearest proposals that pruning chooses from


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the vector of each row of ``a`` and those of ``b``."""
    apart = b - a[:, None]
    return np.einsum("ijk,ijk->ij", apart, apart)


def beam_search(vectors: np.ndarray, links: np.ndarray, entry: int, queries: np.ndarray, beam: int):
    """The ``beam`` nearest nodes found for each query, their squared distances, and the nodes passed."""
    n, rows = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, entry] = True
    found = np.full((n, beam), entry)
    distance = np.full((n, beam), np.inf, vectors.dtype)
    distance[:, 0] = _squared(queries, vectors[np.full((n, 1), entry)])[:, 0]
    done = np.isinf(distance)
    passed = []
    while not done.all():
        # Every query goes on from its nearest node that it has not left yet.
        at = np.argmax(~done, axis=1)
        active = ~done[rows, at]
        node = np.where(active, found[rows, at], -1)
        passed.append(node)
        done[rows, at] = True
        near = links[node]
        new = ~seen[rows[:, None], near] & active[:, None]
        seen[rows[:, None], near] |= active[:, None]
        far = np.where(new, _squared(queries, vectors[near]), np.inf).astype(np.float32)
        found, distance = np.hstack((found, near)), np.hstack((distance, far))
        done = np.hstack((done, ~new))
        best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
        found, distance, done = (np.take_along_axis(x, best, axis=1) for x in (found, distance, done))
    return found, distance, np.array(passed).T


def prune(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray, degree: int, relaxation: float) -> np.ndarray:
    """At most ``degree`` of the ``proposed`` neighbours of each node; -1 stands for none.

    Free places repeat the node itself, which leads nowhere.
    """
    proposed = np.sort(proposed, axis=1)
    usable = (proposed >= 0) & (proposed != nodes[:, None])
    usable[:, 1:] &= proposed[:, 1:] != proposed[:, :-1]
    distance = np.where(usable, _squared(vectors[nodes], vectors[proposed]), np.inf)
    order = np.argsort(distance, axis=1)[:, :_CONSIDERED]
    proposed, distance = (np.take_along_axis(x, order, axis=1) for x in (proposed, distance))
    near = vectors[proposed]
    norms = (near**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None] - 2 * (near @ near.transpose(0, 2, 1))
    alive, rows = np.isfinite(distance), np.arange(len(nodes))
    links = np.repeat(nodes[:, None], degree, axis=1)
    for i in range(degree):
        first = np.argmax(alive, axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        links[some, i] = proposed[some, first[some]]
        alive &= relaxation**2 * between[rows, first] > distance
        alive[rows, first] = False
    return links


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every vector, and the node where searches begin."""
    n, random = len(vectors), np.random.default_rng(7)
    entry = int(np.argmin(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1)))
    degree = min(DEGREE, max(n - 1, 1))
    links = random.integers(0, n, (n, degree))
    for relaxation in (1.0, RELAXATION):
        order = random.permutation(n)
        for at in range(0, n, _BATCH):
            nodes = order[at : at + _BATCH]
            near, _, passed = beam_search(vectors, links, entry, vectors[nodes], BUILD_BEAM)
            links[nodes] = prune(vectors, nodes, np.hstack((near, passed, links[nodes])), degree, relaxation)
            _link_back(vectors, links, nodes, relaxation)
    return links, entry


def _link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, relaxation: float) -> None:
    """Propose each node to the neighbours it has just got."""
    target, source = links[nodes].ravel(), np.repeat(nodes, links.shape[1])
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    owners, first, counts = np.unique(target, return_index=True, return_counts=True)
    # Neighbours with about as many proposals are pruned together.
    for width in (8, 64, len(nodes) * links.shape[1]):
        own = np.flatnonzero((counts > 0) & (counts <= width))
        for at in range(0, len(own), _BATCH):
            part = own[at : at + _BATCH]
            place = np.arange(counts[part].max())
            index = np.minimum(first[part][:, None] + place, len(source) - 1)
            offered = np.where(place < counts[part][:, None], source[index], -1)
            links[owners[part]] = prune(vectors, owners[part], np.hstack((links[owners[part]], offered)), links.shape[1], relaxation)
        counts[own] = 0


def _matrix(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    return np.array(pc.list_flatten(column), dtype).reshape(len(column), -1)


def _scaled(exact: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors brought to a length of at most about one, in single precision if the shortest can bear it."""
    largest = np.abs(exact).max(axis=1)
    scale = 1 / largest.max()
    return (exact * scale).astype(np.float32 if largest.min() * scale > 1e-4 else np.float64), scale


def _brought_near(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Far queries, moved towards the origin until squared distances to ``vectors`` keep their order's digits."""
    largest = np.maximum(np.abs(queries).max(axis=1, keepdims=True), 1e-300)
    return (queries * np.minimum(1, 100 / largest)).astype(vectors.dtype)


def usable(vector: str) -> Column:
    """Whether a vector is neither null, empty nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """A graph for each shard of ``vectors`` (vec_id, embedding), good for the ``k`` nearest.

    Equal vectors are one node with the ``k + 1`` smallest of their ids; no query
    can return more of them.  Vectors of different lengths get different shards.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    # Adding zero turns a negative zero into a plain one.
    known = vectors.filter(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("embedding")
    )
    ranked = known.withColumn("rank", F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)"))
    nodes = ranked.filter(F.col("rank") <= k + 1).groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = 1 + int(nodes.count() ** 0.5) // SHARD_FACTOR
    shard = F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("shard")

    def graph(rows: pa.Table) -> pa.Table:
        exact = _matrix(rows["embedding"], np.float64)
        links, entry = build_graph(_scaled(exact)[0])
        return pa.table(
            {
                "size": pa.array([exact.shape[1]], pa.int32()),
                "shard": [rows["shard"][0].as_py()],
                "entry": [entry],
                "vectors": [exact.tobytes()],
                "links": [links.astype(np.int32).tobytes()],
                "ids": [rows["ids"].to_pylist()],
            }
        )

    graphs = nodes.select(F.size("embedding").alias("size"), shard, "embedding", "ids").groupBy("size", "shard")
    return graphs.applyInArrow(graph, "size int, shard long, entry long, vectors binary, links binary, ids array<array<long>>").checkpoint()


def _nearest(row: dict, k: int, beam: int):
    """Searches the graph of one shard for batches of queries."""
    exact = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
    links = np.frombuffer(row["links"], np.int32).reshape(len(exact), -1)
    vectors, scale = _scaled(exact)

    def search(queries: list[int], asked: np.ndarray) -> list[tuple[int, int, float]]:
        found = []
        near, distance, _ = beam_search(vectors, links, row["entry"], _brought_near(asked * scale, vectors), beam)
        for query, vector, nodes in zip(queries, asked, (n[np.isfinite(d)] for n, d in zip(near, distance, strict=True)), strict=True):
            score = np.sqrt(((exact[nodes] - vector) ** 2).sum(axis=1)).tolist()
            best = sorted((s, i) for s, node in zip(score, nodes.tolist(), strict=True) for i in row["ids"][node] if i != query)
            found += [(query, i, s) for s, i in best[:k]]
        return found

    return search


def _searched(k: int, beam: int):
    """Answers of partitions in which the graph of each shard comes before its queries."""
    names = ["query_id", "vec_id", "score"]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.float64()), strict=True)))

    def rows(batches):
        search = None
        for batch in batches:
            graphs = np.flatnonzero(batch.column("query_id").is_null().to_numpy(zero_copy_only=False)).tolist()
            for first, end in itertools.pairwise([0, *graphs, batch.num_rows]):
                if first in graphs:
                    search = _nearest(batch.slice(first, 1).to_pylist()[0], k, beam)
                    first += 1
                for at in range(first, end, _BATCH):
                    part = batch.slice(at, min(_BATCH, end - at))
                    found = search(part.column("query_id").to_pylist(), _matrix(part.column("query"), np.float64))
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema)

    return rows


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest vectors found for each of ``queries`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance.  A
    query does not find its own id.  Ties go to the smaller vec_id.  Queries without an
    id find nothing.

    Queries travel to every shard, where they stream past its graph, which is loaded once.
    """
    asked = queries.filter(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("query_id"), F.transform("embedding", lambda x: x.cast("double")).alias("query"), F.size("embedding").alias("size")
    )
    shards = index.select("size", "shard")
    both = index.unionByName(asked.join(F.broadcast(shards), "size"), allowMissingColumns=True)
    placed = both.repartition("size", "shard").sortWithinPartitions("size", "shard", F.col("query_id").asc_nulls_first())
    of_shards = placed.mapInArrow(_searched(k, beam), "query_id long, vec_id long, score double")
    ranked = of_shards.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, source: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding")
    return search(build_index(vectors, 10), vectors.filter("vec_id % 100 = 0"), 10)

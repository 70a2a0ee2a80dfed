"""Ranked lexical search by blocked matrix products.

The terms of the searched items form a compact vocabulary; all other terms of a
document only count for its length.  Documents are tiles of impacts (how much a
term says about the document), items are tiles of term weights, and the product of
two tiles scores every item against every document of the tile.  Impacts and
weights are integers small enough for every partial sum to stay below 2 ** 53, so
products in double precision are exact, and the best documents, equal scores
included, do not depend on how the documents are dealt out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import broadcast
from tessera.session import work_dir

SET_BYTES = 4 << 20  # text of the items that one pass over the documents answers
BLOCK_ITEMS = 256
TILE_TERMS, TILE_DOCUMENTS = 4096, 512
_DIGIT_BITS = 20  # 2 ** 20 (a weight's digit) * 10 ** 6 (an impact) * 4096 terms < 2 ** 53
_PARTIAL_GROUPS = 1024
_STORED = "doc_id long, n_terms long, terms array<int>, counts array<int>"


class Items(NamedTuple):
    """Up to ``BLOCK_ITEMS`` items: a term of an item, its place in the vocabulary and its weight."""

    first: int
    size: int
    item: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def _terms(texts: pa.Array) -> Iterator[tuple[spans.Block, np.ndarray, np.ndarray]]:
    """Blocks of texts, the hashes of their terms, and where each text's terms begin."""
    for block in spans.blocks(texts, 1 << 19):
        lower = block._replace(data=spans.LOWER[block.data])
        words = spans.words(lower, spans.WORD_BYTES)
        yield block, spans.word_hashes(lower, words), words.rows


def _item_terms(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The sorted vocabulary, and for each text its terms' places there with their counts."""
    found = []
    for _, hashes, rows in _terms(pa.array(texts, pa.string())):
        found += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(rows, rows[1:], strict=False)]
    vocabulary = np.unique(np.concatenate([terms for terms, _ in found]))
    return vocabulary, [(np.searchsorted(vocabulary, terms), counts) for terms, counts in found]


def _count_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of every document in terms, and how often it has those of the vocabulary."""
    shared = broadcast(documents, vocabulary)

    def rows(batches):
        known_terms = shared.value
        for batch in batches:
            for block, hashes, bounds in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(known_terms, hashes), len(known_terms) - 1)
                known = known_terms[at] == hashes
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                keys, counts = np.unique(row[known] * len(known_terms) + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(bounds)) * len(known_terms)), pa.int32())
                terms, counts = pa.array(keys % len(known_terms), pa.int32()), pa.array(counts, pa.int32())
                columns = [
                    batch.column(0).slice(block.first, len(bounds) - 1),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(ends, terms),
                    pa.ListArray.from_arrays(ends, counts),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return documents.mapInArrow(rows, _STORED)


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns (item, score, no id, doc_id) of each item, in order."""
    found = found[:, np.lexsort((found[3], found[2], -found[1], found[0]))]
    place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, place < k]


def _scores(items: Items, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
    """Score of every item for every document of a tile, by products of dense tiles."""
    scores = np.zeros((items.size, documents), np.int64)
    present = np.intersect1d(items.term, terms)
    for at in range(0, len(present), TILE_TERMS):
        tile = present[at : at + TILE_TERMS]

        def within(places: np.ndarray, tile=tile) -> tuple[np.ndarray, np.ndarray]:
            column = np.minimum(np.searchsorted(tile, places), len(tile) - 1)
            own = np.flatnonzero(tile[column] == places)
            return own, column[own]

        own, column = within(terms)
        impact = np.zeros((len(tile), documents))
        impact[column, rows[own]] = impacts[own]
        own, column = within(items.term)
        weights = items.weight[own]
        for shift in range(0, int(weights.max()).bit_length(), _DIGIT_BITS):
            digits = np.zeros((items.size, len(tile)))
            digits[items.item[own], column] = weights >> shift & (1 << _DIGIT_BITS) - 1
            scores += (digits @ impact).astype(np.int64) << shift
    return scores


def _rank(stored: DataFrame, blocks: list[Items], documents: int, terms: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for each item."""
    shared = broadcast(stored, blocks)

    def rows(batches):
        blocks = shared.value
        best = [np.zeros((4, 0), np.int64) for _ in blocks]
        least = [np.ones((items.size, 1), np.int64) for items in blocks]  # score that a document must reach
        for batch in batches:
            for at in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(at, TILE_DOCUMENTS)
                ids, lengths, held, counts = tile.columns
                nameless = ids.is_null().to_numpy(zero_copy_only=False)
                ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
                sizes = held.value_lengths().to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(sizes)), sizes)
                held, counts = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (held, counts))
                long = np.array([75 + 25 * n * documents // terms for n in lengths.to_pylist()], np.int64)
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * long[row])
                for i, items in enumerate(blocks):
                    scores = _scores(items, row, held, impacts, len(sizes))
                    item, document = np.nonzero(scores >= least[i])
                    new = np.array([item, scores[item, document], nameless[document], ids[document]], np.int64)
                    best[i] = _best(np.hstack((best[i], new)), k)
                    numbers, first, n = np.unique(best[i][0], return_index=True, return_counts=True)
                    least[i][numbers[n == k], 0] = best[i][1, first[n == k] + k - 1]
        for items, (item, score, nameless, ids) in zip(blocks, best, strict=True):
            columns = [item + items.first, score, pa.array(ids, mask=nameless.astype(bool))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "score", "doc_id"])

    return stored.mapInArrow(rows, "item long, score long, doc_id long")


def _search_set(documents: DataFrame, items: list[Row], k: int) -> DataFrame | None:
    vocabulary, item_terms = _item_terms([row["text"] for row in items])
    if not len(vocabulary):
        return None
    spark = documents.sparkSession
    folder = work_dir(spark, "search")
    _count_terms(documents, vocabulary).write.parquet(folder)
    stored = spark.read.schema(_STORED).parquet(folder)
    n, terms = stored.filter("n_terms > 0").select(F.count("*"), F.sum("n_terms")).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n + 2)), np.int64)
    # As many rows as the vocabulary has terms, which the items' text bounds.
    for term, df in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    blocks = []
    for first in range(0, len(items), BLOCK_ITEMS):
        own = item_terms[first : first + BLOCK_ITEMS]
        item = np.repeat(np.arange(len(own)), [len(places) for places, _ in own])
        places, counts = (np.concatenate(x).astype(np.int64) for x in zip(*own, strict=True))
        if len(places):
            blocks.append(Items(first, len(own), item, places, weights[places] * counts))
    found = _rank(stored.filter("size(terms) > 0"), blocks, n, terms or 1, k)
    order = "ORDER BY score DESC, doc_id ASC NULLS LAST"
    # Every task has its own best, so many tasks are first merged group by group.
    found = found.withColumn("part", F.pmod(F.hash(F.spark_partition_id()), F.lit(_PARTIAL_GROUPS)))
    found = found.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY item, part {order})")).filter(F.col("rank") <= k)
    found = found.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY item {order})")).filter(F.col("rank") <= k)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(items)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def _item_sets(items: DataFrame) -> Iterator[list[Row]]:
    held, size = [], 0
    for row in items.toLocalIterator():
        held.append(row)
        size += len(row["text"])
        if size >= SET_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score.  Equal scores are ranked by
    ascending doc_id, documents without an id last.  A document that shares no term
    with an item is not returned for it.  Null and empty texts have no terms.  A repeated
    document ranks once for each of its rows, a repeated item once.  Where different
    texts share an item_id, each is ranked by itself.  Other columns are ignored.

    Items are answered in sets of some megabytes of text, with one pass over the
    documents for each set.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    answers = [_search_set(documents, held, k) for held in _item_sets(asked.filter("text IS NOT NULL").distinct())]
    none = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.unionByName, [a for a in answers if a is not None], none)


def benchmark_documents(spark, source: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet"))

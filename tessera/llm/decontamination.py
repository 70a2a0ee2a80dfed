"""Finds passages of benchmark items in training documents by winnowing.

Documents and items are cut into word 5-grams.  Of every 6 neighbouring 5-grams,
that is of every window of 10 words, the one with the smallest hash is kept as
a fingerprint.  A shared window therefore always shares a fingerprint.  Where a
document's fingerprint may be one of an item, the windows around it are compared
with the items' windows in a join.  Items of fewer than 10 words are one window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import bit_table, broadcast, may_contain, text_key

WINDOW = 10
GRAM = 5
FILTER_BITS = 23


def _hashed_words(block: spans.Block) -> tuple[np.ndarray, np.ndarray]:
    """Prefix hashes over the lower-cased words of a block, and the words of each row."""
    lower = block._replace(data=spans.LOWER[block.data])
    found = spans.words(lower, spans.WORD_BYTES)
    return spans.prefix_hashes(spans.word_hashes(lower, found)), found.rows


def _grams(sums: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    return spans.span_hashes(sums, starts, starts + n)


def _fingerprints(sums: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the 5-grams that winnowing keeps."""
    starts = spans.gram_starts(rows, GRAM)
    values = np.full(rows[-1], np.iinfo(np.uint64).max, np.uint64)
    values[starts] = _grams(sums, starts, GRAM)
    kept = spans.local_minima(values, WINDOW - GRAM + 1)
    return kept, values[kept]


def _item_rows(batches):
    """The windows of every item, and the hashes by which a document may be suspected."""
    for batch in batches:
        for block in spans.blocks(batch.column(1)):
            sums, rows = _hashed_words(block)
            kept, fingerprints = _fingerprints(sums, rows)
            for i in range(block.last - block.first):
                n = int(rows[i + 1] - rows[i])
                if n == 0:
                    continue
                size = min(n, WINDOW)
                windows = _grams(sums, np.arange(rows[i], rows[i + 1] - size + 1), size)
                marks = fingerprints[(kept >= rows[i]) & (kept < rows[i + 1])] if size == WINDOW else windows
                yield pa.record_batch(
                    [
                        batch.column(0).slice(block.first + i, 1),
                        pa.array([size], pa.int32()),
                        pa.array([spans.signed(windows)], pa.list_(pa.int64())),
                        pa.array([spans.signed(marks)], pa.list_(pa.int64())),
                    ],
                    ["item_id", "size", "windows", "marks"],
                )


def _suspects(sums: np.ndarray, rows: np.ndarray, sizes: list[int], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and sizes of all windows that may be an item's."""
    starts, widths = [], []
    for size in sizes:
        at = spans.gram_starts(rows, size)
        if size == WINDOW:
            kept, fingerprints = _fingerprints(sums, rows)
            marked = np.zeros(rows[-1] + WINDOW, np.int64)
            marked[kept[may_contain(table, FILTER_BITS, fingerprints)]] = 1
            before = np.concatenate(([0], np.cumsum(marked)))
            at = at[before[at + WINDOW - GRAM + 1] > before[at]]
        else:
            at = at[may_contain(table, FILTER_BITS, _grams(sums, at, size))]
        starts.append(at)
        widths.append(np.full(len(at), size))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *widths])


def _document_rows(sizes: list[int], table):
    def rows(batches):
        for batch in batches:
            for block in spans.blocks(batch.column(2)):
                sums, words = _hashed_words(block)
                starts, widths = _suspects(sums, words, sizes, table.value)
                row = np.searchsorted(words, starts, "right") - 1
                order = np.argsort(row, kind="stable")
                starts, widths, row = starts[order], widths[order], row[order]
                bounds = pa.array(np.searchsorted(row, np.arange(len(words))), pa.int32())
                windows = pa.StructArray.from_arrays(
                    [
                        pa.array(starts - words[row], pa.int32()),
                        pa.array(widths, pa.int32()),
                        pa.array(spans.signed(spans.span_hashes(sums, starts, starts + widths))),
                    ],
                    ["start", "size", "window"],
                )
                own = slice(block.first, block.last - block.first)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(own.start, own.stop),
                        batch.column(1).slice(own.start, own.stop),
                        pa.array(np.diff(words), pa.int64()),
                        pa.ListArray.from_arrays(bounds, windows),
                    ],
                    ["doc_id", "text_key", "n_words", "windows"],
                )

    return rows


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of every document belong to a passage of a benchmark item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored.  Words are runs of letters, digits and characters beyond ASCII, with
    A-Z lower-cased.  Returns one row per distinct (doc_id, text): doc_id,
    text_key, n_words, hit_words (their positions) and items (the ids, as sorted
    strings).  Null and empty texts have no words; items without words or id
    name nothing.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
        _item_rows, "item_id string, size int, windows array<long>, marks array<long>"
    )
    marks = items.select(F.explode("marks").alias("mark"))
    sizes = sorted(r["size"] for r in items.select("size").distinct().toLocalIterator())
    table = broadcast(docs, bit_table(marks, "mark", FILTER_BITS))
    passages = (
        items.select("item_id", "size", F.explode("windows").alias("window"))
        .groupBy("window", "size")
        .agg(F.collect_set("item_id").alias("items"))
    )
    suspects = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text")
        .mapInArrow(
            _document_rows(sizes, table),
            "doc_id long, text_key long, n_words long, windows array<struct<start:int,size:int,window:long>>",
        )
        .select("doc_id", "text_key", "n_words", F.explode_outer("windows").alias("at"))
        # Rows without a suspect get a key of their own, so that they spread over the join.
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "at.start",
            F.coalesce("at.size", F.lit(0)).alias("size"),
            F.coalesce("at.window", "text_key").alias("window"),
        )
    )
    hit = F.when(F.col("items").isNotNull(), F.expr("sequence(start, start + size - 1)"))
    return (
        suspects.join(passages, ["window", "size"], "left")
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(hit))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )


def benchmark_contamination(spark, source: str) -> DataFrame:
    """Words of each document that occur in a benchmark passage, and the items they come from."""
    found = find_contamination(
        spark.read.parquet(f"{source}/documents.parquet"), spark.read.parquet(f"{source}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )

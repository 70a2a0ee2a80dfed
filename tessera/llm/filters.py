"""Bounded bit tables of hashes, and count vectors summed over a whole table.

A bit table answers "may this hash be in the set?" without ever missing one.
Its size is fixed by a parameter, so it can be sent to every worker whatever
the set's size; a fuller table only lets more strangers pass, which the caller
then removes with a join.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 15  # bits in one bitmap of bitmap_construct_agg


def bit_table(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """Table of ``2 ** bits`` bits with those of the hashes in ``column`` set."""
    bit = F.col(column).bitwiseAND((1 << bits) - 1) + 1
    rows = (
        hashes.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap"))
        .toLocalIterator()
    )
    size = 1 << (_BUCKET_BITS - 3)
    table = np.zeros(max(1, (1 << bits) // 8 // size) * size, np.uint8)
    for row in rows:
        at = (row["bucket"] - 1) * size
        table[at : at + size] = np.frombuffer(row["bitmap"], np.uint8)
    return table


def may_contain(table: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    low = hashes.view(np.uint64) & np.uint64((1 << bits) - 1)
    return (table[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0


def broadcast(df: DataFrame, value) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(value)


def summed_counts(texts: DataFrame, size: int, count: Callable) -> np.ndarray:
    """Sum over all rows of the ``size`` counts that ``count`` gives for a batch.

    ``texts`` has one text column.  Each task adds up its own vector, and the
    vectors are added in a tree, so the driver receives a few of them only.
    """

    def per_task(batches):
        import pyarrow as pa

        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column(0))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

    vectors = texts.mapInArrow(per_task, "counts binary").rdd.map(lambda row: np.frombuffer(row[0], np.int64))
    return vectors.treeAggregate(np.zeros(size, np.int64), np.add, np.add, depth=3)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with as many underscores as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


_held: dict = {}


def held_by_worker(key, make: Callable):
    """What ``make`` gives, kept by the worker process until another key is asked for.

    Workers live on from task to task; of the large things they build, each holds one.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def text_key(column: str) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))

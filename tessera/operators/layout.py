"""Spatial file layout: Hilbert clustering and per-file envelopes.

Stock Spark records ``clusterBy`` for Parquet but does not move rows, so
clustering is explicit: a Hilbert index of each box centre (16 bits per
axis, clamped to a domain) drives one range shuffle and a sort within each
output partition.  Nearby features then share files and each file's
envelope stays small.

Envelopes are computed from the written files themselves
(``_metadata.file_path``), so they describe exactly what is on disk.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HILBERT_BITS = 16
KEY = "_hilbert"


def _grid(v: Column, lo: float, hi: float, n: int) -> Column:
    scaled = F.floor((v - F.lit(lo)) / F.lit(hi - lo) * F.lit(n))
    return F.least(F.greatest(scaled, F.lit(0)), F.lit(n - 1)).cast("long")


def _hilbert_table() -> list[int]:
    """Transition table of the Hilbert curve for 4 bits of x and y at a time.

    Entry ``state * 256 + a * 16 + b`` holds ``next_state << 8 | d``: the 8
    index bits ``d`` produced by the 4-bit chunks ``a`` (x) and ``b`` (y) in
    orientation ``state``, and the orientation for the next chunk.  An
    orientation is a swap of the axes (bit 0) and a reflection of both
    (bit 1); the two commute, so four states suffice.
    """
    table = [0] * 1024
    for state in range(4):
        swap, reflect = state & 1, state >> 1
        for a in range(16):
            for b in range(16):
                x, y = (15 - a, 15 - b) if reflect else (a, b)
                if swap:
                    x, y = y, x
                d = sw = rf = 0
                for j in (3, 2, 1, 0):
                    rx, ry = (x >> j) & 1, (y >> j) & 1
                    d = (d << 2) | ((3 * rx) ^ ry)
                    if ry == 0:
                        if rx == 1:
                            x, y, rf = 15 - x, 15 - y, rf ^ 1
                        x, y, sw = y, x, sw ^ 1
                table[state * 256 + a * 16 + b] = (((swap ^ sw) | ((reflect ^ rf) << 1)) << 8) | d
    return table


_HILBERT_TABLE = _hilbert_table()


def with_hilbert_key(
    df: DataFrame,
    x: Column,
    y: Column,
    domain: tuple[float, float, float, float],
    name: str = KEY,
) -> DataFrame:
    """Add ``name``: the Hilbert index of (x, y) on a 65536 x 65536 grid over ``domain``.

    Four projections each consume 4 bits per axis through a constant
    transition table, so the generated code stays small.  Coordinates are
    clamped to the domain; rows with a null or NaN coordinate get -1.
    """
    x0, y0, x1, y1 = domain
    n = 1 << HILBERT_BITS
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    table = F.array(*[F.lit(v) for v in _HILBERT_TABLE])
    out = df.withColumns(
        {
            "_hx": F.when(ok, _grid(x, x0, x1, n)).otherwise(F.lit(0).cast("long")),
            "_hy": F.when(ok, _grid(y, y0, y1, n)).otherwise(F.lit(0).cast("long")),
            "_hd": F.lit(0).cast("long"),
            "_hs": F.lit(0).cast("long"),
            "_hok": ok,
        }
    )
    for shift in (12, 8, 4, 0):
        a = F.shiftright(F.col("_hx"), shift).bitwiseAND(F.lit(15))
        b = F.shiftright(F.col("_hy"), shift).bitwiseAND(F.lit(15))
        entry = F.get(table, (F.col("_hs") * 256 + a * 16 + b).cast("int"))
        out = out.withColumn("_he", entry).withColumns(
            {
                "_hd": F.shiftleft(F.col("_hd"), 8).bitwiseOR(F.col("_he").bitwiseAND(F.lit(255))),
                "_hs": F.shiftright(F.col("_he"), 8).cast("long"),
            }
        )
    out = out.withColumn(name, F.when(F.col("_hok"), F.col("_hd")).otherwise(F.lit(-1)))
    return out.drop("_hx", "_hy", "_hd", "_hs", "_he", "_hok")


def box_centre(prefix: str = "") -> tuple[Column, Column]:
    cx = (F.col(f"{prefix}xmin") + F.col(f"{prefix}xmax")) / 2
    cy = (F.col(f"{prefix}ymin") + F.col(f"{prefix}ymax")) / 2
    return cx, cy


def cluster_spatially(df: DataFrame, n_files: int, domain) -> DataFrame:
    """Range-partition on the Hilbert key of the box centre into ``n_files``.

    Features of one cell of the curve are split by their boxes, and those with equal
    boxes by a hash of their ids, so a crowded cell fills several files.
    """
    cx, cy = box_centre()
    keyed = with_hilbert_key(df, cx, cy, domain).withColumn("_spread", F.xxhash64("id", "version"))
    order = [KEY, "xmin", "ymin", "_spread"]
    return keyed.repartitionByRange(max(1, n_files), *order).sortWithinPartitions(*order).drop(KEY, "_spread")


def files_for(rows: int, rows_per_file: int | None = None) -> int:
    """Number of output files: at least 2,000 rows and at most 250,000 per file.

    Small tables still get up to 64 files so file skipping has something to
    skip; large tables get files of a bounded size.
    """
    if rows_per_file is None:
        rows_per_file = max(2_000, min(250_000, rows // 64 or 1))
    return max(1, math.ceil(rows / rows_per_file))


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def file_envelopes(stored: DataFrame) -> DataFrame:
    """One row per data file with rows: its box extent and row count.

    ``stored`` must be a direct file scan.  Spark's min ignores NaN unless all
    values are NaN and max returns NaN when any value is NaN.
    """
    return stored.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min("xmin").alias("xmin"),
        F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"),
        F.max("ymax").alias("ymax"),
        F.count(F.lit(1)).alias("row_count"),
    )

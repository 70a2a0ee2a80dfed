"""Spatial candidate join on a multi-level grid.

Spark has no spatial join; a bare range predicate plans as a nested loop.
This operator turns box overlap into an equi-join:

* Each row gets a level ``L`` so that its extent fits in one cell of size
  ``cell * 2**L``; it then covers at most 2 x 2 cells at that level.  Small
  features (points, footprints) stay at fine levels and large polygons go
  to coarse ones, so no row is copied into many cells.
* A row is also emitted at the coarser levels used by the other side, one to
  four cells each.  A pair meets at ``max(level_a, level_b)``, where both
  sides are present.
* A pair that meets in several cells is kept only in the cell holding the
  lower-left corner of the two boxes' intersection, so no distinct-shuffle
  is needed.

The join keys are ``(level, cx, cy)``; hot cells (a dense city) spread over
many fine cells, and AQE's skew-join handling splits any cell that is still
too large.  The result holds every pair whose extents overlap, edges
included, exactly once per pair of input rows.  Exact geometric refinement
is left to the caller.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVEL = 24


def level_of(x0: Column, y0: Column, x1: Column, y1: Column, cell: float) -> Column:
    """Grid level whose cell size is at least the extent's larger side."""
    size = F.greatest(x1 - x0, y1 - y0)
    lvl = F.ceil(F.log2(size / F.lit(cell)))
    return F.when(size <= cell, F.lit(0)).otherwise(F.least(lvl, F.lit(MAX_LEVEL))).cast("int")


def present_levels(df: DataFrame, box: list[str], cell: float) -> list[int]:
    """Distinct grid levels of a side (at most ``MAX_LEVEL + 1`` values)."""
    x0, y0, x1, y1 = (F.col(c) for c in box)
    lv = level_of(x0, y0, x1, y1, cell).alias("lvl")
    rows = df.where(_finite_box(box)).select(lv).distinct().collect()
    return sorted(r["lvl"] for r in rows) or [0]


def _finite_box(box: list[str]) -> Column:
    cond = F.lit(True)
    for c in box:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def _assign(true_level: Column, levels: list[int]) -> Column:
    """Largest listed level not above the true level (smallest listed if none)."""
    out = F.lit(levels[0])
    for lv in levels[1:]:
        out = F.when(true_level >= lv, F.lit(lv)).otherwise(out)
    return out


def _emit(df: DataFrame, box: list[str], cell: float, own: list[int], other: list[int], tag: str):
    x0, y0, x1, y1 = (F.col(c) for c in box)
    lvl = f"_{tag}_lvl"
    df = df.where(_finite_box(box)).withColumn(lvl, _assign(level_of(x0, y0, x1, y1, cell), own))
    coarser = sorted(set(other) | set(own))
    levels = F.filter(
        F.array(*[F.lit(v) for v in coarser]),
        lambda v: (v == F.col(lvl)) | ((v > F.col(lvl)) & v.isin(*other)),
    )
    size = F.pow(F.lit(2.0), F.col("_lv")) * F.lit(cell)
    out = (
        df.withColumn("_lv", F.explode(levels))
        .withColumn("_cx", F.explode(F.sequence(F.floor(x0 / size), F.floor(x1 / size))))
        .withColumn("_cy", F.explode(F.sequence(F.floor(y0 / size), F.floor(y1 / size))))
    )
    return out, lvl


def grid_join(
    left: DataFrame,
    right: DataFrame,
    left_box: list[str],
    right_box: list[str],
    cell: float = 0.01,
    left_levels: list[int] | None = None,
    right_levels: list[int] | None = None,
) -> DataFrame:
    """All pairs of rows whose extents overlap, each pair once.

    ``left_box``/``right_box`` name each side's ``xmin, ymin, xmax, ymax``
    columns; the two sides must not share column names.  Rows with a null or
    NaN extent match nothing.  ``*_levels`` may be given when known (points
    are always level 0) to skip a small scan that finds them.
    """
    if left_levels is None:
        left_levels = present_levels(left, left_box, cell)
    if right_levels is None:
        right_levels = present_levels(right, right_box, cell)
    le, llvl = _emit(left, left_box, cell, left_levels, right_levels, "l")
    re_, rlvl = _emit(right, right_box, cell, right_levels, left_levels, "r")
    re_ = re_.withColumnRenamed("_lv", "_rlv").withColumnRenamed("_cx", "_rcx").withColumnRenamed(
        "_cy", "_rcy"
    )
    lx0, ly0, lx1, ly1 = (le[c] for c in left_box)
    rx0, ry0, rx1, ry1 = (re_[c] for c in right_box)
    size = F.pow(F.lit(2.0), le["_lv"]) * F.lit(cell)
    cond = (
        (le["_lv"] == re_["_rlv"])
        & (le["_cx"] == re_["_rcx"])
        & (le["_cy"] == re_["_rcy"])
        & (le["_lv"] == F.greatest(le[llvl], re_[rlvl]))
        & (lx1 >= rx0)
        & (lx0 <= rx1)
        & (ly1 >= ry0)
        & (ly0 <= ry1)
        & (F.floor(F.greatest(lx0, rx0) / size) == le["_cx"])
        & (F.floor(F.greatest(ly0, ry0) / size) == le["_cy"])
    )
    joined = le.join(re_, cond, "inner")
    return joined.drop("_lv", "_cx", "_cy", "_rlv", "_rcx", "_rcy", llvl, rlvl)


def distance_pairs(
    left: DataFrame,
    right: DataFrame,
    left_xy: list[str],
    right_xy: list[str],
    radius: float,
    keys: list[tuple[str, str]] = (),
) -> DataFrame:
    """Pairs of points at most ``radius`` apart (Euclidean), via a grid of that size.

    The left side is keyed by its own cell; the right side is copied into the
    3 x 3 block of cells around its own, so every close pair shares a key
    exactly once.  ``keys`` adds equality columns (left, right) to the join.
    Adds ``distance``.
    """
    if radius <= 0 or not math.isfinite(radius):
        raise ValueError("radius must be a positive number")
    cell = radius * (1 + 1e-9)
    lx, ly = (F.col(c) for c in left_xy)
    rx, ry = (F.col(c) for c in right_xy)
    offs = F.array(F.lit(-1), F.lit(0), F.lit(1))
    le = left.where(lx.isNotNull() & ly.isNotNull() & ~F.isnan(lx) & ~F.isnan(ly)).select(
        "*",
        F.floor(lx / cell).alias("_cx"),
        F.floor(ly / cell).alias("_cy"),
    )
    re_ = (
        right.where(rx.isNotNull() & ry.isNotNull() & ~F.isnan(rx) & ~F.isnan(ry))
        .withColumn("_rcx", F.explode(F.transform(offs, lambda o: F.floor(rx / cell) + o)))
        .withColumn("_rcy", F.explode(F.transform(offs, lambda o: F.floor(ry / cell) + o)))
    )
    dist = F.hypot(le[left_xy[0]] - re_[right_xy[0]], le[left_xy[1]] - re_[right_xy[1]])
    cond = (le["_cx"] == re_["_rcx"]) & (le["_cy"] == re_["_rcy"])
    for lk, rk in keys:
        cond = cond & (le[lk] == re_[rk])
    # The copies outgrow what Spark expects of them, so they must not be broadcast.
    joined = le.join(re_.hint("merge"), cond, "inner")
    return joined.where(dist <= radius).withColumn("distance", dist).drop(
        "_cx", "_cy", "_rcx", "_rcy"
    )

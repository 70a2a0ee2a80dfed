"""Groups of points that chains of close points connect, without listing all close pairs.

Points fall into square cells whose diagonal is the linking distance, so all points
of a cell are linked and one of them stands for it.  Neighbouring cells are linked by
their outermost points first.  Neighbours that are still unconnected then are searched for
close points box by box.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.spatial_join import distance_pairs

_DIRECTIONS = 8
_COMPARED = 10_000  # pairs of points that two boxes may have to be compared one by one
_MOST_HALVINGS = 40


def with_cells(points: DataFrame, eps: float) -> DataFrame:
    """Add the cell (``cx``, ``cy``) of each point; points of one cell are at most ``eps`` apart."""
    side = eps / math.sqrt(2) * (1 - 1e-9)
    return points.withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)})


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def close_groups(pairs: DataFrame, members: DataFrame, eps: float) -> DataFrame:
    """The ``pairs`` (``head``, ``other``) of groups that have points at most ``eps`` apart.

    ``members`` has the points (``x``, ``y``) of each ``head``.  Groups with many points are
    divided into ever smaller boxes.  Boxes out of reach are dropped, and two boxes that are
    close as a whole settle their pair, so points are compared only where few are left.
    """
    points = members.join(pairs.select("head").union(pairs.select("other")).distinct(), "head", "left_semi").distinct().checkpoint()
    found, waiting = None, pairs
    for level in range(_MOST_HALVINGS + 1):
        box = {c: F.floor(F.col(c) * 2**level / eps).alias(f"box_{c}") for c in "xy"}
        placed = points.select("head", "x", "y", *box.values())
        ends = [f(c).alias(f"{name}_{c}") for c in "xy" for name, f in (("low", F.min), ("high", F.max))]
        boxes = placed.groupBy("head", "box_x", "box_y").agg(F.count("*").alias("n"), *ends)
        for side, head in (("a_", "head"), ("b_", "other")):
            own = _renamed(boxes, side)
            inside = F.col(head) == F.col(f"{side}head")
            for c in "xy" if level else "":
                inside &= F.col(f"{side}within_{c}") == F.shiftright(f"{side}box_{c}", 1)
            waiting = waiting.join(own, inside)
        gaps = [F.greatest(F.lit(0.0), F.col(f"b_low_{c}") - F.col(f"a_high_{c}"), F.col(f"a_low_{c}") - F.col(f"b_high_{c}")) for c in "xy"]
        spans = [F.greatest(F.col(f"b_high_{c}") - F.col(f"a_low_{c}"), F.col(f"a_high_{c}") - F.col(f"b_low_{c}")) for c in "xy"]
        few = (F.col("a_n") * F.col("b_n") <= _COMPARED) | F.lit(level == _MOST_HALVINGS)
        near = waiting.where(F.hypot(*gaps) <= eps * (1 + 1e-12)).withColumns({"few": few, "sure": F.hypot(*spans) <= eps * (1 - 1e-12)})
        near = near.select("head", "other", "few", "sure", *[f"{s}box_{c}" for s in ("a_", "b_") for c in "xy"]).checkpoint()
        compared = near.where("few AND NOT sure")
        for side, head in (("a_", "head"), ("b_", "other")):
            own = _renamed(placed, f"{side}p_")
            same = [F.col(head) == F.col(f"{side}p_head"), *[F.col(f"{side}box_{c}") == F.col(f"{side}p_box_{c}") for c in "xy"]]
            compared = compared.join(own, same)
        compared = compared.where(F.hypot(F.col("a_p_x") - F.col("b_p_x"), F.col("a_p_y") - F.col("b_p_y")) <= eps)
        settled = near.where("sure").select("head", "other").union(compared.select("head", "other")).distinct()
        found = (settled if found is None else found.union(settled)).checkpoint()
        within = [F.col(f"{s}box_{c}").alias(f"{s}within_{c}") for s in ("a_", "b_") for c in "xy"]
        waiting = near.where("NOT few AND NOT sure").join(found, ["head", "other"], "left_anti").select("head", "other", *within)
        if waiting.isEmpty():
            break
    return found.distinct()


def unlinked_neighbours(placed: DataFrame, cell: list[str]) -> DataFrame:
    """Pairs ``head``, ``other`` of cells within reach of each other that differ in ``component``."""
    around = F.array(*[F.lit(i) for i in range(-2, 3)])
    moved = placed.withColumn("dx", F.explode(around)).withColumn("dy", F.explode(around))
    moved = moved.withColumns({"cx": F.col("cx") + F.col("dx"), "cy": F.col("cy") + F.col("dy")}).drop("dx", "dy")
    other = moved.select(*cell, F.col("head").alias("other"), F.col("component").alias("other_component"))
    # The copies outgrow what Spark expects of them, so they must not be broadcast.
    return placed.join(other.hint("merge"), cell).where("component < other_component").select("head", "other")


def linked_points(points: DataFrame, eps: float, keys: tuple[str, ...] = ()) -> DataFrame:
    """``id`` and ``component``: the smallest id that steps of at most ``eps`` reach from each point.

    ``points`` has one row per ``id`` with finite ``x`` and ``y``.  Only points
    equal in all ``keys`` (not null) are linked.
    """
    cell = [*keys, "cx", "cy"]
    points = with_cells(points.select("id", "x", "y", *keys), eps)
    outermost = [
        F.max_by(F.struct("x", "y"), F.col("x") * math.cos(angle) + F.col("y") * math.sin(angle))
        for angle in (2 * math.pi * (i + 0.5) / _DIRECTIONS for i in range(_DIRECTIONS))
    ]
    cells = points.groupBy(*cell).agg(F.min("id").alias("head"), F.array_distinct(F.array(*outermost)).alias("ends")).checkpoint()
    ends = cells.select("head", *keys, F.explode("ends").alias("end")).select("head", *keys, "end.x", "end.y")
    pairs = distance_pairs(
        _renamed(ends, "a_"), _renamed(ends, "b_"), ["a_x", "a_y"], ["b_x", "b_y"], eps, keys=[(f"a_{k}", f"b_{k}") for k in keys]
    )
    links = pairs.where("a_head < b_head").select("a_head", "b_head").distinct().checkpoint()
    parts = connected_components(links).select(F.col("node").alias("head"), "component")
    placed = cells.drop("ends").join(parts, "head", "left").withColumn("component", F.coalesce("component", "head"))

    apart = unlinked_neighbours(placed, cell)
    members = points.join(cells.drop("ends"), cell).select("head", "x", "y")
    late = close_groups(apart, members, eps).select(F.col("head").alias("a_head"), F.col("other").alias("b_head"))
    parts = connected_components(links.unionByName(late)).select(F.col("node").alias("head"), "component")
    heads = cells.drop("ends").join(parts, "head", "left").withColumn("component", F.coalesce("component", "head"))
    return points.join(heads, cell).select("id", "component")


def density_clusters(points: DataFrame, eps: float, min_points: int) -> DataFrame:
    """``id``, ``is_core`` and ``cluster_id`` of every point (one row per ``id``, with ``x`` and ``y``).

    A point with at least ``min_points`` points within ``eps``, itself included,
    is core.  A cell with that many points is core as a whole, so neighbours are
    counted only for points of thinner cells.
    """
    cells = with_cells(points.select("id", "x", "y"), eps)
    sizes = cells.groupBy("cx", "cy").agg(F.count("*").alias("in_cell"))
    points = cells.join(sizes, ["cx", "cy"]).select("id", "x", "y", "in_cell").checkpoint()
    thin = points.where(F.col("in_cell") < min_points).select("id", "x", "y")

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        return distance_pairs(_renamed(left, "a_"), _renamed(right, "b_"), ["a_x", "a_y"], ["b_x", "b_y"], eps)

    counts = near(points.drop("in_cell"), thin).groupBy(F.col("b_id").alias("id")).agg(F.count("*").alias("n"))
    points = points.join(counts, "id", "left")
    is_core = (F.col("in_cell") >= min_points) | F.coalesce(F.col("n") >= min_points, F.lit(False))
    points = points.select("id", "x", "y", is_core.alias("is_core")).checkpoint()
    cores, others = points.where("is_core").drop("is_core"), points.where("NOT is_core").drop("is_core")
    clusters = linked_points(cores, eps).checkpoint()
    nearest = near(cores, others).groupBy("b_id").agg(F.min_by("a_id", F.struct("distance", "a_id")).alias("core"))
    border = nearest.join(clusters, F.col("core") == clusters["id"]).select(F.col("b_id").alias("id"), "component")
    return points.join(clusters.unionByName(border), "id", "left").select(
        "id", "is_core", F.col("component").alias("cluster_id")
    )

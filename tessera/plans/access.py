"""How many buildings have each kind of amenity close by."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import point_xy, raw, with_geom
from tessera.plans.spatial import _areas, _box_centre_points, points_in_areas
from tessera.session import ensure_checkpoint_dir

# Cells per radius.  Whole cells within reach of an amenity need no distance test.
_CELLS = 4


def _offsets() -> list[tuple[int, int, bool]]:
    """Cells that a circle around a point of cell (0, 0) can reach, and whether it always covers them."""
    reach = range(-_CELLS - 1, _CELLS + 2)
    return [
        (dx, dy, math.hypot(abs(dx) + 1, abs(dy) + 1) <= _CELLS * (1 - 1e-9))
        for dx in reach
        for dy in reach
        if math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0)) <= _CELLS * (1 + 1e-9)
    ]


def open_amenities(places: DataFrame, category: str = "basic_category") -> DataFrame:
    """Distinct ``category``, ``x`` and ``y`` of places that are not closed for good."""
    x, y = point_xy(F.col("g"))
    closed = F.lower(F.trim("operating_status")).eqNullSafe("permanently_closed")
    rows = with_geom(places.where(~closed).select(F.lower(F.trim(category)).alias("category"), "geometry"))
    rows = rows.select("category", x.alias("x"), y.alias("y"))
    return rows.where("category != '' AND x IS NOT NULL AND y IS NOT NULL").distinct()


def within_reach(points: DataFrame, amenities: DataFrame, radius: float) -> DataFrame:
    """``points`` (``p_x``, ``p_y`` and more) with each ``category`` of amenity within ``radius``; rows may repeat.

    Categories are settled for whole cells first.  Only points of cells on the
    rim of every amenity's circle are compared with single amenities.
    """
    ensure_checkpoint_dir(points.sparkSession)
    side = radius / _CELLS
    columns = [*points.columns, "category"]
    located = points.withColumns({"cx": F.floor(F.col("p_x") / side), "cy": F.floor(F.col("p_y") / side)}).checkpoint()
    amenities = amenities.withColumns({"ax": F.floor(F.col("x") / side), "ay": F.floor(F.col("y") / side)}).checkpoint()

    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(sure).alias("sure")) for dx, dy, sure in _offsets()])
    reached = amenities.select("category", "ax", "ay").distinct().withColumn("o", F.explode(offsets))
    reached = reached.select(
        "category", "ax", "ay", (F.col("ax") + F.col("o.dx")).alias("cx"), (F.col("ay") + F.col("o.dy")).alias("cy"), "o.sure"
    ).join(located.select("cx", "cy").distinct(), ["cx", "cy"], "left_semi")
    covered = reached.where("sure").select("category", "cx", "cy").distinct()
    rim = reached.where("NOT sure").drop("sure").join(covered, ["category", "cx", "cy"], "left_anti")
    single = (
        rim.join(located, ["cx", "cy"])
        .join(amenities, ["category", "ax", "ay"])
        .where(F.hypot(F.col("p_x") - F.col("x"), F.col("p_y") - F.col("y")) <= radius)
    )
    return located.join(covered, ["cx", "cy"]).select(columns).unionByName(single.select(columns))


def amenity_access(buildings: DataFrame, places: DataFrame, localities: DataFrame, radius: float) -> DataFrame:
    """Per locality and category: its buildings, and those with such an amenity within ``radius``."""
    ensure_checkpoint_dir(buildings.sparkSession)
    located = points_in_areas(_box_centre_points(buildings).distinct(), _areas(localities), "a_g")
    located = located.select("a_id", "p_id", "p_x", "p_y").checkpoint()
    amenities = open_amenities(places).checkpoint()
    served = within_reach(located, amenities, radius).groupBy("a_id", "category").agg(F.countDistinct("p_id").alias("served"))
    totals = located.groupBy("a_id").agg(F.countDistinct("p_id").alias("buildings"))
    # One row holds all categories, so every locality meets each of them without a join of rows by rows.
    categories = amenities.agg(F.collect_set("category").alias("categories"))
    wanted = localities.select(F.col("id").alias("a_id")).crossJoin(F.broadcast(categories))
    wanted = wanted.select("a_id", F.explode("categories").alias("category"))
    return (
        wanted.join(totals, "a_id", "left")
        .join(served, ["a_id", "category"], "left")
        .select(F.col("a_id").alias("area_id"), "category", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("buildings", "served")])
    )


def amenity_access_by_locality(spark: SparkSession, source: str, radius: float = 0.01) -> DataFrame:
    """Buildings of each locality that have each kind of amenity close by, to find underserved towns."""
    localities = raw(spark, source, "division_areas").where("class = 'land' AND subtype = 'locality'")
    return amenity_access(raw(spark, source, "buildings"), raw(spark, source, "places"), localities, radius)

"""Cuts one country's map out of the published tables by its real boundary."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.common import union_all, with_geom
from tessera.plans.publish import refresh, skipping_scan
from tessera.plans.spatial import features_meeting_areas, with_extent
from tessera.schemas import TABLES
from tessera.session import configure, ensure_checkpoint_dir, work_dir
from tessera.sources.published import read_stored

# Stored boxes are rounded and can miss their geometry by this much.
BOX_TOLERANCE = 1e-5


def country_boundary(spark: SparkSession, target: str, country: str) -> DataFrame:
    """The decoded land areas (``a_g``) of a country in the published areas, with their extents."""
    areas = read_stored(spark, target, "division_areas").where("class = 'land' AND subtype = 'country'")
    areas = areas.where(F.upper("country") == country.upper())
    return with_extent(with_geom(areas.select("geometry"), "a_g").select("a_g"), "a_g", "a_")


def extract_tables(spark: SparkSession, target: str, country: str, folder: str, tables=TABLES) -> DataFrame:
    """Write the rows of published tables that meet a country's land, one table each in ``folder``.

    Only files whose recorded extent meets the boundary's are opened, and those
    the manifest does not list.  Returns ``table_name``, ``id`` and ``version`` of
    all extracted rows.  A country without an area gives empty tables.
    """
    configure(spark)
    ensure_checkpoint_dir(spark)
    boundary = country_boundary(spark, target, country).checkpoint()
    sides = [("a_x0", F.min, -1), ("a_y0", F.min, -1), ("a_x1", F.max, 1), ("a_y1", F.max, 1)]
    extent = boundary.agg(*[pick(side) for side, pick, _ in sides]).first()
    window = tuple(
        -sign * math.inf if value is None else value + sign * BOX_TOLERANCE for value, (*_, sign) in zip(extent, sides, strict=True)
    )
    found = []
    for table in tables:
        near = skipping_scan(spark, target, table, window)
        # Whether a row meets the boundary follows from its geometry alone.
        shape = F.sha2("geometry", 256)
        shapes = with_geom(near.select(shape.alias("b_shape"), "geometry"), "b_g").drop("geometry")
        meeting = features_meeting_areas(with_extent(shapes, "b_g", "b_"), boundary).select("b_shape").distinct()
        near.join(meeting, shape == F.col("b_shape"), "left_semi").write.parquet(f"{folder}/{table}")
        stored = spark.read.schema(near.schema).parquet(f"{folder}/{table}")
        found.append(stored.select(F.lit(table).alias("table_name"), "id", "version"))
    return union_all(found)


def extract_country(spark: SparkSession, source: str, country: str = "XR") -> DataFrame:
    """Publish the map tables of ``source``, then extract one country from them."""
    target = work_dir(spark, "maps")
    refresh(spark, source, target)
    return extract_tables(spark, target, country, work_dir(spark, "extract"))

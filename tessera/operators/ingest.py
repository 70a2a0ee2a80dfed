"""Ingest: from raw feature rows to the published shape.

One narrow stage, no shuffle: the box test is plain comparisons on the
nested ``bbox`` fields, which Spark pushes into the Parquet scan, so row
groups outside the region are skipped before any geometry is touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.contracts import enforce
from tessera.schemas import DEFAULT_REGION, SPECS, SRID
from tessera.session import configure
from tessera.sources.features import read_table

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


def box_overlaps(
    x0: Column, y0: Column, x1: Column, y1: Column, rect: tuple[float, float, float, float]
) -> Column:
    """Box (x0, y0, x1, y1) overlaps ``rect``; edges count, nulls fail.

    Spark orders NaN above every number, so a NaN maximum passes and a NaN
    minimum fails; wrapped boxes (x0 > x1) are tested as stored.
    """
    rx0, ry0, rx1, ry1 = (F.lit(float(v)) for v in rect)
    return (x1 >= rx0) & (x0 <= rx1) & (y1 >= ry0) & (y0 <= ry1)


def bbox_overlap_filter(df: DataFrame, rect=DEFAULT_REGION, bbox: str = "bbox") -> DataFrame:
    """Keep rows whose nested box overlaps ``rect`` (compared as doubles)."""
    b = [F.col(f"{bbox}.{f}").cast("double") for f in BOX_FIELDS]
    return df.where(box_overlaps(*b, rect))


def flat_box_filter(df: DataFrame, rect=DEFAULT_REGION) -> DataFrame:
    """Keep rows whose flat ``xmin..ymax`` columns overlap ``rect``."""
    return df.where(box_overlaps(*(F.col(f) for f in BOX_FIELDS), rect))


def project_except(df: DataFrame, *names: str) -> DataFrame:
    """All columns in source order except ``names``; a missing name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[c for c in df.columns if c not in names])


def wkb_to_geometry(wkb: Column, srid: int = SRID) -> Column:
    """Typed geometry with ``srid`` from WKB bytes (no reprojection)."""
    return F.st_setsrid(F.st_geomfromwkb(wkb), srid)


def flatten_bbox(bbox: str = "bbox") -> list[Column]:
    """The four box fields widened exactly to double, as top-level columns."""
    return [F.col(f"{bbox}.{f}").cast("double").alias(f) for f in BOX_FIELDS]


def normalize_features(df: DataFrame, region=DEFAULT_REGION, srid: int = SRID) -> DataFrame:
    """Region filter, then attributes, typed geometry and flat box, in that order."""
    kept = bbox_overlap_filter(df, region)
    attrs = project_except(kept, "geometry", "bbox").columns
    return kept.select(
        *attrs, wkb_to_geometry(F.col("geometry"), srid).alias("geometry"), *flatten_bbox()
    )


def ingest(
    spark: SparkSession,
    source: str,
    table: str,
    region=DEFAULT_REGION,
    srid: int = SRID,
    release: str | None = None,
) -> DataFrame:
    """Rows of one published table, as the region filter and reshaping define them."""
    configure(spark)
    spec = SPECS[table]
    raw = read_table(spark, source, table, release)
    return enforce(normalize_features(raw, region, srid), spec)


def ingest_places(spark: SparkSession, source: str, **kw) -> DataFrame:
    return ingest(spark, source, "places", **kw)


def ingest_buildings(spark: SparkSession, source: str, **kw) -> DataFrame:
    return ingest(spark, source, "buildings", **kw)


def ingest_water(spark: SparkSession, source: str, **kw) -> DataFrame:
    return ingest(spark, source, "water", **kw)


def ingest_division_areas(spark: SparkSession, source: str, **kw) -> DataFrame:
    return ingest(spark, source, "division_areas", **kw)


def geometry_wkb(df: DataFrame, column: str = "geometry") -> Column:
    """WKB bytes of a geometry column, whether typed or already binary."""
    dtype = df.schema[column].dataType.simpleString()
    return F.st_asbinary(F.col(column)) if dtype.startswith("geometry") else F.col(column)

"""Per-feature jobs: box lifting, geometry decoding and measures, cleaned values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.text import name_key
from tessera.operators import ingest as I
from tessera.plans.common import geom_literal, latest_rows, published, raw, with_geom
from tessera.plans.publish import refresh, skipping_scan
from tessera.schemas import DEFAULT_REGION, SRID
from tessera.session import work_dir
from tessera.sources.published import from_storage


# Reference SQL (DuckDB dialect) over the raw tables registered as views.
FLATTEN_BBOX_SQL = """
SELECT id, version,
       CAST(bbox.xmin AS DOUBLE) AS xmin, CAST(bbox.ymin AS DOUBLE) AS ymin,
       CAST(bbox.xmax AS DOUBLE) AS xmax, CAST(bbox.ymax AS DOUBLE) AS ymax
FROM places
"""

BBOX_OVERLAP_FILTER_SQL = """
SELECT id, version,
       CAST(bbox.xmin AS DOUBLE) AS xmin, CAST(bbox.ymin AS DOUBLE) AS ymin,
       CAST(bbox.xmax AS DOUBLE) AS xmax, CAST(bbox.ymax AS DOUBLE) AS ymax
FROM buildings
WHERE CAST(bbox.xmax AS DOUBLE) >= -10 AND CAST(bbox.xmin AS DOUBLE) <= 30
  AND CAST(bbox.ymax AS DOUBLE) >= 35 AND CAST(bbox.ymin AS DOUBLE) <= 65
"""


def flatten_bbox(spark: SparkSession, source: str) -> DataFrame:
    """Every place with its four box fields as top-level doubles (no filter)."""
    return raw(spark, source, "places").select("id", "version", *I.flatten_bbox())


def bbox_overlap_filter(spark: SparkSession, source: str, rect=DEFAULT_REGION) -> DataFrame:
    """Buildings whose stored nested box overlaps ``rect``, box widened to double."""
    df = I.bbox_overlap_filter(raw(spark, source, "buildings"), rect)
    return df.select("id", "version", *I.flatten_bbox())


def wkb_to_geometry(spark: SparkSession, source: str) -> DataFrame:
    """Decode each water feature's WKB: kind, readability, SRID, size and exact extent."""
    df = with_geom(raw(spark, source, "water"))
    g = F.col("g")
    typed = I.wkb_to_geometry(F.col("geometry"), SRID)
    ext = [G.col(f("g")) for f in (G.xmin, G.ymin, G.xmax, G.ymax)]
    return df.select(
        "id",
        g["kind"].alias("geometry_type"),
        g["readable"].alias("readable"),
        F.when(g["readable"], F.st_srid(typed)).alias("srid"),
        F.when(g["readable"], g["num_points"]).alias("num_points"),
        ext[0].alias("gxmin"),
        ext[1].alias("gymin"),
        ext[2].alias("gxmax"),
        ext[3].alias("gymax"),
    )


def building_footprint_area(spark: SparkSession, source: str) -> DataFrame:
    """Planar footprint area of every building row (holes out, parts summed)."""
    df = with_geom(raw(spark, source, "buildings"))
    return df.select("id", "version", G.col(G.area("g")).alias("area"))


def division_area_stats(spark: SparkSession, source: str) -> DataFrame:
    """Shape description of each administrative area."""
    df = with_geom(raw(spark, source, "division_areas"))
    g = F.col("g")
    parts, holes, verts = (G.col(c) for c in G.counts("g"))
    ok = F.coalesce(g["readable"], F.lit(False))
    b = [F.col(f"bbox.{f}").cast("double") for f in I.BOX_FIELDS]
    return df.select(
        "id",
        "subtype",
        "class",
        F.when(ok, parts).alias("parts"),
        F.when(ok, holes).alias("holes"),
        F.when(ok, verts).alias("vertices"),
        F.when(ok, F.coalesce(G.col(G.area("g")), F.lit(0.0))).alias("area"),
        ((b[2] - b[0]) * (b[3] - b[1])).alias("box_area"),
    )


def water_length_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Total planar length of linear water per class (latest row of each id)."""
    df = with_geom(raw(spark, source, "water"))
    lines = df.where((F.col("g.kind") == "LineString") & F.col("g.readable"))
    lines = latest_rows(lines.select("id", "version", "class", "g"))
    return lines.groupBy("class").agg(
        F.count(F.lit(1)).alias("features"),
        F.sum(G.col(G.length("g"))).alias("total_length"),
    )


def _clean_list(col: Column, entry) -> Column:
    cleaned = F.filter(F.transform(col, entry), lambda v: v.isNotNull() & (v != ""))
    distinct = F.array_distinct(cleaned)
    return F.when(F.size(distinct) > 0, distinct)


def _trimmed(v: Column) -> Column:
    return F.regexp_replace(v, r"(?U)^\s+|\s+$", "")


def contact_list_cleanup(spark: SparkSession, source: str) -> DataFrame:
    """Trimmed, lower-cased, de-duplicated web sites and e-mails; digit-only phones."""
    df = raw(spark, source, "places")

    def text(v: Column) -> Column:
        return F.lower(_trimmed(v))

    def phone(v: Column) -> Column:
        t = _trimmed(v)
        digits = F.regexp_replace(t, "[^0-9]", "")
        return F.when(digits == "", F.lit(None)).otherwise(
            F.when(t.startswith("+"), F.concat(F.lit("+"), digits)).otherwise(digits)
        )

    return df.select(
        "id",
        "version",
        _clean_list(F.col("websites"), text).alias("websites"),
        _clean_list(F.col("emails"), text).alias("emails"),
        _clean_list(F.col("phones"), phone).alias("phones"),
    )


def place_name_normalize(spark: SparkSession, source: str) -> DataFrame:
    """Each place's primary name with its case-, form- and spacing-free key."""
    df = raw(spark, source, "places")
    return df.select(
        "id", "version", F.col("names.primary").alias("name"), name_key(F.col("names.primary")).alias("name_key")
    )


# Default query shape of ``intersects_filter``: the square x 0..10, y 45..55.
DEFAULT_QUERY_RING = [(0.0, 45.0), (10.0, 45.0), (10.0, 55.0), (0.0, 55.0)]


def intersects(df: DataFrame, query: str, query_box, tolerance: float = 1e-5) -> DataFrame:
    """Rows of a published-shape table whose geometry intersects ``query``.

    The flat box narrows the search first (widened by ``tolerance``, since
    float boxes can miss the exact extent slightly); the exact planar test
    then runs on the decoded geometry.
    """
    x0, y0, x1, y1 = query_box
    widened = (x0 - tolerance, y0 - tolerance, x1 + tolerance, y1 + tolerance)
    cand = I.flat_box_filter(df, widened)
    cand = with_geom(cand).withColumn("_q", F.expr(query))
    return cand.where(G.col(G.intersects("g", "_q"))).drop("g", "_q")


def intersecting_features(spark: SparkSession, target: str, table: str, ring, tolerance: float = 1e-5) -> DataFrame:
    """Features of a published table that meet the polygon ``ring``, from the files that can hold any."""
    xs, ys = zip(*ring, strict=True)
    box = (min(xs), min(ys), max(xs), max(ys))
    widened = (box[0] - tolerance, box[1] - tolerance, box[2] + tolerance, box[3] + tolerance)
    near = from_storage(skipping_scan(spark, target, table, widened), table)
    return intersects(near, geom_literal("Polygon", [ring]), box, tolerance)


def intersects_filter(spark: SparkSession, source: str, ring=DEFAULT_QUERY_RING) -> DataFrame:
    """Published water features whose geometry really meets the query polygon."""
    target = work_dir(spark, "intersects")
    refresh(spark, source, target, tables=("water",))
    return intersecting_features(spark, target, "water", ring).select("id", "version")

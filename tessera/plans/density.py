"""Grids, tiles, statistics and samples over the map tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ingest import BOX_FIELDS
from tessera.plans.common import TABLE_NAMES, published, raw, union_all
from tessera.plans.spatial import latest_place_points


def _centre(df: DataFrame) -> DataFrame:
    b = [F.col(f"bbox.{f}").cast("double") for f in BOX_FIELDS]
    ok = F.lit(True)
    for c in b:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return df.where(ok).select("id", ((b[0] + b[2]) / 2).alias("cx"), ((b[1] + b[3]) / 2).alias("cy"))


SPATIAL_GRID_DENSITY_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, CAST(floor((CAST(bbox.xmin AS DOUBLE) + CAST(bbox.xmax AS DOUBLE)) / 2) AS INTEGER) AS cell_x,
       CAST(floor((CAST(bbox.ymin AS DOUBLE) + CAST(bbox.ymax AS DOUBLE)) / 2) AS INTEGER) AS cell_y,
       count(DISTINCT id) AS features
FROM {t}
WHERE bbox.xmin IS NOT NULL AND bbox.ymin IS NOT NULL AND bbox.xmax IS NOT NULL AND bbox.ymax IS NOT NULL
  AND NOT isnan(bbox.xmin) AND NOT isnan(bbox.ymin) AND NOT isnan(bbox.xmax) AND NOT isnan(bbox.ymax)
GROUP BY 1, 2, 3"""
    for t in TABLE_NAMES
)


def spatial_grid_density(spark: SparkSession, source: str) -> DataFrame:
    """Distinct features per one-degree cell of their box centre, per table."""
    frames = []
    for table in TABLE_NAMES:
        c = _centre(raw(spark, source, table))
        frames.append(
            c.groupBy(F.floor("cx").cast("int").alias("cell_x"), F.floor("cy").cast("int").alias("cell_y"))
            .agg(F.countDistinct("id").alias("features"))
            .select(F.lit(table).alias("table_name"), "cell_x", "cell_y", "features")
        )
    return union_all(frames)


def top_dense_cells(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """The densest 0.01-degree cells of buildings (a top-k report)."""
    c = _centre(raw(spark, source, "buildings"))
    cells = c.groupBy(
        F.floor(F.col("cx") * 100).alias("cell_x"), F.floor(F.col("cy") * 100).alias("cell_y")
    ).agg(F.countDistinct("id").alias("buildings"))
    w = Window.orderBy(F.desc("buildings"), "cell_x", "cell_y")
    ranked = cells.orderBy(F.desc("buildings"), "cell_x", "cell_y").limit(top)
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("cell_x").cast("long"),
        F.col("cell_y").cast("long"),
        "buildings",
    )


MERCATOR_LAT_LIMIT = 85.0511287798


def web_tile_index(spark: SparkSession, source: str, zoom: int = 12) -> DataFrame:
    """Published places per web-map tile at ``zoom``."""
    pts = latest_place_points(published(spark, source, "places"))
    n = 2**zoom
    lat = F.radians("p_y")
    tx = F.floor((F.col("p_x") + 180) / 360 * n)
    ty = F.floor((1 - F.ln(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2 * n)

    def clamp(c):
        return F.least(F.greatest(c, F.lit(0)), F.lit(n - 1)).cast("int")

    tiles = pts.where(F.abs("p_y") <= MERCATOR_LAT_LIMIT).select(
        "p_id", clamp(tx).alias("tile_x"), clamp(ty).alias("tile_y")
    )
    return tiles.groupBy("tile_x", "tile_y").agg(F.countDistinct("p_id").alias("places")).select(
        F.lit(zoom).alias("z"), "tile_x", "tile_y", "places"
    )


# Standard geohash alphabet (base 32 without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash(x, y, precision: int = 7):
    """Geohash text of (x, y): bits alternate longitude then latitude; midpoints go up."""
    bits = 5 * precision
    nx = (bits + 1) // 2
    ny = bits // 2
    # cell index along each axis; a value on a midpoint takes the upper half
    ix = F.least(F.floor((x + 180) / 360 * (2**nx)), F.lit(2**nx - 1)).cast("long")
    iy = F.least(F.floor((y + 90) / 180 * (2**ny)), F.lit(2**ny - 1)).cast("long")
    chars = []
    xi, yi = nx, ny
    take_x = True
    for _ in range(precision):
        code = F.lit(0).cast("long")
        for _ in range(5):
            if take_x:
                xi -= 1
                bit = F.shiftright(ix, xi).bitwiseAND(F.lit(1))
            else:
                yi -= 1
                bit = F.shiftright(iy, yi).bitwiseAND(F.lit(1))
            code = code * 2 + bit
            take_x = not take_x
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), 1))
    return F.concat(*chars)


def geohash_index(spark: SparkSession, source: str, precision: int = 7) -> DataFrame:
    """Geohash cell of each place's latest point."""
    pts = latest_place_points(raw(spark, source, "places"))
    inside = pts.where(F.col("p_x").between(-180, 180) & F.col("p_y").between(-90, 90))
    return inside.select(F.col("p_id").alias("id"), geohash(F.col("p_x"), F.col("p_y"), precision).alias("geohash"))


BUILDING_HEIGHT_STATS_SQL = """
SELECT class, count(*) AS buildings,
       count(CASE WHEN NOT isnan(height) THEN height END) AS with_height,
       min(CASE WHEN NOT isnan(height) THEN height END) AS lowest,
       max(CASE WHEN NOT isnan(height) THEN height END) AS highest,
       avg(CASE WHEN NOT isnan(height) THEN height END) AS mean_height
FROM buildings GROUP BY class
"""

BRAND_PRESENCE_SQL = """
SELECT brand.wikidata AS wikidata, upper(trim(addresses[1].country)) AS country, count(DISTINCT id) AS places
FROM places WHERE brand.wikidata IS NOT NULL GROUP BY 1, 2
"""

TOP_DENSE_CELLS_SQL = """
WITH c AS (
  SELECT id, floor((CAST(bbox.xmin AS DOUBLE) + CAST(bbox.xmax AS DOUBLE)) / 2 * 100) AS cx,
             floor((CAST(bbox.ymin AS DOUBLE) + CAST(bbox.ymax AS DOUBLE)) / 2 * 100) AS cy
  FROM buildings
  WHERE bbox.xmin IS NOT NULL AND bbox.ymin IS NOT NULL AND bbox.xmax IS NOT NULL AND bbox.ymax IS NOT NULL
    AND NOT isnan(bbox.xmin) AND NOT isnan(bbox.ymin) AND NOT isnan(bbox.xmax) AND NOT isnan(bbox.ymax)
), g AS (SELECT CAST(cx AS BIGINT) AS cell_x, CAST(cy AS BIGINT) AS cell_y, count(DISTINCT id) AS buildings FROM c GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY buildings DESC, cell_x, cell_y) AS INTEGER) AS rank, cell_x, cell_y, buildings
FROM g ORDER BY buildings DESC, cell_x, cell_y LIMIT 20
"""


def building_height_stats_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Rows, rows with a height, and lowest, highest and mean height per building class."""
    b = raw(spark, source, "buildings")
    h = F.when(F.col("height").isNotNull() & ~F.isnan("height"), F.col("height"))
    return b.groupBy("class").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count(h).alias("with_height"),
        F.min(h).alias("lowest"),
        F.max(h).alias("highest"),
        F.avg(h).alias("mean_height"),
    )


def approx_distinct_places_per_cell(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct place ids per one-degree cell (HyperLogLog++, about 1% error)."""
    p = published(spark, source, "places")
    return p.groupBy(
        F.floor("xmin").cast("int").alias("cell_x"), F.floor("ymin").cast("int").alias("cell_y")
    ).agg(F.approx_count_distinct("id", 0.01).cast("double").alias("approx_places"))


def approx_height_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Median and 90th percentile building height per subtype, rank error at most 1%."""
    b = raw(spark, source, "buildings").where(F.col("height").isNotNull() & ~F.isnan("height"))
    q = F.percentile_approx("height", [0.5, 0.9], 1000)
    return b.groupBy("subtype").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "subtype", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def stratified_feature_sample(spark: SparkSession, source: str, size: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``size`` distinct buildings per subtype, uniformly, reproducible by ``seed``.

    Each distinct (subtype, id) gets a hash-based pseudo-random rank; the
    lowest ``size`` ranks per stratum are kept.  A hash of the id and seed
    is uniform and independent of row order, so the draw is repeatable.
    """
    pairs = raw(spark, source, "buildings").select("id", "subtype").distinct()
    key = F.xxhash64(F.col("id"), F.lit(seed))
    w = Window.partitionBy("subtype").orderBy(key, "id")
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= size).select("id", "subtype")


def brand_presence_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Distinct places per brand and first-address country."""
    p = raw(spark, source, "places").where(F.col("brand.wikidata").isNotNull())
    country = F.upper(F.trim(F.get(F.col("addresses"), 0)["country"]))
    return p.groupBy(F.col("brand.wikidata").alias("wikidata"), country.alias("country")).agg(
        F.countDistinct("id").alias("places")
    )

"""Helpers shared by the jobs: table reads, decoded geometry, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import wkb
from tessera.operators.ingest import ingest
from tessera.session import configure
from tessera.sources.features import read_table

TABLE_NAMES = ("places", "buildings", "water", "division_areas")


def raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A source table exactly as delivered."""
    configure(spark)
    return read_table(spark, source, table)


def published(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The rows a published map table holds (region filter and reshaping applied)."""
    return ingest(spark, source, table)


def with_geom(df: DataFrame, name: str = "g", column: str = "geometry") -> DataFrame:
    """Add the decoded geometry struct of a WKB or typed geometry column."""
    dtype = df.schema[column].dataType.simpleString()
    src = F.st_asbinary(F.col(column)) if dtype.startswith("geometry") else F.col(column)
    decoded = df.withColumn(name, wkb.decode(src))
    return decoded.withColumn(name, F.expr(G.with_edges(f"`{name}`")))


def point_xy(g: Column) -> tuple[Column, Column]:
    """(x, y) of a readable, non-empty Point, else nulls."""
    ok = F.coalesce(g["readable"] & ~g["empty"] & (g["kind"] == "Point"), F.lit(False))
    return F.when(ok, F.get(g["xs"], 0)), F.when(ok, F.get(g["ys"], 0))


def latest_rows(df: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per id: its highest-version row (ties broken arbitrarily)."""
    cols = df.columns
    best = df.groupBy(id_col).agg(
        F.max_by(F.struct(*cols), F.coalesce(F.col("version"), F.lit(-(2**31)))).alias("r")
    )
    return best.select("r.*")


def geom_literal(kind: str, rings: list[list[tuple[float, float]]]) -> str:
    """SQL text of a decoded-geometry struct for a Point, LineString or single Polygon."""
    xs: list[float] = []
    ys: list[float] = []
    meta = []
    for k, ring in enumerate(rings):
        pts = list(ring)
        if kind == "Polygon" and pts and pts[0] != pts[-1]:
            pts.append(pts[0])
        meta.append((kind == "Polygon" and k > 0, len(xs), len(pts)))
        xs.extend(float(p[0]) for p in pts)
        ys.extend(float(p[1]) for p in pts)

    def arr(values: list[float]) -> str:
        return "array(" + ", ".join(f"{v!r}D" for v in values) + ")"

    ring_sql = ", ".join(
        f"named_struct('part', 0, 'hole', {str(h).lower()}, 'start', {s}, 'len', {n})" for h, s, n in meta
    )
    struct = (
        f"named_struct('kind', '{kind}', 'readable', true, 'big_endian', false, "
        f"'num_points', {len(xs)}, 'empty', {str(not xs).lower()}, 'unclosed', false, "
        f"'xs', {arr(xs)}, 'ys', {arr(ys)}, 'rings', array({ring_sql}))"
    )
    return G.with_edges(f"({struct})")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

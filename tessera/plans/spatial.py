"""Spatial joins between map tables and user searches.

All joins follow one pattern: a grid equi-join on extents
(``tessera.operators.spatial_join``) produces candidate pairs, and an exact
planar test on decoded geometry (``tessera.functions.geometry``) keeps the
real ones.  Nearest-neighbour searches widen their radius round by round
and only carry unresolved rows into the next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.overlap import shared_areas
from tessera.functions.text import name_key
from tessera.operators.box_tree import box_tree, count_met, met_features
from tessera.operators.ingest import BOX_FIELDS
from tessera.operators.spatial_join import distance_pairs, grid_join, present_levels
from tessera.plans.common import latest_rows, point_xy, published, raw, union_all, with_geom
from tessera.session import ensure_checkpoint_dir, work_dir

# Grid cell of candidate joins, in degrees.  Footprints and points sit at
# level 0; larger shapes are placed on coarser levels automatically.
CELL = 0.02
# The same for joins of points with footprints, of which a larger cell holds too many.
SMALL_CELL = 0.0005

_FLAT_BOX = [f"bbox.{f}" for f in BOX_FIELDS]


def with_extent(df: DataFrame, g: str, prefix: str) -> DataFrame:
    """Add ``<prefix>x0..y1``: the exact extent of decoded geometry ``g`` (usable rows only)."""
    ok = G.col(G.usable(g))
    return df.where(ok).select(
        "*",
        G.col(G.xmin(g)).alias(f"{prefix}x0"),
        G.col(G.ymin(g)).alias(f"{prefix}y0"),
        G.col(G.xmax(g)).alias(f"{prefix}x1"),
        G.col(G.ymax(g)).alias(f"{prefix}y1"),
    )


def _box_levels(df: DataFrame, cell: float = CELL) -> list[int]:
    """Grid levels of a raw table, estimated from its stored box (no decoding)."""
    flat = df.select(*[F.col(f"bbox.{f}").cast("double").alias(f) for f in BOX_FIELDS])
    return present_levels(flat, list(BOX_FIELDS), cell)


def place_points(places: DataFrame, prefix: str = "p_") -> DataFrame:
    """Distinct (id, x, y) of every place row with a readable, non-empty point."""
    d = with_geom(places.select("id", "geometry"))
    x, y = point_xy(F.col("g"))
    pts = d.select(F.col("id").alias(f"{prefix}id"), x.alias(f"{prefix}x"), y.alias(f"{prefix}y"))
    return pts.where(F.col(f"{prefix}x").isNotNull() & F.col(f"{prefix}y").isNotNull()).distinct()


def latest_place_points(places: DataFrame, prefix: str = "p_", extra: tuple[str, ...] = ()) -> DataFrame:
    """One point per place id: that of its highest-version row, when readable."""
    cols = ["id", "version", "geometry", *extra]
    best = latest_rows(places.select(*cols))
    d = with_geom(best)
    x, y = point_xy(F.col("g"))
    out = d.select(
        F.col("id").alias(f"{prefix}id"),
        x.alias(f"{prefix}x"),
        y.alias(f"{prefix}y"),
        *[F.col(c).alias(f"{prefix}{c.replace('.', '_')}") for c in extra],
    )
    return out.where(F.col(f"{prefix}x").isNotNull() & F.col(f"{prefix}y").isNotNull())


def _point_box(prefix: str) -> list[str]:
    return [f"{prefix}x", f"{prefix}y", f"{prefix}x", f"{prefix}y"]


def _as_point_box(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(
        "*",
        F.col(f"{prefix}x").alias(f"{prefix}x0"),
        F.col(f"{prefix}y").alias(f"{prefix}y0"),
        F.col(f"{prefix}x").alias(f"{prefix}x1"),
        F.col(f"{prefix}y").alias(f"{prefix}y1"),
    )


def _ext(prefix: str) -> list[str]:
    return [f"{prefix}x0", f"{prefix}y0", f"{prefix}x1", f"{prefix}y1"]


def points_in_areas(
    points: DataFrame, areas: DataFrame, area_geom: str, cell: float = CELL, area_levels: list[int] | None = None
) -> DataFrame:
    """Pairs of points (``p_x``, ``p_y``) and areas (extent ``a_x0..``) where the area covers the point.

    Areas join as horizontal strips, so a pair carries and tests only the edges
    near the point's height.  The result has no area geometry or extent.
    """
    if area_levels is None:
        area_levels = present_levels(areas, _ext("a_"), cell)
    cut = _cut_into_strips(areas, area_geom, 32)
    pairs = grid_join(_as_point_box(points, "p_"), cut, _ext("p_"), _ext("a_"), cell, left_levels=[0], right_levels=area_levels)
    own = (F.col("p_y") < F.col("a_y1")) | F.col("a_strip.last")
    hits = pairs.where(own & G.col(G.covers_point("a_strip.part_g", "p_x", "p_y")))
    return hits.drop("a_strip", *_ext("a_"), *_ext("p_"))


def _cut_into_strips(areas: DataFrame, area_geom: str, edges_each: int) -> DataFrame:
    """A row for each strip of the areas, with the strip's extent and without the whole geometry."""
    kept = [c for c in areas.columns if c not in (area_geom, *_ext("a_"))]
    cut = areas.select(*kept, "a_x0", "a_x1", F.explode(G.col(G.strips(area_geom, "a_y0", "a_y1", edges_each))).alias("a_strip"))
    return cut.withColumns({"a_y0": F.col("a_strip.low"), "a_y1": F.col("a_strip.high")})


def features_meeting_areas(
    features: DataFrame, areas: DataFrame, cell: float = CELL, feature_levels: list[int] | None = None
) -> DataFrame:
    """Pairs of features (``b_g``, extent ``b_x0..``) and areas (``a_g``, ``a_x0..``) that intersect.

    Areas join as horizontal strips, so a feature is tested against the edges near it
    only.  That suits large areas; small ones are cheaper to test whole.  A pair that meets in several strips occurs as often.  The result has no
    geometry and no extents.
    """
    # Features can reach several strips, so strips are larger than for points.
    cut = _cut_into_strips(areas, "a_g", 256)
    pairs = grid_join(features, cut, _ext("b_"), _ext("a_"), cell, left_levels=feature_levels)
    return pairs.where(G.col(G.meets_strip("b_g", "a_strip"))).drop("a_strip", "b_g", *_ext("a_"), *_ext("b_"))


def _areas(df: DataFrame, id_col: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded areas with extent, id as ``a_id`` and planar area as ``a_area``."""
    d = with_geom(df.select(id_col, "geometry", *keep), "a_g")
    d = with_extent(d, "a_g", "a_")
    return d.select(
        F.col(id_col).alias("a_id"),
        *[F.col(k).alias(f"a_{k}") for k in keep],
        "a_g",
        G.col(G.area("a_g")).alias("a_area"),
        *_ext("a_"),
    )


# ---------------------------------------------------------------- searches

# Whether what is left of an area's outline meets a point or a shape.
MEETS_POINT = G.outline_covers_point("solid", "edges", "p_x", "p_y")
MEETS_SHAPE = G.meets_outline("b_g", "solid", "edges")


def _count_ids(areas: DataFrame, features: DataFrame, feature_id: str, box: list[str], meets: str) -> DataFrame:
    """``a_id`` and ``met``: in how many different ids' features each area meets at least one."""
    features = features.where(F.col(feature_id).isNotNull())
    repeated = features.groupBy(feature_id).count().where("count > 1").select(feature_id).checkpoint()
    single = count_met(box_tree(features.join(repeated, feature_id, "left_anti"), box), areas, "a_g", "a_id", meets)
    if repeated.isEmpty():
        return single
    # Ids with several shapes may be met by more than one of them.
    others = met_features(box_tree(features.join(repeated, feature_id, "left_semi"), box), areas, "a_g", ["a_id"], meets)
    counts = others.groupBy("a_id").agg(F.countDistinct(feature_id).alias("met"))
    return single.unionByName(counts).groupBy("a_id").agg(F.sum("met").alias("met"))


def _per_search(areas: DataFrame, counts: DataFrame, name: str) -> DataFrame:
    rows = areas.select("query_id").join(counts, areas["query_id"] == counts["a_id"], "left")
    return rows.select("query_id", F.coalesce("met", F.lit(0)).cast("long").alias(name))


def search_area_hits(spark: SparkSession, source: str) -> DataFrame:
    """Distinct places in or on each user search area (0 when none)."""
    searches = raw(spark, source, "search_areas")
    ensure_checkpoint_dir(spark)
    points = place_points(raw(spark, source, "places"))
    counts = _count_ids(_areas(searches.withColumnRenamed("query_id", "id")), points, "p_id", _point_box("p_"), MEETS_POINT)
    return _per_search(searches, counts, "places")


def _features(df: DataFrame, prefix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    d = with_geom(df.select("id", "geometry", *keep), f"{prefix}g")
    d = with_extent(d, f"{prefix}g", prefix)
    return d.select(
        F.col("id").alias(f"{prefix}id"),
        *[F.col(k).alias(f"{prefix}{k}") for k in keep],
        f"{prefix}g",
        *_ext(prefix),
    )


def search_area_buildings(spark: SparkSession, source: str) -> DataFrame:
    """Distinct buildings whose footprint meets each user search area (0 when none)."""
    searches = raw(spark, source, "search_areas")
    ensure_checkpoint_dir(spark)
    buildings = _features(raw(spark, source, "buildings").select("id", "geometry").distinct(), "b_")
    counts = _count_ids(_areas(searches.withColumnRenamed("query_id", "id")), buildings, "b_id", _ext("b_"), MEETS_SHAPE)
    return _per_search(searches, counts, "buildings")


def point_in_division(spark: SparkSession, source: str) -> DataFrame:
    """Distinct places inside or on each administrative area (0 when none)."""
    div = raw(spark, source, "division_areas")
    areas = _areas(div)
    hits = points_in_areas(place_points(raw(spark, source, "places")), areas, "a_g")
    counts = hits.groupBy("a_id").agg(F.countDistinct("p_id").alias("places"))
    return (
        div.select(F.col("id").alias("area_id"), "subtype", "class")
        .join(counts, F.col("area_id") == counts["a_id"], "left")
        .select("area_id", "subtype", "class", F.coalesce("places", F.lit(0)).cast("long").alias("places"))
    )


# ---------------------------------------------------------------- locating

def _smallest(pairs: DataFrame, key: list[str], value: Column) -> DataFrame:
    """Per ``key``, ``value`` of the containing area with the least planar area, then id."""
    return pairs.groupBy(*key).agg(
        F.min_by(value, F.struct(F.col("a_area"), F.col("a_id"))).alias("pick")
    )


def locate_countries(points: DataFrame, divisions: DataFrame) -> DataFrame:
    """``p_id`` with ``country``: the land country area containing the point (smallest, then id)."""
    land = divisions.where((F.col("class") == "land") & (F.col("subtype") == "country"))
    areas = _areas(land, keep=("country",))
    hits = points_in_areas(points, areas, "a_g")
    return _smallest(hits, ["p_id"], F.col("a_country")).select("p_id", F.col("pick").alias("country"))


def reverse_geocode_places(spark: SparkSession, source: str) -> DataFrame:
    """Country, region, county and locality whose land area holds each place's point."""
    pts = latest_place_points(raw(spark, source, "places"))
    div = raw(spark, source, "division_areas")
    land = div.where(
        (F.col("class") == "land") & F.col("subtype").isin("country", "region", "county", "locality")
    )
    areas = _areas(land, keep=("subtype", "country", "region"))
    hits = points_in_areas(pts, areas, "a_g")
    value = F.struct(F.col("a_id").alias("id"), F.col("a_country").alias("country"), F.col("a_region").alias("region"))
    best = _smallest(hits, ["p_id", "a_subtype"], value)
    wide = best.groupBy("p_id").agg(
        *[
            F.max(F.when(F.col("a_subtype") == s, F.col("pick"))).alias(s)
            for s in ("country", "region", "county", "locality")
        ]
    )
    return pts.join(wide, "p_id", "left").select(
        F.col("p_id").alias("id"),
        F.col("country.country").alias("country"),
        F.col("region.region").alias("region"),
        F.col("county.id").alias("county_id"),
        F.col("locality.id").alias("locality_id"),
    )


def _box_centre_points(df: DataFrame, prefix: str = "p_") -> DataFrame:
    b = [F.col(f"bbox.{f}").cast("double") for f in BOX_FIELDS]
    cx = (b[0] + b[2]) / 2
    cy = (b[1] + b[3]) / 2
    ok = F.lit(True)
    for c in b:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return df.where(ok).select(F.col("id").alias(f"{prefix}id"), cx.alias(f"{prefix}x"), cy.alias(f"{prefix}y"))


def buildings_per_division(spark: SparkSession, source: str) -> DataFrame:
    """Distinct buildings whose box centre lies in each land region area (0 when none)."""
    pts = _box_centre_points(raw(spark, source, "buildings")).distinct()
    div = raw(spark, source, "division_areas")
    regions = div.where((F.col("class") == "land") & (F.col("subtype") == "region"))
    hits = points_in_areas(pts, _areas(regions), "a_g")
    counts = hits.groupBy("a_id").agg(F.countDistinct("p_id").alias("buildings"))
    return (
        regions.select(F.col("id").alias("area_id"), "region")
        .join(counts, F.col("area_id") == counts["a_id"], "left")
        .select("area_id", "region", F.coalesce("buildings", F.lit(0)).cast("long").alias("buildings"))
    )


def category_counts_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Distinct places per located country and primary category."""
    pts = latest_place_points(raw(spark, source, "places"), extra=("categories",))
    located = locate_countries(pts, raw(spark, source, "division_areas"))
    rows = pts.join(located, "p_id", "left")
    return rows.groupBy(
        F.col("country"), F.col("p_categories.primary").alias("category")
    ).agg(F.countDistinct("p_id").alias("places"))


def address_country_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Places whose first address country differs from the country they lie in."""
    places = raw(spark, source, "places")
    d = with_geom(places.select("id", "version", "addresses", "geometry"))
    x, y = point_xy(F.col("g"))
    d = d.select("id", "version", "addresses", x.alias("x"), y.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    best = latest_rows(d)
    claimed = F.upper(F.trim(F.get(F.col("addresses"), 0)["country"]))
    pts = best.select(
        F.col("id").alias("p_id"), F.col("x").alias("p_x"), F.col("y").alias("p_y"), claimed.alias("claimed_country")
    ).where(F.col("claimed_country").isNotNull())
    located = locate_countries(pts, raw(spark, source, "division_areas"))
    rows = pts.join(located, "p_id", "left")
    return rows.where(F.col("country").isNull() | (F.col("country") != F.col("claimed_country"))).select(
        F.col("p_id").alias("id"), "claimed_country", F.col("country").alias("located_country")
    )


def division_hierarchy(spark: SparkSession, source: str) -> DataFrame:
    """Each land region, county and locality with the land area one level up that holds its box centre."""
    land = raw(spark, source, "division_areas").where(F.col("class") == "land")
    parent_of = F.create_map(
        F.lit("region"), F.lit("country"), F.lit("county"), F.lit("region"), F.lit("locality"), F.lit("county")
    )
    children = land.where(F.col("subtype").isin("region", "county", "locality"))
    b = [F.col(f"bbox.{f}").cast("double") for f in BOX_FIELDS]
    pts = children.select(
        F.col("id").alias("p_id"),
        F.col("subtype").alias("p_subtype"),
        parent_of[F.col("subtype")].alias("p_parent"),
        ((b[0] + b[2]) / 2).alias("p_x"),
        ((b[1] + b[3]) / 2).alias("p_y"),
    )
    located = pts.where(F.col("p_x").isNotNull() & F.col("p_y").isNotNull() & ~F.isnan("p_x") & ~F.isnan("p_y"))
    parents = _areas(land.where(F.col("subtype").isin("country", "region", "county")), keep=("subtype",))
    hits = points_in_areas(located, parents, "a_g").where(F.col("a_subtype") == F.col("p_parent"))
    best = _smallest(hits, ["p_id"], F.col("a_id")).select("p_id", F.col("pick").alias("parent_id"))
    return pts.join(best, "p_id", "left").select(
        F.col("p_id").alias("area_id"), F.col("p_subtype").alias("subtype"), "parent_id"
    )


def division_adjacency(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of countries whose maritime areas meet."""
    mar = raw(spark, source, "division_areas").where(
        (F.col("class") == "maritime") & (F.col("subtype") == "country")
    )
    a = _features(mar, "l_", keep=("country",))
    b = _features(mar, "r_", keep=("country",))
    pairs = grid_join(a, b, _ext("l_"), _ext("r_"), CELL).where(F.col("l_country") < F.col("r_country"))
    hits = pairs.where(G.col(G.intersects("l_g", "r_g")))
    return hits.select(F.col("l_country").alias("country_a"), F.col("r_country").alias("country_b")).distinct()


# ---------------------------------------------------------------- pairs and nearest

def places_within_distance(spark: SparkSession, source: str, radius: float = 0.0005) -> DataFrame:
    """Unordered pairs of distinct places at most ``radius`` apart (least over their points)."""
    pts = place_points(raw(spark, source, "places"), "a_")
    other = pts.select(*[F.col(c).alias("b_" + c[2:]) for c in pts.columns])
    pairs = distance_pairs(pts, other, ["a_x", "a_y"], ["b_x", "b_y"], radius)
    pairs = pairs.where(F.col("a_id") < F.col("b_id"))
    return pairs.groupBy(F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b")).agg(
        F.min("distance").alias("distance")
    )


def named_place_points(places: DataFrame) -> DataFrame:
    """One point per named place (``a_id``, ``a_x``, ``a_y``) with its name's comparison key ``a_key``."""
    pts = latest_place_points(places, prefix="a_", extra=("names",))
    return pts.select("a_id", "a_x", "a_y", name_key(F.col("a_names.primary")).alias("a_key")).where(
        F.col("a_key").isNotNull()
    )


def duplicate_place_candidates(spark: SparkSession, source: str, radius: float = 0.001) -> DataFrame:
    """Pairs of distinct places with the same normalised name lying very close together."""
    pts = named_place_points(raw(spark, source, "places"))
    other = pts.select(*[F.col(c).alias("b_" + c[2:]) for c in pts.columns])
    pairs = distance_pairs(pts, other, ["a_x", "a_y"], ["b_x", "b_y"], radius, keys=[("a_key", "b_key")])
    return pairs.where(F.col("a_id") < F.col("b_id")).select(
        F.col("a_id").alias("id_a"), F.col("b_id").alias("id_b"), F.col("a_key").alias("name_key"), "distance"
    )


def _start_radius(targets: DataFrame, k: int) -> float:
    """Half-width of a box expected to hold about 4k targets, from their overall density."""
    row = targets.agg(
        F.min("t_x0").alias("x0"), F.min("t_y0").alias("y0"),
        F.max("t_x1").alias("x1"), F.max("t_y1").alias("y1"), F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    if not row["n"] or row["x0"] is None:
        return 1.0
    area = max((row["x1"] - row["x0"]) * (row["y1"] - row["y0"]), 1e-6)
    return min(max((k * area / row["n"]) ** 0.5, 1e-4), 10.0)


def _nearest_rounds(
    spark: SparkSession,
    points: DataFrame,
    targets: DataFrame,
    target_geom: str,
    k: int,
    max_radius: float = 400.0,
) -> DataFrame:
    """The ``k`` nearest targets of each point, by distance then target id.

    Round r looks for targets whose extent meets the box of half-width R
    around the point.  A point is settled once it has at least ``k``
    candidates no farther than R: no unseen target can be closer.  Unsettled
    points go to the next round with R eight times larger; the last round
    covers every target.  The first R comes from the targets' density, so
    most points settle in the first round.  Before the exact distance, a
    candidate is dropped when the distance to its extent already exceeds the
    k-th smallest distance to the candidates' first vertices (an upper
    bound).  Candidates travel without geometry, which joins those that are
    left.  Each round's settled rows are checkpointed, which cuts lineage and
    survives executor loss.
    """
    ensure_checkpoint_dir(spark)
    first = [F.get(F.col(f"{target_geom}.{axis}"), 0).alias(f"t_{axis}0") for axis in ("xs", "ys")]
    targets = targets.select("*", *first, F.monotonically_increasing_id().alias("t_row")).checkpoint()
    shapes = targets.select("t_row", target_geom)
    targets = targets.drop(target_geom)
    radius = _start_radius(targets, k)
    pending = points
    settled = []
    target_levels = present_levels(targets, _ext("t_"), CELL)
    while True:
        last = radius >= max_radius
        boxed = pending.select(
            "*",
            (F.col("p_x") - radius).alias("p_x0"),
            (F.col("p_y") - radius).alias("p_y0"),
            (F.col("p_x") + radius).alias("p_x1"),
            (F.col("p_y") + radius).alias("p_y1"),
        )
        pairs = grid_join(boxed, targets, _ext("p_"), _ext("t_"), max(CELL, radius), right_levels=target_levels)
        gap_x = F.greatest(F.col("t_x0") - F.col("p_x"), F.col("p_x") - F.col("t_x1"), F.lit(0.0))
        gap_y = F.greatest(F.col("t_y0") - F.col("p_y"), F.col("p_y") - F.col("t_y1"), F.lit(0.0))
        bound = F.hypot(F.col("t_xs0") - F.col("p_x"), F.col("t_ys0") - F.col("p_y"))
        pairs = pairs.withColumn("_low", F.hypot(gap_x, gap_y)).withColumn("_high", bound)
        kth = Window.partitionBy("p_id").orderBy("_high")
        cut = pairs.withColumn("_kth", F.nth_value("_high", k).over(kth.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        pruned = cut.where(F.col("_kth").isNull() | (F.col("_low") <= F.col("_kth")))
        pruned = pruned.select("p_id", "p_x", "p_y", "t_id", "t_row").join(shapes, "t_row")
        dist = pruned.select("p_id", "t_id", G.col(G.point_distance(target_geom, "p_x", "p_y")).alias("distance"))
        w = Window.partitionBy("p_id").orderBy("distance", "t_id")
        ranked = dist.where(F.col("distance").isNotNull()).withColumn("rank", F.row_number().over(w)).where(
            F.col("rank") <= k
        )
        if last:
            settled.append(ranked)
            break
        stats = ranked.groupBy("p_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far"))
        done_ids = stats.where((F.col("n") >= k) & (F.col("far") <= radius)).select("p_id")
        done = ranked.join(done_ids, "p_id", "left_semi").checkpoint()
        settled.append(done)
        pending = pending.join(done.select("p_id").distinct(), "p_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        radius *= 8
    out = settled[0]
    for s in settled[1:]:
        out = out.unionByName(s)
    return out


def _nearest_edges(points: DataFrame, edges: DataFrame, max_radius: float = 400.0) -> DataFrame:
    """``p_id``, ``t_id`` and ``distance``: the nearest of ``edges`` (``t_id``, ``t_edge``, extent) to each point, ties to the smaller id.

    Each round looks within a radius around the points that are still without an edge that
    near.  It starts small, so points in crowded places meet few edges, and grows fourfold.
    """
    radius = _start_radius(edges, 1) / 16
    found = []
    while True:
        sides = [(F.col(f"p_{axis}") + sign * radius).alias(f"p_{axis}{end}") for end, sign in ((0, -1), (1, 1)) for axis in "xy"]
        pairs = grid_join(points.select("*", *sides), edges, _ext("p_"), _ext("t_"), 2.5 * radius, left_levels=[0])
        near = pairs.select("p_id", "t_id", G.col(G.segment_distance("t_edge", "p_x", "p_y")).alias("distance"))
        if radius < max_radius:
            near = near.where(F.col("distance") <= radius)
        best = near.groupBy("p_id").agg(F.min(F.struct("distance", "t_id")).alias("best")).select("p_id", "best.t_id", "best.distance")
        found.append(best.checkpoint())
        points = points.join(found[-1], "p_id", "left_anti").checkpoint()
        if radius >= max_radius or points.isEmpty():
            return union_all(found)
        radius *= 4


def nearest_water_to_place(spark: SparkSession, source: str) -> DataFrame:
    """Each published place with its nearest published water feature and the distance."""
    ensure_checkpoint_dir(spark)
    tree = box_tree(latest_place_points(published(spark, source, "places")), _point_box("p_"))
    water = _features(published(spark, source, "water"), "a_").checkpoint()
    within = met_features(tree, water, "a_g", ["a_id"], MEETS_POINT).groupBy("p_id").agg(F.min("a_id").alias("t_id"))
    within = within.withColumn("distance", F.lit(0.0)).checkpoint()
    others = tree.members.drop("node").join(within, "p_id", "left_anti").checkpoint()
    # Edges join one by one, as the extent of a long river or a lake holds many places far from its shore.
    edges = water.select(F.col("a_id").alias("t_id"), F.explode(G.col(G.outline("a_g"))).alias("t_edge"))
    ends = [[F.col(f"t_edge.{axis}{end}") for end in (1, 2)] for axis in "xy"]
    sides = [F.least(*of_axis) for of_axis in ends] + [F.greatest(*of_axis) for of_axis in ends]
    near = _nearest_edges(others, edges.select("*", *[side.alias(name) for side, name in zip(sides, _ext("t_"), strict=True)]).checkpoint())
    return within.unionByName(near).select(F.col("p_id").alias("place_id"), F.col("t_id").alias("water_id"), "distance")


def knn_places_for_point_searches(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The ten nearest places of every point search, ranked by distance then id."""
    areas = raw(spark, source, "search_areas").where(F.col("kind") == "point")
    d = with_geom(areas.select("query_id", "geometry"))
    x, y = point_xy(F.col("g"))
    searches = d.select(F.col("query_id").alias("p_id"), x.alias("p_x"), y.alias("p_y")).where(
        F.col("p_x").isNotNull() & F.col("p_y").isNotNull()
    )
    places = latest_place_points(raw(spark, source, "places"), prefix="t_")
    targets = places.select(
        "t_id",
        F.expr(
            "named_struct('kind', 'Point', 'readable', true, 'big_endian', false, 'num_points', 1, "
            "'empty', false, 'unclosed', false, 'xs', array(t_x), 'ys', array(t_y), "
            "'rings', array(named_struct('part', 0, 'hole', false, 'start', 0, 'len', 1)), "
            "'edges', cast(array() AS array<struct<x1:double,y1:double,x2:double,y2:double,part:int>>))"
        ).alias("t_g"),
        F.col("t_x").alias("t_x0"),
        F.col("t_y").alias("t_y0"),
        F.col("t_x").alias("t_x1"),
        F.col("t_y").alias("t_y1"),
    )
    near = _nearest_rounds(spark, searches, targets, "t_g", k)
    return near.select(
        F.col("p_id").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("t_id").alias("place_id"), "distance"
    )


def places_near_search_corridors(spark: SparkSession, source: str, radius: float = 0.001) -> DataFrame:
    """Places within ``radius`` of each corridor search line, with their distance."""
    areas = raw(spark, source, "search_areas").where(F.col("kind") == "corridor")
    lines = _areas(areas.withColumnRenamed("query_id", "id")).where(F.col("a_g.kind") == "LineString")
    # Segments join one by one, as the extent of a long line holds many places far from it.
    edges = lines.select("a_id", F.explode("a_g.edges").alias("a_edge"))
    ends = [[F.col(f"a_edge.{axis}{end}") for end in (1, 2)] for axis in "xy"]
    sides = [F.least(*of_axis) - radius for of_axis in ends] + [F.greatest(*of_axis) + radius for of_axis in ends]
    widened = edges.select("*", *[side.alias(name) for side, name in zip(sides, _ext("a_"), strict=True)])
    pts = _as_point_box(latest_place_points(raw(spark, source, "places")), "p_")
    pairs = grid_join(pts, widened, _ext("p_"), _ext("a_"), 4 * radius, left_levels=[0])
    dist = pairs.select("a_id", "p_id", G.col(G.segment_distance("a_edge", "p_x", "p_y")).alias("distance"))
    near = dist.where(F.col("distance") <= radius).groupBy("a_id", "p_id").agg(F.min("distance").alias("distance"))
    return near.select(F.col("a_id").alias("query_id"), F.col("p_id").alias("place_id"), "distance")


def place_building_match(spark: SparkSession, source: str) -> DataFrame:
    """Each place with the smallest building footprint containing its point."""
    pts = latest_place_points(raw(spark, source, "places"))
    b_raw = raw(spark, source, "buildings")
    hits = points_in_areas(pts, _areas(b_raw), "a_g", SMALL_CELL, _box_levels(b_raw, SMALL_CELL))
    best = _smallest(hits, ["p_id"], F.col("a_id"))
    return best.select(F.col("p_id").alias("place_id"), F.col("pick").alias("building_id"))


def buildings_in_water(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of building and water ids whose geometries meet."""
    buildings, water = (raw(spark, source, table).select("id", "geometry").distinct() for table in ("buildings", "water"))
    tree = box_tree(_features(buildings, "b_"), _ext("b_"))
    hits = met_features(tree, _features(water, "a_"), "a_g", ["a_id"], MEETS_SHAPE)
    return hits.select(F.col("b_id").alias("building_id"), F.col("a_id").alias("water_id")).distinct()


def shared_water(water: DataFrame, areas: DataFrame) -> DataFrame:
    """``a_id`` and ``water_area``: the area of all ``water`` (id, version, geometry) inside each of ``areas``.

    Only polygons have an area.  Of each id the row with the highest version counts.
    Overlapping water counts each time.  Areas without water are left out.
    """
    shapes = with_geom(water.select("id", "version", "geometry"), "b_g").where(G.col(G.is_polygonal("b_g")))
    features = with_extent(latest_rows(shapes.select("id", "version", "b_g")), "b_g", "b_")
    pairs = grid_join(features, _cut_into_strips(areas, "a_g", 256), _ext("b_"), _ext("a_"), CELL)
    edges = ("a_strip.low", "a_strip.high", F.col("a_strip.part_g.edges").alias("a_edges"), F.col("b_g.edges").alias("b_edges"))
    parts = pairs.select("a_id", *edges).mapInArrow(shared_areas, "id string, area double")
    return parts.groupBy(F.col("id").alias("a_id")).agg(F.sum("area").alias("water_area"))


def water_area_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Planar area of water inside each country's land area, in square degrees (0 when none)."""
    land = raw(spark, source, "division_areas").where("class = 'land' AND subtype = 'country'")
    found = shared_water(raw(spark, source, "water"), _areas(land))
    rows = land.join(found, land["id"] == found["a_id"], "left")
    return rows.select(F.col("id").alias("area_id"), "country", F.coalesce("water_area", F.lit(0.0)).alias("water_area"))


def export_places_geojson(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write published places as GeoJSON lines, one folder per located country."""
    places = published(spark, source, "places")
    pts = latest_place_points(places, extra=("names", "categories", "confidence"))
    located = locate_countries(pts, raw(spark, source, "division_areas"))
    rows = pts.join(located, "p_id", "left")
    feature = F.to_json(
        F.struct(
            F.lit("Feature").alias("type"),
            F.col("p_id").alias("id"),
            F.struct(F.lit("Point").alias("type"), F.array("p_x", "p_y").alias("coordinates")).alias("geometry"),
            F.struct(
                F.col("p_names.primary").alias("name"),
                F.col("p_categories.primary").alias("category"),
                F.col("p_confidence").alias("confidence"),
            ).alias("properties"),
        ),
        {"ignoreNullFields": "false"},
    )
    out = rows.select(
        F.col("p_id").alias("id"), F.coalesce("country", F.lit("none")).alias("country"), feature.alias("feature")
    )
    folder = target or work_dir(spark, "geojson")
    out.select("country", "feature").write.partitionBy("country").text(folder)
    text = spark.read.text(folder).select(F.col("value").alias("feature"), "country")
    return text.select(F.get_json_object("feature", "$.id").alias("id"), "country", "feature")

"""Where new amenities would reach the most buildings that have none close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.access import open_amenities, within_reach
from tessera.plans.common import raw
from tessera.plans.spatial import _box_centre_points
from tessera.session import ensure_checkpoint_dir

PER_DEGREE = 128  # possible sites along a degree
CONSIDERED = 1000  # best sites that are looked at together

# A site is one number, so that sites sort by x, then y.
_COLUMN, _MIDDLE = 1 << 32, 1 << 31


def _position(site: int) -> tuple[float, float]:
    i, j = divmod(site, _COLUMN)
    return (i + 0.5) / PER_DEGREE, (j - _MIDDLE + 0.5) / PER_DEGREE


def sites_near(x: str, y: str, radius: float) -> Column:
    """The possible sites within ``radius`` of a point."""

    def places(at: str) -> Column:
        middle, reach = F.col(at) * PER_DEGREE - 0.5, radius * PER_DEGREE
        return F.sequence(F.floor(middle - reach), F.ceil(middle + reach))

    def column(i: Column) -> Column:
        apart = F.col(x) - (i + 0.5) / PER_DEGREE
        near = F.filter(places(y), lambda j: F.hypot(apart, F.col(y) - (j + 0.5) / PER_DEGREE) <= radius)
        return F.transform(near, lambda j: i * _COLUMN + j + _MIDDLE)

    return F.flatten(F.transform(places(x), column))


def _best(groups: DataFrame, number: int) -> list[tuple[int, int]]:
    """The ``number`` sites that serve the most buildings, with their counts; ties to the smaller site."""
    counts = groups.select(F.explode("sites").alias("site"), "buildings").groupBy("site").agg(F.sum("buildings").alias("n"))
    return [(r["n"], r["site"]) for r in counts.orderBy(F.desc("n"), "site").limit(number).collect()]


def choose_sites(groups: DataFrame, number: int) -> list[tuple[int, int]]:
    """Up to ``number`` sites, one after the other, each with the buildings that it newly serves.

    ``groups`` has the number of ``buildings`` for each set of ``sites`` that reaches them.
    A site never gains buildings as others are chosen.  So a choice among the sites that were
    best at first stands while it is no worse than the last of those was; then all are counted anew.
    """
    chosen: list[tuple[int, int]] = []
    while len(chosen) < number:
        taken = [site for _, site in chosen]
        left = groups.where(~F.exists("sites", lambda s: s.isin(taken))) if taken else groups
        first = _best(left, CONSIDERED)
        if not first:
            break
        known = [site for _, site in first]
        near = left.select(F.filter("sites", lambda s: s.isin(known)).alias("sites"), "buildings").where("size(sites) > 0")
        near = near.groupBy("sites").agg(F.sum("buildings").alias("buildings")).checkpoint()
        last = first[-1] if len(first) == CONSIDERED else (0, 0)
        best = first[:1]
        while best and len(chosen) < number and (-best[0][0], best[0][1]) <= (-last[0], last[1]):
            chosen += best
            new = [site for _, site in chosen]
            best = _best(near.where(~F.exists("sites", lambda s: s.isin(new))), 1)
    return chosen


def plan_sites(buildings: DataFrame, amenities: DataFrame, radius: float, number: int) -> DataFrame:
    """``rank``, ``x``, ``y`` and newly served ``buildings`` of the best new sites.

    ``buildings`` has ``p_id``, ``p_x`` and ``p_y``; a building with several points is served at any of them.
    """
    spark = buildings.sparkSession
    ensure_checkpoint_dir(spark)
    buildings = buildings.where("p_id IS NOT NULL").distinct()
    served = within_reach(buildings, amenities, radius).select("p_id").distinct()
    reach = buildings.join(served, "p_id", "left_anti").select("p_id", sites_near("p_x", "p_y", radius).alias("sites")).distinct()
    reach = reach.groupBy("p_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("sites")))).alias("sites"))
    groups = reach.where("size(sites) > 0").groupBy("sites").agg(F.count("*").alias("buildings")).checkpoint()
    rows = [(rank, *_position(site), n) for rank, (n, site) in enumerate(choose_sites(groups, number), 1)]
    return spark.createDataFrame(rows, "rank int, x double, y double, buildings long")


def plan_new_sites(
    spark: SparkSession, source: str, category: str = "pharmacy", radius: float = 0.01, number: int = 20
) -> DataFrame:
    """The best places for new amenities of a category, by the buildings that have none within ``radius``."""
    amenities = open_amenities(raw(spark, source, "places"), "categories.primary").where(F.col("category") == category)
    return plan_sites(_box_centre_points(raw(spark, source, "buildings")), amenities, radius, number)

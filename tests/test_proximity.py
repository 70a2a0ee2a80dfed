"""Close points, merged places, place history and amenity access on small rows with known answers."""

import datetime as dt
import math
import random
import struct

import pytest

from tessera.operators.proximity import close_groups, density_clusters, linked_points, unlinked_neighbours
from tessera.operators.spatial_join import distance_pairs
from tessera.plans.access import amenity_access


def components(points, eps, same=lambda a, b: True):
    """Smallest id that steps of at most eps reach, by comparing all points."""
    found = {}
    for start in sorted(points):
        if start in found:
            continue
        found[start], open_ids = start, [start]
        while open_ids:
            at = open_ids.pop()
            for other in points:
                if other not in found and same(at, other) and math.dist(points[at], points[other]) <= eps:
                    found[other] = start
                    open_ids.append(other)
    return found


@pytest.fixture(scope="module")
def points():
    rng = random.Random(3)
    dense = [(rng.gauss(5, 0.3), rng.gauss(5, 0.3)) for _ in range(150)]
    loose = [(rng.uniform(0, 12), rng.uniform(0, 12)) for _ in range(250)]
    return dict(enumerate([*dense, *loose, (-3.0, 0.0), (-3.0, 0.5), (-3.0, 0.5)]))


def test_linked_points_equal_plain_search(spark, points):
    rows = spark.createDataFrame([(i, *p, i % 2) for i, p in points.items()], "id int, x double, y double, key int")
    assert {r.id: r.component for r in linked_points(rows, 0.5).collect()} == components(points, 0.5)
    want = components(points, 0.5, lambda a, b: a % 2 == b % 2)
    assert {r.id: r.component for r in linked_points(rows, 0.5, keys=("key",)).collect()} == want


def test_density_clusters_equal_plain_search(spark, points):
    eps, least = 0.5, 5
    cores = {i: p for i, p in points.items() if sum(math.dist(p, q) <= eps for q in points.values()) >= least}
    clusters, want = components(cores, eps), {}
    for i, p in points.items():
        near = min(((math.dist(p, q), j) for j, q in cores.items()), default=(math.inf, None))
        want[i] = (i in cores, clusters[i] if i in cores else clusters[near[1]] if near[0] <= eps else None)
    rows = spark.createDataFrame([(i, *p) for i, p in points.items()], "id int, x double, y double")
    assert {r.id: (r.is_core, r.cluster_id) for r in density_clusters(rows, eps, least).collect()} == want


def point(x, y):
    return struct.pack("<BIdd", 1, 1, x, y)


def test_amenity_access_counts_each_building_once(spark):
    ring = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    square = struct.pack("<BIII", 1, 3, 1, 5) + b"".join(struct.pack("<dd", *p) for p in ring)
    areas = spark.createDataFrame([("t", square), ("u", None)], "id string, geometry binary")
    box = "struct<xmin double, ymin double, xmax double, ymax double>"
    centres = [("on rim", 0, 0.5), ("near", 0.5, 0.5), ("near", 0.51, 0.5), ("far", 0.9, 0.9), ("outside", 1.01, 0.5)]
    buildings = spark.createDataFrame([(i, (x, y, x, y)) for i, x, y in [(i, float(x), y) for i, x, y in centres]], f"id string, bbox {box}")
    places = [
        (" Bank", None, point(-0.125, 0.5)), ("bank", "open", point(0.5, 0.5)), ("bar", "Permanently_closed ", point(0.9, 0.9)),
        ("pub", "open", point(0.5, 0.625)), ("", "open", point(0, 0)), ("zoo", "open", b"broken"), ("far", "open", point(5, 5)),
    ]
    places = spark.createDataFrame(places, "basic_category string, operating_status string, geometry binary")
    found = {tuple(r) for r in amenity_access(buildings, places, areas, 0.125).collect()}
    assert found == {
        ("t", "bank", 3, 2), ("t", "pub", 3, 1), ("t", "far", 3, 0), ("u", "bank", 0, 0), ("u", "pub", 0, 0), ("u", "far", 0, 0),
    }


@pytest.mark.parametrize("apart,linked", [(1.0005, False), (0.9995, True)])
def test_dense_groups_at_the_edge_of_reach(spark, apart, linked):
    # Two discs whose rims face each other across corners of their boxes, with 40,000 points each.
    n, shift = 40_000, (apart + 0.4) / math.sqrt(2)
    disc = spark.range(n).selectExpr(f"0.2 * sqrt((id + 1) / {n}) AS r", "id * 2.399963229728653 AS a").selectExpr("r * cos(a) AS x", "r * sin(a) AS y")
    rim = spark.createDataFrame([(0.2 / math.sqrt(2),) * 2], "x double, y double")
    first = disc.union(rim)
    second = first.selectExpr(f"{shift} - x AS x", f"{shift} - y AS y")
    members = first.selectExpr("'a' AS head", "x", "y").union(second.selectExpr("'b' AS head", "x", "y"))
    pairs = spark.createDataFrame([("a", "b")], "head string, other string")
    assert [tuple(r) for r in close_groups(pairs, members, 1.0).collect()] == [("a", "b")] * linked


def joins(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_copied_points_are_not_broadcast(spark, capsys):
    a, b = (spark.range(1).selectExpr(f"double(id) AS {s}_x", f"double(id) AS {s}_y") for s in "ab")
    pairs = distance_pairs(a, b, ["a_x", "a_y"], ["b_x", "b_y"], 0.5)
    assert pairs.count() == 1 and "Broadcast" not in joins(pairs, capsys)


def test_copied_cells_are_not_broadcast(spark, capsys):
    cells = spark.sql("SELECT cx, cy, head, head AS component FROM VALUES (0L, 0L, 'a'), (2L, 1L, 'b'), (3L, 0L, 'c') AS t(cx, cy, head)")
    pairs = unlinked_neighbours(cells, ["cx", "cy"])
    assert {tuple(r) for r in pairs.collect()} == {("a", "b"), ("b", "c")} and "Broadcast" not in joins(pairs, capsys)

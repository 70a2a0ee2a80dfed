"""Planar predicates and measures against hand results and a brute-force check."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.plans import spatial
from tessera.plans.common import with_geom
from tests.test_wkb import line, multipolygon, point, polygon

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]


def frame(spark, pairs):
    """Rows of (name, wkb_a, wkb_b) decoded into ``a`` and ``b``."""
    df = spark.createDataFrame(pairs, "name string, wa binary, wb binary")
    return with_geom(with_geom(df, "a", "wa"), "b", "wb")


def test_intersects_cases(spark):
    holed = polygon([SQUARE, HOLE])
    cases = [
        ("point in hole", point(5, 5), holed, False),
        ("point inside", point(1, 1), holed, True),
        ("point on hole edge", point(4, 5), holed, True),
        ("line crossing, no vertex inside", line([(-1, 5), (11, 5)]), polygon([SQUARE]), True),
        ("line through hole only", line([(4.5, 4.5), (5.5, 5.5)]), holed, False),
        ("polygon inside polygon", polygon([[(1, 1), (2, 1), (2, 2), (1, 1)]]), polygon([SQUARE]), True),
        ("polygon around polygon", polygon([SQUARE]), polygon([[(1, 1), (2, 1), (2, 2), (1, 1)]]), True),
        ("touching at a vertex", polygon([[(10, 10), (12, 10), (12, 12), (10, 10)]]), polygon([SQUARE]), True),
        ("disjoint", polygon([[(20, 20), (22, 20), (22, 22), (20, 20)]]), polygon([SQUARE]), False),
        ("multipolygon one part", multipolygon([[[(20, 20), (21, 20), (21, 21), (20, 20)]], [[(1, 1), (2, 1), (2, 2), (1, 1)]]]), polygon([SQUARE]), True),
        ("point equal point", point(3, 3), point(3, 3), True),
        ("point on line", point(1, 1), line([(0, 0), (2, 2)]), True),
        ("empty point", point(float("nan"), float("nan")), polygon([SQUARE]), False),
        ("truncated", polygon([SQUARE])[:-4], polygon([SQUARE]), False),
        ("null", None, polygon([SQUARE]), False),
    ]
    df = frame(spark, [(n, a, b) for n, a, b, _ in cases])
    got = {r["name"]: r["hit"] for r in df.select("name", G.col(G.intersects("a", "b")).alias("hit")).collect()}
    assert got == {n: want for n, _, _, want in cases}


def test_area_length_distance(spark):
    df = frame(
        spark,
        [
            ("holed", polygon([SQUARE, HOLE]), point(20, 5)),
            ("multi", multipolygon([[SQUARE], [[(20, 0), (21, 0), (21, 1), (20, 1), (20, 0)]]]), point(5, 5)),
            ("line", line([(0, 0), (3, 4), (3, 10)]), point(0, 4)),
        ],
    )
    out = {
        r["name"]: r
        for r in df.select(
            "name",
            G.col(G.area("a")).alias("area"),
            G.col(G.length("a")).alias("len"),
            G.col(G.point_distance("a", "b.xs[0]", "b.ys[0]")).alias("d"),
        ).collect()
    }
    assert out["holed"]["area"] == pytest.approx(96.0)
    assert out["holed"]["d"] == pytest.approx(10.0)
    assert out["multi"]["area"] == pytest.approx(101.0)
    assert out["multi"]["d"] == 0.0
    assert out["line"]["area"] is None and out["line"]["len"] == pytest.approx(11.0)
    assert out["line"]["d"] == pytest.approx(2.4)


def _inside(px, py, rings):
    """Brute-force even-odd test on closed rings, boundary counted inside."""
    hit = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                hit = not hit
    return hit


def test_point_in_polygon_matches_brute_force(spark):
    rnd = random.Random(5)
    star = []
    for k in range(24):
        r = 3 + rnd.random() * 5
        import math

        star.append((10 + r * math.cos(k * math.pi / 12), 10 + r * math.sin(k * math.pi / 12)))
    star.append(star[0])
    hole = [(9, 9), (11, 9), (11, 11), (9, 11), (9, 9)]
    poly = polygon([star, hole])
    pts = [(rnd.uniform(0, 20), rnd.uniform(0, 20)) for _ in range(400)] + [(9, 10), (10, 10)]
    df = frame(spark, [(f"{x},{y}", point(x, y), poly) for x, y in pts])
    got = {r["name"]: r["hit"] for r in df.select("name", G.col(G.intersects("a", "b")).alias("hit")).collect()}
    for x, y in pts:
        assert got[f"{x},{y}"] == _inside(x, y, [star, hole]), (x, y)


def test_strips_meet_what_whole_geometries_meet(spark):
    # Made-up shapes: jagged polygons with holes and islands, lines and points, many of them touching.
    rng = random.Random(5)

    def ring(cx, cy, radius, n):
        points = [(cx + radius * rng.uniform(0.5, 1) * math.cos(2 * math.pi * i / n), cy + radius * rng.uniform(0.5, 1) * math.sin(2 * math.pi * i / n)) for i in range(n)]
        return [*points, points[0]]

    def square(x, y, size):
        return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]

    areas = [polygon([ring(5, 5, 5, 200), square(4, 4, 2)]), multipolygon([[square(0, 0, 3)], [ring(8, 8, 2, 90)]]), polygon([square(2, 2, 1)])]
    areas += [line([(0, 0), (9, 9), (9, 1)]), point(5, 9)]
    features = [polygon([square(rng.uniform(-1, 10), rng.uniform(-1, 10), rng.choice([0.1, 1, 4]))]) for _ in range(120)]
    features += [polygon([square(4.5, 4.5, 0.5)]), polygon([square(3, 3, 1)]), polygon([square(-5, -5, 30)]), polygon([square(1, 1, 4), square(1.5, 1.5, 3)])]
    features += [line([(rng.uniform(0, 10), rng.uniform(0, 10)) for _ in range(3)]) for _ in range(60)]
    features += [point(rng.randint(0, 10), rng.randint(0, 10)) for _ in range(40)]

    def decoded(values, prefix):
        rows = spark.createDataFrame(list(enumerate(values)), f"{prefix}id int, geometry binary")
        return spatial.with_extent(with_geom(rows, f"{prefix}g").drop("geometry"), f"{prefix}g", prefix)

    left, right = decoded(features, "b_"), decoded(areas, "a_")
    whole = left.crossJoin(right).where(G.col(G.intersects("b_g", "a_g"))).select("b_id", "a_id").collect()
    found = spatial.features_meeting_areas(left, right, 1.0).select("b_id", "a_id").distinct().collect()
    assert sorted(found) == sorted(whole) and {r.a_id for r in whole} == set(range(5))


def test_water_inside_areas(spark):
    jagged = [(5 + (4 + i % 3) * math.cos(i * math.pi / 300), 5 + (4 + i % 3) * math.sin(i * math.pi / 300)) for i in range(600)]
    areas = {"square": polygon([SQUARE, HOLE]), "jagged": polygon([[*jagged, jagged[0]]]), "far": polygon([[(50, 50), (51, 50), (50, 51), (50, 50)]])}
    water = {
        "corner": polygon([[(8, 8), (12, 8), (12, 12), (8, 12), (8, 8)]]),  # shares a square of 2 by 2
        "over the hole": polygon([[(3, 3), (7, 3), (7, 7), (3, 7), (3, 3)]], ">"),  # 16 less 4
        "triangle": polygon([[(-2, 0), (2, 0), (0, 4), (-2, 0)]]),  # half of 8
        "islands": multipolygon([[[(1, 8), (2, 8), (2, 9), (1, 9), (1, 8)]], [[(20, 8), (21, 8), (21, 9), (20, 9), (20, 8)]]]),  # 1
        "beside": polygon([[(10, 0), (11, 0), (11, 10), (10, 10), (10, 0)]]),
        "river": line([(0, 0), (10, 10)]),
        "damaged": b"x",
        "none": None,
    }

    def shared(water):
        rows = spark.createDataFrame([(i, 1, g) for i, g in water.items()] + [("corner", 0, areas["square"])], "id string, version int, geometry binary")
        land = spatial._areas(spark.createDataFrame(list(areas.items()), "id string, geometry binary"))
        return {r.a_id: r.water_area for r in spatial.shared_water(rows, land).collect()}

    assert shared(water)["square"] == pytest.approx(4 + 12 + 4 + 1)
    lake = {"corner": areas["jagged"]}
    whole = 0.5 * sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(jagged, jagged[1:] + jagged[:1], strict=True))
    assert shared(lake)["jagged"] == pytest.approx(whole)

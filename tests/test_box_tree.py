"""Areas that descend through boxes find the features that a comparison of all pairs finds."""

import math
import random
import struct

import pytest

from tessera.functions import geometry as G
from tessera.plans import spatial


def _wkb(kind, *rings):
    points = b"".join((struct.pack("<I", len(r)) if kind == 3 else b"") + b"".join(struct.pack("<dd", *p) for p in r) for r in rings)
    head = {1: b"", 2: struct.pack("<I", len(rings[0])), 3: struct.pack("<I", len(rings))}[kind]
    return struct.pack("<BI", 1, kind) + head + points


def _square(x, y, side):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]


def _shapes(spark, shapes, prefix):
    return spatial._features(spark.createDataFrame(list(enumerate(shapes)), "id long, geometry binary"), prefix)


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(3)
    small = [_wkb(3, _square(rng.randrange(64) / 8, rng.randrange(64) / 8, 0.125)) for _ in range(900)]
    small += [_wkb(1, [(rng.randrange(64) / 8, rng.randrange(64) / 8)]) for _ in range(50)]
    small += [_wkb(2, [(rng.uniform(0, 8), rng.uniform(0, 8)) for _ in range(4)]) for _ in range(50)]
    circle = [(4 + 3 * math.cos(a / 10 * math.pi), 4 + 3 * math.sin(a / 10 * math.pi)) for a in range(20)]
    large = [
        _wkb(3, _square(-1, -1, 10)), _wkb(3, _square(0, 0, 8), _square(2, 2, 4)), _wkb(3, [*circle, circle[0]]),
        _wkb(3, _square(1.03125, 1.03125, 0.03125)), _wkb(2, [(0, 0), (8, 8), (8, 0)]), _wkb(1, [(2, 2)]), _wkb(3, _square(20, 20, 1)),
    ]
    return small, large


def test_an_id_with_several_points_counts_once(spark):
    points = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 2.0), ("b", 1.0, 2.0), ("c", 9.0, 9.0)], "p_id string, p_x double, p_y double")
    area = _shapes(spark, [_wkb(3, _square(0, 0, 4))], "a_")
    assert spatial._count_ids(area, points, "p_id", spatial._point_box("p_"), spatial.MEETS_POINT).collect() == [(0, 2)]


def test_nearest_edges_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    points = [(i, rng.uniform(0, 9), rng.uniform(0, 9)) for i in range(60)]
    ends = [(i % 40, x, y, x + rng.uniform(0, 0.5), y) for i, (x, y) in enumerate((rng.gauss(2, 0.5), rng.gauss(2, 0.5)) for _ in range(120))]
    rows = [(i, (x, y, x2, y2, 0), x, y, x2, y2) for i, x, y, x2, y2 in ends]
    edge = "struct<x1:double,y1:double,x2:double,y2:double,part:int>"
    edges = spark.createDataFrame(rows, f"t_id int, t_edge {edge}, t_x0 double, t_y0 double, t_x1 double, t_y1 double")
    found = spatial._nearest_edges(spark.createDataFrame(points, "p_id int, p_x double, p_y double"), edges).collect()

    def distance(px, py, x, y, x2):
        return math.hypot(px - min(max(px, x), x2), py - y)

    want = {p: min((distance(x, y, *e[1:4]), e[0]) for e in ends) for p, x, y in points}
    assert {r.p_id: r.t_id for r in found} == {p: t for p, (_, t) in want.items()} and len(found) == len(points)
    assert all(r.distance == pytest.approx(want[r.p_id][0], abs=1e-12) for r in found)

"""WKB decoding of hand-made values, both byte orders, damaged and empty ones."""

import math
import random
import struct

import pyarrow as pa

from tessera.functions.wkb import decode_arrow


def point(x, y, order="<"):
    return struct.pack(order + "BIdd", 1 if order == "<" else 0, 1, x, y)


def line(coords, order="<"):
    body = b"".join(struct.pack(order + "dd", *c) for c in coords)
    return struct.pack(order + "BII", 1 if order == "<" else 0, 2, len(coords)) + body


def polygon(rings, order="<"):
    out = struct.pack(order + "BII", 1 if order == "<" else 0, 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring)) + b"".join(struct.pack(order + "dd", *c) for c in ring)
    return out


def multipolygon(polys, order="<"):
    out = struct.pack(order + "BII", 1 if order == "<" else 0, 6, len(polys))
    return out + b"".join(polygon(p, order) for p in polys)


def decode(values):
    return decode_arrow(pa.array(values, pa.binary())).to_pylist()


def test_known_point_bytes():
    (r,) = decode([bytes.fromhex("0101000000000000000000F03F0000000000000040")])
    assert (r["kind"], r["readable"], r["xs"], r["ys"], r["num_points"]) == ("Point", True, [1.0], [2.0], 1)


def test_points_fast_path_mixed_orders_and_null():
    out = decode([point(1, 2), None, point(3, 4, ">"), point(float("nan"), float("nan"))])
    assert out[0]["xs"] == [1.0] and out[0]["big_endian"] is False
    assert out[1]["kind"] is None and out[1]["readable"] is None
    assert out[2]["xs"] == [3.0] and out[2]["big_endian"] is True
    assert out[3]["empty"] is True and out[3]["num_points"] == 0 and out[3]["xs"] == []


def test_polygon_with_unclosed_hole_big_endian():
    outer = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
    hole = [(2, 2), (4, 2), (4, 4), (2, 4)]
    (r,) = decode([polygon([outer, hole], ">")])
    assert r["kind"] == "Polygon" and r["big_endian"] and r["unclosed"]
    assert r["num_points"] == 9
    assert [x["hole"] for x in r["rings"]] == [False, True]
    assert r["rings"][1]["len"] == 5  # closed for the predicates
    assert r["xs"][5] == r["xs"][9] and r["ys"][5] == r["ys"][9]


def test_multipolygon_parts_and_mixed_with_line():
    sq = [(0, 0), (1, 0), (1, 1), (0, 0)]
    out = decode([multipolygon([[sq], [sq]]), line([(0, 0), (1, 1)])])
    assert out[0]["kind"] == "MultiPolygon" and [x["part"] for x in out[0]["rings"]] == [0, 1]
    assert out[1]["kind"] == "LineString" and out[1]["num_points"] == 2


def test_damaged_values_are_unreadable():
    good = line([(0, 0), (1, 1), (2, 2)])
    out = decode([good[:-3], good + b"\x00", b"\x07", b"", point(1, 2)])
    assert [r["readable"] for r in out] == [False, False, False, False, True]
    assert all(r["kind"] is None for r in out[:4])


def plain(data):
    """One value read step by step: kind, points as stored, whether a ring is open, coordinates and rings."""
    xy, rings, stored, is_open = [], [], 0, False

    def read(at, part, expected):
        nonlocal stored, is_open
        order = {0: ">", 1: "<"}[data[at]]
        (code,) = struct.unpack_from(order + "I", data, at + 1)
        assert 1 <= code <= 6 and expected in (None, code)
        at += 5

        def number():
            nonlocal at
            at += 4
            return struct.unpack_from(order + "I", data, at - 4)[0]

        if code > 3:
            for own in range(number()):
                at = read(at, own, code - 3)
            return at
        for place in range(number() if code == 3 else 1):
            n = 1 if code == 1 else number()
            points = list(struct.iter_unpack(order + "dd", data[at : at + 16 * n]))
            assert len(points) == n
            at, stored = at + 16 * n, stored + n
            if code == 1 and any(math.isnan(v) for v in points[0]):
                points = []
            if code == 3 and points and points[0] != points[-1]:
                points, is_open = [*points, points[0]], True
            rings.append({"part": part, "hole": place > 0, "start": len(xy), "len": len(points)})
            xy.extend(points)
        return at

    assert read(0, 0, None) == len(data)
    return stored, is_open, xy, rings


def made_up_value(rng, code):
    order = rng.choice("<>")
    head = struct.pack(order + "BI", order == "<", code)
    coordinates = [rng.random() for _ in range(8)]
    if code == 1:
        return head + struct.pack(order + "2d", rng.choice([math.nan, 1.0]), 2.0)
    n = rng.randint(0, 3)
    if code > 3:
        return head + struct.pack(order + "I", n) + b"".join(made_up_value(rng, code - 3) for _ in range(n))
    line = struct.pack(order + f"I{2 * n}d", n, *coordinates[: 2 * n])
    closed = struct.pack(order + "I6d", 3, *coordinates[:4], *coordinates[:2])
    return head + (line if code == 2 else struct.pack(order + "I", 2) + closed + line)


def test_mixed_batch_equals_reading_step_by_step():
    rng = random.Random(3)
    values = [made_up_value(rng, rng.randint(1, 6)) for _ in range(3000)]
    values += [v[: rng.randint(0, len(v))] for v in values[:500]]
    values += [bytes([*v[:k], rng.randrange(256), *v[k + 1 :]]) for v in values[:500] for k in [rng.randrange(12)]]
    rng.shuffle(values)
    readable = 0
    for value, found in zip(values, decode(values), strict=True):
        try:
            stored, is_open, xy, rings = plain(value)
        except (AssertionError, KeyError, IndexError, struct.error):
            assert found["readable"] is False and found["kind"] is None and found["xs"] == []
            continue
        readable += 1
        assert found["readable"] and found["rings"] == rings and found["unclosed"] == is_open
        assert found["num_points"] == (stored if xy or found["kind"] != "Point" else 0)
        assert repr(list(zip(found["xs"], found["ys"], strict=True))) == repr(xy)
    assert readable > 2500

"""Spatial joins against brute force over decoded geometry (no grid, no pruning)."""

import math
import struct

import pyarrow.parquet as pq

from tessera.functions.wkb import decode_arrow
from tessera.operators.ingest import ingest
from tessera.plans import spatial
from tests.test_geometry import _inside


def _decoded(path, cols):
    t = pq.read_table(path, columns=cols + ["geometry"])
    geo = decode_arrow(t["geometry"]).to_pylist()
    return [dict(zip(cols, vals), g=g) for vals, g in zip(zip(*[t[c].to_pylist() for c in cols]), geo)]


def _rings(g):
    return [g["xs"][r["start"] : r["start"] + r["len"]] for r in g["rings"]], [
        g["ys"][r["start"] : r["start"] + r["len"]] for r in g["rings"]
    ]


def _covers(g, x, y):
    if not g["readable"] or g["empty"]:
        return False
    xs, ys = _rings(g)
    parts = {}
    for r, rx, ry in zip(g["rings"], xs, ys):
        parts.setdefault(r["part"], []).append(list(zip(rx, ry)))
    return any(_inside(x, y, rings) for rings in parts.values())


def test_point_in_division_brute_force(spark, sf):
    source = sf("0.001")
    places = _decoded(f"{source}/places.parquet", ["id"])
    areas = _decoded(f"{source}/division_areas.parquet", ["id"])
    pts = {(p["id"], p["g"]["xs"][0], p["g"]["ys"][0]) for p in places if p["g"]["readable"] and not p["g"]["empty"]}
    want = {a["id"]: len({pid for pid, x, y in pts if _covers(a["g"], x, y)}) for a in areas}
    got = {r["area_id"]: r["places"] for r in spatial.point_in_division(spark, source).collect()}
    assert got == want


def test_places_within_distance_brute_force(spark, sf):
    source = sf("0.01")
    places = _decoded(f"{source}/places.parquet", ["id"])
    pts = {(p["id"], p["g"]["xs"][0], p["g"]["ys"][0]) for p in places if p["g"]["readable"] and not p["g"]["empty"] and p["g"]["kind"] == "Point"}
    by_cell = {}
    for p in pts:
        by_cell.setdefault((math.floor(p[1] / 0.01), math.floor(p[2] / 0.01)), []).append(p)
    want = {}
    for (cx, cy), members in by_cell.items():
        near = [q for dx in (-1, 0, 1) for dy in (-1, 0, 1) for q in by_cell.get((cx + dx, cy + dy), [])]
        for a in members:
            for b in near:
                if a[0] < b[0]:
                    d = math.hypot(a[1] - b[1], a[2] - b[2])
                    if d <= 0.0005:
                        key = (a[0], b[0])
                        want[key] = min(d, want.get(key, d))
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in spatial.places_within_distance(spark, source).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_nearest_water_brute_force(spark, sf):
    source = sf("0.001")
    got = {r["place_id"]: (r["water_id"], r["distance"]) for r in spatial.nearest_water_to_place(spark, source).collect()}
    water = [r.asDict() for r in spatial._features(ingest(spark, source, "water"), "t_").select(
        "t_id", spatial.G.col(spatial.G.usable("t_g")).alias("ok"), "t_g"
    ).collect()]
    pts = spatial.latest_place_points(ingest(spark, source, "places")).collect()
    assert len(got) == len(pts)

    def dist(g, x, y):
        if g["kind"] in ("Point", "MultiPoint"):
            return min(math.hypot(a - x, b - y) for a, b in zip(g["xs"], g["ys"]))
        if g["kind"] in ("Polygon", "MultiPolygon") and _covers(g, x, y):
            return 0.0
        best = math.inf
        for e in g["edges"]:
            dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((x - e["x1"]) * dx + (y - e["y1"]) * dy) / l2))
            best = min(best, math.hypot(x - (e["x1"] + t * dx), y - (e["y1"] + t * dy)))
        return best

    for p in pts:
        cands = sorted((dist(w["t_g"], p["p_x"], p["p_y"]), w["t_id"]) for w in water)
        wid, d = got[p["p_id"]]
        assert abs(d - cands[0][0]) < 1e-12 and wid == cands[0][1]


def test_places_meet_only_buildings_around_them(spark, sf, monkeypatch):
    cells, join = [], spatial.grid_join

    def recorded(left, right, left_box, right_box, cell, **levels):
        cells.append(cell)
        return join(left, right, left_box, right_box, cell, **levels)

    monkeypatch.setattr(spatial, "grid_join", recorded)
    source = sf("0.001")
    buildings = _decoded(f"{source}/buildings.parquet", ["id"])
    holding = {r.place_id: r.building_id for r in spatial.place_building_match(spark, source).collect()}
    places = {r.p_id: (r.p_x, r.p_y) for r in spatial.latest_place_points(spark.read.parquet(f"{source}/places.parquet")).collect()}
    want = {p: {b["id"] for b in buildings if _covers(b["g"], *xy)} for p, xy in places.items()}
    assert holding.keys() == {p for p, found in want.items() if found}
    assert all(b in want[p] for p, b in holding.items())
    sizes = sorted(max(b["g"]["xs"]) - min(b["g"]["xs"]) for b in buildings if b["g"]["readable"] and not b["g"]["empty"])
    assert cells and max(cells) < 5 * sizes[len(sizes) // 2]


def test_corridors_meet_only_places_along_them(spark, tmp_path, monkeypatch):
    line = [(i / 64, i / 64) for i in range(9)]
    places = {f"{i} {j}": (i / 256, j / 256 + 0.0005) for i in range(33) for j in range(33)}
    rows = [(i, 0, struct.pack("<BIdd", 1, 1, *xy)) for i, xy in places.items()]
    spark.createDataFrame(rows, "id string, version int, geometry binary").write.parquet(f"{tmp_path}/places.parquet")
    wkb = struct.pack("<BII", 1, 2, len(line)) + b"".join(struct.pack("<dd", *p) for p in line)
    spark.createDataFrame([(7, "corridor", wkb)], "query_id long, kind string, geometry binary").write.parquet(f"{tmp_path}/search_areas.parquet")
    compared, join = [], spatial.grid_join

    def counted(*args, **levels):
        pairs = join(*args, **levels)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(spatial, "grid_join", counted)
    found = {r.place_id: r.distance for r in spatial.places_near_search_corridors(spark, str(tmp_path)).collect()}
    assert found.keys() == {f"{i} {i}" for i in range(33)}
    assert all(abs(d - 0.0005 / math.sqrt(2)) < 1e-9 for i, d in found.items() if i != "32 32")
    assert sum(compared) < len(places) / 2

"""New sites and changes in searched areas against plain searches."""

import datetime as dt
import math
import struct

import pyarrow.parquet as pq
import pytest

from tessera.functions.wkb import decode_arrow
from tessera.plans import sites


def _point(x, y):
    return struct.pack("<BIdd", 1, 1, x, y)


def _greedy(buildings, amenities, radius, number):
    """One site after the other, with all of them counted anew each time."""
    served = {i for i, x, y in buildings if any(math.hypot(x - a, y - b) <= radius for a, b in amenities)}
    reach = {}
    for i, x, y in buildings:
        if i in served:
            continue
        for a in range(math.floor(x * 128) - 2, math.floor(x * 128) + 3):
            for b in range(math.floor(y * 128) - 2, math.floor(y * 128) + 3):
                at = (a + 0.5) / 128, (b + 0.5) / 128
                if math.hypot(x - at[0], y - at[1]) <= radius:
                    reach.setdefault(at, set()).add(i)
    out = []
    while len(out) < number and any(reach.values()):
        at = min(reach, key=lambda s: (-len(reach[s]), s))
        new = set(reach[at])
        out.append((len(out) + 1, *at, len(new)))
        reach = {s: ids - new for s, ids in reach.items()}
    return out


@pytest.mark.parametrize("considered", [1000, 3])
def test_new_sites_equal_plain_greedy_choice(spark, sf, monkeypatch, considered):
    monkeypatch.setattr(sites, "CONSIDERED", considered)
    number = 20 if considered == 1000 else 6
    source = sf("0.01")
    boxes = pq.read_table(f"{source}/buildings.parquet", columns=["id", "bbox"]).to_pylist()
    buildings = {(r["id"], (b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2) for r in boxes if (b := r["bbox"]) and None not in b.values()}
    buildings = {b for b in buildings if not math.isnan(b[1] + b[2])}
    table = pq.read_table(f"{source}/places.parquet", columns=["categories", "operating_status", "geometry"])
    amenities = [
        (g["xs"][0], g["ys"][0])
        for c, s, g in zip(table["categories"].to_pylist(), table["operating_status"].to_pylist(), decode_arrow(table["geometry"]).to_pylist())
        if c and (c["primary"] or "").strip().lower() == "pharmacy" and (s or "").strip().lower() != "permanently_closed"
        and g and g["readable"] and not g["empty"] and g["kind"] == "Point"
    ]
    got = [tuple(r) for r in sites.plan_new_sites(spark, source, number=number).collect()]
    assert got == _greedy(buildings, amenities, 0.01, number)


def test_buildings_with_two_points_and_no_buildings(spark):
    amenities = spark.createDataFrame([("pharmacy", 50.0, 50.0)], "category string, x double, y double")
    shape = "p_id string, p_x double, p_y double"
    # The first building is served at its second point; the others share a site.
    near = spark.createDataFrame([("a", 1.0, 1.0), ("a", 50.0, 50.01), ("b", 2.004, 2.004), ("c", 2.003, 2.004), ("c", 7.004, 7.004)], shape)
    got = [tuple(r) for r in sites.plan_sites(near, amenities, 0.01, 20).collect()]
    assert [r[3] for r in got] == [2] and math.hypot(got[0][1] - 2.004, got[0][2] - 2.004) <= 0.01
    assert sites.plan_sites(spark.createDataFrame([], shape), amenities, 0.01, 20).collect() == []

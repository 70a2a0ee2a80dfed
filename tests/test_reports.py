"""Reports and derived columns against plain Python over tables with nulls, repeats and damaged values."""

import collections
import datetime as dt
import math
import os
import re
import unicodedata

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tessera.functions.wkb import decode_arrow
from tessera.plans import density, features, spatial
from tests.helpers import rows
from tests.test_spatial import _covers

TABLES = ("places", "buildings", "water", "division_areas")


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    return folder


def _read(folder, names):
    """The rows of tables as dicts, with the decoded geometry as ``g``."""
    found = {}
    for name in names:
        table = pq.read_table(f"{folder}/{name}.parquet")
        found[name] = table.to_pylist()
        for row, g in zip(found[name], decode_arrow(table["geometry"]).to_pylist(), strict=True):
            row["g"] = g
    return found


@pytest.fixture(scope="module")
def tables(odd):
    return _read(odd, (*TABLES, "place_changes"))


@pytest.fixture(scope="module")
def settled(odd, tables, tmp_path_factory):
    """A folder of the tables, and their rows, without ids whose highest version has rows that differ."""
    folder = tmp_path_factory.mktemp("settled")
    for name in TABLES:
        tops = collections.defaultdict(set)
        for r in tables[name]:
            tops[r["id"], r["version"]].add(_stored(r))
        last = {i: max(v for j, v in tops if j == i) for i in {i for (i, _), held in tops.items() if len(held) > 1}}
        unsettled = {i for i, v in last.items() if len(tops[i, v]) > 1}
        keep = pa.array([r["id"] not in unsettled for r in tables[name]])
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet").filter(keep), folder / f"{name}.parquet")
    return str(folder), _read(folder, TABLES)


def _latest(items):
    """The highest-version row of each id."""
    best = {}
    for r in items:
        if r["id"] not in best or (r["version"] or 0) > (best[r["id"]]["version"] or 0):
            best[r["id"]] = r
    return best


def _usable(g):
    return bool(g and g["readable"] and not g["empty"])


def _latest_points(items):
    return {i: (r["g"]["xs"][0], r["g"]["ys"][0]) for i, r in _latest(items).items() if _usable(r["g"]) and r["g"]["kind"] == "Point"}


def _stored(row):
    return repr({k: v for k, v in row.items() if k != "g"})


def _check(df, want):
    assert rows(df.collect()) == rows(want)


def test_contact_lists(spark, odd, tables):
    def cleaned(items, clean):
        return list(dict.fromkeys(v for v in map(clean, (i for i in items or () if i is not None)) if v.strip("+"))) or None

    def phone(text):
        return "+" * text.strip().startswith("+") + re.sub("[^0-9]", "", text)

    def plain(text):
        return text.strip().lower()

    want = [(r["id"], r["version"], cleaned(r["websites"], plain), cleaned(r["emails"], plain), cleaned(r["phones"], phone)) for r in tables["places"]]
    _check(features.contact_list_cleanup(spark, odd), want)


def _name_key(name):
    folded = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", name or "").casefold())
    return " ".join(folded.split()) or None


def test_name_keys_and_close_namesakes(spark, settled):
    source, tables = settled
    named = [(r["id"], r["version"], (r["names"] or {}).get("primary")) for r in tables["places"]]
    _check(features.place_name_normalize(spark, source), [(*r, _name_key(r[2])) for r in named])
    points, groups = _latest_points(tables["places"]), collections.defaultdict(list)
    for i, r in _latest(tables["places"]).items():
        if i in points and (key := _name_key((r["names"] or {}).get("primary"))):
            groups[key].append(i)
    pairs = [(a, b, key, math.dist(points[a], points[b])) for key, ids in groups.items() for a in ids for b in ids if a < b]
    _check(spatial.duplicate_place_candidates(spark, source), [p for p in pairs if p[3] <= 0.001])


def _moment(text):
    for pattern, form in ((r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?", None), (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, form) if form else dt.datetime.fromisoformat(text.rstrip("Z"))
            except ValueError:
                return None
    return None


def test_cells_of_places(spark, settled):
    source, tables = settled
    def geohash(x, y):
        bits, spans = "", [[-180.0, 180.0], [-90.0, 90.0]]
        for i in range(35):
            span, value = spans[i % 2], (x, y)[i % 2]
            middle = sum(span) / 2
            bits += "01"[value >= middle]
            span[value < middle] = middle
        return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)] for i in range(0, 35, 5))

    points = _latest_points(tables["places"])
    _check(density.geohash_index(spark, source), [(i, geohash(x, y)) for i, (x, y) in points.items() if abs(x) <= 180 and abs(y) <= 90])


def _area(g):
    total = 0.0
    for r in g["rings"]:
        xs, ys = (g[c][r["start"] : r["start"] + r["len"]] for c in ("xs", "ys"))
        twice = sum(a * d - b * c for a, b, c, d in zip(xs, ys, xs[1:], ys[1:], strict=False))
        total += abs(twice) / 2 * (-1 if r["hole"] else 1)
    return total


def test_shapes_of_divisions_and_rivers(spark, settled):
    source, tables = settled
    got = {r["id"]: r for r in features.division_area_stats(spark, source).collect()}
    assert len(got) == len(tables["division_areas"])
    for r in tables["division_areas"]:
        g, found = r["g"], got[r["id"]]
        if not _usable(g):
            continue
        holes = sum(ring["hole"] for ring in g["rings"])
        assert (found["parts"], found["holes"], found["vertices"]) == (len({ring["part"] for ring in g["rings"]}), holes, g["num_points"])
        assert found["area"] == pytest.approx(_area(g), abs=1e-9)
    lengths = collections.defaultdict(list)
    lines = [r for r in tables["water"] if r["g"] and r["g"]["readable"] and r["g"]["kind"] == "LineString"]
    for r in _latest(lines).values():
        points = list(zip(r["g"]["xs"], r["g"]["ys"], strict=True))
        lengths[r["class"]].append(sum(map(math.dist, points, points[1:])))
    found = {r["class"]: (r["features"], r["total_length"]) for r in features.water_length_by_class(spark, source).collect()}
    assert found == {k: (len(v), pytest.approx(sum(v))) for k, v in lengths.items()}


def test_countries_of_places_and_parents_of_areas(spark, settled):
    source, tables = settled
    land = [r for r in tables["division_areas"] if r["class"] == "land"]

    def smallest(subtype, x, y):
        hits = [(_area(r["g"]), r["id"], r["country"]) for r in land if r["subtype"] == subtype and _usable(r["g"]) and _covers(r["g"], x, y)]
        return min(hits, default=(None, None, None))

    want, latest = [], _latest(tables["places"])
    for i, (x, y) in _latest_points(tables["places"]).items():
        first = (latest[i]["addresses"] or [None])[0] or {}
        country = (first.get("country") or "").strip().upper()
        located = smallest("country", x, y)[2] if country else None
        if country and located != country:
            want.append((i, country, located))
    _check(spatial.address_country_mismatch(spark, source), want)
    parent = {"region": "country", "county": "region", "locality": "county"}
    want = []
    for r in land:
        if r["subtype"] in parent:
            b = r["bbox"]
            want.append((r["id"], r["subtype"], smallest(parent[r["subtype"]], (b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2)[1]))
    _check(spatial.division_hierarchy(spark, source), want)


def test_searches_and_regions(spark, odd, tables):
    areas = pq.read_table(f"{odd}/search_areas.parquet", columns=["query_id", "geometry"])
    points = {(r["id"], r["g"]["xs"][0], r["g"]["ys"][0]) for r in tables["places"] if _usable(r["g"]) and r["g"]["kind"] == "Point"}
    shapes = dict(zip(areas["query_id"].to_pylist(), decode_arrow(areas["geometry"]).to_pylist(), strict=True))
    got = {r["query_id"]: r["places"] for r in spatial.search_area_hits(spark, odd).collect()}
    assert got.keys() == shapes.keys()
    polygons = {i: g for i, g in shapes.items() if _usable(g) and g["kind"] in ("Polygon", "MultiPolygon")}
    assert {i: got[i] for i in polygons} == {i: len({p for p, x, y in points if _covers(g, x, y)}) for i, g in polygons.items()}
    boxes = [(r["id"], r["bbox"]) for r in tables["buildings"] if r["bbox"] and None not in r["bbox"].values()]
    centres = {(i, (b["xmin"] + b["xmax"]) / 2, (b["ymin"] + b["ymax"]) / 2) for i, b in boxes if not any(map(math.isnan, b.values()))}
    regions = [r for r in tables["division_areas"] if (r["class"], r["subtype"]) == ("land", "region")]
    _check(spatial.buildings_per_division(spark, odd), [(r["id"], r["region"], len({i for i, x, y in centres if _covers(r["g"], x, y)})) for r in regions])

"""Geometry measures and predicates as JVM-side Spark SQL expressions.

Every builder takes the SQL text of a decoded geometry struct (see
``tessera.functions.wkb``) and returns SQL text built from Spark
higher-order functions, so the work runs in the JVM without a Python
worker; ``col`` turns the text into a Column with one parser call.  Tests
are planar on the stored (x, y); boundaries count as intersecting; polygon
holes are outside; multipolygon parts each count.  Null, unreadable or
empty geometry never matches and measures to null.

The struct must carry an ``edges`` field (``with_edges``) so that the
segment array is built once per row, not once per use.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

_names = itertools.count()


def _v(prefix: str) -> str:
    return f"{prefix}_{next(_names)}"


def col(sql: str) -> Column:
    """A Column from builder text."""
    return F.expr(sql)


def usable(g: str) -> str:
    """Readable, non-empty geometry."""
    return f"coalesce({g}.readable AND NOT {g}.empty, false)"


def is_polygonal(g: str) -> str:
    return f"({g}.kind IN ('Polygon', 'MultiPolygon'))"


def is_puntal(g: str) -> str:
    return f"({g}.kind IN ('Point', 'MultiPoint'))"


def xmin(g: str) -> str:
    return f"array_min({g}.xs)"


def ymin(g: str) -> str:
    return f"array_min({g}.ys)"


def xmax(g: str) -> str:
    return f"array_max({g}.xs)"


def ymax(g: str) -> str:
    return f"array_max({g}.ys)"


def _ring_range(r: str, last_offset: int) -> str:
    stop = f"{r}.start + {r}.len - 1 - {last_offset}"
    return f"CASE WHEN {stop} >= {r}.start THEN sequence({r}.start, {stop}) ELSE cast(array() AS array<int>) END"


def edges(g: str) -> str:
    """Array of segments ``struct<x1,y1,x2,y2,part>`` of all lines and rings."""
    r, i = _v("r"), _v("i")
    return (
        f"flatten(transform({g}.rings, {r} -> transform({_ring_range(r, 1)}, {i} -> named_struct("
        f"'x1', {g}.xs[{i}], 'y1', {g}.ys[{i}], 'x2', {g}.xs[{i} + 1], 'y2', {g}.ys[{i} + 1], "
        f"'part', {r}.part))))"
    )


def with_edges(g: str) -> str:
    """The struct with an ``edges`` field added."""
    return (
        f"named_struct('kind', {g}.kind, 'readable', {g}.readable, 'big_endian', {g}.big_endian, "
        f"'num_points', {g}.num_points, 'empty', {g}.empty, 'unclosed', {g}.unclosed, "
        f"'xs', {g}.xs, 'ys', {g}.ys, 'rings', {g}.rings, 'edges', {edges(g)})"
    )


def vertices(g: str) -> str:
    """Array of ``struct<x,y>`` of every stored coordinate."""
    a, b = _v("a"), _v("b")
    return f"zip_with({g}.xs, {g}.ys, ({a}, {b}) -> named_struct('x', {a}, 'y', {b}))"


def part_anchors(g: str) -> str:
    """The first point of every part and line (one point per connected piece)."""
    r = _v("r")
    return (
        f"transform(filter({g}.rings, {r} -> NOT {r}.hole AND {r}.len > 0), "
        f"{r} -> named_struct('x', {g}.xs[{r}.start], 'y', {g}.ys[{r}.start]))"
    )


def _box_hits(e: str, x0: str, y0: str, x1: str, y1: str) -> str:
    return (
        f"(greatest({e}.x1, {e}.x2) >= {x0} AND least({e}.x1, {e}.x2) <= {x1} AND "
        f"greatest({e}.y1, {e}.y2) >= {y0} AND least({e}.y1, {e}.y2) <= {y1})"
    )


def _on_segment(e: str, px: str, py: str) -> str:
    cross = f"(({e}.x2 - {e}.x1) * ({py} - {e}.y1) - ({e}.y2 - {e}.y1) * ({px} - {e}.x1))"
    return f"({cross} = 0 AND {_box_hits(e, px, py, px, py)})"


def _crosses_ray(e: str, px: str, py: str) -> str:
    return (
        f"(({e}.y1 > {py}) <> ({e}.y2 > {py}) AND "
        f"{px} < ({e}.x2 - {e}.x1) * ({py} - {e}.y1) / ({e}.y2 - {e}.y1) + {e}.x1)"
    )


def _let(name: str, value: str, condition: str) -> str:
    """``condition`` with ``name`` standing for ``value``, which is evaluated once."""
    return f"exists(array({value}), {name} -> {condition})"


def _inside(g: str, px: str, py: str) -> str:
    """A ray from the point crosses the edges of some part an odd number of times."""
    c, e, e1, e2 = _v("c"), _v("e"), _v("e"), _v("e")
    crossed = f"filter({g}.edges, {e} -> {_crosses_ray(e, px, py)})"
    return _let(c, crossed, f"exists({c}, {e1} -> size(filter({c}, {e2} -> {e2}.part = {e1}.part)) % 2 = 1)")


def covers_point(g: str, px: str, py: str) -> str:
    """The point (px, py) lies in or on the geometry."""
    e1, v = _v("e"), _v("v")
    on_edge = f"exists({g}.edges, {e1} -> {_on_segment(e1, px, py)})"
    on_vertex = f"exists({vertices(g)}, {v} -> {v}.x = {px} AND {v}.y = {py})"
    hit = f"CASE WHEN {is_polygonal(g)} THEN ({_inside(g, px, py)} OR {on_edge}) ELSE ({on_edge} OR {on_vertex}) END"
    return f"({usable(g)} AND {px} IS NOT NULL AND {py} IS NOT NULL AND coalesce({hit}, false))"


def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def segments_intersect(e: str, f: str) -> str:
    """Closed segments e and f share at least one point."""
    o1 = _orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x1", f"{f}.y1")
    o2 = _orient(f"{e}.x1", f"{e}.y1", f"{e}.x2", f"{e}.y2", f"{f}.x2", f"{f}.y2")
    o3 = _orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x1", f"{e}.y1")
    o4 = _orient(f"{f}.x1", f"{f}.y1", f"{f}.x2", f"{f}.y2", f"{e}.x2", f"{e}.y2")
    overlap = (
        f"(greatest(least({e}.x1, {e}.x2), least({f}.x1, {f}.x2)) <= least(greatest({e}.x1, {e}.x2), greatest({f}.x1, {f}.x2)) AND "
        f"greatest(least({e}.y1, {e}.y2), least({f}.y1, {f}.y2)) <= least(greatest({e}.y1, {e}.y2), greatest({f}.y1, {f}.y2)))"
    )
    return (
        f"({o1} * {o2} <= 0 AND {o3} * {o4} <= 0 AND "
        f"(NOT ({o1} = 0 AND {o2} = 0) OR {overlap}))"
    )


def intersects(a: str, b: str) -> str:
    """Planar intersection test of two decoded geometries of any kinds."""
    va, vb, e, f, wa, wb = _v("v"), _v("v"), _v("e"), _v("f"), _v("w"), _v("w")
    a_pts = f"exists({vertices(a)}, {va} -> {covers_point(b, f'{va}.x', f'{va}.y')})"
    b_pts = f"exists({vertices(b)}, {vb} -> {covers_point(a, f'{vb}.x', f'{vb}.y')})"
    k, near, e2, f2 = _v("k"), _v("near"), _v("e"), _v("f")
    extent = "named_struct('x0', {0}, 'y0', {1}, 'x1', {2}, 'y1', {3})"
    extents = (
        f"named_struct('a', {extent.format(xmin(a), ymin(a), xmax(a), ymax(a))}, "
        f"'b', {extent.format(xmin(b), ymin(b), xmax(b), ymax(b))})"
    )
    ea = f"filter({a}.edges, {e} -> {_box_hits(e, f'{k}.b.x0', f'{k}.b.y0', f'{k}.b.x1', f'{k}.b.y1')})"
    eb = f"filter({b}.edges, {f} -> {_box_hits(f, f'{k}.a.x0', f'{k}.a.y0', f'{k}.a.x1', f'{k}.a.y1')})"
    crossing = _let(
        near,
        f"named_struct('a', {ea}, 'b', {eb})",
        f"exists({near}.a, {e2} -> exists({near}.b, {f2} -> {segments_intersect(e2, f2)}))",
    )
    a_in_b = f"({is_polygonal(b)} AND exists({part_anchors(a)}, {wa} -> {covers_point(b, f'{wa}.x', f'{wa}.y')}))"
    b_in_a = f"({is_polygonal(a)} AND exists({part_anchors(b)}, {wb} -> {covers_point(a, f'{wb}.x', f'{wb}.y')}))"
    boxes = f"({k}.a.x1 >= {k}.b.x0 AND {k}.a.x0 <= {k}.b.x1 AND {k}.a.y1 >= {k}.b.y0 AND {k}.a.y0 <= {k}.b.y1)"
    test = (
        f"CASE WHEN {is_puntal(a)} THEN {a_pts} WHEN {is_puntal(b)} THEN {b_pts} "
        f"ELSE ({crossing} OR {a_in_b} OR {b_in_a}) END"
    )
    return f"({usable(a)} AND {usable(b)} AND coalesce({_let(k, extents, f'{boxes} AND {test}')}, false))"


def segment_distance(e: str, px: str, py: str) -> str:
    """Least planar distance from (px, py) to the segment ``e``."""
    dx = f"({e}.x2 - {e}.x1)"
    dy = f"({e}.y2 - {e}.y1)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"least(greatest(CASE WHEN {len2} > 0 THEN (({px} - {e}.x1) * {dx} + ({py} - {e}.y1) * {dy}) / {len2} "
        f"ELSE 0D END, 0D), 1D)"
    )
    return f"hypot({px} - ({e}.x1 + {t} * {dx}), {py} - ({e}.y1 + {t} * {dy}))"


def point_distance(g: str, px: str, py: str) -> str:
    """Least planar distance from (px, py) to the geometry; 0 inside polygons.

    Points use their vertices; lines and polygons one pass over their
    segments, plus the crossing-parity test for polygon interiors.
    """
    e, v = _v("e"), _v("v")
    d_edges = f"array_min(transform({g}.edges, {e} -> {segment_distance(e, px, py)}))"
    d_vertices = f"array_min(transform({vertices(g)}, {v} -> hypot({v}.x - {px}, {v}.y - {py})))"
    return (
        f"CASE WHEN NOT {usable(g)} THEN NULL "
        f"WHEN {is_puntal(g)} THEN {d_vertices} "
        f"WHEN {is_polygonal(g)} AND {_inside(g, px, py)} THEN 0D "
        f"ELSE {d_edges} END"
    )


def strips(g: str, y0: str, y1: str, edges_each: int = 32, most: int = 512) -> str:
    """The geometry cut into horizontal strips: array of ``struct<low, high, last, part_g>``.

    A strip's ``part_g`` has the edges that reach it, which is all that
    ``covers_point`` needs for a point of the strip, and the first points of the
    polygon's parts that lie in it.  Strips hold their lower rim; the last one also
    holds its upper rim.  Lines and points stay whole.
    """
    k, n, s, e, w = _v("k"), _v("n"), _v("s"), _v("e"), _v("w")
    count = f"CASE WHEN {is_polygonal(g)} AND {y1} > {y0} THEN least({most}, cast(ceil(size({g}.edges) / {edges_each}) AS int)) ELSE 1 END"

    def rim(i: str) -> str:
        return f"CASE WHEN {i} = {n} THEN {y1} ELSE {y0} + ({y1} - {y0}) * {i} / {n} END"

    no_points = "cast(array() AS array<double>)"
    cut = (
        f"named_struct('low', {s}.low, 'high', {s}.high, 'last', {s}.last, 'part_g', named_struct("
        f"'kind', {g}.kind, 'readable', {g}.readable, 'empty', {g}.empty, "
        f"'xs', CASE WHEN {is_polygonal(g)} THEN {no_points} ELSE {g}.xs END, "
        f"'ys', CASE WHEN {is_polygonal(g)} THEN {no_points} ELSE {g}.ys END, "
        f"'rings', CASE WHEN {is_polygonal(g)} THEN slice({g}.rings, 1, 0) ELSE {g}.rings END, "
        f"'anchors', filter({part_anchors(g)}, {w} -> {w}.y >= {s}.low AND {w}.y <= {s}.high), "
        f"'edges', filter({g}.edges, {e} -> greatest({e}.y1, {e}.y2) >= {s}.low AND least({e}.y1, {e}.y2) <= {s}.high)))"
    )
    rims = f"transform(sequence(0, {n} - 1), {k} -> named_struct('low', {rim(k)}, 'high', {rim(f'({k} + 1)')}, 'last', {k} = {n} - 1))"
    return f"flatten(transform(array({count}), {n} -> transform({rims}, {s} -> {cut})))"


def meets_strip(a: str, strip: str) -> str:
    """Whether a geometry meets what its strip has of another one (see ``strips``).

    Two geometries intersect where this holds for one of the strips that the first reaches.
    """
    b, k, near, e, f, e2, f2, v, w = f"{strip}.part_g", *(_v(x) for x in ("k", "near", "e", "f", "e", "f", "v", "w"))
    low, high = f"{strip}.low", f"{strip}.high"
    extent = f"named_struct('x0', {xmin(a)}, 'y0', greatest({ymin(a)}, {low}), 'x1', {xmax(a)}, 'y1', least({ymax(a)}, {high}))"
    of_strip = f"filter({b}.edges, {f} -> {_box_hits(f, f'{k}.x0', f'{k}.y0', f'{k}.x1', f'{k}.y1')})"
    crossing = _let(near, of_strip, f"exists({near}, {f2} -> exists({a}.edges, {e2} -> {segments_intersect(e2, f2)}))")
    firsts = f"CASE WHEN {is_puntal(a)} THEN {vertices(a)} ELSE {part_anchors(a)} END"
    within = f"exists({firsts}, {v} -> {v}.y >= {low} AND {v}.y <= {high} AND {covers_point(b, f'{v}.x', f'{v}.y')})"
    around = f"({is_polygonal(a)} AND exists({b}.anchors, {w} -> {covers_point(a, f'{w}.x', f'{w}.y')}))"
    test = _let(k, extent, f"({within} OR {crossing} OR {around})")
    return f"CASE WHEN {is_polygonal(b)} THEN ({usable(a)} AND coalesce({test}, false)) ELSE {intersects(a, b)} END"


def outline(g: str) -> str:
    """The edges of a geometry; single points are edges that end where they begin."""
    r = _v("r")
    x, y = f"{g}.xs[{r}.start]", f"{g}.ys[{r}.start]"
    points = f"transform(filter({g}.rings, {r} -> {r}.len = 1), {r} -> named_struct('x1', {x}, 'y1', {y}, 'x2', {x}, 'y2', {y}, 'part', {r}.part))"
    return f"concat({g}.edges, {points})"


def _rest(solid: str, edges: str) -> str:
    """A geometry of which only some edges are left."""
    none = "cast(array() AS array<double>)"
    return (
        f"named_struct('kind', CASE WHEN {solid} THEN 'Polygon' ELSE 'LineString' END, 'readable', true, 'empty', false, "
        f"'xs', {none}, 'ys', {none}, 'edges', {edges})"
    )


def outline_covers_point(solid: str, edges: str, px: str, py: str) -> str:
    """Whether a geometry covers a point, given its ``outline`` at the point's height from there to the right."""
    b = _v("b")
    return _let(b, _rest(solid, edges), covers_point(b, px, py))


def meets_outline(a: str, solid: str, edges: str) -> str:
    """Whether ``a`` meets a geometry, given the part of its ``outline`` beside ``a`` and to the right."""
    b, k, near, e, e2, f, v, w = (_v(x) for x in ("b", "k", "near", "e", "e", "f", "v", "w"))
    extent = f"named_struct('x0', {xmin(a)}, 'y0', {ymin(a)}, 'x1', {xmax(a)}, 'y1', {ymax(a)})"
    close = _let(k, extent, "{0}")
    touching = f"filter({edges}, {e} -> {_box_hits(e, f'{k}.x0', f'{k}.y0', f'{k}.x1', f'{k}.y1')})"
    crossing = f"exists({near}, {f} -> exists({a}.edges, {e2} -> {segments_intersect(e2, f)}))"
    around = f"exists({near}, {w} -> {covers_point(a, f'{w}.x1', f'{w}.y1')})"
    firsts = f"CASE WHEN {is_puntal(a)} THEN {vertices(a)} ELSE {part_anchors(a)} END"
    within = _let(b, _rest(solid, edges), f"exists({firsts}, {v} -> {covers_point(b, f'{v}.x', f'{v}.y')})")
    test = close.format(_let(near, touching, f"({crossing} OR {around})"))
    return f"({usable(a)} AND coalesce({test} OR {within}, false))"


def _ring_area2(g: str, r: str) -> str:
    i, acc = _v("i"), _v("acc")
    x0, y0 = f"{g}.xs[{r}.start]", f"{g}.ys[{r}.start]"
    return (
        f"aggregate({_ring_range(r, 1)}, 0D, ({acc}, {i}) -> {acc} + "
        f"({g}.xs[{i}] - {x0}) * ({g}.ys[{i} + 1] - {y0}) - ({g}.xs[{i} + 1] - {x0}) * ({g}.ys[{i}] - {y0}))"
    )


def area(g: str) -> str:
    """Planar area: outer rings minus holes, parts summed, orientation ignored."""
    r, acc = _v("r"), _v("acc")
    total = (
        f"aggregate({g}.rings, 0D, ({acc}, {r}) -> {acc} + "
        f"(CASE WHEN {r}.hole THEN -0.5D ELSE 0.5D END) * abs({_ring_area2(g, r)}))"
    )
    return f"CASE WHEN {usable(g)} AND {is_polygonal(g)} THEN {total} END"


def length(g: str) -> str:
    """Planar length of all segments (lines and rings)."""
    e, acc = _v("e"), _v("acc")
    total = f"aggregate({g}.edges, 0D, ({acc}, {e}) -> {acc} + hypot({e}.x2 - {e}.x1, {e}.y2 - {e}.y1))"
    return f"CASE WHEN {usable(g)} THEN {total} END"


def counts(g: str) -> tuple[str, str, str]:
    """(parts, holes, vertices) of a polygonal geometry."""
    r1, r2 = _v("r"), _v("r")
    return (
        f"size(filter({g}.rings, {r1} -> NOT {r1}.hole))",
        f"size(filter({g}.rings, {r2} -> {r2}.hole))",
        f"{g}.num_points",
    )

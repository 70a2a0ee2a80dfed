"""Decode ISO WKB (2D) into Spark-native coordinate arrays.

Spark 4.1 can hold a typed geometry but offers no accessors for it, so the
bytes are decoded once, on executors, in Arrow batches.  The result is a plain
struct of arrays; every measure and predicate in ``tessera.functions.geometry``
then runs as JVM-side higher-order functions over it.

Decoded struct (``GEOM_TYPE``):

* ``kind``        Point, LineString, Polygon, MultiPoint, MultiLineString or
                  MultiPolygon; null when the input is null or unreadable
* ``readable``    null for null input; false when the bytes are not exactly one
                  complete 2D WKB value; true otherwise
* ``big_endian``  first byte is 0 (null for null input)
* ``num_points``  coordinate pairs as stored, closing points included
* ``empty``       no coordinates, or a point with a NaN coordinate
* ``unclosed``    a polygon ring whose first and last points differ
* ``xs``, ``ys``  coordinates; rings of polygons are closed here even where the
                  stored ring is not, so every ring is a proper cycle
* ``rings``       one entry per ring, line or point: ``part`` (0-based part
                  index), ``hole`` (inner ring), ``start`` (0-based offset into
                  ``xs``/``ys``) and ``len``
"""

from __future__ import annotations

import struct
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

# Ship this module's code with the UDF so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GEOM_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("readable", T.BooleanType()),
        T.StructField("big_endian", T.BooleanType()),
        T.StructField("num_points", T.IntegerType()),
        T.StructField("empty", T.BooleanType()),
        T.StructField("unclosed", T.BooleanType()),
        T.StructField("xs", T.ArrayType(T.DoubleType())),
        T.StructField("ys", T.ArrayType(T.DoubleType())),
        T.StructField(
            "rings",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("part", T.IntegerType()),
                        T.StructField("hole", T.BooleanType()),
                        T.StructField("start", T.IntegerType()),
                        T.StructField("len", T.IntegerType()),
                    ]
                )
            ),
        ),
    ]
)

# WKB geometry type codes of the 2D ISO types this decoder accepts.
_KINDS = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
}
_MULTI_MEMBER = {4: 1, 5: 2, 6: 3}

_RING_TYPE = pa.struct(
    [("part", pa.int32()), ("hole", pa.bool_()), ("start", pa.int32()), ("len", pa.int32())]
)
_OUT_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("readable", pa.bool_()),
        ("big_endian", pa.bool_()),
        ("num_points", pa.int32()),
        ("empty", pa.bool_()),
        ("unclosed", pa.bool_()),
        ("xs", pa.list_(pa.float64())),
        ("ys", pa.list_(pa.float64())),
        ("rings", pa.list_(_RING_TYPE)),
    ]
)


_GROUP_VALUES, _GROUP_BYTES = 4096, 1 << 20  # decoded together at most


class _Bad(Exception):
    """The bytes are not one complete WKB value."""


class _Layout:
    """Where the coordinates of a WKB value lie.

    That follows from its length and its ``fixed`` bytes (byte orders, types and counts),
    so all values that share these are decoded alike.  ``code`` is None where they make
    no complete value.
    """

    def __init__(self, data: np.ndarray):
        self.buf = data.tobytes()
        self.pos = 0
        self.fixed: list[int] = []
        self.rings: list[tuple[int, int, int, int]] = []  # type code, part, place in the part, number of points
        self.coordinates = [np.zeros((0, 8), np.int64)]
        try:
            self.code: int | None = self._value(None, 0)
            if self.pos != len(self.buf):
                raise _Bad
        except _Bad:
            self.code = None

    def __len__(self) -> int:
        return sum(n for *_, n in self.rings)

    def _take(self, fmt: str) -> int:
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.buf):
            raise _Bad
        (value,) = struct.unpack_from(fmt, self.buf, self.pos)
        self.fixed += range(self.pos, self.pos + size)
        self.pos += size
        return value

    def _points(self, order: str, code: int, part: int, place: int, n: int) -> None:
        end = self.pos + 16 * n
        if end > len(self.buf):
            raise _Bad
        numbers = np.arange(self.pos, end).reshape(-1, 8)
        self.coordinates.append(numbers if order == "<" else numbers[:, ::-1])
        self.rings.append((code, part, place, n))
        self.pos = end

    def _value(self, expected: int | None, part: int) -> int:
        order = {0: ">", 1: "<"}.get(self._take("B"))
        if order is None:
            raise _Bad
        code = self._take(f"{order}I")
        if code not in _KINDS or expected not in (None, code):
            raise _Bad
        if code == 1:
            self._points(order, code, part, 0, 1)
        elif code == 2:
            self._points(order, code, part, 0, self._take(f"{order}I"))
        elif code == 3:
            for place in range(self._take(f"{order}I")):
                self._points(order, code, part, place, self._take(f"{order}I"))
        else:
            for own in range(self._take(f"{order}I")):
                self._value(_MULTI_MEMBER[code], own)
        return code


def _build(kinds, readable, big, npts, empty, unclosed, coord_off, xy, ring_off, rings):
    xs = pa.ListArray.from_arrays(pa.array(coord_off, pa.int32()), pa.array(xy[:, 0], pa.float64()))
    ys = pa.ListArray.from_arrays(pa.array(coord_off, pa.int32()), pa.array(xy[:, 1], pa.float64()))
    ring_struct = pa.StructArray.from_arrays(
        [
            pa.array(rings[0], pa.int32()),
            pa.array(rings[1], pa.bool_()),
            pa.array(rings[2], pa.int32()),
            pa.array(rings[3], pa.int32()),
        ],
        fields=list(_RING_TYPE),
    )
    rs = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), ring_struct)
    return pa.StructArray.from_arrays(
        [
            pa.array(kinds, pa.string()),
            pa.array(readable, pa.bool_()),
            pa.array(big, pa.bool_()),
            pa.array(npts, pa.int32()),
            pa.array(empty, pa.bool_()),
            pa.array(unclosed, pa.bool_()),
            xs,
            ys,
            rs,
        ],
        fields=list(_OUT_TYPE),
    )


def _alike(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray):
    """Groups of ``rows`` whose values have one layout, with their bytes."""
    by_length = rows[np.argsort(lengths[rows], kind="stable")]
    for same_length in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        size = int(lengths[same_length[0]]) if len(same_length) else 0
        step = max(1, min(_GROUP_VALUES, _GROUP_BYTES // max(size, 1)))
        for at in range(0, len(same_length), step):
            left = same_length[at : at + step]
            if len(left) == 1:
                raw = data[None, starts[left[0]] : starts[left[0]] + size]
            else:
                raw = data[starts[left][:, None] + np.arange(size)]
            while len(left):
                layout = _Layout(raw[0])
                fixed = np.take(raw, np.array(layout.fixed, np.int64), axis=1)
                same = (fixed == fixed[0]).all(axis=1)
                yield layout, left[same], raw[same]
                left, raw = left[~same], raw[~same]


def _rings(layout: _Layout, raw: np.ndarray):
    """Values of one layout, split by which rings are open and which points have no place.

    Gives which of the values they are, their points with open rings closed, the length
    of every ring, and whether a ring was open.
    """
    points = np.take(raw, np.concatenate(layout.coordinates).ravel(), axis=1).view("<f8").reshape(len(raw), len(layout), 2)
    ends = np.cumsum([0, *(n for *_, n in layout.rings)])
    odd = np.zeros((len(raw), len(layout.rings)), bool)
    for i, (code, _, _, n) in enumerate(layout.rings):
        if code == 1:
            odd[:, i] = np.isnan(points[:, ends[i]]).any(axis=1)
        elif code == 3 and n:
            odd[:, i] = (points[:, ends[i]] != points[:, ends[i + 1] - 1]).any(axis=1)
    kinds, which = np.unique(odd, axis=0, return_inverse=True) if odd.any() else (odd[:1], np.zeros(len(raw), np.int64))
    for kind, flags in enumerate(kinds):
        own, index = np.flatnonzero(which.ravel() == kind), [np.zeros(0, np.int64)]
        for (code, *_), first, end, flag in zip(layout.rings, ends, ends[1:], flags, strict=False):
            index.append(np.arange(first, end if code != 1 or not flag else first))
            if code == 3 and flag:
                index.append(np.array([first]))
        sizes = [n if not flag else 0 if code == 1 else n + 1 for (code, *_, n), flag in zip(layout.rings, flags, strict=True)]
        is_open = any(code == 3 and flag for (code, *_), flag in zip(layout.rings, flags, strict=True))
        yield own, points[own][:, np.concatenate(index)], np.array(sizes, np.int64), is_open


def decode_arrow(arr: pa.Array) -> pa.StructArray:
    """Decode a binary Arrow array of WKB values into ``GEOM_TYPE`` rows.

    Values of equal length and structure are decoded together.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = arr.cast(pa.binary()) if arr.type != pa.binary() else arr
    n = len(arr)
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    _, ends, values = arr.buffers()
    offsets = np.frombuffer(ends, np.int32)[arr.offset : arr.offset + n + 1].astype(np.int64) if n else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.empty(0, np.uint8)
    lengths = np.diff(offsets)

    kinds, readable, big, counts, empty, unclosed = (np.full(n, None, dtype=object) for _ in range(6))
    n_points, n_rings = np.zeros((2, n), np.int64)
    found = []
    for layout, rows, raw in _alike(data, offsets[:-1], lengths, np.flatnonzero(valid)):
        big[rows] = bool(layout.buf) and layout.buf[0] == 0
        readable[rows] = layout.code is not None
        if layout.code is None:
            continue
        kinds[rows] = _KINDS[layout.code]
        for own, points, sizes, is_open in _rings(layout, raw):
            own = rows[own]
            n_points[own], n_rings[own] = points.shape[1], len(sizes)
            empty[own], unclosed[own] = points.shape[1] == 0, is_open
            counts[own] = 0 if layout.code == 1 and points.shape[1] == 0 else len(layout)
            found.append((own, points, sizes, layout))
    coord_off, ring_off = (np.concatenate(([0], np.cumsum(x))) for x in (n_points, n_rings))
    xy = np.empty((coord_off[-1], 2))
    rings = np.empty((4, ring_off[-1]), np.int64)
    for own, points, sizes, layout in found:
        xy[coord_off[own][:, None] + np.arange(points.shape[1])] = points
        described = [(part, place > 0) for _, part, place, _ in layout.rings]
        parts, holes = np.array(described, np.int64).reshape(-1, 2).T
        rings[:, ring_off[own][:, None] + np.arange(len(sizes))] = np.array([parts, holes, np.cumsum(sizes) - sizes, sizes])[:, None]
    return _build(kinds, readable, big, counts, empty, unclosed, coord_off, xy, ring_off, (rings[0], rings[1].astype(bool), *rings[2:]))


@arrow_udf(GEOM_TYPE)
def _decode_udf(wkb: pa.Array) -> pa.Array:
    return decode_arrow(wkb)


def decode(wkb: Column | str) -> Column:
    """Decoded geometry struct (see module doc) of a WKB binary column."""
    col = F.col(wkb) if isinstance(wkb, str) else wkb
    return _decode_udf(col)

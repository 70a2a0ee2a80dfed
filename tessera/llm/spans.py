"""Vectorised work on the texts of an Arrow batch: blocks, word spans and hashes.

Texts are handled as UTF-8 bytes.  A block holds neighbouring whole texts of
some ten thousand bytes, so that the arrays derived from it stay small however many
rows a batch has.  Spans are hashed with a polynomial modulo 2^64 whose prefix
sums give the hash of any span in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15  # odd and 5 modulo 8, so its powers have the longest period
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Whole texts of the rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word spans in a block; row i owns the words ``rows[i]`` to ``rows[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def byte_table(test) -> np.ndarray:
    return np.array([bool(test(b)) for b in range(256)])


LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Letters, digits and everything beyond ASCII.
WORD_BYTES = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
#: Everything but white space.
VISIBLE_BYTES = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Neighbouring texts in blocks of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return
    _, ends, values = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        own = offsets[first : last + 1]
        yield Block(first, last, data[own[0] : own[-1]], own - own[0])
        first = last


def words(block: Block, table: np.ndarray) -> Words:
    """Longest runs of bytes that ``table`` marks; none crosses a text's end."""
    inside = table[block.data]
    n = len(inside)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(block.offsets), np.int64))
    cut = np.zeros(n + 1, bool)
    cut[block.offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        steps = np.full(max(n, 2 * len(known), BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Prefix sums that ``span_hashes`` needs, over bytes or over hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _powers_of(_BASE, len(values))
    np.cumsum(terms, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``, alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(sums))[starts])


def word_hashes(block: Block, spans: Words) -> np.ndarray:
    return span_hashes(prefix_hashes(block.data), spans.starts, spans.ends)


def gram_starts(rows: np.ndarray, n: int) -> np.ndarray:
    """First words of all runs of ``n`` words that lie within one row."""
    room = np.repeat(rows[1:], np.diff(rows)) - np.arange(rows[0], rows[-1])
    return np.flatnonzero(room >= n) + rows[0]


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions whose value is the smallest of some ``width`` neighbours."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    smallest = sliding(np.minimum, values, width)
    edge = np.zeros(width - 1, values.dtype)
    reach = sliding(np.maximum, np.concatenate((edge, smallest, edge)), width)
    return np.flatnonzero(values == reach)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed longs that Spark stores."""
    return values.view(np.int64)

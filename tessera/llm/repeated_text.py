"""Removal of long byte strings that occur more than once in a corpus.

The suffixes that matter are those whose first ``length`` bytes occur again.
Each suffix is filed under an anchor: the short string with the smallest hash
within its first ``length`` bytes.  Equal suffixes have equal anchors, and
neighbouring suffixes mostly share one, so they travel as one segment of text.

* Anchors that occur once need no further look.
* Where all segments of an anchor are equal, all their suffixes are repeated.
* The other segments are range-partitioned by their leading bytes with sampled
  splitters.  Buckets sort their suffixes locally by multikey quicksort; strings
  of an anchor that reaches over a bucket's boundary are compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import bit_table, broadcast, may_contain, text_key
from tessera.session import ensure_checkpoint_dir, work_dir

ANCHOR_BYTES = 32
FILTER_BITS = 27
BUCKET_BYTES = 4 << 20
_PIECE = 1 << 23
_POSITION_BITS = 24

_SEGMENT = "doc_id long, text_key long, first long, suffixes int, anchor long, segment long, leading long, piece binary"
_RUN = "doc_id long, text_key long, first long, size long, open long"


def _segments(block: spans.Block, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, first suffix, number of suffixes, anchor position and hashes of all segments.

    Positions count from the start of the block.  A text of many megabytes is
    taken in pieces that overlap by less than ``length`` bytes.
    """
    n, width = len(block.data), length - ANCHOR_BYTES + 1
    for at in range(0, max(n - length + 1, 0), _PIECE):
        data = block.data[at : at + _PIECE + length - 1]
        sums = spans.prefix_hashes(data)
        grams = np.arange(len(data) - ANCHOR_BYTES + 1)
        hashes = spans.span_hashes(sums, grams, grams + ANCHOR_BYTES)
        low = np.uint64((1 << _POSITION_BITS) - 1)
        smallest = spans.sliding(np.minimum, (hashes & ~low) | grams.astype(np.uint64), width)
        row = np.searchsorted(block.offsets, at + np.arange(len(smallest)), "right") - 1
        own = np.flatnonzero(at + np.arange(len(smallest)) + length <= block.offsets[row + 1])
        if not len(own):
            continue
        anchors = (smallest[own] & low).astype(np.int64)
        new = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(own, prepend=-1) != 1) | (np.diff(row[own], prepend=-1) != 0))
        first, count = own[new], np.diff(np.append(new, len(own)))
        segment = spans.span_hashes(sums, first, first + count + length - 1)
        yield row[first], at + first, count, at + anchors[new], spans.signed(hashes[anchors[new]]), spans.signed(segment)


def _anchor_rows(length: int):
    def rows(batches):
        for batch in batches:
            for block in spans.blocks(batch.column(0)):
                for *_, anchor, segment in _segments(block, length):
                    yield pa.record_batch([pa.array(anchor), pa.array(segment)], ["anchor", "segment"])

    return rows


def _segment_rows(length: int, repeated, mixed):
    """Segments of repeated anchors; with their text where segments of an anchor differ."""

    def rows(batches):
        for batch in batches:
            for block in spans.blocks(batch.column(2)):
                for row, first, count, at, anchor, segment in _segments(block, length):
                    kept = np.flatnonzero(may_contain(repeated.value, FILTER_BITS, anchor))
                    differ = may_contain(mixed.value, FILTER_BITS, anchor[kept])
                    text, own = block.data.tobytes(), row[kept]
                    pieces = [
                        text[a : a + n + length - 1] if d else None
                        for a, n, d in zip(first[kept].tolist(), count[kept].tolist(), differ.tolist(), strict=True)
                    ]
                    lead = [int.from_bytes(text[a : a + 7], "big") for a in at[kept].tolist()]
                    yield pa.record_batch(
                        [
                            batch.column(0).take(pa.array(block.first + own)),
                            batch.column(1).take(pa.array(block.first + own)),
                            pa.array(first[kept] - block.offsets[own], pa.int64()),
                            pa.array(count[kept], pa.int32()),
                            pa.array(anchor[kept]),
                            pa.array(segment[kept]),
                            pa.array(lead, pa.int64()),
                            pa.array(pieces, pa.binary()),
                        ],
                        ["doc_id", "text_key", "first", "suffixes", "anchor", "segment", "leading", "piece"],
                    )

    return rows


def repeated_suffixes(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each start equal those from another start.

    Multikey quicksort: sort by the first characters, then only within ties by
    the next, where a character is a growing run of bytes.
    """
    tied, group, at, step = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0, 8
    while at < length and len(tied):
        end = min(length, at + step)
        character = spans.span_hashes(sums, starts[tied] + at, starts[tied] + end)
        order = np.lexsort((character, group)) if at else np.argsort(character)
        tied, group, character = tied[order], group[order], character[order]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (character[1:] != character[:-1])))
        group = np.cumsum(new)
        keep = np.bincount(group)[group] > 1
        tied, group, at, step = tied[keep], group[keep], end, step * 8
    found = np.zeros(len(starts), bool)
    found[tied] = True
    return found


def _runs_of_bucket(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated suffixes of one bucket as runs, and what may also occur beyond its ends."""
    block = spans.Block(0, len(rows), *_joined(rows["piece"]))
    counts = rows["suffixes"].to_numpy().astype(np.int64)
    anchors = rows["anchor"].to_numpy()
    row = np.repeat(np.arange(len(rows)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = block.offsets[row] + inner
    sums = spans.prefix_hashes(block.data)
    found = repeated_suffixes(sums, starts, length)
    # Runs of neighbouring repeated suffixes of one segment.
    hits = np.flatnonzero(found)
    new = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(row[hits], prepend=-1) != 0))
    begin, size = hits[new], np.diff(np.append(new, len(hits))) + length - 1
    # The first and the last anchor may go on in the neighbouring buckets.
    edge = np.flatnonzero((anchors[row] == anchors[0]) | (anchors[row] == anchors[-1]))
    strings, which = np.unique(spans.span_hashes(sums, starts[edge], starts[edge] + length), return_index=True)
    at = np.concatenate((begin, edge[which]))
    first = rows["first"].to_numpy()[row[at]] + inner[at]
    return pa.record_batch(
        [
            rows["doc_id"].combine_chunks().take(pa.array(row[at])),
            rows["text_key"].combine_chunks().take(pa.array(row[at])),
            pa.array(first, pa.int64()),
            pa.array(np.concatenate((size, np.full(len(which), length))), pa.int64()),
            pa.array(np.concatenate((np.zeros(len(begin), np.int64), spans.signed(strings))), mask=np.arange(len(at)) < len(begin)),
        ],
        ["doc_id", "text_key", "first", "size", "open"],
    )


def _joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    block = next(spans.blocks(texts, 1 << 62))
    return block.data, block.offsets


def _sorted_buckets(length: int, bucket_bytes: int):
    """Cut the sorted rows of a partition into buckets of bounded size."""

    def rows(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                held.append(part)
                size += part.column("piece").nbytes
                if size >= bucket_bytes:
                    yield _runs_of_bucket(pa.Table.from_batches(held), length)
                    held, size = [], 0
        if size:
            yield _runs_of_bucket(pa.Table.from_batches(held), length)

    return rows


def repeated_runs(docs: DataFrame, length: int = 200, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Spans covered by ``length``-byte strings that occur more than once.

    Returns doc_id, text_key, first, size; the spans of a text may overlap.  A
    task sorts the suffixes of about ``bucket_bytes`` of segments at a time.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"length must be at least {2 * ANCHOR_BYTES}")
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key("text").alias("text_key"), "text")
    anchors = (
        texts.select("text")
        .mapInArrow(_anchor_rows(length), "anchor long, segment long")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("segment").alias("lowest"), F.max("segment").alias("highest"))
        .filter("n > 1")
        .select("anchor", (F.col("lowest") != F.col("highest")).alias("mixed"))
        .checkpoint()
    )
    repeated = broadcast(docs, bit_table(anchors, "anchor", FILTER_BITS))
    mixed = broadcast(docs, bit_table(anchors.filter("mixed"), "anchor", FILTER_BITS))
    folder = work_dir(docs.sparkSession, "segments")
    texts.mapInArrow(_segment_rows(length, repeated, mixed), _SEGMENT).write.parquet(folder)
    segments = docs.sparkSession.read.schema(_SEGMENT).parquet(folder)
    whole = (
        segments.filter("piece IS NULL")
        .select("doc_id", "text_key", "first", (F.col("suffixes") + (length - 1)).cast("long").alias("size"), "anchor")
        .join(anchors.select("anchor"), "anchor")
        .drop("anchor")
    )
    compared = (
        segments.filter("piece IS NOT NULL")
        .repartitionByRange("leading", "anchor", "segment", "text_key", "doc_id")
        .sortWithinPartitions("leading", "anchor")
        .mapInArrow(_sorted_buckets(length, bucket_bytes), _RUN)
        .checkpoint()
    )
    across = (
        compared.filter("open IS NOT NULL")
        .groupBy("open")
        .agg(F.collect_list(F.struct("doc_id", "text_key", "first", "size")).alias("found"))
        .filter("size(found) > 1")
        .select(F.inline("found"))
    )
    return whole.unionByName(compared.filter("open IS NULL").drop("open")).unionByName(across)


def _without(text: bytes, runs: list[dict]) -> tuple[bytes, int, int]:
    """``text`` without the runs, the bytes that are gone, and the number of maximal runs."""
    merged: list[list[int]] = []
    for begin, end in sorted((r["first"], r["first"] + r["size"]) for r in runs):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    bounds = [0, *(x for run in merged for x in run), len(text)]
    kept = b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))
    return kept, len(text) - len(kept), len(merged)


def _cut(names: list[str]):
    def rows(batches):
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary()).fill_null(b"")
            found = [_without(t.as_py(), r.as_py() or []) for t, r in zip(texts, batch.column(1), strict=True)]
            sizes = [pa.array([x[i] for x in found], pa.int64()) for i in (1, 2)]
            columns = [pc.binary_length(texts).cast(pa.int64()), *sizes, pa.array([x[0] for x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.column(2).flatten(), *columns], names)

    return rows


_RESULTS = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte that a repeated ``length``-byte string covers from all texts.

    ``docs`` needs doc_id and text.  Returns its rows and columns, without text
    and with n_bytes, n_removed, n_spans (maximal removed runs) and kept, the
    remaining bytes, which may begin or end within a character; columns that have
    these names already are replaced.  Null texts count as empty.  A row that is
    repeated is a copy of itself, so its text goes in both places.
    """
    runs = (
        repeated_runs(docs, length)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("first", "size")).alias("runs"))
        .select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "runs")
    )
    kept = [c for c in docs.columns if c != "text" and c not in _RESULTS]
    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, *(F.lit(None).cast(kind).alias(c) for c, kind in _RESULTS.items())).schema
    # The rows travel as structs, so that no name of theirs meets one of the runs.
    rows = docs.select("text", F.struct(*own).alias("row"))
    same = F.col("row")["doc_id"].cast("long").eqNullSafe(F.col("own_id")) & (text_key("text") == F.col("own_key"))
    return rows.join(runs, same, "left").select("text", "runs", "row").mapInArrow(_cut([*kept, *_RESULTS]), schema)


def repeated_text_removal(spark, source: str) -> DataFrame:
    """What removing repeated 200-byte strings takes from every document, as digests."""
    cut = remove_repeated_text(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

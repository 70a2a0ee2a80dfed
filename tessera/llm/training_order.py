"""Token sequences written to disk in the order in which training reads them.

Documents are encoded, joined by an end-of-text token and cut into sequences of
one length.  A keyed Feistel permutation gives every sequence its slot in a random
order without sorting by random numbers or keeping a table: half of the bits of an
index are mixed into the other half, round by round, and a result beyond the last
slot is permuted again.  Each shard holds a run of slots at a fixed stride, so a
reader finds any slot by arithmetic and can go on from where it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os import environ, path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe
from tessera.llm.files import local_path, read_file, write_file
from tessera.llm.filters import broadcast
from tessera.llm.spans import mix
from tessera.session import work_dir

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
SEPARATOR = "<|endoftext|>"
_ROUNDS = 4


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where each index below ``size`` goes in the permutation that ``key`` names."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 63)) * np.uint64(_ROUNDS + 1))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def token_type(tokenizer: bpe.Tokenizer) -> np.dtype:
    return np.dtype("<u2" if max(tokenizer.bytes) < 1 << 16 else "<u4")


def pack_sequences(docs: DataFrame, definition: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of ``length`` tokens (part, place, n_tokens, tokens), packed within each partition.

    Every text is followed by the end-of-text token; the last sequence of a
    partition is filled up with it.  Null and empty texts add nothing.
    """
    shared = broadcast(docs, definition)

    def rows(batches):
        tokenizer = bpe.tokenizer_of_worker(shared)
        end, kind = tokenizer.special[SEPARATOR.encode()], token_type(tokenizer)
        held, place = np.zeros(0, kind), 0
        for batch in batches:
            for _, _, ids, bounds in tokenizer.encode_batch(batch.column(0)):
                held = np.concatenate((held, np.insert(ids, np.unique(bounds[1:][np.diff(bounds) > 0]), end).astype(kind)))
                n = len(held) // length
                yield _sequences(held[: n * length], length, place, length)
                held, place = held[n * length :], place + n
        if len(held):
            yield _sequences(np.append(held, np.full(length - len(held), end, kind)), length, place, len(held))

    packed = docs.select("text").mapInArrow(rows, "place long, n_tokens int, tokens binary")
    return packed.withColumn("part", F.spark_partition_id())


def _sequences(tokens: np.ndarray, length: int, place: int, used: int) -> pa.RecordBatch:
    n = len(tokens) // length
    texts = [row.tobytes() for row in tokens.reshape(n, length)]
    return pa.record_batch(
        [pa.array(np.arange(place, place + n)), pa.array([used] * n, pa.int32()), pa.array(texts, pa.binary())], ["place", "n_tokens", "tokens"]
    )


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_shards(sequences: DataFrame, folder: str, key: int, per_shard: int = SHARD_SEQUENCES) -> DataFrame:
    """Write stored ``sequences`` in training order and return slot, shard, n_tokens and digest of each.

    ``sequences`` is read more than once and must give the same rows each time.
    """
    # One number for each partition that packed sequences.
    counts = {row["part"]: row["n"] for row in sequences.groupBy("part").agg(F.count("*").alias("n")).toLocalIterator()}
    sizes = np.zeros(max(counts, default=-1) + 2, np.int64)
    for part, n in counts.items():
        sizes[part + 1] = n
    before = np.cumsum(sizes)
    size = int(before[-1])

    def placed(batches):
        for batch in batches:
            slots = permute(before[batch.column(0).to_numpy()] + batch.column(1).to_numpy(), size, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(slots // per_shard), *batch.columns[2:]], ["slot", "shard", "n_tokens", "tokens"])

    def written(batches):
        held, current = [], None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[1] != current and held:
                    yield _stored(folder, held)
                    held = []
                current = row[1]
                held.append(row)
        if held:
            yield _stored(folder, held)

    slots = sequences.select("part", "place", "n_tokens", "tokens").mapInArrow(placed, "slot long, shard long, n_tokens int, tokens binary")
    ordered = slots.repartitionByRange("shard").sortWithinPartitions("slot")
    return ordered.mapInArrow(written, "slot long, shard long, n_tokens int, digest string")


def _stored(folder: str, rows: list[tuple]) -> pa.RecordBatch:
    write_file(folder, shard_name(rows[0][1]), (row[3] for row in rows))
    digests = [hashlib.sha256(row[3]).hexdigest() for row in rows]
    columns = [pa.array([row[i] for row in rows]) for i in (0, 1)]
    return pa.record_batch([*columns, pa.array([row[2] for row in rows], pa.int32()), pa.array(digests)], ["slot", "shard", "n_tokens", "digest"])


def read_sequences(folder: str, slot: int, size: int, kind: np.dtype, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` to the last of ``size``, in training order."""
    while slot < size:
        name = f"{folder}/{shard_name(slot // per_shard)}"
        file = local_path(name)
        tokens = np.memmap(file, kind, "r") if file else np.frombuffer(read_file(name), kind)
        yield from tokens.reshape(-1, length)[slot % per_shard :]
        slot = (slot // per_shard + 1) * per_shard


def document_training_order(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token sequences in training order; a row for each sequence."""
    definition = bpe.read_definition(path.join(environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = work_dir(spark, "training-order")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    pack_sequences(docs, definition).write.option("compression", "zstd").parquet(f"{folder}/sequences")
    return write_shards(spark.read.parquet(f"{folder}/sequences"), f"{folder}/shards", key=1)

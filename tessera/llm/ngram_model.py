"""Interpolated modified Kneser-Ney n-gram model of a corpus, and text scores by it.

Words and n-grams are counted in Spark and stored as sorted arrays in a folder
that all workers share.  Workers map the arrays into memory and look up a batch of
texts at once.  A word's id is its place in the sorted array of word hashes.  An
n-gram is found by 48 bits of a hash of its ids in its shard.  A hash deals out the
n-grams, so those that begin with a frequent word fill no shard alone; from three
words on, those with the same context share a shard, which can sum up the context.

Each length is counted by a job of its own, and what a job shuffled is removed at its
end, so the disk holds the n-grams of one length beside the model.

The longest n-grams count how often they occur, as do those at a text's start.  The
shorter ones count the different words before them.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.files import local_path, read_file, write_file
from tessera.session import claim, remove_own, work_dir

SHARD_TOKENS = 1 << 22
ORDER = 3  # words in the longest n-grams that documents are scored by
_BATCH_BYTES = 1 << 22
_COUNTED_BYTES = 1 << 24  # text whose equal n-grams are added up before they travel
_END = np.uint64(0xD1B54A32D192ED03)  # stands for a text's end, and for what precedes its first word
_UNKNOWN = 0xFFFFFFFF  # id of words that training did not see
_LOW = np.uint64((1 << 48) - 1)  # the bits of a key that its shard stores
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKED = "kind string, length int, shard long, ids binary, counts binary"


class Model(NamedTuple):
    """Where the arrays lie, and the figures that hold for all words."""

    folder: str
    word_offsets: np.ndarray  # first id of each shard of words
    shards: int  # of the n-grams of each length
    tokens: int
    discounts: np.ndarray  # a row for each length, for n-grams that count once, twice and more often


def _save(folder: str, name: str, array: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.save(buffer, array)
    write_file(folder, f"{name}.npy", [buffer.getbuffer()])


def _load(folder: str, name: str) -> np.ndarray:
    """Map an array into memory, or read it where the folder is not mounted."""
    path = local_path(f"{folder}/{name}.npy")
    return np.load(path, mmap_mode="r") if path else np.load(io.BytesIO(read_file(f"{folder}/{name}.npy")))


def _tokens(texts: pa.Array, limit: int = _BATCH_BYTES):
    """First row, hashes of the tokens and where each text's begin, for some texts at a time."""
    for large in spans.blocks(texts, limit):
        hashes, sizes = [], []
        for block in spans.blocks(texts.slice(large.first, large.last - large.first)):
            lower = block._replace(data=spans.LOWER[block.data])
            words = spans.words(lower, spans.VISIBLE_BYTES)
            hashes.append(np.insert(spans.word_hashes(lower, words), words.rows[1:], _END))
            sizes.append(np.diff(words.rows) + 1)
        yield large.first, np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[new], np.add.reduceat(counts, new) if len(new) else counts


def _pack(kind: str, length: int, shards: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each shard; ``shards`` are in order, and the last axis of the arrays follows them.

    All first bytes of the numbers come first, then all second ones and so on, as
    the many high bytes of 0 take no room when compressed.  The size comes before them.
    """
    numbers, first = np.unique(shards, return_index=True)
    bounds = [*first.tolist(), len(shards)]

    def cut(array: np.ndarray) -> pa.Array:
        numbers = np.ascontiguousarray(np.atleast_2d(array))
        parts = numbers.view(np.uint8).reshape(*numbers.shape, numbers.itemsize).transpose(0, 2, 1)
        plain = (parts[..., a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False))
        return pa.array([len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in plain], pa.binary())

    return pa.record_batch(
        [pa.array([kind] * len(numbers), pa.string()), pa.array([length] * len(numbers), pa.int32()), pa.array(numbers, pa.int64()), cut(ids), cut(counts)],
        ["kind", "length", "shard", "ids", "counts"],
    )


def _numbers(packed, dtype, rows: int) -> np.ndarray:
    size = int.from_bytes(memoryview(packed)[:8], "little")
    plain = pa.decompress(memoryview(packed)[8:], size, "zstd")
    parts = np.frombuffer(plain, np.uint8).reshape(rows, np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(parts.transpose(0, 2, 1)).view(dtype)[..., 0]


def _unpack(column: pa.ChunkedArray, dtype, rows: int = 1) -> np.ndarray:
    return np.concatenate([_numbers(x.as_buffer(), dtype, rows) for x in column], axis=1)


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


class Words:
    """Looks up word ids and counts."""

    def __init__(self, folder: str, offsets: np.ndarray):
        self.offsets = offsets
        self.hashes = [_load(folder, f"words-{i}") for i in range(len(offsets) - 1)]
        self.counts = [_load(folder, f"counts-{i}") for i in range(len(offsets) - 1)]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts."""
        distinct, which = np.unique(hashes, return_inverse=True)
        found = np.zeros((2, len(distinct)), np.int64)
        found[0] = _UNKNOWN
        bounds = np.searchsorted(_word_shard(distinct, len(self.hashes)), np.arange(len(self.hashes) + 1))
        for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if a < b and len(self.hashes[i]):
                at = np.minimum(np.searchsorted(self.hashes[i], distinct[a:b]), len(self.hashes[i]) - 1)
                known = self.hashes[i][at] == distinct[a:b]
                found[:, a:b][:, known] = np.array([self.offsets[i] + at, self.counts[i][at]])[:, known]
        return found[0].astype(np.uint32)[which], found[1][which]


def _extended(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Keys of n-grams with one more word; the key of no word is 0."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15) + ids + np.uint64(1)
    for _ in range(2):
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _keys(ids: np.ndarray) -> np.ndarray:
    """Keys of the n-grams whose first words are in the first row of ``ids``, and so on."""
    keys = np.zeros(ids.shape[1], np.uint64)
    for row in ids:
        keys = _extended(keys, row)
    return keys


def _ngrams(ids: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``order`` words up to each token, a column for each, and how many of them the text has.

    A text's start is its first word, with the id of the end.
    """
    place = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    rows = [np.where(place >= back, np.roll(ids, back), ids[-1]) for back in range(order - 1, -1, -1)]
    return np.array(rows), np.minimum(place + 2, order)


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where in it each distinct key begins."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))


def _homes(keys: np.ndarray, contexts: np.ndarray, length: int) -> np.ndarray:
    """The hashes that deal out n-grams: of their contexts from three words on, else their own."""
    return contexts if length > 2 else keys


def _save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """A column of counts for each key of a table.

    Most keys share their counts with many others, so a byte names one of the 255
    most frequent columns; the few other keys lie apart.
    """
    _, first, which, often = np.unique(_keys(counts.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    by_use = np.argsort(-often)
    codes = np.argsort(by_use)[which]
    rare = np.flatnonzero(codes >= 255)
    _save(folder, f"{name}-codes", np.minimum(codes, 255).astype(np.uint8))
    _save(folder, f"{name}-rare", np.array([rare, codes[rare]], np.uint32))
    _save(folder, f"{name}-counts", counts[:, first[by_use]])


def _save_table(folder: str, name: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Sorted keys of 48 bits and their counts.  A last key, which counts 0, ends every search."""
    keys = np.append(keys, _LOW)
    _save(folder, f"{name}-keys", (keys >> np.uint64(16)).astype(np.uint32))
    _save(folder, f"{name}-ends", keys.astype(np.uint16))
    _save_counts(folder, name, np.pad(counts, ((0, 0), (0, 1))))


def _places(stored: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` a table holds, and where."""
    start, end = (keys >> np.uint64(16)).astype(np.uint32), keys.astype(np.uint16)
    at = np.searchsorted(stored, start)
    same = np.flatnonzero(stored[at] == start)
    at, start, end = at[same], start[same], end[same]
    # A few keys differ only in their ends.
    while len(late := np.flatnonzero((stored[at] == start) & (ends[at] < end))):
        at[late] += 1
    known = (stored[at] == start) & (ends[at] == end)
    return same[known], at[known]


def _save_pairs(folder: str, shard: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Store the counts of pairs of words beside those that they have as contexts; which keys are no contexts."""
    other = np.ones(len(keys), bool)
    try:
        stored, ends = (_load(folder, f"contexts-3-{shard}-{part}") for part in ("keys", "ends"))
    except FileNotFoundError:
        return other
    known, at = _places(stored, ends, keys)
    beside = np.zeros((1, len(stored)), np.int64)
    beside[0, at] = counts[known]
    _save_counts(folder, f"pairs-{shard}", beside)
    other[known] = False
    return other


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts from how many keys occur one to four times."""
    n = np.maximum(n.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    k = np.arange(1, 4)
    # In a corpus too small for the estimate, half a count is taken off.
    found = k - (k + 1) * y * n[1:] / n[:-1]
    return np.where((found > 0) & (found < k), found, 0.5)


def _per_level(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The discount for each count; none for a count of 0."""
    return np.concatenate(([0.0], values))[np.minimum(counts, 3)]


def train(texts: DataFrame, folder: str, order: int = 2) -> Model:
    """Count the n-grams of up to ``order`` words in ``texts`` (one text column) and store the model in ``folder``."""
    conf = texts.sparkSession.conf
    kept = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return _train(texts, folder, order)
    finally:
        conf.set(_CLEANUP, kept)


def _train(texts: DataFrame, folder: str, order: int) -> Model:
    spark = texts.sparkSession
    name = texts.columns[0]
    size = texts.select(F.coalesce(F.sum(F.octet_length(name)), F.lit(0))).first()[0]
    shards = 1 + size // (8 * SHARD_TOKENS)
    ngram_shards = 2 * shards

    def count_words(batches):
        for batch in batches:
            held = [np.unique(hashes, return_counts=True) for _, hashes, _ in _tokens(batch.column(0))]
            if held:
                keys, counts = _summed(*(np.concatenate(x) for x in zip(*held, strict=True)))
                yield _pack("words", 1, _word_shard(keys, shards), keys, counts.astype(np.uint32))

    def store_words(rows: pa.Table) -> pa.Table:
        keys, counts = _summed(_unpack(rows["ids"], np.uint64)[0], _unpack(rows["counts"], np.uint32)[0].astype(np.int64))
        shard = rows["shard"][0].as_py()
        _save(folder, f"words-{shard}", keys)
        _save(folder, f"counts-{shard}", counts)
        return pa.table({"shard": [shard], "words": [len(keys)], "tokens": [int(counts.sum())]})

    stored = texts.mapInArrow(count_words, _PACKED).groupBy("shard").applyInArrow(store_words, "shard long, words long, tokens long")
    sizes = np.zeros((2, shards), np.int64)
    for row in stored.collect():
        sizes[:, row["shard"]] = row["words"], row["tokens"]
    for i in np.flatnonzero(sizes[0] == 0):
        _save(folder, f"words-{i}", np.zeros(0, np.uint64))
        _save(folder, f"counts-{i}", np.zeros(0, np.int64))
    offsets = np.concatenate(([0], np.cumsum(sizes[0])))

    def packed(ids: np.ndarray, counts: np.ndarray | None = None) -> pa.RecordBatch:
        """Distinct n-grams with the sums of their counts, or how often they are there."""
        keys = _keys(ids)
        by_key, new = _grouped(keys)
        sums = np.diff(new, append=len(keys)) if counts is None else np.add.reduceat(counts[by_key], new)
        first = by_key[new]
        ids = ids[:, first]
        shard = _word_shard(_homes(keys[first], _keys(ids[:-1]), len(ids)), ngram_shards)
        # Equal first words lie together, which compresses well.
        near = np.argsort(ids[0].astype(np.uint64) << np.uint64(32) | ids[min(1, len(ids) - 1)])
        near = near[np.argsort(shard[near].astype(np.uint16), kind="stable")]
        return _pack("ngrams", len(ids), shard[near], ids[:, near], sums[near].astype(np.uint32))

    def count_ngrams(batches):
        words = Words(folder, offsets)
        for batch in batches:
            for _, hashes, bounds in _tokens(batch.column(0), _COUNTED_BYTES):
                ids, reach = _ngrams(words.find(hashes)[0], bounds, order)
                for length in range(min(2, order), order + 1):
                    yield packed(ids[order - length :, reach == length])

    def store_ngrams(rows: pa.Table, length: int, shard: int) -> pa.Table:
        ids, counts = _unpack(rows["ids"], np.uint32, length), _unpack(rows["counts"], np.uint32)[0].astype(np.int64)
        keys = _keys(ids) & _LOW
        by_key, new = _grouped(keys)
        counts, first = np.add.reduceat(counts[by_key], new), by_key[new]
        keys, ids = keys[first], ids[:, first]
        apart = _save_pairs(folder, shard, keys, counts) if length == 2 < order else slice(None)
        _save_table(folder, f"ngrams-{length}-{shard}", keys[apart], counts[None, apart])
        often = np.array([[(counts == k).sum() for k in range(1, 5)]], np.int64).T
        parts = [_pack("often", length, np.array([shard]), np.zeros(1, np.uint64), often)]
        # What follows each context: all counts, and how many words count once, twice and more often.
        contexts = _keys(ids[:-1])
        by_key, new = _grouped(contexts & _LOW if length > 2 else contexts)
        contexts, counts = contexts[by_key[new]], counts[by_key]
        follow = np.array([np.add.reduceat(x, new, dtype=np.int64) for x in (counts, counts == 1, counts == 2, counts > 2)])
        if length > 2:
            _save_table(folder, f"contexts-{length}-{shard}", contexts & _LOW, follow)
        else:
            parts.append(_pack("contexts", length, _word_shard(contexts, ngram_shards), contexts, follow))
        if length > 1:
            parts.append(packed(ids[1:]))
        return pa.Table.from_batches(parts)

    def store_contexts(rows: pa.Table, length: int, shard: int) -> pa.Table:
        keys, follow = _unpack(rows["ids"], np.uint64)[0] & _LOW, _unpack(rows["counts"], np.int64, 4)
        by_key, new = _grouped(keys)
        _save_table(folder, f"contexts-{length}-{shard}", keys[by_key[new]], np.add.reduceat(follow[:, by_key], new, axis=1))
        return rows.slice(0, 0)

    def store(now: int):
        """Store n-grams of length ``now`` and all contexts, and hand on the other rows."""

        def stored(rows: pa.Table) -> pa.Table:
            kind, length, shard = (rows[name][0].as_py() for name in ("kind", "length", "shard"))
            if kind == "contexts":
                return store_contexts(rows, length, shard)
            return store_ngrams(rows, length, shard) if (kind, length) == ("ngrams", now) else rows

        return stored

    counted, before = texts.mapInArrow(count_ngrams, _PACKED), None
    for length in range(order, -1, -1):
        rest = claim(f"{folder}/shorter-than-{length}")
        counted.groupBy("kind", "length", "shard").applyInArrow(store(length), _PACKED).write.parquet(rest)
        if before:
            remove_own(spark, before)
        counted, before = spark.read.schema(_PACKED).parquet(rest), rest
    often = np.zeros((order, 4), np.int64)
    for row in counted.select("length", "counts").collect():
        often[row["length"] - 1] += _numbers(row["counts"], np.int64, 4)[:, 0]
    remove_own(spark, before)
    return Model(folder, offsets, ngram_shards, int(sizes[1].sum()), np.array([_discounts(n) for n in often]))


class Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.words = Words(model.folder, model.word_offsets)
        self.vocabulary = int(model.word_offsets[-1])
        self.tables: dict[str, tuple[np.ndarray, ...]] = {}

    def _table(self, keys: str, counts: str) -> tuple[np.ndarray, ...]:
        """Keys and counts of the model, empty where training had nothing to store in them."""
        if counts not in self.tables:
            parts = [f"{keys}-keys", f"{keys}-ends", f"{counts}-codes", f"{counts}-rare", f"{counts}-counts"]
            try:
                self.tables[counts] = tuple(_load(self.model.folder, part) for part in parts)
            except FileNotFoundError:
                self.tables[counts] = (np.zeros(0, np.uint32),) * 5
        return self.tables[counts]

    def _find(self, name: str, keys: np.ndarray, homes: np.ndarray, columns: int = 1, beside: str | None = None) -> np.ndarray:
        """The counts stored with each key, or ``beside`` them, a row for each column; 0 for unknown keys."""
        shards = self.model.shards
        spots = _word_shard(homes, shards).astype(np.uint64) << np.uint64(48) | keys & _LOW
        by_key, new = _grouped(spots)
        distinct = spots[by_key[new]]
        found = np.zeros((columns, len(distinct)), np.int64)
        bounds = np.append(np.searchsorted(distinct, np.arange(shards, dtype=np.uint64) << np.uint64(48)), len(distinct))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            stored, ends, codes, rare, counts = self._table(f"{name}-{i}", f"{beside or name}-{i}")
            if not len(stored):
                continue
            known, at = _places(stored, ends, distinct[bounds[i] : bounds[i + 1]] & _LOW)
            code = codes[at].astype(np.int64)
            apart = code == 255
            code[apart] = rare[1][np.searchsorted(rare[0], at[apart])]
            found[:, bounds[i] + known] = counts[:, code]
        which = np.empty(len(keys), np.int64)
        which[by_key] = np.repeat(np.arange(len(new)), np.diff(new, append=len(keys)))
        return found[:, which]

    def score(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and log10 probability by smoothed words and by the model."""
        model = self.model
        order = len(model.discounts)
        words, counts = self.words.find(hashes)
        ids, reach = _ngrams(words, bounds, order)
        chance = np.full(len(words), 1 / (self.vocabulary + 1))
        for length, discounts in enumerate(model.discounts, 1):
            own = np.flatnonzero(reach >= length)
            contexts = _keys(ids[order - length : -1, own])
            total, *follow = self._find(f"contexts-{length}", contexts, contexts, 4)
            seen = np.flatnonzero(total)
            own, total = own[seen], total[seen]
            keys = _extended(contexts[seen], words[own])
            homes = _homes(keys, contexts[seen], length)
            there = np.zeros(len(keys), np.int64)
            if length == 2 < order:
                there = self._find("contexts-3", keys, keys, beside="pairs")[0]
            other = np.flatnonzero(there == 0)
            there[other] = self._find(f"ngrams-{length}", keys[other], homes[other])[0]
            taken = sum(d * n[seen] for d, n in zip(discounts, follow, strict=True))
            chance[own] = (there - _per_level(discounts, there) + taken * chance[own]) / total
        base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (self.vocabulary + 1)))
        sums = (np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), base, np.log10(chance)))
        return np.diff(bounds), *sums


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without text, with n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text and its end; ``10 ** (-score /
    n_tokens)`` is the perplexity.  Null texts are scored like empty ones.  Columns
    of ``docs`` with these names are replaced.
    """
    results = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    kept = [c for c in docs.columns if c != "text" and c not in results]
    own = [F.col(f"`{c}`") for c in kept]
    schema = docs.select(*own, *(F.lit(None).cast(kind).alias(c) for c, kind in results.items())).schema

    def rows(batches):
        scorer = Scorer(model)
        for batch in batches:
            for first, hashes, bounds in _tokens(batch.column(0)):
                n, known, base, found = scorer.score(hashes, bounds)
                columns = [pa.array(n), pa.array(known), pa.array(np.full(len(n), model.tokens)), pa.array(base), pa.array(found)]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(n)) for c in batch.columns[1:]), *columns], [*kept, *results])

    return docs.select("text", *own).mapInArrow(rows, schema)


def document_scores(spark, source: str) -> DataFrame:
    """Score of every document by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    model = train(docs.filter(~held_out).select("text"), work_dir(spark, "ngrams"), ORDER)
    return score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)

"""Classes of near-duplicate texts by consistent weighted sampling.

A text is a set of word 5-grams (shingles) weighted by TF-IDF.  Improved
consistent weighted sampling draws from such a set so that two sets give the same
draw with a probability equal to their weighted Jaccard similarity.  Draws are
hashed in bands; texts that share a band are candidates, and candidates are
compared exactly.  A class is what chains of similar texts connect.

Document frequencies are counted in ``2 ** WEIGHT_BITS`` buckets of shingles.  In a
large corpus many rare shingles share a bucket, so their weights are nearly equal
and the similarity comes close to one without weights.

Exact copies are one text throughout.  Candidates are gathered into groups that
are compared as a whole by breadth-first search: a text that has been reached
is compared only with those not reached yet, so a group of many copies takes
about as many comparisons as it has texts.  Groups beyond ``GROUP_TEXTS`` fall
apart into their bands, and bands beyond it into parts that share some texts.
That connects most texts of a large class; what is left unconnected in such a
band is then compared with all of the band, piece by piece, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import bit_table, broadcast, may_contain, summed_counts, text_key
from tessera.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, DRAWS = 9, 3  # misses one in 640 pairs of similarity 0.8, and fewer above
WEIGHT_BITS = 18
FILTER_BITS = 27
GROUP_TEXTS = 2000
SHARED_TEXTS = 100

_QUANTILES = 1 << 16
_DRAW_KEYS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * DRAWS, np.uint64) | np.uint64(1)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, whose share below x is 1 - (1 + x) exp(-x)."""
    x = np.logspace(-6, 1.7, 200_000)
    share = -np.expm1(-x) - x * np.exp(-x)
    return np.interp((np.arange(_QUANTILES) + 0.5) / _QUANTILES, share, x)


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)


def _shingles(block: spans.Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, and where each text's begin.

    A text of fewer than five words has one shingle, of all its words.
    """
    lower = block._replace(data=spans.LOWER[block.data])
    words = spans.words(lower, spans.WORD_BYTES)
    sums = spans.prefix_hashes(spans.word_hashes(lower, words))
    sizes = np.diff(words.rows)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    starts = np.concatenate((spans.gram_starts(words.rows, SHINGLE_WORDS), words.rows[short]))
    ends = np.concatenate((starts[: len(starts) - len(short)] + SHINGLE_WORDS, words.rows[short + 1]))
    order = np.argsort(starts, kind="stable")
    return spans.span_hashes(sums, starts[order], ends[order]), np.searchsorted(starts[order], words.rows)


def _distinct(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's shingles once, where each text's begin, and how often each occurs."""
    row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    _, first, counts = np.unique(spans.mix(hashes + row * np.uint64(0x9E3779B97F4A7C15)), return_index=True, return_counts=True)
    order = np.argsort(first)
    return hashes[first[order]], np.searchsorted(first[order], rows), counts[order]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << WEIGHT_BITS) - 1)).astype(np.int64)


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    total = np.zeros(1 << WEIGHT_BITS, np.int64)
    for block in spans.blocks(texts):
        hashes, _, _ = _distinct(*_shingles(block))
        total += np.bincount(_buckets(hashes), minlength=len(total))
    return total


def _band_keys(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One key for each band and text.  A draw is known by the value that made it the smallest."""
    logs, some = np.log(weights).astype(np.float32), rows[:-1]
    low, keys = np.uint64(_QUANTILES - 1), np.zeros((BANDS, len(some)), np.uint64)
    for i, key in enumerate(_DRAW_KEYS):
        bits = spans.mix(hashes * key)
        r, shift = _GAMMA[bits & low], ((bits >> np.uint64(32)) & low).astype(np.float32) / np.float32(_QUANTILES)
        level = np.floor(logs / r + shift) + np.float32(1)
        value = _LOG_GAMMA[(bits >> np.uint64(16)) & low] - r * (level - shift)
        drawn = np.minimum.reduceat(value, some).view(np.uint32).astype(np.uint64)
        keys[i // DRAWS] = spans.mix(keys[i // DRAWS] + drawn + np.uint64(i + 1))
    return keys.T


def _signatures(weights):
    """Texts' keys with their band keys; texts without words have none."""

    def rows(batches):
        for batch in batches:
            for block in spans.blocks(batch.column(1)):
                hashes, bounds, counts = _distinct(*_shingles(block))
                some = np.flatnonzero(np.diff(bounds))
                keys = batch.column(0).slice(block.first, block.last - block.first).take(pa.array(some))
                if len(some):
                    found = _band_keys(hashes, np.append(bounds[some], bounds[-1]), counts * weights.value[_buckets(hashes)])
                    bands = pa.FixedSizeListArray.from_arrays(pa.array(spans.signed(found.ravel())), BANDS).cast(pa.list_(pa.int64()))
                    yield pa.record_batch([keys, bands], ["text_key", "bands"])

    return rows


def _shingle_rows(wanted):
    """The shingles of the texts that have a candidate, cut to 32 bits."""

    def rows(batches):
        for batch in batches:
            kept = may_contain(wanted.value, FILTER_BITS, batch.column(0).to_numpy())
            batch = batch.filter(pa.array(kept))
            for block in spans.blocks(batch.column(1)):
                hashes, bounds = _shingles(block)
                data = hashes.astype(np.uint32).tobytes()
                sets = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                yield pa.record_batch(
                    [batch.column(0).slice(block.first, len(sets)), pa.array(sets, pa.binary())], ["text_key", "shingles"]
                )

    return rows


def _links(sets: list[bytes], weights: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all texts of a group that similar pairs connect."""
    sizes = np.array([len(s) // 4 for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.frombuffer(b"".join(sets), np.uint32)
    vocabulary, word = np.unique(hashes, return_inverse=True)
    cells, counts = np.unique(owner * len(vocabulary) + word, return_counts=True)
    owner, word = np.divmod(cells, len(vocabulary))
    weight = counts * weights[_buckets(vocabulary.astype(np.uint64))][word]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    total = np.add.reduceat(weight, starts[:-1])
    left, reached, dense = np.ones(len(sets), bool), [], np.zeros(len(vocabulary))
    # Cells of the texts not reached yet; renewed whenever half of them are gone.
    rest, n_left = np.arange(len(sets)), len(sets)
    own_word, own_weight, own_starts = word, weight, starts[:-1]
    while n_left:
        if not reached:
            seed = int(rest[left[rest]][0])
            left[seed] = False
            n_left -= 1
            reached.append(seed)
            continue
        at = reached.pop()
        cells = slice(starts[at], starts[at + 1])
        dense[word[cells]] = weight[cells]
        shared = np.add.reduceat(np.minimum(own_weight, dense[own_word]), own_starts)
        dense[word[cells]] = 0
        # A hair's breadth of rounding must not part texts that are similar by definition.
        near = rest[(shared >= (similarity - 1e-9) * (total[at] + total[rest] - shared)) & left[rest]]
        left[near] = False
        n_left -= len(near)
        reached.extend(near.tolist())
        yield from ((at, int(x)) for x in near)
        if 0 < n_left < len(rest) // 2:
            rest = np.flatnonzero(left)
            chosen = left[owner]
            own_word, own_weight = word[chosen], weight[chosen]
            own_starts = np.searchsorted(owner[chosen], rest)


def _compared(weights, similarity: float):
    """Similar pairs from rows that are sorted by their group."""

    def pairs(keys: list[int], sets: list[bytes]) -> list[tuple[int, int]]:
        return [(keys[a], keys[b]) for a, b in _links(sets, weights.value, similarity)] if len(sets) > 1 else []

    def rows(batches):
        current, keys, sets = None, [], []
        for batch in batches:
            found = []
            for group, key, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != current:
                    found += pairs(keys, sets)
                    current, keys, sets = group, [], []
                keys.append(key)
                sets.append(shingles)
            yield _pair_batch(found)
        yield _pair_batch(pairs(keys, sets))

    return rows


def _pair_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _linked(members: DataFrame) -> DataFrame:
    """The members (text_key, band) of bands with several texts, with each band's size and smallest text."""
    smallest = members.groupBy("band").agg(F.min("text_key").alias("other"), F.count("*").alias("in_band"))
    return members.join(smallest.filter("in_band > 1"), "band")


def _pieces(texts, most: int):
    """Into how many pieces of at most about ``most`` texts a number of texts falls."""
    return F.ceil(texts / most).cast("int")


def _groups(linked: DataFrame, most: int) -> DataFrame:
    """Which texts (text_key) are to be compared in which group."""
    parts = connected_components(linked.select("text_key", "other"))
    sizes = parts.groupBy("component").agg(F.count("*").alias("in_part"))
    parts = parts.join(sizes, "component")
    small = parts.filter(F.col("in_part") <= most).select(F.col("component").alias("group"), F.col("node").alias("text_key"))
    # Bands of large parts; one that is itself too large is dealt out, and some of its texts go everywhere.
    large = linked.join(parts.filter(F.col("in_part") > most).select(F.col("node").alias("text_key")), "text_key")
    pieces = _pieces(F.col("in_band"), most)
    place = F.xxhash64("text_key", "band")
    everywhere = F.pmod(place, F.col("in_band")) < SHARED_TEXTS
    piece = F.when((pieces > 1) & everywhere, F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(F.pmod(place, pieces).cast("int")))
    banded = large.select("text_key", "band", F.explode(piece).alias("piece"))
    return small.unionByName(banded.select(F.xxhash64("band", "piece").alias("group"), "text_key"))


def _open_groups(linked: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """Groups in which all texts of a dealt-out band meet that no chain connects so far.

    The band's largest class needs no comparison within itself.  Its texts and the
    others are cut into pieces of half a group, and every piece of the others
    meets every piece of the band.  A band that is of one class by now has no group.
    """
    dealt = linked.filter(F.col("in_band") > most).select("band", "text_key")
    dealt = dealt.join(classes.select(F.col("node").alias("text_key"), "component"), "text_key", "left")
    dealt = dealt.withColumn("component", F.coalesce("component", "text_key"))
    sizes = dealt.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all"))
    split = dealt.join(bands.filter("n_main < n_all"), "band")
    n_main = _pieces(F.col("n_main"), most // 2)
    n_rest = _pieces(F.col("n_all") - F.col("n_main"), most // 2)
    place = F.xxhash64("text_key", "band")
    is_main = F.col("component") == F.col("main")
    split = split.select(
        "band",
        "text_key",
        F.when(is_main, F.pmod(place, n_main)).otherwise(n_main + F.pmod(place, n_rest)).cast("int").alias("piece"),
        F.explode(F.when(is_main, F.sequence(n_main, n_main + n_rest - 1)).otherwise(F.sequence(F.lit(0), n_main + n_rest - 1))).alias("with"),
    )
    return split.select(F.xxhash64("band", F.least("piece", "with"), F.greatest("piece", "with")).alias("group"), "text_key").distinct()


def text_classes(docs: DataFrame, similarity: float = SIMILARITY, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """The class of near-duplicates of every document, as doc_id, text_key, class and alone.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns one row
    per input row.  Words are runs of letters, digits and characters beyond ASCII,
    with A-Z lower-cased.  Equal texts, also empty ones, are of one class.  A null
    text has no text_key and is ``alone``, like no other.
    ``group_texts`` is how many texts a task holds at once; it bounds memory and
    does not change the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.when(F.col("text").isNotNull(), text_key("text")).alias("text_key"),
        "text",
    )
    known = texts.filter("text IS NOT NULL").select("text_key", "text")
    frequencies = summed_counts(known.select("text"), 1 << WEIGHT_BITS, _document_frequencies)
    n = known.count()
    weights = broadcast(docs, np.log((1 + n) / (1 + np.minimum(frequencies, n))) + 1)
    members = (
        known.mapInArrow(_signatures(weights), "text_key long, bands array<long>")
        .groupBy("text_key")
        .agg(F.first("bands").alias("bands"))
        .select("text_key", F.explode("bands").alias("band"))
        .checkpoint()
    )
    linked = _linked(members).checkpoint()

    def compared(groups: DataFrame) -> DataFrame:
        wanted = broadcast(docs, bit_table(groups, "text_key", FILTER_BITS))
        shingles = (
            known.mapInArrow(_shingle_rows(wanted), "text_key long, shingles binary")
            .groupBy("text_key")
            .agg(F.first("shingles").alias("shingles"))
        )
        return (
            groups.join(shingles, "text_key")
            .select("group", "text_key", "shingles")
            .repartition("group")
            .sortWithinPartitions("group")
            .mapInArrow(_compared(weights, similarity), "a long, b long")
        )

    classes = connected_components(compared(_groups(linked, group_texts).checkpoint()))
    still_open = _open_groups(linked, classes, group_texts).checkpoint()
    if not still_open.isEmpty():
        known_links = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
        classes = connected_components(known_links.unionByName(compared(still_open)))
    classes = classes.select(F.col("node").alias("text_key"), "component")
    ids = texts.select("doc_id", "text_key").join(classes, "text_key", "left")
    group = F.coalesce("component", "text_key", F.xxhash64("doc_id")).alias("class")
    return ids.select("doc_id", "text_key", group, F.col("text_key").isNull().alias("alone"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, group_texts: int = GROUP_TEXTS) -> DataFrame:
    """``text_classes`` as doc_id and class_id, the smallest doc_id of the class."""
    ids = text_classes(docs, similarity, group_texts)
    first = ids.filter("NOT alone").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return ids.join(first, "class", "left").select(
        "doc_id", F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")
    )


def document_near_duplicates(spark, source: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(spark.read.parquet(f"{source}/documents.parquet"))

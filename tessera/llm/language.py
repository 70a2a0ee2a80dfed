"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte trigrams over its lower-cased letters,
scaled to length one.  Spherical k-means splits the sampled texts of a language
into clusters, and a text gets the language of the centroid with the largest
cosine.  A text that lies farther from every centroid than almost all sampled
texts of its size is rejected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import spans
from tessera.llm.filters import broadcast, free_name, held_by_worker, summed_counts

FEATURES = 1 << 12
CLUSTERS = 4
SAMPLE_PER_LANGUAGE = 1000
REJECTED = 0.001  # share of the sampled texts that lie too far from the others
UNDETERMINED = "und"
_ROWS = 64  # texts whose dense vectors are held at a time

_LETTERS = np.where(spans.byte_table(lambda b: b >= 0x80 or chr(b).isalpha()), spans.LOWER, 0x20).astype(np.uint32)


class Model(NamedTuple):
    weights: np.ndarray  # inverse document frequencies
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    nearest: np.ndarray  # for each centroid, share of the usual cosine below which a text is rejected


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Trigram counts, a row for each text, for a few texts at a time."""
    for block in spans.blocks(texts):
        letters = _LETTERS[block.data]
        trigrams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:] if len(letters) > 2 else letters[:0]
        feature = ((trigrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
        for at in range(0, len(block.offsets) - 1, _ROWS):
            own = block.offsets[at : at + _ROWS + 1]
            begin, end = own[0], max(own[0], min(own[-1], len(feature)))
            row = np.searchsorted(own, np.arange(begin, end), "right") - 1
            inside = np.arange(begin, end) + 3 <= own[row + 1] if end > begin else slice(0)
            size = (len(own) - 1) * FEATURES
            yield np.bincount((row * FEATURES + feature[begin:end])[inside], minlength=size).reshape(-1, FEATURES)


def _vectors(texts: pa.Array, weights: np.ndarray) -> Iterator[np.ndarray]:
    for counts in _counts(texts):
        vectors = np.log1p(counts, dtype=np.float32) * weights
        yield vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    return sum(((counts > 0).sum(axis=0) for counts in _counts(texts)), np.zeros(FEATURES, np.int64))


def _centroids(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means, started from texts that lie far from each other."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(10):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def _own_cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each text with the nearest centroid of the other texts of its language."""
    if len(vectors) < 2:
        return np.zeros(0, np.float32)
    cosine = vectors @ centres.T
    own = np.argmax(cosine, axis=1)
    sizes = np.bincount(own, minlength=len(centres))
    sums = np.array([vectors[own == k].sum(axis=0) for k in range(len(centres))])
    inside = (vectors * sums[own]).sum(axis=1)
    rest = np.sqrt(np.maximum((sums**2).sum(axis=1)[own] - 2 * inside + 1, 1e-12))
    cosine[np.arange(len(vectors)), own] = np.where(sizes[own] > 1, (inside - 1) / rest, 0)
    return cosine.max(axis=1)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, clusters: int = CLUSTERS) -> Model:
    """Learn from the rows of ``labelled`` (text, lang) that have both.

    Document frequencies cover all rows.  The centroids come from at most
    ``per_language`` different texts of each language, those with the smallest
    hashes; copies of a text count once.  So few of the sampled texts as
    ``REJECTED`` says would be rejected if the others were the sample.  A language
    that lies more closely together than all languages do keeps their bound, as
    its sample may be small.
    """
    known = labelled.select("text", F.col("lang").cast("string").alias("lang")).filter(
        F.col("lang").isNotNull() & has_letter("text")
    )
    frequencies = summed_counts(known.select("text"), FEATURES, _document_frequencies)
    # The model holds centroids of every language, so their number is small.
    copies = known.groupBy("lang", F.xxhash64("text").alias("key")).count()
    found = copies.groupBy("lang").agg(F.sum("count").alias("texts"), F.count("*").alias("different")).collect()
    sizes = {row["lang"]: row["different"] for row in found}
    n = sum(row["texts"] for row in found)
    weights = (np.log((1 + n) / (1 + frequencies)) + 1).astype(np.float32)

    def centres(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks()
        vectors = np.concatenate(list(_vectors(texts, weights)))
        found = _centroids(vectors, clusters)
        cosines = _own_cosines(vectors, found)
        reached = cosines / usual_cosine(pc.binary_length(texts).to_numpy()[: len(cosines)])
        return pa.table({
            "lang": [group["lang"][0].as_py()] * len(found),
            "centre": [c.astype(np.float32).tobytes() for c in found],
            "reached": [reached.astype(np.float32).tobytes(), *[b""] * (len(found) - 1)],
        })

    # About twice the bound, so that the ranking sees few rows of a common language.
    shares = F.create_map(*(F.lit(x) for lang, size in sizes.items() for x in (lang, 2.0 * per_language / size)))
    share = shares[F.col("lang")] if sizes else F.lit(1.0)
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    sample = (
        known.filter(place < share)
        .distinct()
        .withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY xxhash64(text), text)"))
        .filter(F.col("rank") <= per_language)
    )
    rows = sample.select("lang", "text").groupBy("lang").applyInArrow(centres, "lang string, centre binary, reached binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["centre"]))
    matrix = np.array([np.frombuffer(r["centre"], np.float32) for r in rows]).reshape(-1, FEATURES)
    reached = {r["lang"]: np.frombuffer(r["reached"], np.float32) for r in rows if r["reached"]}
    common = np.quantile(np.concatenate(list(reached.values())), REJECTED) if reached else 0.0
    bounds = {lang: min(common, np.quantile(own, REJECTED)) for lang, own in reached.items()}
    return Model(weights, [r["lang"] for r in rows], matrix, np.array([bounds.get(r["lang"], common) for r in rows]))


def usual_cosine(n_bytes: np.ndarray) -> np.ndarray:
    """Cosine that texts of so many bytes reach about: short texts share fewer trigrams."""
    return np.minimum(0.6, 0.6 * np.sqrt(n_bytes / 1000))


def has_letter(column: str) -> Column:
    return F.coalesce(F.col(column).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with lang_pred, lang_score (cosine, 0 to 1) and lang_rejected.

    Null texts and texts without a letter get ``und``, 0 and true.  All other
    columns of ``docs`` stay as they are, but for those three names.
    """
    shared, own_key = broadcast(docs, model), ("language", uuid.uuid4().hex)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    text = 1 + [c.lower() for c in kept].index("text")

    def rows(batches):
        weights, languages, centroids, nearest = held_by_worker(own_key, lambda: shared.value)
        for batch in batches:
            found = [vectors @ centroids.T for vectors in _vectors(batch.column(text), weights)]
            cosine = np.concatenate(found) if found else np.zeros((0, len(languages)), np.float32)
            readable = np.array(batch.column(0).to_pylist(), bool) & bool(languages)
            best = cosine.argmax(axis=1) if languages else np.zeros(len(readable), np.int64)
            top = np.where(readable, np.clip(cosine.max(axis=1, initial=0), 0, 1), 0).astype(float)
            size = np.array(pc.binary_length(batch.column(text).fill_null("")).to_pylist(), float)
            pred = [languages[b] if r else UNDETERMINED for b, r in zip(best.tolist(), readable.tolist(), strict=True)]
            rejected = ~readable | (top < (nearest[best] if languages else 0) * usual_cosine(size))
            columns = [pa.array(pred, pa.string()), pa.array(top), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], *columns], [*batch.schema.names[1:], "lang_pred", "lang_score", "lang_rejected"]
            )

    own = docs.select(*(F.col(f"`{c}`") for c in kept))
    schema = own.limit(0).withColumns(
        {"lang_pred": F.lit("").cast("string"), "lang_score": F.lit(0.0), "lang_rejected": F.lit(False)}
    ).schema
    readable = has_letter("text").alias(free_name(docs, "readable"))
    return docs.select(readable, *(F.col(f"`{c}`") for c in kept)).mapInArrow(rows, schema)


def document_languages(spark, source: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit(docs.filter(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))

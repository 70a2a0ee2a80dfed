"""Ranked search, clusters and mixes against plain versions, over small made-up rows and odd ones."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from tessera.llm import centroid_clusters, ranked_search, source_mix

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    held = [(i, collections.Counter(terms(text))) for i, text in documents]
    n = sum(bool(c) for _, c in held)
    length = sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    for item, text in items:
        found = []
        for i, own in held:
            score = 0
            for t in terms(text):
                if t in own:
                    m = 75 + 25 * sum(own.values()) * n // length
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            if score > 0:
                found.append((-score, i is None, i or 0, i))
        for rank, (score, _, _, i) in enumerate(sorted(found)[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_plain_scores(spark, monkeypatch, small):
    if small:  # many tiles, blocks and passes
        for name, size in (("SET_BYTES", 400), ("BLOCK_ITEMS", 2), ("TILE_TERMS", 7), ("TILE_DOCUMENTS", 5), ("_DIGIT_BITS", 6)):
            monkeypatch.setattr(ranked_search, name, size)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))).title()) for i in range(70)]
    documents += [(100 + i, "tied words") for i in range(9)] + [(200, None), (201, ""), (None, words[0]), (202, f"{words[0]} " * 3000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(9)] + [(20, "Tied, tied"), (21, None), (22, "zz~~!"), (23, f"{words[1]} " * 500)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, score string, item int").repartition(3)
    asked = spark.createDataFrame([(i, t, 5) for i, t in [*items, items[0]]], "item_id long, text string, rank int")
    assert sorted(map(tuple, ranked_search.search(docs, asked, 6).collect())) == sorted(plain_search(documents, items, 6))


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert ranked_search.search(docs, items).collect() == []
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []


def plain_clusters(vectors, k, rounds):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in whole.items()}

    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [whole[i] for i, (_, m) in own.items() if m == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return {(i, n, d) for i, (d, n) in assign().items()}, centroids


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "BLOCK_VECTORS", 7)
    rng = np.random.default_rng(5)
    vectors = {i: (rng.normal(size=6) + i % 4).astype(np.float32).tolist() for i in range(90)}
    vectors |= {200: vectors[3], 201: vectors[3], 202: [0.0] * 6, 203: [-90000.0] * 6}
    odd = [(300, None), (301, [1.0] * 5), (302, [1.0] * 5 + [None]), (303, [math.nan] * 6), (304, [math.inf] * 6), (305, [])]
    rows = spark.createDataFrame([(i, v, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster string")
    for rounds in (0, 1, 10):
        want, centroids = plain_clusters(vectors, 5, rounds)
        found = centroid_clusters.cluster(rows.repartition(3), 5, rounds, 6)
        assert set(map(tuple, centroid_clusters.assigned(found).collect())) == want
        assert found.centroids.tolist() == centroids
        assert sum(found.inertia) == sum(d for *_, d in want)


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 1e30])], "vec_id long, embedding array<double>")
    assert len(centroid_clusters.assigned(centroid_clusters.cluster(rows, 8, 3, 2)).collect()) == 3
    assert centroid_clusters.cluster(rows.limit(0), 8, 3, 2) is None


def test_targets_stop_at_twice_the_size():
    assert source_mix.targets([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert source_mix.targets([10, 1000], [3, 1], 1515) == [20, 1495]
    assert source_mix.targets([0, 0], [3, 1], 0) == [0, 0]


def test_words_move_between_overlapping_sources():
    # Source 0 finds words in both patterns, source 1 in the shared one only.
    assert source_mix.route([100, 100], {(0,): 100, (0, 1): 100}) == {(0,): 100, (0, 1): 100}
    assert sum(source_mix.route([150, 150], {(0,): 100, (0, 1): 100}).values()) == 300
    assert source_mix.route([10, 900], {(0,): 100, (1,): 100}) == {(0,): 10, (1,): 200}


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "word é " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "\U0001f600", "￮", None]), 1) for i in range(900)]
    rows += [(1000, None, "a", 1), (1001, " \t", "a", 1), (1002, "x " * 30000, "b", 1), (1003, None, "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int")
    sources = docs.selectExpr("*", "array(source) AS sources").repartition(3)
    found = source_mix.mix(sources)
    taken = collections.Counter()
    texts = {i: text or "" for i, text, *_ in rows}
    for row in found.documents.collect():
        assert row["size"] == len(texts[row.doc_id].split())
        assert 0 <= row.taken <= 2 * row["size"]
        taken[row.sources[0]] += row.taken
    wanted = {row.source: row for row in found.sources.collect()}
    assert list(wanted) == ["a", "b", "empty", "￮", "\U0001f600", None]
    assert all(abs(taken[name] - row.target) <= 1 for name, row in wanted.items())
    again = source_mix.mix(sources.repartition(5)).documents
    assert again.exceptAll(found.documents).isEmpty()


def test_mix_of_overlapping_sources(spark):
    rows = [(i, "one two three", ["a", "b"] if i % 3 else ["a"]) for i in range(300)] + [(900, "alone", []), (901, "alone", None)]
    found = source_mix.mix(spark.createDataFrame(rows, "doc_id long, text string, sources array<string>"), share=1.0)
    taken = {row.doc_id: row.taken for row in found.documents.collect()}
    assert taken.pop(900) == taken.pop(901) == 0
    assert set(taken.values()) == {3}


def test_equal_rows_share_the_last_copy(spark):
    rows = spark.createDataFrame([(1, "one two three four", ["a"])] * 10, "doc_id long, text string, sources array<string>")
    assert [row.taken for row in source_mix.mix(rows).documents.collect()] == [6] * 10


def test_mix_of_nothing(spark):
    empty = source_mix.mix(spark.createDataFrame([], "doc_id long, text string, sources array<string>"))
    assert empty.documents.collect() == []

"""Text operators against plain versions, over small made-up texts and odd rows."""

import collections
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import bpe, decontamination, language, near_duplicates, ngram_model, repeated_text, training_order

DOCS = "doc_id long, text string, kept string, n_words string, size int"
OTHERS = ("_id", "_key", "_text", "_runs", "row", "runs", "own_id", "key", "id", "readable", "first", "text_key")


def documents(spark, texts):
    """Documents with further columns whose names the operators use as well."""
    rows = spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], DOCS)
    return rows.withColumns({name: F.lit(name) for name in OTHERS})


def prose(rng, words):
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    passage, start = prose(rng, 60), prose(rng, 300)
    varied = start.split()
    varied[40:42] = ["other", "words"]
    long = prose(rng, 4000)
    return [
        start, start, " ".join(varied), start.upper(), None, None, "", "", "one", "é ü ß", passage,
        *(f"{prose(rng, 40)} {passage} {prose(rng, 40)}" for _ in range(12)),
        long, f"{long} end", "ab" * 500, prose(rng, 30),
    ]


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("bucket_bytes", [1, 1 << 22])
def test_repeated_runs_cover_what_plain_counting_finds(spark, texts, bucket_bytes):
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = {(n, j) for n, d in enumerate(data) for i in range(len(d) - 199) if counts[d[i : i + 200]] > 1 for j in range(i, i + 200)}
    runs = repeated_text.repeated_runs(documents(spark, texts), bucket_bytes=bucket_bytes).collect()
    assert {(r.doc_id, j) for r in runs for j in range(r["first"], r["first"] + r["size"])} == want


def test_cut_texts_keep_their_rows_and_columns(spark, texts):
    rows = repeated_text.remove_repeated_text(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert all(len(r.kept) == r.n_bytes - r.n_removed and r["size"] == 1 for r in rows)
    assert repeated_text.remove_repeated_text(documents(spark, [])).collect() == []


def test_contamination_equals_plain_search(spark, texts):
    passage = texts[10]
    items = [(1, " ".join(passage.split()[5:25])), (2, None), (3, ""), (4, "One!"), (5, passage.upper()), (5, passage), (6, "é, ü")]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item))
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n, at in itertools.product({len(k) for k in windows}, range(len(w))):
            if at + n <= len(w) and (own := windows.get(tuple(w[at : at + n]))):
                hit |= {*range(at, at + n)}
                found |= own
        want[i] = (len(w), hit, sorted(found))
    items = spark.createDataFrame(items, "item_id int, text string")
    rows = decontamination.find_contamination(documents(spark, texts), items).collect()
    assert {r.doc_id: (r.n_words, set(r.hit_words), r["items"]) for r in rows} == want
    none = decontamination.find_contamination(documents(spark, texts), items.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.hit_words for r in none)


def test_near_duplicates_join_copies_and_leave_others_alone(spark, texts):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found[0] == found[1] == found[2] == found[3] == 0
    assert (found[4], found[5], found[6], found[7]) == (4, 5, 6, 6)
    n = len(texts)
    assert found[n - 4] == found[n - 3] == n - 4
    assert all(found[i] == i for i in [*range(8, n - 3), n - 2, n - 1])
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).collect() == []


def test_one_document_of_each_class_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (prose(rng, 50) for _ in range(4))
    rows = [(None, a), (7, a), (9, a), (None, b), (None, b), (5, c), (5, c), (5, d), (None, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, a), (None, b), (5, c), (5, d), (None, None), (5, None)], key=str)


def test_stages_keep_rows_and_columns_with_any_names(spark, tmp_path):
    rng = random.Random(3)
    passage = prose(rng, 40)
    texts = [*(prose(rng, 60) for _ in range(5)), passage, None, ""]
    docs = documents(spark, texts).withColumns({"lang": F.lit("x"), "source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {"language": 6, "near_duplicates": 8, "repeated_text": 8, "decontamination": 7}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert (name, len(rows)) == (name, left[name]) and all(r[other] == other for r in rows for other in OTHERS)
    assert corpus_pipeline.encode_texts(spark, docs, "").count() == 8


def test_parts_of_large_groups_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    monkeypatch.setattr(near_duplicates, "SHARED_TEXTS", 1)
    common, chain = prose(rng, 200).split(), []
    for i in range(60):
        # Each text is similar to its neighbours only; changes add up along the chain.
        common[3 * i % 200 : 3 * i % 200 + 2] = [f"{i} other", "words"]
        chain.append(" ".join(common))
    whole = near_duplicates.near_duplicate_classes(documents(spark, chain)).collect()
    parts = near_duplicates.near_duplicate_classes(documents(spark, chain), group_texts=6).collect()
    assert sorted(whole) == sorted(parts)
    assert {r.class_id for r in whole} == {0}


def test_unconnected_texts_of_a_band_all_meet(spark):
    bands = [(1, key) for key in range(40)] + [(2, key) for key in range(100, 130)]
    linked = spark.createDataFrame([(b, k, 40) for b, k in bands], "band long, text_key long, in_band long")
    classes = [(k, 0) for k in range(25)] + [(k, 100) for k in range(100, 130)]
    classes = spark.createDataFrame(classes, "node long, component long")
    groups = collections.defaultdict(set)
    for r in near_duplicates._open_groups(linked, classes, 10).collect():
        groups[r.group].add(r.text_key)
    met = {p for g in groups.values() for p in itertools.combinations(sorted(g), 2)}
    assert met >= {(a, b) for a, b in itertools.combinations(range(40), 2) if b >= 25}
    assert all(key < 40 for g in groups.values() for key in g)


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"xa": "the and ing tion ough", "xb": "der und sch ung keit", "xc": "ный что ого при"}

    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang].split(), k=2)) for _ in range(n))

    rows = [(lang, text(lang, 60)) for lang in sounds for _ in range(30)] + [(None, "x"), ("xa", None), ("xa", "12")]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), per_language=20)
    asked = [("xa", text("xa", 50)), ("xb", text("xb", 50)), ("xc", text("xc", 50)), ("und", None), ("und", "1 — 2"), ("und", "")]
    docs = spark.createDataFrame(asked, "lang_pred string, text string").selectExpr("text", "lang_pred AS want", "1 AS lang_pred")
    found = language.identify(docs, model)
    assert all(r.lang_pred == r.want and 0 <= r.lang_score <= 1 and r.lang_rejected == (r.want == "und") for r in found.collect())
    foreign = spark.createDataFrame([("漢字" * 300,)], "text string")
    assert language.identify(foreign, model).first().lang_rejected
    nothing = language.fit(spark.createDataFrame([], "lang string, text string"))
    assert language.identify(foreign, nothing).first().lang_pred == "und"


def test_languages_made_of_copies_are_learned(spark):
    rng = random.Random(9)
    rows = [(f"x{i}", text) for i in range(8) for text in [prose(rng, 20)] * 60]
    rows += [("y", text) for text in [prose(rng, 20)] * 60 + [prose(rng, 20) for _ in range(3)]]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), per_language=4)
    assert collections.Counter(model.languages) == {f"x{i}": 1 for i in range(8)} | {"y": 4}


@pytest.mark.parametrize("left_out", ["de", "es", "fr"])
def test_related_language_that_was_not_learned_is_rejected(spark, sf, left_out):
    docs = spark.read.parquet(f"{sf('0.01')}/documents.parquet").select("doc_id", "text", "lang")
    held_out = "crc32(string(doc_id)) % 3 = 1"
    model = language.fit(docs.filter(f"lang <> '{left_out}' AND NOT {held_out}"))
    found = language.identify(docs.filter(f"lang = '{left_out}' OR {held_out}").filter(language.has_letter("text")), model)
    rejected = dict(found.groupBy(found.lang == left_out).agg({"lang_rejected": "count_if"}).collect())
    total = dict(found.groupBy(found.lang == left_out).count().collect())
    assert rejected[True] > 0.85 * total[True] and rejected[False] < 0.02 * total[False]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_equals_the_tokenizers_library(spark, texts, definition):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    odd = ["".join(rng.choices("abst 'rel \n\t  dmv'’é0 1½!?.　日😀", k=rng.randint(0, 40))) for _ in range(3000)]
    odd += ["<|endoftext|>", " a<|endoftext|>'s <|endoftext|>", "-" * 300 + " " * 300, "it's 'start we'll ''s", *texts]
    plain = Tokenizer.from_str(definition)
    want = [e.ids for e in plain.encode_batch([t or "" for t in odd], add_special_tokens=False)]
    encoded = bpe.encode(documents(spark, odd).withColumnRenamed("kept", "tokens"), definition)
    assert [r.tokens for r in encoded.orderBy("doc_id").collect()] == want
    assert [r.text for r in bpe.decode(encoded, definition).orderBy("doc_id").collect()] == [t or "" for t in odd]


def test_full_word_cache_changes_nothing(definition, monkeypatch):
    text = pa.array([prose(random.Random(i), 300) for i in range(5)])
    whole = [x[2].tolist() for x in bpe.Tokenizer(definition).encode_batch(text)]
    monkeypatch.setattr(bpe, "CACHED_WORDS", 100)
    monkeypatch.setattr(bpe, "_WORDS_BYTES", 1000)
    small = [x[2].tolist() for x in bpe.Tokenizer(definition).encode_batch(text)]
    assert sum(small, []) == sum(whole, [])


def test_model_equals_plain_formula(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(0, 12))) for _ in range(60)]
    runs = [[None, *t.split(), None] for t in texts]
    pairs = collections.Counter(p for r in runs for p in itertools.pairwise(r))
    before = collections.Counter(b for _, b in pairs)
    context = collections.Counter(a for r in runs for a in r[:-1])

    def discounts(counts):
        return [0, *ngram_model._discounts(np.array([sum(c == k for c in counts) for k in range(1, 5)]))]

    of_pairs, of_words = discounts(pairs.values()), discounts(before.values())
    reserved = sum(of_words[min(c, 3)] for c in before.values()) / len(pairs)

    def chance(a, b):
        lower = (before[b] - of_words[min(before[b], 3)]) / len(pairs) + reserved / (len(before) + 1)
        taken = sum(of_pairs[min(c, 3)] for (x, _), c in pairs.items() if x == a)
        return (pairs[a, b] - of_pairs[min(pairs[a, b], 3)] + taken * lower) / context[a] if context[a] else lower

    assert sum(chance("a", b) for b in [*before, "new"]) == pytest.approx(1)
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path))
    asked = ["a b c", "", "new a", "j j j"]
    rows = ngram_model.score(documents(spark, asked), model).orderBy("doc_id").collect()
    want = [sum(np.log10(chance(a, b)) for a, b in itertools.pairwise([None, *t.split(), None])) for t in asked]
    assert [r.score for r in rows] == pytest.approx(want)


def test_model_of_empty_texts(spark, tmp_path):
    model = ngram_model.train(spark.createDataFrame([(None,), ("",), (None,)], "text string").repartition(3), str(tmp_path), 3)
    rows = ngram_model.score(documents(spark, ["", None, "new word"]), model).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known) for r in rows] == [(1, 1), (1, 1), (3, 1)]
    want = [np.log10(3.1 / 3.2)] * 2 + [np.log10(3.1 / 3.2) + 2 * np.log10(0.1 / 3.2)]
    assert [r.base_score for r in rows] == pytest.approx(want)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_longer_context_equals_plain_formula(spark, tmp_path, order):
    rng = random.Random(10)
    texts = [" ".join(rng.choices("abcde", weights=range(1, 6), k=rng.randint(0, 12))) for _ in range(400)]

    def ngrams(text, length):
        run = ["<", *text.split(), ">"]
        return [tuple(run[max(0, i - length + 1) : i + 1]) for i in range(1, len(run))]

    counts = {order: collections.Counter(g for t in texts for g in ngrams(t, order) if len(g) == order)}
    for n in range(order - 1, 0, -1):
        counts[n] = collections.Counter(g[1:] for g in counts[n + 1])
        counts[n].update(g for t in texts for g in ngrams(t, n) if n > 1 and g[0] == "<" and len(g) == n)
    off = {n: [0, *ngram_model._discounts(np.array([sum(c == k for c in own.values()) for k in range(1, 5)]))] for n, own in counts.items()}

    def chance(gram):
        lower = chance(gram[1:]) if len(gram) > 1 else 1 / 7
        follow = [c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]]
        d, own = off[len(gram)], counts[len(gram)][gram]
        return (own - d[min(own, 3)] + sum(d[min(c, 3)] for c in follow) * lower) / sum(follow) if follow else lower

    assert sum(chance(("a", "b", w)[-order:]) for w in "abcde>?") == pytest.approx(1)
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path), order)
    asked = ["a b c d e", "", "new a b", "e e e e e e", "a"]
    rows = ngram_model.score(documents(spark, asked), model).orderBy("doc_id").collect()
    assert [r.score for r in rows] == pytest.approx([sum(np.log10(chance(g)) for g in ngrams(t, order)) for t in asked])


def test_stored_model_is_small_and_whole(spark, tmp_path):
    rng = random.Random(4)
    texts = [prose(rng, 300) for _ in range(200)]
    cleanup = spark.conf.get(ngram_model._CLEANUP)
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path), 3)
    stored = [f for f in tmp_path.rglob("*") if f.is_file()]
    assert all(f.parent == tmp_path for f in stored)
    assert sum(f.stat().st_size for f in stored) < 45 * model.tokens
    assert spark.conf.get(ngram_model._CLEANUP) == cleanup


def test_keys_that_differ_in_their_last_bits_are_told_apart(tmp_path):
    keys = np.array([1 << 20, (1 << 20) + 1, (1 << 20) + 7, 5 << 20], np.uint64)
    ngram_model._save_table(str(tmp_path), "t", keys, np.array([[1, 2, 3, 4]]))
    stored, ends = (np.load(tmp_path / f"t-{part}.npy") for part in ("keys", "ends"))
    known, at = ngram_model._places(stored, ends, np.array([5 << 20, (1 << 20) + 7, (1 << 20) + 2, 3], np.uint64))
    assert (known.tolist(), at.tolist()) == ([0, 1], [3, 2])


def test_many_different_counts_are_found_again(spark, tmp_path):
    texts = [" ".join(["a b c"] * n + [f"w{n}"] * n) for n in range(1, 400)]
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), str(tmp_path), 3)
    scorer = ngram_model.Scorer(model)
    hashes = next(ngram_model._tokens(pa.array([f"w{n} w{n} w{n}" for n in range(3, 400)])))[1].reshape(-1, 4)
    ids = scorer.words.find(hashes[:, :3].T.ravel())[0].reshape(3, -1)
    contexts, keys = ngram_model._keys(ids[:2]), ngram_model._keys(ids)
    assert scorer._find("ngrams-3", keys, contexts)[0].tolist() == [n - 2 for n in range(3, 400)]


def test_permutation_and_shards(spark, texts, definition, tmp_path):
    for size in (1, 2, 3, 7, 1000, 4097):
        assert sorted(training_order.permute(np.arange(size), size, 9).tolist()) == list(range(size))
    folder = str(tmp_path)
    training_order.pack_sequences(documents(spark, texts), definition, 16).write.parquet(f"{folder}/packed")
    packed = spark.read.parquet(f"{folder}/packed")
    rows = training_order.write_shards(packed, f"{folder}/shards", key=3, per_shard=50).collect()
    assert sorted(r.slot for r in rows) == list(range(packed.count()))
    kind = np.dtype("<u2")
    read = [s.tobytes() for s in training_order.read_sequences(f"{folder}/shards", 0, len(rows), kind, 16, 50)]
    assert sorted(read) == sorted(bytes(r.tokens) for r in packed.collect())
    assert read[70:] == [s.tobytes() for s in training_order.read_sequences(f"{folder}/shards", 70, len(rows), kind, 16, 50)]

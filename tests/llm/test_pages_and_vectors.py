"""Web archives, URL verdicts and vector search over small made-up rows."""

import numpy as np
import pytest

from tessera.llm import url_filter, vector_graph, warc


def test_archives_round_trip(spark, tmp_path):
    same = "<p>equal pages</p>" * 10
    pages = [(1, "http://a/x y", same), (2, None, same), (3, "http://b", ""), (4, "http://c", None), (5, "http://é", "short"), (6, "", "short"), (7, "u", "ü" * 200_000)]
    folder = str(tmp_path)
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), folder)
    rows = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {2: 1}
    assert all(bytes(rows[i].payload).decode() == (html or "") for i, _, html in pages if i != 2)
    assert rows[2].payload_bytes == len(same) and rows[2].payload_digest == rows[1].payload_digest


def test_every_row_has_a_record_and_every_payload_is_stored(spark, tmp_path):
    copied, own, unnamed = ("<p>page</p>" * 20 + end for end in "abc")
    pages = [(1, copied), (2, copied), (2, own), (None, copied), (None, unnamed), (None, unnamed), (None, "short")]
    rows = spark.createDataFrame(pages, "page_id int, html string").selectExpr("page_id", "'u' AS url", "html").repartition(7)
    archives = warc.write_archives(rows, str(tmp_path))
    found = [(r.page_id, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(archives).collect()]
    want = [(1, None, copied), (2, 1, None), (2, None, own), (None, 1, None), *[(None, None, unnamed)] * 2, (None, None, "short")]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_only_finished_tasks_count(spark, tmp_path, monkeypatch):
    folder, source = tmp_path / "work", tmp_path / "source"
    monkeypatch.setattr(warc, "work_dir", lambda *_: str(folder))
    pages = spark.createDataFrame([(i, "u", f"page {i % 3} " * 40) for i in range(9)], "page_id long, url string, html string")
    pages.write.parquet(f"{source}/pages.parquet")
    warc.write_archives(pages.limit(2), str(folder)).collect()  # left by a task that ran before
    rows = warc.archived_pages(spark, str(source)).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in rows) == [(i, "revisit" if i > 2 else "response", i % 3 if i > 2 else None) for i in range(9)]
    pages.limit(0).write.mode("overwrite").parquet(f"{source}/pages.parquet")
    monkeypatch.setattr(warc, "work_dir", lambda *_: str(tmp_path / "other"))
    assert warc.archived_pages(spark, str(source)).collect() == []


def test_damaged_archives_are_refused():
    record = warc.format_record(1, "http://a", "0" * 64, b"payload", None)
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record)
    with pytest.raises(ValueError, match="does not end"):
        warc.parse_record(record[:-3])


def test_rules_come_before_the_model(spark):
    urls = ["http://www.Example.com/en/1", "http://example.com/en/", "http://x.com", "http://x.com/?a", "http://a.net/es/", "a.net/es/", None, "", "ftp://net/fr/#x"]
    want = ["www.example.com/en/", "example.com/en/", None, "com/", "net/es/", None, None, None, "net/fr/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    labelled = spark.createDataFrame(
        [(f"http://shop{i}.biz/buy/{i}{i}?a={i}&b=1", True) for i in range(40)] + [(f"http://news.org/{w}", False) for w in "abcdefghij" * 4] + [(None, True)],
        "url string, blocked boolean",
    )
    model = url_filter.fit(labelled)
    found = url_filter.judge(rows, model, url_filter.RULES).orderBy("page_id").collect()
    assert [r.rule for r in found] == want
    assert all(r.verdict == url_filter.RULES[r.rule] for r in found if r.rule)
    asked = spark.createDataFrame([("http://shop9.biz/buy/77?a=1&b=2",), ("http://news.org/k",)], "url string")
    assert [r.verdict for r in url_filter.judge(asked, model, {}).collect()] == ["block", "allow"]
    assert {r.verdict for r in url_filter.judge(asked, url_filter.fit(labelled.limit(0)), {}).collect()} == {"allow"}
    named = asked.selectExpr("*", "1 AS _features", "2 AS _length", "3 AS blocked", "4 AS row", "5 AS host")
    assert [tuple(r)[1:5] for r in url_filter.judge(named, model, {}).collect()] == [(1, 2, 3, 4)] * 2


def test_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_graph.search(vector_graph.build_index(table, 5), table.filter("vec_id % 100 = 0 OR vec_id > 900"), 5).collect()
    hits = 0
    for query in range(0, 600, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), distance)).tolist() if i != query][:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        hits += len({r.vec_id for r in own} & set(want))
        assert [r.score for r in own] == pytest.approx([distance[r.vec_id] for r in own])
    assert hits >= 27 and {r.query_id for r in found} == set(range(0, 600, 100))
    empty = table.limit(0)
    assert vector_graph.search(vector_graph.build_index(empty, 5), empty, 5).collect() == []


@pytest.mark.parametrize("size", [1e20, 1e-25, 1e-38])
def test_search_of_very_large_and_small_vectors(spark, size):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 8)) * size).tolist()
    # Others of usual size, and a query far from everything.
    vectors += rng.normal(size=(60, 8)).tolist() + [[1e30] * 8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_graph.search(vector_graph.build_index(table, 5), table.filter("vec_id % 10 = 0"), 5).collect()
    hits = 0
    for query in range(0, 121, 10):
        distance = np.sqrt(((np.array(vectors) - vectors[query]) ** 2).sum(axis=1))
        want = {i for i in np.lexsort((np.arange(121), distance)).tolist() if i != query}
        nearest = sorted(want, key=lambda i: (distance[i], i))[:5]
        own = [r for r in found if r.query_id == query]
        assert len(own) == 5 and [r.score for r in own] == pytest.approx([distance[r.vec_id] for r in own])
        hits += sum(r.score <= distance[nearest[-1]] for r in own)
    assert hits >= 59

"""Change feed: lateness by brute force, merge and diff on small rows, streaming restarts."""

import tempfile

import pyarrow.parquet as pq
from tessera.streaming import counts


def test_late_and_repeated_changes_count_once(spark, tmp_path):
    # made-up rows for the test
    schema = "id string, change_type string, change_time timestamp"

    def deliver(name, *rows):
        rows = spark.createDataFrame(rows, "id string, change_type string, change_time string")
        rows.selectExpr("id", "change_type", "timestamp(change_time) AS change_time").coalesce(1).write.parquet(f"{tmp_path}/feed/{name}")
        found = counts.run_change_counts(spark, f"{tmp_path}/feed/*", schema, f"{tmp_path}/cp", f"{tmp_path}/sink", 1)
        return {(str(r.window_start), r.change_type): r.changes for r in found.collect()}

    first = ("a", " Added", "2026-06-17 10:59:59.999999")
    hour = ("2026-06-17 10:00:00", "added")
    assert deliver("1", first, first, ("b", None, "2026-06-17 11:00:00")) == {hour: 1, ("2026-06-17 11:00:00", "unknown"): 1}
    month_late = ("c", "removed", "2026-05-17 10:00:00")
    found = deliver("2", month_late, first, ("a", " Added", "2026-06-17 10:59:59.999998"))
    assert found == {hour: 2, ("2026-06-17 11:00:00", "unknown"): 1, ("2026-05-17 10:00:00", "removed"): 1}
    assert deliver("3", month_late, ("d", "added", None)) == found


def test_batch_that_runs_again_replaces_its_output(spark, tmp_path):
    # made-up rows for the test
    rows = spark.sql("SELECT binary(string(id)) AS fp, timestamp'2026-06-01' AS hour, 'added' AS kind, date'2026-06-01' AS day FROM range(5)")
    seen = f"{tmp_path}/seen"
    assert counts._unseen(rows.where("fp < binary('3')"), 0, seen).count() == 3
    assert [counts._unseen(rows, 1, seen).count() for _ in range(2)] == [2, 2]


def test_streams_count_a_folder_of_unordered_files_like_one_file(spark, sf):
    run = tempfile.mkdtemp(prefix="run-")
    for table in ("place_changes", "search_areas"):
        rows = spark.read.parquet(f"{sf('0.01')}/{table}.parquet")
        rows.repartition(20).write.parquet(f"{run}/{table}.parquet")
    for job in (counts.stream_change_counts_by_hour, counts.stream_search_counts):
        one, many = (sorted(map(tuple, job(spark, source).collect()), key=repr) for source in (sf("0.01"), run))
        assert one == many and one

"""Hourly counts over streams, exact for rows however late, with restarts.

The jobs read Parquet files as they land in a folder.  Every micro-batch writes what it
adds to the counts into a folder named by its batch id, so a batch that runs again
replaces its own output and nothing is lost or counted twice.  The current result is the
sum over all batches.  No row waits in memory and none expires.

Where repeated rows count once, batches also store the fingerprints of their rows by
day.  Equal rows have equal times, so a batch is compared with the stored rows of its own
days only, whether they came a minute or a year before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import fingerprint
from tessera.plans.changes import CHANGE_TYPES
from tessera.session import configure, work_dir
from tessera.sources.features import is_file, path_exists

FILES_PER_BATCH = 1000
_SEEN = "fp binary, hour timestamp, kind string, batch_id long, day date"


def _source(spark: SparkSession, path: str, schema, files_per_batch: int) -> DataFrame:
    """A stream of the files of a folder (or pattern of folders), or of one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _hour(time: str) -> Column:
    return F.date_trunc("hour", F.col(time)).alias("hour")


def _run(stream: DataFrame, checkpoint: str, sink: str, counted: Callable[[DataFrame, int], DataFrame]) -> None:
    """Write the counts (hour, kind, n) that ``counted`` gives for each new batch of ``stream``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counted(batch, batch_id).write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def _totals(spark: SparkSession, sink: str, kind: str, n: str) -> DataFrame:
    counts = f"{sink}/counts"
    schema = "hour timestamp, kind string, n long"
    rows = spark.read.schema(schema).parquet(counts) if path_exists(spark, counts) else spark.createDataFrame([], schema)
    return rows.groupBy(F.col("hour").alias("window_start"), F.col("kind").alias(kind)).agg(F.sum("n").alias(n))


def _unseen(rows: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Store the ``rows`` (fp, hour, kind, day) that no earlier batch had, and return them."""
    spark = rows.sparkSession
    new = rows.dropDuplicates(["fp"])
    if path_exists(spark, seen):
        days = [row["day"] for row in rows.select("day").distinct().collect()]
        stored = spark.read.schema(_SEEN).parquet(seen).where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
        new = new.join(stored.select("day", "fp"), ["day", "fp"], "left_anti")
    own = f"{seen}/batch_id={batch_id}"
    new.write.mode("overwrite").partitionBy("day").parquet(own)
    return spark.read.schema("fp binary, hour timestamp, kind string, day date").parquet(own)


def run_change_counts(
    spark: SparkSession, feed: str, schema, checkpoint: str, sink: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count the change files that have arrived since the last run, then return the hourly counts so far.

    A change counts once however often and however far apart it is delivered.  Change
    types are trimmed and lower-cased, and others than the known ones are ``unknown``.
    Rows without a change time belong to no hour and are left out.
    """
    configure(spark)
    stream = _source(spark, feed, schema, files_per_batch)
    t = F.lower(F.trim(F.col("change_type")))
    kind = F.when(t.isin(*CHANGE_TYPES), t).otherwise(F.lit("unknown")).alias("kind")
    day = F.to_date("change_time").alias("day")
    printed = stream.where("change_time IS NOT NULL").select(F.unhex(fingerprint(stream)).alias("fp"), _hour("change_time"), kind, day)

    def counted(batch: DataFrame, batch_id: int) -> DataFrame:
        return _unseen(batch, batch_id, f"{sink}/seen").groupBy("hour", "kind").agg(F.count("*").alias("n"))

    _run(printed, checkpoint, sink, counted)
    return _totals(spark, sink, "change_type", "changes")


def stream_change_counts_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Hourly change counts per normalised type, reading the change feed as a stream."""
    feed = f"{source.rstrip('/')}/place_changes.parquet"
    schema = spark.read.parquet(feed).schema
    run = work_dir(spark, "change-stream")
    return run_change_counts(spark, feed, schema, f"{run}/checkpoint", f"{run}/sink")


def run_search_counts(
    spark: SparkSession, log: str, schema, checkpoint: str, sink: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Count the search-log files that have arrived since the last run, then return hourly requests per kind."""
    configure(spark)
    stream = _source(spark, log, schema, files_per_batch).select(_hour("requested_at"), "kind")
    _run(stream, checkpoint, sink, lambda batch, _: batch.groupBy("hour", "kind").agg(F.count("*").alias("n")))
    return _totals(spark, sink, "kind", "requests")


def stream_search_counts(spark: SparkSession, source: str) -> DataFrame:
    """Hourly search requests per kind, reading the search log as a stream."""
    log = f"{source.rstrip('/')}/search_areas.parquet"
    schema = spark.read.parquet(log).schema
    run = work_dir(spark, "search-stream")
    return run_search_counts(spark, log, schema, f"{run}/checkpoint", f"{run}/sink")

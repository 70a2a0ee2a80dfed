"""Prepares a corpus of documents for training, stage by stage.

Each stage takes the documents that the stage before it kept, and its result is
written as Parquet and read again for the next one.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, decontamination, language, near_duplicates, repeated_text
from tessera.llm.filters import text_key
from tessera.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """The rows as structs, so that none of their names meets one of a join, with what tells them apart."""
    return docs.select(F.col("doc_id").alias("id"), text_key("text").alias("key"), F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents whose text is near one of the languages that the labels name."""
    found = language.identify(docs, language.fit(docs))
    return found.filter("NOT lang_rejected").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of every class of near-duplicates, the document with the smallest id, or one without an id if none has one."""
    classes = near_duplicates.text_classes(docs).filter("NOT alone")
    first = classes.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    texts = _keyed(docs.filter("text IS NOT NULL"))
    kept = texts.join(first, F.col("id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.text_key")), "left_semi")
    return kept.dropDuplicates(["id", "key"]).select("row.*").unionByName(docs.filter("text IS NULL"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents without the 200-byte strings that occur more than once."""
    cut = repeated_text.remove_repeated_text(docs)
    # A cut may leave part of a character at either side; such parts go, with other marks of damage.
    text = F.col("kept").cast("string")
    whole = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(text))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    found = decontamination.find_contamination(docs, items).filter("size(hit_words) > 0")
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return _keyed(docs).join(found.select("doc_id", "text_key"), same, "left_anti").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of every document; TOKENIZER_DIR names the folder of the vocabulary."""
    definition = bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, definition).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """The token ids of the documents in ``source`` that all stages keep."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, source).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

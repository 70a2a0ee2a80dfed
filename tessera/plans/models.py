"""Learned models over the map tables, trained and applied with Spark ML.

Each job keeps one row per distinct id (its highest version), holds out a
fifth of the labelled ids chosen by a hash of the id (independent of the
label), trains on the rest, measures the held-out quality beside a trivial
baseline, and predicts for the ids without a label.  The measured quality
is written as JSON next to the job's other output and logged.
"""

from __future__ import annotations

import json
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.plans.common import latest_rows, raw, with_geom
from tessera.session import work_dir

log = logging.getLogger(__name__)

HELD_OUT_BUCKETS = 5


def held_out(id_col: str = "id") -> Column:
    """True for the fifth of ids whose hash falls in bucket 0."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(20260617)), F.lit(HELD_OUT_BUCKETS)) == 0


def _report(spark: SparkSession, name: str, metrics: dict) -> None:
    log.info("%s held-out quality: %s", name, metrics)
    folder = work_dir(spark, f"{name}-quality")
    spark.createDataFrame([(json.dumps(metrics),)], "value string").coalesce(1).write.text(folder)


def _building_features(spark: SparkSession, source: str) -> DataFrame:
    cols = ["id", "version", "height", "num_floors", "min_height", "roof_height", "level", "has_parts",
            "is_underground", "num_floors_underground", "subtype", "class", "roof_shape", "facade_material", "geometry"]
    rows = latest_rows(raw(spark, source, "buildings").select(*cols))
    d = with_geom(rows)
    return d.select(
        *[c for c in cols if c != "geometry"],
        F.coalesce(G.col(G.area("g")), F.lit(0.0)).alias("f_area"),
        F.coalesce(G.col(G.length("g")), F.lit(0.0)).alias("f_perimeter"),
        F.coalesce(F.col("g.num_points"), F.lit(0)).cast("double").alias("f_vertices"),
        F.coalesce(F.size(F.filter("g.rings", lambda r: r["hole"])), F.lit(0)).cast("double").alias("f_holes"),
        F.coalesce(G.col(G.xmin("g")), F.lit(0.0)).alias("f_x"),
        F.coalesce(G.col(G.ymin("g")), F.lit(0.0)).alias("f_y"),
    )


def _numeric(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(v.isNull() | F.isnan(v), F.lit(-1.0)).otherwise(v).alias(f"n_{c}")


def building_height_model(spark: SparkSession, source: str) -> DataFrame:
    """Predicted height of every building without one, from footprint and attributes."""
    base = _building_features(spark, source)
    numeric = ["num_floors", "min_height", "roof_height", "level", "num_floors_underground"]
    feats = base.select(
        "id", "height", "subtype", "class",
        *[_numeric(c) for c in numeric],
        F.col("has_parts").cast("double").alias("n_has_parts"),
        F.coalesce(F.col("is_underground").cast("double"), F.lit(-1.0)).alias("n_underground"),
        F.log1p(F.col("f_area") * 1e10).alias("n_area"), F.log1p(F.col("f_perimeter") * 1e5).alias("n_perimeter"),
        "f_vertices", "f_holes",
    ).withColumn("_subtype", F.coalesce(F.lower(F.trim("subtype")), F.lit("?"))).withColumn(
        "_class", F.coalesce(F.lower(F.trim("class")), F.lit("?"))
    )
    labelled = feats.where(F.col("height").isNotNull() & ~F.isnan("height") & F.col("height").between(0, 1000))
    inputs = [f"n_{c}" for c in numeric] + ["n_has_parts", "n_underground", "n_area", "n_perimeter", "f_vertices", "f_holes", "i_subtype", "i_class"]
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="_subtype", outputCol="i_subtype", handleInvalid="keep"),
            StringIndexer(inputCol="_class", outputCol="i_class", handleInvalid="keep"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTRegressor(labelCol="height", featuresCol="features", maxIter=40, maxDepth=5, seed=3, maxBins=256),
        ]
    )
    train = labelled.where(~held_out())
    test = labelled.where(held_out())
    model = pipe.fit(train)
    median = train.agg(F.percentile_approx("height", 0.5, 10000)).collect()[0][0]
    scored = model.transform(test)
    quality = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("height"))).alias("mae"),
        F.avg(F.abs(F.lit(median) - F.col("height"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("held_out_ids"),
    ).collect()[0].asDict()
    _report(spark, "building_height_model", quality)
    unlabelled = feats.where(F.col("height").isNull())
    out = model.transform(unlabelled)
    return out.select("id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_height"))


def building_class_model(spark: SparkSession, source: str) -> DataFrame:
    """Predicted class of every building without one, from footprint shape and attributes."""
    base = _building_features(spark, source)
    numeric = ["height", "num_floors", "min_height", "roof_height", "level", "num_floors_underground"]
    label = F.lower(F.trim("class"))
    feats = base.select(
        "id", label.alias("label_text"), F.col("class").alias("raw_class"),
        *[_numeric(c) for c in numeric],
        F.col("has_parts").cast("double").alias("n_has_parts"),
        F.log1p(F.col("f_area") * 1e10).alias("n_area"), F.log1p(F.col("f_perimeter") * 1e5).alias("n_perimeter"),
        "f_vertices", "f_holes", "f_x", "f_y",
        F.coalesce(F.lower(F.trim("subtype")), F.lit("?")).alias("_subtype"),
        F.coalesce(F.col("roof_shape"), F.lit("?")).alias("_roof"),
        F.coalesce(F.col("facade_material"), F.lit("?")).alias("_facade"),
    )
    labelled = feats.where(F.col("label_text").isNotNull() & (F.col("label_text") != ""))
    inputs = [f"n_{c}" for c in numeric] + [
        "n_has_parts", "n_area", "n_perimeter", "f_vertices", "f_holes", "f_x", "f_y", "i_subtype", "i_roof", "i_facade"
    ]
    labels = StringIndexer(inputCol="label_text", outputCol="label").fit(labelled.where(~held_out()))
    pipe = Pipeline(
        stages=[
            StringIndexer(inputCol="_subtype", outputCol="i_subtype", handleInvalid="keep"),
            StringIndexer(inputCol="_roof", outputCol="i_roof", handleInvalid="keep"),
            StringIndexer(inputCol="_facade", outputCol="i_facade", handleInvalid="keep"),
            VectorAssembler(inputCols=inputs, outputCol="features"),
            RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=60, maxDepth=10, seed=3, maxBins=64),
        ]
    )
    train = labels.transform(labelled.where(~held_out()))
    model = pipe.fit(train)
    majority = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first()["label_text"]
    test = labels.setHandleInvalid("keep").transform(labelled.where(held_out()))
    back = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels.labels)
    scored = back.transform(model.transform(test))
    quality = scored.agg(
        F.avg((F.col("predicted_class") == F.col("label_text")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label_text")).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("held_out_ids"),
    ).collect()[0].asDict()
    _report(spark, "building_class_model", quality)
    unlabelled = feats.where(F.col("raw_class").isNull())
    return back.transform(model.transform(unlabelled)).select("id", "predicted_class")


def _hashed_words(categories: int) -> int:
    """Word features of a model that holds a weight for each category and word: 2^24 weights at most."""
    return 1 << max(8, min(18, ((1 << 24) // max(categories, 1)).bit_length() - 1))


def place_category_model(spark: SparkSession, source: str) -> DataFrame:
    """Predicted primary category of every named place without one, from its names."""
    rows = latest_rows(raw(spark, source, "places").select("id", "version", "names", "categories"))
    text = F.concat_ws(" ", F.col("names.primary"), F.array_join(F.map_values("names.common"), " "))
    feats = rows.select(
        "id", F.col("categories.primary").alias("label_text"), F.col("names.primary").alias("name"), text.alias("text")
    )
    labelled = feats.where(F.col("label_text").isNotNull())
    train_rows = labelled.where(~held_out())
    labels = StringIndexer(inputCol="label_text", outputCol="label").fit(train_rows)
    pipe = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=_hashed_words(len(labels.labels))),
            IDF(inputCol="tf", outputCol="features"),
            NaiveBayes(labelCol="label", featuresCol="features", smoothing=0.5),
        ]
    )
    model = pipe.fit(labels.transform(train_rows))
    majority = train_rows.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").first()["label_text"]
    back = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels.labels)
    test = labels.setHandleInvalid("keep").transform(labelled.where(held_out()))
    scored = back.transform(model.transform(test))
    quality = scored.agg(
        F.avg((F.col("predicted_category") == F.col("label_text")).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col("label_text")).cast("double")).alias("baseline_accuracy"),
        F.count(F.lit(1)).alias("held_out_ids"),
    ).collect()[0].asDict()
    _report(spark, "place_category_model", quality)
    todo = feats.where(F.col("label_text").isNull() & F.col("name").isNotNull())
    return back.transform(model.transform(todo)).select("id", "predicted_category")

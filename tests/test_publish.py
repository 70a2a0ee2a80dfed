"""Publishing: counts, manifest laws, skipping equals a full scan, contracts, appends."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tessera.operators import contracts
from tessera.operators.ingest import ingest
from tessera.operators.layout import cluster_spatially
from tessera.schemas import SPECS
from tessera.sources.features import read_table


def test_contract_drift_is_reported_and_blocks(spark, sf):
    df = ingest(spark, sf("0.001"), "water").drop("wikidata").withColumn("extra", F.lit(1)).withColumn(
        "level", F.col("level").cast("string")
    )
    statuses = {r["column_name"]: r["status"] for r in contracts.compare(df.schema, SPECS["water"])}
    assert statuses["wikidata"] == "missing"
    assert statuses["extra"] == "extra"
    assert statuses["level"] == "retyped"
    with pytest.raises(contracts.ContractError):
        contracts.enforce(df, SPECS["water"])


def test_crowded_cell_fills_several_files(spark):
    rows = spark.range(12_000).selectExpr(
        "string(id) AS id", "1 AS version", "if(id % 4 = 0, id / 1000, 8.44D) AS xmin", "if(id % 4 = 0, 50D, 49.69D) AS ymin"
    ).selectExpr("*", "xmin AS xmax", "ymin AS ymax")
    files = cluster_spatially(rows, 12, (-10.0, 35.0, 30.0, 65.0)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(f["count"] for f in files) == 12_000 and max(f["count"] for f in files) <= 2000

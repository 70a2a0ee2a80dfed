"""Raw feature sources.

A release delivers each feature type under ``<root>/release/<release>/
theme=<theme>/type=<type>/``.  A flat folder holding ``<name>.parquet`` per
table is accepted as well.  Schemas are inferred from Parquet: the four types
have different columns, so each one is read from its own leaf path, which
also keeps the scan pruned to one theme.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeatureType:
    """Where one published table comes from."""

    table: str
    theme: str
    type: str


# Published table name, source theme and source type of the four map tables.
FEATURE_TYPES = {
    "places": FeatureType("places", "places", "place"),
    "buildings": FeatureType("buildings", "buildings", "building"),
    "water": FeatureType("water", "base", "water"),
    "division_areas": FeatureType("division_areas", "divisions", "division_area"),
}


def release_path(root: str, release: str, theme: str, type_: str) -> str:
    """Leaf directory of one theme/type in a release tree."""
    return f"{root.rstrip('/')}/release/{release}/theme={theme}/type={type_}/"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file, not a folder or a pattern."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_table(spark: SparkSession, root: str, name: str, release: str | None = None) -> DataFrame:
    """Read one source table.

    With ``release`` given, ``name`` must be a feature table and the release
    tree is read.  Otherwise ``<root>/<name>.parquet`` (a file or folder) is
    read, falling back to a plain ``<root>/<name>`` folder.
    """
    if release is not None:
        ft = FEATURE_TYPES[name]
        return spark.read.parquet(release_path(root, release, ft.theme, ft.type))
    base = root.rstrip("/")
    flat = f"{base}/{name}.parquet"
    if path_exists(spark, flat):
        return spark.read.parquet(flat)
    return spark.read.parquet(f"{base}/{name}")

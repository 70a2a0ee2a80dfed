"""URL filtering by rules and, where none fits, by gradient-boosted trees.

The trees see how a URL is written, not what it points to: its length and depth,
the share of digits, the entropy of its characters, the number of parameters, and
how often URLs of the same host suffix were blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_URLS = 20_000
SUFFIX_BUCKETS = 256

#: Verdicts by host and path; a rule holds for subdomains and for longer paths.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

_FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_blocked"]


class Model(NamedTuple):
    blocked: list[float]  # share of blocked URLs by hashed host suffix
    trees: GBTClassificationModel | None  # none where the labels are all alike


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")


def host(url: str) -> Column:
    """Host in lower case, empty for a null or a URL without ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, lower)


def path(url: str) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith(f".{name}")) & F.col(path).startswith(f"/{rest}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _suffix(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -1)), F.lit(SUFFIX_BUCKETS)).cast("int")


def _lexical(urls: DataFrame, blocked: list[float]) -> DataFrame:
    """``urls`` with its features as the vector ``_features``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def less_information(sum: Column, character: Column) -> Column:
        share = (F.length(url) - F.length(F.replace(url, character, F.lit("")))) / size
        return sum - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    found = {
        "length": F.length(url),
        "host_length": F.length(host("url")),
        "depth": F.size(F.split(path("url"), "/")),
        "labels": F.size(F.split(host("url"), "\\.")),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), less_information),
        "parameters": F.length(F.regexp_replace(url, "[^=]", "")),
        "suffix_blocked": F.element_at(F.array(*map(F.lit, blocked)), _suffix(host("url")) + 1),
    }
    columns = {f"_{name}": F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in found.items()}
    assembler = VectorAssembler(inputCols=[f"_{name}" for name in _FEATURES], outputCol="_features")
    return assembler.transform(urls.withColumns(columns)).drop(*columns)


def fit(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> Model:
    """Learn from ``labelled`` (url, blocked), which may hold nulls.

    The shares by host suffix cover all rows, the trees the ``training_urls`` rows
    with the smallest hashes.
    """
    known = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna()
    shares = known.groupBy(_suffix(host("url")).alias("suffix")).agg(F.sum("blocked").alias("b"), F.count("*").alias("n"))
    rows = shares.collect()
    total, n = sum(r["b"] for r in rows), sum(r["n"] for r in rows)
    usual = total / n if n else 0.0
    by_suffix = {r["suffix"]: (r["b"] + usual) / (r["n"] + 1) for r in rows}
    blocked = [float(by_suffix.get(i, usual)) for i in range(SUFFIX_BUCKETS)]
    if total in (0, n):
        return Model(blocked, None)
    sample = known.orderBy(F.xxhash64("url"), "url", "blocked").limit(training_urls)
    trees = GBTClassifier(featuresCol="_features", labelCol="blocked", maxIter=10, maxDepth=4, seed=1)
    return Model(blocked, trees.fit(_lexical(sample, blocked).select("_features", "blocked")))


def judge(urls: DataFrame, model: Model, rules: dict[str, str]) -> DataFrame:
    """``urls`` with host, path, rule and verdict (``allow`` or ``block``).

    The longest rule that fits decides, else the model; the rule is null then.
    Columns of ``urls`` with these names are replaced.  A null URL has an empty
    host and path and is judged like an empty one.
    """
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    # The rows travel as structs, so that no name of theirs meets one of the features.
    found = urls.select("url", host("url").alias("host"), path("url").alias("path"), F.struct(*kept).alias("row"))
    found = found.withColumn("rule", fitting_rule("host", "path", rules))
    if model.trees is None:
        found = found.withColumn("blocked", F.lit(float(model.blocked[0] > 0.5)))
    else:
        own = model.trees.copy().setPredictionCol("blocked").setRawPredictionCol("").setProbabilityCol("")
        found = own.transform(_lexical(found, model.blocked))
    by_rule = F.create_map(*(F.lit(x) for item in rules.items() for x in item)) if rules else F.create_map().cast("map<string,string>")
    verdict = F.coalesce(by_rule[F.col("rule")], F.when(F.col("blocked") > 0.5, "block").otherwise("allow"))
    return found.select("row.*", "host", "path", "rule", verdict.alias("verdict"))


def page_url_verdicts(spark, source: str) -> DataFrame:
    """Verdict on the URL of every page; the URLs that a rule fits are the labelled ones."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url")
    ruled = pages.withColumns({"host": host("url"), "path": path("url")}).withColumn("rule", fitting_rule("host", "path", RULES))
    blocking = [rule for rule, verdict in RULES.items() if verdict == "block"]
    labelled = ruled.filter("rule IS NOT NULL").select("url", F.col("rule").isin(blocking).alias("blocked"))
    return judge(pages, fit(labelled), RULES).select("page_id", "host", "path", "rule", "verdict")

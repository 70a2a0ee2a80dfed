"""Mixes documents of overlapping sources so that every source gets its share.

Documents are summed up by membership pattern, the set of sources they belong to.
A minimum-cost flow sends each source's quota of words to the patterns that hold
the source; taking a pattern's words once more costs more each time, so documents
repeat only where a quota needs it.  Of a pattern that is taken one and a half times,
every document is taken once, and a seeded choice with half the words a second time.

Sources and patterns are few and pass through the driver.  Documents never do: the
place where a seeded order reaches the wanted number of words is found by narrowing
ranges of keys, with one sum for each range.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

REPEATS = 2  # times that a document can be taken
SHARE = 1.5  # words of the mix for each word of the documents
WEIGHTS = (3, 1, 2)
SEED = 17
KEY_BITS, LEVEL_BITS = 60, 12
_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: str) -> Column:
    """Number of runs without white space; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w"), _SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], total: float, most: float = REPEATS) -> list[float]:
    """Share ``total`` by weight; what a source can't hold (``most`` times its size) goes to the others."""
    found: dict[int, float] = {}
    while len(found) < len(sizes):
        free = [i for i in range(len(sizes)) if i not in found]
        share = (total - sum(found.values())) / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] > most * sizes[i]]
        found |= {i: float(most * sizes[i]) for i in full} if full else {i: share * weights[i] for i in free}
    return [found[i] for i in range(len(sizes))]


def route(quotas: list[int], capacity: dict[tuple[int, ...], int], repeats: int = REPEATS) -> dict[tuple[int, ...], int]:
    """Words that each pattern of ``capacity`` (numbers of sources) gives to all quotas together.

    A minimum-cost flow by shortest augmenting paths: the n-th copy of a word costs
    n * n.  As much of the quotas is met as the patterns can give.
    """
    held = [[p for p in capacity if s in p] for s in range(len(quotas))]
    left, sent = list(quotas), {}
    taken = dict.fromkeys(capacity, 0)

    def next_copy(p) -> tuple[int, int]:
        """Cost of another word of a pattern, and how many words cost that."""
        copies = taken[p] // capacity[p]
        return (copies + 1) ** 2, (copies + 1) * capacity[p] - taken[p]

    while True:
        # Paths lead from unmet quotas through patterns; words sent before can move to another pattern.
        before = {s: None for s, words in enumerate(left) if words > 0}
        waiting, reached = list(before), {}
        while waiting:
            s = waiting.pop()
            for p in held[s]:
                if p not in reached:
                    reached[p] = s
                    for other in p:
                        if other not in before and sent.get((other, p), 0) > 0:
                            before[other] = p
                            waiting.append(other)
        # Moving words costs nothing, so the cheapest path ends in the reached pattern with the cheapest copy.
        open_patterns = [(next_copy(p)[0], p) for p in reached if taken[p] < repeats * capacity[p]]
        if not open_patterns:
            return taken
        last = min(open_patterns)[1]
        path, p = [], last
        while p is not None:
            path.append((reached[p], p))
            p = before[reached[p]]
        first = path[-1][0]
        moved = [sent[s, before[s]] for s, _ in path[:-1]]
        words = min(left[first], next_copy(last)[1], *moved)
        for s, p in path:
            sent[s, p] = sent.get((s, p), 0) + words
            if before[s] is not None:
                sent[s, before[s]] -= words
        left[first] -= words
        taken[last] += words


class Mix(NamedTuple):
    """``documents``: doc_id, sources, size and taken; ``sources``: source, source_size and target."""

    documents: DataFrame
    sources: DataFrame


def _ends(stored: DataFrame, rests: dict[str, int]) -> dict[str, tuple[int, int, int]]:
    """Where the wanted words of each pattern end in the order of keys.

    Documents below the first key are wanted whole.  Of the one from there to the second
    key, or of each if equal rows share a key, so many words are wanted.
    """
    spark = stored.sparkSession
    ends = {pattern: (0, 1 << KEY_BITS, rest) for pattern, rest in rests.items()}
    shift, alone = KEY_BITS, False
    while ends and shift and not alone:
        shift -= LEVEL_BITS
        bounds = spark.createDataFrame([(p, *end) for p, end in ends.items()], "pattern string, low long, high long, rest long")
        within = stored.join(F.broadcast(bounds), "pattern").filter("key >= low AND key < high")
        part = within.groupBy("pattern", "rest", F.shiftright(F.col("key") - F.col("low"), shift).alias("part"))
        sums = part.agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        sums = sums.withColumn("reached", F.expr("sum(words) OVER (PARTITION BY pattern ORDER BY part)")).filter("reached > rest")
        first = F.min(F.struct("part", (F.col("reached") - F.col("words")).alias("before"), "n")).alias("first")
        found = sums.groupBy("pattern").agg(first).collect()
        for pattern, (number, before, _) in found:
            low, _, rest = ends[pattern]
            low += number << shift
            ends[pattern] = (low, low + (1 << shift), rest - before)
        alone = all(row["first"]["n"] == 1 for row in found)
    copies = {row["pattern"]: row["first"]["n"] for row in found} if ends else {}
    return {pattern: (low, high, rest // copies[pattern]) for pattern, (low, high, rest) in ends.items()}


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, seed: int = SEED) -> Mix:
    """Words to take of each of ``documents`` (doc_id, text, sources) so that sources meet their targets.

    Documents are taken whole, once or more often, but for one of each membership
    pattern, whose last copy ends where the target is met.  The mix has ``share`` times the words of all documents.  Sources, in order of their
    code points with null last, weigh ``weights`` in turn.  No document is taken more than
    ``repeats`` times, so no source's target passes that many times its size.

    A document without sources is never taken.  Null texts have no words.  Equal rows are
    taken alike.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "mix")
    sources = F.array_sort(F.array_distinct(F.coalesce("sources", F.array().cast("array<string>"))))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - KEY_BITS)
    sized = documents.select("doc_id", sources.alias("sources"), word_count("text").alias("size"), key.alias("key"))
    sized.withColumn("pattern", F.to_json("sources")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    patterns = stored.groupBy("pattern", "sources").agg(F.sum("size").alias("size")).collect()
    names = sorted({name for row in patterns for name in row["sources"]}, key=lambda name: (name is None, name or ""))
    places = {name: i for i, name in enumerate(names)}
    members = {tuple(places[name] for name in row["sources"]): row for row in patterns}
    sizes = [sum(row["size"] for own, row in members.items() if i in own) for i in range(len(names))]
    total = share * sum(row["size"] for own, row in members.items() if own)
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))], total, repeats)
    capacity = {own: members[own]["size"] for own in sorted(members) if own and members[own]["size"]}
    taken = route([round(words) for words in wanted], capacity, repeats)
    whole = {members[own]["pattern"]: divmod(words, capacity[own]) for own, words in taken.items()}
    ends = _ends(stored, {pattern: rest for pattern, (_, rest) in whole.items() if rest})
    plan = [(pattern, copies, *ends.get(pattern, (0, 0, 0))) for pattern, (copies, _) in whole.items()]
    plan = spark.createDataFrame(plan, "pattern string, whole long, low long, high long, part long")
    taken = F.expr("whole * size + CASE WHEN key < low THEN size WHEN key < high THEN least(part, size) ELSE 0 END")
    chosen = stored.join(F.broadcast(plan), "pattern", "left").select("doc_id", "sources", "size", F.coalesce(taken, F.lit(0)).alias("taken"))
    return Mix(chosen, spark.createDataFrame(list(zip(names, sizes, wanted, strict=True)), "source string, source_size long, target double"))


def document_mix(spark, source: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    documents = spark.read.parquet(f"{source}/documents.parquet").withColumn("sources", F.array("source"))
    found = mix(documents)
    own = found.documents.withColumn("own", F.col("sources")[0])
    joined = own.join(F.broadcast(found.sources), F.col("own").eqNullSafe(F.col("source")))
    return joined.select("doc_id", "size", "source_size", "target", "taken")

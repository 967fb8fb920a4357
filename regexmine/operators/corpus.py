"""The corpus: distinct patterns and pattern/subject pairs with execution counts.

A pattern is a (pattern, flags) pair: the same text with other flags is another
pattern. A subject row is a pattern/subject pair, so one string appears once per
pattern it met. Counts are executions (log lines) pooled over all call sites, so
a pattern's count is the sum of its pairs' counts.

All counts are plain ``groupBy().count()`` aggregations: Spark pre-aggregates
each partition before the shuffle, so a pattern that runs in a third of all
lines still sends one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regexmine.functions import columns as C

PATTERN_KEY = ["pattern", "flags"]
PAIR_KEY = ["pattern", "flags", "subject"]


def pattern_counts(execs: DataFrame) -> DataFrame:
    """(pattern, flags, pattern_hash, count): executions per pattern with the
    SHA-512 of the pattern text."""
    return with_hash(pattern_view(execs), "pattern")


def subject_counts(execs: DataFrame) -> DataFrame:
    """(pattern, flags, subject, subject_hash, count): executions per pair with
    the SHA-512 of the subject text."""
    return with_hash(subject_view(execs), "subject")


def with_hash(counts: DataFrame, text: str) -> DataFrame:
    """``counts`` with the SHA-512 of one of its texts before the count."""
    return counts.select(*counts.columns[:-1], C.sha512_bytes(text).alias(f"{text}_hash"), "count")


def pattern_view(execs: DataFrame) -> DataFrame:
    """Every pattern with its flags and execution count."""
    return execs.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("count"))


def subject_view(execs: DataFrame) -> DataFrame:
    """Every pattern/subject pair with the pattern's flags and the pair's count."""
    return execs.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("count"))


def with_pattern_count(pairs: DataFrame, count_col: str = "count") -> DataFrame:
    """Add ``pattern_count`` (the sum of the pattern's pair counts) to pair rows.

    The pattern totals are aggregated first and joined back, rather than a
    window over each pattern, which would put every pair of a popular pattern
    into one task. Adaptive execution broadcasts the totals when they are small
    and splits a skewed pattern otherwise.
    """
    totals = pairs.groupBy(*PATTERN_KEY).agg(F.sum(count_col).alias("pattern_count"))
    return pairs.join(totals, PATTERN_KEY, "inner")


def corpus_stats(pairs: DataFrame) -> DataFrame:
    """One row: ``patterns`` (distinct pattern, flags) and ``subjects`` (distinct pairs).

    ``pairs`` holds one row per distinct pair. These count corpus rows, not
    executions; an empty corpus gives 0 and 0.
    """
    per_pattern = pairs.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_pattern.agg(
        F.count(F.lit(1)).cast("bigint").alias("patterns"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("subjects"))


def merge_counts(current: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Merge a batch of counts into the current counts by ``key``.

    Known keys get the batch count added, new keys are inserted, and
    ``in_current`` tells which keys the current table already held. The
    update-then-insert of a relational upsert becomes one union and one
    aggregation, so both sides are pre-aggregated before the shuffle.
    """
    cur = current.select(*key, "count", F.lit(True).alias("_cur"))
    new = batch.select(*key, "count", F.lit(False).alias("_cur"))
    return (cur.unionByName(new)
            .groupBy(*key)
            .agg(F.sum("count").alias("count"), F.max("_cur").alias("in_current")))

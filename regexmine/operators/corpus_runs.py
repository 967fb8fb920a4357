"""Reports over runs that released engines made of the logged regex calls.

A run row names an engine, when its run began, and the log line that holds the
case. Runs repeat cases, on other lines and in later runs, so every report starts
from one outcome per engine and case: that of the latest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.operators import corpus
from regexmine.operators.logs import LINE_KEY
from regexmine.operators.recorded import CASE, OUTCOME


def latest_outcomes(runs: DataFrame, execs: DataFrame,
                    outcome: tuple[str, ...] = tuple(OUTCOME)) -> DataFrame:
    """(engine_id, pattern, flags, subject, *outcome): each engine's latest outcome per case.

    The latest ``started_at`` counts, then the highest ``file_name``, then ``line_no``. Rows
    whose log line isn't a clean record are left out.
    """
    cases = runs.join(execs.select(*LINE_KEY, *CASE), LINE_KEY, "inner")
    kept = F.max(F.struct("started_at", *LINE_KEY, *outcome)).alias("_k")
    return cases.groupBy("engine_id", *CASE).agg(kept).select(
        "engine_id", *CASE, *[F.col(f"_k.{c}").alias(c) for c in outcome])


def regression_suite(outcomes: DataFrame) -> DataFrame:
    """The shortest case of every kind of response that one engine gave per pattern.

    Responses are of one kind when they agree on the match result, on whether there is an
    error, and on which groups were set; the captured text doesn't matter. ``cases`` counts
    the cases of the kind. Ties go to the subject that sorts first.
    """
    kind = [F.col("is_match").alias("_match"), F.col("error").isNull().alias("_clean"),
            F.transform("captured", lambda c: c.isNull()).alias("_unset")]
    shortest = F.min(F.struct(F.length("subject").alias("n"), "subject", "is_match", "captured",
                              "error")).alias("_s")
    return (outcomes.select("*", *kind)
            .groupBy(*corpus.PATTERN_KEY, "_match", "_clean", "_unset")
            .agg(shortest, F.count(F.lit(1)).alias("cases"))
            .select(*corpus.PATTERN_KEY, "_s.subject", "_s.is_match", "_s.captured", "_s.error",
                    "cases"))


def release_changes(outcomes: DataFrame, engines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Cases whose outcome changed at a release, against the nearest earlier release of the
    same engine family that ran the case. A window holds one case's releases only."""
    releases = engines.filter(F.col("released_at").isNotNull()).select(
        "engine_id", "family", "released_at")
    order = Window.partitionBy("family", *CASE).orderBy("released_at", "engine_id")
    compared = ["is_match", "captured", "error"]
    steps = outcomes.join(releases, "engine_id").select(
        "engine_id", *CASE, *compared, F.lag("engine_id").over(order).alias("previous_id"),
        *[F.lag(c).over(order).alias("previous_" + c) for c in compared])
    changed = steps.filter(F.col("previous_id").isNotNull() & C.deviates(
        "previous_is_match", "is_match", "previous_captured", "captured",
        "previous_error", "error"))
    return changed.join(pairs.select(*CASE, F.col("count").alias("executions")), CASE).select(
        "engine_id", "previous_id", *CASE, "executions",
        *[name for c in compared for name in ("previous_" + c, c)])


def traffic_cost(outcomes: DataFrame, pairs: DataFrame) -> DataFrame:
    """For every two engines, the time each would take over the logged traffic of the cases
    that both finished.

    A case's engines are gathered in one row, as many as there are releases, so the outcomes
    are shuffled once however many engines are compared.
    """
    finished = (outcomes.filter(F.col("error").isNull()).groupBy(*CASE)
                .agg(F.array_sort(F.collect_list(F.struct("engine_id", "duration_us"))).alias("ran"))
                .join(pairs.select(*CASE, "count"), CASE))
    firsts = finished.select("count", "ran", F.explode("ran").alias("a"))
    both = (firsts.select("count", "a", F.explode("ran").alias("b"))
            .filter(F.col("a.engine_id") < F.col("b.engine_id")))
    costs = both.groupBy(F.col("a.engine_id").alias("a"), F.col("b.engine_id").alias("b")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum("count").alias("executions"),
        F.sum(F.col("count") * F.col("a.duration_us")).alias("a_us"),
        F.sum(F.col("count") * F.col("b.duration_us")).alias("b_us"))
    return costs.withColumn("ratio", F.when(F.col("a_us") != 0, F.col("b_us") / F.col("a_us")))


def time_growth(outcomes: DataFrame) -> DataFrame:
    """(engine_id, pattern, flags, cases, timeouts, max_us, growth): how evaluation time follows
    subject length.

    ``growth`` is the slope of log time over log length: about 1 is linear, 2 quadratic. It tells
    patterns that blow up from those that only met long text. Patterns whose subjects all have one
    length have no slope and are left out.
    """
    size, time = F.length("subject"), F.greatest(F.col("duration_us"), F.lit(1))
    return (outcomes.groupBy("engine_id", *corpus.PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(F.col("error") == "timeout").alias("timeouts"),
        F.max("duration_us").alias("max_us"), F.round(F.regr_slope(F.ln(time), F.ln(size)), 4).alias("growth"),
        (F.min(size) < F.max(size)).alias("varied"))
        .filter("varied").drop("varied"))

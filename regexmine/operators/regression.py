"""Comparisons that run engines: two-engine differences, bulk replay, validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.operators import evaluate as ev
from regexmine.session import work_dir


def engine_diff(pairs: DataFrame, a: dict, b: dict) -> DataFrame:
    """Evaluate every distinct (pattern, subject) with two engines, flags
    ignored, each in its own shape; align b's captures to a's and flag the
    cases that deviate. Each row goes to Python once, for both engines."""
    cases = pairs.select("pattern", "subject").distinct()
    both = ev.evaluate_each(cases, {"a_": (a["family"], a["shape"]),
                                    "b_": (b["family"], b["shape"])}, use_flags=False)
    both = both.withColumn("b_captured", C.align_captures("a_captured", "b_captured"))
    return both.withColumn("deviates", C.deviates(
        "a_is_match", "b_is_match", "a_captured", "b_captured", "a_error", "b_error"))


def replay_cases(baselines: DataFrame, engines: DataFrame,
                 engine_id: str | None = None) -> DataFrame:
    """Error-free baseline rows, flat, for bulk replay: of one engine, or of
    every engine listed in ``engines``."""
    rows = baselines.filter(F.col("error").isNull())
    if engine_id is not None:
        rows = rows.filter(F.col("engine_id") == engine_id)
    else:
        rows = rows.join(engines.select("engine_id"), "engine_id", "left_semi")
    return rows.select("engine_id", "pattern", "flags", "subject", "is_match", "captured")


def replay_matrix(cases: DataFrame, engine: dict,
                  time_limit_s: float = ev.engine_lib.DEFAULT_TIME_LIMIT_S) -> DataFrame:
    """Re-evaluate replay cases in the groups shape with their flags and count
    them by (is_match_diff, captured_diff), false before true, NULL last.

    ``is_match_diff`` is a plain inequality (NULL when either side is NULL);
    ``captured_diff`` is null-safe. A case that fails keeps its NULL outcome.
    """
    stored = cases.select("pattern", "flags", "subject",
                          F.col("is_match").alias("s_match"),
                          F.col("captured").alias("s_captured"))
    out = ev.evaluate(stored, engine["family"], "groups", time_limit_s=time_limit_s)
    diffs = out.select(
        (F.col("s_match") != F.col("is_match")).alias("is_match_diff"),
        (~F.col("s_captured").eqNullSafe(F.col("captured"))).alias("captured_diff"))
    return (diffs.groupBy("is_match_diff", "captured_diff")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("is_match_diff").asc_nulls_last(),
                     F.col("captured_diff").asc_nulls_last()))


def invalid_patterns(execs: DataFrame, engine: dict) -> DataFrame:
    """Corpus patterns whose text the engine's dialect rejects, with their
    executions and distinct subjects. Flags play no part in validity."""
    work_dir(execs.sparkSession)
    texts = execs.select("pattern").distinct().withColumn("subject", F.lit("")).checkpoint()
    checked = ev.evaluate(texts, engine["family"], "groups", use_flags=False)
    bad = checked.filter(F.col("error").startswith("invalid regular expression")
                         & F.col("is_match").isNull()).select("pattern")
    pairs = execs.groupBy("pattern", "flags", "subject").agg(F.count(F.lit(1)).alias("n"))
    stats = pairs.groupBy("pattern", "flags").agg(
        F.sum("n").alias("executions"), F.count(F.lit(1)).alias("subjects"))
    return stats.join(bad, "pattern", "left_semi")

"""Outcomes recorded outside the cluster, and comparisons between baselines.

The recorded baseline of an engine keeps, per case (pattern, flags with NULL
read as '', subject), the row with the latest ``recorded_at`` and then the
highest ``record_id``. It is one aggregation with a struct maximum, so it is
pre-aggregated per partition and a case recorded a million times costs no more
than one recorded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.functions.sizing import small

CASE = ["pattern", "flags", "subject"]
ENGINE_CASE = ["engine_id", *CASE]
OUTCOME = ["is_match", "captured", "error", "duration_us"]


def recorded_baselines(recorded: DataFrame, outcome: list[str] | None = None) -> DataFrame:
    """One row per (engine_id, pattern, flags, subject): the kept outcome,
    its ``recorded_at`` and ``record_id``, and ``records`` (rows for the case).

    ``outcome`` names the outcome columns to keep (default: all). The kept row
    is decided by (recorded_at, record_id) alone, so a report that needs only
    durations leaves the capture arrays unread in the Parquet scan.
    """
    outcome = list(outcome or OUTCOME)
    rows = recorded.withColumn("flags", C.flags_or_empty("flags"))
    latest = F.max(F.struct("recorded_at", "record_id", *outcome)).alias("_k")
    agg = rows.groupBy(*ENGINE_CASE).agg(latest, F.count(F.lit(1)).alias("records"))
    return agg.select(*ENGINE_CASE, *[F.col(f"_k.{c}").alias(c) for c in outcome],
                      F.col("_k.recorded_at").alias("recorded_at"),
                      F.col("_k.record_id").alias("record_id"), "records")


def listed(baselines: DataFrame, engines: DataFrame) -> DataFrame:
    """Baseline rows of engines present in the engines table."""
    return baselines.join(engines.select("engine_id"), "engine_id", "left_semi")


def unknown_engine_rows(recorded: DataFrame, engines: DataFrame) -> DataFrame:
    """Recorded rows naming an engine missing from the engines table (quarantine)."""
    return recorded.join(small(engines.select("engine_id")), "engine_id", "left_anti")


def side(baselines: DataFrame, engine_id: str, prefix: str) -> DataFrame:
    """One engine's baseline with outcome columns prefixed ``a_`` or ``b_``."""
    b = baselines.filter(F.col("engine_id") == engine_id)
    return b.select(*CASE, *[F.col(c).alias(prefix + c) for c in OUTCOME])


def compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cases in both sides with their outcomes and a ``deviates`` flag."""
    joined = a.join(b, CASE, "inner")
    return joined.withColumn("deviates", C.deviates(
        "a_is_match", "b_is_match", "a_captured", "b_captured", "a_error", "b_error"))


def verdict(compared: DataFrame) -> DataFrame:
    """One row: cases checked, deviations, timeouts on either side, passed."""
    timeout = (F.col("a_error") == "timeout") | (F.col("b_error") == "timeout")
    agg = compared.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("deviates")).alias("deviations"),
        F.count_if(F.coalesce(timeout, F.lit(False))).alias("timeouts"))
    return agg.select(
        F.col("checked").cast("bigint"), F.col("deviations").cast("bigint"),
        F.col("timeouts").cast("bigint"), (F.col("deviations") == 0).alias("passed"))


def deviation_view(compared: DataFrame, engines: DataFrame, a: str, b: str,
                   width: int = 80) -> DataFrame:
    """Deviating cases with expected (a) and observed (b) outcomes side by side."""
    labels = engines.select("engine_id", "label")
    names = small(labels.select("engine_id", "label"))
    a_label = names.select(F.col("engine_id").alias("_a"), F.col("label").alias("a_label"))
    b_label = names.select(F.col("engine_id").alias("_b"), F.col("label").alias("b_label"))
    dev = compared.filter("deviates").withColumn("_a", F.lit(a)).withColumn("_b", F.lit(b))
    dev = dev.join(a_label, "_a", "left").join(b_label, "_b", "left").drop("_a", "_b")
    return dev.select(
        C.shrink_text("pattern", width).alias("pattern"), "flags",
        C.shrink_text("subject", width).alias("subject"),
        "a_label", "a_duration_us", "a_is_match", "a_captured", "a_error",
        "b_label", "b_duration_us", "b_is_match", "b_captured", "b_error")


def deviation_by_pattern(compared: DataFrame) -> DataFrame:
    """Per pattern with a deviating case: shared cases, deviations, match and error changes."""
    agg = compared.groupBy("pattern", "flags").agg(
        F.count(F.lit(1)).alias("shared"),
        F.count_if("deviates").alias("deviations"),
        F.count_if(~F.col("a_is_match").eqNullSafe(F.col("b_is_match"))).alias("match_changes"),
        F.count_if(F.col("a_error").isNull() != F.col("b_error").isNull()).alias("error_changes"))
    return agg.filter(F.col("deviations") > 0)


def agreement_matrix(baselines: DataFrame, engines: DataFrame) -> DataFrame:
    """Per pair a < b of recorded (not runnable) engines of one shape: shared
    cases, deviations and the agreement share.

    A case has at most one row per engine and the engines table is fixed and
    small, so the join on the case emits a bounded number of pairs per case.
    """
    recorded_engines = engines.filter(~F.col("runnable")).select("engine_id", "shape")
    rows = baselines.join(small(recorded_engines), "engine_id", "inner")
    a = rows.select(F.col("engine_id").alias("a"), "shape", *CASE,
                    *[F.col(c).alias("a_" + c) for c in OUTCOME])
    b = rows.select(F.col("engine_id").alias("b"), "shape", *CASE,
                    *[F.col(c).alias("b_" + c) for c in OUTCOME])
    pairs = a.join(b, ["shape", *CASE], "inner").filter(F.col("a") < F.col("b"))
    pairs = pairs.withColumn("deviates", C.deviates(
        "a_is_match", "b_is_match", "a_captured", "b_captured", "a_error", "b_error"))
    agg = pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if("deviates").alias("deviations"))
    return agg.select("a", "b", "shared", "deviations",
                      (1 - F.col("deviations") / F.col("shared")).alias("agreement"))


def error_rates(baselines: DataFrame) -> DataFrame:
    """Per engine: cases, errors, timeouts, partial failures and the error share."""
    err = F.col("error").isNotNull()
    agg = baselines.groupBy("engine_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(err).alias("errors"),
        F.count_if(F.col("error") == "timeout").alias("timeouts"),
        F.count_if(err & F.col("is_match").isNotNull()).alias("partial"))
    return agg.withColumn("error_share", F.col("errors") / F.col("cases"))


def conflicts(recorded: DataFrame) -> DataFrame:
    """Cases one engine recorded more than once with outcomes that deviate.

    Outcomes that do not deviate from each other agree in match result, capture
    array and whether there was an error, so they are counted as distinct
    (is_match, captured, has_error) values.
    """
    rows = recorded.withColumn("flags", C.flags_or_empty("flags"))
    per_outcome = rows.groupBy(*ENGINE_CASE, "is_match", "captured",
                               F.col("error").isNull().alias("ok")).agg(
        F.count(F.lit(1)).alias("n"), F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"))
    per_case = per_outcome.groupBy(*ENGINE_CASE).agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("outcomes"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return per_case.filter(F.col("outcomes") > 1)


def duration_quantiles(baselines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per engine: cases and approximate p50, p90 and p99 of duration_us
    (rank error at most 1/accuracy of the cases)."""
    agg = baselines.groupBy("engine_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.percentile_approx("duration_us", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("engine_id", "cases", *[
        F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def slowest_patterns(baselines: DataFrame, k: int = 10) -> DataFrame:
    """Per engine, the k patterns with the most total evaluation time.

    The filter on the row number lets Spark keep only the top k per engine in
    each map task before the shuffle, so one engine's many patterns never meet
    in a single task.
    """
    per = baselines.groupBy("engine_id", "pattern", "flags").agg(
        F.sum("duration_us").alias("total_us"), F.count(F.lit(1)).alias("cases"),
        F.max("duration_us").alias("max_us"))
    w = Window.partitionBy("engine_id").orderBy(F.col("total_us").desc(), "pattern", "flags")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(
        "engine_id", "rank", "pattern", "flags", F.col("total_us").cast("bigint"),
        "cases", "max_us")


def timeout_cases(baselines: DataFrame) -> DataFrame:
    """Cases some engine stopped on its time limit while another finished."""
    agg = baselines.groupBy(*CASE).agg(
        F.count_if(F.col("error") == "timeout").alias("timed_out"),
        F.count_if(F.col("error").isNull()).alias("finished"),
        F.max("duration_us").alias("max_us"))
    return agg.filter((F.col("timed_out") > 0) & (F.col("finished") > 0))


def slow_cases(baselines: DataFrame, threshold_us: int = 500_000) -> DataFrame:
    """Baseline rows that took strictly longer than the threshold."""
    return baselines.filter(F.col("duration_us") > threshold_us).select(
        *ENGINE_CASE, "duration_us", "error")


def capture_align(baselines: DataFrame, a: str, b: str) -> DataFrame:
    """Cases of both engines with b's captures aligned to a's groups shape."""
    joined = side(baselines, a, "a_").join(side(baselines, b, "b_"), CASE, "inner")
    return joined.select(*CASE, "a_captured", "b_captured",
                         C.align_captures("a_captured", "b_captured").alias("aligned"))


def coverage(pairs: DataFrame, baselines: DataFrame, engines: DataFrame) -> DataFrame:
    """Per listed engine: corpus pairs, those its baseline covers, their executions."""
    total = pairs.agg(F.count(F.lit(1))).scalar()
    covered = (baselines.select("engine_id", *CASE)
               .join(pairs, CASE, "inner")
               .groupBy("engine_id").agg(F.count(F.lit(1)).alias("covered"),
                                         F.sum("count").alias("executions_covered")))
    out = engines.select("engine_id").join(covered, "engine_id", "left")
    pairs_n = F.coalesce(total, F.lit(0)).cast("bigint")
    return out.select(
        "engine_id", pairs_n.alias("pairs"),
        F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
        F.coalesce("executions_covered", F.lit(0)).cast("bigint").alias("executions_covered"),
        F.when(pairs_n > 0, F.coalesce("covered", F.lit(0)) / pairs_n)
        .otherwise(F.lit(0.0)).alias("share"))


def result_view(baselines: DataFrame, engines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each listed engine's outcome with its label and the pair's corpus count."""
    labelled = baselines.join(small(engines.select("engine_id", "label")), "engine_id", "inner")
    return labelled.join(pairs.select(*CASE, "count"), CASE, "left").select(
        "engine_id", "label", *CASE, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "duration_us", "is_match", "captured", "error")


def shrink_recorded(recorded: DataFrame, width: int = 80) -> DataFrame:
    """Every recorded row's pattern and subject shortened for reports."""
    return recorded.select("record_id", C.shrink_text("pattern", width).alias("pattern_short"),
                           C.shrink_text("subject", width).alias("subject_short"))


def release_pairs(engines: DataFrame) -> DataFrame:
    """(family, shape, old_engine, new_engine): each recorded release of an
    engine family and shape with the next release after it. Engines without a
    release date (the runnable ones) take no part. The engines table is small
    and does not grow, so the window partitioned by family is cheap."""
    rel = engines.filter(F.col("released_at").isNotNull())
    w = Window.partitionBy("family", "shape").orderBy("released_at", "engine_id")
    nxt = rel.select("family", "shape", F.col("engine_id").alias("old_engine"),
                     F.lead("engine_id").over(w).alias("new_engine"))
    return nxt.filter(F.col("new_engine").isNotNull())


def duration_regressions(baselines: DataFrame, engines: DataFrame, factor: float = 2.0,
                         min_gap_us: int = 1000) -> DataFrame:
    """Cases that a release runs much slower than the release before it.

    A case regresses when both releases recorded it and the newer took more
    than ``factor`` times as long and at least ``min_gap_us`` longer, so that
    noise on very fast cases is not reported. The release pairs come from the
    engines table and are broadcast under a checked bound; the two baselines meet
    in one shuffle join on the case.
    """
    pairs = release_pairs(engines)
    old = baselines.join(small(pairs), baselines["engine_id"] == pairs["old_engine"])
    old = old.select("family", "old_engine", "new_engine", *CASE,
                     F.col("duration_us").alias("old_duration_us"),
                     F.col("error").alias("old_error"))
    new = baselines.select(F.col("engine_id").alias("new_engine"), *CASE,
                           F.col("duration_us").alias("new_duration_us"),
                           F.col("error").alias("new_error"))
    both = old.join(new, ["new_engine", *CASE], "inner")
    slow = both.filter((F.col("new_duration_us") > F.col("old_duration_us") * F.lit(factor))
                       & (F.col("new_duration_us") - F.col("old_duration_us") >= min_gap_us))
    return slow.select(
        "family", "old_engine", "new_engine", *CASE, "old_duration_us", "new_duration_us",
        (F.col("new_duration_us") / F.greatest(F.col("old_duration_us"), F.lit(1)))
        .alias("slowdown"), "old_error", "new_error")

"""Reports over executions, log lines and the file manifest.

Inputs are the DataFrames of :mod:`regexmine.operators.logs`; every report is
a handful of aggregations that Spark pre-aggregates per partition. Counts that
must not see a reshipped line twice start from de-duplicated lines; distinct
counts, minima and maxima are unaffected by copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions.ordering import rank_and_running_sums
from regexmine.operators import logs
from regexmine.operators.corpus import PAIR_KEY, PATTERN_KEY


def top_patterns(execs: DataFrame, k: int = 100) -> DataFrame:
    """The k most executed patterns, ranked by count, then pattern and flags.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so no task ever holds more than k candidates.
    """
    counts = execs.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), "pattern", "flags").limit(k)
    w = Window.orderBy(F.col("count").desc(), "pattern", "flags")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *PATTERN_KEY, "count")


def pattern_subject_variety(execs: DataFrame) -> DataFrame:
    """Per pattern: executions, distinct subjects and the share of repeated runs.

    Pairs are counted first, then folded per pattern, which keeps both steps
    pre-aggregated and avoids a distinct-count expansion.
    """
    pairs = execs.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy(*PATTERN_KEY).agg(
        F.sum("n").alias("executions"), F.count(F.lit(1)).alias("subjects"))
    return per.select(*PATTERN_KEY, "executions", "subjects",
                      (1 - F.col("subjects") / F.col("executions")).alias("repeat_share"))


def source_mix(execs: DataFrame) -> DataFrame:
    """Per logging call site: executions, distinct patterns and distinct pairs."""
    pairs = execs.groupBy("source", *PAIR_KEY).agg(F.count(F.lit(1)).alias("n"))
    pats = pairs.groupBy("source", *PATTERN_KEY).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs"))
    return pats.groupBy("source").agg(
        F.sum("n").alias("executions"),
        F.count(F.lit(1)).alias("patterns"),
        F.sum("pairs").alias("pairs"))


def flag_mix(execs: DataFrame) -> DataFrame:
    """Per flags string: distinct pattern texts, their executions, and how many
    of those texts also run with some other flags."""
    per = execs.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("n"))
    # A pattern text has at most one row per flag combination, so this window
    # holds a bounded number of rows per text.
    variants = F.count(F.lit(1)).over(Window.partitionBy("pattern"))
    per = per.withColumn("variants", variants)
    return per.groupBy("flags").agg(
        F.count(F.lit(1)).alias("patterns"),
        F.sum("n").alias("executions"),
        F.count_if(F.col("variants") > 1).alias("in_all"))


def subject_length_profile(execs: DataFrame, long_at: int = 1000) -> DataFrame:
    """Per pattern: subject length (code points) minimum, maximum, mean and long runs."""
    n = F.length("subject")
    return execs.groupBy(*PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("executions"),
        F.min(n).cast("bigint").alias("min_len"),
        F.max(n).cast("bigint").alias("max_len"),
        F.avg(n).alias("avg_len"),
        F.count_if(n >= long_at).alias("long_runs"))


def nonascii_subjects(execs: DataFrame) -> DataFrame:
    """Per pattern that met non-ASCII text: how often, and how often astral text.

    More bytes than characters means a code point above 127, so the regex for
    astral characters only runs on those rows.
    """
    nonascii = F.octet_length("subject") > F.length("subject")
    astral = nonascii & F.col("subject").rlike(r"[\x{10000}-\x{10FFFF}]")
    per = execs.groupBy(*PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(nonascii).alias("nonascii"),
        F.count_if(astral).alias("astral"))
    return (per.filter(F.col("nonascii") > 0)
            .withColumn("share", F.col("nonascii") / F.col("executions")))


def approx_distinct_subjects(execs: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Per pattern: exact executions and a HyperLogLog estimate of distinct subjects,
    clamped to the possible range [1, executions].

    14 gives a standard error of 0.8 %. The sketch of a pattern with few subjects holds just
    these, so the many rare patterns shuffle little."""
    per = execs.groupBy(*PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("executions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subject", log2_buckets)).alias("est"))
    est = F.least(F.greatest(F.col("est"), F.lit(1)), F.col("executions"))
    return per.select(*PATTERN_KEY, "executions", est.cast("bigint").alias("subjects_est"))


def heavy_hitter_patterns(execs: DataFrame, share: float = 0.01) -> DataFrame:
    """Patterns with at least ``share`` of all executions.

    One aggregation; the total is a scalar subquery over the same aggregate, so
    Spark reuses its shuffle instead of reading the log twice.
    """
    counts = execs.groupBy(*PATTERN_KEY).agg(F.count(F.lit(1)).alias("count_est"))
    total = counts.agg(F.sum("count_est")).scalar()
    return counts.filter(F.col("count_est") >= F.lit(share) * total)


def pattern_reach(execs: DataFrame, files: DataFrame) -> DataFrame:
    """Per pattern: distinct files, browser contexts, hosts and builds it ran in."""
    per_file = execs.select(*PATTERN_KEY, "file_name").distinct()
    manifest = files.groupBy("file_name").agg(
        F.min("context_id").alias("context_id"), F.min("host").alias("host"),
        F.min("browser_build").alias("browser_build"))
    joined = per_file.join(manifest, "file_name", "left")
    return joined.groupBy(*PATTERN_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.countDistinct("context_id").alias("contexts"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("browser_build").alias("builds"))


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Per reject reason: lines, files touched and the first example line."""
    return rejects.groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
        F.min_by("value", F.struct("file_name", "line_no")).alias("example"))


def file_manifest(files: DataFrame) -> DataFrame:
    """One row per listed file; repeated entries agree, arrival is the earliest."""
    return files.groupBy("file_name").agg(
        F.min("context_id").alias("context_id"), F.min("host").alias("host"),
        F.min("browser_build").alias("browser_build"),
        F.min("written_at").alias("written_at"), F.min("arrived_at").alias("arrived_at"))


def file_ingest_stats(log: DataFrame, files: DataFrame) -> DataFrame:
    """Per log file: lines, candidates, executions, rejects, silent drops and copies."""
    per_line = logs.line_status(log)
    st = F.col("status")
    per_file = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st != logs.NOT_CANDIDATE).alias("candidates"),
        F.count_if(st == logs.EXECUTION).alias("executions"),
        F.count_if(st.isin(*logs.REJECT_REASONS)).alias("rejects"),
        F.sum(F.col("rows") - 1).alias("repeated"))
    manifest = file_manifest(files).select("file_name", "context_id", "arrived_at")
    return per_file.join(manifest, "file_name", "left").select(
        "file_name", "lines", "candidates", "executions", "rejects",
        (F.col("candidates") - F.col("executions") - F.col("rejects")).alias("dropped"),
        F.col("repeated").cast("bigint").alias("repeated"), "context_id", "arrived_at")


def reshipped_lines(log: DataFrame) -> DataFrame:
    """Per file with lines shipped more than once: how many, extra rows, line range."""
    per_line = log.groupBy(*logs.LINE_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return (per_line.filter(F.col("rows") > 1).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("rows") - 1).cast("bigint").alias("extra_rows"),
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")))


def _count_before(data: DataFrame, queries: DataFrame, inclusive: bool) -> DataFrame:
    """(late_file, n): for each query time, how many data times lie before it
    (``inclusive`` also counts equal times). Data (``t``) and queries
    (``late_file``, ``t``) are sorted together by range partitioning and a
    running count, so no pair of rows is ever formed."""
    data_tie, query_tie = (0, 1) if inclusive else (1, 0)
    rows = (data.select("t", F.lit(data_tie).alias("tie"), F.lit(1).alias("is_data"),
                        F.concat(F.lit("d"), F.col("file_name")).alias("uid"),
                        F.lit(None).cast("string").alias("late_file"))
            .unionByName(queries.select(
                "t", F.lit(query_tie).alias("tie"), F.lit(0).alias("is_data"),
                F.concat(F.lit("q"), F.col("late_file")).alias("uid"), "late_file")))
    ranked = rank_and_running_sums(rows, ["t", "tie", "uid"], ["is_data"], rank_col="_r")
    return ranked.filter(F.col("is_data") == 0).select(
        "late_file", F.col("running_is_data").alias("n"))


def _overtakers(files: DataFrame) -> DataFrame:
    """(late_file, n): for each row of ``files`` (late_file, w, a), how many have a larger w
    and a smaller a.

    Files are numbered by w. Two numbers first differ at one binary digit, where the earlier
    file has 0 and the later one 1, and agree on the digits above. So for every digit, the
    files with 0 count those with 1 before them among files alike above, sorted by a. All
    digits share one running count over n log n rows, and no pair is formed.
    """
    numbered = rank_and_running_sums(files, ["w", "a", "late_file"], rank_col="number")
    total = numbered.count()
    digits = max(1, (total - 1).bit_length())
    # How many numbers below the total have 1 at the digits before each one.
    ones = [((total >> (d + 1)) << d) + max(0, total % (2 << d) - (1 << d)) for d in range(digits)]
    before = F.array(*[F.lit(sum(ones[:d])).cast("long") for d in range(digits)])
    number = F.col("number") - 1
    rows = numbered.select("late_file", "a", number.alias("number"), F.explode(
        F.sequence(F.lit(0), F.lit(digits - 1))).alias("digit"))
    above = F.call_function("shiftright", "number", F.col("digit") + 1)
    rows = rows.select("late_file", "a", "digit", above.alias("above"), F.call_function(
        "shiftright", "number", "digit").bitwiseAND(F.lit(1)).cast("int").alias("later"))
    counted = rank_and_running_sums(rows, ["digit", "above", "a", "later", "late_file"], ["later"],
                                    rank_col="_r")
    earlier_groups = F.call_function("shiftleft", "above", "digit")
    return counted.filter("later = 0").groupBy("late_file").agg(F.sum(
        F.col("running_later") - F.get(before, "digit") - earlier_groups).alias("n"))


def late_files(files: DataFrame, log: DataFrame, max_lag_us: int = 3_600_000_000) -> DataFrame:
    """Files that arrived more than ``max_lag_us`` after being written, with the
    number of files written later that arrived earlier (``overtaken``).

    An overtaker g of a late file f has w_g > w_f and a_g < a_f. A file that
    was not late (a_g - w_g <= max_lag) and written no later than f arrived
    before f anyway (a_g <= w_f + max_lag < a_f), so among files that were not
    late the overtakers number #{a_g < a_f} - #{w_g <= w_f}: two running
    counts over sorted times, exact and free of pairs. Late files are counted
    by :func:`_overtakers`, free of pairs too.
    """
    manifest = file_manifest(files).filter(F.col("arrived_at").isNotNull())
    w_us = F.unix_micros("written_at")
    a_us = F.unix_micros("arrived_at")
    timed = manifest.select("file_name", "written_at", "arrived_at",
                            w_us.alias("w"), a_us.alias("a"), (a_us - w_us).alias("lag_us"))
    late = timed.filter(F.col("lag_us") > max_lag_us)
    prompt = timed.filter(F.col("lag_us") <= max_lag_us)
    lf = late.select(F.col("file_name").alias("late_file"), "w", "a")
    arrived_before = _count_before(prompt.select("file_name", F.col("a").alias("t")),
                                   lf.select("late_file", F.col("a").alias("t")),
                                   inclusive=False)
    written_by = _count_before(prompt.select("file_name", F.col("w").alias("t")),
                               lf.select("late_file", F.col("w").alias("t")),
                               inclusive=True)
    late_overtakers = _overtakers(lf)
    overtaken = (lf.select("late_file")
                 .join(arrived_before.withColumnRenamed("n", "before"), "late_file", "left")
                 .join(written_by.withColumnRenamed("n", "written"), "late_file", "left")
                 .join(late_overtakers.withColumnRenamed("n", "among_late"), "late_file", "left")
                 .select(F.col("late_file").alias("file_name"),
                         (F.coalesce("before", F.lit(0)) - F.coalesce("written", F.lit(0))
                          + F.coalesce("among_late", F.lit(0))).alias("overtaken")))
    lines = (log.select(*logs.LINE_KEY).distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")))
    return (late.join(overtaken, "file_name", "left").join(lines, "file_name", "left")
            .select("file_name", "written_at", "arrived_at", "lag_us",
                    F.coalesce("overtaken", F.lit(0)).cast("bigint").alias("overtaken"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def arrival_order(log: DataFrame, files: DataFrame) -> DataFrame:
    """(file_name, arrival_rank) for every file of the log: by earliest arrival,
    files that never arrived last, ties by name."""
    names = log.select("file_name").distinct()
    arrived = files.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    keyed = names.join(arrived, "file_name", "left").select(
        "file_name", F.col("arrived_at").isNull().alias("_late"), "arrived_at")
    ranked = rank_and_running_sums(keyed, ["_late", "arrived_at", "file_name"],
                                   rank_col="arrival_rank")
    return ranked.select("file_name", "arrival_rank")


def corpus_growth(execs: DataFrame, log: DataFrame, files: DataFrame) -> DataFrame:
    """Per file in arrival order: patterns and pairs it brought first, and running totals."""
    order = arrival_order(log, files)
    pat_first = (execs.select(*PATTERN_KEY, "file_name").distinct()
                 .join(order, "file_name").groupBy(*PATTERN_KEY)
                 .agg(F.min("arrival_rank").alias("arrival_rank")))
    pair_first = (execs.select(*PAIR_KEY, "file_name").distinct()
                  .join(order, "file_name").groupBy(*PAIR_KEY)
                  .agg(F.min("arrival_rank").alias("arrival_rank")))
    new_p = pat_first.groupBy("arrival_rank").agg(F.count(F.lit(1)).alias("new_patterns"))
    new_s = pair_first.groupBy("arrival_rank").agg(F.count(F.lit(1)).alias("new_pairs"))
    per_file = (order.join(new_p, "arrival_rank", "left").join(new_s, "arrival_rank", "left")
                .select("file_name", "arrival_rank",
                        F.coalesce("new_patterns", F.lit(0)).cast("bigint").alias("new_patterns"),
                        F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs")))
    ranked = rank_and_running_sums(per_file, ["arrival_rank"], ["new_patterns", "new_pairs"],
                                   rank_col="_r", prefix="total_")
    return ranked.select(
        "file_name", F.col("arrival_rank").cast("bigint").alias("arrival_rank"),
        "new_patterns", "new_pairs",
        F.col("total_new_patterns").alias("total_patterns"),
        F.col("total_new_pairs").alias("total_pairs"))


def rechunk(log: DataFrame, size: int = 10_000) -> DataFrame:
    """(chunk_no, position, value): distinct lines in (file_name, line_no)
    order, cut into chunks of ``size`` lines, the last one partial."""
    lines = logs.distinct_lines(log.select(*logs.LINE_KEY, "value"))
    ranked = rank_and_running_sums(lines, logs.LINE_KEY, rank_col="_rank")
    return ranked.select(
        F.floor((F.col("_rank") - 1) / size).cast("bigint").alias("chunk_no"),
        (F.pmod(F.col("_rank") - 1, F.lit(size)) + 1).cast("bigint").alias("position"),
        "value")


def write_chunks(chunks: DataFrame, path: str) -> None:
    """Write one text file per chunk under ``path/chunk_no=N``, lines in order.

    A chunk holds at most ``size`` lines, so one task per chunk is bounded.
    """
    (chunks.repartition("chunk_no").sortWithinPartitions("chunk_no", "position")
     .select("chunk_no", "value").write.mode("errorifexists")
     .partitionBy("chunk_no").text(path))


def shared_subjects(execs: DataFrame, min_patterns: int = 2) -> DataFrame:
    """Strings that at least ``min_patterns`` different patterns ran on.

    Per subject: its length in characters, the distinct (pattern, flags) it
    met, and its executions. Pairs are counted first, so each subject reaches
    the second aggregation as one row per pattern it met, pre-aggregated on
    the map side; a string that every page feeds to hundreds of patterns
    still costs one partial row per pattern and task.
    """
    pairs = execs.groupBy(*PAIR_KEY).agg(F.count(F.lit(1)).alias("n"))
    per = pairs.groupBy("subject").agg(
        F.count(F.lit(1)).alias("patterns"), F.sum("n").alias("executions"))
    return per.filter(F.col("patterns") >= min_patterns).select(
        "subject", F.length("subject").alias("subject_length"), "patterns", "executions")

"""What crawling brought: sites behind the executions, and what crawler machines found in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regexmine.functions.sizing import small
from regexmine.operators import corpus, logs

# A crawler writes this line once a site's front page has loaded.
VISIT = "went to: "
# Base-2 logarithm of a sketch's entries: with 65,536 a shared count is off by 0.4 % of both together.
SKETCH_SIZE = 16


def pattern_sites(log: DataFrame) -> DataFrame:
    """(pattern, flags, executions, sites, busiest): on how many crawled sites a pattern ran.

    An execution belongs to the site that the next visit line of its file names. ``busiest`` counts
    the executions on the site with most. Lines are decoded where they are read, so subjects are
    never shuffled; one file's lines meet in one task.
    """
    seen = logs.classify(log.filter(logs.is_candidate() | F.startswith("value", F.lit(VISIT))))
    site = F.when(F.startswith("value", F.lit(VISIT)), F.expr(f"substr(value, {len(VISIT) + 1})"))
    rows = seen.filter((F.col("status") == logs.EXECUTION) | F.startswith("value", F.lit(VISIT))).select(
        *logs.LINE_KEY, *corpus.PATTERN_KEY, site.alias("visited")).distinct()
    # Read backwards, the next visit is the last one seen. A frame that reaches to the end of the file would
    # be gone through again for every line.
    backwards = Window.partitionBy("file_name").orderBy(F.desc("line_no")).rowsBetween(Window.unboundedPreceding, 0)
    runs = rows.withColumn("site", F.last("visited", ignorenulls=True).over(backwards)).filter("visited is null")
    per_site = runs.groupBy(*corpus.PATTERN_KEY, "site").agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy(*corpus.PATTERN_KEY).agg(
        F.sum("n").alias("executions"), F.count("site").alias("sites"),
        F.coalesce(F.max(F.when(F.col("site").isNotNull(), F.col("n"))), F.lit(0)).alias("busiest"))


def case_sketches(log: DataFrame) -> DataFrame:
    """(file_name, cases): a summary of every file's distinct cases that can be united and compared.

    Copies of a line change nothing in it, so lines are summed up where they are read.
    """
    execs = logs.classify(log.filter(logs.is_candidate())).filter(F.col("status") == logs.EXECUTION)
    return execs.groupBy("file_name").agg(
        F.theta_sketch_agg(F.xxhash64(*corpus.PAIR_KEY), F.lit(SKETCH_SIZE)).alias("cases"))


def crawler_overlap(sketches: DataFrame, files: DataFrame) -> DataFrame:
    """(a, b, a_cases, b_cases, shared): estimated cases of every two hosts, and those of both."""
    hosts = files.filter("host is not null").groupBy("file_name").agg(F.min("host").alias("host"))
    per_host = (sketches.join(hosts, "file_name").groupBy("host")
                .agg(F.theta_union_agg("cases", F.lit(SKETCH_SIZE)).alias("cases"))).checkpoint()
    a, b = (per_host.select(F.col("host").alias(n), F.col("cases").alias(f"of_{n}")) for n in "ab")
    # One row for every two machines is what this report is.
    both = a.join(small(b, 10_000), F.col("a") < F.col("b"))
    size = lambda c: F.theta_sketch_estimate(c).cast("long")
    return both.select("a", "b", size("of_a").alias("a_cases"), size("of_b").alias("b_cases"),
                       size(F.theta_intersection("of_a", "of_b")).alias("shared"))

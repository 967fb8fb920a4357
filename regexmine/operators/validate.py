"""Integrity rules for the input tables, which as files enforce no constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.functions.sizing import small


def _rule(table: str, rule: str, violating: DataFrame) -> DataFrame:
    return violating.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n")


def _in_repeated_keys(df: DataFrame, key: list) -> DataFrame:
    """Rows whose key occurs more than once (every such row counts)."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).select(F.col("_n").alias("k"))


def violations(log: DataFrame, files: DataFrame, engines: DataFrame,
               recorded: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per (table_name, rule) with at least one violating row."""
    rec = recorded.withColumn("flags", C.flags_or_empty("flags"))
    dup_case = (rec.groupBy("engine_id", "pattern", "flags", "subject")
                .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")))
    dup_file = (files.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
                .filter("_n > 1").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")))
    # Rows per log file, pre-aggregated: the file checks join one row per
    # file instead of every log line.
    per_file = log.groupBy("file_name").agg(F.count(F.lit(1)).alias("_rows"))
    log_names = per_file.select("file_name")
    file_names = files.select("file_name").distinct()
    engine_ids = small(engines.select("engine_id"))
    runnable = small(engines.filter(F.col("runnable")).select("engine_id"))
    parts = [
        dup_case.select(F.lit("recorded_outcomes").alias("table_name"),
                        F.lit("duplicate_case").alias("rule"), "n"),
        _rule("recorded_outcomes", "unknown_engine",
              rec.join(engine_ids, "engine_id", "left_anti")),
        dup_file.select(F.lit("log_files").alias("table_name"),
                        F.lit("duplicate_file").alias("rule"), "n"),
        _rule("log_files", "missing_file", files.join(log_names, "file_name", "left_anti")),
        (per_file.join(file_names, "file_name", "left_anti")
         .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("n"))
         .select(F.lit("regex_log").alias("table_name"),
                 F.lit("unlisted_file").alias("rule"), "n")),
        (log.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_n"))
         .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("n"))
         .select(F.lit("regex_log").alias("table_name"),
                 F.lit("repeated_line").alias("rule"), "n")),
        _rule("class_requests", "unknown_engine",
              requests.filter(F.col("engine_id").isNotNull())
              .join(runnable, "engine_id", "left_anti")),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.filter(F.col("n") > 0).select(
        "table_name", "rule", F.col("n").cast("bigint").alias("n"))

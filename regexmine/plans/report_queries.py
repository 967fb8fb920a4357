"""Corpus and log reports over an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regexmine.operators import logs, reports
from regexmine.session import new_run_dir
from regexmine.sources import tables


def _execs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.executions(tables.regex_log(spark, data_dir))


def top_patterns(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k patterns that run most often across the whole log."""
    return reports.top_patterns(_execs(spark, data_dir), k)


def pattern_subject_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which patterns run most often, and on how many different strings."""
    return reports.pattern_subject_variety(_execs(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How executions split over the logging call sites."""
    return reports.source_mix(_execs(spark, data_dir))


def flag_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which flag combinations patterns use and how often they run."""
    return reports.flag_mix(_execs(spark, data_dir))


def subject_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the strings each pattern ran on."""
    return reports.subject_length_profile(_execs(spark, data_dir))


def nonascii_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pattern ran on text beyond ASCII."""
    return reports.nonascii_subjects(_execs(spark, data_dir))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap per-pattern estimate of distinct subjects."""
    return reports.approx_distinct_subjects(_execs(spark, data_dir))


def heavy_hitter_patterns(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Patterns with at least ``share`` of all executions."""
    return reports.heavy_hitter_patterns(_execs(spark, data_dir), share)


def pattern_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each pattern was seen across machines, contexts and builds."""
    execs = logs.executions(tables.regex_log(spark, data_dir), extra=())
    return reports.pattern_reach(execs, tables.log_files(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines by reason."""
    return reports.reject_summary(logs.log_rejects(tables.regex_log(spark, data_dir)))


def file_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file accounting of lines read, kept, rejected and dropped."""
    return reports.file_ingest_stats(tables.regex_log(spark, data_dir),
                                     tables.log_files(spark, data_dir))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that reached storage late or out of order."""
    return reports.late_files(tables.log_files(spark, data_dir), tables.regex_log(spark, data_dir))


def reshipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of log lines shipped more than once."""
    return reports.reshipped_lines(tables.regex_log(spark, data_dir))


def corpus_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the corpus grows as files arrive."""
    log = tables.regex_log(spark, data_dir)
    execs = logs.executions(log, extra=())
    return reports.corpus_growth(execs, log, tables.log_files(spark, data_dir))


def log_rechunk(spark: SparkSession, data_dir: str, size: int = 10_000) -> DataFrame:
    """Rewrite the log as text files of at most ``size`` lines; returns the line layout."""
    chunks = reports.rechunk(tables.regex_log(spark, data_dir), size)
    reports.write_chunks(chunks, os.path.join(new_run_dir(spark, "rechunk"), "chunks"))
    return chunks


def shared_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings that two or more different patterns ran on, with how many
    patterns and executions."""
    return reports.shared_subjects(_execs(spark, data_dir))

"""Corpus tables, views, merges and integrity checks over an input folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.operators import corpus, logs, validate
from regexmine.plans import store
from regexmine.session import new_run_dir
from regexmine.sources import tables

# Files that arrived before this instant form the "current" corpus in the
# merge jobs; later files form the batch merged into it.
SPLIT_AT = dt.datetime(2026, 9, 21, tzinfo=dt.timezone.utc)


def _counts(spark: SparkSession, data_dir: str, key: list[str]) -> DataFrame:
    return logs.count_executions(tables.regex_log(spark, data_dir), key)


def pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions per pattern with the SHA-512 of its text."""
    return corpus.with_hash(_counts(spark, data_dir, corpus.PATTERN_KEY), "pattern")


def subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions per pattern/subject pair with the SHA-512 of the subject."""
    return corpus.with_hash(_counts(spark, data_dir, corpus.PAIR_KEY), "subject")


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patterns and distinct pairs in the corpus."""
    return corpus.corpus_stats(_counts(spark, data_dir, corpus.PAIR_KEY))


def pattern_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pattern with its flags and execution count."""
    return _counts(spark, data_dir, corpus.PATTERN_KEY)


def subject_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pattern/subject pair with its execution count."""
    return _counts(spark, data_dir, corpus.PAIR_KEY)


def _split_counts(spark: SparkSession, data_dir: str, key: list[str],
                  split_at=SPLIT_AT) -> DataFrame:
    """(key..., _current, count): executions per key from files that arrived
    before ``split_at`` (the current table) and from all other files (the
    batch). Executions are counted per file first, so the join to the file
    manifest carries one row per (file, key) rather than one per log line,
    and both sides come from one pass over the log."""
    per_file = _counts(spark, data_dir, ["file_name", *key])
    arrived = (tables.log_files(spark, data_dir).groupBy("file_name")
               .agg(F.min("arrived_at").alias("arrived_at")))
    tagged = per_file.join(arrived, "file_name", "left").withColumn(
        "_current", F.coalesce(F.col("arrived_at") < F.lit(split_at), F.lit(False)))
    return tagged.groupBy(*key, "_current").agg(F.sum("count").alias("count"))


def _merge_snapshot(spark: SparkSession, name: str, counts: DataFrame,
                    key: list[str]) -> DataFrame:
    """Store the split counts once, write the current table as a snapshot,
    then the merged table as a new snapshot; return the merged one."""
    root = new_run_dir(spark, name)
    split_id = store.write_snapshot(spark, root, "split", {"counts": counts})
    split = store.read_committed(spark, root, "counts", split_id)
    current = split.filter(F.col("_current")).select(*key, "count")
    batch = split.filter(~F.col("_current")).select(*key, "count")
    cur_id = store.write_snapshot(spark, root, name, {"current": current})
    merged = corpus.merge_counts(
        store.read_committed(spark, root, "current", cur_id), batch, key)
    new_id = store.write_snapshot(spark, root, name, {"merged": merged})
    return store.read_committed(spark, root, "merged", new_id)


def pattern_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pattern counts of late files into those of earlier files."""
    return _merge_snapshot(spark, "pattern_upsert",
                           _split_counts(spark, data_dir, corpus.PATTERN_KEY),
                           corpus.PATTERN_KEY)


def subject_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pair counts of late files into those of earlier files."""
    return _merge_snapshot(spark, "subject_upsert",
                           _split_counts(spark, data_dir, corpus.PAIR_KEY),
                           corpus.PAIR_KEY)


def corpus_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken keys, orphans and missing references across the input tables."""
    return validate.violations(
        log=tables.regex_log(spark, data_dir), files=tables.log_files(spark, data_dir),
        engines=tables.engines(spark, data_dir),
        recorded=tables.recorded_outcomes(spark, data_dir),
        requests=tables.class_requests(spark, data_dir))

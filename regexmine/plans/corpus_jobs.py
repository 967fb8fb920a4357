"""Jobs that build and read the stored corpus.

Store layout under a root folder (see :mod:`regexmine.plans.store`):

* ``subjects``: one row per pair: subject_id, pattern_id, pattern, flags,
  subject, subject_hash, count. Pattern text is kept beside each pair so that
  evaluation jobs read one table without a join; Parquet dictionary encoding
  stores a popular pattern's text once per row group.
* ``patterns``: pattern_id, pattern, flags, pattern_hash, count, aggregated from
  the written ``subjects`` rather than from the log a second time.
* ``rejects``: quarantined lines with their reason.

All three become visible together through one commit record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.operators import corpus as corpus_ops
from regexmine.operators import logs
from regexmine.plans import store

CORPUS = "corpus"


def pattern_id(pattern="pattern", flags="flags"):
    return C.content_id(flags, pattern)


def build_corpus(spark: SparkSession, log: DataFrame, root: str) -> str:
    """Turn a whole log into a committed corpus snapshot; returns the commit id."""
    commit_id = store.new_commit_id()
    pairs = corpus_ops.with_hash(logs.count_executions(log, corpus_ops.PAIR_KEY), "subject")
    subjects = pairs.select(
        C.content_id(pattern_id(), "subject").alias("subject_id"),
        pattern_id().alias("pattern_id"),
        "pattern", "flags", "subject", "subject_hash", "count")
    store.write_part(subjects, root, "subjects", commit_id)
    written = store.read_committed(spark, root, "subjects", commit_id)
    patterns = (written.groupBy("pattern_id", "pattern", "flags")
                .agg(F.sum("count").alias("count"))
                .select("pattern_id", "pattern", "flags",
                        C.sha512_bytes("pattern").alias("pattern_hash"), "count"))
    store.write_part(patterns, root, "patterns", commit_id)
    store.write_part(logs.log_rejects(log), root, "rejects", commit_id)
    store.record_commit(spark, root, commit_id, CORPUS)
    return commit_id


def read_corpus_table(spark: SparkSession, root: str, name: str,
                      commit_id: str | None = None) -> DataFrame:
    """A table of the latest (or the given) committed corpus snapshot."""
    commit_id = commit_id or store.latest_commit(spark, root, CORPUS)
    if commit_id is None:
        raise FileNotFoundError(f"no committed corpus under {root}")
    return store.read_committed(spark, root, name, commit_id)


def corpus_pairs(spark: SparkSession, root: str, commit_id: str | None = None) -> DataFrame:
    """(pattern, flags, subject, count, pattern_count) of a stored corpus."""
    subjects = read_corpus_table(spark, root, "subjects", commit_id)
    patterns = read_corpus_table(spark, root, "patterns", commit_id)
    return subjects.join(
        patterns.select("pattern_id", F.col("count").alias("pattern_count")),
        "pattern_id", "inner",
    ).select("pattern", "flags", "subject", "count", "pattern_count")

"""Incremental corpus ingest: idempotent, all-or-nothing batches.

A batch is one log file, identified by its file name. Applying batches writes,
under one commit, the batch's pair counts (pattern, flags, subject, count) and
its quarantined lines, each tagged with ``batch_id``; the commit record lists
the batch ids with their application order ``seq``. Batch ids already committed
are skipped, so resubmitting a file changes nothing. Both corpus tables are sums
over the committed batch rows, so one write keeps them consistent; ``fold`` turns
them into pattern and subject snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regexmine.functions import columns as C
from regexmine.functions import ordering
from regexmine.operators import corpus, logs
from regexmine.plans import store
from regexmine.plans.corpus_jobs import pattern_id

BATCH = "batch"
SNAPSHOT = "snapshot"

PAIRS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()), T.StructField("pattern", T.StringType()),
    T.StructField("flags", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("count", T.LongType()),
])


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, seq) of every committed batch."""
    return (store.commits(spark, root).filter(F.col("kind") == BATCH)
            .select("batch_id", "seq"))


def apply_batches(spark: SparkSession, root: str, lines: DataFrame,
                  order: DataFrame | None = None) -> str | None:
    """Apply log lines carrying a ``batch_id`` column as one commit.

    ``order`` gives (batch_id, seq) of the batches to apply, so that their lines needn't be
    read to find them; without it batches are ordered by id after those already applied.
    Batches already committed are left out. Returns the commit id, or None when nothing was
    new.
    """
    done = applied_batches(spark, root)
    fresh = lines.join(done.select("batch_id"), "batch_id", "left_anti")
    if order is not None:
        batch_order = order.select("batch_id", "seq").join(
            done.select("batch_id"), "batch_id", "left_anti")
    else:
        ids = fresh.select("batch_id").distinct()
        base = done.agg(F.coalesce(F.max("seq"), F.lit(0))).scalar()
        batch_order = ordering.rank_and_running_sums(ids, ["batch_id"], rank_col="_r").select(
            "batch_id", (F.col("_r") + base).alias("seq"))
    if batch_order.isEmpty():
        return None
    commit_id = store.new_commit_id()
    execs = logs.executions(fresh, extra=("batch_id",))
    pairs = execs.groupBy("batch_id", *corpus.PAIR_KEY).agg(F.count(F.lit(1)).alias("count"))
    store.write_part(pairs, root, "pairs", commit_id)
    store.write_part(logs.log_rejects(fresh, carried=("batch_id",)), root, "rejects", commit_id)
    store.record_commit(spark, root, commit_id, BATCH, batch_order)
    return commit_id


def committed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts of every committed batch, with the batch's ``seq``."""
    rows = store.read_all_committed(spark, root, "pairs", BATCH, PAIRS_SCHEMA)
    return rows.join(applied_batches(spark, root), "batch_id", "inner")


def fold(spark: SparkSession, root: str) -> str:
    """Fold committed batches into ``subjects`` and ``patterns`` snapshots.

    Subjects carry ``first_batch``, the first batch in application order that
    held the pair. Returns the snapshot's commit id."""
    pairs = committed_pairs(spark, root)
    # Only numbers are aggregated, which Spark does by hashing; a name would make it sort.
    names = applied_batches(spark, root).groupBy("seq").agg(F.min("batch_id").alias("first_batch"))
    subjects = pairs.groupBy(*corpus.PAIR_KEY).agg(
        F.sum("count").alias("count"), F.min("seq").alias("seq")).join(names, "seq")
    subjects = subjects.select(
        C.content_id(pattern_id(), "subject").alias("subject_id"),
        pattern_id().alias("pattern_id"), *corpus.PAIR_KEY,
        C.sha512_bytes("subject").alias("subject_hash"), "count", "first_batch")
    commit_id = store.new_commit_id()
    store.write_part(subjects, root, "subjects", commit_id)
    written = store.read_committed(spark, root, "subjects", commit_id)
    patterns = (written.groupBy("pattern_id", "pattern", "flags")
                .agg(F.sum("count").alias("count"))
                .withColumn("pattern_hash", C.sha512_bytes("pattern")))
    store.write_part(patterns, root, "patterns", commit_id)
    store.record_commit(spark, root, commit_id, SNAPSHOT)
    return commit_id


def snapshot_pairs(spark: SparkSession, root: str, commit_id: str | None = None) -> DataFrame:
    """(pattern, flags, subject, count, pattern_count, first_batch) of a snapshot."""
    commit_id = commit_id or store.latest_commit(spark, root, SNAPSHOT)
    subjects = store.read_committed(spark, root, "subjects", commit_id)
    patterns = store.read_committed(spark, root, "patterns", commit_id)
    return subjects.join(
        patterns.select("pattern_id", F.col("count").alias("pattern_count")), "pattern_id"
    ).select(*corpus.PAIR_KEY, "count", "pattern_count", "first_batch")

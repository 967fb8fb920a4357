"""Stored tables on plain Parquet with an append-only commit log.

Parquet folders support neither transactions nor MERGE, so every write goes to
a fresh folder named after its commit id, and only afterwards is a commit record
appended under ``_commits``. Readers take only committed folders, so a job that
dies half-way leaves an orphan folder that nobody reads, and a retry simply
writes under a new commit id. A commit may name logical batch ids; a batch id
already committed is never applied again, which makes retried batches harmless.
Assumes one writer per store.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_id", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), False),
])


def new_commit_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_dir(root: str, name: str, commit_id: str) -> str:
    return os.path.join(root, name, f"commit={commit_id}")


def write_part(df: DataFrame, root: str, name: str, commit_id: str,
               partition_by: list[str] | None = None) -> str:
    """Write one table's rows for a commit into a folder nobody reads yet."""
    path = table_dir(root, name, commit_id)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _only_missing(error: AnalysisException) -> None:
    """A store without a folder is new; one that can't be read must not look empty."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        _only_missing(missing)
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """All commit records of the store (empty when nothing was committed)."""
    return read_if_there(spark, os.path.join(root, COMMITS), COMMIT_SCHEMA)


def record_commit(spark: SparkSession, root: str, commit_id: str, kind: str,
                  batches: DataFrame | None = None) -> None:
    """Append the commit record that makes ``commit_id``'s folders visible.

    ``batches`` holds (batch_id, seq) rows for batch commits; it is tiny (one
    row per batch) and written by Spark like any other table.
    """
    now = dt.datetime.now(dt.timezone.utc)
    if batches is None:
        rows = spark.createDataFrame([(commit_id, kind, None, None, now)], COMMIT_SCHEMA)
    else:
        rows = batches.select(
            F.lit(commit_id).alias("commit_id"), F.lit(kind).alias("kind"),
            F.col("batch_id").cast("string"), F.col("seq").cast("bigint"),
            F.lit(now).cast("timestamp").alias("committed_at"))
    rows.coalesce(1).write.mode("errorifexists").parquet(
        os.path.join(root, COMMITS, f"commit={commit_id}"))


def latest_commit(spark: SparkSession, root: str, kind: str) -> str | None:
    """Id of the newest commit of ``kind``, or None. Only one value reaches the driver."""
    row = (commits(spark, root).filter(F.col("kind") == kind)
           .agg(F.max("commit_id").alias("c")).first())
    return row["c"] if row else None


def read_committed(spark: SparkSession, root: str, name: str, commit_id: str,
                   schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir(root, name, commit_id))


def write_snapshot(spark: SparkSession, root: str, kind: str,
                   tables: dict[str, DataFrame]) -> str:
    """Write several tables and make them visible together with one commit."""
    commit_id = new_commit_id()
    for name, df in tables.items():
        write_part(df, root, name, commit_id)
    record_commit(spark, root, commit_id, kind)
    return commit_id


def read_all_committed(spark: SparkSession, root: str, name: str, kind: str,
                       schema: T.StructType) -> DataFrame:
    """Union of a table's folders over all commits of ``kind``.

    ``schema`` also types the folders' partition columns: left to guess, Spark would turn
    an ``engine_id`` such as 1.10 into a number."""
    path = os.path.join(root, name)
    try:
        df = (spark.read.schema(T.StructType([*schema.fields, T.StructField("commit", T.StringType())]))
              .option("basePath", path).parquet(path))
    except AnalysisException as missing:
        _only_missing(missing)
        return spark.createDataFrame([], schema)
    ok = (commits(spark, root).filter(F.col("kind") == kind)
          .select(F.col("commit_id").alias("commit")).distinct())
    return df.join(ok, "commit", "left_semi").drop("commit")

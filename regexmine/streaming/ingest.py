"""Structured Streaming ingest of log files as they arrive.

Shipped log files land in a folder as Parquet with the ``regex_log`` schema
(file_name, line_no, value). A log file may land in several pieces, late, repeated or
overlapping. Plain text pieces are taken too, see :func:`text_pieces`.

Two streams do the work, each with its own checkpoint:

* ``lines`` drops lines that it has seen, parses the others and appends them to a Parquet
  table in one folder per status, so that malformed lines are quarantined. The file sink
  shows a micro-batch's files all at once or not at all.
* ``pattern_counts`` follows that table and counts executions per pattern.

What was seen and counted is in Spark's state store, so the work of a micro-batch depends on
what it brings, not on what is stored. The state holds a key per record line, so it is kept in
RocksDB, on the executors' disks, unless the session names another store
(``spark.sql.streaming.stateStore.providerClass``) or the checkpoint was begun with one. A store
and its checkpoint belong together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regexmine.operators import corpus, logs
from regexmine.operators.pieces import piece_lines
from regexmine.plans import store
from regexmine.sources.tables import REGEX_LOG

TOP_K = 20

LINES = "lines"
LINES_SCHEMA = ("file_name string, line_no long, value string, source string, pattern string, "
                "flags string, subject string, status string")
PATTERN_COUNTS = "pattern_counts"
PATTERN_COUNTS_SCHEMA = "pattern string, flags string, count long"

PARTITIONS = "spark.sql.shuffle.partitions"
_STATE = "spark.sql.streaming.stateStore."
# Spark's default store holds every key on the executors' heap, copies it in each micro-batch and
# keeps it for a while after the stream has stopped.
STATE_ON_DISK = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch uploads what it changed, not the files of the whole state.
    _STATE + "rocksdb.changelogCheckpointing.enabled": "true",
    # One bound for all stores of an executor, however many partitions it has.
    _STATE + "rocksdb.boundedMemoryUsage": "true",
    # Counting rows would look up every key once more.
    _STATE + "rocksdb.trackTotalNumberOfRows": "false",
}


def parquet_pieces(spark: SparkSession, landing_dir: str,
                   max_files_per_trigger: int = 100) -> DataFrame:
    """Landed Parquet files with the ``regex_log`` schema, as a stream of lines."""
    return (spark.readStream.schema(REGEX_LOG)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def text_pieces(spark: SparkSession, landing_dir: str,
                max_files_per_trigger: int = 100) -> DataFrame:
    """Landed pieces of plain text logs, as a stream of lines.

    A piece lies in folders ``file_name=<log>/first_line=<number>`` that tell which log it
    belongs to and where it begins; folders below are free. Only line feeds end lines, and one
    at the end of a piece begins no further line. A piece is read whole, so the shipper's
    piece size must fit an executor's memory; the log's size doesn't matter.
    """
    landed = (spark.readStream.schema("value string, file_name string, first_line long, piece string")
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .text(landing_dir, wholetext=True))
    body = F.when(F.endswith("value", F.lit("\n")), F.expr("left(value, length(value) - 1)")).otherwise(
        F.col("value"))
    return piece_lines(landed.select("file_name", "first_line", body.alias("body")))


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream with its state on disk, in one partition for each core at most.

    Every partition of the state is loaded and committed in every micro-batch, whatever that brings,
    and writes files of its own. A micro-batch is bounded, so more partitions than cores only add to
    that. A checkpoint keeps the number that it was begun with.

    A stream takes the session's settings as they are at its start, so those that are made for it
    are taken back afterwards."""
    added = [key for key in STATE_ON_DISK if spark.conf.get(key, None) is None]
    partitions = spark.conf.get(PARTITIONS)
    try:
        for key in added:
            spark.conf.set(key, STATE_ON_DISK[key])
        spark.conf.set(PARTITIONS, min(int(partitions), spark.sparkContext.defaultParallelism))
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS, partitions)
        for key in added:
            spark.conf.unset(key)


def store_lines(source: DataFrame, root: str, checkpoint_dir: str) -> StreamingQuery:
    """Append every record line of ``source`` once to the stored lines.

    The raw line is kept for malformed ones only; what the log format leaves out isn't stored.
    """
    fresh = (source.filter(logs.is_candidate()).select(*logs.LINE_KEY, "value")
             .dropDuplicates(logs.LINE_KEY))
    lines = logs.classify(fresh).filter(F.col("status") != logs.DROPPED).withColumn(
        "value", F.when(F.col("status") != logs.EXECUTION, F.col("value")))
    writer = (lines.select(*logs.LINE_KEY, "value", "source", *corpus.PAIR_KEY, "status").writeStream
              .format("parquet").option("path", os.path.join(root, LINES)).partitionBy("status")
              .option("checkpointLocation", os.path.join(checkpoint_dir, LINES))
              .trigger(availableNow=True))
    return _start(writer, source.sparkSession)


def count_patterns(spark: SparkSession, root: str, checkpoint_dir: str) -> StreamingQuery:
    """Store the new total of every pattern that a micro-batch of stored lines brought.

    Totals only grow and readers take the largest, so a micro-batch that is written again
    after a crash changes nothing.
    """
    def append(totals: DataFrame, _: int) -> None:
        totals.write.mode("append").parquet(os.path.join(root, PATTERN_COUNTS))

    executions = (spark.readStream.schema(LINES_SCHEMA).parquet(os.path.join(root, LINES))
                  .filter(F.col("status") == logs.EXECUTION))
    writer = (executions.groupBy(*corpus.PATTERN_KEY).count().writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", os.path.join(checkpoint_dir, PATTERN_COUNTS))
              .trigger(availableNow=True))
    return _start(writer, spark)


def ingest_stream(source: DataFrame, root: str, checkpoint_dir: str) -> None:
    """Take all lines of ``source`` that have landed, then stop (``availableNow``).

    Restarting with the same checkpoint resumes after the last consumed file.
    """
    store_lines(source, root, checkpoint_dir).awaitTermination()
    count_patterns(source.sparkSession, root, checkpoint_dir).awaitTermination()


def run_ingest_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 100) -> None:
    """Consume every landed Parquet file not yet consumed, then stop."""
    ingest_stream(parquet_pieces(spark, landing_dir, max_files_per_trigger), root, checkpoint_dir)


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    return store.read_if_there(spark, os.path.join(root, LINES), LINES_SCHEMA)


def running_top_patterns(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The patterns that ran most often so far: (rank, pattern, flags, count)."""
    totals = store.read_if_there(spark, os.path.join(root, PATTERN_COUNTS), PATTERN_COUNTS_SCHEMA)
    order = [F.col("count").desc(), "pattern", "flags"]
    top = totals.groupBy(*corpus.PATTERN_KEY).agg(F.max("count").alias("count")).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *corpus.PATTERN_KEY, "count")


def running_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines so far per reason: (reject_reason, lines, files)."""
    return (_stored_lines(spark, root).filter(F.col("status").isin(*logs.REJECT_REASONS))
            .groupBy(F.col("status").alias("reject_reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files")))


def stream_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The corpus so far: (pattern, flags, subject, count, pattern_count)."""
    executions = _stored_lines(spark, root).filter(F.col("status") == logs.EXECUTION)
    return corpus.with_pattern_count(corpus.subject_view(executions))

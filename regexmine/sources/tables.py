"""Typed readers for the raw input tables.

Every table is read with an explicit schema, so nothing is inferred from the
files and a changed writer fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGEX_LOG = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LOG_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("context_id", T.IntegerType()),
    T.StructField("host", T.StringType()),
    T.StructField("browser_build", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

ENGINES = T.StructType([
    T.StructField("engine_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("shape", T.StringType()),
    T.StructField("runnable", T.BooleanType()),
    T.StructField("released_at", T.TimestampType()),
])

RECORDED_OUTCOMES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("engine_id", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("flags", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("is_match", T.BooleanType()),
    T.StructField("captured", T.ArrayType(T.StringType(), True)),
    T.StructField("error", T.StringType()),
    T.StructField("duration_us", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CLASS_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("engine_id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("probes", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

LOG_PIECES = T.StructType([
    T.StructField("piece_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("first_line", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CORPUS_RUNS = T.StructType([
    T.StructField("engine_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("is_match", T.BooleanType()),
    T.StructField("captured", T.ArrayType(T.StringType(), True)),
    T.StructField("error", T.StringType()),
    T.StructField("duration_us", T.LongType()),
])

SCHEMAS = {
    "regex_log": REGEX_LOG,
    "log_files": LOG_FILES,
    "engines": ENGINES,
    "recorded_outcomes": RECORDED_OUTCOMES,
    "class_requests": CLASS_REQUESTS,
    "log_pieces": LOG_PIECES,
    "corpus_runs": CORPUS_RUNS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def regex_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regex_log")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def engines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "engines")


def recorded_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recorded_outcomes")


def class_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_requests")


def log_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_pieces")


def corpus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_runs")

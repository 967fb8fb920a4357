"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage gets what the one before it kept, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.llm import decontaminate, language, lines, packing, simhash
from regexmine.llm.common import read
from regexmine.session import new_run_dir


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are text in a language that the labelled ones teach."""
    return language.keep_identified(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one had; those with nothing left go."""
    left = lines.remove_repeated_lines(docs, "_removed")
    return left.where((F.col("_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("_removed")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark in ``data_dir``."""
    return decontaminate.drop_leaks(docs, read(spark, data_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    return packing.pack(docs, packing.vocabulary_file())


STAGES = [
    ("language identification", recognised_language),
    ("line deduplication", repeated_lines),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_passages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next one reads it."""
    docs, folder = read(spark, data_dir, "documents"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

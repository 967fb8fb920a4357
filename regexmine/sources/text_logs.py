"""Plain text logs as numbered lines, however large a single file is.

Spark reads a large file as several splits, and none knows how many lines stand before it. So the
lines of every split are counted first, without their text; a line's number is its place in its own
split after the lines of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regexmine.functions.sizing import small


def text_log(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line_no, value) for every line of the logs in ``folder``.

    A log is one text file in a folder ``file_name=<log>``. Only line feeds end lines, one at the
    end of a file begins no further line, and numbers start at 1. Empty files have no lines.
    """
    lines = (spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
             .select("file_name", F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("at"), "value"))
    earlier = Window.partitionBy("of_file").orderBy("of_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy(F.col("file_name").alias("of_file"), F.col("split").alias("of_split"))
              .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    return lines.join(small(splits), (F.col("file_name") == F.col("of_file")) & (F.col("split") == F.col("of_split"))).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "value")

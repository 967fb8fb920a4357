"""Text logs that reach storage in pieces.

A piece holds consecutive lines of one text log from ``first_line`` on, with a line
feed between them. Pieces may repeat, overlap and land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regexmine.functions.ordering import rank_and_running_sums


def piece_lines(pieces: DataFrame, *carried: str) -> DataFrame:
    """(file_name, line_no, value, *carried) for every line of every piece."""
    return pieces.select(
        *carried, "file_name", "first_line",
        F.posexplode(F.split("body", "\n", -1)).alias("_k", "value")).select(
        "file_name", (F.col("first_line") + F.col("_k")).alias("line_no"), "value", *carried)


def lost_lines(pieces: DataFrame) -> DataFrame:
    """(file_name, first_lost, last_lost, lines): stretches that no piece holds, up to each
    file's last landed line.

    Each piece adds one at its first line and takes one away after its last. Where the running
    sum is zero, a stretch is missing until the next change. A file's changes add up to zero,
    so one running sum over all files in order serves every file, and a file with very many
    pieces spreads over tasks.
    """
    feeds = F.length("body") - F.length(F.replace("body", F.lit("\n"), F.lit("")))
    spans = pieces.select("file_name", F.col("first_line").alias("start"),
                          (F.col("first_line") + feeds + 1).alias("end"))
    before_first = spans.select("file_name", F.lit(0).cast("long").alias("start"),
                                F.lit(1).cast("long").alias("end")).distinct()
    changes = (spans.unionByName(before_first)
               .select("file_name", F.inline(F.array(
                   F.struct(F.col("start").alias("line"), F.lit(1).alias("change")),
                   F.struct(F.col("end").alias("line"), F.lit(-1).alias("change")))))
               .groupBy("file_name", "line").agg(F.sum("change").alias("change"))
               .filter("change != 0"))
    ranked = rank_and_running_sums(changes, ["file_name", "line"], ["change"])
    stops = ranked.filter("running_change = 0").select(
        "file_name", (F.col("rank") + 1).alias("rank"), F.col("line").alias("first_lost"))
    resumes = ranked.filter("running_change = change").select(
        "file_name", "rank", (F.col("line") - 1).alias("last_lost"))
    return stops.join(resumes, ["file_name", "rank"]).select(
        "file_name", "first_lost", "last_lost",
        (F.col("last_lost") - F.col("first_lost") + 1).alias("lines"))

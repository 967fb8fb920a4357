"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regexmine.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``, any order).

    ``root`` is the smallest node of the component. Each step hangs every node's
    larger neighbours, then its smaller ones, on the smallest neighbour, until
    nothing moves. No neighbour list is ever gathered in one place: a step is a
    minimum per node (combined before the shuffle) and a join, so a node with
    very many neighbours costs no more than its edges. Steps end at a reliable
    checkpoint, so a lost executor repeats one step at most. Self-loops and NULLs
    are ignored; no edges give no rows.
    """
    work_dir(edges.sparkSession)
    links = _falling(edges).distinct().checkpoint()
    seen = _digest(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        # A node without larger neighbours still has to keep its link to the smallest one.
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.*")
        links = _falling(small).distinct().checkpoint()
        now = _digest(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _falling(edges: DataFrame) -> DataFrame:
    """Edges from the larger node ``a`` to the smaller node ``b``."""
    return edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _digest(links: DataFrame) -> tuple:
    """Number and order-free checksum of the edges."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]

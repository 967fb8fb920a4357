"""What the text operators share: word rules, document keys and Arrow helpers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, through Spark's own reader so that any store works."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only, so that no other letter changes its length or identity."""
    return F.translate(c, UPPER, UPPER.lower())


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``.

    The optimizer copies an expression to every place that uses it; inside an
    array function that would evaluate it once per element. A lambda variable is
    evaluated once.
    """
    return F.transform(F.array(value), body)[0]

"""Global ranks and running totals without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no PARTITION BY moves every row into
one task. Here rows are range-partitioned on the order key instead, numbered
and summed inside each partition by one Arrow pass, and shifted by per-partition
offsets. Only one row per partition (a proven bound) is broadcast.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regexmine.session import work_dir

PID = "_pid"


def _numbered(batches, sum_cols, out_names):
    import numpy as np
    import pyarrow as pa

    carry = None
    carry_pid = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        pids = batch.column(PID).to_numpy(zero_copy_only=False)
        if carry_pid is not None and pids[0] != carry_pid:
            carry = None
        values = [np.ones(batch.num_rows, dtype=np.int64)]
        values += [batch.column(c).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                   for c in sum_cols]
        sums = [np.cumsum(v) for v in values]
        if carry is not None:
            sums = [s + c for s, c in zip(sums, carry)]
        carry = [s[-1] for s in sums]
        carry_pid = pids[-1]
        arrays = list(batch.columns) + [pa.array(s, type=pa.int64()) for s in sums]
        yield pa.RecordBatch.from_arrays(arrays, names=list(batch.schema.names) + out_names)


# Ship this module with the task so that workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rank_and_running_sums(df: DataFrame, order_cols: list[str], sum_cols: list[str] | None = None,
                          rank_col: str = "rank", prefix: str = "running_") -> DataFrame:
    """Add a 1-based ``rank_col`` by ``order_cols`` (which must order rows
    uniquely) and inclusive running sums ``prefix + c`` of the ``sum_cols``."""
    spark = df.sparkSession
    work_dir(spark)
    sum_cols = sum_cols or []
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn(PID, F.spark_partition_id()))
    local_names = ["_local_rank"] + [f"_local_{c}" for c in sum_cols]
    schema = T.StructType(list(ranged.schema.fields)
                          + [T.StructField(c, T.LongType(), False) for c in local_names])
    local = ranged.mapInArrow(lambda it: _numbered(it, sum_cols, local_names), schema)
    local = local.checkpoint(eager=True)
    totals = local.groupBy(PID).agg(
        F.count(F.lit(1)).alias("_t_rank"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_t_{c}") for c in sum_cols])
    w = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID,
        F.coalesce(F.sum("_t_rank").over(w), F.lit(0)).alias("_o_rank"),
        *[F.coalesce(F.sum(f"_t_{c}").over(w), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    out = local.join(F.broadcast(offsets), PID, "inner")
    out = out.withColumn(rank_col, F.col("_o_rank") + F.col("_local_rank"))
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.col(f"_o_{c}") + F.col(f"_local_{c}"))
    return out.drop(PID, "_o_rank", *[f"_o_{c}" for c in sum_cols], *local_names)

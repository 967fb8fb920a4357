"""Evaluate many pattern/subject pairs, each row with its own pattern.

Every engine runs in one ``mapInArrow`` pass: Arrow batches cross from the JVM
once per batch, also when two engines are compared, compiled patterns are
cached per worker, and every row gets a time limit so that catastrophic
backtracking becomes an error row instead of a stuck task. Catalyst cannot push
filters or prune columns through the Python step, so callers select only the
needed columns beforehand.

Before evaluation rows are spread by pattern and a share of its subjects and
sorted by pattern inside each partition. Compiling a pattern takes far longer
than most matches, so a rare pattern should meet one task, while a popular one
must not land in a single task: patterns are counted first. Where an earlier run
recorded how long each case took, slow cases are dealt out evenly instead, see
:func:`spread_by_cost`.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regexmine.functions import engines as engine_lib
from regexmine.functions.ordering import rank_and_running_sums
from regexmine.functions.sizing import small
from regexmine.session import work_dir

OUTCOME_FIELDS = [
    T.StructField("is_match", T.BooleanType(), True),
    T.StructField("captured", T.ArrayType(T.StringType(), True), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("duration_us", T.LongType(), True),
]
OUTCOME_COLS = [f.name for f in OUTCOME_FIELDS]

cloudpickle.register_pickle_by_value(engine_lib)
cloudpickle.register_pickle_by_value(engine_lib.dialects)


# Cases from here on are slow. Compiling a pattern, which its first case in a task pays for, takes less.
SLOW_US = 20_000
# Slow cases that take less than this in all aren't worth a job that deals them out.
DEAL_FROM_US = 10_000_000
# A task should take about so long.
TASK_US = 120_000_000
# A pattern is compiled once for about so many of its cases.
CASES_A_SHARE = 128


def _shares(tasks: int) -> int:
    """Over how many of ``tasks`` tasks one pattern's cases are spread."""
    return max(8, tasks // 16)


def by_pattern(tasks: int, shares: Column | None = None) -> Column:
    """A hash that sends every pattern's cases to a few of ``tasks`` tasks, or to ``shares`` at most."""
    shares = F.lit(_shares(tasks)) if shares is None else shares
    return F.xxhash64("pattern", F.pmod(F.xxhash64("subject"), shares))


def with_shares(cases: DataFrame, tasks: int) -> DataFrame:
    """``cases`` with ``_shares``: over how many tasks their pattern is spread, by its number of cases.

    Reads ``cases`` twice. Only patterns that need several tasks are joined, by a hash of their text.
    """
    work_dir(cases.sparkSession)
    popular = (cases.groupBy(F.xxhash64("pattern").alias("_of")).agg(F.count(F.lit(1)).alias("_cases"))
               .filter(F.col("_cases") > CASES_A_SHARE).checkpoint())
    shares = F.least(F.lit(tasks), F.ceil(F.coalesce("_cases", F.lit(1)) / CASES_A_SHARE)).cast("long")
    return (cases.join(small(popular), F.xxhash64("pattern") == F.col("_of"), "left")
            .select(*[cases[c] for c in cases.columns], shares.alias("_shares")))


def spread_by_pattern(cases: DataFrame, tasks: int) -> DataFrame:
    """``cases`` in ``tasks`` partitions, in which each pattern is compiled as few times as its cases allow."""
    return with_shares(cases, tasks).repartition(tasks, by_pattern(tasks, F.col("_shares"))).drop("_shares")


def spread_by_cost(cases: DataFrame, keys: list[str], cost: str, tasks: int,
                   deal_from_us: int = DEAL_FROM_US) -> DataFrame:
    """``cases`` in ``tasks`` partitions, or more where they need it, that take about equally long.

    ``cost`` names the column with the expected microseconds. Slow cases are ranked by cost and
    dealt out in turn, so the slow parts of two tasks differ by one case at most; the many fast
    ones, and those with a NULL cost, go by pattern. ``keys`` order cases of equal cost.
    """
    is_slow = F.coalesce(F.col(cost) >= SLOW_US, F.lit(False))
    total, slow_total = cases.agg(F.coalesce(F.sum(cost), F.lit(0)),
                                  F.coalesce(F.sum(F.when(is_slow, F.col(cost))), F.lit(0))).first()
    tasks = max(tasks, -(-int(total) // TASK_US))
    if slow_total < deal_from_us:
        return spread_by_pattern(cases, tasks)
    # A pattern's tasks lie evenly apart, which balances better than a hash when patterns are few.
    share = F.pmod(F.xxhash64("subject"), "_shares") * F.floor(F.lit(tasks) / F.col("_shares"))
    by_hash = F.pmod(F.pmod(F.xxhash64("pattern"), F.lit(tasks)) + share, F.lit(tasks)).cast("int")
    slow = rank_and_running_sums(cases.filter(is_slow), [cost, *keys], rank_col="_task")
    dealt = slow.withColumn("_task", F.pmod("_task", F.lit(tasks)).cast("int"))
    fast = with_shares(cases.filter(~is_slow), tasks).withColumn("_task", by_hash).drop("_shares")
    return (fast.unionByName(dealt)
            .repartitionById(tasks, "_task").drop("_task"))


def _arrow_evaluator(engines, time_limit_s, use_flags):
    def run(batches):
        import pyarrow as pa

        out_types = [pa.bool_(), pa.list_(pa.string()), pa.string(), pa.int64()]
        for batch in batches:
            patterns = batch.column("pattern").to_pylist()
            subjects = batch.column("subject").to_pylist()
            flags = batch.column("flags").to_pylist() if use_flags else [""] * batch.num_rows
            arrays, names = list(batch.columns), list(batch.schema.names)
            for prefix, (family, shape) in engines.items():
                results = [
                    engine_lib.evaluate(p, s, f, family, shape, time_limit_s)
                    if p is not None and s is not None else (None, None, None, 0)
                    for p, s, f in zip(patterns, subjects, flags)
                ]
                cols = list(zip(*results)) if results else [[], [], [], []]
                arrays += [pa.array(list(c), type=t) for c, t in zip(cols, out_types)]
                names += [prefix + c for c in OUTCOME_COLS]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def evaluate_each(cases: DataFrame, engines: dict[str, tuple[str, str]], use_flags: bool = True,
                  time_limit_s: float = engine_lib.DEFAULT_TIME_LIMIT_S,
                  cost: str | None = None) -> DataFrame:
    """Add every engine's (is_match, captured, error, duration_us) to every row
    of ``cases`` (pattern, subject, flags if used, ...).

    ``engines`` maps a column prefix to an engine's (family, shape). ``cost`` names a column
    with the microseconds that each case is expected to take, if they are known. Cases are counted
    before they are evaluated, so those that are costly to find should be stored or checkpointed.
    """
    keys = ["pattern", "subject"] + (["flags"] if use_flags else [])
    n = int(cases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (spread_by_cost(cases, keys, cost, n) if cost else spread_by_pattern(cases, n)).sortWithinPartitions("pattern")
    added = [T.StructField(prefix + f.name, f.dataType, True)
             for prefix in engines for f in OUTCOME_FIELDS]
    return spread.mapInArrow(_arrow_evaluator(engines, time_limit_s, use_flags),
                             T.StructType(list(cases.schema.fields) + added))


def evaluate(cases: DataFrame, family: str, shape: str, use_flags: bool = True,
             time_limit_s: float = engine_lib.DEFAULT_TIME_LIMIT_S, cost: str | None = None) -> DataFrame:
    """Add one engine's (is_match, captured, error, duration_us) to every row."""
    return evaluate_each(cases, {"": (family, shape)}, use_flags, time_limit_s, cost)


def _runs_fn(time_limit_s):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            keys, los, his = [], [], []
            for row in batch.to_pylist():
                for lo, hi in engine_lib.first_capture_runs(
                        row["pattern"], row["family"], row["lo"], row["hi"], time_limit_s):
                    keys.append(row["class_key"])
                    los.append(lo)
                    his.append(hi)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, type=pa.string()), pa.array(los, type=pa.int32()),
                 pa.array(his, type=pa.int32())], names=["class_key", "lo", "hi"])
    return run


def class_runs(ranges: DataFrame,
               time_limit_s: float = engine_lib.DEFAULT_TIME_LIMIT_S) -> DataFrame:
    """Accepted runs inside code-point ranges: input (class_key, pattern, family,
    lo, hi), output (class_key, lo, hi) for every maximal run within one range.

    A range expands inside the worker and leaves it as runs, so no row per
    character is ever shuffled; the ranges themselves are spread over tasks.
    """
    n = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = (ranges.select("class_key", "pattern", "family", "lo", "hi")
              .repartition(n, F.xxhash64("class_key", "lo")).sortWithinPartitions("pattern"))
    return spread.mapInArrow(_runs_fn(time_limit_s), "class_key string, lo int, hi int")


def _members_fn(time_limit_s):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            ids, points = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("request_id", "cp"))
            starts = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
            found = [engine_lib.first_captures(batch.column("pattern")[a].as_py(), batch.column("family")[a].as_py(),
                                               np.unique(points[a:b]).tolist(), time_limit_s)
                     for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids[starts], np.array([len(f) for f in found], int)), type=pa.int64()),
                 pa.array([cp for f in found for cp in f], type=pa.int32())], names=["request_id", "cp"])
    return run


def class_points(probes: DataFrame,
                 time_limit_s: float = engine_lib.DEFAULT_TIME_LIMIT_S) -> DataFrame:
    """Accepted code points among single probes: input (request_id, pattern, family, cp), output
    (request_id, cp), once each.

    Probes are evaluated where they are; it is fastest when a request's probes lie together.
    Only accepted points are shuffled, without their pattern.
    """
    return probes.select("request_id", "pattern", "family", "cp").mapInArrow(
        _members_fn(time_limit_s), "request_id long, cp int").distinct()

"""Reports over outcomes recorded outside the cluster, over an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.operators import corpus, logs
from regexmine.operators import recorded as rec
from regexmine.plans import store
from regexmine.plans.baselines import BASELINE
from regexmine.session import new_run_dir
from regexmine.sources import tables

DEFAULT_EXPECTED = "arex-12.1"
DEFAULT_OBSERVED = "arex-13.0"


def _baselines(spark: SparkSession, data_dir: str,
               outcome: list[str] | None = None) -> DataFrame:
    """Recorded baselines with only the ``outcome`` columns a report needs."""
    return rec.recorded_baselines(tables.recorded_outcomes(spark, data_dir), outcome)


def _compared(spark: SparkSession, data_dir: str, a: str, b: str) -> DataFrame:
    base = _baselines(spark, data_dir)
    return rec.compare(rec.side(base, a, "a_"), rec.side(base, b, "b_"))


def verify_verdict(spark: SparkSession, data_dir: str, a: str = DEFAULT_EXPECTED,
                   b: str = DEFAULT_OBSERVED) -> DataFrame:
    """One verdict row comparing two recorded baselines."""
    return rec.verdict(_compared(spark, data_dir, a, b))


def deviation_view(spark: SparkSession, data_dir: str, a: str = DEFAULT_EXPECTED,
                   b: str = DEFAULT_OBSERVED) -> DataFrame:
    """Deviating cases between two recorded engines, side by side."""
    return rec.deviation_view(_compared(spark, data_dir, a, b),
                              tables.engines(spark, data_dir), a, b)


def deviation_by_pattern(spark: SparkSession, data_dir: str, a: str = DEFAULT_EXPECTED,
                         b: str = DEFAULT_OBSERVED) -> DataFrame:
    """Deviations between two recorded engine versions, grouped by pattern."""
    return rec.deviation_by_pattern(_compared(spark, data_dir, a, b))


def capture_align(spark: SparkSession, data_dir: str, a: str = DEFAULT_OBSERVED,
                  b: str = "esx-9.4") -> DataFrame:
    """A full-shape engine's captures aligned to a groups-shape engine's."""
    return rec.capture_align(_baselines(spark, data_dir), a, b)


def engine_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared cases and deviations for every pair of recorded engines of one shape."""
    return rec.agreement_matrix(_baselines(spark, data_dir), tables.engines(spark, data_dir))


def engine_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded engine's errors, timeouts and partial failures."""
    return rec.error_rates(_baselines(spark, data_dir, ["is_match", "error"]))


def recorded_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases recorded more than once by one engine with deviating outcomes."""
    return rec.conflicts(tables.recorded_outcomes(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile evaluation time per engine."""
    return rec.duration_quantiles(_baselines(spark, data_dir, ["duration_us"]))


def slowest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine, the ten patterns with the most total evaluation time."""
    return rec.slowest_patterns(_baselines(spark, data_dir, ["duration_us"]))


def timeout_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases one engine stopped on its time limit while another finished."""
    return rec.timeout_cases(_baselines(spark, data_dir, ["error", "duration_us"]))


def slow_cases(spark: SparkSession, data_dir: str, threshold_us: int = 500_000) -> DataFrame:
    """Recorded cases slower than the threshold."""
    return rec.slow_cases(_baselines(spark, data_dir, ["duration_us", "error"]), threshold_us)


def text_shrink(spark: SparkSession, data_dir: str, width: int = 80) -> DataFrame:
    """Recorded patterns and subjects shortened for reports."""
    return rec.shrink_recorded(tables.recorded_outcomes(spark, data_dir), width)


def _corpus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.count_executions(tables.regex_log(spark, data_dir), corpus.PAIR_KEY)


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the log's corpus each listed engine's recorded baseline covers."""
    return rec.coverage(_corpus_pairs(spark, data_dir), _baselines(spark, data_dir),
                        tables.engines(spark, data_dir))


def result_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed engine's recorded outcome with its label and corpus count."""
    return rec.result_view(_baselines(spark, data_dir), tables.engines(spark, data_dir),
                           _corpus_pairs(spark, data_dir))


def import_recorded(spark: SparkSession, root: str, recorded: DataFrame,
                    engines: DataFrame) -> str:
    """Store recorded baselines of listed engines partitioned by engine, put
    rows of unknown engines in quarantine, and mark the imported engines as
    having a baseline; one commit. Importing the same rows again gives the
    same stored rows."""
    commit_id = store.new_commit_id()
    base = rec.listed(rec.recorded_baselines(recorded), engines)
    store.write_part(base, root, "recorded", commit_id, partition_by=["engine_id"])
    store.write_part(rec.unknown_engine_rows(recorded, engines), root, "quarantine", commit_id)
    written = store.read_committed(spark, root, "recorded", commit_id, base.schema)
    imported = engines.join(written.select("engine_id").distinct(), "engine_id", "left_semi")
    reg = imported.select("engine_id", "label", "family", "shape",
                          F.lit(True).alias("has_baseline"),
                          F.current_timestamp().alias("registered_at"))
    store.write_part(reg, root, "registry", commit_id)
    store.record_commit(spark, root, commit_id, BASELINE)
    return commit_id


def recorded_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recorded outcomes into the stored baseline form, one row per engine and case."""
    root = new_run_dir(spark, "recorded_import")
    recorded, engines = tables.recorded_outcomes(spark, data_dir), tables.engines(spark, data_dir)
    commit_id = import_recorded(spark, root, recorded, engines)
    stored = store.read_committed(spark, root, "recorded", commit_id,
                                  rec.recorded_baselines(recorded).schema)
    return stored.select("engine_id", "pattern", "flags", "subject", "is_match", "captured",
                         "error", "duration_us", "recorded_at", "records")


def duration_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases a recorded release runs more than twice as slowly (and at least a
    millisecond slower) than the release of its family before it."""
    return rec.duration_regressions(_baselines(spark, data_dir, ["duration_us", "error"]),
                                    tables.engines(spark, data_dir))

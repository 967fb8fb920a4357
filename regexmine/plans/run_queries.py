"""Reports over an input folder's engine runs and log pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.operators import corpus, corpus_runs, crawl, features, logs, pieces
from regexmine.plans import store
from regexmine.session import new_run_dir
from regexmine.sources import tables

SUITE = "suite"


def _executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.executions(tables.regex_log(spark, data_dir), extra=())


def regression_suite(spark: SparkSession, data_dir: str,
                     engine_id: str = "arex-13.0") -> DataFrame:
    """A small set of cases that shows every kind of response each pattern drew from an
    engine, stored so that it can be replayed against another engine."""
    runs = tables.corpus_runs(spark, data_dir).filter(F.col("engine_id") == engine_id)
    outcomes = corpus_runs.latest_outcomes(runs, _executions(spark, data_dir),
                                           ("is_match", "captured", "error"))
    root = new_run_dir(spark, "regression_suite")
    commit_id = store.write_snapshot(spark, root, SUITE,
                                     {"cases": corpus_runs.regression_suite(outcomes)})
    return store.read_committed(spark, root, "cases", commit_id)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The releases at which a case's outcome changed, to trace a behaviour to its release."""
    execs = _executions(spark, data_dir)
    outcomes = corpus_runs.latest_outcomes(tables.corpus_runs(spark, data_dir), execs,
                                           ("is_match", "captured", "error"))
    return corpus_runs.release_changes(outcomes, tables.engines(spark, data_dir),
                                       corpus.subject_view(execs))


def traffic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long two engine releases would take over the real traffic."""
    execs = _executions(spark, data_dir)
    outcomes = corpus_runs.latest_outcomes(tables.corpus_runs(spark, data_dir), execs,
                                           ("error", "duration_us"))
    return corpus_runs.traffic_cost(outcomes, corpus.subject_view(execs))


def lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of text logs that never reached storage, to be shipped again."""
    return pieces.lost_lines(tables.log_pieces(spark, data_dir))


def time_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine release, patterns whose time explodes with subject length."""
    return corpus_runs.time_growth(corpus_runs.latest_outcomes(
        tables.corpus_runs(spark, data_dir), _executions(spark, data_dir), ("error", "duration_us")))


def pattern_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many crawled sites each pattern ran."""
    return crawl.pattern_sites(tables.regex_log(spark, data_dir))


def crawler_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every two crawler machines both found, from one stored summary per log file."""
    root = new_run_dir(spark, "crawler_overlap")
    commit_id = store.write_snapshot(spark, root, "summaries", {
        "cases": crawl.case_sketches(tables.regex_log(spark, data_dir))})
    return crawl.crawler_overlap(store.read_committed(spark, root, "cases", commit_id), tables.log_files(spark, data_dir))


def feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many real patterns use each regex feature, and how often these run."""
    return features.feature_usage(logs.count_executions(tables.regex_log(spark, data_dir), corpus.PATTERN_KEY))

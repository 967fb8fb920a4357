"""Corpus laws: batching, retries and streaming give the same corpus as one build."""

import os

import pytest
from pyspark.sql import functions as F

from regexmine.operators import corpus, logs
from regexmine.plans import corpus_jobs
from regexmine.session import new_run_dir
from regexmine.sources import tables
from regexmine.streaming import ingest


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


COLS = ["pattern", "flags", "subject", "count", "pattern_count"]


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return tables.regex_log(spark, small_dir)


@pytest.fixture(scope="module")
def expected(spark, log):
    root = new_run_dir(spark, "t-build")
    cid = corpus_jobs.build_corpus(spark, log, root)
    return rows_of(corpus_jobs.corpus_pairs(spark, root, cid), COLS)


def test_build_matches_views(spark, log, expected):
    view = corpus.with_pattern_count(corpus.subject_view(logs.executions(log)))
    assert rows_of(view, COLS) == expected


def forget_last_commit(ckpt, stream):
    """As if the session had ended after a micro-batch was written, before that was noted."""
    commits = os.path.join(ckpt, stream, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_stream_equals_batch_across_restart_and_crash(spark, log, expected):
    run = new_run_dir(spark, "t-stream")
    landing, root, ckpt = (os.path.join(run, p) for p in ("landing", "store", "ckpt"))
    names = sorted(r["file_name"] for r in log.select("file_name").distinct().collect())
    for i, name in enumerate(names):
        log.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)
        if i == 0:
            ingest.run_ingest_stream(spark, landing, root, ckpt)
    ingest.run_ingest_stream(spark, landing, root, ckpt, max_files_per_trigger=1)
    log.limit(500).coalesce(1).write.mode("append").parquet(landing)
    for stream in (ingest.LINES, ingest.PATTERN_COUNTS):
        forget_last_commit(ckpt, stream)
    ingest.run_ingest_stream(spark, landing, root, ckpt)
    assert rows_of(ingest.stream_corpus(spark, root), COLS) == expected
    top = ingest.running_top_patterns(spark, root).orderBy("rank").collect()
    counts = sorted({(p, f, pc) for p, f, s, c, pc in expected}, key=lambda t: (-t[2], t[0], t[1]))
    assert [(r["pattern"], r["flags"], r["count"]) for r in top] == counts[:20]
    rejects = logs.log_rejects(log).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files"))
    want = sorted((r["reject_reason"], r["lines"], r["files"]) for r in rejects.collect())
    got = sorted((r["reject_reason"], r["lines"], r["files"])
                 for r in ingest.running_reject_counts(spark, root).collect())
    assert got == want and want

"""Log files that land in several pieces, and small faults of decoding and sampling."""

import datetime as dt
import os

from pyspark.sql import functions as F

from regexmine.functions import columns as C
from regexmine.operators import charclass, corpus, logs
from regexmine.plans import corpus_queries
from regexmine.session import new_run_dir
from regexmine.sources import tables
from regexmine.streaming import ingest

COLS = ["pattern", "flags", "subject", "count", "pattern_count"]


def test_overlapping_pieces_lose_and_repeat_no_line(spark, small_dir):
    log = tables.regex_log(spark, small_dir)
    run = new_run_dir(spark, "t-pieces")
    landing, root, ckpt = (os.path.join(run, p) for p in ("landing", "store", "ckpt"))
    pieces = [(0, 60), (40, 90), (90, 10**9)]
    for k, (a, b) in enumerate(pieces):
        log.filter((F.col("line_no") > a) & (F.col("line_no") <= b)).coalesce(1).write.mode(
            "append").parquet(landing)
        if k != 1:
            ingest.run_ingest_stream(spark, landing, root, ckpt)
    rows = lambda df, cols: sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())
    expected = corpus.with_pattern_count(corpus.subject_view(logs.executions(log)))
    assert rows(ingest.stream_corpus(spark, root), COLS) == rows(expected, COLS)
    rejects = logs.log_rejects(log).groupBy("reject_reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("file_name").alias("files"))
    columns = ["reject_reason", "lines", "files"]
    assert rows(ingest.running_reject_counts(spark, root), columns) == rows(rejects, columns)


def test_stream_state_is_on_disk_unless_the_checkpoint_was_begun_otherwise(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    on_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    # Made-up log lines; the second piece repeats the first.
    pieces = [[("f", n, "RegExp,YQ==,YQ==,") for n in range(1, last)] for last in (3, 5)]
    for begun_with, used in ((None, "RocksDBStateStoreProvider"), (on_heap, on_heap)):
        landing, root, ckpt = (str(tmp_path / used / p) for p in ("landing", "store", "checkpoint"))
        for k, piece in enumerate(pieces):
            spark.createDataFrame(piece, tables.REGEX_LOG).coalesce(1).write.mode("append").parquet(landing)
            if begun_with and k == 0:
                spark.conf.set(provider, begun_with)
            try:
                ingest.run_ingest_stream(spark, landing, root, ckpt)
            finally:
                spark.conf.unset(provider)
            with open(os.path.join(ckpt, "lines", "offsets", str(k))) as offsets:
                assert used in offsets.read()
        assert [r["count"] for r in ingest.stream_corpus(spark, root).collect()] == [4]
        assert [r["count"] for r in ingest.running_top_patterns(spark, root).collect()] == [4]
    assert all(spark.conf.get(key, None) is None for key in ingest.STATE_ON_DISK)


def test_base64_and_cut_sequences(spark):
    texts = spark.createDataFrame([("YWFh",), ("YWF\r",), ("YWF\n",), ("YQ==",)], "v string")
    assert [r[0] for r in texts.select(C.is_padded_base64("v")).collect()] == [True, False, False, True]
    raw = [b"\xed\xa0\x80", b"\xe0\x80\x80", b"\xed\xa0a", b"\xe0\x80a"]
    data = spark.createDataFrame([(bytearray(b),) for b in raw], "b binary")
    got = [r[0] for r in data.select(C.has_surrogate_or_overlong("b")).collect()]
    assert got == [True, True, False, False]


def test_no_probes_draw_no_characters(spark):
    known = spark.createDataFrame([(1, "k", ".", "posix", "latin1", 0), (2, "k", ".", "posix", "latin1", 3)],
                                  "request_id long, class_key string, pattern string, family string, "
                                  "domain string, probes long")
    assert {r.request_id for r in charclass.sampled_probes(known).collect()} == {2}


def test_the_split_is_an_instant_in_utc():
    assert corpus_queries.SPLIT_AT == dt.datetime(2026, 9, 21, tzinfo=dt.timezone.utc)


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    landing, root, ckpt = (str(tmp_path / p) for p in ("landing", "store", "checkpoint"))
    # Made-up log lines.
    spark.createDataFrame([("f", 1, "RegExp,YQ==,YQ==,")], tables.REGEX_LOG).write.parquet(landing)
    spark.conf.set(setting, 3 * cores)
    try:
        ingest.run_ingest_stream(spark, landing, root, ckpt)
        assert spark.conf.get(setting) == str(3 * cores)
    finally:
        spark.conf.set(setting, before)
    for stream in (ingest.LINES, ingest.PATTERN_COUNTS):
        assert len(os.listdir(os.path.join(ckpt, stream, "state", "0"))) <= cores + 1
    assert [r["count"] for r in ingest.stream_corpus(spark, root).collect()] == [1]

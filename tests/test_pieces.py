"""Text logs in pieces: lost stretches, and ingest of plain text files."""

import os

from regexmine.operators import pieces
from regexmine.session import new_run_dir
from regexmine.streaming import ingest


def test_lost_stretches(spark):
    rows = [("a", 3, "x\ny"), ("a", 4, "y\nz"), ("a", 9, ""), ("a", 3, "x\ny"), ("b", 1, "x\n\ny"),
            ("c", 2, "x"), ("d", 1, "1\n2\n3\n4"), ("d", 2, "2"), ("d", 6, "6")]
    df = spark.createDataFrame(rows, "file_name string, first_line long, body string")
    got = sorted(tuple(r) for r in pieces.lost_lines(df).collect())
    assert got == [("a", 1, 2, 2), ("a", 6, 8, 3), ("c", 1, 1, 1), ("d", 5, 5, 1)]
    assert pieces.lost_lines(df.limit(0)).count() == 0


def test_text_pieces_land_late_and_overlap(spark):
    run = new_run_dir(spark, "t-text")
    landing, root, ckpt = (os.path.join(run, p) for p in ("landing", "store", "checkpoint"))
    # Made up for the test, the broken line included.
    a, b, bad = "RegExp::Exec,YQ==,YmE=,", "RegExp::Exec,Yg==,YmE=,i", "RegExp::Exec,???,YmE=,"

    def land(file_name, first_line, text):
        folder = os.path.join(landing, f"file_name={file_name}", f"first_line={first_line}", "piece=p")
        os.makedirs(folder)
        with open(os.path.join(folder, "part.txt"), "w", newline="") as out:
            out.write(text)

    land("x.log", 3, f"{b}\n{a}\n")
    ingest.ingest_stream(ingest.text_pieces(spark, landing), root, ckpt)
    land("x.log", 1, f"{a}\nnoise\r\n{b}")
    land("y.log", 1, f"{a}\n{bad}\n\n")
    ingest.ingest_stream(ingest.text_pieces(spark, landing), root, ckpt)
    got = {(r.pattern, r.flags, r.subject, r["count"]) for r in ingest.stream_corpus(spark, root).collect()}
    assert got == {("a", "", "ba", 3), ("b", "i", "ba", 1)}
    assert [tuple(r) for r in ingest.running_reject_counts(spark, root).collect()] == [("bad_base64", 1, 1)]

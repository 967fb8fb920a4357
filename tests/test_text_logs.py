"""Line numbers of plain text logs that are read in several splits."""

import os
import random
from regexmine.sources import text_logs


def write_logs(folder, logs):
    for name, lines in logs.items():
        os.makedirs(os.path.join(folder, f"file_name={name}"))
        with open(os.path.join(folder, f"file_name={name}", "log.txt"), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))


def test_numbers_run_on_across_splits(spark, tmp_path):
    rng = random.Random(1)
    # Made-up lines of very different lengths, some with a carriage return or nothing in them.
    line = lambda k: rng.choice(["", "a\rb", f"é{k}" * rng.randrange(40), "x" * rng.randrange(9000)])
    logs = {"big.log": [line(k) for k in range(3000)], "small.log": ["one", "two"], "empty.log": []}
    write_logs(tmp_path, logs)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        lines = text_logs.text_log(spark, str(tmp_path))
        got = {(r.file_name, r.line_no): r.value for r in lines.collect()}
        tasks = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert tasks > 20
    assert got == {(name, k + 1): v for name, own in logs.items() for k, v in enumerate(own)}

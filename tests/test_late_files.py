"""Late files and how many files overtook them, against a brute-force count."""

import datetime as dt
import random

import pytest

from regexmine.operators import reports

FILES = ("file_name string, context_id int, host string, browser_build string, "
         "written_at timestamp, arrived_at timestamp")
LOG = "file_name string, line_no long, value string"
T0 = dt.datetime(2026, 9, 1)


def at(us):
    return T0 + dt.timedelta(microseconds=us)


def brute_force(entries, max_lag):
    files = {}
    for name, w, a in entries:
        files.setdefault(name, (w, a))
    arrived = {n: (w, a) for n, (w, a) in files.items() if a is not None}
    out = {}
    for f, (wf, af) in arrived.items():
        if af - wf > max_lag:
            out[f] = sum(1 for g, (wg, ag) in arrived.items()
                         if g != f and wg > wf and ag < af)
    return out


@pytest.mark.parametrize("n", [1, 2, 21, 64])
def test_overtakers_of_any_number_of_files(spark, n):
    rnd = random.Random(n)
    times = [(f"f{i}", rnd.randrange(n), rnd.randrange(n)) for i in range(n)]
    got = reports._overtakers(spark.createDataFrame(times, "late_file string, w long, a long"))
    expected = {f: sum(1 for _, v, b in times if v > w and b < a) for f, w, a in times}
    # A file written last has nothing to count and may be absent.
    found = {r["late_file"]: r["n"] for r in got.collect()}
    assert {f: found.get(f, 0) for f in expected} == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_overtaken_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    max_lag = 10
    entries = []
    for i in range(80):
        w = rnd.randrange(0, 40)  # few distinct times, so ties are common
        lag = rnd.choice([None, -3, 0, 5, max_lag, max_lag + 1, 17, 30, rnd.randrange(-5, 60)])
        entries.append((f"f{i:03d}", w, None if lag is None else w + lag))
    entries += rnd.sample(entries, 10)  # repeated manifest entries agree
    files = spark.createDataFrame(
        [(n, 0, "h", "b", at(w), None if a is None else at(a)) for n, w, a in entries], FILES)
    log = spark.createDataFrame([("f001", 1, "x"), ("f001", 1, "x"), ("f001", 2, "y")], LOG)
    expected = brute_force(entries, max_lag)
    assert len(expected) > 5 and any(n > 0 for n in expected.values())
    got = reports.late_files(files, log, max_lag_us=max_lag).collect()
    assert {r["file_name"]: r["overtaken"] for r in got} == expected
    lines = {r["file_name"]: r["lines"] for r in got}
    if "f001" in lines:
        assert lines["f001"] == 2

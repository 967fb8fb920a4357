"""Reports without reference SQL, against brute-force counts over the executions."""

import os
from collections import Counter, defaultdict

import pytest
import regex
from regexmine.operators import logs
from regexmine.plans import report_queries
from regexmine.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def execs(spark, folder):
    rows = logs.executions(tables.regex_log(spark, folder), extra=()).collect()
    return [(r["pattern"], r["flags"], r["subject"]) for r in rows]


def test_heavy_hitters_are_exactly_the_patterns_over_the_share(spark, folder, execs):
    counts = Counter((p, f) for p, f, _ in execs)
    total = sum(counts.values())
    expected = {k: n for k, n in counts.items() if n >= 0.01 * total}
    got = {(r["pattern"], r["flags"]): r["count_est"]
           for r in report_queries.heavy_hitter_patterns(spark, folder).collect()}
    assert got == expected and expected


def test_distinct_subject_estimates_are_close_and_in_range(spark, folder, execs):
    subjects, runs = defaultdict(set), Counter()
    for p, f, s in execs:
        subjects[(p, f)].add(s)
        runs[(p, f)] += 1
    got = {(r["pattern"], r["flags"]): r
           for r in report_queries.approx_distinct_subjects(spark, folder).collect()}
    assert set(got) == set(subjects)
    for key, r in got.items():
        exact = len(subjects[key])
        assert r["executions"] == runs[key]
        assert 1 <= r["subjects_est"] <= r["executions"]
        assert abs(r["subjects_est"] - exact) <= max(1, 0.05 * exact)

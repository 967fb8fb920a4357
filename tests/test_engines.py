"""Regex evaluation: both capture shapes, errors as data, time limits."""

import pytest
from regexmine.operators import evaluate as ev

# (pattern, flags, subject, is_match, groups-shape captures, full-shape captures,
#  groups error?, full error?)
OUTCOMES = [
    ("a+", "", "baab", True, ["aa"], ["aa"], False, False),
    ("(a)(b)", "", "ab", True, ["a", "b"], ["ab", "a", "b"], False, False),
    ("(a)?(b)", "", "b", True, [None, "b"], ["b", None, "b"], False, False),
    ("(a?)b", "", "b", True, [""], ["b", ""], False, False),
    ("a*", "", "b", True, [""], [""], False, False),
    ("x", "", "ab", False, None, None, False, False),
    ("A", "i", "a", False, ["a"], ["a"], False, False),
    ("[0-9]", "g", "a1b2", True, None, ["1", "2"], True, False),
    ("b", "y", "ab", True, None, None, True, False),
    ("(", "", "a", None, None, None, True, True),
]


def test_spark_python_engine_matches_helper(spark):
    rows = [(p, s, f) for p, f, s, *_ in OUTCOMES]
    df = spark.createDataFrame(rows, "pattern string, subject string, flags string")
    got = {(r["pattern"], r["flags"]): (r["is_match"], r["captured"])
           for r in ev.evaluate(df, "posix", "groups").collect()}
    for p, f, s, m, groups, *_ in OUTCOMES:
        assert got[(p, f)] == (m, groups)


@pytest.mark.parametrize("family", ["posix", "ecma", "jvm"])
def test_every_engine_returns_rows(spark, family):
    groups = "(a)(b)(c)(d)(e)(f)(g)(h)(i)(j)(k)(l)"
    rows = [("^(a|b)*$", "a" * 100_000, ""), ("(a)?(b)", "b", ""), ("(", "a", ""),
            ("[0-9]", "a1b2", "g"), (groups, "abcdefghijkl", "")]
    df = spark.createDataFrame(rows, "pattern string, subject string, flags string")
    got = {r["pattern"]: r for r in ev.evaluate(df, family, "groups").collect()}
    assert len(got) == 5
    assert got["^(a|b)*$"]["is_match"] or got["^(a|b)*$"]["error"]
    assert got["(a)?(b)"]["captured"] == [None, "b"]
    assert got["("]["error"] is not None and got["("]["is_match"] is None
    assert got["[0-9]"]["captured"] is None and got["[0-9]"]["is_match"]
    assert got[groups]["captured"] == list("abcdefghijkl")

"""Character-class inference over small request tables built by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regexmine.operators import charclass as cc
from regexmine.plans import charclass_queries

ENGINES = [("posix", "p", "posix", "groups", True, None), ("ecma", "e", "ecma", "full", True, None),
           ("jvm", "j", "jvm", "groups", True, None)]
CLASSES = [("[0-9]", "[0-9]"), ("[a-cx]", "[a-cx]"), ("[ab]", "[a-b]"),
           ("[0-9A-Fa-f]", "[0-9A-Fa-f]"), ("ab", "[]"), ("(", "[]"), ("[\\^\\-]", "[\\-\\^]")]


@pytest.fixture(scope="module")
def engines(spark):
    return spark.createDataFrame(ENGINES, "engine_id string, label string, family string, "
                                          "shape string, runnable boolean, released_at timestamp")


def requests(spark, engine):
    now = dt.datetime(2026, 9, 1)
    rows = [(i, p, engine, "latin1", None, now) for i, (p, _) in enumerate(CLASSES)]
    rows.append((99, "[0-9]", "nope", "latin1", None, now))
    return spark.createDataFrame(rows, "request_id long, pattern string, engine_id string, "
                                       "domain string, probes long, requested_at timestamp")


@pytest.mark.parametrize("engine", ["posix", "ecma", "jvm"])
def test_whole_domain_classes(spark, engines, engine):
    known, unknown = cc.resolve_engines(requests(spark, engine), engines)
    rendered = {r["class_key"]: r["class"] for r in
                cc.render(cc.whole_domain_runs(known)).collect()}
    got = {r["request_id"]: rendered.get(r["class_key"], "[]") for r in known.collect()}
    assert got == {i: c for i, (_, c) in enumerate(CLASSES)}
    assert [r["request_id"] for r in unknown.collect()] == [99]


def test_runs_against_brute_force(spark):
    cps = [1, 2, 3, 5, 7, 8, 9, 200]
    df = spark.createDataFrame([("k", c, c) for c in cps], "class_key string, lo int, hi int")
    got = sorted((r["lo"], r["hi"]) for r in cc.merge_runs(df).collect())
    assert got == [(1, 3), (5, 5), (7, 9), (200, 200)]
    assert sum(h - lo + 1 for lo, h in got) == len(cps)


def test_sampled_is_subset_of_whole(spark, engines):
    now = dt.datetime(2026, 9, 1)
    rows = [(1, "[a-cx]", "posix", "unicode", 20000, now), (2, "[^a]", "ecma", "latin1", 2000, now)]
    req = spark.createDataFrame(rows, "request_id long, pattern string, engine_id string, "
                                      "domain string, probes long, requested_at timestamp")
    known, _ = cc.resolve_engines(req, engines)
    sampled = {(r["request_id"], r["cp"]) for r in
               cc.sampled_members(cc.sampled_probes(known)).collect()}
    assert {cp for rid, cp in sampled if rid == 1} <= {97, 98, 99, 120}
    latin = {cp for rid, cp in sampled if rid == 2}
    assert 97 not in latin and len(latin) == 254


def test_probes_are_drawn_by_many_tasks_and_never_joined(spark):
    known = spark.createDataFrame([(1, "[a-c]", "posix", "unicode", 300_000)], "request_id long, pattern string, "
                                  "family string, domain string, probes long").withColumn("class_key", F.lit("k"))
    probes = cc.sampled_probes(known)
    drawn_by = probes.select(F.spark_partition_id().alias("task")).distinct().count()
    assert probes.count() == 300_000 and drawn_by > 1
    members = cc.sampled_members(probes)
    assert "Join" not in members._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in members.collect()) == [(1, 97), (1, 98), (1, 99)]


def test_one_pattern_in_one_call(spark, small_dir):
    def one(*args, **named):
        return [tuple(r) for r in charclass_queries.class_of_pattern(spark, small_dir, *args, **named).collect()]

    assert one() == [("[0-9A-Fa-f]", "posix", "[0-9A-Fa-f]")]
    assert one("'|,\n", "ecma") == [("'|,\n", "ecma", "[']")]
    assert one("") == [("", "posix", "[]")] and one("(") == [("(", "posix", "[]")]
    assert one("[^\\x00-\\x{10FFFE}]", only_ascii=False)[0][2] in ("[\U0010ffff]", "[]")
    with pytest.raises(ValueError):
        one("a", "arex-13.0")


def test_characters_that_only_one_engine_accepts(spark):
    rows = [("p", "a", 1, 9), ("p", "b", 5, 12), ("q", "a", 1, 3), ("q", "b", 1, 3), ("r", "a", 65, 65)]
    runs = spark.createDataFrame([(p, "latin1", s, lo + 60, hi + 60) for p, s, lo, hi in rows],
                                 "pattern string, domain string, side string, lo int, hi int")
    got = {r.pattern: (r.only_a, r.only_b) for r in cc.engine_differences(runs).collect()}
    assert got == {"p": ("[=-@]", "[F-H]"), "r": ("[}]", "[]")}

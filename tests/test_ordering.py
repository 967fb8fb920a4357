"""Distributed ranks and running totals against a brute-force computation."""

import random

from regexmine.functions.ordering import rank_and_running_sums


def test_rank_and_running_sums(spark):
    rng = random.Random(7)
    rows = [(f"k{rng.randrange(50):02d}", i, rng.randrange(10)) for i in range(500)]
    df = spark.createDataFrame(rows, "a string, b long, x long")
    got = {(r["a"], r["b"]): (r["rank"], r["running_x"])
           for r in rank_and_running_sums(df, ["a", "b"], ["x"]).collect()}
    total = 0
    for rank, (a, b, x) in enumerate(sorted(rows), start=1):
        total += x
        assert got[(a, b)] == (rank, total)


def brute(rows):
    out, total, rank = {}, 0, 0
    for a, b, x in sorted(rows, key=lambda r: (r[0], r[1])):
        rank += 1
        total += x or 0
        out[(a, b)] = (rank, total)
    return out


def test_hot_key_and_null_values(spark):
    rng = random.Random(11)
    # A third of the rows share one leading key; some values are NULL.
    rows = [("hot" if i % 3 == 0 else f"k{rng.randrange(20):02d}", i,
             None if i % 7 == 0 else rng.randrange(-5, 10)) for i in range(900)]
    df = spark.createDataFrame(rows, "a string, b long, x long")
    got = {(r["a"], r["b"]): (r["rank"], r["running_x"])
           for r in rank_and_running_sums(df, ["a", "b"], ["x"]).collect()}
    assert got == brute(rows)


def test_more_partitions_than_rows_and_empty_input(spark):
    rows = [("a", 2, 5), ("a", 1, 1), ("b", 0, None)]
    df = spark.createDataFrame(rows, "a string, b long, x long")
    got = {(r["a"], r["b"]): (r["rank"], r["running_x"])
           for r in rank_and_running_sums(df, ["a", "b"], ["x"]).collect()}
    assert got == {("a", 1): (1, 1), ("a", 2): (2, 6), ("b", 0): (3, 6)}
    empty = spark.createDataFrame([], "a string, b long, x long")
    assert rank_and_running_sums(empty, ["a", "b"], ["x"]).count() == 0

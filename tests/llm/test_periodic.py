"""Periodic runs against a search through every period of every stretch."""

import random

import numpy as np

from regexmine.llm import periodic


def slow_runs(words, min_words=12):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(min_words, 2 * period):
                found.setdefault((i, j + period), period)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def made_texts():
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a " * 11, "a " * 12, "a b " * 6, "x " + "a\nb\tc " * 40 + "y",
             "É é " * 9, "a b " * 12]
    for letters in (1, 2, 2, 2, 3, 3, 5, 50):
        for size in (13, 40, 130, 400):
            texts.append(" ".join(rng.choice("abcdefghijklmnop"[:letters]) if letters < 17 else f"w{rng.randrange(50)}"
                                  for _ in range(size)))
    for period in (1, 2, 3, 5, 6, 7, 8, 14, 15, 16, 30, 31, 62, 63, 100):
        part = [f"v{rng.randrange(period + 3)}" for _ in range(period)]
        for times in (2, 2.5, 7):
            size = max(12, int(period * times))
            texts.append(" ".join([f"u{k}" for k in range(rng.randrange(9))] + [part[k % period] for k in range(size)]
                                  + ["end"]))
    return texts


def test_transform_gives_sums_of_squared_differences():
    rng = np.random.default_rng(2)
    for width, places in ((2, 6), (4, 8), (16, 32)):
        blocks = rng.integers(0, 900, (5, width)).astype(np.uint64)
        windows = rng.integers(0, 900, (5, width + places - 1)).astype(np.uint64)
        slow = [[sum((int(x) - int(y)) ** 2 for x, y in zip(b, w[t:t + width])) for t in range(places)]
                for b, w in zip(blocks, windows)]
        assert periodic.mismatch(blocks, windows).tolist() == slow


def test_runs_and_collapsed_texts_match_a_slow_search(spark):
    texts = made_texts()
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "b " * 20, "x"), (7, texts[7], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    out = periodic.periodic_runs(docs).collect()
    assert len(out) == len(rows)
    some = 0
    for row in out:
        words = ("b " * 20 if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        runs = slow_runs(words)
        some += len(runs)
        assert [tuple(r) for r in row.runs] == runs, row.doc_id
        cut = {i for a, n, q in runs for i in range(a + q, a + n)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in cut).decode()
        assert row.n_words == len(words)
    assert some > 60


def test_a_long_periodic_text_takes_few_steps():
    (n, runs, left), = periodic.texts_runs(["a b c " * 200_000])
    assert (n, runs, left) == (600_000, [(0, 600_000, 3)], "a b c")


def test_an_empty_table_has_no_runs(spark):
    assert periodic.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0

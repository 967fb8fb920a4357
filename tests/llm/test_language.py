"""Gradients against finite differences, and accuracy on documents that were held out."""

import os

import numpy as np

from regexmine.llm import language
from regexmine.llm.common import read

SCHEMA = "doc_id long, text string, lang string, score string"


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = language.Network(["a", "b", "c"])
    network.weights = [w.astype(np.float64) for w in network.weights]
    data = rng.integers(97, 102, (9, 4)).astype(np.uint8)
    labels = rng.integers(0, 3, 4)
    _, gradients = network.gradients(data, labels)
    for k, w in enumerate(network.weights):
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in w.shape)
            if k in (0, 2):
                at = (int(rng.integers(97, 102)), at[1])
            old = w[at]
            w[at] = old + 1e-2
            up = network.gradients(data, labels)[0]
            w[at] = old - 1e-2
            down = network.gradients(data, labels)[0]
            w[at] = old
            assert abs((up - down) / 2e-2 - gradients[k][at]) < 1e-3


def test_held_out_documents_are_recognised(spark, data_root):
    docs = read(spark, os.path.join(data_root, "sf0.01"), "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    got = language.identify(docs).collect()
    assert len(got) == len(truth)
    judged = [r.lang_pred == truth[r.doc_id] for r in got if r.held_out and truth[r.doc_id]]
    assert len(judged) > 100 and np.mean(judged) >= 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_letters_and_without_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "STEPS", 30)
    # Made-up texts of two alphabets.
    rows = [(i, "абв где " * 9 if i % 2 else "abc def " * 9, "xy"[i % 2], None) for i in range(40)]
    odd = [(100, None, "x", None), (101, "", "y", None), (102, " 12 ²!?\n", None, None),
           (None, "abc " * 50000, None, None), (1, rows[1][1], "y", None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    got = {r.doc_id: r for r in language.identify(docs).collect()}
    assert [got[i].lang_pred for i in (0, 1, None, 100, 101, 102)] == ["x", "y", "x"] + ["und"] * 3
    assert language.keep_identified(docs).count() == 42
    bare = docs.withColumn("lang", docs.score)
    assert {r.lang_pred for r in language.identify(bare).collect()} == {"und"}
    assert language.identify(docs.limit(0)).count() == 0

"""Context-tree weighting against a plain recursive version, and word counts against a counter."""

import math
from collections import Counter, defaultdict

import pytest

from regexmine.llm import likelihood
from regexmine.llm.common import read

DEPTH = likelihood.DEPTH


def symbols(text):
    line = b"\xff" * DEPTH + (text or "").encode().lower() + b"\xff"
    for i in range(DEPTH, len(line)):
        yield line[i - DEPTH:i][::-1], line[i]


def slow_scores(learned, texts):
    """log10 probability of every text; contexts are tuples of preceding bytes, the nearest first."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in learned:
        for context, byte in symbols(text):
            for bit in range(8):
                node, one = 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1
                for d in range(DEPTH + 1):
                    counts[context[:d], node][one] += 1
                    if d:
                        children[context[:d - 1], node].add((context[:d], node))

    memory = {}

    def coded(key):
        if key not in memory:
            a, b = counts[key]
            alone = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
            if len(key[0]) == DEPTH:
                memory[key] = alone, alone
            else:
                inside = sum(coded(c)[1] for c in children[key])
                high = max(alone, inside)
                memory[key] = alone, high + math.log((math.exp(alone - high) + math.exp(inside - high)) / 2)
        return memory[key]

    def chance(context, node, d):
        key = context[:d], node
        a, b = counts.get(key, (0, 0))
        q = (b + .5) / (a + b + 1)
        if d == DEPTH or sum(counts.get((context[:d + 1], node), (0, 0))) == 0:
            return q
        alone, mixed = coded(key)
        w = math.exp(alone - mixed) / 2
        return w * q + (1 - w) * chance(context, node, d + 1)

    out = []
    for text in texts:
        total = 0
        for context, byte in symbols(text):
            for bit in range(8):
                p = chance(context, 1 << bit | byte >> (8 - bit), 0)
                total += math.log10(p if byte >> (7 - bit) & 1 else 1 - p)
        out.append(total)
    return out


TEXTS = ["The cat sat on the mat. The cat sat.", "the dog\tsat on the log", None, "", " \n ", "Été à la mer, été",
         "zzz", "the cat sat on the dog", "a" * 300, "The cat sat on the mat. The cat sat.", "the dog ate"]


@pytest.mark.parametrize("learn", [lambda k: k % 3 != 1, lambda k: False])
def test_scores_match_a_recursive_tree_and_a_counter(spark, learn):
    rows = [(k, t, learn(k) or None, "x") for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score string")
    got = {r.doc_id: r for r in likelihood.score_texts(docs).collect()}
    assert len(got) == len(TEXTS)
    learned = [t for k, t in enumerate(TEXTS) if learn(k)]
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    counts = Counter(w for t in learned for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for k, (text, score) in enumerate(zip(TEXTS, slow_scores(learned, TEXTS))):
        row, words = got[k], tokens(text)
        assert row.score == pytest.approx(score, rel=1e-8)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in words))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert row.learn == bool(learn(k))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, learn boolean")
    assert likelihood.score_texts(docs).count() == 0


def test_held_out_text_is_coded_better_than_its_shuffled_letters(spark, medium_dir):
    docs = read(spark, medium_dir, "documents").where("length(text) > 200").selectExpr("doc_id", "text", "doc_id % 5 > 0 learn")
    mixed = docs.where("not learn").selectExpr("-doc_id - 1", "array_join(shuffle(split(text, '')), '')", "learn")
    scores = likelihood.score_texts(docs.union(mixed)).where("not learn")
    own, shuffled = (scores.where(c).selectExpr("avg(bits_per_byte)").first()[0] for c in ("doc_id >= 0", "doc_id < 0"))
    assert own < 2.6 < 4 < shuffled

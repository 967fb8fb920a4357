"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from regexmine.llm import variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def slow_variants(texts):
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t or "")) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def edited(word, rng):
    at = rng.randrange(len(word) + 1)
    new = rng.choice("abé")
    return rng.choice([word[:at] + new + word[at:], word[:at] + word[at + 1:], word[:at] + new + word[at + 1:]])


def test_variants_match_a_comparison_of_every_pair(spark):
    rng = random.Random(4)
    texts = [None, "", "12 !", "short word", "Ärgernis ärgernis ÄRGERNIS Ärgernis"]
    for _ in range(25):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(7, 12)))
        once = edited(word, rng)
        texts += [f"{word}, {word.upper()}" for _ in range(rng.choice([1, 20, 150]))]
        texts += [f"{once}-{once} {edited(once, rng)}" for _ in range(rng.choice([1, 9]))]
    texts += ["aaaaaaaa aaaaaaa aaaaaaaaa aaaaaaab"] * 3
    texts += ["".join(rng.choice("ab") for _ in range(rng.randint(7, 9))) for _ in range(400)]
    # A chain of forms, each ten times as frequent as the one before.
    texts += ["wonderfull"] * 2 + ["wonderfuls"] * 2 + ["wonderful"] * 20 + ["wonderfu"] * 200 + ["wonder"] * 9
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, extra int")
    got = variants.group_variants(variants.words_of(docs, "extra")).collect()
    expected = slow_variants(texts)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.root for r in got if r.word.startswith("wonder")} == {"wonderfu"}
    assert sum(r.n_near > 2 for r in got) > 20


def test_no_words_give_no_rows(spark):
    for rows in ([], [(None,), ("a b c",)]):
        words = variants.words_of(spark.createDataFrame(rows, "text string"))
        assert variants.group_variants(words).count() == 0

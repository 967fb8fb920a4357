"""The likeliest states against all sequences, and roles of made-up chats held out of training."""

import itertools
import random

import numpy as np

from regexmine.llm import transcripts as tr

SCHEMA = "transcript_id string, text string, turns array<struct<role:string,text:string>>, role string"


def test_best_states_equal_a_search_of_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(10):
        model = [np.log(rng.random(s)) for s in ((6,), (6, 6), (6, tr.N_SYMBOLS))]
        symbols = rng.integers(0, tr.N_SYMBOLS, 4)
        score = lambda s: (model[0][s[0]] + sum(model[1][a, b] for a, b in zip(s, s[1:]))
                           + sum(model[2][a, b] for a, b in zip(s, symbols)))
        assert tuple(tr.best_states(symbols, model)) == max(itertools.product(range(6), repeat=4), key=score)


def made_chat(rng):
    """A made-up chat with one turn in ten unmarked."""
    names = rng.choice([("System: ", "User: ", "Assistant: "), ("[context] ", "Q: ", "A: ")])
    out = [("system", names[0] + "be kind.")] if rng.random() < 0.5 else []
    words = lambda n: " ".join("w" * rng.randint(1, 9) for _ in range(n))
    for _ in range(rng.randint(1, 6)):
        for role, name, lines, n in (("user", names[1], 1, 8), ("assistant", names[2], 4, 50)):
            text = "\n".join(words(rng.randint(2, n)) for _ in range(rng.randint(1, lines)))
            out.append((role, (name if rng.random() < 0.9 else "") + text + ("?" if role == "user" else "")))
    return out


def test_roles_of_held_out_chats(spark):
    rng = random.Random(2)
    chats = [made_chat(rng) for _ in range(400)]
    rows = [(str(i), "\n".join(t for _, t in c), c, None) for i, c in enumerate(chats)]
    model = tr.fit(spark.createDataFrame(rows[:200] + [(None, None, None, None), ("e", "", [], "")], SCHEMA))
    got = tr.parse(spark.createDataFrame(rows[200:], SCHEMA), model).collect()
    found = {}
    for r in sorted(got, key=lambda r: r.turn):
        found.setdefault(int(r.transcript_id), []).append(r.role)
        assert r.rendered == f"<|{r.role}|>\n{r.text}\n<|end|>"
    right = [found[i] == [role for role, _ in chats[i]] for i in range(200, 400)]
    assert np.mean(right) > 0.75


def test_odd_transcripts(spark):
    docs = spark.createDataFrame([(None, "User: hi\n\nBot: yes\nmore", None, None), ("2", None, None, None),
                                  ("3", " \n", None, ""), ("4", "x" * 200_000 + "\n" * 20_000, None, "")], SCHEMA)
    chats = [[("user", "User: hi\n"), ("assistant", "Bot: yes\nmore")]] * 50
    model = tr.fit(spark.createDataFrame([("a", "", c, "") for c in chats], SCHEMA))
    got = [(r.role, r.text) for r in tr.parse(docs, model).collect() if r.transcript_id is None]
    assert got == [("user", "hi"), ("assistant", "yes\nmore")]
    assert tr.parse(docs.where("transcript_id in ('2', '3')"), model).count() == 0
    assert tr.parse(docs.limit(0), tr.fit(docs.limit(0))).count() == 0

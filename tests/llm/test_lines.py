"""Removed runs against a search for every repeated run, on texts built from few lines."""

import random

from regexmine.llm import lines

SCHEMA = "doc_id long, text string, n_chars long, place string"


def repeats(texts):
    """Runs [(document, number, words)] of 50 words or more that stood earlier."""
    flat = {d: [(i, x.strip(), len(x.split())) for i, x in enumerate((t or "").split("\n")) if x.split()]
            for d, t in texts.items()}
    found = []
    for d, later in flat.items():
        for e, earlier in flat.items():
            if e > d:
                continue
            for shift in range(1 if e == d else -len(earlier), len(later)):
                run = []
                for i in range(max(0, shift), len(later) + 1):
                    if (i < len(later) and i - shift < len(earlier)
                            and later[i][1] == earlier[i - shift][1]):
                        run.append(later[i])
                        continue
                    if sum(x[2] for x in run) >= 50:
                        found.append([(d, x[0], x[2]) for x in run])
                    run = []
    return found


def made_texts():
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = [line(rng.choice([3, 10, 20, 60])) for _ in range(40)]
    texts = {}
    for d in range(50):
        parts = []
        for _ in range(rng.randint(1, 6)):
            if rng.random() < 0.6:
                at = rng.randrange(len(shared))
                parts += shared[at:at + rng.randint(1, 8)]
            else:
                parts.append(line(rng.randint(1, 30)))
            parts += [""] * rng.randint(0, 1)
        texts[d] = "\n".join(parts)
    return texts


def test_only_repeats_go_and_no_run_of_fifty_words_stays(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(d, t, len(t), "x") for d, t in texts.items()], SCHEMA)
    got = {(r.key_id, n) for r in lines.repeated_runs(docs).collect() for n in range(r.first, r.last + 1)}
    expected = repeats(texts)
    blank = {(d, i) for d, t in texts.items() for i, x in enumerate(t.split("\n")) if not x.strip()}
    assert got - blank <= {x[:2] for run in expected for x in run}
    assert len(got) > 200
    for run in expected:
        left = 0
        for d, number, words in run:
            left = 0 if (d, number) in got else left + words
            assert left < 50


def test_every_repeated_line_goes_after_partial_copies(spark):
    """Earlier documents hold 45 words of a passage each, or the whole; no partner hides another."""
    passage = [" ".join(f"p{i}x{j}" for j in range(5)) for i in range(20)]
    texts = {i: "\n".join([f"own{i}", *passage[i:i + 9], f"end{i}"]) for i in range(12)}
    texts |= {20: "\n".join(passage), 21: "\n".join(["new", *passage, "last"])}
    texts |= {100 + d: t for d, t in made_texts().items()}
    docs = spark.createDataFrame([(d, t, len(t), "x") for d, t in texts.items()], SCHEMA)
    got = {(r.key_id, n) for r in lines.repeated_runs(docs).collect() for n in range(r.first, r.last + 1)}
    filled = {(d, i) for d, t in texts.items() for i, x in enumerate(t.split("\n")) if x.strip()}
    assert got & filled == {x[:2] for run in repeats(texts) for x in run}
    assert {n for d, n in got if d == 21} == set(range(1, 21))


def test_few_lines_are_selected_and_shared_runs_always_share_one(spark):
    rng = random.Random(7)
    passage = [f"p{rng.random()} a b c d" for _ in range(11)]
    texts = {d: "\n".join([f"u{rng.random()} x y z" for _ in range(60)] + passage * (d < 2)
                          + [f"v{rng.random()} x y z" for _ in range(60)]) for d in range(6)}
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in texts.items()], SCHEMA)
    windows = lines._windows(lines._line_hashes(docs)).cache()
    assert windows.select("place").distinct().count() < sum(t.count("\n") for t in texts.values()) / 3
    shared = lines._shared(windows).select("key_id", "first", "last").collect()
    assert {r.key_id for r in shared} == {0, 1}
    assert all(any(r.key_id == d and r.first >= 60 and r.last <= 70 for r in shared) for d in (0, 1))
    assert len(shared) < windows.count() / 5


def test_each_passage_stays_once(spark):
    passage = " ".join(f"p{i}" for i in range(55))
    long = "\n".join(f"a{i} b{i} c{i} d{i} e{i}" for i in range(30))
    rows = [(1, "first own line\n" + passage, None, "a"), (2, passage + "\nsecond own line", 5, "b"),
            (3, long, 0, "c"), (4, "x\n" + long.replace("\n", " \n\n") + "\ny", 0, "d"),
            (5, (passage[:-1] + "!\n") * 3, 0, "e"), (6, "short\nshort", 11, "f"), (7, "short", 5, "g"),
            (8, None, None, None), (9, "", 0, None), (6, "short\nshort", 11, "f"),
            (None, passage + "\nz", 0, "h"), (10, passage, 0, "i")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = lines.remove_repeated_lines(docs, "removed")
    assert got.columns == [*docs.columns, "removed"]
    text = {r.doc_id: (r.text, r.n_chars, r.removed) for r in got.collect()}
    assert got.count() == len(rows)
    assert text == {
        1: (rows[0][1], None, 0), 2: ("second own line", 15, 1), 3: (long, 0, 0), 4: ("x\ny", 3, 59),
        5: (passage[:-1] + "!\n", 57 * 4 - 2 and len(passage) + 1, 2), 6: ("short\nshort", 11, 0),
        7: ("short", 5, 0), 8: (None, None, 0), 9: ("", 0, 0), None: ("z", 1, 1), 10: ("", 0, 1)}


def test_no_python_and_no_text_before_the_last_join(spark):
    docs = spark.createDataFrame([(1, "a", 1, "x")], SCHEMA)
    plan = lines.remove_repeated_lines(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0

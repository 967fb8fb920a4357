"""Licence notices on texts with known answers, and base phrases against a plain search."""

import random
import re

from regexmine.llm import licenses

SCHEMA = "doc_id long, text string, labels string"


def slow_base(text):
    text = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = sorted((i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
            ",".join(sorted({x[1] for x in found})))


def test_base_phrases_equal_a_plain_search(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "BY", "General", "public", "License", "all", "rights", "reserved", "é", "x9", "ccby"]
    texts = [None, "", "...", "CC-BY", "all rights reserved. " * 4000, "General\nPublic–License"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randint(0, 60)))
              for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in licenses.scan(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == slow_base(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


def test_notices_and_overlaps(spark):
    known = {
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "the gnu lesser general public license v2.1 applies": "gpl,lgpl",
        "Copyright (c) 2019 Somebody. All rights reserved.": "copyright,reserved",
        "Wir gehen mit der Lizenz 3 Schritte": "", "A public license to drive": "",
        "BSD 3-Clause and the Unlicense license": "bsd,unlicense"}
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(known)] * 2, SCHEMA)
    got = licenses.scan(docs).collect()
    assert len(got) == 2 * len(known)
    assert {list(known)[r.doc_id]: r.labels for r in got} == known
    apache = next(r for r in got if r.doc_id == 1)
    assert [d[:] for d in apache.detections] == [("apache", 0, 8, 0)] and apache.score == 1.0


def test_rules_are_many_and_run_without_python(spark):
    assert len({r[2] for r in licenses.rules()}) >= 200
    df = licenses.scan(spark.createDataFrame([], SCHEMA))
    assert df.count() == 0
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()


def test_a_notice_of_every_rule_is_found(spark):
    """Each name in each form, as the whole text; and no rule's match is passed over."""
    versions = ["0", "1", "2", "1 0", "1 1", "2 clause"]
    notices = []
    for label, (names, version) in licenses.FAMILIES.items():
        number = next(v for v in versions if re.fullmatch(version, v)).replace(" ", ".")
        for name in names:
            plain = re.sub(r"\(\?:(\w+)\)\?", r"\1", name).replace(" ?", "-")
            notices += [(label, text) for text in (
                f"Released under the {plain}.", f"{plain.upper()} {number}", f"{plain} license",
                f"Provided under the terms of the {plain} licence, version {number}")]
    notices += [("public-domain", "Placed in the public domain"), ("copyright", "Copyright 2001"),
                ("reserved", "Tous droits réservés"), ("no-ai", "may not be used to train"),
                ("copyright", "Copyright (c) Acme Corp")]
    for label, pattern, _ in licenses.OTHER:
        plain = re.sub(r"\(\?:([^|)]*)[^)]*\)\??", r"\1", pattern).replace("[0-9]{2}", "99")
        assert re.fullmatch(pattern, plain)
        notices.append((label, plain))
    docs = spark.createDataFrame([(i, t, None) for i, (_, t) in enumerate(notices)], SCHEMA)
    got = {r.doc_id: r.labels.split(",") for r in licenses.scan(docs).collect()}
    assert [n for i, n in enumerate(notices) if n[0] not in got[i]] == []


def test_the_longest_notice_is_found_whole(spark):
    notice = ("licensed to you under the terms of the creative commons attribution noncommercial "
              "share alike license version 4 0")
    r = licenses.scan(spark.createDataFrame([(1, notice, None)], SCHEMA)).first()
    assert [d[:] for d in r.detections] == [("cc-by-nc-sa", 0, len(notice.split()), 0)] and r.score == 1.0

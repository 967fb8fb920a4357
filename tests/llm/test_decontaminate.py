"""Planted benchmark passages, exact and with replaced words, and texts without any."""

import pickle
import random

from regexmine.llm import decontaminate as dc

DOCS = "doc_id long, text string, item_id string"


def made(seed, n_items=30):
    rng = random.Random(seed)
    vocabulary = [f"t{i}" for i in range(400)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [prose(rng.randint(14, 50)) for _ in range(n_items)]
    return rng, prose, items


def brute(doc, item, min_words=13, similarity=0.8):
    """Whether some aligned stretch has enough words and enough equal ones."""
    for shift in range(-len(item), len(doc)):
        same = [doc[i] == item[i - shift]
                for i in range(max(0, shift), min(len(doc), shift + len(item)))]
        need = min(min_words, len(item))
        for a in range(len(same)):
            for b in range(a + need, len(same) + 1):
                if sum(same[a:b]) >= similarity * (b - a):
                    return True
    return False


def test_finds_what_a_comparison_of_all_alignments_finds(spark):
    rng, prose, items = made(3)
    docs, expected = [], set()
    for d in range(60):
        words = prose(rng.randint(0, 60))
        if d % 2:
            item = rng.randrange(len(items))
            copy = [w if rng.random() > 0.1 else "other" for w in items[item]]
            words = words + copy + prose(rng.randint(0, 30))
        docs.append((d, ", ".join(words).title(), "x"))
        expected |= {(d, i) for i, item in enumerate(items) if brute(words, item)}
    got = dc.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= expected
    assert len(found) >= 0.95 * len(expected) > 20
    assert all(r.n_equal >= 0.8 * r.n_words for r in got)


def test_documents_with_leaks_go_and_others_stay_whole(spark):
    _, prose, items = made(4)
    clean = " ".join(prose(80))
    docs = spark.createDataFrame(
        [(1, clean, "a"), (2, clean + " " + " ".join(items[0]), "b"), (3, None, None), (4, "", "d"),
         (None, " ".join(items[1]).upper(), "e"), (1, clean, "a")], DOCS)
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, "short one"), (0, None)],
        "item_id long, text string")
    kept = dc.drop_leaks(docs, benchmark)
    assert kept.schema == docs.schema
    assert sorted(map(str, kept.collect())) == sorted(
        map(str, docs.where("item_id is null or item_id in ('a', 'd')").collect()))
    empty = benchmark.limit(0)
    assert dc.find_leaks(docs, empty).count() == 0 and dc.drop_leaks(docs, empty).count() == 6
    assert dc.find_leaks(docs.limit(0), benchmark).count() == 0


def test_benchmark_blocks_give_the_same_matches(spark, monkeypatch):
    _, prose, items = made(6)
    docs = spark.createDataFrame([(i, " ".join(w), "") for i, w in enumerate(items)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)],
                                      "item_id long, text string")
    whole = sorted(dc.find_leaks(docs, benchmark).collect())
    monkeypatch.setattr(dc, "BLOCK_CHARS", 1000)
    assert sorted(dc.find_leaks(docs, benchmark).collect()) == whole
    assert {(r.doc_id, r.item_id) for r in whole} >= {(i, i) for i in range(len(items))}


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "So, who wrote the Origin of Species? Nobody knows.", "x"),
                                  (2, "who wrote the origin of all species", "x"), (3, "Of Species", "x")], DOCS)
    benchmark = spark.createDataFrame([(5, "Who wrote the origin of species"), (6, "nobody knows"), (7, "")],
                                      "item_id long, text string")
    assert [tuple(r) for r in dc.find_leaks(docs, benchmark).collect()] == [(1, 5, 1, 6, 6)]


def test_broadcast_items_need_no_library_to_read(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h")], "item_id long, text string")
    block, = dc._blocks(benchmark, 13, 0.8)
    assert b"regexmine" not in pickle.dumps(block.value)

"""SimHash links and components against a comparison of every pair."""

import random

import pytest
import xxhash

from regexmine.llm import simhash
from regexmine.llm.components import connected_components

SCHEMA = "doc_id long, text string, fp string"


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "")
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = ([" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
                or [" ".join(words)])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, fps, radius):
    group = {i: {i} for i in ids}
    for i in ids:
        for j in ids:
            if group[i] is not group[j] and (fps[i] ^ fps[j]).bit_count() <= radius:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    return {i: min(group[i]) for i in ids}


def made_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one", "Été ÉTÉ and more words here"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(60, 400))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + texts[:8]


def test_components_equal_a_comparison_of_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    fps = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == fps
    expected = slow_components(list(fps), fps, 4)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 12


@pytest.mark.parametrize("tree_size", [3, 4096])
def test_links_connect_all_fingerprints_within_the_radius(spark, tree_size):
    rng = random.Random(9)
    fps = set()
    for _ in range(8):
        base = rng.getrandbits(64)
        for _ in range(25):
            fps.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    fps = sorted(fps)
    rows = [(f - (1 << 64) if f >> 63 else f,) for f in fps]
    edges = simhash.near_links(spark.createDataFrame(rows, "fp long"), tree_size=tree_size)
    roots = {r.node & (1 << 64) - 1: r.root for r in connected_components(edges).collect()}
    expected = slow_components(range(len(fps)), fps, 4)
    groups, got = {}, {}
    for i, f in enumerate(fps):
        groups.setdefault(expected[i], set()).add(f)
        got.setdefault(roots.get(f, f"alone {f}"), set()).add(f)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, got.values()))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (9, 8)]
    edges += [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.root
           for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert got == expected | {200: 200, 201: 200, 202: 200}


def test_empty_tables_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "a b", "x"), (3, "a b", "y"), (None, "zz", "")], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("3", "3"), ("None", "3"), ("None", "None")]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    base = " ".join(f"word{i}" for i in range(200))
    clean = " ".join(f"other{i}" for i in range(200))
    rows = [(1, base), (2, base + " more"), (2, clean), (3, clean + " x"), (4, "own text"), (4, "own text"),
            (None, base), (None, "lost and alone")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(1, base), (2, clean), (4, "own text"), (None, "lost and alone")], key=str)

"""Token ids against the reference tokenizer, and packings checked token by token."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from regexmine.llm import packing

SCHEMA = "doc_id long, text string, length string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_texts():
    rng = random.Random(8)
    parts = ["the", "word", "Ünï", "it's", "42", "²x", "😀", "a,b", "\n", "\n\n", "\t", " ", "", " ",
             "<|endoftext|>", "don't!", "\x1c", "　", "é"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [" ".join(rng.choice(parts[:8]) for _ in range(n)) for n in (300, 900, 5000)]
    return texts + ["", " ", "  ", "a ", " a", "x" * 3000]


def test_ids_equal_the_reference_tokenizer(tokenizer):
    with open(packing.vocabulary_file(), "rb") as f:
        encode = packing.encoder(f.read())
    for text in made_texts():
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_has_one_place(spark, tokenizer):
    texts = dict(enumerate(made_texts() + [None]))
    rows = [(i, t, "x") for i, t in texts.items()]
    got = packing.pack(spark.createDataFrame(rows, SCHEMA), packing.vocabulary_file()).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == 1024 or k == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids) and (len(pieces[i]) == 1 or len(ids) > 1024)
        total += at
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-total // 1024) + 1


def test_matching_groups_equals_best_fit_one_by_one():
    rng = random.Random(1)
    for _ in range(30):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(0, 300))]
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = defaultdict(int)
        for length, a, b, first, each, base in packing.match_groups(counts, 60):
            for r in range(a, b + 1):
                used[first + (r - a) // each] += length
        gaps = []
        for n in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= n]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 60) - n)
        assert sorted(used.values()) == sorted(60 - g for g in gaps)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", ""), (1, "a b", ""), (None, None, None)], SCHEMA)
    got = packing.pack(docs, packing.vocabulary_file()).collect()
    assert sorted(r.offset for r in got) == [0, 3, 6] or len({(r.sequence_id, r.offset) for r in got}) == 3
    assert packing.pack(docs.limit(0), packing.vocabulary_file()).count() == 0

"""Find benchmark passages in training text with spaced seeds.

A seed is a hash of the words under a fixed mask; the mask ignores the words at its
other positions, so a copied passage keeps some seeds when words in it were replaced.
Seeds of the benchmark are joined with those of every document, and around each hit the
two texts are compared word by word along the hit's alignment.
"""

from __future__ import annotations

import math
import sys
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.llm.common import read

# Positions that each mask keeps; the positions between them are ignored.
MASKS = ((0, 1, 2, 4, 6), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 2, 3, 4))
SPAN = 7
# Items too short for the masks count if all their words stand in a text as they are; one or two
# words are no passage.
SHORT_WORDS = 3
# An overlap counts from this many words on (or the whole item, if that is shorter) ...
MIN_WORDS = 13
# ... and if at least this share of its words is equal.
SIMILARITY = 0.8
# Characters of benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 8_000_000

MATCHES = "doc_id long, item_id long, first_word long, n_words long, n_equal long"

# Lower-cases A-Z and turns ASCII punctuation into spaces; other bytes stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128
             else 32 for c in range(256))

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def seeds(ids: np.ndarray, mask: tuple[int, ...], at: np.ndarray) -> np.ndarray:
    """Hashes of the word ids under ``mask`` at the positions ``at``."""
    out = np.zeros(len(at), np.uint64)
    for place in mask:
        out ^= ids[at + place]
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Items:
    """One block of benchmark items with its word ids and sorted seeds."""

    def __init__(self, rows, min_words: int, similarity: float):
        self.min_words, self.similarity = min_words, similarity
        self.names, self.ids, self.vocabulary = [], [], {}
        for name, text in rows:
            words = words_of(text)
            if len(words) >= SHORT_WORDS:
                self.names.append(name)
                self.ids.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1)
                                          for w in words], np.uint64))
        self.tables, self.short = [], {}
        for k, own in enumerate(self.ids):
            if len(own) < SPAN:
                self.short.setdefault(len(own), {}).setdefault(tuple(own.tolist()), []).append(k)
        for mask in MASKS:
            found = [seeds(i, mask, np.arange(max(0, len(i) - SPAN + 1))) for i in self.ids] or [np.zeros(0, np.uint64)]
            hashes = np.concatenate(found)
            order = np.argsort(hashes, kind="stable")
            owner = np.repeat(np.arange(len(self.ids)), [len(f) for f in found][:len(self.ids)])
            place = np.concatenate([np.arange(len(f)) for f in found])
            self.tables.append((hashes[order], owner[order], place[order]))

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item, first word, words, equal words) of the longest overlap with each item."""
        words = words_of(text)
        if len(words) < SHORT_WORDS or not self.ids:
            return []
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        whole = self._short_items(ids)
        if len(words) < SPAN:
            return whole
        hits, known, n = set(), ids > 0, len(ids) - SPAN + 1
        for mask, (hashes, owner, place) in zip(MASKS, self.tables):
            # A word that no item has can't stand under the mask of a shared seed.
            every = known[mask[0]:mask[0] + n].copy()
            for p in mask[1:]:
                every &= known[p:p + n]
            at = every.nonzero()[0]
            wanted = seeds(ids, mask, at)
            low = hashes.searchsorted(wanted)
            high = hashes.searchsorted(wanted, "right")
            for k in (high > low).nonzero()[0]:
                hits.update((int(owner[j]), int(at[k] - place[j])) for j in range(low[k], high[k]))
        best = {}
        for item, shift in hits:
            first, size, equal = self._overlap(ids, self.ids[item], shift)
            if size >= min(self.min_words, len(self.ids[item])):
                best[item] = max(best.get(item, (0, 0, 0)), (size, -first, equal))
        return sorted(whole + [(i, -first, size, equal) for i, (size, first, equal) in best.items()])

    def _short_items(self, ids: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The first place of every item of fewer than SPAN words."""
        found = {}
        for size, items in self.short.items():
            known = np.convolve(ids > 0, np.ones(size, np.int64), "valid") if len(ids) >= size else ids[:0]
            for at in (known == size).nonzero()[0].tolist():
                for item in items.get(tuple(ids[at:at + size].tolist()), ()):
                    found.setdefault(item, (item, at, size, size))
        return list(found.values())

    def _overlap(self, ids, item, shift):
        """(first word, words, equal words) of the longest stretch on one alignment whose
        share of equal words reaches the similarity."""
        a, b = max(0, shift), min(len(ids), shift + len(item))
        equal = np.concatenate([[0], np.cumsum(ids[a:b] == item[a - shift:b - shift])])
        # A stretch reaches the share if this sum doesn't fall from its start to its end.
        surplus = equal - self.similarity * np.arange(len(equal)) + 1e-9 * np.arange(len(equal))
        start = np.searchsorted(-np.minimum.accumulate(surplus), -surplus)
        end = int(np.argmax(np.arange(len(equal)) - start))
        return a + int(start[end]), end - int(start[end]), int(equal[end] - equal[start[end]])


def _blocks(benchmark: DataFrame, min_words: int, similarity: float):
    """The benchmark in parts of bounded size, so that what tasks receive never grows with it."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = math.ceil(size / BLOCK_CHARS)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k).collect()
        # Plain arrays: executors don't need this library to read them.
        yield benchmark.sparkSession.sparkContext.broadcast(
            vars(Items(sorted(map(tuple, rows), key=str), min_words, similarity)))


def _items(block) -> Items:
    """The items of a broadcast block."""
    items = Items.__new__(Items)
    vars(items).update(block.value)
    return items


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that overlap.

    ``first_word`` (from 0), ``n_words`` and ``n_equal`` describe the longest overlap in
    the document's words. Case and punctuation don't count. NULL and empty texts never
    match; an item of three to six words counts if it stands there word for word, a shorter
    one never; a repeated document or item reports each of its rows once per distinct item.
    """

    def search(block):
        def run(batches):
            items = _items(block)
            for batch in batches:
                rows = [(d, items.names[i], *rest)
                        for d, t in zip(batch.column(0).to_pylist(), batch.column(1))
                        for i, *rest in items.matches(t.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
        return run

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = [texts.mapInArrow(search(b), MATCHES) for b in _blocks(benchmark, min_words, similarity)]
    return (reduce(DataFrame.unionAll, parts) if parts
            else docs.sparkSession.createDataFrame([], MATCHES))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
               similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that overlap a benchmark item; one pass, no shuffle."""

    def keep(block, at):
        def run(batches):
            items = _items(block)
            for batch in batches:
                yield batch.filter(pa.array([not items.matches(t.as_py())
                                             for t in batch.column(at)], pa.bool_()))
        return run

    for block in _blocks(benchmark, min_words, similarity):
        docs = docs.mapInArrow(keep(block, docs.columns.index("text")), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

"""Group spelling variants: words that differ by one letter from a far more frequent one.

A bit-sliced index holds, for every position and letter, the set of words that have that letter
there, as one long integer with a bit per word. Reading a word letter by letter, a few whole-set
operations keep track of all indexed words that agree with it so far, and of those that differ by
one replaced, missing or additional letter; the latter are looked up at shifted positions.

Comparing every word with the whole vocabulary would grow with its square. A single edit lies in
one quarter of the shorter word, so the other three quarters agree: words are dealt by these, and
each shard gets an index of its own.
"""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regexmine.llm.common import ascii_lower
from regexmine.session import work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 7
MIN_COUNT = 2
# A variant's form is at least this many times as frequent.
RATIO = 10
QUARTERS = 4

NEAR = "word string, n_near long, best_n long, best string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def words_of(docs: DataFrame, *keep: str) -> DataFrame:
    """A row for every run of Latin letters in the texts of ``docs``: the columns ``keep``, and word.

    Only A-Z are lower-cased.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word"))


class Index:
    """Position index of one shard. Bit k stands for the k-th word."""

    def __init__(self, words: list[str]):
        self.words, self.at, self.sized = words, {}, {}
        for k, word in enumerate(words):
            bit = 1 << k
            self.sized[len(word)] = self.sized.get(len(word), 0) | bit
            for place in enumerate(word):
                self.at[place] = self.at.get(place, 0) | bit

    def near(self, word: str) -> int:
        """The set of words that differ from ``word`` by exactly one letter."""
        get = self.at.get
        same, replaced, shorter, longer = (1 << len(self.words)) - 1, 0, 0, 0
        for i, letter in enumerate(word):
            here = get((i, letter), 0)
            longer = (longer | same) & get((i + 1, letter), 0)
            shorter = shorter & get((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
        size = self.sized.get
        return (replaced & size(len(word), 0) | shorter & size(len(word) - 1, 0)
                | (longer | same) & size(len(word) + 1, 0))


def shard_matches(shorter: int, quarter: int, words: list[str], counts: list[int]):
    """(word, near words, their largest count, its word) within one shard.

    ``words`` come by falling count, so the lowest bit of a set is its most frequent word. A pair
    belongs to the shards of its shorter word's length; where its edit may lie in either of two
    neighbouring quarters, the first one reports it.
    """
    index = Index(words)
    tail = shorter - quarter * shorter // QUARTERS
    ends: dict[str, int] = {}
    for k, word in enumerate(words if quarter else ()):
        ends[word[-tail:]] = ends.get(word[-tail:], 0) | 1 << k
    for word in words:
        found = index.near(word)
        if len(word) > shorter:
            found &= index.sized.get(shorter, 0)
        if quarter:
            found &= ~ends[word[-tail:]]
        if found:
            best = (found & -found).bit_length() - 1
            yield word, found.bit_count(), counts[best], words[best]


def _match(batches):
    """Matches of all shards of a partition, whose rows come shard by shard."""

    def matched(key, words, counts):
        return shard_matches(key[1], key[2], words, counts) if len(words) > 1 else ()

    key, words, counts = None, [], []
    for batch in batches:
        rows = []
        columns = [c.to_pylist() for c in batch.columns]
        for shard, shorter, quarter, word, n in zip(*columns):
            if (shard, shorter, quarter) != key:
                rows += matched(key, words, counts)
                key, words, counts = (shard, shorter, quarter), [], []
            words.append(word)
            counts.append(n)
        yield _near_batch(rows)
    yield _near_batch(list(matched(key, words, counts)))


def _near_batch(rows) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                      names=["word", "n_near", "best_n", "best"])


def near_words(words: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n_near, form, form_n) for every word of ``words`` (word, n) that has a near one.

    ``form`` is the near word of largest count, the first in code-point order among equals.
    """

    def shard(shorter: Column, quarter: Column) -> Column:
        cut = lambda k: F.floor(k * shorter / QUARTERS).cast("int")
        return F.xxhash64(F.left("word", cut(quarter)), F.right("word", shorter - cut(quarter + 1)))

    places = F.flatten(F.transform(
        F.filter(F.array(F.length("word"), F.length("word") - 1), lambda s: s >= min_length),
        lambda s: F.transform(F.sequence(F.lit(0), F.lit(QUARTERS - 1)), lambda q: F.struct(
            shard(s, q).alias("shard"), s.alias("shorter"), q.alias("quarter")))))
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (words.select(F.explode(places).alias("place"), "word", "n").select("place.*", "word", "n")
             .repartition(n, "shard").sortWithinPartitions("shard", "shorter", "quarter", F.desc("n"), "word")
             .mapInArrow(_match, NEAR))
    best = F.min(F.struct((-F.col("best_n")).alias("back"), "best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", F.col("b.best").alias("form"), (-F.col("b.back")).alias("form_n")))


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word that is long and frequent enough.

    ``words`` has one row for each occurrence, as ``words_of`` gives them. ``form`` is the most
    frequent near word if it is ``ratio`` times as frequent as the word itself, else NULL; ``root``
    is the last of the forms that follow from a word. NULLs and further columns are ignored, and a
    table without words gives no rows.
    """
    work_dir(words.sparkSession)
    words = (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_count).checkpoint())
    strong = F.col("form_n") >= ratio * F.col("n")
    table = words.join(near_words(words, min_length), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("form")).alias("form"), F.when(strong, F.col("form_n")).alias("form_n")).checkpoint()
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio from form to form, so chains are short; each join doubles their reach.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, max(ratio, 2)))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

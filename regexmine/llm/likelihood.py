"""How likely texts are, by context-tree weighting over bytes and by plain word counts.

Every byte is coded as eight binary decisions. For each decision and each context of zero to DEPTH
preceding bytes, a Krichevsky-Trofimov estimator counts how it went in the training texts. A
context's weight against its longer ones follows from how well either would have coded those
texts; a byte's probability mixes the estimates of all depths by these weights.

Neither the tree nor the word counts have a bound, so no task holds them. Texts are dealt into
parts; each part sends the distinct contexts and words that it holds, the counts of all parts meet
by key, and each part gets back the values of its own keys.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regexmine.llm.common import read

# Preceding bytes that a context has at most. A key holds them, the nearest first, and the byte.
DEPTH = 4
# Depth from which subtrees are computed apart from each other; the nodes above have a fixed bound.
SPLIT = 2
# Stands before and after every text; UTF-8 never uses it.
EDGE = b"\xff"
GROUP_BYTES = 1 << 19
# Keys that a part gathers before it merges them.
GATHERED = 1 << 22
# A word's hash is the sum of random numbers for its bytes times powers of an odd number.
STEP = 0x9E3779B97F4A7C15
BYTE_HASHES = np.random.default_rng(12).integers(1, 1 << 64, 256, np.uint64, endpoint=False)
IS_WORD = np.array([b != 32 and not 9 <= b <= 13 and b != EDGE[0] for b in range(256)])

NODES = "tree int, nearest long, node long, zeros double, ones double, coded double"
TOP = "nearest long, node long, q0 double, w0 double, q1 double, w1 double, n1 double"
SCORES = ("doc_id long, learn boolean, n_bytes long, n_tokens long, n_known long, "
          "log_counts double, score double")

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.full(size, base, np.uint64))


def text_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all bytes and of all words, with their numbers in each text; the end counts as both.

    A byte's key holds the bytes before it, the nearest first, and itself. A word's key is negative
    and has 62 bits of its hash.
    """
    coded = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    n_bytes = np.array([len(t) + 1 for t in coded], np.int64)
    line = np.frombuffer(EDGE * DEPTH + (EDGE * (DEPTH + 1)).join(coded) + EDGE, np.uint8)
    ends = np.cumsum(n_bytes + DEPTH) - 1
    keep = np.ones(len(line), bool)
    for i in range(DEPTH):
        keep[ends - n_bytes - i] = False
    at = keep.nonzero()[0]
    keys = line[at].astype(np.int64)
    for back in range(1, DEPTH + 1):
        keys |= line[at - back].astype(np.int64) << 8 * (DEPTH + 1 - back)

    inside = IS_WORD[line]
    first, last = inside & ~np.roll(inside, 1), inside & ~np.roll(inside, -1)
    first[ends] = last[ends] = True
    starts, stops = first.nonzero()[0], last.nonzero()[0]
    size = 1 << len(line).bit_length()
    sums = np.cumsum(BYTE_HASHES[line] * powers(STEP, size)[:len(line)])
    hashes = (sums[stops] - sums[starts - 1]) * powers(pow(STEP, -1, 1 << 64), size)[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(STEP)
    words = -1 - (hashes >> np.uint64(2)).astype(np.int64)
    return keys, n_bytes, words, np.diff(np.searchsorted(starts, ends, "right"), prepend=0)


def _groups(sizes: list[int]):
    """Ranges of texts of about GROUP_BYTES."""
    start, held = 0, 0
    for k, size in enumerate(sizes):
        held += size
        if held >= GROUP_BYTES or k == len(sizes) - 1:
            yield start, k + 1
            start, held = k + 1, 0


def _sizes(text: pa.ChunkedArray) -> list[int]:
    return [0 if not x.is_valid else x.as_buffer().size for c in text.chunks for x in c]


def part_keys(table: pa.Table) -> pa.Table:
    """(part, key, n): each distinct key of a part and how often its training texts have it."""
    found, held = [(np.zeros(0, np.int64),) * 2], 0

    def merged():
        keys, counts = map(np.concatenate, zip(*found))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        return keys[first], np.add.reduceat(counts, first)

    for a, b in _groups(_sizes(table["text"])):
        learn = table["learn"][a:b].to_numpy()
        contexts, n_bytes, words, n_words = text_keys(table["text"][a:b].to_pylist())
        new = np.sort(np.concatenate([words << 1 | np.repeat(learn, n_words), contexts << 1 | np.repeat(learn, n_bytes)]))
        first = np.flatnonzero(np.append(True, new[1:] >> 1 != new[:-1] >> 1))
        found.append((new[first] >> 1, np.add.reduceat(new & 1, first)))
        held += len(first)
        if held > GATHERED:
            found, held = [merged()], 0
    keys, counts = merged()
    return pa.table({"part": np.full(len(keys), table["part"][0].as_py(), np.int32), "key": keys, "n": counts})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a shift to where it is exact to twelve digits."""
    shift = np.prod([x + k for k in range(8)], axis=0)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (
        1260 * x**5) - np.log(shift)


def estimator(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that the next decision is one, and log probability of all counted ones."""
    return ((ones + 0.5) / (zeros + ones + 1),
            _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi))


def weigh(alone: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A context's weight against its longer ones, and the log probability of their mixture."""
    mixed = np.logaddexp(alone, longer) - np.log(2)
    return np.exp(alone - np.log(2) - mixed), mixed


def decisions(keys: np.ndarray, counts: np.ndarray, bit: int) -> list[dict[str, np.ndarray]]:
    """The nodes that decide on one bit, from depth SPLIT to DEPTH.

    For each depth: ``of``, the node of every key, and each node's ``zeros``, ``ones``, chance
    ``q``, weight ``w`` and log probability ``coded``.
    """
    byte = keys & 255
    prefix, one = 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1
    levels = []
    for depth in range(SPLIT, DEPTH + 1):
        code = keys >> 8 * (DEPTH + 1 - depth) << 8 | prefix
        name, first, of = np.unique(code, return_index=True, return_inverse=True)
        count = lambda which: np.bincount(of, counts * which, len(name))
        levels.append({"of": of, "first": first, "name": name, "zeros": count(1 - one), "ones": count(one)})
    longer = None
    for level in reversed(levels):
        level["q"], alone = estimator(level["zeros"], level["ones"])
        if longer is None:
            level["w"], level["coded"] = np.ones(len(alone)), alone
        else:
            inside = np.bincount(level["of"][longer["first"]], longer["coded"], len(alone))
            level["w"], level["coded"] = weigh(alone, inside)
        longer = level
    return levels


def subtree_nodes(table: pa.Table) -> pa.Table:
    """Sums of the nodes at depth SPLIT, for each node above them, over the subtrees in ``table``."""
    keys, counts = table["key"].to_numpy(), table["n"].to_numpy()
    tops = [decisions(keys, counts, bit)[0] for bit in range(8)]
    names = np.concatenate([t["name"] for t in tops])
    above, of = np.unique(names >> 16 << 8 | names & 255, return_inverse=True)
    sums = {k: np.bincount(of, np.concatenate([t[k] for t in tops]), len(above)) for k in ("zeros", "ones", "coded")}
    tree = np.full(len(above), table["tree"][0].as_py(), np.int32)
    return pa.table({"tree": tree, "nearest": above >> 8, "node": above & 255} | sums)


def top_nodes(table: pa.Table) -> pa.Table:
    """Chances and weights at depths 0 and 1, from the sums of what lies below each node there."""
    node, zeros, ones = (table[k].to_numpy() for k in ("node", "zeros", "ones"))
    q1, alone = estimator(zeros, ones)
    w1, coded = weigh(alone, table["coded"].to_numpy())
    total = lambda x: np.bincount(node, x, 256)
    q0, alone = estimator(total(zeros), total(ones))
    w0, _ = weigh(alone, total(coded))
    return pa.table({"nearest": table["nearest"], "node": node, "q0": q0[node], "w0": w0[node], "q1": q1, "w1": w1,
                     "n1": zeros + ones})


def key_scores(keys_of: pa.Table, top: pa.Table) -> pa.Table:
    """(key, value): log10 of the mixed probability of each key's byte in its context.

    A context that no training text had says nothing; the next shorter one speaks for it.
    """
    keys, counts = keys_of["key"].to_numpy(), keys_of["n"].to_numpy()
    above = {k: np.zeros(1 << 16) for k in ("q0", "w0", "q1", "w1", "n1")}
    for k, values in above.items():
        values[top["nearest"].to_numpy() << 8 | top["node"].to_numpy()] = top[k].to_numpy()
    score = np.zeros(len(keys))
    for bit in range(8):
        levels = decisions(keys, counts, bit)
        node = levels[0]["name"][levels[0]["of"]]
        node = node >> 16 << 8 | node & 255
        chance, seen = None, np.zeros(len(keys), bool)
        steps = [(x["q"][x["of"]], x["w"][x["of"]], (x["zeros"] + x["ones"])[x["of"]] > 0) for x in reversed(levels)]
        steps += [(above["q1"][node], above["w1"][node], above["n1"][node] > 0), (above["q0"][node], above["w0"][node], True)]
        for q, w, known in steps:
            chance = q if chance is None else np.where(seen, w * q + (1 - w) * chance, q)
            seen = known
        score += np.log10(np.where(keys >> (7 - bit) & 1, chance, 1 - chance))
    return pa.table({"key": keys, "value": score})


def finder(keys: np.ndarray):
    """A function from known keys to their places in the sorted ``keys``, by a table of hashes."""
    bits = (8 * len(keys)).bit_length()
    slot = lambda k: k.view(np.uint64) * np.uint64(STEP) >> np.uint64(64 - bits)
    table = np.zeros(1 << bits, np.int32)
    table[slot(keys)] = np.arange(len(keys))

    def find(wanted):
        at = table[slot(wanted)]
        other = (keys[at] != wanted).nonzero()[0]
        at[other] = keys.searchsorted(wanted[other])
        return at

    return find


def part_scores(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of all texts of one part, from the values of its keys."""
    order = np.argsort(answers["key"].to_numpy())
    keys, values = answers["key"].to_numpy()[order], answers["value"].to_numpy()[order]
    find, out = finder(keys), []
    for a, b in _groups(_sizes(table["text"])):
        contexts, n_bytes, words, n_words = text_keys(table["text"][a:b].to_pylist())
        per_text = lambda x, n: np.add.reduceat(x, np.cumsum(n) - n)
        counts = values[find(words)]
        out.append((n_bytes - 1, n_words, per_text((counts > 0).astype(np.int64), n_words),
                    per_text(np.log10(counts + 0.5), n_words), per_text(values[find(contexts)], n_bytes)))
    names = ["n_bytes", "n_tokens", "n_known", "log_counts", "score"]
    return pa.table({"doc_id": table["doc_id"], "learn": table["learn"]} | dict(zip(names, map(np.concatenate, zip(*out)))))


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores for every row of ``docs`` (doc_id, text, learn), learned from those with ``learn``.

    ``score`` is the log10 probability of the text and its end by the context tree, A-Z
    lower-cased, and ``bits_per_byte`` the same as code length. ``base_score`` sums the smoothed
    log10 shares of its words and one end among the ``train_tokens`` words and ends of the training
    texts; ``n_known`` of its ``n_tokens`` occur there. A NULL or empty text is only an end, a NULL
    ``learn`` is false, repeated rows count again, and without training texts every bit has chance
    one half. An empty table gives no rows; further columns are ignored.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).alias("learn"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("part"))
    keys = texts.groupBy("part").applyInArrow(part_keys, "part int, key long, n long").repartition(n, "key")
    parts_of = Window.partitionBy("key")
    keys = keys.withColumns({"total": F.sum("n").over(parts_of), "first": F.min("part").over(parts_of)})
    # One row for each key, of words or of contexts. As one comparison it stays behind the exchange
    # by key, which all uses of the keys then share.
    once = lambda is_word: keys.where(
        F.struct("part", F.col("key") < 0) == F.struct("first", F.lit(is_word))).select("key", F.col("total").alias("n"))
    contexts = once(False).withColumn(
        "tree", F.pmod(F.xxhash64(F.shiftright("key", 8 * (DEPTH + 1 - SPLIT))), F.lit(n)).cast("int"))
    nodes = contexts.groupBy("tree").applyInArrow(subtree_nodes, NODES)
    # At most 256 contexts of one byte with 255 decisions each.
    top = (nodes.groupBy("nearest", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "coded")])
           .groupBy().applyInArrow(top_nodes, TOP))
    above = nodes.select("tree", "nearest", "node").join(top, ["nearest", "node"])
    scored = contexts.groupBy("tree").cogroup(above.groupBy("tree")).applyInArrow(key_scores, "key long, value double")
    answers = keys.join(scored, "key", "left").select("part", "key", F.coalesce("value", "total").alias("value"))
    found = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(part_scores, SCORES)
    words = once(True).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("distinct"))
    found = found.withColumn("words", words.select(F.struct("tokens", "distinct")).scalar())
    share = F.log10(F.col("words.tokens") + 0.5 * (F.col("words.distinct") + 1))
    return found.select(
        "doc_id", "learn", "n_tokens", "n_known", F.col("words.tokens").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * share).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one in five, by a hash of its id, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    scores = score_texts(docs)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), *scores.columns[2:])

"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A fingerprint has 64 bits; documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form a component.

Searching one tree over all fingerprints would compare nearly everything with
everything, since random fingerprints lie about 32 bits apart. So fingerprints
are sharded first, without losing a link: cut into six blocks, two fingerprints
that differ in at most four bits agree in at least two whole blocks. Each pair of
blocks and its value names a shard, and a BK-tree per shard finds the links.
"""

from __future__ import annotations

import sys
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.llm.common import read
from regexmine.llm.components import connected_components
from regexmine.session import work_dir

RADIUS = 4
SHINGLE_WORDS = 4
# First bit and width of each block of a fingerprint.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
# Fingerprints a tree holds; a fuller shard is split into several trees.
TREE_SIZE = 4096

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one whole text as a signed 64-bit number.

    Words are runs without ASCII white space after lower-casing A-Z. A bit is set
    when more than half of the shingles' XXH64 hashes have it set. A text without
    words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    k = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    starts, ends = starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        part = np.array([digest(joined[a:b], 42)
                         for a, b in zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)])],
                        dtype="<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fp) for every row of ``docs``; ``text_key`` is a hash of the text."""

    def run(batches):
        for batch in batches:
            fps = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(fps, pa.int64())], names=["doc_id", "text_key", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                       "text").mapInArrow(run, "doc_id long, text_key long, fp long")


class Links:
    """Groups of linked members of one shard; the first member of a group stands for it."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def roots(self, members: np.ndarray) -> np.ndarray:
        at = self.parent[members]
        while True:
            up = self.parent[at]
            if np.array_equal(up, at):
                return at
            at = up

    def join(self, members: np.ndarray) -> None:
        roots = self.roots(members)
        self.parent[roots] = roots.min()


def search_tree(values: np.ndarray, tree: np.ndarray, asking: np.ndarray, radius: int,
                links: Links) -> None:
    """Link members ``asking`` to the members of a BK-tree within ``radius`` bits.

    A node's children are keyed by their distance to it. All askers walk the tree
    together: at a node they are compared in one step, and follow the edge of key k
    only if their own distance lies within ``radius`` of k.
    """
    todo = [(tree, asking)]
    while todo:
        nodes, left = todo.pop()
        node, below = nodes[0], nodes[1:]
        far = np.bitwise_count(values[left] ^ values[node]).astype(np.int16)
        near = left[far <= radius]
        if len(near):
            links.join(np.append(near, node))
        if len(below):
            keys = np.bitwise_count(values[below] ^ values[node]).astype(np.int16)
            for key in np.unique(keys):
                follow = left[np.abs(far - key) <= radius]
                if len(follow):
                    todo.append((below[keys == key], follow))


def _shard_links(batches, radius: int):
    """Edges (fingerprint, first fingerprint of its group) of the shards in one partition.

    Rows come sorted by shard, the tree's own members before those that only ask.
    Memory holds one tree and one batch, whatever the shard's size.
    """
    shard, tree, searched = None, [], False

    def edges(asking=()):
        """Links of one batch of askers, or of the tree's own members without any."""
        values = np.concatenate([*tree, *asking]).view(np.uint64)
        every = np.arange(len(values))
        own = sum(map(len, tree))
        links = Links(len(values))
        search_tree(values, every[:own], every[own:] if asking else every, radius, links)
        roots = links.roots(every)
        moved = roots != every
        return values[moved].view(np.int64), values[roots[moved]].view(np.int64)

    def finish():
        return [edges()] if sum(map(len, tree)) > 1 else []

    for batch in batches:
        key = batch.column("shard").to_numpy()
        part = batch.column("part").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        fp = batch.column("fp").to_numpy()
        new = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])
                             | (asks[1:] != asks[:-1])) + 1
        cuts = np.concatenate([[0], new, [len(key)]])
        # A shard with one member has no links; only one at the batch's edges may go on.
        inner = np.ones(len(cuts) - 1, bool)
        if len(inner) > 2:
            alone = np.diff(cuts) == 1
            differs = key[cuts[1:-1]] != key[cuts[1:-1] - 1]
            inner[1:-1] = ~(alone[1:-1] & differs[:-1] & differs[1:])
        out = []
        for i in np.flatnonzero(inner):
            a, b = cuts[i], cuts[i + 1]
            now = (key[a], part[a])
            if now != shard:
                if not searched:
                    out += finish()
                shard, tree, searched = now, [], False
            if not asks[a]:
                tree.append(fp[a:b])
                continue
            if not searched:
                out += finish()
                searched = True
            if tree:
                out.append(edges([fp[a:b]]))
        if out:
            yield _edge_batch(out)
    if not searched and (out := finish()):
        yield _edge_batch(out)


def _edge_batch(pairs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([p[i] for p in pairs]), pa.int64()) for i in (0, 1)],
        names=["a", "b"])


def near_links(fps: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints ``fp`` within ``radius`` bits.

    Each shard returns at most one edge per member, enough to connect what is
    linked, so a dense group of near copies never becomes a list of pairs. A shard of
    more than ``tree_size`` members gets several trees, each asked by the members of
    the trees before it.
    """
    if not 0 <= radius <= 4:
        raise ValueError("six blocks find links of at most four bits")
    keys = [
        F.lit(number).bitwiseOR(F.shiftleft(
            F.shiftleft(_block("fp", a), b[1]).bitwiseOR(_block("fp", b)), 4))
        for number, (a, b) in enumerate(combinations(BLOCKS, 2))]
    keyed = fps.select("fp", F.explode(F.array(*keys)).alias("shard"))
    full = (keyed.groupBy("shard").count().where(F.col("count") > tree_size)
            .select("shard", F.ceil(F.col("count") / tree_size).cast("int").alias("trees")))
    own = F.pmod(F.xxhash64("fp", "shard"), F.col("trees")).cast("int")
    members = (keyed.join(full, "shard", "left").fillna(1, ["trees"]).withColumn("own", own)
               .select("shard", "fp", "own",
                       F.explode(F.sequence("own", F.col("trees") - 1)).alias("part"))
               .select("shard", "part", (F.col("part") != F.col("own")).alias("asks"), "fp"))
    n = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (members.repartition(n, "shard", "part")
            .sortWithinPartitions("shard", "part", "asks", "fp")
            .mapInArrow(lambda batches: _shard_links(batches, radius), "a long, b long"))


def _block(c: str, block: tuple[int, int]):
    first, width = block
    return F.shiftrightunsigned(F.col(c), first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def _components(marked: DataFrame, radius: int) -> DataFrame:
    """(fp, component_id) of all fingerprints of ``marked`` (doc_id, fp, ...)."""
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(firsts.select("fp"), radius))
    grouped = (firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return grouped.join(names, "root").select("fp", "component_id")


def near_duplicates(docs: DataFrame, radius: int = RADIUS,
                    words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest ``doc_id`` that
    can be reached over links, its own included. Equal texts share a fingerprint and are
    searched once. Texts without words have fingerprint zero and are linked like any
    other. A NULL ``doc_id`` keeps its row but never names a component; an empty table
    gives no rows; further columns are ignored.
    """
    work_dir(docs.sparkSession)
    marked = fingerprints(docs, words_per_shingle).checkpoint()
    return marked.join(_components(marked, radius), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of every near-duplicate component of ``docs``: that with the smallest ``doc_id``.

    A NULL ``doc_id`` counts as the largest. Rows that share a ``doc_id`` are judged by their own
    texts, and of rows that repeat both, one stays.
    """
    work_dir(docs.sparkSession)
    key = ["_id", "_text"]
    docs_keyed = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)),
                                   "_text": F.xxhash64("text")})
    marked = fingerprints(docs_keyed.select(F.col("_id").alias("doc_id"), "text")).checkpoint()
    named = marked.join(_components(marked, RADIUS), "fp").select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), "component_id")
    # Several texts under the smallest id of one component: the first by hash stays.
    first = named.where("_id = component_id")
    namesakes = (first.groupBy("component_id").agg(F.min("_text").alias("low"), F.max("_text").alias("high"))
                 .where("low < high").select("component_id", "low"))
    later = (named.where("_id <> component_id").select(key).unionByName(
        first.join(namesakes, "component_id").where("_text <> low").select(key)).distinct())
    left = docs_keyed.join(later, key, "left_anti")
    repeated = first.groupBy(key).count().where("count > 1").select(key)
    once = left.join(repeated, key, "left_semi").dropDuplicates(key)
    return left.join(repeated, key, "left_anti").unionByName(once).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))

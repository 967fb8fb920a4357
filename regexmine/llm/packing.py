"""Pack tokenized documents into as few fixed-length training sequences as possible.

Best fit, largest pieces first: a piece goes where it leaves the smallest gap. One by one
that would be a chain of decisions as long as the corpus. But pieces of one length are
interchangeable, and so are sequences with one gap; a step therefore matches whole ranked
groups. Pieces are sorted and ranked by length across the cluster, each length finds the
smallest gaps that hold it, ranks settle who gets which, and the gaps shrink for the next
step. The steps handle counts only, at most one group per length and gap; the pieces
themselves stay distributed and look up their place by rank.
"""

from __future__ import annotations

import base64
import os
import sys
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.functions.ordering import rank_and_running_sums
from regexmine.llm.common import read
from regexmine.session import work_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
# Stands in the vocabulary as a whole, beside the byte sequences.
ADDED_TOKENS = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text before it looks up tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encoder(ranks_file: bytes):
    """A function from text to token ids as little-endian 32-bit numbers."""
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
    encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
    return lambda text: np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()


def cut(ids: bytes, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces in tokens; only the first may be shorter."""
    n = len(ids) // 4
    first = n if n <= size else n % size or size
    return [(0, first)] + [(a, size) for a in range(first, n, size)]


def tokenize(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
             end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``size`` tokens of every whole document and its end mark."""
    with open(tokenizer_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def run(batches):
        encode = encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                rows += [(doc, k, a, n, zlib.crc32(memoryview(ids)[4 * a:4 * (a + n)]))
                         for k, (a, n) in enumerate(cut(ids, size))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def match_groups(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places of ranked pieces, from the number of pieces of each length.

    A place (length, first rank, last rank, first sequence, pieces per sequence, offset)
    holds a run of ranks: the piece of rank r lies in sequence
    ``first sequence + (r - first rank) // pieces per sequence``.
    """
    open_gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs (first sequence, number)
    sizes: list[int] = []  # the gaps in order
    places, n_sequences = [], 0

    def leave(gap, first, number):
        if gap and number:
            if gap not in open_gaps:
                open_gaps[gap] = []
                insort(sizes, gap)
            open_gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 1, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = open_gaps[gap].pop()
                if not open_gaps[gap]:
                    del open_gaps[gap], sizes[at]
            else:
                gap, first = size, n_sequences
                number = -(-left // (size // length))
                n_sequences += number
            each = gap // length
            full = min(number, left // each)
            if full:
                places.append((length, rank, rank + full * each - 1, first, each, size - gap))
                leave(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number and left:
                places.append((length, rank, rank + left - 1, first + full, left, size - gap))
                leave(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(gap, first + full, number - full)
    return places


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """One row per piece of every document: its tokens, sequence and offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Documents longer
    than a sequence are cut; every other one stays whole. NULL and empty texts are one end
    mark. Repeated rows and NULL ids are packed like any others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    work_dir(spark)
    pieces = tokenize(docs, tokenizer_file, size, end_id).checkpoint()
    # At most one count per length, whatever the corpus holds.
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = match_groups(counts, size)
    before, at = {}, 0
    for length in sorted(counts):
        before[length], at = at, at + counts[length]
    table = spark.createDataFrame(
        [(n, before[n] + a, before[n] + b, *rest) for n, a, b, *rest in places],
        "of_length long, first_rank long, last_rank long, first_sequence long, each long, base long")
    ranked = rank_and_running_sums(pieces, ["length", "doc_id", "piece"])
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(table), (F.col("length") == F.col("of_length"))
                        & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("base") + nth % F.col("each") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 1024 tokens from all documents.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to TOKENIZER_DIR.
    """
    return pack(read(spark, data_dir, "documents"), vocabulary_file(tokenizer_dir))


def vocabulary_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

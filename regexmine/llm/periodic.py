"""Find stretches of a text that repeat with a period, and collapse each to its first period.

A run with period q holds a copy of its own words q further on. Blocks of 2, 4, 8, ... words are
slid over the window behind them, one scale for each range of distances; the sums of squared
differences at all distances of a window come from one number-theoretic transform. Where a sum is
zero the block stands again, and that distance is followed both ways, word by word, to the ends of
the run.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12
# Transforms are exact modulo this prime, 3 * 2**30 + 1, of which ROOT is a primitive root.
PRIME = np.uint64(3221225473)
ROOT = 5
# Words that are searched together, and numbers that are transformed together.
GROUP_WORDS = 1 << 20
TRANSFORM_SIZE = 1 << 20
NEVER = np.int64(1 << 62)

RUNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _powers(root: int, n: int) -> np.ndarray:
    """root ** 0 ... root ** (n - 1) modulo PRIME; n is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), int(PRIME))) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    size = rows.shape[1]
    half = size // 2
    while half:
        pair = rows.reshape(len(rows), -1, 2, half)
        a, b = pair[:, :, 0], pair[:, :, 1]
        turn = _powers(pow(ROOT, (int(PRIME) - 1) // (2 * half), int(PRIME)), half)
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME * turn % PRIME], axis=2)
        half //= 2
    return rows.reshape(-1, size)


def inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    size, half = rows.shape[1], 1
    while half < size:
        pair = rows.reshape(len(rows), -1, 2, half)
        turn = _powers(pow(ROOT, -((int(PRIME) - 1) // (2 * half)), int(PRIME)), half)
        a, b = pair[:, :, 0], pair[:, :, 1] * turn % PRIME
        rows = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
        half *= 2
    return rows.reshape(-1, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def mismatch(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo PRIME, of each block and every place of its window."""
    width, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (width + windows.shape[1] - 2).bit_length()
    padded = lambda x: np.pad(x, ((0, 0), (0, size - x.shape[1])))
    both = inverse(transform(padded(blocks[:, ::-1])) * transform(padded(windows)) % PRIME)
    cross = both[:, width - 1:width - 1 + places]
    sums = np.cumsum(np.pad(windows * windows % PRIME, ((0, 0), (1, 0))), axis=1, dtype=np.uint64)
    own = (blocks * blocks % PRIME).sum(axis=1, dtype=np.uint64)[:, None]
    return (own + sums[:, width:] - sums[:, :places] + 2 * (PRIME - cross)) % PRIME


def _agree(words: np.ndarray, at: int, far: int, way: int) -> int:
    """How many words from ``at`` on (or back, if ``way`` is -1) equal those ``far`` further on."""
    n, step = 0, 32
    while True:
        if way > 0:
            a = words[at + n:at + n + step]
            b = words[at + n + far:at + n + far + step]
            a = a[:len(b)]
        else:
            a = words[max(0, at + 1 - n - step):max(0, at + 1 - n)][::-1]
            b = words[max(0, at + 1 - n - step) + far:max(0, at + 1 - n) + far][::-1]
        differ = (a != b).nonzero()[0]
        if len(differ):
            return n + int(differ[0])
        n += len(a)
        if len(a) < step:
            return n
        step *= 2


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, numbers from 0 that stand for words.

    A run has at least ``min_words`` words and two periods, and can't be extended; its period is
    the smallest. No run is longer than ``longest``.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, NEVER)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    # A block can stand again within a window only if each of its words does.
    width, back = 2, again[:n // 2 * 2].reshape(-1, 2).max(axis=1)
    until = np.zeros(n, np.int64)  # the end of a known run that holds a word and whose period fits a block
    found: dict[tuple[int, int], int] = {}
    waiting: list[tuple[int, int, int]] = []
    while 2 * (low := 1 if width == 2 else 2 * width - 1) <= longest:
        high = 4 * width - 2
        for start, end, period in [r for r in waiting if r[2] <= width]:
            np.maximum(until[start:end], end, out=until[start:end])
        waiting = [r for r in waiting if r[2] > width]
        at = (back <= high).nonzero()[0] * width
        # Within a known run blocks stand again at the multiples of its period, which is nothing new.
        at = at[until[at] < np.minimum(at + high + width, n)]
        seeds = []
        for part in np.array_split(at, -(-len(at) * 4 * width // TRANSFORM_SIZE) or 1):
            if not len(part):
                continue
            window = part[:, None] + np.arange(low, high + width)
            shown = np.where(window < n, words[np.minimum(window, n - 1)] + 1, 0).astype(np.uint64)
            block = (words[part[:, None] + np.arange(width)] + 1).astype(np.uint64)
            row, place = (mismatch(block, shown) == 0).nonzero()
            seeds.append((place + low, part[row]))
        if seeds:
            far, start = (np.concatenate(x) for x in zip(*seeds))
            new = until[start] < start + far + width
            far, start = far[new], start[new]
            order = np.lexsort((start, far))
            last = (0, 0)
            for distance, block in zip(far[order].tolist(), start[order].tolist()):
                if last[0] == distance and block < last[1]:
                    continue
                ahead = _agree(words, block, distance, 1)
                first = block - _agree(words, block - 1, distance, -1) if block else 0
                last = (distance, block + max(ahead, 1))
                end = block + ahead + distance
                if ahead and end - first >= max(min_words, 2 * distance) and (first, end) not in found:
                    found[first, end] = distance
                    waiting.append((first, end, distance))
        width *= 2
        back = back[:len(back) // 2 * 2].reshape(-1, 2).max(axis=1)
        if not len(back):
            break
    return sorted((start, end - start, period) for (start, end), period in found.items())


def texts_runs(texts: list[str | None], min_words: int = MIN_WORDS):
    """(number of words, runs, collapsed text) of every text; they are searched in one go."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    number: defaultdict[bytes | int, int] = defaultdict()
    number.default_factory = number.__len__
    # Each text ends with a number of its own, which no run can hold.
    line = [x for k, own in enumerate(split) for x in (*own, k)]
    ids = np.fromiter(map(number.__getitem__, line), np.int64, len(line))
    ends = np.cumsum([len(own) + 1 for own in split])
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in find_runs(ids, max(map(len, split), default=0), min_words):
        k = int(np.searchsorted(ends, start, "right"))
        runs[k].append((start - int(ends[k]) + len(split[k]) + 1, length, period))
    for own, found in zip(split, runs):
        if found:
            keep = np.ones(len(own), bool)
            for start, length, period in found:
                keep[start + period:start + length] = False
            kept = [own[i] for i in keep.nonzero()[0]]
        yield len(own), found, b" ".join(kept if found else own).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_words, runs and the collapsed text for every row of ``docs``.

    Words are what ASCII white space separates. ``runs`` lists start (word number from 0), length
    and period by start and period. ``collapsed`` has the words that no run holds beyond its first
    period, with one space between them. NULL and blank texts have no words and no runs; repeated
    rows give the same result each; further columns are ignored.
    """

    def run(batches):
        for batch in batches:
            ids, size = batch.column(0).to_pylist(), batch.column(1).nbytes // max(1, batch.num_rows)
            step = max(1, GROUP_WORDS * 6 // max(1, size))
            for a in range(0, len(ids), step):
                rows = list(texts_runs(batch.column(1).slice(a, step).to_pylist(), min_words))
                columns = [ids[a:a + step], *map(list, zip(*rows))]
                columns[2] = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in columns[2]]
                run_type = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), run_type, pa.string()))],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUNS)

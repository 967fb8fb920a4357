"""Language identification by a small recurrent network over the bytes of a text.

One gated recurrent layer reads the bytes forwards and one backwards. Both states together
label every byte with a language, and a document's probabilities are the mean over its
letters. The network is trained here, by back-propagation through time in numpy.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regexmine.llm.common import read

UNKNOWN = "und"
# Bytes that the network reads in one go; texts are cut into stretches of this length.
STRETCH = 64
STATE = 8
# Training reads at most this many documents of each language, and this much of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 512
STEPS = 400
BATCH = 128
# Stretches that are computed side by side.
LANES = 4096

# Bytes that belong to letters: A-Z, a-z and everything beyond ASCII.
IS_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers and one output layer. ``weights`` holds, for each
    direction, the input and the recurrent weights, then the output weights and biases."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = [normal(256, 3 * STATE), normal(STATE, 3 * STATE), normal(256, 3 * STATE),
                        normal(STATE, 3 * STATE), normal(2 * STATE, len(languages)),
                        np.zeros(len(languages), np.float32)]

    def _states(self, data, inputs, recurrent, keep=None):
        """States after every byte of ``data`` (time x lanes)."""
        h = np.zeros((data.shape[1], STATE), np.float32)
        out = np.empty((*data.shape, STATE), np.float32)
        for t, now in enumerate(data):
            a, g = inputs[now], h @ recurrent
            gates = _sigmoid(a[:, :2 * STATE] + g[:, :2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(a[:, 2 * STATE:] + reset * g[:, 2 * STATE:])
            if keep is not None:
                keep.append((h, gates, new, g[:, 2 * STATE:]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def probabilities(self, data: np.ndarray, keep=(None, None)):
        """Language probabilities of every byte of ``data`` (time x lanes), and the states."""
        fw, fr, bw, br, v, c = self.weights
        states = np.concatenate([self._states(data, fw, fr, keep[0]),
                                 self._states(data[::-1], bw, br, keep[1])[::-1]], axis=2)
        out = states @ v + c
        out = np.exp(out - out.max(axis=2, keepdims=True))
        return out / out.sum(axis=2, keepdims=True), states

    def _through_time(self, data, recurrent, kept, down):
        """Gradients of one layer's weights, given those of its states."""
        to_inputs = np.empty((*data.shape, 3 * STATE), np.float32)
        to_recurrent = np.zeros_like(recurrent)
        dh = np.zeros_like(down[0])
        for t in range(len(data) - 1, -1, -1):
            h, gates, new, g = kept[t]
            update, reset = gates[:, :STATE], gates[:, STATE:]
            dh = dh + down[t]
            d_new = dh * (1 - update) * (1 - new * new)
            d_gates = np.concatenate([dh * (h - new), d_new * g], axis=1) * gates * (1 - gates)
            to_inputs[t] = np.concatenate([d_gates, d_new], axis=1)
            back = np.concatenate([d_gates, d_new * reset], axis=1)
            to_recurrent += h.T @ back
            dh = dh * update + back @ recurrent.T
        flat, bytes_ = to_inputs.reshape(-1, 3 * STATE), data.ravel()
        return np.stack([np.bincount(bytes_, flat[:, k], 256) for k in range(3 * STATE)],
                        axis=1).astype(np.float32), to_recurrent

    def gradients(self, data: np.ndarray, language: np.ndarray):
        """Mean loss over the letters of ``data`` and its gradient for every weight."""
        keep = ([], [])
        p, states = self.probabilities(data, keep)
        weight = IS_LETTER[data][:, :, None].astype(np.float32)
        weight /= max(1.0, float(weight.sum()))
        lanes = np.arange(data.shape[1])
        loss = -float((np.log(p[:, lanes, language] + 1e-9) * weight[:, :, 0]).sum())
        d = p.copy()
        d[:, lanes, language] -= 1
        d *= weight
        down = d @ self.weights[4].T
        fw, fr = self._through_time(data, self.weights[1], keep[0], down[:, :, :STATE])
        bw, br = self._through_time(data[::-1], self.weights[3], keep[1], down[::-1, :, STATE:])
        flat = states.reshape(-1, 2 * STATE)
        return loss, [fw, fr, bw, br, flat.T @ d.reshape(-1, d.shape[2]), d.sum(axis=(0, 1))]

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = STEPS, seed: int = 7):
        """Adam over random stretches, each language equally often."""
        rng = np.random.default_rng(seed)
        by_language = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        for step in range(1, steps + 1):
            language = rng.integers(len(self.languages), size=BATCH)
            data = np.full((STRETCH, BATCH), 32, np.uint8)
            for lane, k in enumerate(language):
                text = texts[rng.choice(by_language[k])]
                at = rng.integers(max(1, len(text) - STRETCH + 1))
                part = np.frombuffer(text[at:at + STRETCH], np.uint8)
                data[:len(part), lane] = part
            _, gradients = self.gradients(data, language)
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, a, b in zip(self.weights, gradients, first, second):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
        return self

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of every whole text."""
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        cuts = np.array([-(-len(d) // STRETCH) for d in data])
        padded = b"".join(d.ljust(n * STRETCH) for d, n in zip(data, cuts.tolist()))
        rows = np.frombuffer(padded, np.uint8).reshape(-1, STRETCH)
        sums = np.zeros((len(rows), len(self.languages)))
        for a in range(0, len(rows), LANES):
            part = np.ascontiguousarray(rows[a:a + LANES].T)
            p, _ = self.probabilities(part)
            sums[a:a + LANES] = np.einsum("tlk,tl->lk", p, IS_LETTER[part].astype(np.float32))
        owner = np.repeat(np.arange(len(texts)), cuts)
        pooled = np.stack([np.bincount(owner, sums[:, k], len(texts))
                           for k in range(len(self.languages))], axis=1)
        total = pooled.sum(axis=1)
        best = pooled.argmax(axis=1)
        return [(self.languages[k], min(1.0, float(pooled[i, k] / total[i])))
                if text and has_letter(text) and total[i] > 0 else (UNKNOWN, 0.0)
                for i, (text, k) in enumerate(zip(texts, best))]


def held_out(doc_id: Column) -> Column:
    """One document in four is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame) -> Network | None:
    """Fit a network on a bounded sample of the labelled documents that aren't held out.

    Of every language at most SAMPLE_DOCUMENTS documents are read, one from each bucket of a
    hash of the id, and SAMPLE_CHARS characters of each. Without labelled text there is
    nothing to learn and no network.
    """
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    ids = [r[0] for r in labelled.groupBy("lang", F.pmod(order, F.lit(SAMPLE_DOCUMENTS))).agg(
        F.min(F.struct(order.alias("at"), "doc_id")).alias("first")).select("first.doc_id").collect()]
    start = 1 + F.pmod(order, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1)))
    rows = sorted(r[:] for r in labelled.where(F.col("doc_id").isin(ids)).select(
        "lang", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS))).collect()
        if r[1] and has_letter(r[1])) if ids else []
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    return Network(languages).fit([r[1].encode("utf-8", "replace") for r in rows],
                                  np.array([languages.index(r[0]) for r in rows]))


def _predictor(docs: DataFrame):
    """What tasks call on a list of texts. The network itself is a few thousand numbers."""
    network = train(docs)
    if network is None:
        return lambda texts: [(UNKNOWN, 0.0)] * len(texts)
    return network.predict


def identify(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    Learns from the ``lang`` of the documents that aren't held out; only the text decides a
    prediction. NULL texts and texts without a letter are ``und`` with score 0, and so is
    everything when no label can be learned. A NULL ``doc_id`` isn't held out, and not
    learned from either.
    """
    predict = _predictor(docs)

    def run(batches):
        for batch in batches:
            found = predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with at least ``min_score``."""
    predict, at = _predictor(docs), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            found = predict(batch.column(at).to_pylist())
            yield batch.filter(pa.array([k != UNKNOWN and s >= min_score for k, s in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(read(spark, data_dir, "documents"))

"""Recover the turns of chat transcripts with a hidden Markov model.

Logs mark speakers in many ways, and leave marks out. Each line shows a symbol: the kind of
speaker mark it has, how long it is, and whether it ends in a question or follows a blank
line. The hidden state is the speaker and whether the line opens a turn. States are learned
from labelled transcripts and recovered by the Viterbi algorithm; then every turn is rendered
in one canonical form.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Words that name a speaker at the start of a line, by role.
SPEAKERS = {"system": "system|instructions?|context|setup",
            "user": "user|human|you|question|q|customer|prompter",
            "assistant": "assistant|bot|ai|answer|a|agent|model"}
MARK = re.compile(r"^\s*(?:[#*<\[|]+\s*)?(?:" + "|".join(f"(?P<{r}>{w})" for r, w in SPEAKERS.items())
                  + r")\s*(?:[:>\]|*]+|\s-\s|$)\s*", re.IGNORECASE)
N_SYMBOLS = 4 * 5 * 2 * 2
STATES = [(role, opens) for role in ROLES for opens in (True, False)]

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def observe(lines: list[str]) -> np.ndarray:
    """The symbol of every line."""
    out, blank = [], 1
    for line in lines:
        mark = MARK.match(line)
        kind = 1 + ROLES.index(mark.lastgroup) if mark else 0
        length = min(4, len(line).bit_length() // 2)
        out.append(((kind * 5 + length) * 2 + line.rstrip().endswith("?")) * 2 + blank)
        blank = int(not line.strip())
    return np.array(out, np.int64)


def _count(batches):
    """(table, row, column, number) of labelled starts, steps and symbols."""
    starts, steps = np.zeros(6, np.int64), np.zeros((6, 6), np.int64)
    shown = np.zeros((6, N_SYMBOLS), np.int64)
    for batch in batches:
        for turns in batch.column(0).to_pylist():
            lines, states = [], []
            for turn in turns or []:
                if turn and turn["role"] in ROLES:
                    own = (turn["text"] or "").split("\n")
                    lines += own
                    states += [2 * ROLES.index(turn["role"])] + [2 * ROLES.index(turn["role"]) + 1] * (len(own) - 1)
            if lines:
                starts[states[0]] += 1
                np.add.at(steps, (states[:-1], states[1:]), 1)
                np.add.at(shown, (states, observe(lines)), 1)
    rows = [(k, i, j, int(n)) for k, table in enumerate((starts[None], steps, shown))
            for (i, j), n in np.ndenumerate(table) if n]
    columns = list(zip(*rows)) or [()] * 4
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["k", "i", "j", "n"])


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of starts, steps and symbols, counted over all of ``labelled``.

    Its column ``turns`` is an array of (role, text) with the text as the log shows it. Only
    sums reach the driver, one for each pair of states and symbols. Every count starts at a
    half, so an empty table gives an even model. A turn can go on only after it has begun.
    """
    tables = [np.full((1, 6), 0.5), np.full((6, 6), 0.5), np.full((6, N_SYMBOLS), 0.5)]
    counts = labelled.select("turns").mapInArrow(_count, "k long, i long, j long, n long")
    for k, i, j, n in counts.groupBy("k", "i", "j").agg(F.sum("n")).collect():
        tables[k][i, j] += n
    tables[0][0, 1::2] = 0
    for role in range(3):
        tables[1][[s for s in range(6) if s // 2 != role], 2 * role + 1] = 0
    with np.errstate(divide="ignore"):
        start, step, show = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables)
    return start[0], step, show


def best_states(symbols: np.ndarray, model) -> np.ndarray:
    """The likeliest states of all lines together."""
    start, step, show = model
    score, back = start + show[:, symbols[0]], np.zeros((len(symbols), 6), np.int8)
    for t in range(1, len(symbols)):
        through = score[:, None] + step
        back[t] = through.argmax(axis=0)
        score = through.max(axis=0) + show[:, symbols[t]]
    states = np.empty(len(symbols), np.int64)
    states[-1] = score.argmax()
    for t in range(len(symbols) - 1, 0, -1):
        states[t - 1] = back[t, states[t]]
    return states


def turns(text: str | None, model) -> list[tuple[str, str]]:
    """(role, text) of a transcript's turns, without speaker marks and outer blank lines."""
    if not text or not text.strip():
        return []
    lines = text.split("\n")
    found: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, best_states(observe(lines), model)):
        role, opens = STATES[state]
        if opens:
            found.append((role, []))
            line = MARK.sub("", line, count=1)
        found[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in found]


def parse(transcripts: DataFrame, model) -> DataFrame:
    """One row per recovered turn: transcript_id, turn (from 0), role, text and rendered.

    ``rendered`` is ``<|role|>``, the text and ``<|end|>``, each on its own line. NULL and
    blank transcripts have no turns; repeated rows are parsed again each; further columns are
    ignored.
    """

    def run(batches):
        for batch in batches:
            rows = [(i, k, role, text, f"<|{role}|>\n{text}\n<|end|>")
                    for i, t in zip(batch.column(0).to_pylist(), batch.column(1))
                    for k, (role, text) in enumerate(turns(t.as_py(), model))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["transcript_id", "turn", "role", "text", "rendered"])

    return transcripts.select(F.col("transcript_id").cast("string"), "text").mapInArrow(
        run, "transcript_id string, turn int, role string, text string, rendered string")

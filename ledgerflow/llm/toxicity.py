"""Score texts for toxicity with a bidirectional recurrent network.

Texts are read in overlapping windows of words. A word enters by its own
embedding and by those of the character sequences at its start and end, so
changed endings of a known word are still seen; a long word is read piece by
piece. Gated recurrent layers read a
window in both directions, attention pools their states, and the most toxic
window decides a text's score. A text is never cut short.

The network is fitted on a bounded sample of labelled documents; a document's
score depends on its text alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerflow.llm.recurrent import Adam, Params, add_rows, gru_backward, gru_forward, sigmoid
from ledgerflow.llm.text import WHITE_SPACE, RangeHasher, TextRun, ascii_lower, byte_class, text_runs, word_bounds

WIDTH = 8
WINDOW, STRIDE = 48, 32
TABLE_BITS = 13
# Labelled documents that the network is fitted on, at most a quarter of them toxic, and steps of the fit.
TRAINING_DOCS = 4000
UPDATES = 350
_WINDOWS_AT_ONCE = 2048
# Byte ranges that enter the network: the word, and the first 3 and 5 and the last 3 and 5 bytes of a piece of it.
_PARTS = 5
PIECE = 10


def word_features(run: TextRun, hasher: RangeHasher, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of each word's parts, (words, parts), and each row's first word.

    A word of over ``PIECE`` bytes becomes several steps, one for each piece,
    whose ends cover all of its characters; each also enters by the whole word.
    """
    starts, ends, firsts = word_bounds(run, word_byte)
    prefixes = hasher.prefixes(run.data)
    pieces = np.maximum(1, -(-(ends - starts) // PIECE))
    before = np.concatenate([[0], np.cumsum(pieces)])
    word, firsts = np.repeat(np.arange(len(starts)), pieces), before[firsts]
    bounds = [(starts[word], ends[word])]
    starts = starts[word] + (np.arange(len(word)) - before[word]) * PIECE
    ends = np.minimum(starts + PIECE, ends[word])
    for size in (3, 5):
        bounds += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    places = np.empty((len(starts), _PARTS), np.int32)
    for k, (start, end) in enumerate(bounds):
        hashed = hasher.ranges(prefixes, start, end) >> np.uint64(64 - TABLE_BITS)
        places[:, k] = hashed.astype(np.int64) + (k << TABLE_BITS)
    return places, firsts


def window_starts(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of the overlapping windows that cover every word; an empty row has one window."""
    counts = np.diff(firsts)
    windows = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    rows = np.repeat(np.arange(len(counts)), windows)
    number = np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)
    return firsts[rows] + number * STRIDE, rows


def initial_params(seed: int = 11) -> Params:
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    return {
        "inputs": normal(_PARTS << TABLE_BITS, 6 * WIDTH, scale=0.05),
        "forward": normal(WIDTH, 3 * WIDTH, scale=0.3),
        "backward": normal(WIDTH, 3 * WIDTH, scale=0.3),
        "attention": normal(2 * WIDTH, scale=0.3),
        "output": normal(2 * WIDTH + 1, scale=0.3),
    }


class _Windows:
    """A network's pass over windows of words; keeps what the way back needs."""

    def __init__(self, params: Params, places: np.ndarray, starts: np.ndarray, ends: np.ndarray, training: bool = False):
        self.params = params
        at = starts[None, :] + np.arange(WINDOW)[:, None]
        self.filled = at < ends[None, :]
        self.places = places
        self.at = np.where(self.filled, at, 0)
        if len(places):
            words = params["inputs"][places[:, 0]]
            for k in range(1, _PARTS):
                words += params["inputs"][places[:, k]]
            inputs = words[self.at]
        else:
            inputs = np.zeros((*at.shape, 6 * WIDTH), np.float32)
        inputs[~self.filled] = 0
        empty = np.zeros((len(starts), WIDTH), np.float32)
        self.traces = ([], []) if training else (None, None)
        ahead = gru_forward(inputs[:, :, : 3 * WIDTH], empty, params["forward"], self.traces[0])
        back = gru_forward(inputs[::-1, :, 3 * WIDTH :], empty, params["backward"], self.traces[1])[::-1]
        self.states = np.concatenate([ahead, back], axis=2)
        weights = np.where(self.filled, self.states @ params["attention"], -30)
        weights = np.exp(weights - weights.max(axis=0))
        self.weights = weights / weights.sum(axis=0)
        self.pooled = np.einsum("tb,tbh->bh", self.weights, self.states)
        self.logits = self.pooled @ params["output"][:-1] + params["output"][-1]

    def gradients(self, to_logits: np.ndarray) -> Params:
        output = self.params["output"][:-1]
        to_pooled = to_logits[:, None] * output
        to_weights = np.einsum("bh,tbh->tb", to_pooled, self.states)
        to_scores = self.weights * (to_weights - (self.weights * to_weights).sum(axis=0))
        to_scores[~self.filled] = 0
        to_states = self.weights[:, :, None] * to_pooled + to_scores[:, :, None] * self.params["attention"]
        ahead, forward = gru_backward(to_states[:, :, :WIDTH], self.params["forward"], self.traces[0])
        back, backward = gru_backward(to_states[::-1, :, WIDTH:], self.params["backward"], self.traces[1])
        to_inputs = np.concatenate([ahead, back[::-1]], axis=2)[self.filled]
        inputs = np.zeros_like(self.params["inputs"])
        for k in range(_PARTS):
            add_rows(inputs, self.places[self.at[self.filled], k], to_inputs)
        return {
            "inputs": inputs, "forward": forward, "backward": backward,
            "attention": np.einsum("tb,tbh->h", to_scores, self.states),
            "output": np.append(to_logits @ self.pooled, to_logits.sum()).astype(np.float32),
        }


def text_logits(params: Params, places: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's highest window logit, and that window's first word."""
    starts, rows = window_starts(firsts)
    logits = np.empty(len(starts), np.float32)
    for k in range(0, len(starts), _WINDOWS_AT_ONCE):
        part = slice(k, k + _WINDOWS_AT_ONCE)
        begin, end = starts[part], firsts[rows[part] + 1]
        low, high = begin[0], end.max()
        logits[part] = _Windows(params, places[low:high], begin - low, end - low).logits
    order = np.lexsort((logits, rows))
    last = order[np.flatnonzero(np.append(np.diff(rows[order]), 1))]
    return logits[last], starts[last]


def train(texts: pa.Array, labels: np.ndarray, updates: int = UPDATES, rate: float = 0.01, batch: int = 64) -> Params:
    """Fit the network: of each text, the window that it finds most toxic learns the text's label."""
    params = initial_params()
    adam, random = Adam(params, rate), np.random.default_rng(5)
    hasher, word_byte = RangeHasher(ascii_lower()), ~byte_class(WHITE_SPACE)
    features = []
    for run in text_runs(texts):
        places, firsts = word_features(run, hasher, word_byte)
        features += [places[firsts[row] : firsts[row + 1]] for row in range(run.rows)]
    order = np.empty(0, np.int64)
    for _ in range(updates):
        if len(order) < batch:
            order = np.append(order, random.permutation(len(features)))
        chosen, order = order[:batch], order[batch:]
        firsts = np.concatenate([[0], np.cumsum([len(features[i]) for i in chosen])])
        places = np.concatenate([features[i] for i in chosen])
        _, starts = text_logits(params, places, firsts)
        windows = _Windows(params, places, starts, firsts[1:], training=True)
        error = (sigmoid(windows.logits) - labels[chosen]) / len(chosen)
        adam.update(windows.gradients(error.astype(np.float32)))
    return params


def _sample(docs: DataFrame, marked: DataFrame, training_docs: int) -> DataFrame:
    """(text, label) of at most ``training_docs`` labelled documents, a quarter of them toxic at most.

    They are chosen by their ids alone, so only their own texts are moved.
    """
    toxic_docs = training_docs // 4
    order = [F.xxhash64("id", "label"), "id"]
    present = marked.join(docs.select("id"), "id", "left_semi").distinct()
    sample = None
    for label, most in ((0, training_docs - toxic_docs), (1, toxic_docs)):
        chosen = present.where(F.col("label") == label).orderBy(*order).limit(most)  # a bounded side to broadcast
        rows = docs.join(F.broadcast(chosen), "id").orderBy(*order, "text").limit(most).select("text", "label")
        sample = rows if sample is None else sample.union(rows)
    return sample


def _fitted(sample: DataFrame) -> Params | None:
    """Network parameters from a bounded sample of (text, label) rows, fitted in one task."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if batch.num_rows]
        if filled:
            rows = pa.Table.from_batches(filled)
            params = train(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(params), pa.array([v.tobytes() for v in params.values()], pa.binary())], ["name", "weights"]
            )

    rows = sample.coalesce(1).mapInArrow(fit, "name string, weights binary").collect()
    shapes = {k: v.shape for k, v in initial_params().items()}
    return {r.name: np.frombuffer(r.weights, np.float32).reshape(shapes[r.name]) for r in rows} or None


def score_toxicity(
    docs: DataFrame, labels: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", training_docs: int = TRAINING_DOCS,
) -> DataFrame:
    """Score every row of ``docs``: its columns and ``score``, from 0 to 1, as a struct (row, score).

    ``labels`` marks documents by ``id_col`` with 1 for toxic and 0 for clean.
    The network learns from at most ``training_docs`` labelled rows where
    ``is_training``, an expression over the columns of ``labels``, holds. It is
    fitted anew in each call, with the same result for the same rows.

    A null or empty text gets a score too, that of a text without words. Null
    and other labels teach nothing. Without any label every score is 0.
    Repeated rows get equal scores. Extra columns pass through in ``row``.
    """
    marked = labels.where(is_training).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    params = _fitted(_sample(texts, marked, training_docs))
    shared = docs.sparkSession.sparkContext.broadcast(params)
    text_at = docs.columns.index(text_col)
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns)])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        params, hasher, word_byte = shared.value, RangeHasher(ascii_lower()), ~byte_class(WHITE_SPACE)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for run in text_runs(batch.column(text_at)) if params else ():
                logits, _ = text_logits(params, *word_features(run, hasher, word_byte))
                scores[run.first_row : run.first_row + run.rows] = sigmoid(logits.astype(np.float64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    scored = rows.mapInArrow(score, StructType([*rows.schema, StructField("score", DoubleType())]))
    return scored.select(F.struct(*[F.col(f"c{k}").alias(c) for k, c in enumerate(docs.columns)]).alias("row"), "score")

"""Score whole documents with a gated recurrent language model over an open vocabulary.

The output is factored into classes. A word's class is given by its last two
bytes, so every word has one, also a word never seen. A class has entries for
its most frequent words and one entry for all others:

    P(word | before) = P(class | state) * P(entry | class, state) * P(word | entry)

where the last factor is 1 for a word with an own entry, and otherwise comes
from the counts of all training documents. The recurrent state is carried
through a document from its first word to its last.

Training: counts come from every training document. The network starts from a
short fit in one task, then every task goes on with truncated
backpropagation through all training documents of its partition, and the
tasks' weights are averaged by the tokens that they have read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.recurrent import Adam, Params, add_rows, gru_backward, gru_forward
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import (
    WHITE_SPACE,
    RangeHasher,
    TextRun,
    ascii_lower,
    byte_class,
    lists_by_row,
    text_runs,
    word_bounds,
)

WIDTH = 16
CLASSES, ENTRIES = 32, 16
STEPS = 32
# Most frequent words whose counts every task holds; counts of all others are joined.
SHARED_WORDS = 131_072
START_DOCS = 400
START_UPDATES = 400
_ROWS_AT_ONCE = 512
# Enough texts at once for windows with many rows of like length.
_RUN_BYTES = 1 << 22
# Gradients are divided by this many tokens, so that a window with only the ends of a few long texts weighs less.
_TOKENS_PER_UPDATE = 4096
_END, _END_SUFFIX = 0, -1
SMOOTHING = 0.1


@dataclass
class Tokens:
    """The words of a run of texts with an end after each text: hash and last two bytes."""

    words: np.ndarray
    suffixes: np.ndarray
    firsts: np.ndarray


class Tokenizer:
    def __init__(self) -> None:
        self._hasher, self._word_byte, self._lower = RangeHasher(ascii_lower()), ~byte_class(WHITE_SPACE), ascii_lower()

    def __call__(self, run: TextRun) -> Tokens:
        starts, ends, firsts = word_bounds(run, self._word_byte)
        hashes = self._hasher.ranges(self._hasher.prefixes(run.data), starts, ends).view(np.int64)
        last = self._lower[run.data[ends - 1]].astype(np.int64)
        before = np.where(ends - starts > 1, self._lower[run.data[np.maximum(ends - 2, 0)]], 0).astype(np.int64)
        at = firsts[1:]
        return Tokens(
            np.insert(hashes, at, _END), np.insert(last * 256 + before, at, _END_SUFFIX), firsts + np.arange(run.rows + 1)
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """word, suffix and n: how often each word occurs in all the texts, the end of a text included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer()
        for batch in batches:
            for run in text_runs(batch.column(0), 1 << 23):
                tokens = tokenizer(run)
                words, first, n = np.unique(tokens.words, return_index=True, return_counts=True)
                columns = [pa.array(words), pa.array(tokens.suffixes[first].astype(np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "suffix", "n"])

    counted = texts.mapInArrow(count, "word long, suffix int, n long")
    return counted.groupBy("word").agg(F.first("suffix").alias("suffix"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Classes, entries and the counts that every task needs; its size has a bound."""

    class_of: np.ndarray  # by suffix; the last place is the end's
    entry_words: np.ndarray  # ascending hashes of the words with an own entry
    entry_of: np.ndarray
    shared_words: np.ndarray
    shared_logs: np.ndarray  # log10(count + SMOOTHING) of shared_words
    rest_logs: np.ndarray  # by class, log10 of what its other words' counts are divided by
    total: int
    distinct: int

    def entries(self, tokens: Tokens) -> np.ndarray:
        """class * ENTRIES + entry of each token; entry 0 is for the words without an own one."""
        place = np.minimum(np.searchsorted(self.entry_words, tokens.words), len(self.entry_words) - 1)
        own = self.entry_words[place] == tokens.words
        return np.where(own, self.entry_of[place], self.class_of[tokens.suffixes] * ENTRIES)


def _vocabulary(counts: DataFrame) -> Vocabulary | None:
    total, distinct = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    if not distinct:
        return None
    suffixes = counts.groupBy("suffix").agg(F.sum("n").alias("n")).where(F.col("suffix") != _END_SUFFIX)
    class_of = np.zeros((1 << 16) + 1, np.int64)  # class 0 has the words with a rare ending
    for k, row in enumerate(suffixes.orderBy(F.desc("n"), "suffix").limit(CLASSES - 2).collect()):
        class_of[row.suffix] = k + 1
    class_of[_END_SUFFIX] = CLASSES - 1
    classes = [(int(s), int(class_of[s])) for s in np.flatnonzero(class_of[:-1])] + [(_END_SUFFIX, CLASSES - 1)]
    known = counts.sparkSession.createDataFrame(classes, "suffix int, class int")
    classed = counts.join(F.broadcast(known), "suffix", "left").withColumn("class", F.coalesce("class", F.lit(0)))
    frequent = Window.partitionBy("class").orderBy(F.desc("n"), "word")
    own = classed.withColumn("entry", F.row_number().over(frequent)).where(F.col("entry") < ENTRIES).toArrow()
    words, n = own["word"].to_numpy(), own["n"].to_numpy()
    entries = own["class"].to_numpy().astype(np.int64) * ENTRIES + own["entry"].to_numpy()
    order = np.argsort(words)

    rest_n, rest_distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in classed.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).collect():
        rest_n[row["class"]], rest_distinct[row["class"]] = row.n, row.distinct
    np.subtract.at(rest_n, entries // ENTRIES, n)
    np.subtract.at(rest_distinct, entries // ENTRIES, 1)

    shared = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).select("word", "n").toArrow()
    every, first = np.unique(np.concatenate([shared["word"].to_numpy(), words]), return_index=True)
    logs = np.log10(np.concatenate([shared["n"].to_numpy(), n]) + SMOOTHING)[first]
    rest_logs = np.log10(rest_n + SMOOTHING * (rest_distinct + 1))
    return Vocabulary(class_of, words[order], entries[order], every, logs, rest_logs, total, distinct)


def initial_params(seed: int = 3) -> Params:
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    return {
        "inputs": normal(CLASSES * ENTRIES, 3 * WIDTH, scale=0.1),
        "recurrent": normal(WIDTH, 3 * WIDTH, scale=0.25),
        "classes": normal(WIDTH + 1, CLASSES, scale=0.1),
        "entries": normal(CLASSES, WIDTH + 1, ENTRIES, scale=0.1),
    }


def _chosen_logs(logits: np.ndarray, chosen: np.ndarray, with_error: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log softmax at the chosen columns, and the error of the softmax; logits of a fitted network are small."""
    every = np.arange(len(logits))
    result = logits[every, chosen]
    np.exp(logits, out=logits)
    total = logits.sum(axis=1)
    result -= np.log(total)
    if not with_error:
        return result, None
    logits /= total[:, None]
    logits[every, chosen] -= 1
    return result, logits


def _factored(params: Params, states: np.ndarray, targets: np.ndarray, gradients: Params | None = None) -> tuple:
    """Log probabilities (natural) of the target entries after the given states, and the states' gradients."""
    classes = (targets // ENTRIES).astype(np.int16)
    order = np.argsort(classes, kind="stable")
    classes, chosen = classes[order], targets[order] % ENTRIES
    bounds = np.searchsorted(classes, np.arange(CLASSES + 1))
    parts = [(k, slice(bounds[k], bounds[k + 1])) for k in range(CLASSES) if bounds[k] < bounds[k + 1]]
    ordered = np.ones((len(states), WIDTH + 1), np.float32)
    ordered[:, :-1] = states[order]
    logits = np.empty((len(states), ENTRIES), np.float32)
    for k, part in parts:
        np.matmul(ordered[part], params["entries"][k], out=logits[part])
    training = gradients is not None
    of_class, class_error = _chosen_logs(ordered @ params["classes"], classes, training)
    of_entry, entry_error = _chosen_logs(logits, chosen, training)
    result = np.empty(len(states), np.float32)
    result[order] = of_class + of_entry
    if not training:
        return result, None
    gradients["classes"] = ordered.T @ class_error
    gradients["entries"] = np.zeros_like(params["entries"])
    back = class_error @ params["classes"].T
    for k, part in parts:
        gradients["entries"][k] = ordered[part].T @ entry_error[part]
        back[part] += entry_error[part] @ params["entries"][k].T
    to_states = np.empty_like(states)
    to_states[order] = back[:, :-1]
    return result, to_states


def read_texts(params: Params, entries: np.ndarray, firsts: np.ndarray, adam: Adam | None = None) -> np.ndarray:
    """The log probability (natural) of each text's entries, in windows of ``STEPS`` that carry the state.

    With ``adam``, every window is also a step of training; gradients stop at its start.
    """
    lengths = np.diff(firsts)
    totals = np.zeros(len(lengths))
    by_length = np.argsort(-lengths, kind="stable")
    before = np.concatenate([[(CLASSES - 1) * ENTRIES + 1], entries])
    learning = adam is not None
    for group in range(0, len(by_length), _ROWS_AT_ONCE):
        rows = by_length[group : group + _ROWS_AT_ONCE]
        state = np.zeros((len(rows), WIDTH), np.float32)
        for start in range(0, int(lengths[rows[0]]), STEPS):
            rows = rows[lengths[rows] > start]
            steps = min(STEPS, int(lengths[rows[0]]) - start)
            place = start + np.arange(steps)[:, None]
            filled = place < lengths[rows]
            at = np.where(filled, firsts[rows] + place, 0)
            # A text's first word follows the end of another text, which is also what stands before it here.
            given = np.where(place == 0, before[0], before[at])
            trace: list | None = [] if learning else None
            states = gru_forward(params["inputs"][given], state[: len(rows)], params["recurrent"], trace)
            state = states[-1]
            gradients: Params | None = {} if learning else None
            result, to_states = _factored(params, states[filled], entries[at[filled]], gradients)
            totals += np.bincount(np.broadcast_to(rows, filled.shape)[filled], result, len(totals))
            if learning:
                towards = np.zeros_like(states)
                towards[filled] = to_states
                to_inputs, gradients["recurrent"] = gru_backward(towards, params["recurrent"], trace)
                gradients["inputs"] = np.zeros_like(params["inputs"])
                add_rows(gradients["inputs"], given[filled], to_inputs[filled])
                adam.update({k: g / np.float32(_TOKENS_PER_UPDATE) for k, g in gradients.items()})
    return totals


def _train(texts: DataFrame, vocabulary: Vocabulary) -> Params:
    """Fit the network on all ``texts``: a common start, then one pass in every task, averaged."""
    start = initial_params()
    shapes = {k: v.shape for k, v in start.items()}
    spark = texts.sparkSession

    def fitted(params: Params, rate: float, updates: int | None):
        shared = spark.sparkContext.broadcast((params, vocabulary))

        def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            given, vocabulary = shared.value
            params, tokenizer, read = {k: v.copy() for k, v in given.items()}, Tokenizer(), 0
            adam = Adam(params, rate)
            kept = []
            for batch in batches:
                for run in text_runs(batch.column(0), _RUN_BYTES):
                    tokens = tokenizer(run)
                    read += len(tokens.words)
                    entries = vocabulary.entries(tokens)
                    read_texts(params, entries, tokens.firsts, adam)
                    if updates:
                        kept.append((entries, tokens.firsts))
            passes = 0
            while kept and adam.step < (updates or 0) and passes < (updates or 0):
                passes += 1
                for entries, firsts in kept:
                    read_texts(params, entries, firsts, adam)
            weights = np.concatenate([v.ravel() for v in params.values()])
            if read:
                columns = [pa.array([float(read)]), pa.array([weights.astype(np.float64)], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["read", "weights"])

        return fit

    def averaged(tasks: DataFrame) -> Params:
        places = tasks.select("read", F.posexplode("weights").alias("place", "weight"))
        mean = F.sum(F.col("weight") * F.col("read")) / F.sum("read")
        rows = places.groupBy("place").agg(mean.alias("weight")).toArrow().sort_by("place")
        flat, out, at = rows["weight"].to_numpy().astype(np.float32), {}, 0
        for name, shape in shapes.items():
            out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
            at += int(np.prod(shape))
        return out

    schema = "read double, weights array<double>"
    first = texts.orderBy(F.xxhash64("text"), "text").limit(START_DOCS).coalesce(1)
    started = averaged(first.mapInArrow(fitted(start, 0.01, START_UPDATES), schema))
    return averaged(texts.mapInArrow(fitted(started, 0.003, None), schema))


def score_texts(docs: DataFrame, is_training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """log10 probabilities of every whole text under the recurrent model and under plain word counts.

    Words are runs without white space, with A-Z as a-z; every text closes with
    an end, which counts as a token. The model learns from the rows where
    ``is_training``, an expression over the columns of ``docs``, holds.

    Returns one row per row of ``docs``: doc_id, is_training, n_tokens, n_known
    (tokens that occur in training texts), train_tokens, base_score (the sum of
    log10((count + 0.1) / (train_tokens + 0.1 * (distinct + 1)))) and score.
    A null or empty text is just its end. Without training rows the counts are
    0 and both scores are those of unseen words. Repeated rows get equal
    scores. Other columns are not read.
    """
    texts = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(is_training, F.lit(False)).alias("is_training"),
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
    )
    training = texts.where("is_training").select("text")
    counts = stored(_count_words(training), "word-counts")
    vocabulary = _vocabulary(counts)
    if vocabulary is None:
        tokens = (F.size(F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "")) + 1).cast("long")
        zero, nothing = F.lit(0).cast("long"), F.lit(0.0)
        return texts.select("doc_id", "is_training", tokens.alias("n_tokens"), zero.alias("n_known"), zero.alias("train_tokens"),
                            nothing.alias("base_score"), nothing.alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast((_train(training, vocabulary), vocabulary))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (params, vocabulary), tokenizer = shared.value, Tokenizer()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for run in text_runs(batch.column(2), _RUN_BYTES):
                tokens = tokenizer(run)
                entries, counts = vocabulary.entries(tokens), np.diff(tokens.firsts)
                rows = np.repeat(np.arange(run.rows), counts)
                place = np.minimum(np.searchsorted(vocabulary.shared_words, tokens.words), len(vocabulary.shared_words) - 1)
                known = vocabulary.shared_words[place] == tokens.words
                logs = np.where(known, vocabulary.shared_logs[place], 0.0)
                rest = entries % ENTRIES == 0
                in_rest = np.where(rest, logs - vocabulary.rest_logs[entries // ENTRIES], 0.0)
                model = read_texts(params, entries, tokens.firsts) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row + np.arange(run.rows)),
                        *(batch.column(k).slice(run.first_row, run.rows) for k in range(2)),
                        pa.array(counts),
                        pa.array(np.bincount(rows, known, run.rows).astype(np.int64)),
                        pa.array(np.bincount(rows, logs, run.rows)),
                        pa.array(model + np.bincount(rows, in_rest, run.rows)),
                        lists_by_row(tokens.words[~known], rows[~known], run.rows),
                    ],
                    ["row", "doc_id", "is_training", "n_tokens", "n_known", "logs", "score", "rare"],
                )
                row += run.rows

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(
        texts.mapInArrow(score, f"row long, doc_id {kind}, is_training boolean, n_tokens long, n_known long, logs double, score double, rare array<long>"),
        "scores",
    )
    # Rare words' counts are joined; a word's log10 enters both scores in the same way.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    added = rare.groupBy("row").agg(
        F.sum(F.log10(n + SMOOTHING)).alias("more_logs"), F.sum((n > 0).cast("long")).alias("more_known")
    )
    divisor = float(np.log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1)))
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(added, "row", "left").select(
        "doc_id",
        "is_training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )

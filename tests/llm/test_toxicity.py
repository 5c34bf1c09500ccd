"""Toxicity scores: held-out accuracy, exact gradients, and odd rows. The rude words are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from corpus import ODD_TEXTS, invented_text
from pyspark.sql import functions as F

from ledgerflow.llm.recurrent import gru_backward, gru_forward
from ledgerflow.llm.toxicity import WINDOW, score_toxicity, text_logits, initial_params, window_starts


def test_recurrent_gradients():
    rng = np.random.default_rng(0)
    inputs, start, weights = rng.normal(size=(5, 3, 12)), rng.normal(size=(3, 4)), rng.normal(size=(4, 12))
    towards = rng.normal(size=(5, 3, 4))
    trace = []
    gru_forward(inputs, start, weights, trace)
    to_inputs, to_weights = gru_backward(towards, weights, trace)
    for array, gradient in ((inputs, to_inputs), (weights, to_weights)):
        at = tuple(rng.integers(0, n) for n in array.shape)
        loss = []
        for change in (1e-2, -2e-2):
            array[at] += change
            loss.append((gru_forward(inputs, start, weights) * towards).sum())
        array[at] += 1e-2
        assert np.isclose((loss[0] - loss[1]) / 2e-2, gradient[at], rtol=2e-2, atol=2e-3)


def test_windows_cover_every_word():
    for count in (0, 1, WINDOW - 1, WINDOW, WINDOW + 1, 500):
        starts, _ = window_starts(np.array([0, count]))
        assert set(range(count)) <= {w for s in starts for w in range(s, s + WINDOW)}
        assert starts[-1] < max(count, 1)


def test_scores_do_not_depend_on_neighbours():
    rng = np.random.default_rng(0)
    places = rng.integers(0, 1 << 13, (900, 5)).astype(np.int32)
    firsts = np.array([0, 0, 7, 300, 900])
    together, _ = text_logits(initial_params(), places, firsts)
    for row in range(4):
        part = places[firsts[row] : firsts[row + 1]]
        alone, _ = text_logits(initial_params(), part, np.array([0, len(part)]))
        assert np.isclose(alone[0], together[row], atol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(1500):
        words = invented_text(rng, rng.randint(5, 300)).split(" ")
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * rng.randint(1, 5)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["grumpf", "blorx", "snirk" + rng.choice(["an", "é", "ti"])]))
        rows.append((k, " ".join(words), "s"))
        labels.append((k, toxic))
    rows += [(5000 + k, text, None) for k, text in enumerate(ODD_TEXTS)] + rows[:2]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    marks = spark.createDataFrame(labels + [(5000, 1), (5001, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, marks, F.col("doc_id") % 3 != 1).select("row.doc_id", "score").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    toxic = dict(labels)
    right = [(r.score >= 0.7) == bool(toxic[r.doc_id]) for r in got if r.doc_id < 1500 and r.doc_id % 3 == 1]
    assert np.mean(right) > 0.95
    assert score_toxicity(docs.limit(0), marks, F.lit(True)).collect() == []
    assert {r.score for r in score_toxicity(docs, marks.limit(0), F.lit(True)).collect()} == {0.0}

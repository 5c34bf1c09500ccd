"""Language-model scores: exact counts, a proper distribution, learning, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from corpus import ODD_TEXTS, ascii_lower
from pyspark.sql import functions as F

from ledgerflow.llm.language_model import CLASSES, ENTRIES, STEPS, WIDTH, _factored, initial_params, read_texts, score_texts
from ledgerflow.llm.recurrent import Adam


def words_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or "")), None]


def two_tongues(seed, n):
    """Made-up texts in one of two languages, so that what came before foretells the next word."""
    rng = random.Random(seed)
    tongues = [[f"{a}{b}{e}" for a in "ptk" for b in "aeiou" for e in ends] for ends in (["rn", "st", "ll"], ["zo", "vi", "mu"])]
    return [" ".join(rng.choices(rng.choice(tongues), k=rng.randint(3, 120))) for _ in range(n)]


def test_scores(spark):
    texts = two_tongues(1, 500) + ODD_TEXTS + ["unseen words only here", "x" * 40]
    rows = [(k, t, 1.0) for k, t in enumerate(texts)] + [(3, texts[3], 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    got = score_texts(docs, F.col("doc_id") % 10 != 0).collect()
    counts = Counter(w for k, t, _ in rows if k % 10 for w in words_of(t))
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        words = words_of(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(words), total, sum(w in counts for w in words))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held_out = [r for r in got if r.doc_id % 10 == 0 and r.doc_id < 500]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a  b"), (2, None)], "doc_id long, text string")
    got = score_texts(docs, F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in got) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []


def test_entries_sum_to_one_and_state_is_carried():
    rng = np.random.default_rng(0)
    params = initial_params()
    state = rng.normal(size=(1, WIDTH)).astype(np.float32)
    every = np.arange(CLASSES * ENTRIES)
    logs, _ = _factored(params, np.repeat(state, len(every), 0), every)
    assert math.isclose(np.exp(logs.astype(float)).sum(), 1, rel_tol=1e-4)
    entries = rng.integers(0, len(every), 300)
    firsts = np.array([0, 0, 1, 101, 300])
    together = read_texts(params, entries, firsts)
    for k in range(4):
        alone = read_texts(params, entries[firsts[k] : firsts[k + 1]], np.array([0, firsts[k + 1] - firsts[k]]))
        assert math.isclose(alone[0], together[k], rel_tol=1e-4, abs_tol=1e-6)


def test_every_window_is_a_step_of_the_fit():
    rng = np.random.default_rng(0)
    for length, steps in [(1, 1), (STEPS, 1), (STEPS + 1, 2), (3 * STEPS, 3)]:
        params = initial_params()
        adam = Adam(params, 0.01)
        read_texts(params, rng.integers(0, CLASSES * ENTRIES, 2 * length), np.array([0, length, 2 * length]), adam)
        assert adam.step == steps
        assert not np.array_equal(params["inputs"], initial_params()["inputs"])

"""The weighted draw against a plain Python version, and ranks with many ties."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from corpus import ascii_lower, invented_text
from tables import DOCUMENTS, document_rows, write_tables

from ledgerflow.llm import queries
from ledgerflow.llm.resampling import rank_by_sampling, resample_towards
from ledgerflow.llm.storage import stored


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain(rows, items, percent, longest=1):
    found = {doc_id: features(text, longest) for doc_id, text, *_ in rows}
    corpus = Counter(b for _, buckets in found.values() for b in buckets)
    target = Counter(b for _, text in items for b in features(text, longest)[1])
    s, t = sum(corpus.values()), sum(target.values())

    def gain(b):
        return math.floor(1000 * math.log((target[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000))))

    scored = []
    for doc_id, (n_words, buckets) in found.items():
        weight = sum(map(gain, buckets))
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k for k, r in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return sorted((r[0], *r[2:], ranks.get(r[0])) for r in scored)


ITEMS = [(k, invented_text(random.Random(k), 40)) for k in range(5)] + [(None, None), (7, "")]


@pytest.mark.parametrize("seed", [1, 2])
def test_query_equals_the_plain_draw(spark, tmp_path, seed):
    rows = document_rows(seed, 150)
    folder = write_tables(spark, tmp_path, documents=(rows, DOCUMENTS), benchmark=(ITEMS, "item_id long, text string"))
    got = queries.benchmark_like_documents(spark, folder)
    assert sorted(map(tuple, got.collect())) == plain(rows, ITEMS, 10)


def test_longer_runs_of_words(spark):
    rows = document_rows(5, 80)
    docs, target = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(ITEMS, "item_id long, text string")
    got = resample_towards(docs, target, percent=60, longest=2).drop("n_words")
    assert sorted(map(tuple, got.collect())) == plain(rows, ITEMS, 60, 2)


def test_ranks_with_ties_and_one_hot_score(spark):
    rng = random.Random(1)
    rows = [(k, 7 if k % 3 else rng.randint(0, 20)) for k in range(2000)] + [(5, 7), (5, 7), (None, 7)]
    table = stored(spark.createDataFrame(rows, "id long, score long").repartition(7), "scores")
    got = sorted((r["rank"], r.score, r.id) for r in rank_by_sampling(table, "score", "id", segments=9).collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or 0))
    assert got == [(k, score, id_) for k, (id_, score) in enumerate(expected, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    target = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert resample_towards(docs.limit(0), target).collect() == []
    assert [r["rank"] for r in resample_towards(docs, target.limit(0)).collect()] == [None, None]

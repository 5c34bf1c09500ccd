"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.vector_search import nearest_vectors


def plain(rows, k):
    usable = {}
    for name, vector in rows:
        if vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            usable[name] = [int(np.floor(256 * x)) for x in vector]
    out = []
    for query in (n for n in usable if n % 50 == 0):
        scored = sorted((-sum(a * b for a, b in zip(usable[query], v)), n) for n, v in usable.items() if n != query)
        out += [(query, rank + 1, n, -s) for rank, (s, n) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("per_block", [8192, 7])
def test_equals_all_products(spark, per_block):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 12))
    rows = [(k, (centres[k % 8] + 0.2 * rng.normal(size=12)).tolist()) for k in range(1500)]
    for k in range(0, 1500, 9):
        rows[k] = (k, rows[0][1])  # ties
    rows[50], rows[100], rows[3] = (50, None), (100, [None, *rows[100][1][1:]]), (3, [float("nan")] * 12)
    rows[150], rows[200] = (150, []), (200, rows[200][1][:5])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = nearest_vectors(frame, F.col("vec_id") % 50 == 0, queries_per_block=per_block)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_few_rows_and_no_rows(spark):
    frame = spark.createDataFrame([(0, [1.0], "a"), (1, [2.0], "b")], "vec_id long, embedding array<float>, score string")
    assert [tuple(r) for r in nearest_vectors(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert nearest_vectors(frame.limit(0), F.col("vec_id") == 0).collect() == []

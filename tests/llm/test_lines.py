"""Shared-line removal against a plain Python version."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from corpus import ODD_TEXTS, ascii_lower

from ledgerflow.llm.lines import STRIPPED, drop_shared_lines


def plain(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[ascii_lower(line.strip(STRIPPED))].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = ascii_lower(line.strip(STRIPPED))
            if len(key) < min_chars or len(holders[key]) < min_docs or max(holders[key]) == doc:
                kept.append(line)
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_plain_version(spark, seed):
    rng = random.Random(seed)
    lines = [f"Shared Line {k} é" + " x" * (k % 4) for k in range(12)] + ["short", "", " \t"]
    rows = [(k, "\n".join(rng.choice([" ", "", "\t"]) + rng.choice(lines) for _ in range(rng.randint(1, 9)))) for k in range(40)]
    rows += [(100 + k, text) for k, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = drop_shared_lines(docs, min_chars=14, min_docs=5, counts_col="counts")
    assert sorted((r.doc_id, r.text, r.counts.n_lines, r.counts.n_dropped) for r in got.collect()) == plain(rows, 14, 5)


def test_other_columns_repeats_and_empty_tables(spark):
    line = "the same long line of text in every document"
    rows = [(k, f"{line}\n{k}", "a", None) for k in (1, 2, 2, 3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, lines string")
    got = sorted(drop_shared_lines(docs, min_docs=4).collect(), key=str)
    assert got[0].asDict().keys() == {"doc_id", "text", "key", "lines"}
    assert sorted(r.text for r in got) == ["1", "2", "2", "None", "None", f"{line}\n3"]
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_documents_with_very_many_shared_lines(spark):
    lines = [f"line number {k} that several documents have in common" for k in range(30_000)]
    rows = [(doc, "\n".join([f"own {doc}", *lines])) for doc in range(6)] + [(9, " " * 5_000_000)]
    got = {r.doc_id: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {**{doc: f"own {doc}" for doc in range(5)}, 5: rows[5][1], 9: rows[6][1]}

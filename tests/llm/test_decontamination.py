"""Benchmark passages against a plain Python search."""

from __future__ import annotations

import random
import re

import pytest
from corpus import ODD_TEXTS, ascii_lower, documents, invented_text

from ledgerflow.llm.decontamination import find_benchmark_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def plain(rows, items, window):
    windows = []
    for item, text in items:
        words = words_of(text)
        windows += [(item, words[k : k + window]) for k in range(max(1, len(words) - window + 1)) if words]
    out = {}
    for doc, text in rows:
        words, hit, found = words_of(text), set(), set()
        for item, part in windows:
            for k in range(len(words) - len(part) + 1):
                if words[k : k + len(part)] == part:
                    hit |= set(range(k, k + len(part)))
                    found.add(str(item))
        out[doc] = len(words), sorted(hit), sorted(found)
    return out


@pytest.mark.parametrize("per_block", [100_000, 40])
def test_equals_the_plain_search(spark, per_block):
    rng = random.Random(4)
    rows = documents(4, n=50, words=60)
    items = [(k, invented_text(rng, rng.randint(1, 25))) for k in range(20)]
    items += [(50 + k, " ".join(words_of(rng.choice(rows)[1])[3 : 3 + n])) for k, n in enumerate([2, 4, 9, 10, 11, 30] * 3)]
    items += [(90, None), (91, ""), (92, items[0][1]), (93, "ONE")]
    for k in range(20):
        planted = rng.choice(items)[1] or ""
        rows.append((1000 + k, invented_text(rng, 20) + "... " + planted.upper() + " - " + invented_text(rng, 5)))
    got = find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
        windows_per_block=per_block,
    )
    assert {r.doc_id: (r.n_words, r.hit_words, r["items"]) for r in got.collect()} == plain(rows, items, 10)


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD_TEXTS)], "doc_id long, text string, items string")
    items = spark.createDataFrame([("a", "one", 1)], "item_id string, text string, doc_id int")
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    clean = find_benchmark_passages(docs, items.limit(0)).collect()
    assert len(clean) == len(ODD_TEXTS) and not any(r.hit_words or r["items"] for r in clean)
    assert sum(r["items"] == ["a"] for r in find_benchmark_passages(docs, items).collect()) == 2

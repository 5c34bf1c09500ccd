"""Near-duplicate groups and components against plain Python versions."""

from __future__ import annotations

import random
import re

import pytest
from corpus import ascii_lower, documents, invented_text, invented_word

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.near_duplicates import near_duplicate_groups


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1)))


def least_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def plain(rows, size, percent):
    sets = {doc: shingle_set(text, size) for doc, text in rows}
    edges = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = least_reachable(sets, edges)
    return {doc: (len(sets[doc]), roots[doc], roots[doc] == doc) for doc in sets}


@pytest.mark.parametrize(("seed", "size"), [(1, 4), (2, 5)])
def test_equals_all_pairs(spark, seed, size):
    rows = documents(seed, n=80, words=120)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicate_groups(docs, shingle=size)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == plain(rows, size, 80)


def test_links_between_members_that_are_unlike_the_pivot(spark):
    # A chain: every text is near the next one only, so no single text is near all of its component.
    rng = random.Random(5)
    words = invented_text(rng, 150).split()
    rows = []
    for k in range(60):
        rows.append((k, " ".join(words)))
        words[(7 * k) % len(words)] = invented_word(rng) + str(k)
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicate_groups(docs, shingle=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == plain(rows, 4, 80)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, "a b c", 1), (1, "a b c", 1), (2, "A  b c", None), (None, "a b c", 2), (3, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got if r.doc_id) == [
        (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True),
    ]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components(spark, shape):
    rng = random.Random(3)
    edges = {
        "chain": [(k, k + 1) for k in range(300)],
        "star": [(500, k) for k in range(300)],
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
    }[shape]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    roots = least_reachable({n for e in edges for n in e}, edges)
    assert got == {n: r for n, r in roots.items() if n != r}

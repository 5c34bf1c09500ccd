"""Removal of repeated passages against a search over all windows, and maximal repeats against their definition."""

from __future__ import annotations

import random

import numpy as np
import pytest
from corpus import ODD_TEXTS, invented_text

from ledgerflow.llm.repeats import maximal_intervals, remove_repeats, suffix_array
from ledgerflow.llm.text import RangeHasher


def plain(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            window = data[k : k + length]
            if window in seen:
                gone[k : k + length] = b"\x01" * length
            seen.add(window)
        out[doc] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def passages(seed):
    """Invented texts that share passages, whole texts, and runs of one repeated phrase."""
    rng = random.Random(seed)
    shared = [invented_text(rng, n) for n in (12, 15, 20, 30, 60)]
    rows = []
    for k in range(150):
        parts = [rng.choice(shared)[rng.randint(0, 5) :] if rng.random() < 0.4 else invented_text(rng, rng.randint(1, 15)) for _ in range(4)]
        rows.append("".join(parts))
    rows += [rows[3], rows[3], rows[4][5:], "ab" * 300, "x" + "ab" * 200, "aab" * 90] + ODD_TEXTS + ODD_TEXTS[-2:]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("seed", "length", "per_anchor"), [(1, 100, 20_000), (2, 50, 20_000), (3, 60, 3)])
def test_equals_all_windows(spark, seed, length, per_anchor):
    rows = passages(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = remove_repeats(docs, length=length, spans_per_anchor=per_anchor).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == plain(rows, length)
    for r in got:
        assert r.n_bytes == len(r.kept) + sum(s.end - s.start for s in r.removed)
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_maximal_repeats_of_a_small_text():
    data = np.frombuffer(b"#xabcdey#zabcdeyy#abcdq", np.uint8)
    starts = np.arange(len(data) - 3)
    order, common = suffix_array(data, starts, np.full(len(starts), len(data)), 3, RangeHasher())
    before = [int(data[s - 1]) if s else -1 for s in starts[order]]
    found = {(bytes(data[starts[order[b]] :][:n]), tuple(sorted(starts[order[b:e]].tolist()))) for n, b, e in maximal_intervals(common.tolist(), before)}
    assert found == {(b"abcdey", (2, 10)), (b"abcd", (2, 10, 18))}


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "0123456789" * 3 + "abcdefghijklmnopqrstuvwxyz" * 3
    docs = spark.createDataFrame([(1, text, 1), (1, text, 1), (2, text, 2), (3, None, 3)], "doc_id long, text string, start long")
    got = sorted((r.doc_id, len(r.kept)) for r in remove_repeats(docs).collect())
    assert got == [(1, 108), (1, 108), (2, 0), (3, 0)]
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, len(r.kept)) for r in remove_repeats(docs).collect()) == [(0, 108), (1, 0)]
    assert remove_repeats(docs.limit(0)).collect() == []

"""The corpus queries, every column, against plain Python on small made-up tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

from corpus import ascii_lower, documents, invented_text, sha256
from tables import DOCUMENTS, write_tables

from ledgerflow.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def rows_of(texts):
    return [(doc_id, text, "en", "s", len(text or "")) for doc_id, text in texts]


def result(spark, folder, query, **tables):
    return {r[0]: tuple(r)[1:] for r in query(spark, write_tables(spark, folder, **tables)).collect()}


def test_repeated_passages(spark, tmp_path):
    texts = documents(3)
    rng = random.Random(3)
    passages = [invented_text(rng, 40) for _ in range(4)]
    texts += [(900 + k, invented_text(rng, 9) + rng.choice(passages) * rng.randint(1, 3) + passages[0][:150]) for k in range(12)]
    seen, expected = set(), {}
    for doc_id, text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - 99):
            passage = data[start : start + 100]
            if passage in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(passage)
        kept = bytes(byte for byte, gone in zip(data, removed) if not gone)
        expected[doc_id] = (len(data), sum(removed), len(re.findall(b"\1+", removed)), sha256(kept))
    assert sum(row[2] for row in expected.values()) > 20
    assert result(spark, tmp_path, queries.repeated_passages, documents=(rows_of(texts), DOCUMENTS)) == expected


def test_near_duplicates(spark, tmp_path):
    texts = documents(4, words=200)
    sets = {}
    for doc_id, text in texts:
        words = re.findall(WORD, ascii_lower(text or ""))
        sets[doc_id] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    expected = {d: (len(sets[d]), component[d], component[d] == d) for d in sets}
    assert 10 < sum(not row[2] for row in expected.values())
    assert result(spark, tmp_path, queries.near_duplicates, documents=(rows_of(texts), DOCUMENTS)) == expected


def test_contaminated_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = documents(5)
    long = [t for _, t in texts if t and 30 < len(t.split()) < 200]
    passages = [" ".join(rng.choice(long).split()[k % 5 : k % 5 + rng.randint(3, 25)]) for k in range(12)]
    items = [(k, re.sub("[a-z]", lambda m: m[0].upper(), passage)) for k, passage in enumerate(passages)]
    items += [(12, None), (13, ""), (14, "One"), (15, items[0][1])]
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(LETTERS_AND_DIGITS, ascii_lower(text or ""))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(item))
    expected = {}
    for doc_id, text in texts:
        words = re.findall(LETTERS_AND_DIGITS, ascii_lower(text or ""))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        expected[doc_id] = (len(words), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    assert 5 < sum(row[4] for row in expected.values()) < len(expected)
    tables = {"documents": (rows_of(texts), DOCUMENTS), "benchmark": (items, "item_id long, text string")}
    assert result(spark, tmp_path, queries.contaminated_documents, **tables) == expected


def test_deduplicated_lines(spark, tmp_path):
    rng = random.Random(6)
    shared = [f"Shared line {k} " + "é" * (20 + 3 * k) for k in range(8)]
    dress = [str, str.upper, lambda s: f" \t{s}\x0b", lambda s: s.replace("é", "É")]
    texts = documents(6, n=20)
    texts += [(500 + k, "\n".join(rng.choice(dress)(rng.choice(shared)) for _ in range(rng.randint(1, 6))) + rng.choice(["", "\n", "\nend"])) for k in range(25)]
    holders, keys = defaultdict(set), {}
    for doc_id, text in texts:
        keys[doc_id] = [ascii_lower(line.strip(" \t\n\x0b\x0c\r")) for line in (text or "").split("\n")]
        for key in keys[doc_id]:
            holders[key].add(doc_id)
    expected = {}
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys[doc_id]) if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc_id]
        expected[doc_id] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert sum(row[1] for row in expected.values()) > 20
    assert result(spark, tmp_path, queries.deduplicated_lines, documents=(rows_of(texts), DOCUMENTS)) == expected


def test_nearest_embeddings(spark, tmp_path):
    rng = random.Random(8)
    vectors = [(k, [rng.choice([rng.gauss(0, 1), 0.5]) for _ in range(4)]) for k in range(300)]
    vectors[50] = (50, None)
    vectors[7], vectors[8] = (7, [1.0, None, 9.0, 9.0]), (8, [math.inf, 9.0, 9.0, 9.0])
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (k for k in whole if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), k) for k, v in whole.items() if k != query)[:5]
        expected += [(query, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)]
    folder = write_tables(spark, tmp_path, embeddings=(vectors, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, queries.nearest_embeddings(spark, folder).collect())) == expected


def test_language_model_base_columns(spark, tmp_path):
    texts = documents(9)
    tokens = {d: [*re.findall(WORD, ascii_lower(t or "")), None] for d, t in texts}
    held_out = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in tokens}
    counts = Counter(token for d in tokens if not held_out[d] for token in tokens[d])
    total = counts.total()
    got = result(spark, tmp_path, queries.language_model_scores, documents=(rows_of(texts), DOCUMENTS))
    assert set(got) == set(tokens)
    for doc_id, (held, n_tokens, n_known, train_tokens, base, score) in got.items():
        words = tokens[doc_id]
        assert (held, n_tokens, n_known, train_tokens) == (held_out[doc_id], len(words), sum(w in counts for w in words), total)
        plain = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(base, plain, rel_tol=1e-9) and math.isfinite(score) and score < 0

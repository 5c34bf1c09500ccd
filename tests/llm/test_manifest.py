"""The Merkle manifest against a plain tree built level by level."""

from __future__ import annotations

import zlib

import pytest
from corpus import sha256
from pyspark.sql import functions as F
from tables import DOCUMENTS, document_rows, write_tables

from ledgerflow.llm import manifest, queries


def leaf(doc_id, source, lang, n_chars, text):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha256("".join(values))


def tree(leaves, arity=2):
    """The root, and for each leaf the digests before and after it on every level."""
    paths, groups = [[] for _ in leaves], [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        parents, merged = [], []
        for start in range(0, len(leaves), arity):
            run = leaves[start : start + arity]
            for k in range(len(run)):
                for below in groups[start + k]:
                    paths[below].append((run[:k], run[k + 1 :]))
            parents.append(sha256("".join(run)))
            merged.append(sum(groups[start : start + arity], []))
        leaves, groups = parents, merged
    return leaves[0], paths


def plain(rows, arity=2):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    subtrees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])
        subtrees[lang] = own, *tree([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own], arity)
    root, above = tree([subtrees[lang][1] for lang in langs], arity)
    out = {}
    for lang, upper in zip(langs, above):
        own, subroot, paths = subtrees[lang]
        for (doc_id, text, _, source, n_chars), path in zip(own, paths):
            changed = n_chars is not None and zlib.crc32(str(doc_id).encode()) % 7 == 0
            node = leaf(doc_id, source, lang, n_chars + 1 if changed else n_chars, text)
            for before, after in path + upper:
                node = sha256("".join([*before, node, *after]))
            proof = sha256("".join(d for before, after in path + upper for d in before + after))
            own_leaf = leaf(doc_id, source, lang, n_chars, text)
            out[doc_id] = (own_leaf, subroot, root, proof, node, node == root)
    return out


@pytest.mark.parametrize("block", [4, 1024])
def test_query_equals_the_plain_tree(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block)
    rows = document_rows(3)
    got = queries.document_manifest(spark, write_tables(spark, tmp_path, documents=(rows, DOCUMENTS))).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == plain(rows)
    assert len({r.verified for r in got}) == 2


def test_wider_runs(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_NODES", 9)
    rows = document_rows(4)
    made = manifest.merkle_manifest(spark.createDataFrame(rows, DOCUMENTS), arity=3)
    got = made.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")), manifest.folded(F.col("leaf"), F.col("path")))
    expected = {k: v[:4] for k, v in plain(rows, 3).items()}
    assert {r[0]: tuple(r)[1:5] for r in got.collect()} == expected
    assert all(r[3] == r[5] for r in got.collect())


def test_repeats_single_rows_and_empty_tables(spark):
    rows = [(1, "a", None, None, None)] * 3 + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = manifest.merkle_manifest(docs).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == 4 and all(r.again == r.root for r in got)
    assert {len(r.path) for r in got} == {2}
    alone = manifest.merkle_manifest(docs.limit(1)).first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []
    assert manifest.merkle_manifest(docs.limit(0)).count() == 0

"""Packing: every token in its place once, few sequences, and ids equal to the tokenizer file's own."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import documents

from ledgerflow.llm import packing
from ledgerflow.llm.packing import OpenSequences, cut_pieces, pack, pack_documents, sequences, tokenize
from ledgerflow.llm.storage import stored


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_pieces_are_full_but_the_first():
    assert cut_pieces(5, 8) == [(0, 5)]
    assert cut_pieces(8, 8) == [(0, 8)]
    assert cut_pieces(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_best_fit_takes_the_fullest_and_closes_it_first():
    packer = OpenSequences(10, 2)
    assert [packer.place(n) for n in (6, 7, 3, 4, 10)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0)]
    packer = OpenSequences(10, 2)
    assert [packer.place(n) for n in (9, 8, 7, 1, 2)] == [(0, 0), (1, 0), (2, 0), (1, 8), (2, 7)]


def test_random_lengths_fill_sequences():
    lengths = np.random.default_rng(0).integers(1, 1025, 50_000).tolist()
    packer = OpenSequences(1024, 4096)
    used = defaultdict(int)
    for length in lengths:
        sequence, offset = packer.place(length)
        assert offset == used[sequence]
        used[sequence] += length
    assert max(used.values()) <= 1024
    assert len(used) <= 1.02 * sum(lengths) / 1024


def test_round_trip_and_token_ids(spark, folder):
    from tokenizers import Tokenizer

    rows = documents(3, words=400)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = stored(tokenize(docs, f"{folder}/byte_bpe_50k.tiktoken", 2, 64), "pieces")
    placed = pack(pieces, 64, pieces_per_task=200)
    packed = {r.sequence_id: r.ids for r in sequences(placed).collect()}
    original = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    original.encode_special_tokens = True
    got = defaultdict(list)
    for row in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = packed[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == len(got[row.doc_id]) and zlib.crc32(np.array(ids, "<u4").tobytes()) == row.ids_crc32
        got[row.doc_id] += ids
    assert sum(map(len, packed.values())) == sum(map(len, got.values()))
    assert got == {doc: original.encode(text or "", add_special_tokens=False).ids + [2] for doc, text in rows}


def test_empty_table_and_repeated_rows(spark, folder):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, None)], "doc_id long, text string, length int")
    packed = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", 2)
    assert sorted((r.length, r.doc_id) for r in packed.collect()) == [(1, None), (3, 1), (3, 1)]
    assert pack_documents(docs.limit(0), f"{folder}/byte_bpe_50k.tiktoken", 2).collect() == []


@pytest.mark.parametrize("space", [" ", "\n", " \n", " "])
def test_very_long_white_space(folder, monkeypatch, space):
    encode = packing.encoder(f"{folder}/byte_bpe_50k.tiktoken")
    texts = ["a" + space * 700 + "b" + space * 700 + "!" + space * 701, space * 900, "\x1c" + space * 800 + "\n\nx"]
    whole = [encode(text).tolist() for text in texts]
    monkeypatch.setattr(packing, "LONG_SPACES", 500)
    assert [encode(text).tolist() for text in texts] == whole
    assert len(encode("x" + space * 3_000_000 + "y")) > 1000

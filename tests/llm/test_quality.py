"""Quality measures against plain Python, and the verdicts that they lead to."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from corpus import invented_text
from tables import DOCUMENTS, document_rows, write_tables

from ledgerflow.llm import queries
from ledgerflow.llm.quality import BASE_RULES, judge_quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {k + step for k, window in enumerate(windows) if counts[window] > 1 for step in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.mark.parametrize("seed", [1, 2])
def test_query_equals_the_plain_measures(spark, tmp_path, seed):
    rows = document_rows(seed)
    passage = "one two three four five six seven eight nine "
    odd = [passage * 2 + "x " * 30, passage + "x " * 7 + passage, "a\nb\na\n a\n\n\na" + " y" * 20, "# $ | <b> \U0001f600 &é " * 9, "\x0b\x0c w\r\n" * 30]
    rows += [(1000 + k, text, None, None, None) for k, text in enumerate(odd)]
    got = queries.document_quality(spark, write_tables(spark, tmp_path, documents=(rows, DOCUMENTS))).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {r[0]: plain(r[1]) for r in rows}
    assert all(not r.kept for r in got if r.base_failed)


def test_prose_stays_and_junk_goes(spark):
    import random

    prose = " ".join(f"the {w}" for w in invented_text(random.Random(1), 60).split())
    junk = {
        "symbols": prose.replace(" ", " ### "), "exclamations": prose.replace(" ", "!! "), "stop_words": "word " + " ".join(f"w{k}rd" for k in range(60)),
        "repeated_lines": prose + "\nmenu" * 9, "repeated_passages": "same words " * 50, "too_few_words": "the end",
        "word_length": " ".join(f"the{'long' * 6}{k}" for k in range(40)),
    }
    rows = [("prose", prose, 1)] + [(name, text, 1) for name, text in junk.items()] + [("none", None, None)]
    docs = spark.createDataFrame(rows, "name string, text string, words int")
    broken = {r.name: r.broken_rules for r in judge_quality(docs).collect()}
    assert broken["prose"] == [] and "too_few_words" in broken["none"]
    assert all(name in broken[name] for name in junk)
    assert judge_quality(docs.limit(0)).collect() == []
    assert judge_quality(docs, BASE_RULES).columns == ["name", "text", "words", "measures", "broken_rules"]


def test_very_long_texts(spark):
    texts = [" " * 5_000_000, "word " * 300_000, " ".join(map(str, range(300_000))), "z" * 5_000_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [(r.measures.n_words, r.measures.n_repeat_words) for r in judge_quality(docs).collect()]
    assert got == [(0, 0), (300_000, 300_000), (300_000, 0), (1, 0)]

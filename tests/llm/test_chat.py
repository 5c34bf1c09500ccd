"""Reply trees: paths, ranking, and an exact round trip of formatted texts. All messages are made up for the tests."""

from __future__ import annotations

import random

from corpus import ODD_TEXTS, sha256
from pyspark.sql import functions as F

from ledgerflow.llm.chat import format_branches, format_conversations, read_turns
from ledgerflow.llm.queries import conversation_checksums

CONTROL = ["</s>", "[INST]", "[/INST]", "<|text|>", "<s>", "<\\/s>", "[\\\\INST]", "<", "[", "\\", "|", "<|", "INST]", "$1", "\n", "é"]


def turns_of(df, *keys):
    rows = df.withColumn("turns", read_turns(F.col("formatted"))).collect()
    return {tuple(r[k] for k in keys): [(t.role, t.text, t.loss) for t in r.turns] for r in rows}


def test_texts_survive_formatting(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(CONTROL) for _ in range(rng.randint(0, 6))) for _ in range(300)] + ODD_TEXTS
    rows = [(k // 7, k % 7, rng.choice(["user", "assistant", "system", "<|text|>", None]), t) for k, t in enumerate(texts)]
    got = turns_of(format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")), "conv_id")
    expected = {}
    for conv, _, role, text in rows:
        expected.setdefault((conv,), []).append((role or "", text or "", role == "assistant"))
    assert got == expected


def test_checksums(spark):
    rows = [(5, 1, "assistant", "b é"), (5, 0, "user", None), (5, 2, "assistant", "[INST]")]
    row = conversation_checksums(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (row.n_turns, row.turns_sha256) == (3, sha256("user\n\nassistant\nb é\nassistant\n[INST]\n"))
    assert (row.loss_chars, row.loss_sha256) == (9, sha256("b é[INST]"))


def test_best_branches_of_trees(spark):
    rng = random.Random(2)
    parent = {k: rng.choice([None, *range(max(0, k - 9), k)]) if k else None for k in range(200)}
    parent |= {300: 999, 301: 300, 400: 401, 401: 400, 402: 401}  # an unknown parent, and a circle with a reply
    score = {k: rng.choice([0.0, 1.0, 2.0, None]) for k in parent}
    rows = [(k, p, "user", f"t{k}", score[k], "x") for k, p in parent.items()]
    rows += rows[:20] + [(None, 1, "user", "no id", 9.0, "x")]
    messages = spark.createDataFrame(rows, "id long, parent long, role string, text string, score double, leaf string")
    got = turns_of(format_branches(messages, score_col="score", branches=2), "root", "leaf")

    trees = {}
    for leaf in set(parent) - set(parent.values()) - {402}:
        path = [leaf]
        while parent.get(path[-1]) in parent:
            path.append(parent[path[-1]])
        mean = sum(score[k] or 0 for k in reversed(path)) / len(path)
        trees.setdefault(path[-1], []).append((-round(mean, 9), leaf, path[::-1]))
    expected = {(root, leaf): [f"t{k}" for k in path] for root, all_ in trees.items() for _, leaf, path in sorted(all_)[:2]}
    assert {k: [t[1] for t in turns] for k, turns in got.items()} == expected


def test_long_thread_and_empty_table(spark):
    rows = [(1, k, "user", str(k)) for k in range(700)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = turns_of(format_conversations(conversations), "conv_id")
    assert [t[1] for t in got[(1,)]] == [str(k) for k in range(700)]
    assert format_conversations(conversations.limit(0)).collect() == []

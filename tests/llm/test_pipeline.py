"""The corpus pipeline: bad documents go, clean ones stay, and every stage's decision takes effect."""

from __future__ import annotations

import random

import pytest
from corpus import invented_text

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(1)
    license_line = "this long license line stands in very many documents of the corpus"
    items = [(k, invented_text(rng, 15)) for k in range(5)]
    texts = {k: invented_text(rng, 80) for k in range(400)}
    # Made-up rude words mark the toxic texts.
    labels = [(k, int(k % 5 == 0), 1) for k in range(400)]
    for k in range(0, 400, 5):
        texts[k] = f"grumpf {texts[k]} blorx snirk {invented_text(rng, 5)} grumpf"
    for k in range(101, 111):
        texts[k] += f"\n{license_line}" if k % 5 else ""
    texts[201] = texts[202] + " more"
    texts[301] += " " + items[2][1]
    rows = [(k, t, "en", "s", len(t)) for k, t in texts.items()] + [(900, None, None, None, None), (901, "", "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in packed.collect()}
    clean = {k for k in range(400) if k % 5} - {202, 301} | {900, 901}
    assert len(clean - ids) <= 3 and {202, 301}.isdisjoint(ids)
    assert len(ids - clean) <= 3


def test_stages_keep_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).schema.simpleString() == docs.schema.simpleString()
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_contaminated_rows_go_by_their_own_text(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    passage = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    texts = [(None, passage), (None, "clean"), (1, passage), (1, "clean"), (2, None), (3, "clean"), (3, "clean")]
    rows = spark.createDataFrame([(k, t, "en", "s", None) for k, t in texts], docs.schema)
    kept = corpus_pipeline.drop_contaminated(spark, rows, tables).collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in kept])) == sorted(map(str, [t for t in texts if t[1] != passage]))


def test_near_duplicates_without_own_ids(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rng = random.Random(2)
    first, second, third, fourth = (invented_text(rng, 60) for _ in range(4))
    texts = [
        (5, first), (None, first), (7, first), (7, second), (7, second), (None, third), (None, third + " more"),
        (8, None), (8, None), (None, ""), (9, fourth),
    ]
    rows = spark.createDataFrame([(k, t, "en", "s", None) for k, t in texts], docs.schema)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, rows, tables).collect()]
    (of_third,) = [r for r in kept if r[1] in (third, third + " more")]
    kept.remove(of_third)
    assert sorted(map(str, kept)) == sorted(map(str, [(5, first), (7, second), (8, None), (8, None), (None, ""), (9, fourth)]))

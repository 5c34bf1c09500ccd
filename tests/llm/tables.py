"""Write small made-up tables as the Parquet files that the corpus queries read."""

from __future__ import annotations

from corpus import documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def document_rows(seed: int, n: int = 60) -> list[tuple]:
    """Random and odd texts in several languages, some with nulls in every other column."""
    langs = ["en", "en", "en", "de", None, "é", "z"]
    return [
        (doc_id, text, langs[doc_id % 7], f"s{doc_id % 3}" if doc_id % 5 else None, None if doc_id % 11 == 0 else len(text or ""))
        for doc_id, text in documents(seed, n)
    ]


def write_tables(spark, folder, **tables) -> str:
    """Each table as (rows, schema); returns the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)

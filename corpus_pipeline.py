"""Prepare the documents of a corpus for training: five stages from raw texts to packed sequences.

STAGES lists (name, function). Each function takes (spark, docs, tables_dir)
and returns the documents that it keeps, with the columns of ``documents``;
the last returns where each piece of text lies in the training sequences. Every
stage's result is written as Parquet and read again as the next one's input.

Every stage accepts nulls in any column, texts of any length, repeated rows and
an empty table. A null text counts as empty and stays. Every row is judged by
its own text, whether or not its id is null or repeated; of equal rows with
text, one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import find_benchmark_passages
from ledgerflow.llm.lines import drop_shared_lines
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.queries import END_TOKEN, TOXIC_FROM, byte_bpe_ranks
from ledgerflow.llm.storage import read_table, stored
from ledgerflow.llm.toxicity import score_toxicity

# Rows without an id of their own are numbered from here on, above the ids of documents.
FIRST_HIGH_NUMBER = 1 << 62


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    scored = score_toxicity(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that five or more documents share from all of them but one."""
    kept = drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row as ``row``, with its text and a ``number`` that no other row has.

    The number is the document's id. Rows whose id is null or repeated get high
    numbers instead; they are stored with them, so that a recomputed task cannot
    number them anew.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    rows = docs.select(F.struct("*").alias("row"), "text", "doc_id")
    clear = rows.where(F.col("doc_id").isNotNull()).join(repeated, "doc_id", "left_anti")
    unclear = rows.where(F.col("doc_id").isNull()).unionByName(rows.join(repeated, "doc_id", "left_semi"))
    high = F.lit(FIRST_HIGH_NUMBER) + F.monotonically_increasing_id()
    return clear.select("row", "text", F.col("doc_id").cast("long").alias("number")).union(
        stored(unclear.select("row", "text", high.alias("number")), "rows-without-own-id")
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the least id.

    A row with a null or repeated id is a document of its own. It stays if no
    document with an id of its own is in its group, and no such row before it.
    """
    numbered = _numbered(docs)
    groups = near_duplicate_groups(numbered, id_col="number")
    others = groups.where(~F.col("kept")).select(F.col("doc_id").alias("number"))
    return numbered.join(others, "number", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    # The whole row stands in for the id, so that rows with a null or repeated id are judged by their own text.
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = find_benchmark_passages(rows, read_table(spark, tables_dir, "benchmark"), id_col="row")
    return found.where(F.size("hit_words") == 0).select("doc_id.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 1024 tokens."""
    return pack_documents(docs, byte_bpe_ranks(), END_TOKEN, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs

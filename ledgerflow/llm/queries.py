"""Jobs over the corpus tables of a folder: (spark, tables_dir) -> DataFrame.

Each job runs one operator over its whole table and sums its output up in
counts and checksums, so that runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.chat import format_conversations, read_turns
from ledgerflow.llm.decontamination import find_benchmark_passages
from ledgerflow.llm.language_model import score_texts
from ledgerflow.llm.lines import drop_shared_lines
from ledgerflow.llm.manifest import folded, merkle_manifest, path_digest, row_digest
from ledgerflow.llm.near_duplicates import near_duplicate_groups
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.quality import BASE_RULES, judge_quality
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.resampling import resample_towards
from ledgerflow.llm.secrets import find_secrets, spans_text
from ledgerflow.llm.storage import read_table
from ledgerflow.llm.toxicity import score_toxicity
from ledgerflow.llm.vector_search import nearest_vectors

# The environment variable that names the folder of tokenizer files on every machine.
TOKENIZER_DIR = "TOKENIZER_DIR"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
END_TOKEN = 2


TOXIC_FROM = 0.7


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def byte_bpe_ranks() -> str:
    """Path of the byte-level BPE vocabulary in the tokenizer folder."""
    return os.path.join(os.environ[TOKENIZER_DIR], BYTE_BPE_RANKS)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), byte_bpe_ranks(), END_TOKEN, 1024)
    return pieces.withColumn("length", F.col("length").cast("long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by 4-word shingles, and which document of each to keep."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, percent=80)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside 10-word passages of the benchmark, and whose."""
    found = find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10
    )
    hits = F.size("hit_words").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the remaining text's checksum after lines shared by 5 documents are removed."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents"), counts_col="line_counts")
    return kept.select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, by integer inner product."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation, read back from its formatted form."""
    turns = format_conversations(conversations).withColumn("turns", read_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(every).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        _sha256(trained).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind, a checksum of the strong ones, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        _sha256(spans_text(of("assign", "access", "hex"))).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def _id_remainder(divisor: int) -> Column:
    """A fixed pseudo-random share of documents: the CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from learning."""
    scored = score_toxicity(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), _id_remainder(3) != 1
    )
    return scored.select("row.doc_id", "score").select(
        "doc_id",
        (_id_remainder(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document; a tenth of the documents is held out from learning."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), _id_remainder(10) != 0)
    return scored.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document once passages of 100 bytes that occurred earlier are removed."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"), length=100)
    sizes = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", sizes.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, checked against copies of which some have a changed length.

    The copies to check are made up: every seventh document or so claims one
    character more than it has.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    claim = row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), claimed, F.col("text"))
    manifest = merkle_manifest(read_table(spark, tables_dir, "documents"), carry={"claimed_leaf": claim})
    checked = manifest.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("claimed_leaf"), F.col("path")).alias("folded_root"),
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text, and whether it passes all rules of quality."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id", *[f"measures.{name}" for name in measures],
        F.arrays_overlap("broken_rules", F.array(*[F.lit(rule.name) for rule in BASE_RULES])).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"), "broken_rules",
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that is drawn for its likeness to the benchmark, with weights of all."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return resample_towards(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")

"""Remove lines that many documents share, keeping one copy of each."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIPPED = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(STRIPPED)), string.ascii_uppercase, string.ascii_lowercase)


def _key_hash(line: Column) -> Column:
    return F.unhex(F.md5(line_key(line)))


def _in_chunks(keys: str) -> Column:
    """Sorted keys as chunks of about as many keys as there are chunks, and each chunk's first key."""
    width = F.ceil(F.sqrt(F.size(keys))).cast("int")
    starts = F.sequence(F.lit(1), F.size(keys), width)
    return F.struct(
        F.transform(starts, lambda k: F.element_at(keys, k)).alias("firsts"),
        F.transform(starts, lambda k: F.slice(keys, k, width)).alias("chunks"),
    )


def _is_in_chunks(keys: Column, key: Column) -> Column:
    """Whether a key is one of those in chunks: the work grows with the square root of their number."""

    def found(wanted: Column) -> Column:
        chunk = F.size(F.filter(keys["firsts"], lambda first: first <= wanted)) - 1
        return (chunk >= 0) & F.array_contains(F.get(keys["chunks"], chunk), wanted)

    return F.exists(F.array(key), found)  # binds the key, so that a line is hashed once


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
    counts_col: str | None = None,
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the greatest id that has them.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters
    stay everywhere. Returns the rows of ``docs`` with the remaining lines
    joined in their order. ``counts_col`` adds a struct (n_lines, n_dropped).

    A null or empty text has one empty line and becomes (or stays) empty. Rows
    with the same id count as one document, and so do all rows with a null id;
    null is smaller than every other id. Other columns pass through, whatever
    their names. An empty table gives an empty table.

    Only keys' 128-bit hashes are shuffled to count documents. A line that a
    large share of documents has is combined before the shuffle, and the
    join back to its documents can be split.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("id", F.col("row")[id_col])
    lines = F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n")
    held = (
        rows.select("id", F.explode(lines).alias("line"))
        .where(F.length(line_key(F.col("line"))) >= min_chars)
        .select("id", _key_hash(F.col("line")).alias("key"))
        .distinct()
    )
    shared = (
        held.groupBy("key")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("key", "keeper")
    )
    dropped = (
        held.join(shared, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("id").alias("dropped_id"))
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .select("dropped_id", _in_chunks("keys").alias("dropped_keys"))
    )
    stays = F.filter(
        "lines",
        lambda line: (F.length(line_key(line)) < min_chars) | ~_is_in_chunks(F.col("dropped_keys"), _key_hash(line)),
    )
    marked = rows.join(dropped, F.col("id").eqNullSafe(F.col("dropped_id")), "left").withColumn("lines", lines)
    kept = marked.withColumn(
        "kept", F.when(F.col("dropped_keys").isNull(), F.col("lines")).otherwise(stays)
    )
    columns = [
        F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns
    ]
    if counts_col:
        total = F.size("lines").cast("long")
        counts = F.struct(total.alias("n_lines"), (total - F.size("kept")).cast("long").alias("n_dropped"))
        columns.append(counts.alias(counts_col))
    return kept.select(*columns)

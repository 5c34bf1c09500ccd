"""Draw the documents of a corpus that look most like a target collection.

A document's weight is the sum of its word runs' gains: how much more frequent
a run's hash bucket is in the target than in the corpus. Noise that depends on
the document's id alone turns the highest scores into a weighted random draw
without replacement.

The draw needs exact ranks over the whole corpus. Runs of scores, sorted in
their tasks, give samples at regular distances; those give splitters, which
deal the scores into even segments. Each segment is ordered on its own, and the
counts of the segments before it turn places into ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import RangeHasher, TextRun, ascii_lower, byte_class, text_runs, word_bounds, word_runs

# ASCII letters and digits, and every byte of a character outside ASCII.
WORD_BYTES = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
BUCKETS = 10_000
# Samples that the driver sees at most. Up to this bound no segment gets more than twice its share.
MAX_SAMPLES = 1 << 20


class _Features:
    """The hash buckets of all runs of 1 to ``longest`` consecutive words in a run of texts."""

    def __init__(self, longest: int, buckets: int):
        self.longest, self.buckets = longest, buckets
        self.word_byte, self.lower = byte_class(WORD_BYTES), ascii_lower()
        self.hasher = RangeHasher(self.lower)

    def of(self, run: TextRun) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Words of each row, and (buckets, rows) for each length of word run."""
        starts, ends, firsts = word_bounds(run, self.word_byte)
        return np.diff(firsts), self._by_length(run, starts, ends, firsts)

    def _by_length(self, run, starts, ends, firsts):
        hashes = self.hasher.ranges(self.hasher.prefixes(run.data), starts, ends)
        rows = np.repeat(np.arange(run.rows), np.diff(firsts))
        text = self.lower[run.data].tobytes()
        for length in range(1, self.longest + 1):
            whole = np.flatnonzero(np.arange(len(hashes)) + length <= firsts[rows + 1])
            found = word_runs(hashes, length)[whole] if length > 1 else hashes
            # Equal runs have equal hashes, so only one of each is spelled out.
            _, first, kind = np.unique(found, return_index=True, return_inverse=True)
            spelled = (
                b" ".join(text[starts[k] : ends[k]] for k in range(at, at + length)) for at in whole[first].tolist()
            )
            buckets = np.fromiter((zlib.crc32(s) % self.buckets for s in spelled), np.int64, len(first))
            yield buckets[kind], rows[whole]


def bucket_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall in each hash bucket; each task sums up its own texts first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = _Features(longest, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for run in text_runs(batch.column(0)):
                for found, _ in features.of(run)[1]:
                    counts += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select(F.col(f"`{text_col}`")).mapInArrow(count, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        totals[row.bucket] = row.n
    return totals


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share in the target over that in the corpus."""
    buckets = len(corpus)
    share = ((target + 1) * float(corpus.sum() + buckets)) / ((corpus + 1) * float(target.sum() + buckets))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def importance_weights(
    docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text", longest: int = 1
) -> DataFrame:
    """The id, n_words, n_features and weight (the sum of the features' gains) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        features = _Features(longest, len(gains))
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for run in text_runs(batch.column(1)):
                part = sums[:, run.first_row : run.first_row + run.rows]
                part[0], by_length = features.of(run)
                for found, rows in by_length:
                    part[1] += np.bincount(rows, minlength=run.rows)
                    np.add.at(part[2], rows, gains[found])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def draw_noise(id_: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that is fixed by the seed and the id."""
    mixed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(mixed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _sampled(scores: DataFrame, distance: int) -> pa.Table:
    """Every ``distance``-th (score, id) of each task's rows, in order: highest score, then least id."""

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
        if runs:
            score, id_ = (np.concatenate(part) for part in zip(*runs))
            chosen = np.lexsort((id_, -score))[::distance]
            yield pa.RecordBatch.from_arrays([pa.array(score[chosen]), pa.array(id_[chosen])], ["score", "id"])

    return scores.mapInArrow(sample, "score long, id long").toArrow()


def rank_by_sampling(rows: DataFrame, score_col: str, id_col: str, rank_col: str = "rank", segments: int | None = None) -> DataFrame:
    """Add each row's exact rank, from 1: highest score first, then least id.

    ``rows`` is a stored table with whole numbers in both columns. Rows equal
    in both share their ranks in any order; null ids come first.
    """
    spark = rows.sparkSession
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = rows.select(F.col(score_col).alias("score"), F.coalesce(F.col(id_col), F.lit(-(1 << 63))).alias("id"))
    total = keys.count()
    runs = keys.rdd.getNumPartitions()
    distance = max(1, total // min(MAX_SAMPLES, segments * runs))
    samples = _sampled(keys, distance).sort_by([("score", "descending"), ("id", "ascending")])
    # The first sample is the highest score of all, and every segment starts at its splitter.
    at = np.unique(np.linspace(0, len(samples), segments, endpoint=False).astype(np.int64)) if len(samples) else []
    splitters = samples.take(pa.array(at, pa.int64()))
    table = spark.sparkContext.broadcast((-splitters["score"].to_numpy(), splitters["id"].to_numpy()))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, ids = table.value
        for batch in batches:
            score, id_ = -batch.column(0).to_numpy(), batch.column(1).to_numpy()
            low, high = np.searchsorted(scores, score, "left"), np.searchsorted(scores, score, "right")
            for row in np.flatnonzero(low < high):  # a splitter has the same score: the id decides
                low[row] += np.searchsorted(ids[low[row] : high[row]], id_[row], "right")
            yield pa.RecordBatch.from_arrays([pa.array(low.astype(np.int64)), *batch.columns[2:]], ["segment", *batch.schema.names[2:]])

    named = keys.columns + [f"c{k}" for k in range(len(rows.columns))]
    both = rows.select(
        F.col(score_col), F.coalesce(F.col(id_col), F.lit(-(1 << 63))), *[F.col(f"`{c}`") for c in rows.columns]
    ).toDF(*named)
    schema = ", ".join(["segment long", *(f"c{k} {kind}" for k, (_, kind) in enumerate(rows.dtypes))])
    dealt = stored(both.mapInArrow(deal, schema), "segments")
    before = 0
    offsets = []
    for segment, n in sorted(map(tuple, dealt.groupBy("segment").count().collect())):  # one row for each segment
        offsets.append((segment, before))
        before += n
    offsets = F.broadcast(spark.createDataFrame(offsets, "segment long, before long"))
    score, id_ = (F.col(f"c{rows.columns.index(c)}") for c in (score_col, id_col))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(score.desc(), id_.asc_nulls_first()))
    return dealt.withColumn("place", place).join(offsets, "segment").select(
        *[F.col(f"c{k}").alias(c) for k, c in enumerate(rows.columns)], (F.col("before") + F.col("place")).cast("long").alias(rank_col)
    )


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024, longest: int = 1,
    id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS,
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and rank the ``percent`` that are drawn.

    Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z as a-z; features are runs of 1 to ``longest`` words. Counts cover all
    rows of both tables. Documents of at least ``min_words`` words take part in
    the draw.

    Returns one row per row of ``docs``: the id (a whole number), n_words,
    n_features, weight, score (weight and noise) and rank, null for what was
    not drawn. A null or empty text has no features and weight 0. Rows that
    repeat an id get the same noise and are drawn one by one. Rows with a null
    id take part under a common noise. Other columns are not read. Empty tables
    are allowed; without a target all features weigh little.
    """
    gains = bucket_gains(*[bucket_counts(table, text_col, longest, buckets) for table in (target, docs)])
    weighed = importance_weights(docs, gains, id_col, text_col, longest)
    scored = stored(weighed.withColumn("score", F.col("weight") + draw_noise(F.col(id_col), seed)), "scores")
    eligible = F.col("n_words") >= min_words
    ranked = rank_by_sampling(scored.where(eligible), "score", id_col)
    drawn = scored.where(eligible).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))

"""Exact nearest vectors by integer inner product, with ball trees.

Vectors stay where they are stored. Every task builds ball trees over its own
rows and searches them for a block of queries that all tasks get. A ball with
centre c and radius r holds no inner product with q above q.c + |q| r. Balls
are visited in the order of that bound, and queries whose k-th best score is
already higher skip the ball. A task carries the k-th scores from tree to
tree, and all tasks start from those within the query block itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 8192
ROWS_PER_TREE = 32_768
LEAF_ROWS = 256
_NONE = -np.inf


def integer_vectors(ids: pa.Array, vectors: pa.Array, scale: int, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows floor(scale * x), without vectors that are null or not finite; short ones end in zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(flat)]] = False
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    out[row, place] = np.floor(scale * np.nan_to_num(flat))
    return ids.fill_null(0).to_numpy(zero_copy_only=False)[usable], out[usable]


class BestScores:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _NONE)
        self.ids = np.zeros((queries, k), np.int64)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        every = np.concatenate([self.scores[queries], scores], axis=1)
        names = np.concatenate([self.ids[queries], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -every), axis=1)[:, :k]
        self.scores[queries] = np.take_along_axis(every, order, 1)
        self.ids[queries] = np.take_along_axis(names, order, 1)


class BallTree:
    """Nested balls over the rows of ``vectors``; halves are split along their widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.centre = vectors.mean(axis=0)
        distances = ((vectors - self.centre) ** 2).sum(axis=1)
        self.radius = np.sqrt(distances.max())
        self.halves: list[BallTree] = []
        if len(ids) > LEAF_ROWS and self.radius > 0:
            away = vectors[distances.argmax()] - self.centre
            order = np.argsort(vectors @ away, kind="stable")
            middle = len(ids) // 2
            self.halves = [BallTree(ids[part], vectors[part]) for part in (order[:middle], order[middle:])]

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No row of the ball has a greater inner product; the margin covers rounding."""
        return queries @ self.centre + norms * self.radius * (1 + 1e-9) + 1e-3

    def search(self, queries: np.ndarray, norms: np.ndarray, names: np.ndarray, active: np.ndarray, floor: np.ndarray, best: BestScores) -> None:
        """Add this ball's rows to the best scores of the ``active`` queries; ``floor`` are k-th scores known before."""
        needed = np.maximum(floor[active], best.scores[active, -1])
        active = active[self.bounds(queries[active], norms[active]) >= needed]
        if not len(active):
            return
        if self.halves:
            first = [half.bounds(queries[active], norms[active]).sum() for half in self.halves]
            for half in np.argsort(first)[::-1]:
                self.halves[half].search(queries, norms, names, active, floor, best)
            return
        scores = queries[active] @ self.vectors.T
        scores[names[active][:, None] == self.ids[None, :]] = _NONE
        best.add(active, scores, self.ids)


def _search_block(vectors: DataFrame, names: np.ndarray, queries: np.ndarray, k: int, scale: int) -> DataFrame:
    floor = np.full(len(names), _NONE)
    seed = BestScores(len(names), k)
    for start in range(0, len(names), 512):
        part = np.arange(start, min(start + 512, len(names)))
        scores = queries[part] @ queries.T
        scores[names[part][:, None] == names[None, :]] = _NONE
        seed.add(part, scores, names)
    floor = seed.scores[:, -1]
    shared = vectors.sparkSession.sparkContext.broadcast((names, queries, floor))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, floor = shared.value
        best, norms, everyone = BestScores(len(names), k), np.sqrt((queries**2).sum(axis=1)), np.arange(len(names))
        for batch in batches:
            for start in range(0, len(batch.column(0)), ROWS_PER_TREE):
                part = batch.slice(start, ROWS_PER_TREE)
                ids, rows = integer_vectors(part.column(0), part.column(1), scale, queries.shape[1])
                if len(ids):
                    width = min(rows.shape[1], queries.shape[1])
                    BallTree(ids, rows[:, :width]).search(queries[:, :width], norms, names, everyone, floor, best)
        found = best.scores > _NONE
        of = np.repeat(names, found.sum(axis=1))
        columns = [pa.array(of), pa.array(best.ids[found]), pa.array(best.scores[found].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
    scale: int = 256, queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The ``k`` rows with the greatest inner product for every query row.

    Components count as floor(``scale`` * x). Queries are the rows where
    ``is_query`` holds; candidates are all rows with another id. Returns
    query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    id, and a query with fewer candidates has fewer rows. Scores are exact up
    to 2**53. Vectors that are null or hold a null or a value that is not
    finite take no part; a shorter vector counts as ending in zeros. Of rows
    that repeat a query's id, one is the query; other repeated rows each count. Other columns are not read.

    Queries go to the tasks in blocks of at most ``queries_per_block``.
    """
    vectors = embeddings.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    queries = embeddings.where(is_query).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    blocks = max(1, -(-queries.count() // queries_per_block))
    parts = []
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if len(chosen):
            ids, rows = integer_vectors(chosen["id"].combine_chunks(), chosen["vector"].combine_chunks(), scale)
            names, first = np.unique(ids, return_index=True)
            if len(names):
                parts.append(_search_block(vectors, names, rows[first], k, scale))
    empty = embeddings.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, parts, empty).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

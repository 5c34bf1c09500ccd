"""Find documents that contain passages of a benchmark, by a prefix-filtered join.

Every run of ``window`` words in an item is a set of word shingles that must
all occur in a document for the run to occur. So it is enough to look up one
of them, the prefix: the shingle that is rarest in the documents. A match
fixes where the window would lie; if it lies within the document, its words
are compared one by one.

Benchmark windows are handled in blocks of a fixed size. Only one block's
windows are sent to the tasks at a time, so what a task holds has a bound
however large the benchmark is, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored, table_rows
from ledgerflow.llm.text import byte_class, lists_by_row, text_runs, word_hasher, word_runs

# ASCII digits and letters, and every byte of a character beyond ASCII.
WORD_BYTES = bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
WINDOWS_PER_BLOCK = 100_000
_FILTER_BITS = 20


def _item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows: their words' hashes and the items that hold them."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = word_hasher(byte_class(WORD_BYTES))
        for batch in batches:
            for run in text_runs(batch.column(1)):
                hashes, firsts = hashes_of(run)
                signed = hashes.view(np.int64)
                items, windows = [], []
                for row in range(run.rows):
                    first, end = firsts[row], firsts[row + 1]
                    for start in range(first, max(end - window, first) + 1 if end > first else first):
                        items.append(batch.column(0)[run.first_row + row].as_py())
                        windows.append(signed[start : min(start + window, end)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items, pa.string()), pa.array(windows, pa.list_(pa.int64()))], ["item", "words"]
                )

    texts = benchmark.select(F.col(f"`{item_col}`").cast("string"), F.col(f"`{text_col}`"))
    windows = texts.mapInArrow(cut, "item string, words array<long>")
    return windows.groupBy("words").agg(F.collect_set("item").alias("items"))


class _Lookup:
    """Maps hashes to their places in a sorted table, after a bit filter that most misses fail."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are in the table, and their place there."""
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        found = self.keys[place] == hashes[at]
        return at[found], place[found]


def _count_shingles(docs: DataFrame, by_length: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each given shingle (sorted hashes by length in words) occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(by_length)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = word_hasher(byte_class(WORD_BYTES))
        lookups = {length: _Lookup(keys) for length, keys in shared.value.items()}
        totals = {length: np.zeros(len(keys), np.int64) for length, keys in shared.value.items()}
        for batch in batches:
            for run in text_runs(batch.column(0)):
                hashes, _ = hashes_of(run)
                for length, lookup in lookups.items():
                    _, place = lookup.find(word_runs(hashes, length))
                    totals[length] += np.bincount(place, minlength=len(lookup.keys))
        for length, counts in totals.items():
            place = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(place), length, np.int32)), pa.array(place), pa.array(counts[place])],
                ["length", "place", "n"],
            )

    counted = docs.mapInArrow(count, "length int, place long, n long").groupBy("length", "place").agg(F.sum("n").alias("n"))
    totals = {length: np.zeros(len(keys), np.int64) for length, keys in by_length.items()}
    for row in counted.collect():  # at most one row for each shingle of the block
        totals[row.length][row.place] = row.n
    return totals


def _prefix_table(docs: DataFrame, windows: list, shingle: int) -> dict:
    """Choose every window's rarest shingle, and lay the windows out for the lookup."""
    width = max(len(row.words) for row in windows)
    lengths = np.array([len(row.words) for row in windows])
    words = np.zeros((len(windows), width), np.uint64)
    for k, row in enumerate(windows):
        words[k, : lengths[k]] = np.array(row.words, np.int64).view(np.uint64)
    sizes = np.minimum(lengths, shingle)
    choices = {}
    for size in np.unique(sizes):
        of = np.flatnonzero(sizes == size)
        hashes = np.stack([word_runs(row, size) for row in words[of]])
        usable = np.arange(width)[None, :] + size <= lengths[of][:, None]
        choices[int(size)] = of, hashes, usable
    counts = _count_shingles(docs, {size: np.unique(h[u]) for size, (_, h, u) in choices.items()})
    prefixes = {}
    for size, (of, hashes, usable) in choices.items():
        keys = np.unique(hashes[usable])
        often = np.where(usable, counts[size][np.searchsorted(keys, hashes) % len(keys)], np.iinfo(np.int64).max)
        offset = often.argmin(axis=1)
        chosen = hashes[np.arange(len(of)), offset]
        order = np.argsort(chosen, kind="stable")
        unique, begins = np.unique(chosen[order], return_index=True)
        prefixes[size] = unique, np.append(begins, len(of)), of[order], offset[order]
    return {"words": words, "lengths": lengths, "items": [sorted(row["items"]) for row in windows], "prefixes": prefixes}


def _occurrences(hashes: np.ndarray, firsts: np.ndarray, table: dict, lookups: dict) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of every window that occurs within a row."""
    row_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    starts, numbers = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size, (_, begins, windows, offsets) in table["prefixes"].items():
        at, place = lookups[size].find(word_runs(hashes, size))
        repeat = begins[place + 1] - begins[place]
        entry = np.repeat(begins[place] - np.cumsum(repeat) + repeat, repeat) + np.arange(repeat.sum())
        at, number = np.repeat(at, repeat), windows[entry]
        start = at - offsets[entry]
        inside = (start >= firsts[row_of[at]]) & (start + table["lengths"][number] <= firsts[row_of[at] + 1])
        start, number = start[inside], number[inside]
        same = np.ones(len(start), bool)
        for k in range(table["words"].shape[1]):
            here = k < table["lengths"][number]
            same &= ~here | (hashes[np.minimum(start + k, len(hashes) - 1)] == table["words"][number, k])
        starts.append(start[same])
        numbers.append(number[same])
    return np.concatenate(starts), np.concatenate(numbers)


def _scan(docs: DataFrame, table: dict | None) -> DataFrame:
    """For each document its word count, the words inside windows of the table, and their items."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of, table = word_hasher(byte_class(WORD_BYTES)), shared.value
        lookups = {size: _Lookup(prefix[0]) for size, prefix in table["prefixes"].items()} if table else {}
        for batch in batches:
            for run in text_runs(batch.column(1)):
                hashes, firsts = hashes_of(run)
                hit, items = np.empty(0, np.int64), [[] for _ in range(run.rows)]
                if table and len(hashes):
                    starts, numbers = _occurrences(hashes, firsts, table, lookups)
                    inside = np.zeros(len(hashes) + 1, np.int64)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, starts + table["lengths"][numbers], -1)
                    hit = np.flatnonzero(np.cumsum(inside)[:-1])
                    rows = np.searchsorted(firsts, starts, "right") - 1
                    for row, number in np.unique(np.stack([rows, numbers], 1), axis=0):
                        items[row] = sorted({*items[row], *table["items"][number]})
                rows = np.searchsorted(firsts, hit, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(run.first_row, run.rows),
                        pa.array(np.diff(firsts)),
                        lists_by_row(hit - firsts[rows], rows, run.rows),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    ["row", "n_words", "hit_words", "items"],
                )

    return docs.mapInArrow(scan, f"row {docs.schema[0].dataType.simpleString()}, n_words long, hit_words array<long>, items array<string>")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    shingle: int = 5,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """For each document, the words that lie inside a passage of the benchmark.

    A passage is ``window`` consecutive words of an item, or a whole item with
    fewer words. Words are runs of ASCII digits and letters and of characters
    beyond ASCII; A-Z count as a-z. Returns one row per row of ``docs``:
    doc_id, n_words, hit_words (positions from 0) and items (sorted item ids
    as strings).

    A null or empty text has no words: such a document is clean and such an
    item hits nothing. Items with a null id hit words but are not listed. With
    an empty benchmark every document is clean. Repeated rows each get their
    own result. Other columns are not read.
    """
    windows = stored(_item_windows(benchmark, item_col, item_text_col, window), "benchmark-windows")
    blocks = -(-table_rows(windows) // windows_per_block)
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    if blocks <= 1:
        table = _prefix_table(texts.select("text"), windows.collect(), shingle) if blocks else None
        return _scan(texts, table).withColumnRenamed("row", "doc_id")
    keyed = texts.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row"), "text")
    scans = []
    for block in range(blocks):
        chosen = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        if chosen:
            scans.append(_scan(keyed, _prefix_table(texts.select("text"), chosen, shingle)))
    more = reduce(DataFrame.unionByName, [scan.where(F.size("hit_words") > 0) for scan in scans])
    found = more.groupBy(F.col("row").alias("found")).agg(
        F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    counted = _scan(keyed, None).select("row", "n_words")
    empty = F.array()
    return counted.join(found, F.col("row").eqNullSafe(F.col("found")), "left").select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        F.array_sort(F.coalesce("hit_words", empty.cast("array<long>"))).alias("hit_words"),
        F.array_sort(F.coalesce("items", empty.cast("array<string>"))).alias("items"),
    )

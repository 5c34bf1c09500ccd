"""Find passages of at least ``length`` bytes that occur more than once, and remove all but the first.

Suffixes are only compared where they can share a passage. Every window of
``length`` bytes picks the byte run of ``ANCHOR`` bytes with the least hash
inside it, the leftmost of equals. Equal windows pick the same run at the same
place, so they meet under that run's hash, their anchor. Neighbouring windows
mostly share an anchor; their common text is the anchor's span.

1. Spans with the same text repeat as a whole. Only the first stays.
2. Different spans under one anchor can still share windows. Their suffixes are
   sorted with the lengths of common prefixes, and a scan with a stack lists
   the intervals of the common-prefix tree. An interval whose occurrences have
   different bytes before them is a maximal repeat, with all its occurrences.

An anchor with very many different spans is not gathered in one task: its
single windows are compared by a grouped minimum instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import RangeHasher, TextRun, mixed, text_runs

ANCHOR = 32
# Most different spans under one anchor whose suffixes are sorted in one task.
SPANS_PER_ANCHOR = 20_000
# Suffixes sorted at a time, as far as whole anchors allow.
_SUFFIXES_AT_ONCE = 200_000
# Size of the filter for anchors that occur once only: 8 MB, whatever the input.
_FILTER_BITS = 26
_DIVERSE = -1
_LOW = np.uint64(0xFFFFFFFF)


def anchor_spans(run: TextRun, hasher: RangeHasher, length: int) -> dict[str, np.ndarray]:
    """The spans of a run's windows: row, start and windows of each, with the hashes of its anchor and text."""
    n = len(run.data)
    if n < length:
        return {k: np.empty(0, np.int64) for k in ("row", "start", "windows", "anchor", "span")}
    prefixes = hasher.prefixes(run.data)
    places = np.arange(n - ANCHOR + 1)
    hashes = hasher.ranges(prefixes, places, places + ANCHOR)
    # The upper half of a hash and the place below it: the least value is the leftmost place of the least hash.
    least = (hashes & ~_LOW) | places.astype(np.uint64)
    reach, width = 1, length - ANCHOR + 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[: n - length + 1], least[width - reach :]) if width > reach else least
    chosen = (least & _LOW).astype(np.int64)
    row_of = np.repeat(np.arange(run.rows), np.diff(run.bounds))[: len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= run.bounds[row_of + 1])
    chosen, row_of = chosen[inside], row_of[inside]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(row_of) != 0)])) if len(inside) else inside
    windows = np.diff(np.append(new, len(inside)))
    start, at = inside[new], chosen[new]
    text = hasher.ranges(prefixes, start, start + windows + length - 1)
    row = row_of[new]
    return {
        "row": row, "start": start - run.bounds[row], "windows": windows, "anchor": hashes[at].view(np.int64),
        "span": mixed(text * np.uint64(31) + (at - start).astype(np.uint64)).view(np.int64),
    }


def maximal_intervals(common: list[int], before: list[int]) -> Iterator[tuple[int, int, int]]:
    """Scan an enhanced suffix array: (length, first, end) of every interval that is a maximal repeat.

    ``common[i]`` is the length that suffixes i - 1 and i share, 0 if too
    short. ``before[i]`` is the byte before suffix i, or -1 at a border.
    """
    stack: list[list[int]] = []
    for i in range(1, len(common) + 1):
        shared = common[i] if i < len(common) else 0
        begin, seen = i - 1, before[i - 1]
        while stack and stack[-1][0] > shared:
            length, begin, left = stack.pop()
            seen = left if left == seen else _DIVERSE
            if seen == _DIVERSE:
                yield length, begin, i
        if shared:
            if stack and stack[-1][0] == shared:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == seen else _DIVERSE
            else:
                stack.append([shared, begin, seen])


def suffix_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes that share ``length`` bytes with another, and what each shares with the one before.

    Suffixes are grouped by their first ``length`` bytes and sorted by the rest
    up to their ``ends``; all others are left out.
    """
    prefixes = hasher.prefixes(data)
    windows = hasher.ranges(prefixes, starts, starts + length)
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    if not len(order):
        return order, order
    width = int((ends - starts)[order].max()) - length
    at = (starts[order] + length)[:, None] + np.arange(width)
    rest = np.where(at < ends[order][:, None], data[np.minimum(at, len(data) - 1)].astype(np.uint16) + 1, 0)
    # Sorting by strings: two bytes over 0 for each byte, as strings end where only zeros follow.
    text = np.where(rest > 0, ((rest >> 7) + 1 << 8) + (rest & 127) + 1, 0).astype(">u2").view(f"S{2 * width}").ravel() if width else order
    by_text = np.argsort(text, kind="stable")
    by_text = by_text[np.argsort(windows[order][by_text], kind="stable")]
    order, rest = order[by_text], rest[by_text]
    differs = np.ones((len(order) - 1, width + 1), bool)
    differs[:, :width] = (rest[1:] != rest[:-1]) | (rest[1:] == 0)
    together = windows[order][1:] == windows[order][:-1]
    return order, np.concatenate([[0], np.where(together, length + differs.argmax(axis=1), 0)])


def _repeated_ranges(docs: np.ndarray, firsts: np.ndarray, windows: np.ndarray, run: TextRun, length: int, hasher: RangeHasher) -> tuple:
    """What spans under common anchors repeat from earlier ones: document, start and end of each range."""
    span = np.repeat(np.arange(run.rows), windows)
    place = np.arange(len(span)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = run.bounds[span] + place
    order, common = suffix_array(run.data, starts, run.bounds[span + 1], length, hasher)
    before = np.where(place > 0, run.data[np.maximum(starts - 1, 0)].astype(np.int64), _DIVERSE)[order]
    rank = np.empty(len(order), np.int64)
    rank[np.lexsort(((firsts[span] + place)[order], docs[span][order]))] = np.arange(len(order))
    longest = np.zeros(len(order), np.int64)
    for shared, begin, end in maximal_intervals(common.tolist(), before.tolist()):
        first = begin + int(rank[begin:end].argmin())
        kept = longest[first]
        np.maximum(longest[begin:end], shared, out=longest[begin:end])
        longest[first] = kept
    found = longest > 0
    change = np.zeros(len(run.data) + 1, np.int64)
    np.add.at(change, starts[order][found], 1)
    np.add.at(change, starts[order][found] + longest[found], -1)
    covered = np.concatenate([np.cumsum(change)[:-1] > 0, [False]])
    opens = covered[:-1] & ~np.concatenate([[False], covered[:-2]])
    opens[run.bounds[:-1]] = covered[run.bounds[:-1]]
    begins = np.flatnonzero(opens)
    closes = covered[:-1] & ~covered[1:]
    closes[run.bounds[1:] - 1] = covered[run.bounds[1:] - 1]
    ends = np.flatnonzero(closes) + 1
    owner = np.searchsorted(run.bounds, begins, "right") - 1
    shift = firsts[owner] - run.bounds[owner]
    return docs[owner], begins + shift, ends + shift


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchor of every span."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for run in text_runs(batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(anchor_spans(run, hasher, length)["anchor"])], ["anchor"])

    return texts.mapInArrow(cut, "anchor long")


def _spans(texts: DataFrame, length: int, maybe_repeated: np.ndarray) -> DataFrame:
    """All spans whose anchor passes the filter.

    Of equal spans in one batch of texts all but the first are marked as later
    ones at once. They get a scattered anchor, so that a span which very many
    texts share does not fill one partition.
    """
    shared = texts.sparkSession.sparkContext.broadcast(maybe_repeated)
    columns = ["anchor", "span", "doc", "start", "windows"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, passes = RangeHasher(), shared.value
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(zero_copy_only=False), []
            for run in text_runs(batch.column(1)):
                found = anchor_spans(run, hasher, length)
                found["doc"] = ids[run.first_row + found.pop("row")]
                place = found["anchor"].view(np.uint64) >> np.uint64(64 - _FILTER_BITS)
                kept = ((passes[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
                parts.append([found[c][kept].astype(np.int64) for c in columns])
            if not parts:
                continue
            anchor, span, doc, start, windows = (np.concatenate(c) for c in zip(*parts))
            # A text given twice under one id is one document: of its equal spans one goes on.
            once = np.unique(np.stack([span, doc, start]), axis=1, return_index=True)[1] if len(np.unique(ids)) < len(ids) else slice(None)
            anchor, span, doc, start, windows = (c[once] for c in (anchor, span, doc, start, windows))
            order = np.lexsort((start, doc, span))
            later = np.zeros(len(order), bool)
            later[order[1:]] = span[order][1:] == span[order][:-1]
            scattered = mixed(doc.view(np.uint64) * np.uint64(31) + start.view(np.uint64)).view(np.int64)
            arrays = [np.where(later, scattered, anchor), span, doc, start, windows, later]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in arrays], [*columns, "later"])

    return texts.mapInArrow(cut, ", ".join(f"{c} long" for c in columns) + ", later boolean")


def _repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Spans that repeat an earlier one (``later``), and first ones with other ``kinds`` under their anchor."""
    spans = _spans(texts, length, _repeat_filter(texts, length)).repartition("anchor")
    same = Window.partitionBy("anchor", "span").orderBy("doc", "start")
    number, rank = F.row_number().over(same), F.rank().over(same)
    spans = spans.withColumn("number", number).withColumn("rank", rank).where((F.col("rank") > 1) | (F.col("number") == 1))
    first = ~F.col("later") & (F.col("number") == 1)
    kinds = F.sum(F.col("first").cast("long")).over(Window.partitionBy("anchor"))
    marked = spans.withColumn("first", first).withColumn("kinds", kinds)
    return marked.where(~F.col("first") | (F.col("kinds") > 1)).select("anchor", "doc", "start", "windows", "kinds", (~F.col("first")).alias("later"))


def _repeat_filter(texts: DataFrame, length: int) -> np.ndarray:
    """A bit for every anchor that occurs at least twice; other anchors can share a bit."""
    repeated = _anchors(texts, length).groupBy("anchor").count().where("count > 1")
    place = F.shiftrightunsigned("anchor", 64 - _FILTER_BITS)
    words = (
        repeated.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - _FILTER_BITS}) & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def _sorted_repeats(segments: DataFrame, length: int) -> DataFrame:
    """Repeated ranges among spans (anchor, doc, start, windows, text), found from suffix arrays."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, waiting = RangeHasher(), []

        def result(table: pa.Table) -> pa.RecordBatch:
            doc, start, windows = (table[c].to_numpy() for c in ("doc", "start", "windows"))
            text = table["text"].combine_chunks().cast(pa.large_binary())
            bounds = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
            ranges = _repeated_ranges(doc, start, windows, TextRun(0, data, bounds - bounds[0]), length, hasher)
            return pa.RecordBatch.from_arrays([pa.array(r) for r in ranges], ["doc", "start", "end"])

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) * (length - ANCHOR) // 2 < _SUFFIXES_AT_ONCE:
                continue
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor can go on in the next batch
            if whole:
                yield result(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
        if sum(b.num_rows for b in waiting):
            yield result(pa.Table.from_batches(waiting))

    ordered = segments.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(scan, "doc long, start long, end long")


def _grouped_repeats(segments: DataFrame, length: int) -> DataFrame:
    """The same ranges, found window by window; no task has to hold all spans of an anchor."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for batch in batches:
            for doc, start, windows, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "start", "windows", "text"))):
                prefixes, at = hasher.prefixes(np.frombuffer(text, np.uint8)), np.arange(windows)
                hashes = hasher.ranges(prefixes, at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(windows, doc)), pa.array(at + start)], ["window", "doc", "start"])

    windows = segments.mapInArrow(cut, "window long, doc long, start long")
    firsts = windows.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"))
    later = windows.join(firsts, "window").where(F.struct("doc", "start") > F.col("first"))
    return later.select("doc", "start", (F.col("start") + length).alias("end"))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, spans_per_anchor: int = SPANS_PER_ANCHOR
) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that also starts earlier.

    Earlier is a smaller id (a whole number), or a smaller place in the same
    text; the two may overlap. Texts are compared as UTF-8 bytes, and all
    strings are judged on the texts as given. ``length`` is over 40. Returns
    one row per row of ``docs``: doc_id, n_bytes, removed (an array of maximal
    start, end ranges) and kept, the remaining bytes.

    A null or empty text has no bytes. Equal rows with one id are one document
    and get the same result; ids are otherwise expected to be unique. A null id
    comes before all others. Other columns are not read.
    """
    doc = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(1 << 63)))
    texts = docs.select(doc.alias("doc"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    repeated = stored(_repeated_spans(texts, length), "repeated-spans")
    whole = repeated.where("later").select("doc", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end"))
    differing = repeated.where("not later").groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "kinds", "start", "windows")).alias("spans")
    )
    text = F.col("text").cast("binary")
    segments = texts.join(differing, "doc").select("doc", text.alias("bytes"), F.explode("spans").alias("s")).select(
        "s.anchor", "s.kinds", "doc", "s.start", "s.windows",
        F.substring("bytes", (F.col("s.start") + 1).cast("int"), (F.col("s.windows") + (length - 1)).cast("int")).alias("text"),
    )
    parts = [
        whole,
        _sorted_repeats(segments.where(F.col("kinds") <= spans_per_anchor), length),
        _grouped_repeats(segments.where(F.col("kinds") > spans_per_anchor), length),
    ]
    ranges = parts[0].union(parts[1]).union(parts[2]).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    return _without(texts.join(ranges, "doc", "left"))


def _without(texts: DataFrame) -> DataFrame:
    """Cut the given ranges, which may overlap, out of each text."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    np.add.at(change, ranges.values.field(0).to_numpy(), 1)
                    np.add.at(change, ranges.values.field(1).to_numpy(), -1)
                inside = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
                sizes.append(len(data))
                removed.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
                kept.append(data[~inside].tobytes())
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "n_bytes", "removed", "kept"])

    found = texts.select("doc", "text", "ranges").mapInArrow(cut, "doc long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    given: Column = F.when(F.col("doc") != F.lit(-(1 << 63)), F.col("doc"))
    return found.select(given.alias("doc_id"), "n_bytes", "removed", "kept")

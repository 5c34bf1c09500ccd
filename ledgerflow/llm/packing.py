"""Tokenise documents and pack them into training sequences of a fixed length.

Packing is bounded-space online best fit: a fixed number of sequences is open
at any time. A bit set has one bit for each possible free space, so the
fullest open sequence with room for a piece is found with one shift. When a
new sequence would be one too many, the fullest open one closes.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.llm.storage import stored, table_rows

# How a text is split before byte pairs are merged, as published with the vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# White space as the pattern knows it.
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG_SPACES = 50_000
OPEN_SEQUENCES = 4096
PIECES_PER_TASK = 250_000


def load_encoding(ranks_file: str):
    """A byte-level BPE encoding from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids.

    The pattern's search gives up on white space of about a million characters.
    Such a run is one piece of the split, but for its last character where a
    word follows, so long runs are cut out by the same rule first.
    """
    encoding = load_encoding(ranks_file)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in _SPACES.finditer(text) if len(text) > LONG_SPACES else ():
            if run.end() - run.start() > LONG_SPACES:
                end = run.end() - (run.end() < len(text))
                parts.append(encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
                parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
                at = end
        parts.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(parts)

    return encode


class OpenSequences:
    """Best fit over at most ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.opened = 0
        self._open = 0
        self._by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._free_bits = 0

    def _take(self, free: int) -> int:
        sequence = self._by_free[free].pop()
        if not self._by_free[free]:
            self._free_bits ^= 1 << free
        self._open -= 1
        return sequence

    def _least_free(self, length: int) -> int | None:
        """The least free space of an open sequence that has room for ``length``."""
        fitting = self._free_bits >> length
        return length + (fitting & -fitting).bit_length() - 1 if fitting else None

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        free = self._least_free(length)
        if free is None:
            free, sequence = self.capacity, self.opened
            self.opened += 1
        else:
            sequence = self._take(free)
        left = free - length
        if left:
            if self._open == self.limit:
                self._take(self._least_free(0))
            self._by_free[left].append(sequence)
            self._free_bits |= 1 << left
            self._open += 1
        return sequence, self.capacity - free


def cut_pieces(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, and a first that may be shorter."""
    first = total % capacity or min(total, capacity)
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def tokenize(docs: DataFrame, ranks_file: str, end_token: int, capacity: int, id_col: str = "doc_id",
             text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, if asked for, the ids.

    A document is its text's token ids and then ``end_token``, so a null or
    empty text gives one piece of one token. Markup that looks like a special
    token is ordinary text.
    """
    fields = "doc_id long, piece int, start long, length int, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), end_token).astype("<u4")
                for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                    part = ids[start : start + length]
                    values = doc_id, piece, start, length, zlib.crc32(part.tobytes()), part.astype(np.int32)
                    for column, value in zip(out, values):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            n = 6 if with_ids else 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out[:n], types)], names[:n])

    columns = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return columns.mapInArrow(pieces, fields)


def pack(pieces: DataFrame, capacity: int, open_sequences: int = OPEN_SEQUENCES,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces with a ``length``.

    Every piece is placed whole; a sequence has no gaps. Full pieces fill a
    sequence of their own. Tasks pack separate sequences, about
    ``pieces_per_task`` pieces each, so the number of tasks follows the input
    and what they leave unfilled stays a small share.
    """
    tasks = max(1, round(table_rows(pieces) / pieces_per_task))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(capacity, open_sequences)
        first_id = TaskContext.get().partitionId() << 33
        for frame in frames:
            placed = [sequences.place(length) for length in frame["length"].tolist()]
            numbers, offsets = zip(*placed) if placed else ((), ())
            frame["sequence_id"] = np.array(numbers, np.int64) + first_id
            frame["offset"] = np.array(offsets, np.int64)
            yield frame

    # A fixed pseudo-random order mixes long and short pieces, and makes a repeated task place alike.
    spread = F.xxhash64("doc_id", "piece", "start", "ids_crc32")
    ordered = pieces.repartition(tasks, spread).sortWithinPartitions(spread, "doc_id", "piece")
    return ordered.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, ranks_file: str, end_token: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text", open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. Only documents longer than a sequence are cut. Rows
    that repeat an id are packed each for itself; a null id stays null. An
    empty table gives no pieces. Other columns are not read.
    """
    pieces = stored(tokenize(docs, ranks_file, end_token, capacity, id_col, text_col, with_ids=False), "pieces")
    return pack(pieces, capacity, open_sequences)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids, from placed pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))

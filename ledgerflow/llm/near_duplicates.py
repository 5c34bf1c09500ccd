"""Group near-duplicate documents: MinHash candidates, exact checks, components.

Documents with the same set of word shingles form a class, and only the
class's least id goes on. Its signature holds the minima of many universal
hash functions. Bands of the signature give buckets. Each bucket has a member
as its pivot, and every document is compared with the likest pivots of its
buckets, so a bucket of any size gives few pairs for each member. Pairs whose
signatures agree enough are checked on the full sets, and components join what
is linked.

Then only documents of one bucket that are still in different components can
have a link left. Those pairs are compared too, so no link is missed for want
of a lucky pivot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text import WHITE_SPACE, byte_class, mixed, shingles, text_runs, word_hasher

_SET_BLOCK = 4096
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
# Signatures are compared by one bit for each hash function. Of two sets with similarity s, a share (1 + s) / 2 of
# the bits agrees; this many standard deviations below the expected share still count as a candidate.
DEVIATIONS = 4.5
# Pivots that a document is compared with, the likest ones of its buckets.
PIVOTS = 3
# Hash functions of the long signatures, which tell a similarity of 0.7 from one of 0.8.
LONG_HASHES = 2048


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending."""
    hashes_of = word_hasher(~byte_class(WHITE_SPACE))
    for run in text_runs(column):
        found, rows = shingles(*hashes_of(run), size)
        order = np.argsort(rows, kind="stable")
        found, bounds = found[order], np.searchsorted(rows[order], np.arange(run.rows + 1))
        for row in range(run.rows):
            yield np.unique(found[bounds[row] : bounds[row + 1]])


def _hash_functions(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors (odd) and offsets of universal hash functions modulo 2**64."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 1 << 63, (count, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    return factors, random.integers(0, 1 << 63, (count, 1), np.uint64)


def _minima(values: np.ndarray, functions: tuple[np.ndarray, np.ndarray], at_once: int = _SET_BLOCK) -> np.ndarray:
    """The least value of each hash function over a set."""
    factors, offsets = functions
    blocks = range(0, len(values), at_once)
    return np.minimum.reduce([(factors * values[k : k + at_once] + offsets).min(axis=1) for k in blocks])


def _packed_bits(minima: np.ndarray) -> np.ndarray:
    """One bit for each hash function, 64 to a column."""
    return np.packbits((mixed(minima) & np.uint64(1)).astype(bool), axis=1).view(np.int64)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each document: set size, a 128-bit digest of the set, signature bits and band keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions(HASHES, 7)
        band_number = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            n = len(batch.column(0))
            minima = np.zeros((n, HASHES), np.uint64)
            sums = np.zeros((n, 3), np.uint64)
            for row, values in enumerate(_shingle_sets(batch.column(1), size)):
                if len(values):
                    sums[row] = len(values), values.sum(), mixed(values ^ np.uint64(0xA5A5A5A5)).sum()
                    minima[row] = _minima(values, functions)
            scrambled = mixed(minima)
            bits = _packed_bits(minima)
            keys = band_number + np.zeros((n, 1), np.uint64)
            for k in range(BAND_ROWS):
                keys = mixed(keys * np.uint64(31) + scrambled[:, k::BAND_ROWS])
            columns = [batch.column(0), *(pa.array(sums[:, k].view(np.int64)) for k in range(3))]
            columns += [pa.array(np.ascontiguousarray(bits[:, k])) for k in range(2)]
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [*columns, bands], ["doc_id", "n_shingles", "set_a", "set_b", "bits_a", "bits_b", "bands"]
            )

    return docs.mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bits_a long, bits_b long, bands array<long>"
    )


def _bits_apart(left: str, right: str, columns: Iterable[str] = ("bits_a", "bits_b")) -> Column:
    return reduce(
        Column.__add__, [F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in columns]
    )


def _most_bits_apart(percent: int, hashes: int) -> int:
    differs = (1 - percent / 100) / 2
    return int(np.ceil(hashes * differs + DEVIATIONS * np.sqrt(hashes * differs * (1 - differs))))


def _long_signatures(texts: DataFrame, size: int) -> DataFrame:
    """doc_id and the bits of ``LONG_HASHES`` hash functions, in columns of 64."""
    names = [f"long_{k}" for k in range(LONG_HASHES // 64)]

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        functions = _hash_functions(LONG_HASHES, 8)
        for batch in batches:
            if batch.num_rows:
                minima = [_minima(values, functions, 512) for values in _shingle_sets(batch.column(1), size)]
                bits = _packed_bits(np.stack(minima))
                columns = [pa.array(np.ascontiguousarray(bits[:, k])) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    return texts.select("doc_id", "text").mapInArrow(sign, ", ".join(f"{n} long" for n in ["doc_id", *names]))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            both = zip(_shingle_sets(batch.column(2), size), _shingle_sets(batch.column(3), size))
            for left, right in both:
                common = len(left) + len(right) - len(np.union1d(left, right))
                similar.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    with_left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def _pairs_with_pivots(members: DataFrame, most_apart: int) -> DataFrame:
    """Each member with the likest pivots of its buckets."""
    # The least id XOR the bucket's key is another kind of member in each bucket.
    value = F.col("doc_id").bitwiseXOR(F.col("key"))
    chosen = members.groupBy("key").agg(F.min(value).alias("least"))
    pivots = members.join(chosen, "key").where(value == F.col("least")).drop("least").distinct()
    near = (
        members.alias("l")
        .join(pivots.alias("r"), "key")
        .where(F.col("l.doc_id") != F.col("r.doc_id"))
        .select(F.col("l.doc_id").alias("a"), F.struct(_bits_apart("l", "r").alias("apart"), F.col("r.doc_id").alias("b")).alias("near"))
        .where(F.col("near.apart") <= most_apart)
    )
    likest = near.groupBy("a").agg(F.slice(F.sort_array(F.collect_set("near")), 1, PIVOTS).alias("likest"))
    return likest.select("a", F.explode("likest.b").alias("b"))


def _open_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members with their component, and ``main``, the bucket's commonest one, of buckets that hold others too."""
    placed = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    divided = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component", True).alias("main")
    )
    return stored(placed.join(divided.where("low != high").select("key", "main"), "key"), "open-members")


def _pairs_left(members: DataFrame, signed: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All likely pairs of one bucket in different components, each from the first bucket that it shares."""
    still_open = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    signatures = _long_signatures(still_open.repartition("doc_id"), size)
    bands = signed.groupBy("doc_id").agg(F.first("bands").alias("bands"))
    long = members.select("key", "doc_id", "component", "main").join(signatures.join(bands, "doc_id"), "doc_id")
    long = stored(long, "long-signatures")
    bits = [c for c in long.columns if c.startswith("long_")]
    first_shared = F.get(F.array_intersect("l.bands", "r.bands"), F.lit(0))
    # The commonest component stands on one side only, so that its members are never paired with each other.
    pairs = long.where("component != main").alias("l").join(
        long.alias("r"),
        (F.col("l.key") == F.col("r.key"))
        & ((F.col("r.component") == F.col("r.main")) | (F.col("l.component") < F.col("r.component")))
        & (_bits_apart("l", "r", bits) <= _most_bits_apart(percent, LONG_HASHES))
        & (first_shared == F.col("l.key")),
    )
    return pairs.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Words are runs without white space, with A-Z as a-z. A text with fewer
    than ``shingle`` words has its whole sequence as its one shingle; a null or
    empty text has none and is linked with nothing. Returns one row per row of
    ``docs``: doc_id (a whole number), n_shingles, component_id (the least id
    that links reach, its own included) and kept (true for that least one).

    Rows that repeat an id are one document: what one is linked with, so is the
    other. A null id is linked with nothing and kept. Other columns are not read.
    """
    documents = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    signed = stored(_signatures(documents, shingle), "signatures")
    filled = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = filled.groupBy(*same_set).agg(F.min("doc_id").alias("first"))
    copies = filled.join(classes, same_set).where(F.col("doc_id") != F.col("first"))
    copies = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    buckets = filled.join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id").select(
        "doc_id", "bits_a", "bits_b", F.explode("bands").alias("key")
    )
    crowded = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    members = stored(buckets.join(crowded, "key"), "bucket-members")
    texts = stored(documents.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "candidate-texts")

    pairs = _pairs_with_pivots(members, _most_bits_apart(percent, HASHES))
    links = stored(_confirmed(pairs, texts, shingle, percent), "links")
    left = _pairs_left(_open_members(members, connected_components(links)), signed, texts, shingle, percent)
    last_links = stored(_confirmed(left, texts, shingle, percent), "last-links")
    groups = connected_components(copies.union(links).union(last_links))

    component = F.coalesce("component", "doc_id")
    return signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )

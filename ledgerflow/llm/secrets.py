"""Find secrets in texts, and parts of credentials that only mean something together.

Three kinds of strings are secrets by their own form. Others are weak: a bare
random-looking key or the address of a service is common in clean text. These
are reported only where the parts that complete a credential lie within the
same scope, a stretch of text around an access identifier.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_ID = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
# 40 characters, of which one at least is a digit, one a lower-case and one an upper-case letter.
BARE_KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_KEY_PARTS = [re.compile(part) for part in ("[0-9]", "[a-z]", "[A-Z]")]
ENDPOINT = re.compile(r"(?:https?|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s\"'<>]+")
MIN_VALUE, MIN_ACCESS_ID = 8, 16
SCOPE = 400

KINDS = ["assign", "access", "hex", "key", "endpoint"]
_SPAN = pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64())])
_SPANS = "array<struct<start: long, rank: int, end: long>>"


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every string that is a secret by itself, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS_ID.finditer(text) if len(m[0]) >= MIN_ACCESS_ID]
    found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
    return sorted(found)


def weak_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Bare keys outside strong spans, and endpoints; only a text with an access identifier can need them."""
    if not any(rank == 1 for _, rank, _ in strong):
        return []
    keys = [(m.start(), 3, m.end()) for m in BARE_KEY.finditer(text) if all(part.search(m[0]) for part in _KEY_PARTS)]
    starts, reach = [s for s, _, _ in strong], list(accumulate((e for _, _, e in strong), max))
    # Of the strong spans that start before a key ends, none may reach into it.
    keys = [k for k in keys if not (before := bisect_left(starts, k[2])) or reach[before - 1] <= k[0]]
    return keys + [(m.start(), 4, m.end()) for m in ENDPOINT.finditer(text)]


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        strong, weak = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            strong.append(strong_spans(text))
            weak.append(weak_spans(text, strong[-1]))
        spans = [pa.array([[dict(zip(("start", "rank", "end"), s)) for s in row] for row in rows], pa.list_(_SPAN)) for rows in (strong, weak)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *spans], ["doc_id", "text_hash", "strong", "weak"])


def _near(parts: DataFrame, others: DataFrame, scope: int) -> DataFrame:
    """The parts with one of ``others`` within ``scope`` characters in the same text.

    Both are dealt by stretches of ``scope`` characters, and each of ``others``
    also to the stretches beside its own, so that a long text is not one group.
    """
    reach = others.select(
        F.col("doc_id").alias("o_doc"), F.col("text_hash").alias("o_hash"), F.col("start").alias("o_start"),
        F.explode(F.array(*[F.floor(F.col("start") / scope) + k for k in (-1, 0, 1)])).alias("o_stretch"),
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("o_doc")) & (F.col("text_hash") == F.col("o_hash"))
    close = (F.floor(F.col("start") / scope) == F.col("o_stretch")) & (F.abs(F.col("start") - F.col("o_start")) <= scope)
    return parts.join(reach, same_text & close, "left_semi")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """The secrets of each text: doc_id and spans, an array of (start, end, kind).

    Kinds: ``assign``, a value of 8 or more characters given to a name such as
    password; ``access``, an access identifier; ``hex``, 32 or more hexadecimal
    digits; ``key``, a bare 40-character key with an access identifier within
    ``scope`` characters; ``endpoint``, a service's address that has both an
    access identifier and a key or assigned value within ``scope``. Positions
    count code points; ends are exclusive. Spans are in the order of their
    starts, then of the kinds as listed.

    Returns one row per row of ``docs``; a null or empty text has no spans. A
    text of any length is read once from start to end.
    Repeated rows each get the same result. Other columns are not read.
    """
    texts = docs.select(
        F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.xxhash64(f"`{text_col}`"), F.lit(0)).alias("text_hash"), F.col(f"`{text_col}`")
    )
    kind = texts.schema["doc_id"].dataType.simpleString()
    scanned = stored(texts.mapInArrow(_scan, f"doc_id {kind}, text_hash long, strong {_SPANS}, weak {_SPANS}"), "secret-parts")

    def parts(column: str) -> DataFrame:
        return scanned.where(F.size("weak") > 0).select("doc_id", "text_hash", F.explode(column).alias("span")).select("doc_id", "text_hash", "span.*")

    strong, weak = parts("strong"), parts("weak")
    access = strong.where(F.col("rank") == 1)
    keys = _near(weak.where(F.col("rank") == 3), access, scope)
    values = strong.where(F.col("rank") == 0).unionByName(keys)
    endpoints = _near(_near(weak.where(F.col("rank") == 4), access, scope), values, scope)
    linked = (
        keys.unionByName(endpoints)
        .distinct()
        .groupBy(F.col("doc_id").alias("l_doc"), F.col("text_hash").alias("l_hash"))
        .agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked"))
    )
    same_text = F.col("doc_id").eqNullSafe(F.col("l_doc")) & (F.col("text_hash") == F.col("l_hash"))
    every = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS))))
    names = F.array(*[F.lit(k) for k in KINDS])
    return scanned.join(linked, same_text, "left").select(
        "doc_id",
        F.transform(
            every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["rank"]).alias("kind"))
        ).alias("spans"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Column clean-up over a whole input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def empty_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold only NULL, decided over the whole input in one pass."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c] == 0]


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns that hold only NULL, except those in ``keep``.

    The decision is taken over the whole input (not per file or chunk), so
    inputs with different layouts still align by name, and declared columns
    listed in ``keep`` are never dropped.
    """
    drop = [c for c in empty_columns(df) if c not in set(keep)]
    return df.drop(*drop)

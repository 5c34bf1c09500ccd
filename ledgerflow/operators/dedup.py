"""Keep one row per key: the greatest by a stated order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value (NULL forms one group): the row greatest by ``order``.

    ``order`` lists sort keys compared left to right; the remaining columns break
    any tie, so the result is deterministic. The winner is found with a
    ``max`` over a struct, which Spark aggregates partially on each input
    partition, so a key holding a large share of the rows is combined map-side
    instead of being sorted in one task.
    """
    cols = df.columns
    ranked = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in cols],
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias("_winner"))
        .select(*[F.col(f"_winner.{c}").alias(c) for c in cols])
    )


def newest_first(date_col: str, tie_col: str) -> list[Column]:
    """Order for keep_greatest: dated rows first, newest date, then greatest tie text."""
    return [F.col(date_col).isNotNull(), F.col(date_col), F.col(tie_col)]

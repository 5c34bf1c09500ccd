"""Ordered numbering: top-k with a rank column, and dense row numbers at scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper 31 bits.
_PARTITION_SHIFT = 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "posicao") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered from 1 in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition (TakeOrderedAndProject), so only k rows
    per partition move; the final numbering runs on those k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "posicao"
) -> DataFrame:
    """The first ``k`` rows by ``order`` within each group, numbered from 1.

    Spark plans the rank filter as a WindowGroupLimit before the shuffle, so
    each partition sends at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row ``start, start+1, ...`` by ``order`` without a single-task sort.

    The rows are range-partitioned and sorted within partitions; each row gets
    its index inside its partition, and a small table of cumulative partition
    counts (one row per partition, broadcast) turns that into a global number.
    ``order`` should be a total order over distinct rows (for example all
    columns), so that rows equal in every column are the only ties.

    The counts and the numbering both read the ordered rows. Range bounds come
    from a sample, so ordering twice could deal the rows differently; they are
    ordered once, written to the session's checkpoint folder, and read from there.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _PARTITION_SHIFT)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))
    )
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long")
    )
    return numbered.select(id_col, *df.columns)

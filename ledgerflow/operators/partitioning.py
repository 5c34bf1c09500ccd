"""Partitioning helpers for CPU-heavy row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def input_is_narrow(scan: DataFrame, min_partitions: int | None = None) -> bool:
    """Whether a plain scan yields fewer splits than the cluster's parallelism.

    Only call this on a scan (or a projection of one): for a plan with joins
    or aggregates, asking for its partitions would run those stages.
    """
    target = min_partitions or scan.sparkSession.sparkContext.defaultParallelism
    return scan.rdd.getNumPartitions() < target


def spread_if_narrow(df: DataFrame, scan: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df``'s rows over the cluster when its input ``scan`` is narrow.

    A small input stored as one Parquet row group is read by one task, which
    would then do all the per-row parsing alone. A large input already has
    many splits and ``df`` is returned unchanged, with no shuffle added, as
    is a streaming ``df``.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if input_is_narrow(scan, target):
        return df.repartition(target)
    return df

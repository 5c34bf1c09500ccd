"""Read the stored input tables (one Parquet dataset per table) from a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LandingTables:
    """The raw inputs of one ETL: the landing listing, its ledger lines, the registry."""

    ledger_files: DataFrame
    ledger_lines: DataFrame
    operators_raw: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> LandingTables:
        return cls(
            ledger_files=read_table(spark, source_dir, "ledger_files"),
            ledger_lines=read_table(spark, source_dir, "ledger_lines"),
            operators_raw=read_table(spark, source_dir, "operators_raw"),
        )

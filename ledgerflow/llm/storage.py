"""Intermediate tables of a run, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import fresh_output_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared output folder and read it back.

    Later steps then read a stored table instead of computing ``df`` again, and
    a lost executor costs only the tasks that it was running.
    """
    path = fresh_output_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_rows(df: DataFrame) -> int:
    """Row count of a stored table, taken from the files' metadata."""
    return df.count()

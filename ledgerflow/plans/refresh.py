"""Bring the company details of a stored history up to date with a new registry."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.enrich import with_company_details
from ledgerflow.plans import etl
from ledgerflow.plans.loads import PARTITION_COLUMNS, in_quarters, loaded_files, overwrite_quarters, read_fact
from ledgerflow.schema import FACT_COLUMNS, LEDGER_COLUMNS
from ledgerflow.sinks.tables import remove_own_path, write_table
from ledgerflow.sources.tables import LandingTables


_COMPANY_COLUMNS = [c for c in FACT_COLUMNS if c not in LEDGER_COLUMNS]


def _company_rows(fact: DataFrame) -> DataFrame:
    """How many rows each quarter holds for a registration with the same company details."""
    return fact.groupBy(*PARTITION_COLUMNS, "reg_ans", *_COMPANY_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))


def _stale_quarters(held: DataFrame, registry: DataFrame, loaded: DataFrame) -> list[tuple[str, str]]:
    """Quarters whose stored company details differ from the registry's, or that are missing altogether."""
    held = held.drop("_rows")
    due = with_company_details(held.select(*PARTITION_COLUMNS, "reg_ans").distinct(), registry)
    sides = held.withColumn("_side", F.lit(-1)).unionByName(due.withColumn("_side", F.lit(1)))
    differing = sides.groupBy(*held.columns).agg(F.sum("_side").alias("_sum")).where("_sum <> 0")
    missing = loaded.select(*PARTITION_COLUMNS).join(held.select(*PARTITION_COLUMNS).distinct(), PARTITION_COLUMNS, "left_anti")
    quarters = differing.select(*PARTITION_COLUMNS).union(missing).distinct()
    return [(r["ano"], r["trimestre"]) for r in quarters.collect()]


def _row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows now, rows gained and rows lost per quarter; repeats count and NULL equals NULL.

    Both sides are counts by :func:`_company_rows`. A loaded file's lines stay as
    they are, and each comes once with every company of its registration. So the
    rows of one registration and company differ in number only, and the counts
    tell as much as the rows would.
    """
    sides = before.withColumn("_now", F.lit(0)).unionByName(after.withColumn("_now", F.lit(1)))
    rows, now = F.col("_rows"), F.col("_now")
    keys = [c for c in before.columns if c != "_rows"]
    each = sides.groupBy(*keys).agg(F.sum(rows * now).alias("_after"), F.sum(rows * (1 - now)).alias("_before"))
    gained = F.col("_after") - F.col("_before")
    return (
        each.groupBy(*PARTITION_COLUMNS)
        .agg(
            F.sum("_after").alias("linhas"),
            F.sum(F.greatest(gained, F.lit(0))).alias("novas"),
            F.sum(F.greatest(-gained, F.lit(0))).alias("retiradas"),
        )
        .where("novas + retiradas > 0")
    )


def refresh_history(spark: SparkSession, tables: LandingTables, table_path: str) -> DataFrame:
    """Give a history written by ``backfill_history`` the company details of ``tables.operators_raw``.

    A quarter is stale when any registration in it would now get other details;
    that is found on one row per quarter, registration and company, not on the
    lines, and so are the changes. Only stale quarters are rebuilt, from the lines of the files that the
    table's log names, and replaced; the others are not written. Since nothing is
    derived from the rows to be replaced, a run stopped at any point can be
    started again and gives the same table, even if a quarter was lost.

    Returns (ano, trimestre, linhas, novas, retiradas) for the quarters whose rows
    changed; running it again returns none.
    """
    registry = etl.registry_dedup(tables.operators_raw)
    verdicts = loaded_files(spark, table_path).groupBy("file_path").agg(F.min("passes").alias("passes"))
    listing = tables.ledger_files.select(
        "file_path", F.col("year_folder").alias("ano"), F.col("quarter_folder").alias("trimestre")
    )
    loaded = listing.join(verdicts.where("passes"), "file_path", "left_semi")
    staging = f"{table_path}/_staging/refresh-{uuid.uuid4().hex[:12]}"
    write_table(_company_rows(read_fact(spark, table_path)), staging)
    before = spark.read.parquet(staging)
    stale = _stale_quarters(before, registry, loaded)
    if not stale:
        remove_own_path(spark, staging)
        return spark.createDataFrame([], "ano string, trimestre string, linhas bigint, novas bigint, retiradas bigint")

    ledger = etl.consolidate_lines(tables.ledger_lines, loaded.where(in_quarters(stale)))
    overwrite_quarters(etl.enrich_ledger(ledger, registry), table_path)
    after = _company_rows(read_fact(spark, table_path).where(in_quarters(stale)))
    changes = _row_changes(before.where(in_quarters(stale)), after).checkpoint()
    remove_own_path(spark, staging)
    return changes

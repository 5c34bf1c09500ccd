"""Enrich ledger lines with the registry: left join on the registration number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import is_valid_cnpj, strip_leading_zeros
from ledgerflow.schema import FACT_COLUMNS, FACT_REGISTRY_COLUMNS, LEDGER_COLUMNS


def registry_dimension(registry: DataFrame) -> DataFrame:
    """The deduplicated registry shaped as the fact's registry columns plus a join key.

    The tax-ID check runs here, once per registry row, rather than once per
    ledger line after the join.
    """
    return registry.select(
        strip_leading_zeros(F.col("regans")).alias("_key"),
        "cnpj",
        *[
            F.col("regiao_de_comercializacao").alias(c) if c == "regiao_comercializacao" else F.col(c)
            for c in FACT_REGISTRY_COLUMNS
        ],
        is_valid_cnpj(F.col("cnpj")).alias("_cnpj_valid"),
    )


def with_company_details(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add cnpj, the fact's registry columns and ``cnpj_invalido`` to rows that hold a ``reg_ans``."""
    keyed = rows.withColumn("_key", strip_leading_zeros(F.col("reg_ans")))
    return keyed.join(registry_dimension(registry), "_key", "left").select(
        *rows.columns,
        "cnpj",
        *FACT_REGISTRY_COLUMNS,
        F.coalesce(~F.col("_cnpj_valid"), F.lit(True)).alias("cnpj_invalido"),
    )


def enrich_with_registry(ledger: DataFrame, registry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left join of consolidated ledger lines to the deduplicated registry.

    Keys match when both registration numbers, with leading zeros removed, are
    equal text; NULL never matches. A line appears once per matching registry
    row, or once with NULL registry columns. ``cnpj_invalido`` is true unless
    the matched tax ID passes the check, so unmatched lines are flagged.

    The planner picks the join: adaptive execution broadcasts the registry when
    its measured size is small and otherwise keeps a sort-merge join whose
    skewed ledger partitions (a dominant operator) it splits.
    """
    return with_company_details(ledger.select(*LEDGER_COLUMNS, *keep), registry).select(*FACT_COLUMNS, *keep)

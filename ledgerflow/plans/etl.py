"""The ETL: landing tree and registry to the ledger, the fact and the summary.

Every function returns a DataFrame that Catalyst plans as one chain, pruned to
the columns each consumer needs. Choosing the files (the newest paths and the
gate) runs small jobs while the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import digits_only
from ledgerflow.functions.dates import parse_ledger_date, parse_registry_date
from ledgerflow.functions.money import expense, is_suspicious, parse_money
from ledgerflow.functions.text import lower_text
from ledgerflow.operators.aggregates import summary_stats
from ledgerflow.operators.dedup import keep_greatest, newest_first
from ledgerflow.operators.enrich import enrich_with_registry
from ledgerflow.operators.partitioning import spread_if_narrow
from ledgerflow.operators.ranking import with_row_numbers
from ledgerflow.schema import LEDGER_COLUMNS, REGISTRY_DEDUP_COLUMNS, REGISTRY_TEXT_COLUMNS
from ledgerflow.sources.landing import candidate_files, latest_files, passing_files


def consolidate_lines(
    lines: DataFrame, files: DataFrame, on_error: str = "null", keep: Sequence[str] = ()
) -> DataFrame:
    """Type the lines of the given files into the ten-column ledger.

    ``files`` holds file_path, ano and trimestre, one row per file (a small
    manifest, which the planner broadcasts by its size); the period comes from
    the file's folders, never from the line's date. Balances follow the money rule
    (malformed text is NULL unless ``on_error="raise"``), the expense is opening
    minus closing, and a negative expense is flagged. ``keep`` names extra
    line columns to carry through (such as a line identity).
    """
    manifest = files.select("file_path", "ano", "trimestre")
    joined = spread_if_narrow(lines.join(manifest, "file_path"), scan=lines)
    reg = F.trim(F.col("reg_ans"))
    opening = parse_money(F.col("vl_saldo_inicial"), on_error)
    closing = parse_money(F.col("vl_saldo_final"), on_error)
    typed = joined.select(
        parse_ledger_date(F.col("data")).alias("data"),
        F.when(reg != "", reg).alias("reg_ans"),
        F.col("cd_conta_contabil"),
        lower_text(F.col("descricao")).alias("descricao_gastos"),
        opening.alias("vl_saldo_inicial"),
        closing.alias("vl_saldo_final"),
        "ano",
        "trimestre",
        *keep,
    )
    with_expense = typed.withColumn("valor_despesas", expense(F.col("vl_saldo_inicial"), F.col("vl_saldo_final")))
    return with_expense.withColumn("valor_suspeito", is_suspicious(F.col("valor_despesas"))).select(*LEDGER_COLUMNS, *keep)


def selected_files(ledger_files: DataFrame, ledger_lines: DataFrame, n: int | None = 3) -> DataFrame:
    """The newest ``n`` candidate files (all with ``None``) that pass the gate."""
    manifest = latest_files(ledger_files, n) if n is not None else candidate_files(ledger_files)
    return passing_files(manifest.select("file_path", "ano", "trimestre"), ledger_lines)


def newest_lines(ledger_files: DataFrame, ledger_lines: DataFrame, n: int) -> DataFrame:
    """The lines of the newest ``n`` candidate files.

    The ``n`` paths are literals in the filter, so the scan skips the row groups
    of all other files.
    """
    paths = [r.file_path for r in latest_files(ledger_files, n).select("file_path").collect()]
    return ledger_lines.where(F.col("file_path").isin(paths))


def consolidate_ledger(ledger_files: DataFrame, ledger_lines: DataFrame, n: int | None = 3) -> DataFrame:
    """Lines of the gated newest ``n`` files as one typed ledger, repeats kept."""
    if n is not None:
        ledger_lines = newest_lines(ledger_files, ledger_lines, n)
    return consolidate_lines(ledger_lines, selected_files(ledger_files, ledger_lines, n))


def registry_dedup(operators_raw: DataFrame) -> DataFrame:
    """One registry row per tax ID: the newest registration.

    ``cnpj`` becomes its digits (NULL when none, and all NULLs form one group),
    the registration date is parsed, ``regans`` is the trimmed registration
    number. The kept row has the newest date (undated rows last), then the
    greatest ``regans``. Other columns are copied untrimmed.
    """
    prepared = operators_raw.select(
        F.trim(F.col("registro_operadora")).alias("regans"),
        digits_only(F.col("cnpj")).alias("cnpj"),
        *REGISTRY_TEXT_COLUMNS,
        parse_registry_date(F.col("data_registro_ans")).alias("data_registro_ans"),
    )
    return keep_greatest(prepared, ["cnpj"], newest_first("data_registro_ans", "regans")).select(
        *REGISTRY_DEDUP_COLUMNS
    )


def enrich_ledger(ledger: DataFrame, registry: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 30-column expense fact: ledger lines joined to the deduplicated registry."""
    return enrich_with_registry(ledger, registry, keep)


def build_fact(ledger_files: DataFrame, ledger_lines: DataFrame, operators_raw: DataFrame, n: int | None = 3) -> DataFrame:
    """Consolidate the newest ``n`` gated files and enrich them (``None``: all files)."""
    return enrich_ledger(consolidate_ledger(ledger_files, ledger_lines, n), registry_dedup(operators_raw))


def summary_order() -> list:
    return [
        F.col("total_despesas").desc_nulls_last(),
        F.col("razao_social").asc_nulls_last(),
        F.col("uf").asc_nulls_last(),
    ]


def expense_summary(fact: DataFrame) -> DataFrame:
    """Total, mean and sample deviation per (razao_social, uf), numbered by total.

    ``posicao`` orders by total descending (NULL last), then name and state.
    The numbering is distributed (range partitioning plus partition offsets),
    so the summary never sorts in one task.
    """
    stats = summary_stats(fact)
    numbered = with_row_numbers(stats, summary_order(), id_col="posicao")
    return numbered.select("posicao", "razao_social", "uf", "total_despesas", "media_trimestral", "desvio_padrao")

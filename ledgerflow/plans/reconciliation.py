"""An account of every landed ledger line: loaded, quarantined, or left out with its file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import strip_leading_zeros
from ledgerflow.functions.money import expense, parse_money
from ledgerflow.operators import constraints as rules
from ledgerflow.operators.enrich import registry_dimension
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans import etl
from ledgerflow.schema import SUM_TYPE
from ledgerflow.sources.landing import candidate_files, gate_results
from ledgerflow.sources.tables import LandingTables

NOT_CANDIDATE, GATE, QUARANTINED, LOADED = "not_candidate", "gate", "quarantined", "loaded"
_LINE_COLUMNS = {"reg_ans", "ano", "trimestre"}


def _fits(df: DataFrame, table_rules: list[rules.Rule]) -> DataFrame:
    """The rows with ``_fits``: whether they break none of the rules."""
    flagged = rules.flag_violations(df, table_rules)
    return flagged.withColumn("_fits", F.size(rules.VIOLATIONS_COL) == 0).drop(rules.VIOLATIONS_COL)


def load_reconciliation(tables: LandingTables) -> DataFrame:
    """What became of each file's lines in a load of the whole history.

    A line's ``destino`` is the first that applies: ``not_candidate`` (its file
    is none that a load reads, or is not listed), ``gate`` (its file has no
    claims line), ``quarantined`` (every fact row that it gives breaks a rule)
    or ``loaded``. Returns one row per file and ``destino`` that occurs: linhas,
    sem_valor (lines without a readable expense), despesa (their sum, NULL if
    none is readable) and linhas_fato (fact rows written, more than linhas where
    a line matches several registrations). linhas adds up to all landed lines.

    The registry is reduced to one row per registration number, with how many of
    its rows fit the rules, so each line is joined once, and stays one row.
    """
    if any(rule.kind == "unique" for rule in rules.FACT_RULES):
        raise ValueError("a line cannot be judged alone under a UNIQUE rule")
    of_line = [rule for rule in rules.FACT_RULES if rule.column in _LINE_COLUMNS]
    of_registry = [rule for rule in rules.FACT_RULES if rule.column not in _LINE_COLUMNS]

    files = candidate_files(tables.ledger_files).select("file_path", "ano", "trimestre")
    judged = files.join(gate_results(files, tables.ledger_lines), "file_path")
    registry = registry_dimension(etl.registry_dedup(tables.operators_raw))
    matches = _fits(registry, of_registry).groupBy("_key").agg(F.count_if("_fits").alias("_matches"))
    without_match = int(not any(rule.kind == "not_null" for rule in of_registry))

    number = F.trim("reg_ans")
    lines = tables.ledger_lines.select(
        "file_path",
        F.when(number != "", number).alias("reg_ans"),
        expense(parse_money(F.col("vl_saldo_inicial")), parse_money(F.col("vl_saldo_final"))).alias("valor"),
    )
    lines = _fits(lines.join(broadcast_if_small(judged), "file_path", "left"), of_line)
    lines = lines.withColumn("_key", strip_leading_zeros(F.col("reg_ans"))).join(matches, "_key", "left")
    written = F.when(F.col("_fits"), F.coalesce("_matches", F.lit(without_match))).otherwise(0)
    destino = (
        F.when(F.col("passes").isNull(), NOT_CANDIDATE).when(~F.col("passes"), GATE).when(written == 0, QUARANTINED).otherwise(LOADED)
    )
    return lines.groupBy("file_path", destino.alias("destino")).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("valor").isNull()).alias("sem_valor"),
        F.sum("valor").cast(SUM_TYPE).alias("despesa"),
        F.sum(F.when(destino == LOADED, written).otherwise(0)).cast("long").alias("linhas_fato"),
    )

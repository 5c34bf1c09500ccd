"""Accounts of the ledger: the table of codes that it lacks, and statements per registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import strip_leading_zeros
from ledgerflow.functions.periods import period_key
from ledgerflow.functions.text import proper_prefixes, single_spaced
from ledgerflow.schema import SUM_TYPE

# First digit of an account code and the part of the statement that it belongs to.
STATEMENT_PARTS = {"1": "ativo", "2": "passivo", "3": "receitas", "4": "despesas"}


def chart_of_accounts(ledger: DataFrame) -> DataFrame:
    """One row per account code: its description, parent account and time of use.

    ``descricao`` is the code's commonest description, white space evened out
    (ties: the smallest text), and ``variantes`` counts the different ones. The
    parent is the longest shorter prefix of the code that is an account too.
    Lines without a code are left out.

    Descriptions are counted per code before the codes are put together, so an
    account that holds many lines is combined map-side. The small chart is
    checkpointed, so that finding parents does not read the ledger again.
    """
    code = "cd_conta_contabil"
    period = period_key(F.col("ano"), F.col("trimestre")).cast("int")
    descriptions = (
        ledger.where(F.col(code) != "")
        .groupBy(code, single_spaced(F.col("descricao_gastos")).alias("descricao"))
        .agg(F.count(F.lit(1)).alias("linhas"), F.min(period).alias("primeiro"), F.max(period).alias("ultimo"))
    )
    commonest = F.min(F.when(F.col("descricao").isNotNull(), F.struct(-F.col("linhas"), "descricao")))
    accounts = (
        descriptions.groupBy(code)
        .agg(
            commonest["descricao"].alias("descricao"),
            F.count("descricao").alias("variantes"),
            F.min("primeiro").alias("primeiro"),
            F.max("ultimo").alias("ultimo"),
            F.sum("linhas").alias("linhas"),
        )
        .checkpoint()
    )
    prefixes = accounts.select(F.col(code).alias("_child"), F.explode(proper_prefixes(F.col(code))).alias(code))
    parents = (
        prefixes.join(accounts.select(code), code)
        .groupBy(F.col("_child").alias(code))
        .agg(F.max_by(F.col(code), F.length(code)).alias("conta_pai"))
    )
    return accounts.join(parents, code, "left").select(
        code, "descricao", "variantes", "conta_pai", "primeiro", "ultimo", "linhas"
    )


def financial_statements(ledger: DataFrame) -> DataFrame:
    """Assets, liabilities, revenue, expenses and result of each registration and quarter.

    An account's balance already holds those of its sub-accounts, so only
    accounts without a reported parent count. A part without any balance is
    NULL, and so is a result that lacks revenue or expenses. Lines without a
    registration or a numeric account code are left out.

    Lines are summed per account first, so one window holds no more rows than a
    registration has accounts in a quarter. In text order the sub-accounts of a
    code follow it directly and sort before the code with ``~`` added: an account
    has a parent exactly if one of these ends lies beyond it.
    """
    quarter = ["reg_ans_key", "ano", "trimestre"]
    code = F.col("cd_conta_contabil")
    accounts = (
        ledger.where(F.col("reg_ans").isNotNull() & code.rlike(r"^[0-9]+\z"))
        .groupBy(strip_leading_zeros(F.col("reg_ans")).alias("reg_ans_key"), "ano", "trimestre", code)
        .agg(F.sum("vl_saldo_final").alias("saldo"))
    )
    before = Window.partitionBy(*quarter).orderBy(code).rowsBetween(Window.unboundedPreceding, -1)
    parents_end = F.max(F.concat(code, F.lit("~"))).over(before)
    topmost = accounts.withColumn("counts", F.coalesce(parents_end < code, F.lit(True)))
    parts = [
        F.sum(F.when(F.col("counts") & code.startswith(digit), F.col("saldo"))).cast(SUM_TYPE).alias(name)
        for digit, name in STATEMENT_PARTS.items()
    ]
    result = (F.col("receitas") - F.col("despesas")).cast(SUM_TYPE)
    return topmost.groupBy(*quarter).agg(*parts).withColumn("resultado", result)

"""How companies and their accounts change from quarter to quarter.

Windows here run over one row per quarter of one company, account or file, so
each group is as small as the history is long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import strip_leading_zeros
from ledgerflow.functions.periods import period_index, period_key
from ledgerflow.functions.text import matches_claims, proper_prefixes
from ledgerflow.operators import aggregates as agg
from ledgerflow.schema import SUM_TYPE


def claims_ratio(fact: DataFrame) -> DataFrame:
    """Claims expense over total expense per company and quarter.

    The ratio is NULL where the total is 0 or NULL; a company without claims
    lines has claims of 0.00.
    """
    claims = F.sum(F.when(matches_claims(F.col("descricao_gastos")), F.col("valor_despesas")))
    totals = fact.groupBy("razao_social", "ano", "trimestre").agg(
        F.coalesce(claims, F.lit(0)).cast(SUM_TYPE).alias("despesa_eventos"),
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa_total"),
    )
    ratio = F.col("despesa_eventos").cast("double") / F.col("despesa_total").cast("double")
    return totals.withColumn("indice", F.when(F.col("despesa_total") != 0, ratio))


def market_entries(fact: DataFrame) -> DataFrame:
    """Registrations that report, enter and leave in each quarter.

    A registration enters in its first quarter and leaves in its last; gaps in
    between are neither. The oldest quarter has no entries to show and the
    newest no exits, so those are NULL.
    """
    reported = fact.where(F.col("reg_ans").isNotNull()).select(
        strip_leading_zeros(F.col("reg_ans")).alias("reg"),
        period_key(F.col("ano"), F.col("trimestre")).cast("int").alias("periodo"),
    )
    quarters = reported.where(F.col("periodo").isNotNull()).groupBy("reg").agg(F.collect_set("periodo").alias("all"))
    each = quarters.select(F.array_min("all").alias("first"), F.array_max("all").alias("last"), F.explode("all").alias("periodo"))
    counts = each.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("ativas"),
        F.count_if(F.col("periodo") == F.col("first")).alias("entradas"),
        F.count_if(F.col("periodo") == F.col("last")).alias("saidas"),
    )
    history = Window.partitionBy(F.lit(0))
    return counts.select(
        "periodo",
        "ativas",
        F.when(F.col("periodo") != F.min("periodo").over(history), F.col("entradas")).alias("entradas"),
        F.when(F.col("periodo") != F.max("periodo").over(history), F.col("saidas")).alias("saidas"),
    )


def restated_quarters(fact: DataFrame, files: DataFrame) -> DataFrame:
    """Each later file of a quarter, with the quarter's totals before and after it.

    ``fact`` carries the ``file_path`` of every row; ``files`` gives each file's
    ``modified_at``. The first file to land is the quarter's original delivery;
    every later one adds its lines to the quarter.
    """
    per_file = fact.groupBy("ano", "trimestre", "file_path").agg(
        F.sum("valor_despesas").alias("despesa"), F.count(F.lit(1)).alias("linhas")
    )
    landed = per_file.join(files.select("file_path", F.col("modified_at").alias("recebido_em")), "file_path")
    order = Window.partitionBy("ano", "trimestre").orderBy("recebido_em", "file_path")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landed.select(
        "ano",
        "trimestre",
        "file_path",
        "recebido_em",
        F.sum("despesa").over(before).cast(SUM_TYPE).alias("despesa_antes"),
        F.sum("despesa").over(after).cast(SUM_TYPE).alias("despesa_depois"),
        F.sum("linhas").over(before).alias("linhas_antes"),
        F.sum("linhas").over(after).alias("linhas_depois"),
    ).where(F.col("linhas_antes").isNotNull())


def account_rollup_check(ledger: DataFrame) -> DataFrame:
    """Each parent account's closing balance against the sum of its sub-accounts.

    An account's parent is the longest proper prefix of its code that the same
    registration also reports in that quarter.
    """
    quarter = ["reg_ans_key", "ano", "trimestre"]
    accounts = (
        ledger.where(F.col("reg_ans").isNotNull() & F.col("cd_conta_contabil").rlike(r"^[0-9]+\z"))
        .groupBy(strip_leading_zeros(F.col("reg_ans")).alias("reg_ans_key"), "ano", "trimestre", "cd_conta_contabil")
        .agg(F.sum("vl_saldo_final").cast(SUM_TYPE).alias("saldo"))
    )
    code = F.col("cd_conta_contabil")
    prefixes = accounts.select(
        *quarter,
        code.alias("child"),
        F.col("saldo").alias("child_saldo"),
        F.explode(proper_prefixes(code)).alias("cd_conta_contabil"),
    )
    known = prefixes.join(accounts, [*quarter, "cd_conta_contabil"])
    parents = known.groupBy(*quarter, "child").agg(
        F.max_by(F.struct("cd_conta_contabil", "saldo", "child_saldo"), F.length(code)).alias("parent")
    )
    sums = parents.groupBy(*quarter, "parent.cd_conta_contabil", "parent.saldo").agg(
        F.count(F.lit(1)).alias("filhas"), F.sum("parent.child_saldo").cast(SUM_TYPE).alias("saldo_filhas")
    )
    return sums.select(
        *quarter,
        "cd_conta_contabil",
        "filhas",
        "saldo",
        "saldo_filhas",
        (F.col("saldo") - F.col("saldo_filhas")).cast(SUM_TYPE).alias("diferenca"),
    )


def balance_continuity(ledger: DataFrame) -> DataFrame:
    """Accounts that open a quarter with another balance than they closed the quarter before."""
    account = ["reg_ans_key", "cd_conta_contabil"]
    balances = (
        ledger.where(F.col("reg_ans").isNotNull() & F.col("cd_conta_contabil").isNotNull())
        .withColumn("periodo", period_key(F.col("ano"), F.col("trimestre")).cast("int"))
        .where(F.col("periodo").isNotNull())
        .groupBy(strip_leading_zeros(F.col("reg_ans")).alias("reg_ans_key"), "cd_conta_contabil", "periodo")
        .agg(
            F.sum("vl_saldo_inicial").cast(SUM_TYPE).alias("abertura"),
            F.sum("vl_saldo_final").cast(SUM_TYPE).alias("fechamento"),
        )
    )
    order = Window.partitionBy(*account).orderBy("periodo")
    compared = balances.select(
        *account,
        "periodo",
        F.lag("fechamento").over(order).alias("fechamento_anterior"),
        "abertura",
        F.lag("periodo").over(order).alias("before"),
    )
    follows = period_index(F.col("periodo")) == period_index(F.col("before")) + 1
    differs = ~F.col("abertura").eqNullSafe(F.col("fechamento_anterior"))
    return compared.where(follows & differs).select(
        *account,
        "periodo",
        "fechamento_anterior",
        "abertura",
        (F.col("abertura") - F.col("fechamento_anterior")).cast(SUM_TYPE).alias("diferenca"),
    )


def expense_forecast(fact: DataFrame, quarters: int = 8) -> DataFrame:
    """Each company's expense forecast for the coming quarter, and for the newest one as a check.

    The forecast is the median of the company's latest ``quarters`` totals, which
    one odd quarter hardly moves. ``previsao`` uses only quarters before the
    newest; ``proxima`` uses all. Companies without a total in the newest quarter
    or before it are left out.
    """
    totals = agg.with_period_key(agg.period_totals(fact)).where(
        F.col("razao_social").isNotNull() & F.col("despesa").isNotNull() & F.col("periodo").isNotNull()
    )
    series = totals.groupBy("razao_social").agg(
        F.sort_array(F.collect_list(F.struct("periodo", "despesa")), asc=False).alias("series")
    )
    latest = series.agg(F.max(F.col("series")[0]["periodo"]).alias("newest"))

    def median(first: int) -> Column:
        values = F.transform(F.slice("series", first, quarters), lambda q: q["despesa"].cast("double"))
        ordered = F.array_sort(values)
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    current = series.join(F.broadcast(latest), F.col("series")[0]["periodo"] == F.col("newest"))
    return current.where(F.size("series") > 1).select(
        "razao_social",
        F.col("series")[0]["despesa"].alias("despesa"),
        F.col("series")[1]["despesa"].alias("anterior"),
        median(2).alias("previsao"),
        median(1).alias("proxima"),
    )

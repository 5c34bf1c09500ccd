"""Analyses over the expense fact: growth, state and period totals, shares, ranks.

Inputs are the 30-column fact (``consolidado_despesas`` or the history table)
or the per-company period totals derived from it. All functions are lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import strip_leading_zeros
from ledgerflow.functions.periods import period_index, period_key
from ledgerflow.functions.text import matches_claims
from ledgerflow.operators import aggregates as agg
from ledgerflow.operators.ranking import top_k, top_k_per_group
from ledgerflow.plans.etl import expense_summary
from ledgerflow.schema import SUM_TYPE


def period_totals(fact: DataFrame) -> DataFrame:
    """Expense per (razao_social, ano, trimestre) with its line count; NULL name is a group."""
    return agg.period_totals(fact).select("razao_social", "ano", "trimestre", "despesa", "linhas")


def _growth(fact: DataFrame) -> DataFrame:
    totals = agg.period_totals(fact).where(F.col("razao_social").isNotNull())
    bounds = agg.first_last_totals(totals).where(F.col("first_total") > 0)
    return bounds.withColumn(
        "crescimento_percentual", agg.growth_percent(F.col("first_total"), F.col("last_total"))
    )


def growth_by_operator(fact: DataFrame) -> DataFrame:
    """Each company's growth between its own first and last quarter (first total > 0)."""
    return _growth(fact).select(
        "razao_social",
        F.col("first_period").cast("int"),
        F.col("last_period").cast("int"),
        F.col("first_total").cast(SUM_TYPE),
        F.col("last_total").cast(SUM_TYPE),
        "crescimento_percentual",
    )


def top_growth(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` companies with the greatest growth, NULL growth first, then by name."""
    growth = _growth(fact).select("razao_social", "crescimento_percentual")
    order = [F.col("crescimento_percentual").desc_nulls_first(), F.col("razao_social").asc_nulls_last()]
    return top_k(growth, order, k)


def top_states(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the greatest total and their mean total per company."""
    states = agg.two_level_totals(fact, ["uf"]).select("uf", "total_despesas_uf", "media_por_operadora")
    order = [F.col("total_despesas_uf").desc_nulls_first(), F.col("uf").asc_nulls_last()]
    return top_k(states, order, k)


def state_totals(fact: DataFrame) -> DataFrame:
    """Per (ano, trimestre, uf): the total, the number of companies and the mean per company."""
    return agg.two_level_totals(fact, ["ano", "trimestre", "uf"]).select(
        "ano", "trimestre", "uf", "total_despesas_uf", "operadoras", "media_por_operadora"
    )


def period_means(fact: DataFrame) -> DataFrame:
    """Mean company total per quarter and the number of companies with a total."""
    return agg.period_means(agg.period_totals(fact)).select("ano", "trimestre", "media_geral", "companies")


def above_average_quarters(fact: DataFrame) -> DataFrame:
    """Per company, the number of quarters its total beat the quarter mean (at least one)."""
    return agg.above_mean_counts(agg.period_totals(fact)).select("razao_social", "trimestres_acima_media")


def above_average_count(fact: DataFrame, threshold: int = 2) -> DataFrame:
    """Number of companies above the quarter mean in at least ``threshold`` quarters; one row."""
    counts = agg.above_mean_counts(agg.period_totals(fact))
    return counts.where(F.col("trimestres_acima_media") >= threshold).agg(
        F.count(F.lit(1)).alias("qtd_operadoras")
    )


def claims_expense_totals(fact: DataFrame) -> DataFrame:
    """Claims expense per (reg_ans, razao_social, ano, trimestre), claims lines only."""
    claims = fact.where(matches_claims(F.col("descricao_gastos")))
    return claims.groupBy("reg_ans", "razao_social", "ano", "trimestre").agg(
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa_eventos"),
        F.count(F.lit(1)).alias("linhas"),
    )


def suspicious_expenses(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative expense, for review."""
    return fact.where(F.col("valor_suspeito")).select(
        "ano",
        "trimestre",
        "reg_ans",
        "razao_social",
        "cd_conta_contabil",
        "vl_saldo_inicial",
        "vl_saldo_final",
        "valor_despesas",
    )


def valid_cnpj_summary(fact: DataFrame) -> DataFrame:
    """The expense summary over rows whose tax ID is valid."""
    return expense_summary(fact.where(~F.col("cnpj_invalido")))


def account_totals(fact: DataFrame) -> DataFrame:
    """Opening, closing and expense totals per (ano, trimestre, account code)."""
    return fact.groupBy("ano", "trimestre", "cd_conta_contabil").agg(
        F.sum("vl_saldo_inicial").cast(SUM_TYPE).alias("saldo_inicial"),
        F.sum("vl_saldo_final").cast(SUM_TYPE).alias("saldo_final"),
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"),
        F.count(F.lit(1)).alias("linhas"),
    )


def region_totals(fact: DataFrame) -> DataFrame:
    """Expense and line count per (ano, trimestre, sales region)."""
    return fact.groupBy("ano", "trimestre", "regiao_comercializacao").agg(
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"),
        F.count(F.lit(1)).alias("linhas"),
    )


def modality_totals(fact: DataFrame) -> DataFrame:
    """Expense, distinct companies (by tax ID) and lines per (ano, modalidade)."""
    return fact.groupBy("ano", "modalidade").agg(
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"),
        F.count_distinct("cnpj").alias("operadoras"),
        F.count(F.lit(1)).alias("linhas"),
    )


def invalid_cnpj_exposure(fact: DataFrame) -> DataFrame:
    """Expense per quarter on valid, invalid and unmatched tax IDs."""
    situacao = (
        F.when(F.col("cnpj").isNull(), F.lit("unmatched"))
        .when(F.col("cnpj_invalido"), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    return (
        fact.withColumn("situacao", situacao)
        .groupBy("ano", "trimestre", "situacao")
        .agg(F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"), F.count(F.lit(1)).alias("linhas"))
    )


def suspicious_rate(fact: DataFrame) -> DataFrame:
    """Share of suspicious lines per (razao_social, ano) and the sum of negative expenses."""
    negative = F.when(F.col("valor_despesas") < 0, F.col("valor_despesas"))
    grouped = fact.groupBy("razao_social", "ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.col("valor_suspeito")).alias("suspeitas"),
        F.sum(negative).alias("_neg"),
    )
    return grouped.select(
        "razao_social",
        "ano",
        "linhas",
        "suspeitas",
        (F.col("suspeitas") / F.col("linhas")).alias("taxa"),
        F.coalesce(F.col("_neg"), F.lit(0)).cast(SUM_TYPE).alias("soma_suspeita"),
    )


def market_share(fact: DataFrame) -> DataFrame:
    """Each company's share of its quarter's total expense.

    Quarter sums are one row per quarter and join back by broadcast, instead of
    a window that would gather a whole quarter in one task.
    """
    totals = agg.period_totals(fact).where(F.col("despesa").isNotNull())
    quarter = totals.groupBy("ano", "trimestre").agg(F.sum("despesa").alias("_quarter_total"))
    joined = totals.join(F.broadcast(quarter), ["ano", "trimestre"])
    share = F.when(
        F.col("_quarter_total") != 0, F.col("despesa").cast("double") / F.col("_quarter_total").cast("double")
    )
    return joined.select("razao_social", "ano", "trimestre", "despesa", share.alias("participacao"))


def yoy_growth(fact: DataFrame) -> DataFrame:
    """Change of each company's quarter total against the same quarter a year before.

    A company's totals for one quarter label are one row per year, so the year
    before is found by a window over them and the fact is read once.
    """
    totals = agg.period_totals(fact).where(F.col("razao_social").isNotNull())
    year = F.col("ano").try_cast("int")
    years = Window.partitionBy("razao_social", "trimestre").orderBy(year)
    paired = totals.select(
        "razao_social", "ano", "trimestre", "despesa",
        F.lag("despesa").over(years).alias("base"),
        (year - F.lag(year).over(years)).alias("_years"),
    ).where(F.col("_years") == 1)
    variacao = F.when(
        F.col("base") != 0,
        (F.col("despesa") - F.col("base")).cast("double") / F.col("base").cast("double") * 100,
    )
    return paired.select("razao_social", "ano", "trimestre", "despesa", "base", variacao.alias("variacao"))


def top_companies_by_state(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` companies with the greatest total in each state."""
    kept = fact.where(F.col("razao_social").isNotNull() & F.col("uf").isNotNull())
    totals = kept.groupBy("uf", "razao_social").agg(F.sum("valor_despesas").cast(SUM_TYPE).alias("total"))
    order = [F.col("total").desc_nulls_last(), F.col("razao_social").asc()]
    return top_k_per_group(totals, ["uf"], order, k).select("uf", "posicao", "razao_social", "total")


def period_keys(fact: DataFrame) -> DataFrame:
    """The quarters present, with their sortable key, their order and their line count.

    The numbering runs over one row per quarter.
    """
    quarters = fact.groupBy("ano", "trimestre").agg(F.count(F.lit(1)).alias("linhas"))
    keyed = quarters.withColumn("periodo", period_key(F.col("ano"), F.col("trimestre")).cast("int"))
    w = Window.orderBy(F.col("periodo").asc_nulls_last(), "ano", "trimestre")
    return keyed.select("ano", "trimestre", "periodo", F.row_number().over(w).cast("int").alias("ordem"), "linhas")


def operator_coverage(fact: DataFrame) -> DataFrame:
    """Per registration: first and last quarter, quarters reported and gaps between them."""
    keyed = fact.where(F.col("reg_ans").isNotNull()).select(
        strip_leading_zeros(F.col("reg_ans")).alias("reg_ans_key"),
        period_key(F.col("ano"), F.col("trimestre")).cast("int").alias("periodo"),
    )
    quarters = keyed.where(F.col("periodo").isNotNull()).distinct()
    per_key = quarters.groupBy("reg_ans_key").agg(
        F.min("periodo").alias("primeiro"),
        F.max("periodo").alias("ultimo"),
        F.count(F.lit(1)).alias("trimestres"),
    )
    span = period_index(F.col("ultimo")) - period_index(F.col("primeiro")) + 1
    return per_key.select(
        "reg_ans_key",
        F.col("primeiro").cast("int"),
        F.col("ultimo").cast("int"),
        "trimestres",
        (span - F.col("trimestres")).cast("long").alias("lacunas"),
    )


def approx_distinct_operators(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct registrations (leading zeros removed) per quarter.

    A HyperLogLog sketch per quarter is built map-side and merged; at small
    counts the sketch keeps exact coupons, so small quarters are exact.
    """
    key = strip_leading_zeros(F.col("reg_ans"))
    sketches = fact.groupBy("ano", "trimestre").agg(F.hll_sketch_agg(key, lg_config_k).alias("_sketch"))
    return sketches.select("ano", "trimestre", F.hll_sketch_estimate("_sketch").cast("long").alias("operadoras"))


def approx_expense_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line expense per (ano, trimestre, uf).

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy) and returns values taken from the group.
    """
    kept = fact.where(F.col("valor_despesas").isNotNull())
    q = F.percentile_approx("valor_despesas", [0.5, 0.9, 0.99], accuracy)
    grouped = kept.groupBy("ano", "trimestre", "uf").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(
        "ano",
        "trimestre",
        "uf",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42, row_id: str | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of fact rows.

    A row is kept when a seeded 64-bit hash of its identity falls below
    ``fraction``; the decision needs no shuffle and does not depend on row
    order. ``row_id`` names a column that tells repeated rows apart (such as
    the source line's position); without it, identical rows share one draw.
    """
    identity = [F.col(c) for c in fact.columns if c != row_id]
    if row_id:
        identity = [F.col(row_id), *identity]
    h = F.xxhash64(F.lit(seed), *identity)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    kept = fact.where(unit < fraction)
    return kept.select("ano", "trimestre", "reg_ans", "cd_conta_contabil", "valor_despesas", "razao_social")


def standard_report(fact: DataFrame) -> DataFrame:
    """The three standard analyses as one table: analise, posicao, nome, valor, media."""

    def part(name: str, rows: DataFrame, position: Column, label: Column, value: str, mean: Column) -> DataFrame:
        return rows.select(
            F.lit(name).alias("analise"),
            position.cast("int").alias("posicao"),
            label.cast("string").alias("nome"),
            F.col(value).cast("double").alias("valor"),
            mean.cast("double").alias("media"),
        )

    none = F.lit(None)
    growth = part("top_growth", top_growth(fact), F.col("posicao"), F.col("razao_social"), "crescimento_percentual", none)
    states = part("top_states", top_states(fact), F.col("posicao"), F.col("uf"), "total_despesas_uf", F.col("media_por_operadora"))
    count = part("above_average_count", above_average_count(fact), F.lit(1), none, "qtd_operadoras", none)
    return growth.unionByName(states).unionByName(count)

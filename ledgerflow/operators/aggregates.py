"""Grouped aggregates over the expense fact.

Each function is one or two ``groupBy().agg()`` steps; Spark runs a partial
aggregate on every input partition before the shuffle, so only one row per
group and partition crosses the network, whatever the skew of the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import period_key
from ledgerflow.schema import MONEY_TYPE, SUM_TYPE


def mean_half_even(total: Column, count: Column) -> Column:
    """``total / count`` of amounts in whole cents, rounded half to even to cents without an earlier rounding."""
    cents = (F.abs(total) * 100).cast("decimal(38,0)").cast("long")
    whole = F.floor((cents - F.pmod(cents, count)).cast("decimal(20,0)") / count).cast("long")
    twice_rest = F.pmod(cents, count) * 2
    up = (twice_rest > count) | ((twice_rest == count) & (whole % 2 == 1))
    rounded = (whole + up.cast("long")).cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")
    return F.when(count > 0, F.when(total < 0, -rounded).otherwise(rounded))


def sample_deviation(value: Column) -> Column:
    """Sample standard deviation of amounts in whole cents, NULL for fewer than two.

    Sums of cents and of their squares are exact whole numbers. Moved to a whole
    number near the mean, the squares' sum is exact too, so nothing is lost
    however large the amounts are beside their spread. Groups whose squares
    outgrow 38 digits fall back to doubles.
    """
    cents = (value * 100).cast("decimal(17,0)")
    n, total = F.count(value), F.try_sum(cents).cast("decimal(28,0)")
    squares = F.try_sum((cents * cents).cast("decimal(34,0)"))
    near = F.round(F.try_divide(total, n), 0).cast("decimal(17,0)")
    rest = total - near * n
    spread = F.try_subtract(squares, F.try_multiply(near, (total + rest).try_cast("decimal(20,0)"))).cast("double")
    variance = F.try_divide(spread - F.try_divide(rest.cast("double") * rest.cast("double"), n), n - 1)
    return F.when(n > 1, F.coalesce(F.sqrt(variance) / 100, F.stddev_samp(value.cast("double"))))


def summary_stats(
    fact: DataFrame,
    keys: Sequence[str] = ("razao_social", "uf"),
    value: str = "valor_despesas",
) -> DataFrame:
    """Sum, mean and sample standard deviation of ``value`` per key, rounded half even.

    Rows with a NULL key are dropped. Sum and mean are exact decimals; the
    deviation (n - 1 in the denominator) comes from exact sums and is NULL for a
    single value.
    """
    kept = fact.dropna(subset=list(keys))
    v = F.col(value)
    return kept.groupBy(*keys).agg(
        F.bround(F.sum(v), 2).try_cast(MONEY_TYPE).alias("total_despesas"),
        mean_half_even(F.sum(v), F.count(v)).try_cast(MONEY_TYPE).alias("media_trimestral"),
        F.bround(sample_deviation(v), 2).try_cast(MONEY_TYPE).alias("desvio_padrao"),
    )


def period_totals(fact: DataFrame, entity: str = "razao_social") -> DataFrame:
    """Expense per (entity, ano, trimestre); NULL entity is one group."""
    return fact.groupBy(entity, "ano", "trimestre").agg(
        F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"),
        F.count(F.lit(1)).alias("linhas"),
    )


def with_period_key(df: DataFrame, name: str = "periodo") -> DataFrame:
    return df.withColumn(name, period_key(F.col("ano"), F.col("trimestre")).cast("int"))


def first_last_totals(totals: DataFrame, entity: str = "razao_social") -> DataFrame:
    """Each entity's first and last period key and the totals of those periods.

    One aggregate: ``min_by``/``max_by`` pick the totals at the smallest and
    largest key, which replaces a bounds table joined back to the totals.
    """
    keyed = with_period_key(totals).where(F.col("periodo").isNotNull())
    return keyed.groupBy(entity).agg(
        F.min("periodo").alias("first_period"),
        F.max("periodo").alias("last_period"),
        F.min_by("despesa", "periodo").alias("first_total"),
        F.max_by("despesa", "periodo").alias("last_total"),
    )


def growth_percent(first: Column, last: Column) -> Column:
    """(last - first) / first x 100 in double precision, not rounded."""
    return F.try_divide((last - first).cast("double"), first.cast("double")) * 100


def two_level_totals(fact: DataFrame, outer: Sequence[str], inner: str = "razao_social") -> DataFrame:
    """Sum per (outer, inner), then per outer: the total, the inner count and the mean."""
    first = fact.groupBy(*outer, inner).agg(F.sum("valor_despesas").alias("_sub"))
    return first.groupBy(*outer).agg(
        F.sum("_sub").cast(SUM_TYPE).alias("total_despesas_uf"),
        F.count(F.lit(1)).alias("operadoras"),
        F.avg(F.col("_sub").cast("double")).alias("media_por_operadora"),
    )


def period_means(totals: DataFrame) -> DataFrame:
    """Mean of the non-NULL company totals per (ano, trimestre), with their count."""
    return totals.groupBy("ano", "trimestre").agg(
        F.avg(F.col("despesa").cast("double")).alias("media_geral"),
        F.count("despesa").alias("companies"),
        F.sum("despesa").alias("_sum"),
    )


def above_mean_counts(totals: DataFrame, entity: str = "razao_social") -> DataFrame:
    """Per entity, the number of periods whose total is strictly above the period mean.

    The comparison is exact: ``total x n > sum`` over the period's non-NULL
    totals, which avoids rounding the mean. The period means are one row per
    quarter and are joined by broadcast.
    """
    means = period_means(totals).select("ano", "trimestre", "companies", "_sum")
    joined = totals.join(F.broadcast(means), ["ano", "trimestre"])
    above = joined.where(F.col("despesa") * F.col("companies") > F.col("_sum"))
    return above.groupBy(entity).agg(F.count(F.lit(1)).alias("trimestres_acima_media"))

"""Company profiles: registry details and expense history as one document per company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.cnpj import is_valid_cnpj
from ledgerflow.operators import aggregates as agg
from ledgerflow.schema import SUM_TYPE


def company_profiles(fact: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per tax ID of the deduplicated registry, with its quarters oldest first.

    Fact rows belong to the company whose tax ID they carry, so companies that
    share a legal name stay apart. A company without fact rows has an empty
    ``historico`` and no total; a sum of nothing but NULLs is NULL. A history is
    one entry per quarter, however many lines the company reports.
    """
    quarters = (
        agg.with_period_key(fact.where(F.col("cnpj").isNotNull()))
        .groupBy("cnpj", "periodo")
        .agg(F.sum("valor_despesas").cast(SUM_TYPE).alias("despesa"), F.count(F.lit(1)).alias("linhas"))
    )
    entry = F.struct("periodo", "despesa", "linhas")
    histories = quarters.groupBy("cnpj").agg(
        F.sum("despesa").cast(SUM_TYPE).alias("despesa_total"), F.sort_array(F.collect_list(entry)).alias("historico")
    )
    return registry.where(F.col("cnpj").isNotNull()).join(histories, "cnpj", "left").select(
        "cnpj",
        "regans",
        "razao_social",
        "modalidade",
        "uf",
        (~is_valid_cnpj(F.col("cnpj"))).alias("cnpj_invalido"),
        "despesa_total",
        F.coalesce("historico", F.array().cast(histories.schema["historico"].dataType)).alias("historico"),
    )


def export_profiles(spark: SparkSession, profiles: DataFrame, path: str) -> DataFrame:
    """Write profiles as JSON text, one company per line, and return them read back.

    Fields without a value are written as null. The target folder is overwritten.
    """
    profiles.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(profiles.schema).json(path)

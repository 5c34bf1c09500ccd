"""Companies that are easily mistaken for each other by name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _plain(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name.upper()) if c.isalpha() or c.isdecimal())


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Upper-case letters and digits only, without accents; Spark has no function that decomposes characters."""
    return names.map(_plain, na_action="ignore")


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shortened(forms: DataFrame, edits: int) -> DataFrame:
    """Hashes of every text left of a form when up to ``edits`` characters are taken out, one row each."""
    text, start = F.col("rest"), F.col("start")
    # Later characters go after earlier ones, so that no choice of characters comes up twice.
    level = forms.select("form", F.col("form").alias("rest"), F.lit(1).alias("start"))
    every = level
    for _ in range(edits):
        places = F.when(start <= F.length(text), F.sequence(start, F.length(text)))
        level = level.select("form", "rest", F.explode(places).alias("start")).select(
            "form", F.concat(F.substring(text, F.lit(1), start - 1), F.substring(text, start + 1, F.length(text))).alias("rest"), "start"
        )
        every = every.unionByName(level)
    # Dealt by the shortened text, equal rows meet and the join needs no further shuffle.
    return every.select("form", F.xxhash64("rest").alias("rest")).repartition(_tasks(forms), "rest").distinct()


def _near_forms(forms: DataFrame, edits: int) -> DataFrame:
    """Pairs of different forms at most ``edits`` apart, each once."""
    left = _shortened(forms, edits)
    right = left.select(F.col("form").alias("other"), "rest")
    distance = F.levenshtein("form", "other", edits)
    # The planner takes the shortened texts to be as few as the names and would broadcast them; hence the merge.
    shared = left.join(right.hint("merge"), "rest").where(F.col("form") < F.col("other")).select("form", "other").distinct()
    return shared.withColumn("distancia", distance).where(F.col("distancia") >= 0)


def similar_company_names(registry: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of companies whose legal names differ by at most ``edits`` characters.

    ``registry`` has one row per tax ID. Names are compared without case,
    accents, spaces and punctuation; companies without a tax ID or without a
    letter or digit in their name are left out.

    Two names that close have a text in common once each loses up to ``edits``
    characters, so names meet by these texts. Business words that thousands of
    names share bring none together, as parts of names would. A name of n
    characters has about n**edits / edits! such texts: keep ``edits`` small.
    Every distinct name is compared once, however many companies bear it.
    """
    companies = (
        registry.where(F.col("cnpj").isNotNull() & F.col("razao_social").isNotNull())
        .select("cnpj", F.col("razao_social").alias("nome"), plain_name("razao_social").alias("form"))
        .where(F.col("form") != "")
        .checkpoint()
    )
    # Few names give many shortened texts, so they go over all tasks, however small they are.
    forms = companies.select("form").distinct().repartition(_tasks(registry))
    same = forms.select("form", F.col("form").alias("other"), F.lit(0).alias("distancia"))
    company = F.struct("cnpj", "nome")
    pairs = (
        same.unionByName(_near_forms(forms, edits))
        .join(companies.select("form", company.alias("a")), "form")
        .join(companies.select(F.col("form").alias("other"), company.alias("b")), "other")
        .where((F.col("form") != F.col("other")) | (F.col("a.cnpj") < F.col("b.cnpj")))
    )
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        first["cnpj"].alias("cnpj_a"),
        second["cnpj"].alias("cnpj_b"),
        first["nome"].alias("nome_a"),
        second["nome"].alias("nome_b"),
        "distancia",
    )

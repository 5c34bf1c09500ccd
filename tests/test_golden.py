"""The hand-checked case: registry dedup, fact, summary and the three analyses."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from golden import golden_tables
from pyspark.sql import functions as F

from ledgerflow.plans import analyses, etl


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def fact(tables):
    return etl.build_fact(tables.ledger_files, tables.ledger_lines, tables.operators_raw, 3).cache()


def test_newest_three_files_are_selected(tables):
    files = etl.selected_files(tables.ledger_files, tables.ledger_lines, 3)
    assert sorted(r.file_path for r in files.collect()) == [
        "Trimestres/2024/4T/4T2024.csv",
        "Trimestres/2025/1T/1T2025.csv",
        "Trimestres/2025/2T/2T2025.csv",
    ]


def test_registry_dedup_keeps_newest(tables):
    reg = etl.registry_dedup(tables.operators_raw)
    assert sorted(r.regans for r in reg.collect()) == ["100001", "100002", "100004", "100005"]


def test_fact_counts(fact):
    row = fact.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("valor_despesas").alias("total"),
        F.count_if("valor_suspeito").alias("suspicious"),
        F.count_if(F.col("cnpj").isNull()).alias("unmatched"),
        F.count_if("cnpj_invalido").alias("invalid"),
    ).first()
    assert (row.n, row.total, row.suspicious, row.unmatched, row.invalid) == (14, D("11921.10"), 1, 3, 4)


def test_expense_summary(fact):
    rows = [tuple(r) for r in etl.expense_summary(fact).orderBy("posicao").collect()]
    assert rows == [
        (1, "ALFA", "SP", D("4501.10"), D("1125.28"), D("537.80")),
        (2, "GAMA", "RJ", D("2350.00"), D("783.33"), D("1077.42")),
        (3, "BETA", "SP", D("1000.00"), D("333.33"), D("152.75")),
        (4, "DELTA", "MG", D("70.00"), D("70.00"), None),
    ]


def test_top_growth(fact):
    rows = [(r.posicao, r.razao_social, r.crescimento_percentual) for r in analyses.top_growth(fact).orderBy("posicao").collect()]
    assert [(p, n) for p, n, _ in rows] == [(1, "BETA"), (2, "ALFA"), (3, "DELTA")]
    assert [g for _, _, g in rows] == pytest.approx([150.0, 20.0, 0.0])


def test_top_states(fact):
    rows = [tuple(r) for r in analyses.top_states(fact).orderBy("posicao").collect()]
    assert [r[:3] for r in rows] == [
        (1, "SP", D("5501.10")),
        (2, None, D("4000.00")),
        (3, "RJ", D("2350.00")),
        (4, "MG", D("70.00")),
    ]
    assert [r[3] for r in rows] == pytest.approx([2750.55, 4000.0, 2350.0, 70.0])


def test_period_means(fact):
    means = {(r.ano, r.trimestre): r.media_geral for r in analyses.period_means(fact).collect()}
    assert means[("2024", "4T")] == pytest.approx(637.625)
    assert means[("2025", "1T")] == pytest.approx(500.0)
    assert means[("2025", "2T")] == pytest.approx(1474.12)


def test_above_average_count(fact):
    assert analyses.above_average_count(fact).first().qtd_operadoras == 2


def test_above_average_count_empty_fact(fact):
    assert analyses.above_average_count(fact.limit(0)).collect()[0].qtd_operadoras == 0

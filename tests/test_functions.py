"""Column rules: money text, tax IDs, dates, the claims match and header names."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions import (
    cnpj_failure,
    digits_only,
    format_money_br,
    is_valid_cnpj,
    matches_claims,
    normalize_name,
    normalize_name_py,
    parse_ledger_date,
    parse_money,
    parse_registry_date,
    period_key,
)


def _one(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money_formats(spark):
    got = _one(spark, ["R$ 1.234,56", "-1.000,5", "-R$ 5,00", "1.500", "1234.56", " 1.234,56 ", "R$1.234,56"], parse_money)
    assert got == [
        Decimal("1234.56"),
        Decimal("-1000.50"),
        Decimal("-5.00"),
        Decimal("1500.00"),
        Decimal("123456.00"),
        Decimal("1234.56"),
        Decimal("1234.56"),
    ]


def test_money_missing_is_zero(spark):
    assert _one(spark, [None, "", "   "], parse_money) == [Decimal("0.00")] * 3


def test_money_malformed_is_null(spark):
    assert _one(spark, ["abc", "(1,00)", "1,2,3", "N/D", "--", "1.234,56,7"], parse_money) == [None] * 6


def test_money_rounds_half_up(spark):
    assert _one(spark, ["52.591,435", "-0,005", "1,234"], parse_money) == [
        Decimal("52591.44"),
        Decimal("-0.01"),
        Decimal("1.23"),
    ]


def test_money_strict_mode_raises(spark):
    df = spark.createDataFrame([("abc",)], "v string")
    with pytest.raises(Exception, match="malformed money"):
        df.select(parse_money(F.col("v"), on_error="raise")).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**13 + 1, max_value=10**13 - 1), min_size=1, max_size=20))
def test_money_format_then_parse_is_identity(spark, cents):
    df = spark.createDataFrame([(c,) for c in cents], "c long")
    out = df.select(parse_money(format_money_br(F.col("c"))).alias("v")).collect()
    assert [r.v for r in out] == [Decimal(c).scaleb(-2) for c in cents]


def test_cnpj_valid_and_invalid(spark):
    values = [
        "11.222.333/0001-81",
        "01234567000195",
        "11222333000505",
        "11222333001404",
        "11222333000182",
        "00000000000000",
        "1234567000195",
        "",
        None,
    ]
    got = _one(spark, values, lambda c: is_valid_cnpj(digits_only(c)))
    assert got == [True, True, True, True, False, False, False, False, False]


def test_cnpj_failure_reasons(spark):
    values = ["11222333000182", "1234567000195", "11111111111111", None, "11.222.333/0001-81"]
    got = _one(spark, values, lambda c: cnpj_failure(digits_only(c)))
    assert got == ["check_digit", "length", "repeated", "missing", None]


def test_registry_dates(spark):
    import datetime as dt

    values = ["2020-06-30", "15/04/2017", "2023-02-30", "00/00/0000", "", None, "2020-06-30 00:00:00", "0000-01-01"]
    got = _one(spark, values, parse_registry_date)
    assert got == [dt.date(2020, 6, 30), dt.date(2017, 4, 15), None, None, None, None, None, None]


def test_ledger_dates(spark):
    import datetime as dt

    values = ["2025-10-01", "01/10/2025", "2025-10-01 00:00:00", "2025-10-01 12:00:00", "10/2025", None]
    got = _one(spark, values, parse_ledger_date)
    assert got == [dt.date(2025, 10, 1), dt.date(2025, 10, 1), dt.date(2025, 10, 1), None, None, None]


def test_claims_pattern(spark):
    values = [
        "Despesas com Eventos / Sinistros",
        "DESPESAS COM EVENTOS/SINISTROS",
        "despesas  com eventos /sinistros",
        "Despesas com Eventos / Sinistros - Judicial",
        "despesas com eventos / sinistros",
        "Despesas com Evento / Sinistro",
        "Despesas c/ Eventos / Sinistros",
        "Despesas com Eventos",
        None,
    ]
    assert _one(spark, values, matches_claims) == [True, True, True, True, True, False, False, False, False]


def test_header_names(spark):
    raw = [" VL_Saldo_Final ", '"REG_ANS"', "Descrição_Gastos", "Cd Conta"]
    expected = ["vlsaldofinal", "regans", "descriçãogastos", "cd conta"]
    assert _one(spark, raw, normalize_name) == expected
    assert [normalize_name_py(r) for r in raw] == expected


def test_period_key(spark):
    df = spark.createDataFrame([("2025", "3T"), ("2026", "2T")], "ano string, trimestre string")
    assert [r[0] for r in df.select(period_key(F.col("ano"), F.col("trimestre"))).collect()] == [20253, 20262]


def test_drop_empty_columns_keeps_declared_columns(spark):
    from ledgerflow.operators.cleaning import drop_empty_columns

    df = spark.createDataFrame([("a", None, None, ""), ("b", None, None, None)], "k string, e1 string, e2 string, s string")
    assert drop_empty_columns(df, keep=["e2"]).columns == ["k", "e2", "s"]

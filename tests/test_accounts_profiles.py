"""Chart of accounts, company profiles, balances with a decimal point, and archives still to fetch.

All companies, accounts, amounts and pages are made up for the tests.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from golden import golden_tables
from pyspark.sql import functions as F

from ledgerflow.functions import parse_money_or_point_decimal
from ledgerflow.plans import etl
from ledgerflow.plans.accounts import chart_of_accounts
from ledgerflow.plans.profiles import company_profiles, export_profiles
from ledgerflow.sources.listings import archives_to_fetch


def test_chart_names_each_account_by_its_commonest_description(spark):
    rows = [
        ("4", "2024", "1T", "despesas"),
        ("411", "2024", "2T", "b  conta"),
        ("411", "2023", "4T", " b conta "),
        ("411", "2024", "1T", "a conta"),
        ("4111", "2024", "1T", "z"),
        ("4111", "2024", "1T", "y"),
        ("42", "2024", "1T", "  "),
        ("42", "2024", "1T", None),
        ("", "2024", "1T", "no code"),
        (None, "2024", "1T", "no code"),
    ]
    ledger = spark.createDataFrame(rows, "cd_conta_contabil string, ano string, trimestre string, descricao_gastos string")
    assert sorted(map(tuple, chart_of_accounts(ledger).collect())) == [
        ("4", "despesas", 1, None, 20241, 20241, 1),
        ("411", "b conta", 2, "4", 20234, 20242, 3),
        ("4111", "y", 2, "411", 20241, 20241, 2),
        ("42", None, 0, "4", 20241, 20241, 2),
    ]


def test_profiles_read_back_from_json(spark, tmp_path):
    tables = golden_tables(spark)
    fact = etl.build_fact(tables.ledger_files, tables.ledger_lines, tables.operators_raw, None)
    # One company gets a name with quotes and line breaks, another has no ledger lines.
    registry = etl.registry_dedup(tables.operators_raw).withColumn(
        "razao_social", F.when(F.col("regans") == "100002", 'B"\\\n é').otherwise(F.col("razao_social"))
    )
    idle = registry.where("regans = '100001'").withColumns({"cnpj": F.lit("1"), "uf": F.lit(None).cast("string")})
    profiles = company_profiles(fact, registry.union(idle))
    stored = {r.cnpj: r for r in export_profiles(spark, profiles, str(tmp_path / "profiles")).collect()}
    assert stored == {r.cnpj: r for r in profiles.collect()}
    assert stored["1"].historico == [] and stored["1"].despesa_total is None and stored["1"].cnpj_invalido
    beta = stored["01234567000195"]
    assert [tuple(q) for q in beta.historico] == [
        (20244, Decimal("200.00"), 1), (20251, Decimal("300.00"), 1), (20252, Decimal("500.00"), 1)
    ]
    assert beta.despesa_total == Decimal("1000.00")
    assert sum(q.linhas for r in stored.values() for q in r.historico) == fact.where("cnpj IS NOT NULL").count()


def test_point_decimals_keep_their_point(spark):
    texts = {"1234.56": "1234.56", " R$ 10.5": "10.50", "-0.07": "-0.07", "1.500": "1500.00", "1.234,56": "1234.56",
             "+1.50": "150.00", "1.2.34": "1234.00", "1.50\n": None, "": "0.00", None: "0.00", "abc": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money_or_point_decimal(F.col("t")).alias("v"))
    assert {r.t: r.v for r in df.collect()} == {t: None if v is None else Decimal(v) for t, v in texts.items()}


def test_archives_to_fetch_compare_names_exactly(spark):
    links = "".join(f'<a href="{name}">x</a>' for name in ("1T2024.zip", "2T2024.zip", "2T2024.zip", "3T2024.ZIP", "3T2024.zip"))
    pages = [("http://example.org/d/", '<a href="2024/">2024</a>'), ("http://example.org/d/2024/", links)]
    files = [("2024", "1T", "1T2024.csv"), ("2024", "1T", "1T2024.zip"), ("2024", "2T", "2T2024_retificado.csv"), ("2023", "3T", "3T2024.csv")]
    got = archives_to_fetch(
        spark.createDataFrame(pages, "url string, html string"),
        spark.createDataFrame(files, "year_folder string, quarter_folder string, file_name string"),
    )
    assert sorted((r.ano, r.trimestre, r.url[-10:], r.arquivos, r.baixar) for r in got.collect()) == [
        ("2024", "1T", "1T2024.zip", 2, False), ("2024", "2T", "2T2024.zip", 0, True), ("2024", "3T", "3T2024.zip", 0, True)
    ]

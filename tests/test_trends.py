"""Quarter-to-quarter analyses and exports on small inputs whose results are worked out by hand.

All companies, accounts and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from golden import golden_tables
from ledgerflow.plans import analyses, etl, trends


def _fact(spark, rows):
    """(company, registration, year, quarter, description, expense) rows."""
    schema = "razao_social string, reg_ans string, ano string, trimestre string, descricao_gastos string, valor decimal(15,2)"
    typed = [(*r[:5], None if r[5] is None else Decimal(r[5])) for r in rows]
    return spark.createDataFrame(typed, schema).withColumnRenamed("valor", "valor_despesas")


def _ledger(spark, rows):
    """(registration, year, quarter, account, opening, closing) rows."""
    schema = (
        "reg_ans string, ano string, trimestre string, cd_conta_contabil string, "
        "vl_saldo_inicial decimal(15,2), vl_saldo_final decimal(15,2)"
    )
    return spark.createDataFrame([(*r[:4], *(None if v is None else Decimal(v) for v in r[4:])) for r in rows], schema)


def test_claims_ratio(spark):
    claims = "despesas com eventos / sinistros"
    fact = _fact(
        spark,
        [
            ("A", "1", "2024", "1T", claims, "30.00"),
            ("A", "1", "2024", "1T", "outras", "90.00"),
            ("B", "2", "2024", "1T", None, "5.00"),
            ("C", "3", "2024", "1T", claims, None),
            (None, "4", "2024", "1T", claims, "2.00"),
            (None, "5", "2024", "1T", "outras", "-2.00"),
        ],
    )
    got = {r.razao_social: (r.despesa_eventos, r.despesa_total, r.indice) for r in trends.claims_ratio(fact).collect()}
    assert got == {
        "A": (Decimal("30.00"), Decimal("120.00"), 0.25),
        "B": (Decimal("0.00"), Decimal("5.00"), 0.0),
        "C": (Decimal("0.00"), None, None),
        None: (Decimal("2.00"), Decimal("0.00"), None),
    }


def test_market_entries_ignore_gaps_and_leading_zeros(spark):
    quarters = [("007", "2023", "4T"), ("7", "2024", "2T"), ("8", "2024", "1T"), ("8", "2024", "1T"), (None, "2024", "3T")]
    fact = _fact(spark, [("X", reg, year, quarter, None, "1.00") for reg, year, quarter in quarters])
    got = [tuple(r) for r in trends.market_entries(fact).orderBy("periodo").collect()]
    assert got == [(20234, 1, None, 0), (20241, 1, 1, 1), (20242, 1, 0, None)]


def test_restated_quarters_add_each_later_file(spark):
    rows = [("X", "1", "2024", "1T", "a", "10.00"), ("X", "1", "2024", "1T", "b", "5.00"), ("X", "1", "2024", "1T", "b", None)]
    fact = _fact(spark, [*rows, ("X", "1", "2024", "2T", "c", "1.00")]).withColumnRenamed("descricao_gastos", "file_path")
    landed = [("a", dt.datetime(2024, 5, 1)), ("b", dt.datetime(2024, 6, 1)), ("c", dt.datetime(2024, 8, 1))]
    files = spark.createDataFrame(landed, "file_path string, modified_at timestamp")
    (got,) = trends.restated_quarters(fact, files).collect()
    assert tuple(got)[2:] == ("b", landed[1][1], Decimal("10.00"), Decimal("15.00"), 1, 3)


def test_account_rollup_uses_the_nearest_parent(spark):
    ledger = _ledger(
        spark,
        [
            ("01", "2024", "1T", "4", None, "100.00"),
            ("1", "2024", "1T", "41", None, "60.00"),
            ("1", "2024", "1T", "41", None, "10.00"),
            ("1", "2024", "1T", "4111", None, None),
            ("1", "2024", "1T", "42", None, "30.00"),
            ("2", "2024", "1T", "411", None, "9.00"),
            ("1", "2024", "1T", "4a", None, "9.00"),
            (None, "2024", "1T", "43", None, "9.00"),
        ],
    )
    got = {r.cd_conta_contabil: tuple(r)[4:] for r in trends.account_rollup_check(ledger).collect()}
    assert got == {
        "4": (2, Decimal("100.00"), Decimal("100.00"), Decimal("0.00")),
        "41": (1, Decimal("70.00"), None, None),
    }


def test_balance_continuity_across_the_year_end(spark):
    ledger = _ledger(
        spark,
        [
            ("01", "2023", "4T", "4", "0.00", "10.00"),
            ("1", "2024", "1T", "4", "12.00", "20.00"),
            ("1", "2024", "2T", "4", "20.00", None),
            ("1", "2024", "3T", "4", None, "1.00"),
            ("1", "2025", "1T", "4", "9.00", "9.00"),
            ("1", "2025", "2T", "4", None, "9.00"),
        ],
    )
    got = [tuple(r)[2:] for r in trends.balance_continuity(ledger).orderBy("periodo").collect()]
    assert got == [
        (20241, Decimal("10.00"), Decimal("12.00"), Decimal("2.00")),
        (20252, Decimal("9.00"), None, None),
    ]


def test_forecast_leaves_out_the_quarter_it_is_checked_on(spark):
    past = [("A", "1", "2023", f"{q}T", None, v) for q, v in ((1, "10.00"), (2, "30.00"), (3, "20.00"))]

    def forecast(newest):
        rows = [*past, ("A", "1", "2023", "4T", None, newest), ("B", "2", "2023", "4T", None, "1.00"), ("C", "3", "2023", "1T", None, "1.00")]
        return [tuple(r) for r in trends.expense_forecast(_fact(spark, rows)).collect()]

    assert forecast("40.00") == [("A", Decimal("40.00"), Decimal("20.00"), 20.0, 25.0)]
    assert forecast("900.00")[0][3] == 20.0


def test_growth_over_a_year_needs_the_year_before(spark):
    rows = [("A", "1", year, "1T", None, value) for year, value in (("2020", "50.00"), ("2021", "75.00"), ("2023", "10.00"))]
    got = [(r.ano, r.base, r.variacao) for r in analyses.yoy_growth(_fact(spark, rows)).collect()]
    assert got == [("2021", Decimal("50.00"), 50.0)]


def test_report_of_an_empty_fact_has_only_the_count(spark):
    from ledgerflow.schema import fact_schema

    report = analyses.standard_report(spark.createDataFrame([], fact_schema()))
    assert [tuple(r) for r in report.collect()] == [("above_average_count", 1, None, 0.0, None)]


def test_newest_paths_reach_the_scan(spark, tmp_path):
    tables = golden_tables(spark)
    tables.ledger_lines.write.parquet(str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    ledger = etl.consolidate_ledger(tables.ledger_files, lines, 1)
    plan = ledger._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "2T2025.csv" in plan.split("PushedFilters: [", 1)[1].split("]")[0]
    assert ledger.count() == 5

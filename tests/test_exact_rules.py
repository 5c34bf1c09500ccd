"""Numbering, rounding and components on inputs where an approximate rule goes wrong."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_ledger_date, parse_registry_date
from ledgerflow.functions.money import parse_money
from ledgerflow.operators.aggregates import sample_deviation, summary_stats
from ledgerflow.operators.lineage import connected_components
from ledgerflow.operators.ranking import with_row_numbers
from ledgerflow.sources.listings import listing_links


def test_numbers_are_unique_and_gapless_on_many_rows(spark, tmp_path):
    spark.range(200_000).select((F.col("id") * 7919 % 1000).alias("key"), F.col("id").alias("value")).write.parquet(str(tmp_path / "t"))
    numbered = with_row_numbers(spark.read.parquet(str(tmp_path / "t")), [F.col("key")])
    row = numbered.agg(F.countDistinct("id").alias("n"), F.min("id").alias("low"), F.max("id").alias("high")).first()
    assert (row.n, row.low, row.high) == (200_000, 1, 200_000)


def test_money_is_rounded_once(spark):
    texts = ["0,00499999999999", "0,005", "-0,005", "1.234,565", "0,0149999", "12", "R$ 7,1"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_money(F.col("t"))).collect()]
    assert got == [Decimal(x) for x in ("0.00", "0.01", "-0.01", "1234.57", "0.01", "12.00", "7.10")]


def test_means_are_rounded_once_and_half_to_even(spark):
    groups = {
        "a": ["0.01"] * 10_001 + ["0.00"] * 10_000, "b": ["0.01", "0.00"], "c": ["0.03", "0.00"], "d": ["-0.03", "0.00"], "e": [None],
        "f": ["9999999999999.99"] * 3,
    }
    rows = [(k, "SP", Decimal(v) if v else None) for k, values in groups.items() for v in values]
    facts = spark.createDataFrame(rows, "razao_social string, uf string, valor_despesas decimal(15,2)")
    got = {r.razao_social: r.media_trimestral for r in summary_stats(facts).collect()}
    expected = {"a": "0.01", "b": "0.00", "c": "0.02", "d": "-0.02", "f": "9999999999999.99"}
    assert got == {**{k: Decimal(v) for k, v in expected.items()}, "e": None}


def test_long_chain_is_one_component(spark):
    edges = [(str(k + d), f"g{k}") for k in range(1, 260) for d in (0, 1)]
    got = connected_components(spark.createDataFrame(edges, "node string, group string")).collect()
    assert len(got) == 260 and {r.label for r in got} == {"1"}


def test_links_with_a_bracket_in_another_attribute(spark):
    pages = spark.createDataFrame([("u", """<a title="a > b" href="x.zip">x</a><a>y</a><a href='z'>""")], "url string, html string")
    assert [r.href for r in listing_links(pages).orderBy("position").collect()] == ["x.zip", "z"]


def test_links_inside_other_attributes_do_not_count(spark):
    html = """<a title='see href="old.zip"' href="new.zip"><a href='a.zip' title='x href="b"'><a title=" href='none'"><A HREF = "c&amp;d">"""
    pages = spark.createDataFrame([("u", html)], "url string, html string")
    assert [r.href for r in listing_links(pages).orderBy("position").collect()] == ["new.zip", "a.zip", "c&amp;d"]


def test_a_line_break_after_a_date_makes_it_invalid(spark):
    texts = ["2024-01-01", "2024-01-01\n", "2024-01-01\r", "01/01/2024\n", "2024-01-01 00:00:00\n"]
    dates = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_ledger_date(F.col("t")), parse_registry_date(F.col("t")))
    assert [tuple(r) for r in dates.collect()][1:] == [(None, None)] * 4
    assert dates.first()[0] is not None


def test_deviation_of_large_amounts_with_little_spread(spark):
    groups = {
        "near": ["9999999999999.97", "9999999999999.98", "9999999999999.99"] * 50, "two": ["-5000000000000.00", "5000000000000.01"],
        "one": ["3.00"], "cents": ["0.01", "0.02", "0.04", None],
    }
    rows = [(k, "SP", Decimal(v) if v else None) for k, values in groups.items() for v in values]
    facts = spark.createDataFrame(rows, "razao_social string, uf string, valor_despesas decimal(15,2)")
    got = {r.razao_social: r.desvio for r in facts.groupBy("razao_social").agg(sample_deviation(F.col("valor_despesas")).alias("desvio")).collect()}
    for name, values in groups.items():
        amounts = [Decimal(v) for v in values if v]
        expected = float(statistics.stdev(amounts)) if len(amounts) > 1 else None
        assert got[name] == (expected if expected is None else pytest.approx(expected, rel=1e-12))


def _plan_of(spark, capsys, parse):
    spark.range(1).select(F.col("id").cast("string").alias("c")).select(parse(F.col("c")).alias("value")).explain()
    return capsys.readouterr().out


def test_a_balance_is_cleaned_once(spark, capsys):
    assert _plan_of(spark, capsys, parse_money).count("translate(") == 1


def test_a_date_is_matched_once_with_each_format(spark, capsys):
    assert _plan_of(spark, capsys, parse_ledger_date).count("RLIKE") == 2

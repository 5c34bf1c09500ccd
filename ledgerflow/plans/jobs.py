"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet dataset per table (``ledger_files``,
``ledger_lines``, ``operators_raw``, ``listing_pages``). Jobs that write tables
put them under :func:`ledgerflow.session.output_root`.

Analyses marked *latest* run on the fact of one ETL run (the newest three gated
files); the others run on the whole history (every gated file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import accounts, analyses, etl, names, profiles, quality, reconciliation, trends
from ledgerflow.sources.landing import gate_files as _gate_files
from ledgerflow.sources.landing import latest_files as _latest_files
from ledgerflow.sources.tables import LandingTables, read_table

LATEST_N = 3


def _tables(spark: SparkSession, source_dir: str) -> LandingTables:
    return LandingTables.read(spark, source_dir)


def latest_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of one ETL run: the newest three gated files, enriched."""
    t = _tables(spark, source_dir)
    return etl.build_fact(t.ledger_files, t.ledger_lines, t.operators_raw, LATEST_N)


def history_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact over every gated file of the landing tree."""
    t = _tables(spark, source_dir)
    return etl.build_fact(t.ledger_files, t.ledger_lines, t.operators_raw, None)


# Landing tree and gate -------------------------------------------------------


def latest_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return _latest_files(read_table(spark, source_dir, "ledger_files"), LATEST_N)


def gate_files(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    lines = etl.newest_lines(t.ledger_files, t.ledger_lines, LATEST_N)
    return _gate_files(_latest_files(t.ledger_files, LATEST_N), lines)


def consolidate_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return etl.consolidate_ledger(t.ledger_files, t.ledger_lines, LATEST_N)


def registry_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return etl.registry_dedup(read_table(spark, source_dir, "operators_raw"))


def enrich_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_fact(spark, source_dir)


def expense_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary table, also written as headed ``;`` text."""
    from ledgerflow.session import output_path
    from ledgerflow.sinks.delimited import export_summary

    summary = etl.expense_summary(latest_fact(spark, source_dir)).checkpoint()
    export_summary(spark, summary, output_path(spark, "export", "expense_summary_csv"))
    return summary


# Analyses of one ETL run -------------------------------------------------------


def top_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_growth(latest_fact(spark, source_dir))


def top_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_states(latest_fact(spark, source_dir))


def above_average_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.above_average_count(latest_fact(spark, source_dir))


def suspicious_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.suspicious_expenses(latest_fact(spark, source_dir))


# Analyses of the history -----------------------------------------------------------


def growth_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.growth_by_operator(history_fact(spark, source_dir))


def state_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.state_totals(history_fact(spark, source_dir))


def period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.period_totals(history_fact(spark, source_dir))


def period_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.period_means(history_fact(spark, source_dir))


def above_average_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.above_average_quarters(history_fact(spark, source_dir))


def claims_expense_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.claims_expense_totals(history_fact(spark, source_dir))


def valid_cnpj_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.valid_cnpj_summary(latest_fact(spark, source_dir))


def account_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.account_totals(history_fact(spark, source_dir))


def region_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.region_totals(history_fact(spark, source_dir))


def modality_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.modality_totals(history_fact(spark, source_dir))


def invalid_cnpj_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.invalid_cnpj_exposure(history_fact(spark, source_dir))


def suspicious_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.suspicious_rate(history_fact(spark, source_dir))


def market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.market_share(history_fact(spark, source_dir))


def yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.yoy_growth(history_fact(spark, source_dir))


def top_companies_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.top_companies_by_state(history_fact(spark, source_dir))


def period_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.period_keys(history_fact(spark, source_dir))


def operator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.operator_coverage(history_fact(spark, source_dir))


def approx_distinct_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.approx_distinct_operators(history_fact(spark, source_dir))


def approx_expense_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analyses.approx_expense_quantiles(history_fact(spark, source_dir))


def claims_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.claims_ratio(history_fact(spark, source_dir))


def market_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.market_entries(history_fact(spark, source_dir))


def expense_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.expense_forecast(history_fact(spark, source_dir))


def restated_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    files = etl.selected_files(t.ledger_files, t.ledger_lines, None)
    ledger = etl.consolidate_lines(t.ledger_lines, files, keep=["file_path"])
    fact = etl.enrich_ledger(ledger, etl.registry_dedup(t.operators_raw), keep=["file_path"])
    return trends.restated_quarters(fact, t.ledger_files)


def account_rollup_check(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return trends.account_rollup_check(etl.consolidate_ledger(t.ledger_files, t.ledger_lines, None))


def balance_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return trends.balance_continuity(etl.consolidate_ledger(t.ledger_files, t.ledger_lines, None))


def chart_of_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return accounts.chart_of_accounts(etl.consolidate_ledger(t.ledger_files, t.ledger_lines, None))


def financial_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return accounts.financial_statements(etl.consolidate_ledger(t.ledger_files, t.ledger_lines, None))


def similar_company_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return names.similar_company_names(etl.registry_dedup(read_table(spark, source_dir, "operators_raw")))


def company_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every company's profile, written as JSON text and read from it."""
    from ledgerflow.session import output_path

    registry = etl.registry_dedup(read_table(spark, source_dir, "operators_raw"))
    found = profiles.company_profiles(history_fact(spark, source_dir), registry)
    return profiles.export_profiles(spark, found, output_path(spark, "export", "company_profiles"))


# Data quality reports ------------------------------------------------------------


def money_parse_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances that are not money, written to the quarantine table and read from it."""
    from ledgerflow.session import output_path
    from ledgerflow.sinks.tables import write_table

    rejected = quality.money_parse_errors(read_table(spark, source_dir, "ledger_lines"))
    path = output_path(spark, "quarantine", "money_parse_errors")
    write_table(rejected, path)
    return spark.read.schema(rejected.schema).parquet(path)


def money_scale_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.money_scale_errors(_tables(spark, source_dir))


def registry_cnpj_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.registry_cnpj_check(read_table(spark, source_dir, "operators_raw"))


def registration_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.registration_dates(read_table(spark, source_dir, "operators_raw"))


def empty_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.empty_columns(read_table(spark, source_dir, "operators_raw"))


def superseded_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.superseded_registrations(read_table(spark, source_dir, "operators_raw"))


def duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_lines(read_table(spark, source_dir, "ledger_lines"))


def late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.late_lines(t.ledger_files, t.ledger_lines)


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.normalize_headers(read_table(spark, source_dir, "ledger_files"))


def landing_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.landing_inventory(t.ledger_files, t.ledger_lines)


def unmatched_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    fact = etl.build_fact(t.ledger_files, t.ledger_lines, t.operators_raw, None)
    return quality.unmatched_registrations(fact, t.operators_raw, etl.registry_dedup(t.operators_raw))


# Loads that write tables ------------------------------------------------------------


def full_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.plans import loads
    from ledgerflow.session import output_path

    return loads.full_etl(spark, _tables(spark, source_dir), output_path(spark, "etl"), LATEST_N)


def stored_fact_analyses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the tables, then answer the standard analyses from the stored fact and write the report."""
    from ledgerflow.plans import loads
    from ledgerflow.session import output_path
    from ledgerflow.sinks.tables import write_table

    tables = output_path(spark, "etl")
    loads.full_etl(spark, _tables(spark, source_dir), tables, LATEST_N)
    report = analyses.standard_report(loads.read_fact(spark, f"{tables}/{loads.FACT_TABLE}"))
    path = output_path(spark, "reports", "standard_analyses")
    write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.plans import loads

    return loads.constraint_report(_tables(spark, source_dir), LATEST_N)


def backfill_history(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.plans import loads
    from ledgerflow.schema import HISTORY_COLUMNS
    from ledgerflow.session import output_path

    table = loads.backfill_history(spark, _tables(spark, source_dir), output_path(spark, "history", "consolidado_despesas"))
    return table.select(*HISTORY_COLUMNS)


def lookup_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the history, then fetch the newest quarter's rows of its largest registration."""
    from pyspark.sql import functions as F

    from ledgerflow.plans import loads
    from ledgerflow.session import output_path

    path = output_path(spark, "history", "consolidado_despesas")
    loads.backfill_history(spark, _tables(spark, source_dir), path)
    fact = loads.read_fact(spark, path)
    newest = fact.groupBy("ano", "trimestre").count().orderBy(F.col("ano").desc(), F.col("trimestre").desc()).first()
    quarter = fact.where((F.col("ano") == newest["ano"]) & (F.col("trimestre") == newest["trimestre"]))
    busiest = quarter.where(F.col("reg_ans").isNotNull()).groupBy("reg_ans").count()
    reg = busiest.orderBy(F.col("count").desc(), F.col("reg_ans")).first()["reg_ans"]
    return loads.lookup_fact(spark, path, newest["ano"], newest["trimestre"], reg_ans=reg)


def export_summary_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.sinks.delimited import export_summary
    from ledgerflow.session import output_path

    summary = etl.expense_summary(latest_fact(spark, source_dir))
    return export_summary(spark, summary, output_path(spark, "export", "despesas_agregadas_csv"))


def export_ledger_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.session import output_path
    from ledgerflow.sinks.delimited import export_ledger

    return export_ledger(spark, latest_fact(spark, source_dir), output_path(spark, "export", "ledger_csv"))


# Index pages ----------------------------------------------------------------------


def listing_links(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.sources.listings import listing_links as links

    return links(read_table(spark, source_dir, "listing_pages"))


def latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.sources.listings import latest_year as newest

    return newest(read_table(spark, source_dir, "listing_pages"))


def latest_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.sources.listings import latest_archives as archives

    return archives(read_table(spark, source_dir, "listing_pages"), LATEST_N)


def archives_to_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.sources.listings import archives_to_fetch as missing

    return missing(read_table(spark, source_dir, "listing_pages"), read_table(spark, source_dir, "ledger_files"))


# Lineage and sampling -----------------------------------------------------------------


def registration_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators.lineage import registration_lineage as lineage

    return lineage(read_table(spark, source_dir, "operators_raw"))


def lineage_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    from ledgerflow.operators.lineage import lineage_period_totals as totals
    from ledgerflow.operators.lineage import registration_lineage as lineage

    t = _tables(spark, source_dir)
    fact = etl.build_fact(t.ledger_files, t.ledger_lines, t.operators_raw, None)
    return totals(fact, lineage(t.operators_raw))


def audit_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 1% sample of the history; each source line's position tells repeats apart."""
    from pyspark.sql import functions as F

    t = _tables(spark, source_dir)
    lines = t.ledger_lines.withColumn(
        "_line", F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    )
    files = etl.selected_files(t.ledger_files, t.ledger_lines, None)
    ledger = etl.consolidate_lines(lines, files, keep=["_line"])
    fact = etl.enrich_ledger(ledger, etl.registry_dedup(t.operators_raw), keep=["_line"])
    return analyses.audit_sample(fact, 0.01, seed=42, row_id="_line")


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every landed line: loaded, quarantined, or left out with its file."""
    return reconciliation.load_reconciliation(_tables(spark, source_dir))

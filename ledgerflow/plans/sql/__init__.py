"""Reference SQL: each query's result stated in plain SQL over the input tables.

The statements are written for DuckDB over views named after the input
tables (``ledger_files``, ``ledger_lines``, ``operators_raw``). They restate
what each Spark job returns, in a different engine and a different form
(correlated ``EXISTS`` instead of semi joins, window ranks instead of
aggregate-based winners, integer cents for exact means), so the tests can
compare the two.

Queries on the fact share the common table expressions of ``ledger_fact.sql``,
over the newest three gated files or over every gated file.
"""

from __future__ import annotations

from importlib import resources

# Queries over the fact of one ETL run (the newest three gated files).
LATEST_QUERIES = frozenset(
    {
        "latest_files",
        "gate_files",
        "consolidate_ledger",
        "enrich_ledger",
        "expense_summary",
        "export_summary_csv",
        "top_states",
        "above_average_count",
        "suspicious_expenses",
        "valid_cnpj_summary",
        "constraint_report",
        "full_etl",
    }
)

# Queries over the fact of every gated file.
HISTORY_QUERIES = frozenset(
    {
        "backfill_history",
        "state_totals",
        "period_totals",
        "period_means",
        "above_average_quarters",
        "claims_expense_totals",
        "account_totals",
        "region_totals",
        "modality_totals",
        "invalid_cnpj_exposure",
        "suspicious_rate",
        "market_share",
        "yoy_growth",
        "top_companies_by_state",
        "period_keys",
        "operator_coverage",
        "unmatched_registrations",
        "landing_inventory",
        "lookup_fact",
        "load_reconciliation",
        "chart_of_accounts",
        "company_profiles",
        "money_scale_errors",
        "financial_statements",
        "similar_company_names",
    }
)

# Queries over the raw tables alone.
RAW_QUERIES = frozenset(
    {
        "registry_dedup",
        "money_parse_errors",
        "registration_dates",
        "empty_columns",
        "registry_cnpj_check",
        "superseded_registrations",
        "duplicate_lines",
        "late_lines",
        "normalize_headers",
        "listing_links",
        "latest_year",
        "latest_archives",
        "registration_lineage",
    }
)


# Queries over the links of the index pages.
LINK_QUERIES = frozenset({"archives_to_fetch"})


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def fact_ctes(file_limit: str) -> str:
    """The shared common table expressions, over the newest ``file_limit`` files or ``ALL``."""
    return _read("ledger_fact").replace("{file_limit}", file_limit)


def reference_sql(name: str) -> str:
    """The complete SQL statement stating what query ``name`` returns."""
    body = _read(name).strip()
    if name in LATEST_QUERIES:
        return f"WITH {fact_ctes('3')}\nSELECT * FROM (\n{body}\n) AS result"
    if name in HISTORY_QUERIES:
        return f"WITH {fact_ctes('ALL')}\nSELECT * FROM (\n{body}\n) AS result"
    if name == "registry_dedup":
        return f"WITH {fact_ctes('ALL')}\nSELECT * FROM (\n{body}\n) AS result"
    if name in LINK_QUERIES:
        return f"WITH links AS (\n{_read('listing_links').strip()}\n),\n{body}"
    if name in RAW_QUERIES:
        return body
    if name == "lineage_period_totals":
        # The lineage is a recursive expression, so the statement's WITH is RECURSIVE.
        return f"WITH RECURSIVE {fact_ctes('ALL')},\n{body}"
    raise KeyError(name)


def reference_queries() -> dict[str, str]:
    """Every query that has a reference statement, by name."""
    names = LATEST_QUERIES | HISTORY_QUERIES | RAW_QUERIES | LINK_QUERIES | {"lineage_period_totals"}
    return {name: reference_sql(name) for name in sorted(names)}

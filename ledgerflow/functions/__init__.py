"""Column -> Column rules, all native Spark expressions (no Python UDFs)."""

from ledgerflow.functions.cnpj import (
    cnpj_failure,
    digits_only,
    is_valid_cnpj,
    strip_leading_zeros,
)
from ledgerflow.functions.dates import date_status, parse_ledger_date, parse_registry_date
from ledgerflow.functions.money import (
    expense,
    format_money_br,
    is_malformed_money,
    is_point_decimal,
    is_suspicious,
    parse_money,
    parse_money_or_point_decimal,
)
from ledgerflow.functions.periods import (
    date_period_key,
    period_index,
    period_key,
    quarter_number,
    quarter_start,
)
from ledgerflow.functions.text import (
    CLAIMS_PATTERN,
    lower_text,
    matches_claims,
    normalize_name,
    normalize_name_py,
    proper_prefixes,
    single_spaced,
)

__all__ = [
    "CLAIMS_PATTERN",
    "cnpj_failure",
    "date_period_key",
    "date_status",
    "digits_only",
    "expense",
    "format_money_br",
    "is_malformed_money",
    "is_point_decimal",
    "is_suspicious",
    "is_valid_cnpj",
    "lower_text",
    "matches_claims",
    "normalize_name",
    "normalize_name_py",
    "parse_ledger_date",
    "parse_money",
    "parse_money_or_point_decimal",
    "parse_registry_date",
    "period_index",
    "period_key",
    "proper_prefixes",
    "quarter_number",
    "quarter_start",
    "single_spaced",
    "strip_leading_zeros",
]

"""Date text to ``DateType``, accepting only stated formats and real days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_OR_MIDNIGHT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\z"
BRAZILIAN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _real_day(iso: Column) -> Column:
    # The cast rejects impossible days; year 0 is not a calendar year either.
    return F.when(~iso.startswith("0000"), iso.try_cast("date"))


def _brazilian_day(c: Column) -> Column:
    return _real_day(F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2)))


def parse_registry_date(c: Column) -> Column:
    """``YYYY-MM-DD`` or ``DD/MM/YYYY`` naming a real day; anything else is NULL."""
    return F.when(c.rlike(ISO), _real_day(c)).when(c.rlike(BRAZILIAN), _brazilian_day(c))


def parse_ledger_date(c: Column) -> Column:
    """Ledger dates: ``YYYY-MM-DD`` with an optional `` 00:00:00``, or ``DD/MM/YYYY``."""
    return F.when(c.rlike(ISO_OR_MIDNIGHT), _real_day(F.substring(c, 1, 10))).when(c.rlike(BRAZILIAN), _brazilian_day(c))


def date_status(raw: Column, parsed: Column) -> Column:
    """``ok`` when parsed, ``missing`` when NULL or blank, else ``invalid``."""
    return (
        F.when(parsed.isNotNull(), F.lit("ok"))
        .when(raw.isNull() | (F.trim(raw) == ""), F.lit("missing"))
        .otherwise(F.lit("invalid"))
    )

"""Quarter keys: (``2025``, ``3T``) sorts as 20253."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_number(trimestre: Column) -> Column:
    """The digits of a quarter label such as ``3T``."""
    return F.regexp_replace(trimestre, "[^0-9]", "").try_cast("int")


def period_key(ano: Column, trimestre: Column) -> Column:
    """Sortable period key: year x 10 + quarter digits."""
    return ano.try_cast("int") * 10 + quarter_number(trimestre)


def period_index(key: Column) -> Column:
    """Consecutive quarter number, so that 4T of a year is followed by 1T of the next."""
    return F.floor(key / 10) * 4 + (key % 10) - 1


def date_period_key(d: Column) -> Column:
    """Period key of the quarter a date falls in."""
    return F.year(d) * 10 + F.quarter(d)


def quarter_start(ano: Column, trimestre: Column) -> Column:
    """First day of a (year, quarter label) pair."""
    month = (quarter_number(trimestre) - 1) * 3 + 1
    return F.make_date(ano.try_cast("int"), month, F.lit(1))

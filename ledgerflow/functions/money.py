"""Brazilian money text to decimal, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import MONEY_TYPE

# A cleaned value is an optional sign, digits and an optional point decimal part; the group ends at the third decimal.
_CLEAN_NUMBER = r"^([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]*\z"
# One point before one or two last digits can only be a decimal point; a thousands point has three digits after it.
_POINT_DECIMAL = r"^-?[0-9]+\.[0-9]{1,2}\z"


def _without_currency(c: Column) -> Column:
    return F.replace(F.replace(F.trim(c), F.lit("R$ "), F.lit("")), F.lit("R$"), F.lit(""))


def money_text_cleaned(c: Column) -> Column:
    """The text a balance reads as once its currency and separators are gone.

    Trims, deletes ``R$`` and one following space, deletes every ``.`` (a dot
    always groups thousands) and turns ``,`` into the decimal point.
    """
    # One pass: "," becomes "." and every "." is deleted.
    return F.translate(_without_currency(c), ",.", ".")


def is_malformed_money(c: Column) -> Column:
    """True where the text is present, not blank, and gives no value."""
    return c.isNotNull() & (F.trim(c) != "") & parse_money(c).isNull()


def _to_money(cleaned: Column) -> Column:
    # The third decimal alone decides half up, so later ones are cut off and rounding happens once.
    # Values beyond 13 integer digits give NULL, as does any other text.
    mills = F.regexp_extract(cleaned, _CLEAN_NUMBER, 1)
    return F.round(mills.try_cast("decimal(38,3)"), 2).try_cast(MONEY_TYPE)


def parse_money(c: Column, on_error: str = "null") -> Column:
    """Parse Brazilian money text such as ``R$ 1.234,56`` to ``decimal(15,2)``.

    NULL or blank text is 0.00. Malformed text (``abc``, ``(1,00)``, ``1,2,3``)
    gives NULL when ``on_error`` is ``"null"`` and fails the job when it is
    ``"raise"``. Extra decimals round half up.
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    value = _to_money(money_text_cleaned(c))
    if on_error == "raise":
        value = F.coalesce(
            value,
            F.raise_error(F.concat(F.lit("malformed money value: "), c)).cast(MONEY_TYPE),
        )
    zero = F.lit(0).cast(MONEY_TYPE)
    return F.when(c.isNull() | (F.trim(c) == ""), zero).otherwise(value)


def is_point_decimal(c: Column) -> Column:
    """True for text such as ``1234.56``, which :func:`parse_money` reads a hundred times too large."""
    return F.coalesce(_without_currency(c).rlike(_POINT_DECIMAL), F.lit(False))


def parse_money_or_point_decimal(c: Column) -> Column:
    """As :func:`parse_money`, but ``1234.56`` keeps its decimal point."""
    return F.when(is_point_decimal(c), _without_currency(c).try_cast(MONEY_TYPE)).otherwise(parse_money(c))


def expense(opening: Column, closing: Column) -> Column:
    """Expense of a ledger line: opening minus closing balance, NULL if either is."""
    return (opening - closing).try_cast(MONEY_TYPE)


def is_suspicious(expense_col: Column) -> Column:
    """A negative expense is suspicious; zero and NULL are not."""
    return F.coalesce(expense_col < 0, F.lit(False))


def format_money_br(cents: Column) -> Column:
    """Format integer cents as ``R$ 1.234,56`` (used to build ledger text)."""
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    absolute = F.abs(cents)
    units = F.format_number((absolute / 100).cast("long"), 0)  # 1,234 with commas
    units = F.translate(units, ",", ".")
    frac = F.lpad((absolute % 100).cast("string"), 2, "0")
    return F.concat(sign, F.lit("R$ "), units, F.lit(","), frac)

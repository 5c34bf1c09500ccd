"""Company tax ID (CNPJ) rules as native Spark expressions.

A CNPJ has 14 digits, the last two being check digits computed modulo 11.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the first check digit over digits 1-12.
FIRST_DIGIT_WEIGHTS = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
# Weights of the second check digit over digits 1-13.
SECOND_DIGIT_WEIGHTS = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def digits_only(c: Column) -> Column:
    """Keep the ASCII digits; NULL when none remain."""
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(d != "", d)


def strip_leading_zeros(c: Column) -> Column:
    """Registration numbers compare with leading zeros removed."""
    return F.regexp_replace(c, "^0+", "")


def _digit(d: Column, i: int) -> Column:
    return F.substring(d, i, 1).try_cast("int")


def _check_digit(d: Column, weights: list[int]) -> Column:
    total = sum((_digit(d, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    r = total % 11
    return F.when(r < 2, F.lit(0)).otherwise(11 - r)


def cnpj_failure(digits: Column) -> Column:
    """First failing reason of a digits-only CNPJ, or NULL when it is valid.

    Reasons, in order: ``missing``, ``length``, ``repeated``, ``check_digit``.
    """
    good = (_check_digit(digits, FIRST_DIGIT_WEIGHTS) == _digit(digits, 13)) & (
        _check_digit(digits, SECOND_DIGIT_WEIGHTS) == _digit(digits, 14)
    )
    return (
        F.when(digits.isNull(), F.lit("missing"))
        .when(F.length(digits) != 14, F.lit("length"))
        .when(digits.rlike(r"^([0-9])\1{13}$"), F.lit("repeated"))
        .when(F.coalesce(good, F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.lit("check_digit"))
    )


def is_valid_cnpj(digits: Column) -> Column:
    """True only for 14 digits, not one digit repeated, with both check digits right."""
    return cnpj_failure(digits).isNull()

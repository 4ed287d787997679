"""Locale-formatted numbers: decimal comma, no thousands separator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optionally a decimal comma and more digits.
LOCALE_NUMBER = r"^-?[0-9]+(,[0-9]+)?$"


def is_locale_number(c: Column) -> Column:
    return c.rlike(LOCALE_NUMBER)


def locale_double(c: Column) -> Column:
    """Decimal-comma text to double; '-', empty and junk ('NaN', '1d', '1.5') give null."""
    return F.when(is_locale_number(c), F.replace(c, F.lit(","), F.lit(".")).cast("double"))


def locale_decimal(c: Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal-comma text to an exact decimal, for money."""
    return F.when(
        is_locale_number(c),
        F.replace(c, F.lit(","), F.lit(".")).try_cast(f"decimal({precision},{scale})"),
    )


def digit_count(c: Column) -> Column:
    """Every non-digit removed ('12.345' is 12345); nothing left gives null."""
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def cell_class(c: Column) -> Column:
    """How a report cell parses: 'numero', 'traco' ('-'), 'vazio' or 'invalido'."""
    return (
        F.when(is_locale_number(c), F.lit("numero"))
        .when(c == "-", F.lit("traco"))
        .when(c == "", F.lit("vazio"))
        .otherwise(F.lit("invalido"))
    )

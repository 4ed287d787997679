"""Month labels of the exports ('2025/Fev') and the calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations as the exports write them, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# A header cell that names a month: four digits, '/', one of the abbreviations.
MONTH_LABEL = r"^[0-9]{4}/(" + "|".join(MONTH_ABBREVIATIONS) + ")$"
# Any four digits, '/', three letters: the cells the calendar decodes.
MONTH_LIKE_LABEL = r"^[0-9]{4}/\p{L}{3}$"
# A header cell that names a year.
YEAR_LABEL = r"^[0-9]{4}$"


def _month_map() -> Column:
    pairs = []
    for number, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def label_year(label: Column) -> Column:
    return F.substring(label, 1, 4).cast("int")


def label_month(label: Column) -> Column:
    """Month number of a label, case-sensitive; unknown letters give null."""
    return F.try_element_at(_month_map(), F.substring(label, 6, 3))


def month_code(year: Column, month: Column) -> Column:
    """'YYYY-MM', zero padded; null when either part is null."""
    return F.when(year.isNotNull() & month.isNotNull(), F.format_string("%04d-%02d", year, month))


def days_in_month(year: Column, month: Column) -> Column:
    """Calendar days of the month, leap-year aware."""
    return F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))

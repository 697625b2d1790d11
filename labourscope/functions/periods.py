"""Expressions that validate and parse period (`periodo`, YYYYMM) and area class (`area`) labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, octet_length, substring, when

# Spanish month names used in reports.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def is_period(label: Column) -> Column:
    """Check whether the label starts with six digits. The month is not validated."""
    return label.rlike(r"\A[0-9]{6}")


def is_calendar_month(label: Column) -> Column:
    """Check whether the label is exactly YYYYMM, with a month from 01 to 12."""
    return label.rlike(r"\A[0-9]{4}(?:0[1-9]|1[0-2])\z")


def is_area(label: Column) -> Column:
    """Check whether the label is an unsigned integer from 0 to 255."""
    return label.isin("1", "2") | label.rlike(
        r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    )


def _parse_period_code(label: Column | str) -> Column:
    # Skip `substring` where possible: it costs a fifth of an indicator scan and is rarely needed.
    digits = when(octet_length(label) != 6, substring(label, 1, 6))
    return coalesce(digits, label).try_cast("int")


def year_of(label: Column | str) -> Column:
    """Extract the year from a label that satisfies `is_period`."""
    return (_parse_period_code(label) / 100).cast("int")


def month_of(label: Column | str) -> Column:
    """Extract the period number within the year (MM) from a label that satisfies `is_period`."""
    return _parse_period_code(label) % 100


def month_index(label: Column | str) -> Column:
    """Return months since year 0, so subtracting two periods gives their difference in months."""
    return 12 * year_of(label) + month_of(label)


def month_name(month: Column) -> Column:
    """Return the month's name, or null if it is outside 1 to 12."""
    return get(lit(list(MONTH_NAMES)), month - 1)

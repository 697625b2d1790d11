"""Derive numeric grouping keys from the stored `periodo` and `area` labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from labourscope.functions.periods import (
    is_area,
    is_calendar_month,
    is_period,
    month_of,
    year_of,
)

PERIOD = ("anio", "periodo_num")
PERIOD_AND_AREA = (*PERIOD, "area")


def period_columns(label: Column) -> dict[str, Column]:
    """Parse a period label into `anio` and `periodo_num`. Both are null if it is malformed."""
    is_valid = is_period(label)
    return {
        "anio": when(is_valid, year_of(label)),
        "periodo_num": when(is_valid, month_of(label)),
    }


def with_period(df: DataFrame) -> DataFrame:
    """Add the `period_columns` parsed from `periodo`, keeping all rows."""
    return df.withColumns(period_columns(col("periodo")))


def with_valid_period(df: DataFrame) -> DataFrame:
    """Keep rows whose `periodo` starts with six digits, and add `anio` and `periodo_num`."""
    return df.filter(is_period(col("periodo"))).withColumns(
        {"anio": year_of("periodo"), "periodo_num": month_of("periodo")}
    )


def with_indicator_keys(df: DataFrame) -> DataFrame:
    """Apply `with_valid_period`, keep rows with a valid `area` and cast it to an integer."""
    area = col("area")
    return (
        with_valid_period(df)
        .filter(is_area(area))
        .withColumn("area", area.try_cast("int"))
    )


def filter_calendar_months(df: DataFrame) -> DataFrame:
    """Keep rows whose `periodo` is a valid calendar month, as period arithmetic requires."""
    return df.filter(is_calendar_month(col("periodo")))

"""Helpers that prevent repeated evaluation of expensive expressions.

Spark inlines a regular column's expression into every filter on it, and into lambdas, where it
is evaluated once per array element.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, using a generator, which Spark never inlines."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), lambda x: func(x))[0]

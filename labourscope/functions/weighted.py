"""SQL expression builders for weighted statistics, to be combined into one aggregation.

Definitions are SQL strings so that statisticians can review them, and so that a table of thirty
takes thirty JVM calls instead of a thousand.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its keyword name."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sum_where(cohort: str, amount: str = "fexp") -> str:
    """Sum `amount` (the weight by default) over a cohort; null if it has no non-null values."""
    return f"sum(CASE WHEN {cohort} THEN {amount} END)"


def total(cohort: str = "true", amount: str = "fexp") -> str:
    """Like `sum_where`, but return 0 for an empty cohort."""
    return f"coalesce({sum_where(cohort, amount)}, 0)"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage; null if either operand is null or the denominator is 0."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def rate(cohort: str, population: str = "true") -> str:
    """Compute the cohort's weighted percentage of a population; null if the population is empty."""
    return percent(total(f"({cohort}) AND ({population})"), sum_where(population))


def share_of_group(amount: str, *partition_cols: str) -> Column:
    """Compute each row's percentage of its group total. Expects one aggregated row per category."""
    return expr(
        percent(
            amount, f"sum({amount}) OVER (PARTITION BY {', '.join(partition_cols)})"
        )
    )


def weighted_mean(value: str, cohort: str = "true") -> str:
    """Compute the weighted mean over a cohort. `value` must be non-null within the cohort."""
    return f"try_divide({sum_where(cohort, f'fexp * {value}')}, {sum_where(cohort)})"


def relative_gap(baseline: str, comparison: str) -> str:
    """Compute `baseline - comparison` as a percentage of `baseline`."""
    return percent(f"{baseline} - {comparison}", baseline)


def snap_to_zero(difference: str) -> str:
    """Replace a difference that is within floating-point tolerance with 0."""
    return f"CASE WHEN abs({difference}) <= 1e-9 THEN 0 ELSE {difference} END"


def round_two_decimals(value: str) -> str:
    """Round to two decimal places by applying half-even rounding to `value * 100`."""
    return f"rint(({value}) * 100) / 100"

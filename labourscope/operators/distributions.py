"""Weighted percentiles, inequality and income quantiles, without sorting a group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labourscope.functions.weighted import alias_expressions
from labourscope.operators.joins import join_lookup
from labourscope.operators.ordering import with_running_totals
from labourscope.sources.workspace import checkpoint

# Histogram bins per doubling of the value, which makes a bin 0.07% wide.
BINS_PER_OCTAVE = 1024


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return `weight`, `cases` and their running totals per group and distinct value."""
    frequencies_df = df.groupBy(*keys, value_col).agg(
        *alias_expressions(weight="sum(fexp)", cases="count(*)")
    )
    return with_running_totals(frequencies_df, keys, value_col, ["weight", "cases"])


def _explode_reached_percentiles(percents: Sequence[int]) -> str:
    """Build SQL that emits one row per percentile reached by the cumulative weight."""
    percents_sql = ", ".join(map(str, percents))
    return f"explode(filter(array({percents_sql}), p -> 100 * weight_upto >= p * weight_all)) AS pct"


def percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return, per group, the smallest observed value whose cumulative weight reaches each `pct`."""
    return (
        cumulative_distribution(df, keys, value_col)
        .selectExpr("*", _explode_reached_percentiles(percents))
        .groupBy(*keys, "pct")
        .agg(
            *alias_expressions(
                percentile=f"min({value_col})", sample_rows="max(cases_all)"
            )
        )
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    tolerance: float = 1.0,
) -> DataFrame:
    """Approximate `percentiles` of a positive column within `tolerance` percentage points of rank.

    Only a logarithmic histogram is shuffled, so shuffle size depends on the value range rather than
    the row count. The minimum or maximum of the bin containing the percentile is nearly always
    within tolerance; groups where it is not fall back to the exact computation.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    histogram_df = (
        df.groupBy(*keys, expr(f"floor(log2({value_col}) * {BINS_PER_OCTAVE}) AS bin"))
        .agg(
            *alias_expressions(
                weight="sum(fexp)",
                cases="count(*)",
                low=f"min({value_col})",
                high=f"max({value_col})",
            )
        )
        .selectExpr(
            "*",
            f"sum(weight) OVER ({partition_clause} ORDER BY bin) AS weight_upto",
            f"sum(weight) OVER ({partition_clause}) AS weight_all",
            f"sum(cases) OVER ({partition_clause}) AS cases_all",
        )
    )
    estimate_sql = f"""
        CASE WHEN low = high OR 100 * weight_upto < (pct + {tolerance}) * weight_all THEN high
             WHEN 100 * (weight_upto - weight) > (pct - {tolerance}) * weight_all THEN low END"""
    estimates_df = checkpoint(
        histogram_df.selectExpr("*", _explode_reached_percentiles(percents))
        .groupBy(*keys, "pct")
        .agg(
            *alias_expressions(
                percentile=f"min_by({estimate_sql}, bin)", sample_rows="max(cases_all)"
            )
        )
        .selectExpr(
            "*",
            f"bool_and(percentile IS NOT NULL) OVER ({partition_clause}) AS settled",
        )
    )
    within_tolerance_df = estimates_df.filter("settled").drop("settled")
    fallback_keys_df = estimates_df.filter(
        f"NOT settled AND pct = {percents[0]}"
    ).select(*keys)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    fallback_df = join_lookup(df, fallback_keys_df, keys, "left_semi")
    return within_tolerance_df.unionByName(
        percentiles(fallback_df, keys, value_col, percents)
    )


def compute_inequality(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the weighted mean, Gini index and top-decile income share per group.

    The pairwise sum in the Gini index equals a sum over sorted values, each multiplied by the
    weight below it minus the weight above it.
    """
    total_income = f"sum(weight * {value_col})"
    net_rank = "(weight_below - (weight_all - weight_upto))"
    top_decile_weight = "least(weight, greatest(weight_upto - 0.9D * weight_all, 0))"
    return (
        cumulative_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                sample_rows="sum(cases)",
                mean_income=f"{total_income} / sum(weight)",
                gini=f"sum(weight * {value_col} * {net_rank}) / {total_income} / sum(weight)",
                top_tenth_share=f"100 * sum({top_decile_weight} * {value_col}) / {total_income}",
            )
        )
    )


def with_income_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, classes: int, name: str
) -> DataFrame:
    """Add each row's 1-based weighted quantile within its group. Tied values share a quantile."""
    quantile_sql = (
        f"least(1 + CAST({classes} * weight_below / weight_all AS INT), {classes})"
    )
    upper_bounds_sql = ", ".join(
        f"max(IF(class_no <= {quantile}, {value_col}, NULL))"
        for quantile in range(1, classes)
    )
    bounds_df = (
        cumulative_distribution(df, keys, value_col)
        .withColumn("class_no", expr(quantile_sql))
        .groupBy(*keys)
        .agg(*alias_expressions(ceilings=f"array({upper_bounds_sql})"))
    )
    exceeded_count_sql = " + ".join(
        f"CAST({value_col} > ceilings[{index}] AS INT)" for index in range(classes - 1)
    )
    joined_df = join_lookup(df, bounds_df, keys)
    return joined_df.withColumn(name, expr(f"1 + {exceeded_count_sql}")).drop(
        "ceilings"
    )

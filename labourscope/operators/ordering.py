"""Distributed row numbers and running totals.

A window over a whole group would sort the group in one task. Instead, rows are range partitioned by
the sort key, each partition is processed independently, and per-partition totals give the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number, spark_partition_id

from labourscope.sources.workspace import checkpoint


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Spark samples the range bounds, so checkpoint to give every consumer the same partitioning.
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("range_no", spark_partition_id())
    )


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1."""
    partitioned_df = _range_partition(df, order_cols)
    row_counts = dict(partitioned_df.groupBy("range_no").count().collect())
    offsets, rows_before = [], 0
    for range_no in range(max(row_counts, default=0) + 1):
        offsets.append(f"{rows_before}L")
        rows_before += row_counts.get(range_no, 0)
    local_row_number = row_number().over(
        Window.partitionBy("range_no").orderBy(*order_cols)
    )
    offset = F.expr(f"array({', '.join(offsets)})[range_no]")
    return partitioned_df.withColumn(output_col, offset + local_row_number).drop(
        "range_no"
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add exclusive (`_below`), inclusive (`_upto`) and group (`_all`) totals per value column.

    Rows must be unique on their non-null keys and `order_col`. Pre-aggregating by these columns
    also prevents a very common value from skewing one partition.
    """
    partitioned_df = _range_partition(df, [*keys, order_col])
    range_keys = [*keys, "range_no"]
    group_window = f"PARTITION BY {', '.join(keys)} ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    range_window = f"PARTITION BY {', '.join(range_keys)} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(value_col).alias(value_col) for value_col in value_cols))
        .selectExpr(
            *range_keys,
            *(
                f"coalesce(sum({c}) OVER ({group_window} 1 PRECEDING), 0) AS {c}_offset"
                for c in value_cols
            ),
            *(
                f"sum({c}) OVER ({group_window} UNBOUNDED FOLLOWING) AS {c}_all"
                for c in value_cols
            ),
        )
    )
    return partitioned_df.join(offsets_df, range_keys).selectExpr(
        *df.columns,
        *(
            expr
            for c in value_cols
            for expr in (
                f"{c}_offset + coalesce(sum({c}) OVER ({range_window} 1 PRECEDING), 0) AS {c}_below",
                f"{c}_offset + sum({c}) OVER ({range_window} CURRENT ROW) AS {c}_upto",
                f"{c}_all",
            )
        ),
    )

"""Partition tables by period so that single-period reads can use partition pruning.

Each distinct `periodo` string has its own partition. It is also kept as a data column, because a
directory name cannot represent every string: an empty one would be read back as null, and a long
one would fail the write.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sha2, when

from labourscope.sources.tables import Table

PARTITION_COLUMN = "period_folder"


def _partition_value(label: Column) -> Column:
    """Return "p" followed by the label if it is exactly six digits, or by its hash otherwise.

    The prefix ensures that the partition column is inferred as a string.
    """
    is_six_digits = label.rlike(r"\A[0-9]{6}\z")
    return concat_ws(
        "", lit("p"), when(is_six_digits, label).otherwise(sha2(label, 224))
    )


def write_by_period(df: DataFrame, location: str) -> DataFrame:
    """Write all rows partitioned by period and sorted by `ciudad`, then read them back.

    Rebalancing splits a large period across many files and writes a small one as a single file.
    """
    output_df = df.withColumn(PARTITION_COLUMN, _partition_value(col("periodo")))
    table = Table(
        df.sparkSession, location, output_df.schema, [PARTITION_COLUMN], ["ciudad"]
    )
    existing_partitions = {(value,) for value in table.values()}
    table.rewrite(existing_partitions, output_df.hint("rebalance", PARTITION_COLUMN))
    return table.read()


def read_period(spark: SparkSession, location: str, period: str) -> DataFrame:
    """Read the partition containing exactly the rows whose `periodo` equals `period`."""
    return spark.read.parquet(location).filter(
        col(PARTITION_COLUMN) == _partition_value(lit(period))
    )

"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from labourscope.sources.workspace import checkpoint

BROADCAST_BYTES = 32 << 20
# Use several salt buckets per task to smooth out uneven hash partitioning.
SLICES_PER_TASK = 4


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("source_file", "row_no"),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run an inner, left, semi or anti join without concentrating a skewed key in one task.

    The lookup is broadcast if its measured size is within `broadcast_bytes`. Otherwise skewed keys
    are salted with a hash of the `spread_by` columns, which is deterministic across task retries.
    The join keys must have the same types on both sides.
    """
    lookup_df = checkpoint(lookup_df)
    lookup_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(join_keys), how)

    skewed_keys_df = _find_skewed_keys(df, join_keys)

    def with_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.join(
            skewed_keys_df, xxhash64(*join_keys) == col("key_hash"), "left"
        )
        salted_df = joined_df.fillna({"slices": 1}).withColumn("slice", expr(salt_sql))
        return salted_df.drop("key_hash", "slices")

    salted_left_df = with_salt(df, f"pmod(xxhash64({', '.join(spread_by)}), slices)")
    replicated_lookup_df = with_salt(lookup_df, "explode(sequence(0L, slices - 1))")
    return salted_left_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "slice"], how
    ).drop("slice")


def _find_skewed_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and bucket count of each key that needs more than one salt bucket.

    There are fewer such keys than total buckets, so the result is small enough to broadcast.
    """
    total_buckets = SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = checkpoint(
        df.groupBy(xxhash64(*join_keys).alias("key_hash")).count()
    )
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 1
    bucket_counts_df = key_counts_df.selectExpr(
        "key_hash", f"ceil(count / {total_rows} * {total_buckets}) AS slices"
    )
    return broadcast(bucket_counts_df.filter("slices > 1"))

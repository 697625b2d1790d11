"""Helpers for materialising intermediate tables, choosing join strategies and bounded sampling."""

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from labourscope.sources.workspace import write_table

BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
# Identifies documents even with null or duplicate ids. Rows with the same id and text share a key.
DOCUMENT_KEY = ["owner", "digest"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> list[Column]:
    return [xxhash64("doc_id").alias("owner"), xxhash64("text").alias("digest")]


def wrap_with_document_key(documents: DataFrame) -> DataFrame:
    """Add the document key, nesting the input columns in a `row` struct to avoid name clashes."""
    return documents.select(*document_key(), struct("*").alias("row"))


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to a new table on shared storage and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return write_table(df, folder, uuid.uuid4().hex)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast the materialised right side of a join only if its estimated size is small enough.

    The session's broadcast threshold is compared with the in-memory size, not the size on disk.
    Larger tables use a sort-merge join, which shuffles both sides and lets AQE split skewed keys.
    """
    setting = df.sparkSession.conf.get(BROADCAST_THRESHOLD_CONF).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes + 16)).first()[0] or 0
    return broadcast(df) if total_bytes <= threshold_bytes else df.hint("merge")


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the value's size in bytes in Spark's internal row format."""
    slot = lit(8).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        return slot + coalesce(octet_length(value), lit(0))
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in dtype),
            2 * slot,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value, 3 * slot, lambda acc, x: acc + _estimate_bytes(x, dtype.elementType)
        )
        return coalesce(array_bytes, slot)
    return slot


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by hash, so the result is independent of partitioning."""
    fraction = 2 * (max_rows + 16) / max(df.count(), 1)
    sample_key = xxhash64(*df.columns) / 2.0**64 + 0.5
    return df.filter(sample_key <= fraction).orderBy(sample_key).limit(max_rows)

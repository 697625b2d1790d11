"""Streaming sources for person rows and files, and helpers for running streaming queries."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructField, StructType

from labourscope.schemas import BIGINT, IDENTIFIER, PERSONS, PROVENANCE
from labourscope.sources import storage
from labourscope.sources.tables import Table, sql_string_literal
from labourscope.sources.trees import (
    FILE_VERSION,
    LISTING_SCHEMA,
    PACKED_SCHEMA,
    is_packed,
    list_folder,
    with_size,
)
from labourscope.sources.workspace import checkpoint

# Schema of person rows inserted by external systems, which use 64-bit identifiers.
INSERTED_PERSONS = StructType(
    [
        StructField(
            field.name, BIGINT if field.dataType == IDENTIFIER else field.dataType
        )
        for field in PERSONS.schema.fields + PROVENANCE
    ]
)


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest one; lift that limit.
    reader = spark.readStream.option("maxFileAge", "100000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def inserted_persons(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = INSERTED_PERSONS,
) -> DataFrame:
    """Stream person rows from Parquet files added to `folder`."""
    return _reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_packed_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream file rows from packed trees (Parquet files) added to `folder`."""
    return with_size(
        _reader(spark, files_per_batch).schema(PACKED_SCHEMA).parquet(folder)
    )


def watch_folder(
    spark: SparkSession, folder: str, manifest_dir: str, every: str | None = None
) -> Iterator[DataFrame]:
    """Yield a stream of new and modified files in `folder`, once or at each `every` interval.

    Spark's file source ignores empty files, names that start with `_` or `.`, and modifications.
    Instead, each poll lists the directory and appends unseen file versions to a manifest in
    `manifest_dir`, which the stream reads.
    """
    manifest = Table(spark, manifest_dir, LISTING_SCHEMA)
    storage.make_folder(spark, manifest_dir)
    while True:
        listing = list_folder(spark, folder)
        new_versions = listing.join(manifest.read(), list(FILE_VERSION), "left_anti")
        if not new_versions.isEmpty():
            manifest.append(new_versions)
        manifest_stream = (
            _reader(spark, None).schema(LISTING_SCHEMA).parquet(manifest_dir)
        )
        yield manifest_stream.select("path").join(listing, "path")
        if not every:
            return
        poll_interval = spark.sql(
            f"SELECT INTERVAL {sql_string_literal(every)}"
        ).first()[0]
        time.sleep(poll_interval.total_seconds())


def deduplicate_files(batch_df: DataFrame) -> DataFrame:
    """Drop duplicates caused by a watched file changing more than once between micro-batches."""
    return batch_df if is_packed(batch_df) else checkpoint(batch_df.distinct())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config. Queries started in this context keep the overrides."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_stream(
    writer: DataStreamWriter,
    checkpoint_dir: str,
    every: str | None,
    settings: AbstractContextManager | None = None,
) -> None:
    """Process all available data and stop, or run indefinitely if `every` is set.

    `every` is a trigger interval such as "5 minutes". Later runs resume from `checkpoint_dir`.
    """
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with settings or nullcontext():
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    return df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))

"""Partitioned Parquet tables that support idempotent writes."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labourscope.sources import storage
from labourscope.sources.workspace import run_concurrently

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Partition = tuple[int | str | None, ...]


def sql_string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal, for statements that cannot be parameterised."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def distinct_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct values of the partition columns, one tuple per partition folder."""
    return {tuple(row) for row in df.select(*columns).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A folder of Parquet files with an explicit schema. Reads return no rows until it is written."""

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def folder(self, *partition: object) -> str:
        """Return the path for the given values of the leading partition columns."""
        segments = (
            f"{column}={_NULL_PARTITION if value is None else value}"
            for column, value in zip(self.partition_by, partition)
        )
        return "/".join([self.location, *segments])

    def exists(self, *partition: object) -> bool:
        return storage.exists(self.spark, self.folder(*partition))

    def values(self, *partition: object) -> list[str]:
        """List the values of the next partition column, as they appear in the folder names."""
        prefix = f"{self.partition_by[len(partition)]}="
        names = storage.list_modification_times(self.spark, self.folder(*partition))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def numbers(self, *partition: object) -> list[int]:
        return [int(value) for value in self.values(*partition)]

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).filter("false")

    def read(self, partitions: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any other folders."""
        folders = storage.filter_existing(
            self.spark, [self.folder(*values) for values in partitions]
        )
        if not folders:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        df = reader.parquet(*folders)
        return (
            df
            if df.columns == self.schema.names
            else _select_columns(df, self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df, 0).mode("append").parquet(self.location)

    def overwrite(self, df: DataFrame, *partition: object) -> None:
        """Clear one partition, then write `df` to it. Not atomic, so only for data not yet in use."""
        writer = self._writer(df, len(partition)).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.folder(*partition))

    def overwrite_partitions(
        self, df: DataFrame, partitions_to_clear: Iterable[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, clear `partitions_to_clear` and keep the rest.

        Spark writes to a staging directory and swaps the folders once all are written, so a failed
        write leaves the table unchanged and `df` can safely read from this table.
        """
        writer = self._writer(df, 0).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.location)
        self.clear(partitions_to_clear)

    def rewrite(self, partitions: set[Partition], df: DataFrame) -> None:
        """Call `overwrite_partitions`, clearing any of `partitions` that have no rows in `df`."""
        partitions_to_clear = partitions and partitions - distinct_partitions(
            df, self.partition_by
        )
        self.overwrite_partitions(df, partitions_to_clear)

    def clear(self, partitions: Iterable[Partition]) -> None:
        writes = [
            partial(self.overwrite, self.empty(), *values) for values in partitions
        ]
        run_concurrently(self.spark, writes)

    def swap_in(self, df: DataFrame) -> None:
        """Replace a small table with `df`, archiving the previous version in `<table>_history`."""
        self.finish_swap()
        replace(self, location=f"{self.location}_draft").overwrite(df)
        storage.rename(self.spark, f"{self.location}_draft", f"{self.location}_next")
        self.finish_swap()

    def finish_swap(self) -> None:
        """Promote a fully written staged version if one exists, for example after a crash."""
        if not storage.exists(self.spark, f"{self.location}_next"):
            return
        if self.exists():
            archive_location = (
                f"{self.location}_history/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            )
            storage.rename(self.spark, self.location, archive_location)
        storage.rename(self.spark, f"{self.location}_next", self.location)

    def register(self, name: str, resync: bool = False) -> None:
        """Register the table in the session catalog, or add new columns if it is already there."""
        location = storage.qualify_location(self.spark, self.location)
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).description != location:
                raise ValueError(
                    f"The catalog's {name} is another table than that in {location}"
                )
            existing_columns = self.spark.table(name).columns
            if new_fields := [
                field for field in self.schema if field.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
        else:
            storage.make_folder(self.spark, location)
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({', '.join(self.partition_by)}) "
                f"LOCATION {sql_string_literal(location)} COMMENT {sql_string_literal(location)}"
            )
            resync = True
        if resync and self.values():
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")

    def announce(self, name: str, changed_partitions: Collection[Partition]) -> None:
        """Add or drop the changed partitions in catalog table `name` to match storage."""

        def format_spec(partition: Partition) -> str:
            values = ("NULL" if value is None else value for value in partition)
            return f"PARTITION ({', '.join(map('{} = {}'.format, self.partition_by, values))})"

        specs = {
            self.folder(*partition): format_spec(partition)
            for partition in changed_partitions
        }
        specs_to_add = [
            specs.pop(folder)
            for folder in storage.filter_existing(self.spark, list(specs))
        ]
        if specs_to_add:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs_to_add)}"
            )
        if specs:
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs.values())}"
            )

    def _writer(self, df: DataFrame, static_depth: int):
        static_columns = self.partition_by[:static_depth]
        dynamic_columns = self.partition_by[static_depth:]
        df = _select_columns(
            df, [name for name in self.schema.names if name not in static_columns]
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*dynamic_columns, *self.sort_by)
        return df.write.partitionBy(*dynamic_columns)


def _select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.selectExpr(*(f"`{name}`" for name in names))

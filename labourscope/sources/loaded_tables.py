"""Storage conventions for loaded warehouse tables, shared by readers and writers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labourscope.schemas import (
    DICTIONARY,
    INT,
    PLACE_CODES,
    PROVENANCE,
    Dataset,
    fields,
)
from labourscope.sources import storage
from labourscope.sources.tables import Table

LOAD_AND_PERIOD = ("load_id", "anio", "periodo_num")
SETTINGS_FILE = "settings.json"
# Written to a table's folder once its schema differs from the published one.
COLUMNS_FILE = "_columns.json"
# Stored in place of null for consumers that cannot handle nulls.
SENTINEL = -404


def read_settings(spark: SparkSession, root: str) -> dict | None:
    """Return the settings saved by the first writer, or None if `root` is not a warehouse."""
    return storage.read_json(spark, f"{root}/{SETTINGS_FILE}")


def with_stored_schema(spark: SparkSession, root: str, dataset: Dataset) -> Dataset:
    """Return the dataset with its table's current survey schema."""
    schema_json = storage.read_json(spark, f"{root}/{dataset.table}/{COLUMNS_FILE}")
    return (
        replace(dataset, schema=StructType.fromJson(schema_json))
        if schema_json
        else dataset
    )


def rows_table(spark: SparkSession, root: str, dataset: Dataset) -> Table:
    is_dictionary = dataset.table == DICTIONARY.table
    partition_by, sort_by = (
        (["load_id"], PLACE_CODES) if is_dictionary else (LOAD_AND_PERIOD, ())
    )
    columns = with_stored_schema(spark, root, dataset).schema.fields + PROVENANCE
    schema = StructType(columns + fields(INT, *partition_by))
    return Table(spark, f"{root}/{dataset.table}", schema, partition_by, sort_by)


def read_loaded(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Read a table's survey and provenance columns for analysis, with missing values as null."""
    df = rows_table(spark, root, dataset).read().drop(*LOAD_AND_PERIOD)
    has_sentinels = (
        dataset is not DICTIONARY and read_settings(spark, root)["sentinels"]
    )
    return (
        restore_nulls(df, with_stored_schema(spark, root, dataset))
        if has_sentinels
        else df
    )


def _apply_sentinel_function(
    df: DataFrame, dataset: Dataset, sql_function: str
) -> DataFrame:
    column_types = {
        field.name: field.dataType.simpleString() for field in dataset.schema
    }
    return df.selectExpr(
        *(
            (
                f"{sql_function}(`{name}`, CAST({SENTINEL} AS {column_types[name]})) AS `{name}`"
                if name in column_types
                else f"`{name}`"
            )
            for name in df.columns
        )
    )


def fill_sentinels(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace nulls in the dataset's columns with the sentinel value."""
    return _apply_sentinel_function(df, dataset, "coalesce")


def restore_nulls(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Undo `fill_sentinels`, so that the sentinel is never summed as a weight or an income."""
    return _apply_sentinel_function(df, dataset, "nullif")

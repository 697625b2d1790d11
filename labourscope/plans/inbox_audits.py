"""Pre-load audit jobs that report what the loaders would skip, reject or lose."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from labourscope.functions.text import string_array_literal
from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators.cell_outcomes import summarize_cell_outcomes
from labourscope.operators.loading import write_rejects
from labourscope.operators.typed_rows import (
    INBOX_FORMAT,
    REJECTED,
    read_typed_rows,
    list_inbox_files,
)
from labourscope.schemas import DATASETS, DWELLINGS, PERSONS, Dataset
from labourscope.sources.csv_files import describe_files
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import checkpoint, new_folder, run_concurrently


def inbox_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each inbox CSV is readable and, if so, its column and row counts."""
    files = list_inbox_files(DataFolder(spark, data_dir).inbox(), *DATASETS)
    return describe_files(files, INBOX_FORMAT).selectExpr(
        "path",
        "dataset",
        "status",
        "IF(status = 'ok', size(header), NULL) AS header_cells",
        "data_rows",
    )


def _target_columns(spark: SparkSession, dataset: Dataset) -> DataFrame:
    target = spark.sql(f"SELECT '{dataset.folder}' AS dataset, true AS in_target")
    return target.withColumn(
        "column_name", explode(string_array_literal(dataset.schema.names))
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in inbox files: missing, duplicate, reordered and extra columns."""
    files = list_inbox_files(
        DataFolder(spark, data_dir).tree("inbox_files"), PERSONS, DWELLINGS
    )
    header_counts = checkpoint(
        describe_files(files, INBOX_FORMAT)
        .filter("status = 'ok'")
        .groupBy("dataset", "header")
        .agg(*alias_expressions(files="count(*)", records="sum(data_rows)"))
    )
    column_stats = (
        header_counts.selectExpr("*", "explode(array_distinct(header)) AS column_name")
        .groupBy("dataset", "column_name")
        .agg(
            *alias_expressions(
                files_with="sum(files)",
                rows_with="sum(records)",
                files_repeating=total(
                    "size(array_remove(header, column_name)) < size(header) - 1",
                    "files",
                ),
                positions="count(DISTINCT array_position(header, column_name))",
            )
        )
    )
    person_columns, dwelling_columns = (
        _target_columns(spark, dataset) for dataset in (PERSONS, DWELLINGS)
    )
    totals = header_counts.groupBy("dataset").agg(
        *alias_expressions(all_files="sum(files)", all_rows="sum(records)")
    )
    return (
        column_stats.join(
            person_columns.union(dwelling_columns), ["dataset", "column_name"], "full"
        )
        .join(totals, "dataset", "left")
        .fillna(0)
        .selectExpr(
            "dataset",
            "column_name",
            "coalesce(in_target, false) AS in_target",
            "files_with",
            "all_files - files_with AS files_without",
            "files_repeating",
            "all_rows - rows_with AS rows_without",
            "positions",
        )
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rows that a loader would reject to `rejects/`, and list them with rejection reasons."""
    inbox = DataFolder(spark, data_dir).inbox()
    output_dir = output_dir or new_folder(spark, "output")

    def quarantine(dataset: Dataset) -> DataFrame:
        rejects = checkpoint(
            read_typed_rows(list_inbox_files(inbox, dataset), dataset).filter(REJECTED)
        )
        write_rejects(rejects, dataset, f"{output_dir}/rejects/{dataset.folder}")
        return rejects.select(
            "path", "row_no", "dataset", "bad_columns", "overflow_columns"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(quarantine, dataset) for dataset in DATASETS]),
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that are parsed, missing or coerced to null."""
    inbox = DataFolder(spark, data_dir).tree("inbox_files")
    person_outcomes, dwelling_outcomes = (
        summarize_cell_outcomes(list_inbox_files(inbox, dataset), dataset)
        for dataset in (PERSONS, DWELLINGS)
    )
    return person_outcomes.union(dwelling_outcomes)

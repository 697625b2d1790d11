"""Jobs that compute reports from archived files, export them as CSV and load the exports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labourscope.operators import loading, reports, staging
from labourscope.operators.report_files import (
    CITY,
    NATIONAL,
    ReportKind,
    export_report,
    load_reports,
)
from labourscope.operators.warehouse import Warehouse
from labourscope.schemas import PERSONS
from labourscope.sources.csv_files import describe_files, sniff_files
from labourscope.sources.inputs import DataFolder
from labourscope.sources.trees import list_folder
from labourscope.sources.workspace import (
    checkpoint,
    new_folder,
    run_concurrently,
    write_table,
)

EXPORT_FOLDER = "report_exports"
SKIPPED_TABLE = "skipped_archive_files"


def report_file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the archived person files and parse the year and month from their names."""
    return reports.with_file_periods(
        DataFolder(spark, data_dir).tree("archive_files")
    ).selectExpr(
        "path",
        "IF(anio IS NULL, 'no_period', IF(mes IS NULL, 'bad_month', 'ok')) AS status",
        "anio",
        "periodo",
        "mes",
    )


def sniff_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the delimiter (semicolon or comma) of each archived CSV."""
    files = (
        DataFolder(spark, data_dir)
        .tree("archive_files")
        .filter("endswith(path, '.csv')")
    )
    return sniff_files(files).selectExpr("path", "separator AS delimiter", "cells")


def resolve_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report variable to its source column in each archived person file."""
    files = reports.reportable_files(DataFolder(spark, data_dir).tree("archive_files"))
    headers = describe_files(files, reports.ARCHIVE_FORMAT).filter(
        "separator IS NOT NULL"
    )
    return reports.with_resolved_columns(headers).selectExpr(
        "path", *reports.RESOLVED_COLUMNS, "usable"
    )


def harmonize_report_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union archived person files with differing schemas into one table of cleaned variables."""
    output_dir = output_dir or new_folder(spark, "output")
    rows = reports.harmonize(DataFolder(spark, data_dir).tree("archive_files"))
    rows = write_table(rows, output_dir, "harmonized_rows")
    reports.report_skipped_files(rows, output_dir, SKIPPED_TABLE)
    return rows.filter("row_no IS NOT NULL").selectExpr(
        "path",
        "row_no",
        "p03 AS age",
        "p02 AS sex",
        "condact AS status",
        "fexp AS weight",
        "ingrl AS income",
        "p24 AS hours",
        "rama1 AS industry",
        "secemp AS sector",
        "not_studying",
        "ciudad AS city",
    )


def _report_sums(
    archives: Sequence[DataFrame], output_dir: str, by_city: bool
) -> DataFrame:
    """Aggregate the archive file trees in a single pass and warn about skipped files."""
    sums_per_tree = (reports.report_sums(archive, by_city) for archive in archives)
    sums = checkpoint(reduce(DataFrame.unionByName, sums_per_tree))
    reports.report_skipped_files(sums, output_dir, SKIPPED_TABLE)
    return sums


def national_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compute the 16 report indicators per archived person file, and export them as CSV."""
    output_dir = output_dir or new_folder(spark, "output")
    archive = DataFolder(spark, data_dir).tree("archive_files", archive_dir)
    report = reports.national_measures(
        _report_sums([archive], output_dir, by_city=False)
    )
    export_report(report, NATIONAL, f"{output_dir}/{EXPORT_FOLDER}")
    return report


def city_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compute the 16 report indicators per archived file and city, and export them as CSV."""
    output_dir = output_dir or new_folder(spark, "output")
    archive = DataFolder(spark, data_dir).tree("archive_files", archive_dir)
    report = reports.city_measures(_report_sums([archive], output_dir, by_city=True))
    export_report(report, CITY, f"{output_dir}/{EXPORT_FOLDER}")
    return report


def load_national_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append national report CSVs that have all required columns to a typed table."""
    files = DataFolder(spark, data_dir).tree("report_files")
    return load_reports(files, NATIONAL, output_dir or new_folder(spark, "output"))


def load_city_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append city report CSVs to a typed table, filling missing columns with null."""
    files = DataFolder(spark, data_dir).tree("report_files")
    return load_reports(files, CITY, output_dir or new_folder(spark, "output"))


def _export_and_load(sums: DataFrame, output_dir: str) -> list[DataFrame]:
    """Overwrite the national and city CSV exports, then reload their tables from the exports."""
    spark = sums.sparkSession
    export_dir = f"{output_dir}/{EXPORT_FOLDER}"
    run_concurrently(
        spark,
        [
            partial(
                export_report, reports.national_measures(sums), NATIONAL, export_dir
            ),
            partial(export_report, reports.city_measures(sums), CITY, export_dir),
        ],
    )
    exports = list_folder(spark, export_dir)

    def reload_report_table(kind: ReportKind) -> DataFrame:
        table = load_reports(exports, kind, output_dir, replace=True)
        return table.withColumn("report", lit(kind.folder))

    return run_concurrently(
        spark,
        [partial(reload_report_table, NATIONAL), partial(reload_report_table, CITY)],
    )


def archive_to_report_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compute both reports, export them as CSV, and overwrite their tables with the exports."""
    output_dir = output_dir or new_folder(spark, "output")
    archive = DataFolder(spark, data_dir).tree("archive_files", archive_dir)
    national, city = _export_and_load(
        _report_sums([archive], output_dir, by_city=True), output_dir
    )
    return city.unionByName(national, allowMissingColumns=True).selectExpr(
        "report", *CITY.schema.names
    )


def release_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release_dir: str | None = None,
    inbox_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stage, load and archive person files, then publish both reports from the resulting archive.

    Returns the national report with each file's `origin` and load `outcome`. The three input file
    trees are not modified: newly staged and archived files are written to the output directory. A
    newly archived file takes precedence over a file with the same path in the input archive.
    """
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_folder(spark, "warehouse"))
    staged_dir = f"{warehouse.root}/inbox_files"
    processed_dir = f"{warehouse.root}/archive_files"
    pending = data.tree("inbox_files", inbox_dir)
    archive = data.tree("archive_files", archive_dir)
    release = data.tree("release_files", release_dir)
    staging.stage(release, staged_dir, warehouse.root, [PERSONS], [pending, archive])
    staged = list_folder(spark, staged_dir).join(pending, "path", "left_anti")
    for inbox in (pending, staged):
        loading.ingest(warehouse, inbox, [PERSONS], archive_dir=processed_dir)

    processed = list_folder(spark, processed_dir)
    archives = [processed, archive.join(processed, "path", "left_anti")]
    sums = _report_sums(archives, warehouse.root, by_city=True)
    _export_and_load(sums, warehouse.root)
    report = reports.national_measures(sums)
    origin_expr = (
        "IF(outcome IS NULL, 'archive', IF(was_staged, 'release', 'inbox')) AS origin"
    )
    return (
        report.join(warehouse.files().select("path", "outcome"), "path", "left")
        .join(staged.selectExpr("path", "true AS was_staged"), "path", "left")
        .selectExpr("path", origin_expr, "outcome", *report.drop("path").columns)
    )

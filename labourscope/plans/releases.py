"""Jobs that inventory the release tree, find missing periods and stage files for loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labourscope.functions.text import normal_name, slugify
from labourscope.functions.weighted import alias_expressions
from labourscope.operators import staging
from labourscope.operators.ordering import with_row_numbers
from labourscope.schemas import DWELLINGS, PERSONS, Dataset
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import new_folder

# Prefix of the placeholder options in the publisher's menus.
MENU_PROMPT = "seleccione"


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published periods still to download: those with no folder in the release tree."""
    data = DataFolder(spark, data_dir)
    published = data.table("published_periods")
    for part in ("year", "period"):
        label = col(f"{part}_label")
        published = published.withColumn(f"{part}_slug", slugify(label)).filter(
            (col(f"{part}_slug") != "") & ~normal_name(label).startswith(MENU_PROMPT)
        )
    downloaded = staging.with_release_folder(data.tree("release_files").select("path"))
    downloaded = downloaded.selectExpr(
        "year AS year_slug", "period AS period_slug"
    ).distinct()
    return (
        published.groupBy("year_slug", "period_slug")
        .agg(*alias_expressions(listings="count(*)"))
        .join(downloaded, ["year_slug", "period_slug"], "left_anti")
        .selectExpr("concat(year_slug, '/', period_slug) AS folder", "*")
    )


def scan_release_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the release tree's CSV and ZIP files, numbered by year, period, kind and path."""
    files = staging.list_downloads(DataFolder(spark, data_dir).tree("release_files"))
    listing = files.select("path", "year", "period", "name", "kind", "size")
    return with_row_numbers(listing, ["year", "period", "kind", "path"], "visit_no")


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the members of the release tree's ZIPs, marking corrupt ones `invalid`."""
    archives = (
        DataFolder(spark, data_dir)
        .tree("release_files")
        .filter("endswith(path, '.zip')")
    )
    return staging.list_release_contents(archives).selectExpr(
        "path",
        "member",
        "name",
        "size(entries) AS depth",
        "IF(sha256 IS NULL, 'invalid', 'file') AS status",
        "size",
        "sha256",
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSVs by content hash, across standalone files and archive members."""
    contents = staging.list_release_contents(
        DataFolder(spark, data_dir).tree("release_files")
    )
    return (
        staging.filter_intact_csvs(contents)
        .filter("size > 0")
        .groupBy("sha256", "size")
        .agg(
            *alias_expressions(
                copies="count(*)",
                folders="count(DISTINCT year, period)",
                names="count(DISTINCT name)",
                first_path="min(path)",
            )
        )
        .filter("copies > 1")
    )


def _stage(
    spark: SparkSession, data_dir: str, dataset: Dataset, output_dir: str | None
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "output")
    known_files = [data.tree("inbox_files"), data.tree("archive_files")]
    staged = staging.stage(
        data.tree("release_files"),
        f"{output_dir}/inbox_files",
        output_dir,
        [dataset],
        known_files,
    )
    return staged.select("staged_name", "path", "member", "size", "sha256")


def stage_person_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy person CSVs not already in the inbox or archive to `inbox_files/persona`."""
    return _stage(spark, data_dir, PERSONS, output_dir)


def stage_dwelling_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy dwelling CSVs not already in the inbox or archive to `inbox_files/vivienda`."""
    return _stage(spark, data_dir, DWELLINGS, output_dir)

"""Stage person and dwelling files from the release tree, `<year>/<period>/...`, into the inbox."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    size,
    split,
    substring_index,
    translate,
    when,
)

from labourscope.functions.text import base_name, contains_pattern
from labourscope.schemas import DWELLINGS, PERSONS, Dataset
from labourscope.sources.archives import copy_contents, list_contents
from labourscope.sources.trees import list_folder
from labourscope.sources.workspace import checkpoint, run_concurrently, write_table

log = logging.getLogger(__name__)

STAGED_DATASETS = (PERSONS, DWELLINGS)
# Whether the name is valid on common file systems.
IS_VALID_FILENAME = (
    "octet_length(staged_name) <= 255 AND NOT contains(staged_name, chr(0))"
)


def with_release_folder(files_df: DataFrame) -> DataFrame:
    """Filter to files under a period folder, adding `year` and `period` from their `path`."""
    path_parts = split("path", "/")
    return files_df.filter(size(path_parts) > 2).withColumns(
        {"year": get(path_parts, 0), "period": get(path_parts, 1)}
    )


def list_downloads(release_df: DataFrame) -> DataFrame:
    """List the CSV and ZIP files in the release tree, with `year`, `period`, `name` and `kind`."""
    downloads_df = release_df.filter(col("path").rlike(r"\.(?:csv|zip)\z"))
    return with_release_folder(downloads_df).withColumns(
        {"name": base_name("path"), "kind": substring_index("path", ".", -1)}
    )


def list_release_contents(release_df: DataFrame) -> DataFrame:
    """List standalone CSVs and archive members; `member` is the path within the archive."""
    contents_df = list_contents(list_downloads(release_df))
    return with_release_folder(contents_df).withColumn(
        "member", array_join("entries", "!")
    )


def filter_intact_csvs(contents_df: DataFrame) -> DataFrame:
    return contents_df.filter("sha256 IS NOT NULL AND endswith(name, '.csv')")


def is_person_file(name: Column, year: Column) -> Column:
    """Match the publisher's naming: `personas` until 2019, `persona` since; `tics` is a supplement."""
    return year.rlike(r"\A[0-9]{4}\z") & (
        when(year < "2019", contains_pattern(name, "personas"))
        .when(year == "2019", contains_pattern(name, "persona"))
        .otherwise(
            contains_pattern(name, "persona(?!s)") & ~contains_pattern(name, "tics")
        )
    )


def is_dwelling_file(name: Column) -> Column:
    return contains_pattern(name, "viv") & ~contains_pattern(name, "bdd|tics")


def candidates(
    contents_df: DataFrame, datasets: Sequence[Dataset] = STAGED_DATASETS
) -> DataFrame:
    """Return the CSVs eligible for staging, with their target `dataset` and `staged_name`."""
    name, year = col("name"), col("year")
    predicates = {
        PERSONS.folder: is_person_file(name, year),
        DWELLINGS.folder: is_dwelling_file(name),
    }
    matches = array(
        *(when(predicates[dataset.folder], dataset.folder) for dataset in datasets)
    )
    return (
        filter_intact_csvs(contents_df)
        .withColumn("dataset", explode(matches))
        .filter("dataset IS NOT NULL")
        .withColumn(
            "staged_name", concat_ws("_", year, translate("period", " ", "_"), name)
        )
    )


def deduplicate_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep one candidate per dataset and name: standalone files first, then by path and member."""
    first_candidate = "min(struct(size(entries) > 0 AS packed, path, member, entries, size, sha256)) AS first"
    return (
        candidates_df.groupBy("dataset", "staged_name")
        .agg(expr(first_candidate), F.count("*").alias("candidates"))
        .select("dataset", "staged_name", "candidates", "first.*")
        .withColumn("member", expr("IF(packed, member, NULL)"))
        .drop("packed")
    )


def list_existing_names(
    spark: SparkSession, inbox_dir: str, handled: Sequence[DataFrame]
) -> DataFrame:
    """List the distinct paths in the inbox and in the `handled` file listings."""
    path_dfs = [
        df.selectExpr("path AS taken")
        for df in (list_folder(spark, inbox_dir), *handled)
    ]
    return reduce(DataFrame.union, path_dfs).distinct()


def with_staged_flag(candidates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add a `staged` flag, true for candidates whose file name is valid and not already in use."""
    joined_df = candidates_df.join(
        existing_df, expr("concat(dataset, '/', staged_name) = taken"), "left"
    )
    return joined_df.withColumn(
        "staged", expr(f"taken IS NULL AND {IS_VALID_FILENAME}")
    ).drop("taken")


def invalid_archives(contents_df: DataFrame) -> DataFrame:
    return contents_df.filter("sha256 IS NULL").select("path", "member")


def report_invalid_archives(contents_df: DataFrame, report_dir: str | None) -> None:
    """Record extraction failures in table `invalid_archives`, and warn if there are any."""
    count = write_table(
        invalid_archives(contents_df), report_dir, "invalid_archives"
    ).count()
    if count:
        log.warning(
            "Skipped %d invalid archives or members; see table invalid_archives", count
        )


def warn_invalid_filenames(candidates_df: DataFrame) -> None:
    invalid_df = candidates_df.filter(f"NOT ({IS_VALID_FILENAME})").select(
        "path", "staged_name"
    )
    for path, name in invalid_df.toLocalIterator():
        log.warning("Did not stage %r from %s: no file can have that name", name, path)


def _report_invalid_filenames(candidates_df: DataFrame, report_dir: str) -> None:
    invalid_df = candidates_df.filter(f"NOT ({IS_VALID_FILENAME})")
    if invalid_df.count():
        warn_invalid_filenames(write_table(invalid_df, report_dir, "unstaged_files"))


def stage(
    release_df: DataFrame,
    inbox_dir: str,
    report_dir: str,
    datasets: Sequence[Dataset] = STAGED_DATASETS,
    handled: Sequence[DataFrame] = (),
) -> DataFrame:
    """Copy new CSVs from the release tree into the inbox, and return one row for each.

    Names already in the inbox or a `handled` listing are skipped, so staging is idempotent and
    resumes after a crash. A file with an invalid name is logged and recorded in table
    `unstaged_files` without blocking the others.
    """
    spark = release_df.sparkSession
    contents_df = checkpoint(list_release_contents(release_df))
    deduped_df = deduplicate_candidates(candidates(contents_df, datasets))
    flagged_df = checkpoint(
        with_staged_flag(deduped_df, list_existing_names(spark, inbox_dir, handled))
    )
    staged_df = flagged_df.filter("staged").drop("staged")
    run_concurrently(
        spark,
        [
            lambda: report_invalid_archives(contents_df, report_dir),
            lambda: _report_invalid_filenames(flagged_df, report_dir),
            lambda: copy_contents(release_df, staged_df, inbox_dir),
        ],
    )
    return staged_df

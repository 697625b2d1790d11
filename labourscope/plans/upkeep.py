"""Table maintenance jobs: deduplication, upserts and compaction."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators import versions
from labourscope.operators.layout import write_by_period
from labourscope.operators.typed_rows import ACCEPTED, read_typed_rows, list_inbox_files
from labourscope.schemas import DICTIONARY, DWELLINGS, PERSONS, PLACE_CODES, PLACE_NAMES
from labourscope.sources.inputs import DataFolder, with_finite_amounts
from labourscope.sources.tables import Table
from labourscope.sources.workspace import (
    checkpoint,
    new_folder,
    run_concurrently,
    write_table,
)

log = logging.getLogger(__name__)


def _run_on_both_tables(
    spark: SparkSession, job: Callable[[str], DataFrame]
) -> DataFrame:
    """Run a job on persons and dwellings, and union the results with a `dataset` column."""
    datasets = (PERSONS, DWELLINGS)
    results = run_concurrently(
        spark, [partial(job, dataset.table) for dataset in datasets]
    )
    persons, dwellings = (
        result.select(lit(dataset.folder).alias("dataset"), "*")
        for dataset, result in zip(datasets, results)
    )
    return persons.union(dwellings)


def upsert_person_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the loads in `persons` into a table with the latest record per person and period."""
    persons = DataFolder(spark, data_dir).table("persons")
    current = versions.upsert_persons(
        persons, output_dir or new_folder(spark, "output")
    )
    return current.select(
        "periodo",
        "id_persona",
        "source_file",
        "row_no",
        "id_hogar",
        "condact",
        "fexp",
        "ingrl",
        "versions",
    )


def undo_repeated_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write persons and dwellings without superseded loads or duplicate rows from retries.

    Returns counts per source file.
    """
    output_dir = output_dir or new_folder(spark, "output")

    def deduplicate_table(table: str) -> DataFrame:
        rows = DataFolder(spark, data_dir).stored(table)
        history = checkpoint(versions.load_history(rows))
        deduplicated = write_table(
            versions.deduplicate_loads(rows, history), output_dir, f"repaired_{table}"
        )
        by_source_file = with_finite_amounts(deduplicated).groupBy("source_file")
        return history.drop("loaded_at").join(
            by_source_file.agg(
                *alias_expressions(rows_kept="count(*)", weight_kept=total())
            ),
            "source_file",
        )

    return _run_on_both_tables(spark, deduplicate_table)


def compact_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite persons and dwellings partitioned by period, and return counts per period."""
    output_dir = output_dir or new_folder(spark, "output")

    def compact_table(table: str) -> DataFrame:
        rows = DataFolder(spark, data_dir).stored(table)
        compacted = write_by_period(rows, f"{output_dir}/{table}_by_period")
        return (
            with_finite_amounts(compacted)
            .groupBy("periodo", "ciudad")
            .agg(*alias_expressions(cases="count(*)", fexp="sum(fexp)"))
            .groupBy("periodo")
            .agg(
                *alias_expressions(
                    stored_rows="sum(cases)",
                    cities="count(ciudad)",
                    first_city="min(ciudad)",
                    weight=total(),
                )
            )
        )

    return _run_on_both_tables(spark, compact_table)


def merge_dictionary_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending updates into the geography dictionary, keeping one row per parish.

    Later runs merge into the table written by the first run, which stays readable until the new
    version is fully written. Parishes with conflicting names are written to the
    `dictionary_conflicts` table.
    """
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_folder(spark, "output")
    table = Table(spark, f"{output_dir}/merged_dictionary", DICTIONARY.schema)
    table.finish_swap()
    base_dictionary = data.table("geo_dictionary").select(*DICTIONARY.schema.names)

    def report_conflicts() -> None:
        name_counts = base_dictionary.groupBy(*PLACE_CODES).agg(
            count_distinct(*PLACE_NAMES).alias("variants")
        )
        conflicts = write_table(
            name_counts.filter("variants > 1"), output_dir, "dictionary_conflicts"
        )
        if conflict_count := conflicts.count():
            log.warning(
                "%d parishes had several names; see table dictionary_conflicts",
                conflict_count,
            )

    def merge_updates() -> DataFrame:
        existing = table.read()
        current = existing.unionByName(
            base_dictionary.join(existing, list(PLACE_CODES), "left_anti")
        )
        files = list_inbox_files(data.tree("dictionary_files"), DICTIONARY)
        updates = read_typed_rows(files, DICTIONARY).filter(ACCEPTED)
        return checkpoint(versions.merge_dictionary(current, updates))

    _, merged = run_concurrently(spark, [report_conflicts, merge_updates])
    table.swap_in(merged.orderBy(*PLACE_CODES))
    return merged

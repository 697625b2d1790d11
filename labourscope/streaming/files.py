"""File-based streaming jobs. All are idempotent, since Spark may replay a micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructField, StructType

from labourscope.functions.weighted import alias_expressions
from labourscope.operators import loading, staging
from labourscope.operators.warehouse import Warehouse
from labourscope.schemas import (
    BIGINT,
    BOOLEAN,
    DATASETS,
    DICTIONARY,
    PERSONS,
    STRING,
    Dataset,
    fields,
)
from labourscope.sources.archives import copy_contents
from labourscope.sources.tables import Table
from labourscope.sources.workspace import checkpoint
from labourscope.streaming.sources import (
    deduplicate_files,
    for_each_batch,
    run_stream,
    watch_folder,
)


def ingest_arrivals(
    file_stream: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[Dataset] = DATASETS,
    every: str | None = None,
    **options: object,
) -> DataFrame:
    """Ingest each incoming inbox file once, update rejects and indicators, and return the ledger.

    `options` are passed to `loading.ingest`.
    """

    def ingest_batch(files: DataFrame) -> None:
        loading.ingest(warehouse, deduplicate_files(files), datasets, **options)

    run_stream(
        for_each_batch(file_stream, ingest_batch),
        f"{warehouse.root}/ingest_state",
        every,
    )
    return warehouse.files().select(*loading.LEDGER_COLUMNS)


def indicators_from_arrivals(
    file_stream: DataFrame,
    dictionary: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Update the three indicator tables from incoming person files and return all 18 measures."""
    loading.import_table(warehouse, DICTIONARY, dictionary)
    ingest_arrivals(file_stream, warehouse, [PERSONS], every)
    return warehouse.headline()


def watch_inbox(
    inbox_dir: str, warehouse: Warehouse, every: str | None = None, **options: object
) -> None:
    """Run `ingest_arrivals` on new and modified files in a directory."""
    for file_stream in watch_folder(
        warehouse.spark, inbox_dir, f"{warehouse.root}/inbox_arrivals", every
    ):
        ingest_arrivals(file_stream, warehouse, **options)


def watch_releases(
    spark: SparkSession,
    release_dir: str,
    inbox_dir: str,
    root: str,
    processed_trees: Sequence[DataFrame] = (),
    every: str | None = None,
) -> DataFrame:
    """Run `stage_arrivals` on new and modified files in a directory."""
    for file_stream in watch_folder(
        spark, release_dir, f"{root}/release_arrivals", every
    ):
        staged = stage_arrivals(file_stream, inbox_dir, root, processed_trees)
    return staged


def stage_arrivals(
    file_stream: DataFrame,
    inbox_dir: str,
    root: str,
    processed_trees: Sequence[DataFrame] = (),
    every: str | None = None,
) -> DataFrame:
    """Stage person and dwelling CSVs from incoming releases and return one row per staged file.

    Each filename is staged only from the first micro-batch that contains it. Names already in
    `processed_trees` or the inbox are skipped. Under `root`, the `staging_offers` table records
    each batch's candidates and `invalid_archives` records the archives it skipped.
    """
    spark = file_stream.sparkSession
    key_columns = ["dataset", "staged_name"]

    def make_batch_table(table_name: str, columns: list[StructField]) -> Table:
        schema = StructType(columns + fields(BIGINT, "batch_id"))
        return Table(spark, f"{root}/{table_name}", schema, ["batch_id"])

    invalid_table = make_batch_table("invalid_archives", fields(STRING, "path member"))
    candidates_table = make_batch_table(
        "staging_offers",
        fields(STRING, *key_columns, "path sha256")
        + fields(ArrayType(STRING), "entries")
        + fields(BIGINT, "candidates")
        + fields(BOOLEAN, "staged"),
    )

    def stage_batch(files: DataFrame, batch_id: int) -> None:
        files = deduplicate_files(files)
        # Persist decisions before copying, or a retry would treat its own copies as pre-existing.
        if not candidates_table.exists(batch_id):
            contents = checkpoint(staging.list_release_contents(files))
            invalid_table.overwrite(staging.invalid_archives(contents), batch_id)
            deduplicated = staging.deduplicate_candidates(staging.candidates(contents))
            flagged = staging.with_staged_flag(
                deduplicated,
                staging.list_existing_names(spark, inbox_dir, processed_trees),
            )
            candidates_table.overwrite_partitions(
                flagged.withColumn("batch_id", lit(batch_id))
            )
        batch_candidates = candidates_table.read([(batch_id,)])
        staging.warn_invalid_filenames(batch_candidates)
        copy_contents(files, batch_candidates.filter("staged"), inbox_dir)

    run_stream(
        file_stream.writeStream.foreachBatch(stage_batch),
        f"{root}/staging_state",
        every,
    )
    staged_exprs = {
        column: f"max(IF(staged, {column}, NULL))" for column in ("path", "sha256")
    }
    summary = (
        candidates_table.read()
        .groupBy(*key_columns)
        .agg(*alias_expressions(candidates="sum(candidates)", **staged_exprs))
    )
    return summary.filter("path IS NOT NULL")

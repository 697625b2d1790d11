"""Jobs that load pending files into a warehouse in the job's output directory."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit, when

from labourscope.functions.text import base_name
from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators import loading, staging
from labourscope.operators.indicators import LABOUR_AND_POVERTY
from labourscope.operators.keys import PERIOD_AND_AREA, with_indicator_keys
from labourscope.operators.typed_rows import list_inbox_files
from labourscope.operators.warehouse import IMPORT_LOAD, Warehouse
from labourscope.plans import households, incomes
from labourscope.schemas import DICTIONARY, DWELLINGS, PERSONS, STRING, Dataset, fields
from labourscope.sources.inputs import DataFolder
from labourscope.sources.trees import FILE_VERSION, list_folder
from labourscope.sources.workspace import checkpoint, new_folder, run_concurrently

log = logging.getLogger(__name__)


def _open_warehouse(
    spark: SparkSession, output_dir: str | None, sentinels: bool = False
) -> Warehouse:
    return Warehouse(spark, output_dir or new_folder(spark, "warehouse"), sentinels)


def _published_warehouse(
    spark: SparkSession,
    output_dir: str | None,
    database: str | None,
    sentinels: bool = False,
) -> Warehouse:
    """Open a warehouse that publishes to `database` (default: a unique name based on its path)."""
    root = output_dir or new_folder(spark, "warehouse")
    default_database = f"labour_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    return Warehouse(spark, root, sentinels, database or default_database)


def _read_stored_rows(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    path = f"concat('{dataset.folder}/', source_file) AS path"
    return (
        warehouse.table_of(dataset)
        .read()
        .selectExpr(path, "row_no", *dataset.schema.names)
    )


def _load(warehouse: Warehouse, inbox: DataFrame, dataset: Dataset) -> DataFrame:
    loading.ingest(warehouse, inbox, [dataset])
    return _read_stored_rows(warehouse, dataset)


def load_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending geographic dictionary files, keeping codes and names exactly as written."""
    files = DataFolder(spark, data_dir).tree("dictionary_files")
    return _load(_open_warehouse(spark, output_dir), files, DICTIONARY)


def load_dwellings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending dwelling files, casting them to the schema, and return the stored rows."""
    files = DataFolder(spark, data_dir).tree("inbox_files")
    return _load(_open_warehouse(spark, output_dir), files, DWELLINGS)


def load_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and load pending person files, update the indicators, and return the stored rows."""
    files = DataFolder(spark, data_dir).tree("inbox_files")
    return _load(_open_warehouse(spark, output_dir), files, PERSONS)


def load_dwellings_with_sentinels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load dwellings with -404 for every missing value, for tools that cannot handle nulls."""
    files = DataFolder(spark, data_dir).tree("inbox_files")
    return _load(_open_warehouse(spark, output_dir, sentinels=True), files, DWELLINGS)


def ingest_inbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    stop_on_error: bool = False,
    sentinels: bool = False,
    archive_dir: str | None = None,
) -> DataFrame:
    """Load dictionary, dwellings and persons in order, update indicators, and return the ledger.

    The six tables are published to `database` even if a strict load fails partway through.
    """
    warehouse = _published_warehouse(spark, output_dir, database, sentinels)
    inbox = DataFolder(spark, data_dir).inbox()
    loading.ingest(
        warehouse, inbox, stop_on_error=stop_on_error, archive_dir=archive_dir
    )
    return warehouse.files().select(*loading.LEDGER_COLUMNS)


def load_persons_stop_on_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raise_on_stop: bool = False,
) -> DataFrame:
    """Load person files, stopping at the first with an invalid row, and return each file's outcome.

    The error is logged and the failing file is reported as `stopped`. The CLI sets `raise_on_stop`
    to re-raise the error instead and exit with a non-zero status.
    """
    warehouse = _open_warehouse(spark, output_dir)
    inbox = DataFolder(spark, data_dir).tree("inbox_files")
    stop_row_no = lit(None)
    try:
        loading.ingest(warehouse, inbox, [PERSONS], stop_on_error=True)
    except loading.LoadStopped as error:
        if raise_on_stop:
            raise
        log.error("%s", error)
        stop_row_no = when(col("path") == error.path, error.row_no)
    return (
        list_inbox_files(inbox, PERSONS)
        .select("path", stop_row_no.cast("bigint").alias("stop_row_no"))
        .join(warehouse.files(), "path", "left")
        .selectExpr(
            "path",
            "coalesce(outcome, IF(stop_row_no IS NULL, 'waiting', 'stopped')) AS outcome",
            "coalesce(accepted, 0) AS loaded_rows",
            "stop_row_no",
        )
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_date: str = "2020-01-01",
) -> DataFrame:
    """Simulate crash recovery and count the stored rows to show that none are duplicated.

    The first run stores the person files that arrived before `stop_date` without marking them as
    processed. The second run loads the whole inbox, relying only on persisted state.
    """
    inbox = DataFolder(spark, data_dir).tree("inbox_files")
    interrupted = _open_warehouse(spark, output_dir)
    first_batch = inbox.filter(
        col("modified_at") < lit(stop_date).cast("timestamp_ntz")
    )
    with interrupted.changing() as scratch_dir:
        files = loading.pending_files(interrupted, first_batch, PERSONS)
        loading.store(
            interrupted, loading.prepare(interrupted, files, PERSONS, scratch_dir)
        )

    restarted = Warehouse(spark, interrupted.root)
    return (
        _load(restarted, inbox, PERSONS)
        .groupBy("path", "periodo")
        .agg(
            *alias_expressions(
                stored_rows="count(*)",
                distinct_rows="count(DISTINCT row_no)",
                weight=total(),
            )
        )
    )


def release_to_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Stage and load the downloaded release tree, and build the indicator tables.

    A failing step raises, so later steps do not run. Each step skips work an earlier run completed.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _published_warehouse(spark, output_dir, database)
    inbox_dir = f"{warehouse.root}/inbox_files"
    run_concurrently(
        spark,
        [
            lambda: staging.stage(
                data.tree("release_files"), inbox_dir, warehouse.root
            ),
            lambda: loading.import_table(
                warehouse, DICTIONARY, data.table("geo_dictionary")
            ),
        ],
    )
    loading.ingest(warehouse, list_folder(spark, inbox_dir), [DWELLINGS, PERSONS])
    return warehouse.headline()


def _import_stored_persons(data: DataFolder, output_dir: str | None) -> Warehouse:
    warehouse = _open_warehouse(data.spark, output_dir)
    if data.has_table("geo_dictionary"):
        loading.import_table(warehouse, DICTIONARY, data.table("geo_dictionary"))
    loading.import_table(warehouse, PERSONS, data.table("persons"))
    return warehouse


def refresh_indicators_from_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new and late-arriving person files to the table and return the affected indicators."""
    data = DataFolder(spark, data_dir)
    warehouse = _import_stored_persons(data, output_dir)
    loading.ingest(warehouse, data.tree("inbox_files"), [PERSONS])
    keys = list(PERIOD_AND_AREA)
    ingested_partitions = [
        (load_id,) for load_id in warehouse.ledger.numbers(PERSONS.folder)
    ]
    return (
        with_indicator_keys(warehouse.persons.read(ingested_partitions))
        .groupBy(*keys)
        .agg(*alias_expressions(new_rows="count(*)"))
        .join(warehouse.headline(), keys)
        .withColumn("stored_rows", expr("sample_rows - new_rows"))
        .selectExpr(*keys, "stored_rows", "new_rows", *LABOUR_AND_POVERTY.measures)
    )


def replace_redelivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace person files with their corrected versions and return row counts before and after."""
    data = DataFolder(spark, data_dir)
    warehouse = _import_stored_persons(data, output_dir)
    inbox = data.tree("inbox_files")

    def select_file_totals(*columns: str) -> DataFrame:
        totals = warehouse.file_totals().filter(col("dataset") == PERSONS.folder)
        return totals.selectExpr("source_file", *columns)

    totals_before = checkpoint(select_file_totals("stored_rows AS rows_before"))
    loading.ingest(warehouse, inbox, [PERSONS], replace_imported=True)
    totals_after = select_file_totals(
        "stored_rows AS rows_after", "weight AS weight_after"
    )
    merged_files = (
        warehouse.files()
        .filter("status = 'ok'")
        .join(list_inbox_files(inbox, PERSONS), list(FILE_VERSION), "left_semi")
        .select(base_name("path").alias("source_file"), "status")
    )
    return (
        totals_before.join(totals_after, "source_file", "full")
        .join(merged_files, "source_file", "full")
        .selectExpr(
            "source_file",
            """CASE WHEN status IS NULL THEN 'kept'
                    WHEN rows_before IS NULL THEN 'added'
                    ELSE 'replaced' END AS action""",
            *(
                f"coalesce({name}, 0) AS {name}"
                for name in ("rows_before", "rows_after", "weight_after")
            ),
        )
    )


def merge_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inboxes: Sequence[DataFrame] = (),
) -> DataFrame:
    """Upsert new, repaired and corrected files of all three datasets into the stored tables.

    A readable file replaces all stored rows with the same source file name; an unreadable file
    replaces nothing. `inboxes` are inbox snapshots to load in order, defaulting to the data
    folder's inbox. Returns each file's delivery count, latest outcome, and row counts before and
    after.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _open_warehouse(spark, output_dir)
    inboxes = inboxes or [data.inbox()]
    for dataset in (DWELLINGS, PERSONS):
        loading.import_table(warehouse, dataset, data.table(dataset.table), inboxes[0])

    def get_row_counts(alias: str) -> DataFrame:
        path = "concat(dataset, '/', source_file) AS path"
        return warehouse.file_totals().selectExpr(path, f"stored_rows AS {alias}")

    counts_before = checkpoint(get_row_counts("rows_before"))
    for inbox in inboxes:
        loading.ingest(warehouse, inbox, replace_imported=True)
    latest_exprs = {
        name: f"max_by({name}, loaded_at)" for name in ("outcome", "rejected")
    }
    return (
        warehouse.ledger.read()
        .groupBy("path", "dataset")
        .agg(*alias_expressions(deliveries="int(count(*))", **latest_exprs))
        .join(counts_before, "path", "left")
        .join(get_row_counts("rows_after"), "path", "left")
        .fillna(0, ["rows_before", "rows_after"])
    )


def load_added_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    questions: Sequence[str] = ("zona", "dominio", "observaciones"),
) -> DataFrame:
    """Evolve the persons schema with a string column per new question, then append pending files.

    The new columns are not passed to the loader, which populates whatever columns the table has.
    """
    data = DataFolder(spark, data_dir)
    warehouse = _import_stored_persons(data, output_dir)
    warehouse.add_columns(PERSONS, fields(STRING, *questions))
    loading.ingest(warehouse, data.tree("inbox_files"), [PERSONS])
    is_new = (col("load_id") > IMPORT_LOAD).alias("is_new")
    persons = warehouse.persons.read()
    return persons.select(
        "source_file", "row_no", is_new, "periodo", "condact", *questions
    )


def inbox_to_household_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pending person files and join their household profiles to yearly inequality metrics."""
    warehouse = _open_warehouse(spark, output_dir)
    loading.ingest(
        warehouse, DataFolder(spark, data_dir).tree("inbox_files"), [PERSONS]
    )
    yearly_inequality = incomes.income_inequality(spark, warehouse.root).selectExpr(
        "anio", "mean_income AS year_mean_income", "gini AS year_gini"
    )
    profiles = households.household_profiles(spark, warehouse.root)
    # Safe to broadcast: one row per four-digit year, so at most 10,000 rows.
    join_condition = expr("int(left(periodo, 4)) = anio")
    return profiles.join(broadcast(yearly_inequality), join_condition, "left").drop(
        "anio"
    )

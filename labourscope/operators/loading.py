"""Exactly-once ingestion of each inbox file version: prepare, store, then commit."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_csv

from labourscope.functions.text import base_name
from labourscope.functions.weighted import alias_expressions
from labourscope.operators.keys import PERIOD, with_period
from labourscope.operators.redelivery import find_superseded_files, remove_outdated
from labourscope.operators.typed_rows import (
    ACCEPTED,
    REJECTED,
    read_typed_rows,
    list_inbox_files,
)
from labourscope.operators.warehouse import IMPORT_LOAD, ISOLATED_LOAD, Warehouse
from labourscope.schemas import (
    DATASETS,
    DICTIONARY,
    DWELLINGS,
    PERSONS,
    PROVENANCE,
    Dataset,
)
from labourscope.sources.csv_files import WRITE_OPTIONS
from labourscope.sources.loaded_tables import fill_sentinels
from labourscope.sources.tables import Partition
from labourscope.sources.trees import FILE_VERSION, copy_files, write_tree
from labourscope.sources.workspace import run_concurrently, write_table

log = logging.getLogger(__name__)

LEDGER_COLUMNS = ("path", "dataset", "outcome", "rows_read", "accepted", "rejected")

REJECTS_PER_PART = 10_000

_COUNTS = {
    "rows_read": "count(row_no)",
    "accepted": f"count_if({ACCEPTED})",
    "rejected": f"count_if({REJECTED})",
}
_OUTCOME = "IF(status != 'ok', 'failed', IF(rejected > 0, 'partial', 'loaded'))"
_DELIVERY = (*FILE_VERSION, "dataset", "source_file", "loaded_at", "status")
_PERIODS = "collect_set(IF(accepted > 0, coalesce(100 * anio + periodo_num, -1), NULL))"


class LoadStopped(Exception):
    """Raised when a strict load encounters a rejected row.

    Earlier files are loaded. The file containing the row and all later files remain pending.
    """

    def __init__(self, path: str, row_no: int):
        super().__init__(f"Stopped at row {row_no} of {path}")
        self.path = path
        self.row_no = row_no


@dataclass(frozen=True)
class LoadBatch:
    """The `rows` of one load, their `counts` per file and period, and the `periods` they cover."""

    dataset: Dataset
    load_id: int
    rows: DataFrame
    counts: DataFrame
    periods: set[Partition]


@dataclass(frozen=True)
class FileLoad(LoadBatch):
    """A batch parsed from `files` by `read_typed_rows`, including rejected rows."""

    files: DataFrame
    rejected: int
    failed_files: int


def pending_files(
    warehouse: Warehouse, inbox: DataFrame, *datasets: Dataset
) -> DataFrame:
    """List inbox files that are new, or `redelivered` with a changed size or modification time."""
    files = list_inbox_files(inbox, *datasets)
    if not warehouse.ledger.exists():
        return files.withColumn("redelivered", lit(False))
    loaded_versions_df = warehouse.files().selectExpr(
        "path", "(size, modified_at) AS loaded_version"
    )
    return (
        files.join(loaded_versions_df, "path", "left")
        .filter("NOT loaded_version <=> (size, modified_at)")
        .selectExpr(
            "* EXCEPT (loaded_version)", "loaded_version IS NOT NULL AS redelivered"
        )
    )


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    """Add the period partition columns. Dictionary rows get a null period and weight."""
    if "periodo" in rows.columns:
        return with_period(rows)
    null_period_exprs = (f"int(NULL) AS {name}" for name in PERIOD)
    return rows.selectExpr("*", *null_period_exprs, "double(NULL) AS fexp")


def _write_counts(
    counts_df: DataFrame, scratch_dir: str, dataset: Dataset, **metric_exprs: str
) -> tuple[DataFrame, set[Partition], dict]:
    """Write counts per file and period, observing the periods and metrics in the same pass."""
    observation = Observation()
    observed_df = counts_df.observe(
        observation, *alias_expressions(periods=_PERIODS, **metric_exprs)
    )
    written_df = write_table(observed_df, scratch_dir, f"{dataset.table}_counts")
    metrics = observation.get
    periods = {
        divmod(yyyymm, 100) if yyyymm >= 0 else (None, None)
        for yyyymm in metrics.get("periods", ())
    }
    return written_df, periods, {name: metrics.get(name) or 0 for name in metric_exprs}


def prepare(
    warehouse: Warehouse, files: DataFrame, dataset: Dataset, scratch_dir: str
) -> FileLoad:
    """Parse a dataset's pending files into a staging table using the current target schema."""
    dataset = warehouse.target(dataset)
    now = expr(f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}'")
    provenance_cols = {"loaded_at": now, "source_file": base_name("path")}
    rows = write_table(
        read_typed_rows(files.drop("redelivered"), dataset), scratch_dir, dataset.table
    )
    rows = _with_partition_columns(rows.withColumns(provenance_cols))
    aggregates = alias_expressions(**_COUNTS, weight=f"sum(IF({ACCEPTED}, fexp, NULL))")
    totals = {"rejected": "sum(rejected)", "failed_files": "count_if(status != 'ok')"}
    counts_df = rows.groupBy(*_DELIVERY, *PERIOD).agg(*aggregates)
    counts_df, periods, totals = _write_counts(
        counts_df, scratch_dir, dataset, **totals
    )
    return FileLoad(
        dataset, warehouse.next_load(dataset), rows, counts_df, periods, files, **totals
    )


def write_rejects(rows: DataFrame, dataset: Dataset, folder: str) -> None:
    """Write rejected rows as `;`-delimited CSV, in a folder named after their source file.

    Part file names are derived from the file version and row numbers, so retries are idempotent.
    A partitioned write would have to commit millions of folders one by one.
    """
    columns = [*dataset.schema.names, "row_no", "bad_columns", "overflow_columns"]
    csv_line = to_csv(
        expr(f"struct(`{'`, `'.join(columns)}`)"), {"sep": ";", **WRITE_OPTIONS}
    )
    version_hash_sql = f"left(sha2(concat_ws('/', {', '.join(FILE_VERSION)}), 256), 8)"
    part_path_sql = f"""format_string('%s/rejected-%s-%06d.csv',
        substring_index(path, '/', -1), {version_hash_sql}, row_no DIV {REJECTS_PER_PART})"""
    sorted_lines_sql = "sort_array(collect_list((row_no, line))).line"
    part_files_df = (
        rows.filter(REJECTED)
        .select(expr(f"{part_path_sql} AS path"), "row_no", csv_line.alias("line"))
        .groupBy("path")
        .agg(
            *alias_expressions(
                content=f"binary(concat_ws(chr(10), '{';'.join(columns)}', {sorted_lines_sql}, ''))"
            )
        )
    )
    write_tree(part_files_df, folder)


def _split_by_load_id(
    rows: DataFrame, load_id: int, set_apart: DataFrame | None
) -> dict[int, DataFrame]:
    """Split rows by load ID, routing each `source_file` in `set_apart` to `ISOLATED_LOAD`."""
    if set_apart is None:
        return {load_id: rows}
    return {
        load_id: rows.join(set_apart, "source_file", "left_anti"),
        ISOLATED_LOAD: rows.join(set_apart, "source_file", "left_semi"),
    }


def _store_rows(
    warehouse: Warehouse,
    new: LoadBatch,
    replaced_loads: range,
    set_apart: DataFrame | None = None,
) -> None:
    """Overwrite a load's partitions with the batch and refresh the affected indicators."""
    dataset = new.dataset
    table = warehouse.table_of(new.dataset)
    counts_by_load = _split_by_load_id(
        new.counts.filter("accepted > 0"), new.load_id, set_apart
    )
    write_tasks = []
    for load_id, rows in _split_by_load_id(new.rows, new.load_id, set_apart).items():
        output_df = rows.hint("rebalance", *table.partition_by[1:])
        if warehouse.sentinels:
            output_df = fill_sentinels(output_df, dataset)
        write_tasks += [
            partial(table.overwrite, output_df, load_id),
            partial(
                warehouse.contents.overwrite,
                counts_by_load[load_id],
                dataset.folder,
                load_id,
            ),
        ]
    stale_partitions = set()
    if replaced_loads and warehouse.contents.exists(dataset.folder):
        readable_files_df = new.counts.filter("status = 'ok'").select("source_file")
        superseded = find_superseded_files(
            warehouse, dataset, readable_files_df, replaced_loads
        )
        if stale_partitions := superseded.affected:
            write_tasks.append(partial(remove_outdated, warehouse, dataset, superseded))
    new_partitions = {
        (load_id, *period) for load_id in counts_by_load for period in new.periods
    }
    unfinished_partitions = warehouse.begin(
        dataset, new.load_id, new_partitions | stale_partitions
    )

    # Incremental aggregation needs only the new rows. Recomputing periods and updating parish names
    # read the stored tables, so they must run after the writes.
    post_write_tasks = (
        [warehouse.rename_parishes] if dataset.table == DICTIONARY.table else []
    )
    if dataset.table == PERSONS.table:
        periods_to_recompute = {
            partition[1:] for partition in stale_partitions | unfinished_partitions
        }
        refresh = partial(
            warehouse.refresh_indicators, new.rows, new.periods, periods_to_recompute
        )
        (post_write_tasks if periods_to_recompute else write_tasks).append(refresh)
    run_concurrently(warehouse.spark, write_tasks)
    run_concurrently(warehouse.spark, post_write_tasks)


def store(
    warehouse: Warehouse, load: FileLoad, replaced_loads: range = range(0)
) -> None:
    """Write a load's rows, rejects and indicators idempotently.

    Each readable file replaces the rows with the same `source_file` in `replaced_loads`.
    """
    dataset = load.dataset
    accepted_batch = LoadBatch(
        dataset, load.load_id, load.rows.filter(ACCEPTED), load.counts, load.periods
    )
    write_tasks = [partial(_store_rows, warehouse, accepted_batch, replaced_loads)]
    if load.rejected:
        write_tasks.append(
            partial(
                write_rejects, load.rows, dataset, warehouse.rejects_folder(dataset)
            )
        )
    run_concurrently(warehouse.spark, write_tasks)


def commit_load(warehouse: Warehouse, load: FileLoad) -> None:
    """Record the load's files in the ledger atomically, using a single folder rename."""
    entries_df = load.counts.groupBy(*_DELIVERY).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    warehouse.ledger.overwrite_partitions(
        entries_df.selectExpr(
            "*", f"{_OUTCOME} AS outcome", f"{load.load_id} AS load_id"
        )
    )
    warehouse.finish(load.dataset, load.load_id)
    if load.failed_files:
        failed_df = load.counts.filter("status != 'ok'").select("path", "status")
        for path, status in failed_df.toLocalIterator():
            log.warning("Could not load %s: %s", path, status)
    log.info("Finished load %d of %s", load.load_id, load.dataset.table)


def import_table(
    warehouse: Warehouse,
    dataset: Dataset,
    rows: DataFrame,
    inbox: DataFrame | None = None,
) -> None:
    """Import externally loaded rows. This is a no-op once the import has completed.

    Rows whose `source_file` matches a file in `inbox` are stored in an isolated load, so replacing
    them, now or after that file is fixed, does not rewrite all other rows in their periods.
    """
    with warehouse.changing() as scratch_dir:
        if warehouse.is_imported(dataset):
            return
        dataset, source_cols = warehouse.target(dataset), rows.columns
        conformed_df = rows.selectExpr(
            *(
                f"CAST({f'`{field.name}`' if field.name in source_cols else 'NULL'} "
                f"AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in dataset.schema.fields + PROVENANCE
            )
        )
        import_df = _with_partition_columns(conformed_df)
        by_file_and_period = import_df.groupBy("source_file", *PERIOD)
        counts_df, periods, _ = _write_counts(
            by_file_and_period.agg(
                *alias_expressions(accepted="count(*)", weight="sum(fexp)")
            ),
            scratch_dir,
            dataset,
        )
        _clear_isolated_loads(warehouse, dataset)
        set_apart = None
        if inbox is not None:
            inbox_files_df = list_inbox_files(inbox, dataset).select(
                base_name("path").alias("source_file")
            )
            matched_files_df = inbox_files_df.intersect(counts_df.select("source_file"))
            set_apart = write_table(matched_files_df, scratch_dir, "set_apart")
        batch = LoadBatch(dataset, IMPORT_LOAD, import_df, counts_df, periods)
        _store_rows(warehouse, batch, range(0), set_apart)
        warehouse.finish(dataset, IMPORT_LOAD)


def _clear_isolated_loads(warehouse: Warehouse, dataset: Dataset) -> None:
    """Clear an interrupted import's isolated partitions, as a retry may isolate different rows."""
    for table, partition in (
        (warehouse.table_of(dataset), (ISOLATED_LOAD,)),
        (warehouse.contents, (dataset.folder, ISOLATED_LOAD)),
    ):
        if table.exists(*partition):
            table.clear([partition])


def _find_first_reject(
    warehouse: Warehouse, files: DataFrame, dataset: Dataset
) -> LoadStopped | None:
    """Return an error for the first rejected row, if any, writing only that file's rejects."""
    dataset = warehouse.target(dataset)
    rejected_df = read_typed_rows(files, dataset).filter(REJECTED)
    if first_reject := rejected_df.agg(F.min(struct("path", "row_no"))).first()[0]:
        failing_file_df = read_typed_rows(
            files.filter(col("path") == first_reject.path), dataset
        )
        write_rejects(failing_file_df, dataset, warehouse.rejects_folder(dataset))
    return first_reject and LoadStopped(*first_reject)


def _group_independent_loads(loads: Sequence[FileLoad]) -> list[list[FileLoad]]:
    """Split loads into groups that can run concurrently.

    Dictionary and person loads share a group because both write to the parish table.
    """
    dwelling_loads = [load for load in loads if load.dataset.table == DWELLINGS.table]
    return [
        dwelling_loads,
        [load for load in loads if load.dataset.table != DWELLINGS.table],
    ]


def ingest(
    warehouse: Warehouse,
    inbox: DataFrame,
    datasets: Sequence[Dataset] = DATASETS,
    stop_on_error: bool = False,
    replace_imported: bool = False,
    archive_dir: str | None = None,
) -> None:
    """Load each dataset's new and changed files, continuing past unreadable ones.

    A changed file is reprocessed whether it previously loaded or failed. If readable, it replaces
    all rows from its earlier versions. With `replace_imported`, files also replace imported rows
    with the same `source_file`. An unreadable file replaces nothing. Every processed file is copied
    to `archive_dir`, if set, for use by the reports.

    Rejected rows are quarantined. With `stop_on_error`, the first one in path order raises
    `LoadStopped` instead: earlier files are loaded, and the failing file's rejects are written
    for correction.
    """
    with warehouse.changing() as scratch_dir:
        pending_df = pending_files(warehouse, inbox, *datasets)
        redelivered_by_dataset = dict(
            pending_df.groupBy("dataset").agg(F.max("redelivered")).collect()
        )
        prepare_tasks, error = [], None
        for dataset in datasets:
            if not error and (
                dataset.folder in redelivered_by_dataset
                or warehouse.is_unfinished(dataset)
            ):
                files = pending_df.filter(col("dataset") == dataset.folder)
                if stop_on_error and (
                    error := _find_first_reject(warehouse, files, dataset)
                ):
                    files = files.filter(col("path") < error.path)
                prepare_tasks.append(
                    partial(prepare, warehouse, files, dataset, scratch_dir)
                )

        def store_and_commit(loads: Sequence[FileLoad]) -> None:
            min_load_id = ISOLATED_LOAD if replace_imported else IMPORT_LOAD + 1
            for load in loads:
                may_replace = replace_imported or redelivered_by_dataset.get(
                    load.dataset.folder
                )
                store(
                    warehouse,
                    load,
                    range(min_load_id, load.load_id) if may_replace else range(0),
                )
                if archive_dir:
                    copy_files(load.files, archive_dir)
                commit_load(warehouse, load)

        load_groups = _group_independent_loads(
            run_concurrently(warehouse.spark, prepare_tasks)
        )
        run_concurrently(
            warehouse.spark, [partial(store_and_commit, loads) for loads in load_groups]
        )
        if error:
            raise error

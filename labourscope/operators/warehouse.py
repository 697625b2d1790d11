"""Warehouse tables: loaded rows, their indicators, and the file ledger.

Each loader run is a *load* and adds rows only under its own load ID. The ledger is written last.
A load that fails before that is retried with the same ID and overwrites its partial output, so no
rows are lost or duplicated. A load reads and writes only the affected periods.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit
from pyspark.sql.types import StructField, StructType

from labourscope.functions.weighted import alias_expressions
from labourscope.operators import indicator_tables
from labourscope.operators.indicator_tables import PARISH_KEY
from labourscope.operators.indicators import LABOUR, LABOUR_AND_POVERTY, POVERTY
from labourscope.operators.keys import PERIOD, PERIOD_AND_AREA
from labourscope.operators.typed_rows import validate_target_schema
from labourscope.operators.versions import get_latest_records
from labourscope.schemas import (
    BIGINT,
    DATASETS,
    DICTIONARY,
    DOUBLE,
    DWELLINGS,
    INT,
    PERSONS,
    PLACE_NAMES,
    STRING,
    TIMESTAMP,
    Dataset,
    fields,
)
from labourscope.sources import loaded_tables, storage
from labourscope.sources.leases import sole_writer
from labourscope.sources.loaded_tables import LOAD_AND_PERIOD
from labourscope.sources.tables import (
    Partition,
    Table,
    distinct_partitions,
    sql_string_literal,
)
from labourscope.sources.workspace import checkpoint, run_concurrently, scratch_folder

# Load ID for rows imported from an existing table; file loads start at 1.
IMPORT_LOAD = 0
# Load ID under which an import isolates rows from files that are expected to be redelivered.
ISOLATED_LOAD = -1
# Compaction skips loads with at least this many rows.
LARGE_LOAD_ROWS = 100_000_000

INDICATOR_TABLES = ("national_indicators", "parish_indicators", "poverty_indicators")
PUBLISHED_TABLES = (DICTIONARY.table, DWELLINGS.table, PERSONS.table, *INDICATOR_TABLES)

_KEY = fields(INT, *PERIOD_AND_AREA)
_LOAD = fields(STRING, "dataset") + fields(INT, "load_id")
_WEIGHTED_SUMS = [name for name in LABOUR_AND_POVERTY.sums if name != "sample_rows"]


class Warehouse:
    """Manages the tables under one root directory.

    With `sentinels`, nulls in persons and dwellings are stored as -404. The first writer's setting
    is persisted, and writers with a conflicting setting are rejected; None uses the stored setting.
    With a `database`, the tables are registered in the catalog so SQL can query them by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sentinels: bool | None = False,
        database: str | None = None,
    ):
        if database and not database.isidentifier():
            raise ValueError(f"{database!r} is no plain database name")
        self.spark = spark
        self.root = root
        self.sentinels = sentinels
        self.database = database
        self._changed: dict[str, set[Partition]] = defaultdict(set)

        def make_table(name, columns, partition_by, sort_by=()) -> Table:
            return Table(
                spark, f"{root}/{name}", StructType(columns), partition_by, sort_by
            )

        labour_fields = _KEY + fields(DOUBLE, *LABOUR.measures)
        self.national_indicators = make_table(
            "national_indicators", labour_fields, PERIOD, ["area"]
        )
        self.parish_indicators = make_table(
            "parish_indicators",
            fields(STRING, "geo_code", *PLACE_NAMES) + labour_fields,
            PERIOD,
            ["geo_code", "area"],
        )
        self.poverty_indicators = make_table(
            "poverty_indicators",
            _KEY + fields(DOUBLE, *POVERTY.measures),
            PERIOD,
            ["area"],
        )
        # One row per parish, period and area, regardless of the number of loads.
        self.indicator_sums = make_table(
            "indicator_sums",
            fields(STRING, "geo_code")
            + _KEY
            + fields(BIGINT, "sample_rows")
            + fields(DOUBLE, *_WEIGHTED_SUMS),
            PERIOD,
        )
        # One row per file delivery.
        self.ledger = make_table(
            "ledger",
            fields(STRING, "path status outcome")
            + fields(BIGINT, "rows_read accepted rejected size")
            + fields(TIMESTAMP, "modified_at loaded_at")
            + _LOAD,
            ["dataset", "load_id"],
        )
        # Maps each source file to the partitions that contain its rows.
        self.contents = make_table(
            "contents",
            fields(STRING, "source_file")
            + fields(INT, *PERIOD)
            + fields(BIGINT, "accepted")
            + fields(DOUBLE, "weight")
            + _LOAD,
            ["dataset", "load_id"],
        )

    def target(self, dataset: Dataset) -> Dataset:
        """Return the dataset with its table's current schema, including added columns."""
        return loaded_tables.with_stored_schema(self.spark, self.root, dataset)

    def table_of(self, dataset: Dataset) -> Table:
        return loaded_tables.rows_table(self.spark, self.root, dataset)

    @property
    def geo_dictionary(self) -> Table:
        return self.table_of(DICTIONARY)

    @property
    def dwellings(self) -> Table:
        return self.table_of(DWELLINGS)

    @property
    def persons(self) -> Table:
        return self.table_of(PERSONS)

    def rejects_folder(self, dataset: Dataset) -> str:
        return f"{self.root}/rejects/{dataset.folder}"

    def files(self) -> DataFrame:
        """Return the latest ledger entry for each file."""
        return get_latest_records(
            self.ledger.read(), ["path"], self.ledger.schema.names, order=["loaded_at"]
        )

    def file_totals(self) -> DataFrame:
        """Return `stored_rows` and `weight` per `dataset` and `source_file`, from metadata only."""
        per_file = self.contents.read().groupBy("dataset", "source_file")
        return per_file.agg(
            *alias_expressions(stored_rows="sum(accepted)", weight="sum(weight)")
        )

    def headline(self) -> DataFrame:
        """Join `sample_rows` with the stored national and poverty indicators by period and area."""
        join_keys = list(PERIOD_AND_AREA)
        sums = self.indicator_sums.read()
        counts = sums.groupBy(*join_keys).agg(
            *alias_expressions(sample_rows="sum(sample_rows)")
        )
        with_labour = counts.join(self.national_indicators.read(), join_keys)
        return with_labour.join(self.poverty_indicators.read(), join_keys)

    def create(self, resync: bool = False) -> None:
        """Create the database and its six tables if they do not exist.

        With `resync`, also sync existing tables with changes from writers not using this database.
        """
        if self.database:
            location = sql_string_literal(
                storage.qualify_location(self.spark, f"{self.root}/database")
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
            )
            tables = {
                f"{self.database}.{name}": getattr(self, name)
                for name in PUBLISHED_TABLES
            }
            register_tasks = [
                partial(table.register, name, resync) for name, table in tables.items()
            ]
            run_concurrently(self.spark, register_tasks)

    @contextmanager
    def changing(self) -> Iterator[str]:
        """Acquire the writer lease, yield a scratch directory, and publish changes even on failure."""
        with sole_writer(self.spark, self.root), scratch_folder(
            self.spark
        ) as scratch_dir:
            self._agree_on_sentinels()
            self.create()
            try:
                self._finish_compaction()
                yield scratch_dir
            finally:
                changed_partitions, self._changed = self._changed, defaultdict(set)
                for name in changed_partitions if self.database else ():
                    getattr(self, name).announce(
                        f"{self.database}.{name}", changed_partitions[name]
                    )

    def _agree_on_sentinels(self) -> None:
        settings = loaded_tables.read_settings(self.spark, self.root)
        if settings is None:
            settings = {"sentinels": bool(self.sentinels)}
            storage.write_json(
                self.spark, f"{self.root}/{loaded_tables.SETTINGS_FILE}", settings
            )
        if self.sentinels not in (None, settings["sentinels"]):
            raise ValueError(
                f"{self.root} was loaded with sentinels={settings['sentinels']}"
            )
        self.sentinels = settings["sentinels"]

    def progress(self, step: str) -> dict:
        """Return the last saved state of a step that may have been interrupted."""
        return storage.read_json(self.spark, f"{self.root}/progress/{step}.json") or {}

    def note_progress(self, step: str, **state: object) -> None:
        storage.write_json(self.spark, f"{self.root}/progress/{step}.json", state)

    def add_columns(self, dataset: Dataset, columns: Iterable[StructField]) -> None:
        """Add survey columns for later loads to populate; existing rows are not backfilled."""
        with self.changing():
            existing_fields = self.target(dataset).schema.fields
            schema = StructType(
                existing_fields
                + [field for field in columns if field not in existing_fields]
            )
            validate_target_schema(schema)
            location = f"{self.root}/{dataset.table}/{loaded_tables.COLUMNS_FILE}"
            storage.write_json(self.spark, location, schema.jsonValue())
            self.create()

    def next_load(self, dataset: Dataset) -> int:
        """Return the load ID following the dataset's last completed load."""
        return max(self.ledger.numbers(dataset.folder), default=IMPORT_LOAD) + 1

    def is_unfinished(self, dataset: Dataset) -> bool:
        """Return whether a file load was started but never committed to the ledger."""
        load_id = self.next_load(dataset)
        return self.progress(_step_name(dataset, load_id)).get("load_id") == load_id

    def is_imported(self, dataset: Dataset) -> bool:
        return "finished" in self.progress(_step_name(dataset, IMPORT_LOAD))

    def begin(
        self, dataset: Dataset, load_id: int, partitions: set[Partition]
    ) -> set[Partition]:
        """Record the (load, period) partitions to be changed; return those from earlier attempts."""
        step = _step_name(dataset, load_id)
        state = self.progress(step)
        previous_partitions = (
            set(map(tuple, state["partitions"]))
            if state.get("load_id") == load_id
            else set()
        )
        self.note_progress(
            step, load_id=load_id, partitions=list(previous_partitions | partitions)
        )
        self._mark_changed(dataset, previous_partitions | partitions)
        return previous_partitions

    def finish(self, dataset: Dataset, load_id: int) -> None:
        self.note_progress(_step_name(dataset, load_id), finished=load_id)

    def _mark_changed(self, dataset: Dataset, partitions: Iterable[Partition]) -> None:
        partition_depth = len(self.table_of(dataset).partition_by)
        self._changed[dataset.table] |= {
            tuple(partition[:partition_depth]) for partition in partitions
        }

    def refresh_indicators(
        self,
        new_persons: DataFrame,
        incremental_periods: set[Partition],
        recompute_periods: set[Partition],
    ) -> None:
        """Refresh the given periods in `indicator_sums` and the three indicator tables.

        `incremental_periods` only gained rows, so new persons are added to their sums without
        reading stored persons. `recompute_periods` lost rows or may have inconsistent sums, so
        they are recomputed from their stored rows.
        """
        recompute_periods = {
            period for period in recompute_periods if None not in period
        }
        incremental_periods = {
            period for period in incremental_periods if None not in period
        } - recompute_periods
        if not incremental_periods and not recompute_periods:
            return
        persons = new_persons
        if recompute_periods:
            persons = new_persons.filter(
                _period_predicate(incremental_periods)
            ).unionByName(self._persons_in(recompute_periods), allowMissingColumns=True)
        sums = indicator_tables.aggregate_by_parish(persons)
        if incremental_periods and self.indicator_sums.exists():
            combined_sums = sums.unionByName(
                self.indicator_sums.read(incremental_periods)
            )
            sums = LABOUR_AND_POVERTY.merge(combined_sums, *PARISH_KEY)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            len(incremental_periods | recompute_periods),
        )
        sums = checkpoint(sums.repartition(num_partitions, *PERIOD))
        empty_periods = recompute_periods and recompute_periods - distinct_partitions(
            sums, PERIOD
        )
        for name in INDICATOR_TABLES:
            self._changed[name] |= incremental_periods | recompute_periods
        by_period = sums.repartition(num_partitions, *PERIOD)
        tables = [
            (self.indicator_sums, sums),
            (
                self.national_indicators,
                indicator_tables.build_national_table(by_period),
            ),
            (self.parish_indicators, self._parish_table(sums)),
            (self.poverty_indicators, indicator_tables.build_poverty_table(by_period)),
        ]
        write_tasks = [
            partial(table.overwrite_partitions, rows, empty_periods)
            for table, rows in tables
        ]
        run_concurrently(self.spark, write_tasks)

    def _persons_in(self, periods: Collection[Partition]) -> DataFrame:
        content_entries = self.contents.read([(PERSONS.folder,)]).filter(
            _period_predicate(periods)
        )
        rows = self.persons.read(distinct_partitions(content_entries, LOAD_AND_PERIOD))
        return loaded_tables.restore_nulls(rows, PERSONS) if self.sentinels else rows

    def rename_parishes(self) -> None:
        """Sync the place names in the parish table with the dictionary."""
        if self.indicator_sums.exists():
            sums = self.indicator_sums.read()
            self._changed["parish_indicators"] |= distinct_partitions(sums, PERIOD)
            renamed = self._parish_table(sums).hint("rebalance", *PERIOD)
            self.parish_indicators.overwrite_partitions(renamed)

    def _parish_table(self, sums: DataFrame) -> DataFrame:
        return indicator_tables.build_parish_table(sums, self.geo_dictionary.read())

    def compact(self, large_load_rows: int = LARGE_LOAD_ROWS) -> None:
        """Compact each dataset's small completed loads into one new load, partitioned by period.

        Rows are copied before the old partitions are cleared, so concurrent readers may see
        duplicates. After a crash, the next writer resumes compaction. Indicator tables are unchanged.
        """
        with self.changing():
            load_sizes = (
                self.ledger.read().groupBy("dataset", "load_id").sum("accepted")
            )
            small_loads = load_sizes.filter(
                col("sum(accepted)") < large_load_rows
            ).groupBy("dataset")
            load_ids_by_dataset = dict(
                small_loads.agg(collect_list("load_id")).collect()
            )
            for dataset in DATASETS:
                source_load_ids, target_load_id = load_ids_by_dataset.get(
                    dataset.folder, []
                ), self.next_load(dataset)
                if len(source_load_ids) < 2:
                    continue
                if self.is_unfinished(dataset):
                    raise RuntimeError(
                        f"A load of {dataset.table} is unfinished; repeat it first"
                    )
                content_entries = self.contents.read(
                    (dataset.folder, load_id) for load_id in source_load_ids
                )
                partitions = list(distinct_partitions(content_entries, LOAD_AND_PERIOD))
                plan = {
                    "loads": source_load_ids,
                    "into": target_load_id,
                    "partitions": partitions,
                }
                self.note_progress("compaction", table=dataset.table, **plan)
                self._finish_compaction()

    def _finish_compaction(self) -> None:
        if not (plan := self.progress("compaction")):
            return
        dataset = next(
            dataset for dataset in DATASETS if dataset.table == plan["table"]
        )
        table = self.table_of(dataset)
        target_load_id = plan["into"]
        source_partitions = [(load_id,) for load_id in plan["loads"]]
        metadata_partitions = [(dataset.folder, load_id) for load_id in plan["loads"]]
        target_partitions = [
            (target_load_id, *period) for _, *period in plan["partitions"]
        ]
        self._mark_changed(dataset, plan["partitions"] + target_partitions)
        if not self.ledger.exists(dataset.folder, target_load_id):
            table.overwrite(
                table.read(source_partitions).hint(
                    "rebalance", *table.partition_by[1:]
                ),
                target_load_id,
            )
            for metadata_table in (self.contents, self.ledger):
                renumbered = metadata_table.read(metadata_partitions).withColumn(
                    "load_id", lit(target_load_id)
                )
                metadata_table.overwrite_partitions(renumbered.hint("rebalance"))
        table.clear(source_partitions)
        self.contents.clear(metadata_partitions)
        self.ledger.clear(metadata_partitions)
        self.note_progress("compaction")


def _step_name(dataset: Dataset, load_id: int) -> str:
    return f"{dataset.table}_{'import' if load_id == IMPORT_LOAD else 'load'}"


def _period_predicate(periods: Collection[Partition]) -> str:
    """Build a SQL predicate directly on the period columns, with one clause per year."""
    by_year = defaultdict(list)
    for year, period_num in periods:
        by_year[year].append(str(period_num))
    clauses = (
        f"anio = {year} AND periodo_num IN ({', '.join(by_year[year])})"
        for year in by_year
    )
    return " OR ".join(clauses) or "false"

"""Delete rows loaded from superseded versions of redelivered files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from labourscope.functions.weighted import alias_expressions
from labourscope.operators.warehouse import Warehouse
from labourscope.schemas import Dataset
from labourscope.sources.loaded_tables import LOAD_AND_PERIOD
from labourscope.sources.tables import Partition


@dataclass(frozen=True)
class SupersededFiles:
    """Superseded file names and the load and period partitions `affected` by their removal.

    `shared` is the subset of those partitions that also contain other files. `emptied_loads` are
    the loads that contain only superseded files.
    """

    names: DataFrame
    affected: set[Partition]
    shared: set[Partition]
    emptied_loads: set[int]


def find_superseded_files(
    warehouse: Warehouse, dataset: Dataset, file_names_df: DataFrame, load_ids: range
) -> SupersededFiles:
    """Query the contents table for the partitions of these loads that contain each `source_file`."""
    contents_df = warehouse.contents.read([(dataset.folder,)])
    partition_stats = (
        contents_df.filter(col("load_id").between(load_ids.start, load_ids.stop - 1))
        .join(
            file_names_df.distinct().withColumn("goes", lit(True)),
            "source_file",
            "left",
        )
        .groupBy(*LOAD_AND_PERIOD)
        .agg(*alias_expressions(going="count(goes)", files="count(*)"))
        .selectExpr("*", "sum(files - going) OVER (PARTITION BY load_id) AS staying")
        .filter("going > 0")
        .collect()
    )
    shared = {row[:3] for row in partition_stats if row.going < row.files}
    emptied_loads = {row.load_id for row in partition_stats if not row.staying}
    return SupersededFiles(
        file_names_df, {row[:3] for row in partition_stats}, shared, emptied_loads
    )


def remove_outdated(
    warehouse: Warehouse, dataset: Dataset, outdated: SupersededFiles
) -> None:
    """Delete the superseded files' rows, rewriting only the affected partitions.

    The contents table is updated last, so a rerun after a crash can resume the cleanup.
    """
    table = warehouse.table_of(dataset)
    affected, shared = (
        {partition[: len(table.partition_by)] for partition in partitions}
        for partitions in (outdated.affected, outdated.shared)
    )
    if shared:
        remaining_df = table.read(shared).join(
            outdated.names, "source_file", "left_anti"
        )
        table.overwrite_partitions(remaining_df.hint("rebalance", *table.partition_by))
    table.clear(affected - shared)

    load_partitions = {(dataset.folder, load_id) for load_id, *_ in affected}
    contents_df = warehouse.contents.read(load_partitions).join(
        outdated.names, "source_file", "left_anti"
    )
    empty_partitions = [(dataset.folder, load_id) for load_id in outdated.emptied_loads]
    warehouse.contents.overwrite_partitions(contents_df, empty_partitions)

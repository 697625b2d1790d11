"""Streaming jobs over inserted person rows.

No job uses a watermark, because rows can arrive years late and must still be counted. Each returns
its result after processing all available data, and resumes from its checkpoint when rerun with the
same directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, last_day, lit, make_date, when
from pyspark.sql.streaming import DataStreamWriter

from labourscope.functions.periods import is_calendar_month, month_of, year_of
from labourscope.functions.weighted import alias_expressions, total
from labourscope.operators.geography import geo_code
from labourscope.operators.indicator_tables import PARISH_KEY, build_parish_table
from labourscope.operators.indicators import LABOUR, POVERTY, IndicatorSet
from labourscope.operators.keys import PERIOD, PERIOD_AND_AREA, with_indicator_keys
from labourscope.sources.inputs import with_finite_amounts
from labourscope.sources.tables import Table, distinct_partitions
from labourscope.sources.workspace import scratch_folder, write_table
from labourscope.streaming.sources import for_each_batch, run_stream, session_settings

# A row is late if it is loaded more than this many days after its month ended.
LATE_AFTER_DAYS = 90

# Spark keeps one state store per shuffle partition. A cluster sized for the input data has far more
# shuffle partitions than the indicator tables have keys.
DEFAULT_STATE_PARTITIONS = 32

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _running_sums(
    persons: DataFrame, indicators: IndicatorSet, *geo_columns: Column
) -> DataFrame:
    return indicators.summarize(
        with_indicator_keys(with_finite_amounts(persons)),
        *geo_columns,
        *PERIOD_AND_AREA,
    )


def _run_stateful_aggregation(
    writer: DataStreamWriter, table: Table, every: str | None, stores: int | None
) -> DataFrame:
    """Run an aggregation that keeps one state row of sums per key, and return the output table.

    `stores` is the number of state store partitions and is fixed by the first run.
    """
    stores = stores or min(
        table.spark.sparkContext.defaultParallelism, DEFAULT_STATE_PARTITIONS
    )
    state_settings = session_settings(
        table.spark, {"spark.sql.shuffle.partitions": str(stores)}
    )
    run_stream(writer, f"{table.location}_state", every, state_settings)
    return table.read()


def _maintain_by_area(
    persons: DataFrame,
    indicators: IndicatorSet,
    location: str,
    every: str | None,
    stores: int | None,
) -> DataFrame:
    """Stage and swap in the full table (only a few rows per year) after each micro-batch."""
    measures = indicators.finish(_running_sums(persons, indicators), *PERIOD_AND_AREA)
    table = Table(
        persons.sparkSession, location, measures.schema, ["anio"], PERIOD_AND_AREA[1:]
    )

    def overwrite_table(batch_df: DataFrame) -> None:
        table.overwrite_partitions(_repartition_for_table(batch_df, table))

    return _run_stateful_aggregation(
        for_each_batch(measures, overwrite_table).outputMode("complete"),
        table,
        every,
        stores,
    )


def _repartition_for_table(df: DataFrame, table: Table) -> DataFrame:
    return df.repartition(
        table.spark.sparkContext.defaultParallelism, *table.partition_by
    )


def maintain_national_indicators(
    persons: DataFrame, root: str, every: str | None = None, stores: int | None = None
) -> DataFrame:
    """Keep table `national_indicators` equal to the labour indicators of all rows so far."""
    return _maintain_by_area(
        persons, LABOUR, f"{root}/national_indicators", every, stores
    )


def maintain_poverty_indicators(
    persons: DataFrame, root: str, every: str | None = None, stores: int | None = None
) -> DataFrame:
    """Maintain poverty rates over all received rows in the `poverty_indicators` table."""
    return _maintain_by_area(
        persons, POVERTY, f"{root}/poverty_indicators", every, stores
    )


def maintain_parish_indicators(
    persons: DataFrame,
    dictionary: DataFrame,
    root: str,
    every: str | None = None,
    stores: int | None = None,
) -> DataFrame:
    """Maintain the `parish_indicators` table, with place names, over all received rows.

    Each micro-batch upserts the totals of changed parishes, rewriting only their period partitions.
    """
    sums = _running_sums(persons, LABOUR, geo_code())
    schema = build_parish_table(sums, dictionary).schema
    location = f"{root}/parish_indicators"
    table = Table(persons.sparkSession, location, schema, PERIOD, ["geo_code", "area"])

    def upsert_batch(updates: DataFrame) -> None:
        with scratch_folder(table.spark) as scratch_dir:
            updates = write_table(updates, scratch_dir, "changed")
            existing = table.read(distinct_partitions(updates, PERIOD))
            unchanged = existing.join(
                updates, _parish_join_condition(existing, updates), "left_anti"
            )
            merged = build_parish_table(updates, dictionary).unionByName(unchanged)
            table.overwrite_partitions(_repartition_for_table(merged, table))

    return _run_stateful_aggregation(
        for_each_batch(sums, upsert_batch).outputMode("update"), table, every, stores
    )


def _parish_join_condition(left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in PARISH_KEY]


def drop_reloaded_rows(
    persons: DataFrame, root: str, every: str | None = None, stores: int | None = None
) -> DataFrame:
    """Deduplicate by source file and row number, appending first occurrences to `first_arrivals`.

    Returns the table's row count per file. The state holds a key for every row ever seen, so it is
    kept in RocksDB rather than on the heap. `stores` is the number of state store partitions; it
    defaults to the session's shuffle partition count and is fixed by the first run.
    """
    spark = persons.sparkSession
    location = f"{root}/first_arrivals"
    deduplicated = persons.dropDuplicates(["source_file", "row_no"])
    writer = deduplicated.writeStream.format("parquet").option("path", location)
    stores = stores or spark.conf.get("spark.sql.shuffle.partitions")
    settings = _ROCKSDB_STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(stores)}
    run_stream(writer, f"{location}_state", every, session_settings(spark, settings))
    per_file = Table(spark, location, persons.schema).read().groupBy("source_file")
    return per_file.agg(
        *alias_expressions(rows_written="count(*)", last_row_no="max(row_no)")
    )


def _activity_by_file(persons: DataFrame, batch_id: int) -> DataFrame:
    period = col("periodo")
    is_valid_month = is_calendar_month(period) & ~period.startswith("0000")
    month_end = when(
        is_valid_month, last_day(make_date(year_of(period), month_of(period), lit(1)))
    )
    return (
        persons.groupBy(
            col("loaded_at").cast("date").alias("load_day"), "source_file", "periodo"
        )
        .count()
        .withColumn("days_after", datediff("load_day", month_end))
        .groupBy("load_day", "source_file")
        .agg(
            *alias_expressions(
                person_rows="sum(count)",
                late_rows=total(f"days_after > {LATE_AFTER_DAYS}", "count"),
                undated_rows=total("days_after IS NULL", "count"),
                batch_id=f"{batch_id}L",
            )
        )
    )


def monitor_load_activity(
    persons: DataFrame, root: str, every: str | None = None
) -> DataFrame:
    """Return daily counts of loaded rows, files, late rows and rows without a valid month.

    Each micro-batch writes its counts by day and file to its own `load_activity` partition, so the
    query is stateless and a replayed batch overwrites its previous counts.
    """
    spark = persons.sparkSession
    location = f"{root}/load_activity"
    table = Table(spark, location, _activity_by_file(persons, 0).schema, ["batch_id"])
    writer = persons.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.overwrite(
            _activity_by_file(batch_df, batch_id), batch_id
        )
    )
    run_stream(writer, f"{location}_state", every)
    return (
        table.read()
        .groupBy("load_day")
        .agg(
            *alias_expressions(
                person_rows="sum(person_rows)",
                files="count(DISTINCT source_file)",
                late_rows="sum(late_rows)",
                undated_rows="sum(undated_rows)",
            )
        )
    )

"""Deduplication and upserts for record versions created by reloads, retries and corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labourscope.functions.weighted import alias_expressions
from labourscope.operators.geography import deduplicate_parishes
from labourscope.operators.joins import join_lookup
from labourscope.operators.keys import PERIOD, with_period
from labourscope.schemas import PLACE_CODES, PLACE_NAMES
from labourscope.sources.tables import Table, distinct_partitions
from labourscope.sources.workspace import run_concurrently

# Ordering columns for picking the latest record. Together they identify one record version.
RECENCY_ORDER = ("loaded_at", "source_file", "row_no")
# The ID comes first because Spark sorts fastest on a high-cardinality leading key.
PERSON_KEY = ("id_persona", "periodo")
HOUSEHOLD_KEY = ("id_hogar", "periodo")


def get_latest_records(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return `columns` from the latest row per key according to `order`, preserving nulls.

    Uses an aggregation instead of a window so that each task shuffles only one row per key,
    regardless of how many versions the key has.
    """
    value_columns_sql = ", ".join(name for name in columns if name not in keys)
    latest_record = expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order)})) AS winner"
    )
    return rows.groupBy(*keys).agg(latest_record).select(*keys, "winner.*")


def current_persons(persons: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per person and period, excluding null person IDs."""
    return get_latest_records(
        persons.filter("id_persona IS NOT NULL"), PERSON_KEY, columns
    )


def current_dwellings(dwellings: DataFrame, *columns: str) -> DataFrame:
    """Return the latest dwelling record per household and period, excluding null household IDs."""
    return get_latest_records(
        dwellings.filter("id_hogar IS NOT NULL"), HOUSEHOLD_KEY, columns
    )


def _find_new_versions(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the deduplicated record versions that are not yet in `stored`."""
    deduplicated = get_latest_records(rows, RECENCY_ORDER[::-1], rows.columns)
    return deduplicated.join(stored, list(RECENCY_ORDER), "left_anti")


def _merge_keyed_rows(rows: DataFrame, current: Table, met: Table) -> None:
    affected_partitions = distinct_partitions(rows, PERIOD) if met.exists() else [()]
    new_versions = _find_new_versions(
        rows.select(*met.schema.names), met.read(affected_partitions)
    )
    met.append(new_versions.hint("rebalance", *PERIOD))
    version_counts = (
        met.read(affected_partitions)
        .groupBy(*PERSON_KEY)
        .agg(*alias_expressions(versions="count(*)"))
    )
    candidates = rows.unionByName(current.read(affected_partitions).drop("versions"))
    merged = get_latest_records(candidates, PERSON_KEY, candidates.columns).join(
        version_counts, list(PERSON_KEY)
    )
    current.overwrite_partitions(merged.hint("rebalance", *PERIOD))


def upsert_persons(updates: DataFrame, root: str) -> DataFrame:
    """Upsert person rows into the `current_persons` table under `root` and return that table.

    Only the affected period partitions are read and rewritten. `person_versions` tracks every
    version seen, and `unidentified_persons` stores rows with a null `id_persona`. The upsert is
    idempotent, and loads may arrive in any order.
    """
    spark = updates.sparkSession
    rows = with_period(updates.filter("id_persona IS NOT NULL"))
    current_schema = rows.withColumn("versions", expr("0L")).schema
    current_table = Table(spark, f"{root}/current_persons", current_schema, PERIOD)
    versions_schema = rows.select(*PERSON_KEY, *RECENCY_ORDER, *PERIOD).schema
    versions_table = Table(spark, f"{root}/person_versions", versions_schema, PERIOD)
    unidentified_table = Table(spark, f"{root}/unidentified_persons", updates.schema)
    unidentified_rows = _find_new_versions(
        updates.filter("id_persona IS NULL"), unidentified_table.read()
    )
    run_concurrently(
        spark,
        [
            partial(_merge_keyed_rows, rows, current_table, versions_table),
            partial(unidentified_table.append, unidentified_rows),
        ],
    )
    return current_table.read()


def load_history(rows: DataFrame) -> DataFrame:
    """Return the load count, total row count and latest `loaded_at` per `source_file`."""
    loads = rows.groupBy("source_file", "loaded_at").count()
    return loads.groupBy("source_file").agg(
        *alias_expressions(
            loads="count(*)", rows_before="sum(count)", loaded_at="max(loaded_at)"
        )
    )


def deduplicate_loads(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Keep each file's latest load according to `load_history`, deduplicated by `row_no`.

    Duplicates from retries are detected using only the key columns, so full rows are shuffled
    only for those duplicates.
    """
    load_key = ["source_file", "loaded_at"]
    row_key = ["row_no", *load_key]
    latest_loads = join_lookup(rows, history.select(*load_key), load_key, "left_semi")
    duplicate_keys = (
        latest_loads.groupBy(*row_key)
        .agg(*alias_expressions(tries="count(*)"))
        .filter("tries > 1")
    )
    flagged = join_lookup(latest_loads, duplicate_keys, row_key, "left")
    deduplicated = get_latest_records(
        flagged.filter("tries IS NOT NULL"), row_key, rows.columns, order=["loaded_at"]
    )
    return (
        flagged.filter("tries IS NULL")
        .selectExpr(*rows.columns)
        .unionByName(deduplicated)
    )


def merge_dictionary(stored: DataFrame, amendments: DataFrame) -> DataFrame:
    """Upsert the latest name amendments, returning one row per parish with the `action` taken."""
    names_struct = f"struct({', '.join(PLACE_NAMES)})"
    existing = deduplicate_parishes(stored).selectExpr(
        *PLACE_CODES, f"{names_struct} AS old"
    )
    latest_amendments = get_latest_records(
        amendments, PLACE_CODES, PLACE_NAMES, order=["modified_at", "path", "row_no"]
    )
    updates = latest_amendments.selectExpr(*PLACE_CODES, f"{names_struct} AS new")
    return existing.join(updates, list(PLACE_CODES), "full").selectExpr(
        *PLACE_CODES,
        *(f"coalesce(new, old).{name} AS {name}" for name in PLACE_NAMES),
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new != old THEN 'updated'
                ELSE 'unchanged' END AS action""",
    )

"""Expected warehouse tables, computed from person rows in plain Python and SQL."""

from pathlib import Path

from labourscope.operators.warehouse import Warehouse
from labourscope.plans import indicators_sql, shared_sql
from tests.support import builders
from tests.support.compare import assert_same_rows, run_sql

_INPUT_COLUMNS = (
    "periodo area ciudad fexp ingrl ingpc condact secemp rama1 p02 p03 p07 p24".split()
)


def _query_persons(
    sql: str, persons: list[dict], geo_dictionary: list[dict]
) -> list[dict]:
    projected_rows = [
        {name: row.get(name) for name in _INPUT_COLUMNS} for row in persons
    ]
    return run_sql(
        sql,
        persons=builders.arrow_table("persons", projected_rows),
        geo_dictionary=builders.arrow_table("geo_dictionary", geo_dictionary),
    )


def headline(persons: list[dict]) -> list[dict]:
    sql = f"""
        SELECT anio, periodo_num, area, count(*) AS sample_rows,
               {shared_sql.LABOUR_MEASURES}, {shared_sql.POVERTY_MEASURES}
        FROM {shared_sql.KEYED_PERSONS} GROUP BY ALL"""
    return _query_persons(sql, persons, [])


def assert_indicator_tables(
    warehouse: Warehouse, persons: list[dict], geo_dictionary: list[dict]
) -> None:
    """Assert that all three indicator tables match a full recomputation from `persons`."""
    for table, sql in [
        (warehouse.national_indicators, indicators_sql.NATIONAL_INDICATORS),
        (warehouse.parish_indicators, indicators_sql.PARISH_INDICATORS),
        (warehouse.poverty_indicators, indicators_sql.POVERTY_INDICATORS),
    ]:
        assert_same_rows(table.read(), _query_persons(sql, persons, geo_dictionary))


def snapshot_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each data file under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}

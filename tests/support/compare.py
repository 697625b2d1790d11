"""Order-independent row comparison, with a tolerance for floating-point summation order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = """persons dwellings geo_dictionary published_periods poverty_lines
    release_files inbox_files archive_files report_files dictionary_files""".split()


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return result.toArrow().to_pylist() if isinstance(result, DataFrame) else result


def run_sql(sql: str, data_dir: str | None = None, **tables) -> list[dict]:
    """Run DuckDB SQL over a data folder's tables and over the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES if data_dir else ():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists() and name not in tables:
                connection.read_parquet(str(path)).create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    exact = [
        str(value)
        for value in values
        if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in values]
    return (
        exact,
        null_mask,
        [round(value, 4) for value in values if isinstance(value, float)],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert (
            row.keys() == expected_row.keys()
        ), f"columns differ in {row.keys() ^ expected_row.keys()}"
        for name, value in expected_row.items():
            is_close = (
                isinstance(row[name], float)
                and value is not None
                and math.isclose(row[name], value, rel_tol=1e-9, abs_tol=tolerance)
            )
            assert (
                is_close or row[name] == value
            ), f"{name} is {row[name]!r}, not {value!r}, in {row}"

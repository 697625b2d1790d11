"""Compute the published reports: indicators per archived person file, and per file and city.

Archived schemas vary across years, so each file's columns are resolved to variables by alias.
"""

import logging
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, nullif, regexp_extract

from labourscope.functions import cells, cohorts
from labourscope.functions.evaluation import with_columns_evaluated_once
from labourscope.functions.periods import month_name
from labourscope.functions.text import base_name, contains_pattern
from labourscope.operators.indicators import REPORT
from labourscope.schemas import BOOLEAN, DOUBLE, STRING
from labourscope.sources.csv_cells import header_positions, read_columns
from labourscope.sources.csv_files import read_blocks
from labourscope.sources.csv_format import LATIN_1, CsvFormat
from labourscope.sources.workspace import write_table

log = logging.getLogger(__name__)

ARCHIVE_FORMAT = CsvFormat(LATIN_1, separator=None)
REPORT_KEY = ("path", "anio", "periodo", "mes")

# Matches a year and month in a file name, such as `202103` or `2021_03`.
_PERIOD_IN_NAME = "([0-9]{4})[^0-9]?([0-9]{2})"
# Values that mean "does not attend school", besides the code 2.
_NOT_ATTENDING = ("no", "0", "n", "ninguno")


@dataclass(frozen=True)
class ColumnAliases:
    """The accepted header names for a variable, in priority order."""

    names: tuple[str, ...]
    by_prefix: bool = True

    def chosen_name(self) -> str:
        """Build SQL that finds an exact match in `header`, or else the leftmost prefix match."""
        exact_matches = [
            f"IF(array_contains(header, '{name}'), '{name}', NULL)"
            for name in self.names
        ]
        prefix_matches = [
            f"get(filter(header, h -> startswith(h, '{name}')), 0)"
            for name in self.names
        ]
        return f"coalesce({', '.join(exact_matches + prefix_matches if self.by_prefix else exact_matches)})"


COLUMN_ALIASES = {
    "age": ColumnAliases(("p03", "edad")),
    "sex": ColumnAliases(("p02", "sexo")),
    "status": ColumnAliases(("condact", "condact3")),
    "weight": ColumnAliases(("fexp", "peso", "factor_expansion", "peso_2020")),
    "income": ColumnAliases(("ingrl",)),
    "size": ColumnAliases(("p47a",)),
    "registry": ColumnAliases(("p49",)),
    "job": ColumnAliases(("p42",)),
    "city": ColumnAliases(("ciudad", "ciuc")),
    "attendance": ColumnAliases(("p07", "asiste"), by_prefix=False),
    "hours": ColumnAliases(("horas", "p24"), by_prefix=False),
    "industry": ColumnAliases(("rama1", "ramacciu"), by_prefix=False),
    "sector": ColumnAliases(("secemp",), by_prefix=False),
}
RESOLVED_COLUMNS = [f"{variable}_col" for variable in COLUMN_ALIASES]

# File-level columns, included in the grouping key when rows are aggregated.
_FILE_COLUMNS = (*REPORT_KEY, "status", "has_attendance", "has_industry")


def with_file_periods(archive_df: DataFrame) -> DataFrame:
    """Return archived person files with `anio`, `periodo` and `mes` parsed from the file name."""
    file_name = base_name("path")
    year, month = (
        nullif(regexp_extract(file_name, _PERIOD_IN_NAME, group), lit("")).cast("int")
        for group in (1, 2)
    )
    return (
        archive_df.filter("startswith(path, 'persona/') AND endswith(path, '.csv')")
        .filter(contains_pattern(file_name, "persona"))
        .withColumns({"anio": year, "periodo": month, "mes": month_name(month)})
    )


def reportable_files(archive_df: DataFrame) -> DataFrame:
    """Return archived person files whose name contains a valid month."""
    return with_file_periods(archive_df).filter("mes IS NOT NULL")


def with_resolved_columns(files_df: DataFrame) -> DataFrame:
    """Resolve each variable's source column from `header` and flag files `usable` for reports."""

    def all_resolved(*variables: str) -> str:
        return " AND ".join(f"{variable}_col IS NOT NULL" for variable in variables)

    has_required = all_resolved("age", "sex", "status", "weight", "income")
    is_usable = f"{has_required} AND ({all_resolved('sector')} OR {all_resolved('size', 'registry', 'job')})"
    resolved_cols = {
        f"{name}_col": expr(aliases.chosen_name())
        for name, aliases in COLUMN_ALIASES.items()
    }
    return with_columns_evaluated_once(files_df, **resolved_cols).withColumn(
        "usable", expr(is_usable)
    )


def _not_studying(attendance: pa.Array) -> pa.Array:
    answered_no = pc.is_in(pc.utf8_lower(attendance), pa.array(_NOT_ATTENDING))
    return pc.or_kleene(answered_no, pc.equal(cells.to_number(attendance), 2))


# Each variable's questionnaire column name, data type and parser.
_VARIABLES = {
    "age": ("p03", DOUBLE, cells.to_number),
    "sex": ("p02", DOUBLE, cells.to_number),
    "status": ("condact", DOUBLE, cells.to_number),
    "weight": ("fexp", DOUBLE, cells.to_weight),
    "income": ("ingrl", DOUBLE, cells.to_comma_number),
    "size": ("p47a", DOUBLE, cells.to_number),
    "registry": ("p49", DOUBLE, cells.to_number),
    "job": ("p42", DOUBLE, cells.to_number),
    "city": ("ciudad", STRING, cells.to_city),
    "attendance": ("not_studying", BOOLEAN, _not_studying),
    "hours": ("p24", DOUBLE, cells.to_number),
    "industry": ("rama1", DOUBLE, cells.to_number),
    "sector": ("secemp", DOUBLE, cells.to_number),
}


def harmonize(archive_df: DataFrame) -> DataFrame:
    """Read and clean all reportable files into a common schema with questionnaire column names.

    An empty or unusable file yields one row with a null `row_no`. For an unusable file, `status`
    gives the reason.
    """
    blocks_df = with_resolved_columns(
        read_blocks(reportable_files(archive_df), ARCHIVE_FORMAT)
    ).withColumns(
        {
            "status": expr(
                "IF(status = 'ok' AND NOT usable, 'missing_columns', status)"
            ),
            "records": expr("IF(usable, records, NULL)"),
        }
        | {
            f"has_{variable}": expr(f"{variable}_col IS NOT NULL")
            for variable in ("attendance", "industry", "sector")
        }
    )
    column_specs = [_VARIABLES[variable] for variable in COLUMN_ALIASES]
    parsed_df = read_columns(
        blocks_df, header_positions(array(*RESOLVED_COLUMNS)), column_specs
    )
    reported_sector = f"coalesce(secemp - secemp % 1, {cohorts.UNKNOWN_SECTOR})"
    return parsed_df.selectExpr(
        *_FILE_COLUMNS,
        "row_no",
        "p03",
        "p02",
        "condact",
        "fexp",
        "p24",
        "rama1",
        "ciudad",
        f"IF({cohorts.REPORTED_INCOME}, ingrl, NULL) AS ingrl",
        f"IF(has_sector, {reported_sector}, {cohorts.DERIVED_SECTOR}) AS secemp",
        "coalesce(not_studying, false) AS not_studying",
    )


def report_sums(archive_df: DataFrame, by_city: bool) -> DataFrame:
    """Aggregate report sums per file, or per file and city; unusable files also yield a row."""
    return REPORT.summarize(
        harmonize(archive_df), *_FILE_COLUMNS, *(["ciudad"] if by_city else [])
    )


def _compute_measures(sums_df: DataFrame, *keys: str) -> DataFrame:
    """Compute report measures. A missing source column gives null, whereas blank answers give 0."""
    measures_df = REPORT.finish(
        sums_df.filter("status = 'ok'"), *keys, "has_attendance", "has_industry"
    )
    return measures_df.withColumns(
        {
            "nini": expr("IF(has_attendance, nini, NULL)"),
            "manufactura_empleo": expr("IF(has_industry, manufactura_empleo, NULL)"),
        }
    ).drop("has_attendance", "has_industry")


def national_measures(sums_df: DataFrame) -> DataFrame:
    """Return one row per usable file, from file-level or city-level `report_sums`."""
    file_sums_df = (
        REPORT.merge(sums_df, *_FILE_COLUMNS)
        if "ciudad" in sums_df.columns
        else sums_df
    )
    return _compute_measures(file_sums_df, *REPORT_KEY)


def city_measures(sums_df: DataFrame) -> DataFrame:
    """Return one row per usable file and non-null city."""
    return _compute_measures(
        sums_df.filter("ciudad IS NOT NULL"), *REPORT_KEY, "ciudad"
    )


def report_skipped_files(files_df: DataFrame, report_dir: str, table_name: str) -> None:
    """Record files whose `status` is not ok in a table, and log a warning for each."""
    skipped_df = write_table(
        files_df.filter("status != 'ok'").select("path", "status"),
        report_dir,
        table_name,
    )
    for path, status in skipped_df.hint("rebalance").toLocalIterator():
        log.warning("Skipped %s: %s", path, status)

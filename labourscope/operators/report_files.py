"""Export reports as CSV files with display headers, and load those files into tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, expr, lit
from pyspark.sql.types import StructType

from labourscope.functions import cells
from labourscope.functions.evaluation import with_columns_evaluated_once
from labourscope.operators.indicators import REPORT
from labourscope.operators.reports import report_skipped_files
from labourscope.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, fields
from labourscope.sources.csv_cells import header_positions, read_columns
from labourscope.sources.csv_files import csv_writer, read_blocks
from labourscope.sources.csv_format import UTF_8, CsvFormat
from labourscope.sources.tables import Table, distinct_partitions
from labourscope.sources.trees import FILE_VERSION
from labourscope.sources.workspace import checkpoint, run_concurrently

REPORT_FORMAT = CsvFormat(UTF_8, ",", exact_header=True)

# Column names mapped to the headers that report consumers expect.
DISPLAY_HEADERS = {
    "anio": "Año",
    "periodo": "Periodo",
    "mes": "Mes",
    "ciudad": "Ciudad",
    "tpg": "TPG (%)",
    "tpb": "TPB (%)",
    "td": "TD (%)",
    "empleo_total": "Empleo Total (%)",
    "formal": "Formal (%)",
    "informal": "Informal (%)",
    "adecuado": "Adecuado (%)",
    "subempleo": "Subempleo (%)",
    "no_remunerado": "No Remun. (%)",
    "otro_no_pleno": "Otro No Pleno (%)",
    "brecha_adecuado_hm": "Brecha Adecuado H-M (%)",
    "brecha_salarial_hm": "Brecha Salarial H-M (%)",
    "nini": "NiNi (%)",
    "desempleo_juvenil": "Desempleo Juvenil (%)",
    "trabajo_infantil": "Trabajo Infantil (%)",
    "manufactura_empleo": "Manufactura / Empleo (%)",
}


@dataclass(frozen=True)
class ReportKind:
    """A report type's folder, table and string columns, and whether all headers are required."""

    folder: str
    table_name: str
    texts: tuple[str, ...]
    needs_all_headers: bool

    @property
    def schema(self) -> StructType:
        key_fields = fields(INT, "anio periodo") + fields(STRING, *self.texts)
        return StructType(key_fields + fields(DOUBLE, *REPORT.measures))

    def table(self, spark: SparkSession, root: str) -> Table:
        columns = fields(STRING, "path") + fields(BIGINT, "row_no") + self.schema.fields
        lineage = (
            fields(BIGINT, "size")
            + fields(TIMESTAMP, "modified_at")
            + fields(INT, "load_id")
        )
        return Table(
            spark,
            f"{root}/{self.table_name}",
            StructType(columns + lineage),
            ["load_id"],
        )


NATIONAL = ReportKind("nacional", "national_reports", ("mes",), needs_all_headers=True)
CITY = ReportKind("ciudad", "city_reports", ("mes", "ciudad"), needs_all_headers=False)


def export_report(report: DataFrame, kind: ReportKind, root: str) -> None:
    """Overwrite the report folder under `root` with comma-separated files, each with a header."""
    col_names = kind.schema.names
    export_df = report.selectExpr(*col_names).toDF(
        *(DISPLAY_HEADERS[name] for name in col_names)
    )
    csv_writer(export_df, ",").mode("overwrite").save(f"{root}/{kind.folder}")


def read_reports(files_df: DataFrame, kind: ReportKind) -> DataFrame:
    """Read one typed row per record. A skipped file yields one `status` row with a null `row_no`."""
    col_names = kind.schema.names
    positions = header_positions([DISPLAY_HEADERS[name] for name in col_names])
    blocks_df = read_blocks(files_df, REPORT_FORMAT)
    if kind.needs_all_headers:
        blocks_df = with_columns_evaluated_once(
            blocks_df, complete=array_min(positions) >= 0
        ).withColumns(
            {
                "status": expr(
                    "IF(status = 'ok' AND NOT complete, 'missing_columns', status)"
                ),
                "records": expr("IF(complete, records, NULL)"),
            }
        )
    parsers = {INT: cells.to_count, STRING: cells.present, DOUBLE: cells.to_number}
    column_specs = [
        (field.name, field.dataType, parsers[field.dataType]) for field in kind.schema
    ]
    return read_columns(blocks_df, positions, column_specs)


def load_reports(
    listing_df: DataFrame, kind: ReportKind, root: str, replace: bool = False
) -> DataFrame:
    """Load report files into their table under `root` and return it; `replace` overwrites it.

    Files already loaded with the same size and modification time are not read again. A changed
    file replaces its earlier rows, unless it has to be skipped.
    """
    spark = listing_df.sparkSession
    table = kind.table(spark, root)
    files_df = listing_df.filter(col("path").startswith(f"{kind.folder}/"))
    load_ids = table.numbers()
    is_incremental = bool(load_ids) and not replace
    if is_incremental:
        files_df = files_df.join(
            table.read().filter("row_no = 1"), list(FILE_VERSION), "left_anti"
        )
    parsed_df = checkpoint(read_reports(files_df, kind))
    parsed_df = parsed_df.withColumn(
        "load_id", lit(max(load_ids) + 1 if is_incremental else 1)
    )
    records_df = parsed_df.filter("row_no IS NOT NULL")

    def write_records() -> None:
        if load_ids and replace:
            table.rewrite({(load_id,) for load_id in load_ids}, records_df)
        else:
            table.overwrite_partitions(records_df)
        if is_incremental:
            _drop_earlier_versions(
                table, parsed_df.filter("status = 'ok' AND row_no IS NULL")
            )

    skipped_table = f"skipped_{kind.table_name}"
    run_concurrently(
        spark,
        [write_records, lambda: report_skipped_files(parsed_df, root, skipped_table)],
    )
    return table.read().select("path", "row_no", *kind.schema.names)


def _drop_earlier_versions(table: Table, empty_files_df: DataFrame) -> None:
    """Keep only the latest load of each path. This also removes stale rows left by a crash."""
    version_key = ["path", "load_id"]
    existing_df = table.read().filter("row_no = 1").select(*version_key)
    latest_load_id = expr("max(load_id) OVER (PARTITION BY path)")
    versions_df = existing_df.union(empty_files_df.select(*version_key)).withColumn(
        "newest", latest_load_id
    )
    outdated_df = checkpoint(versions_df.filter("load_id < newest"))
    if partitions := distinct_partitions(outdated_df, ["load_id"]):
        table.rewrite(
            partitions,
            table.read(partitions).join(outdated_df, version_key, "left_anti"),
        )

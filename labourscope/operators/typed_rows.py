"""Parse inbox CSV files into typed rows, annotated with any rejection reasons."""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, substring_index, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labourscope.functions import cells
from labourscope.functions.periods import is_area, is_period
from labourscope.schemas import (
    BIGINT,
    DICTIONARY,
    DOUBLE,
    DWELLINGS,
    IDENTIFIER,
    INT,
    PERSONS,
    STRING,
    Dataset,
    fields,
)
from labourscope.sources.csv_cells import Cells, header_positions, read_rows
from labourscope.sources.csv_files import read_blocks
from labourscope.sources.csv_format import UTF_8, CsvFormat

INBOX_FORMAT = CsvFormat(UTF_8, ";")

# Filter predicates for the output of `read_typed_rows`.
ACCEPTED = "row_no IS NOT NULL AND bad_columns = '' AND overflow_columns = ''"
REJECTED = "row_no IS NOT NULL AND (bad_columns != '' OR overflow_columns != '')"

# Survey columns cannot use these names. The loader uses them internally, except `extra`, which
# marks a catch-all table for data that matches no column.
RESERVED_NAMES = (
    """extra path size modified_at content location dataset redelivered status
    separator header records record_count records_before widest decoded ends_open quoted positions
    first_row data_rows start end piece mark_length inside opens stays_open record_end swaps
    open_after all_valid never_closes row_no bad_columns overflow_columns source_file loaded_at
    load_id anio periodo_num geo_code""".split()
)

# Dictionary text is kept as is, blank person text becomes null, and dwelling text is also trimmed.
_TEXT_RULES = {
    DICTIONARY.folder: cells.present,
    PERSONS.folder: cells.to_text,
    DWELLINGS.folder: cells.to_stripped_text,
}

# Person rows need valid keys for the indicator tables; other datasets only have not-null checks.
_REQUIRED = {
    DICTIONARY.folder: dict.fromkeys(DICTIONARY.schema.names, isnotnull),
    PERSONS.folder: {"area": is_area, "ciudad": isnotnull, "periodo": is_period},
    DWELLINGS.folder: {"periodo": isnotnull},
}


def list_inbox_files(inbox_df: DataFrame, *datasets: Dataset) -> DataFrame:
    """List the `.csv` files directly under each dataset's folder, with that folder as `dataset`."""
    folder_pattern = "|".join(dataset.folder for dataset in datasets)
    return inbox_df.where(
        col("path").rlike(rf"\A(?:{folder_pattern})/[^/]*\.csv\z")
    ).withColumn("dataset", substring_index("path", "/", 1))


def validate_target_schema(schema: StructType) -> None:
    """Raise `ValueError` for reserved, invalid or duplicate column names, or unsupported types."""
    for field in schema:
        name = field.name
        if name in RESERVED_NAMES or not name.isidentifier() or name != name.lower():
            raise ValueError(f"A survey column cannot be named {name!r}")
        if schema.names.count(name) > 1:
            raise ValueError(f"There is a column {name} of another type already")
        if field.dataType not in (STRING, INT, BIGINT, IDENTIFIER, DOUBLE):
            raise ValueError(
                f"Column {name} cannot be read as {field.dataType.simpleString()}"
            )


def _cast_columns(
    schema: pa.Schema, text_rule: cells.CellParser, written: Cells
) -> list[pa.Array]:
    """Cast raw cells to the schema and append a column naming each row's integer overflows."""
    columns, overflow_masks = [], {}
    for field, column in zip(schema, written):
        if pa.types.is_string(field.type):
            parser = cells.to_city if field.name == "ciudad" else text_rule
        elif pa.types.is_floating(field.type):
            parser = cells.to_amount
        else:
            parser = partial(cells.to_integer, data_type=field.type)
            is_overflow = cells.overflows(column.dictionary, field.type)
            if is_overflow.true_count:
                overflow_masks[field.name] = is_overflow.take(column.indices).fill_null(
                    False
                )
        columns.append(cells.apply_rule(parser, column))
    overflow_names = [
        pc.if_else(overflow_masks[name], f"{name},", "")
        for name in sorted(overflow_masks)
    ]
    joined_names = pc.binary_join_element_wise(
        pa.repeat("", len(written[0])), *overflow_names, ""
    )
    return [*columns, pc.utf8_rtrim(joined_names, ",")]


def read_typed_rows(files_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Read one row per record, with file metadata, `status`, `row_no` and the dataset's columns.

    Headers match case-insensitively in any order; missing columns are null and extras are dropped.
    `bad_columns` and `overflow_columns` list the columns that failed validation, and are empty for
    valid rows. An unreadable or empty file yields one row with a null `row_no`.
    """
    validate_target_schema(dataset.schema)
    parsed_df = read_rows(
        read_blocks(files_df, INBOX_FORMAT),
        header_positions(dataset.schema.names),
        dataset.schema.fields + fields(STRING, "overflow_columns"),
        partial(
            _cast_columns, to_arrow_schema(dataset.schema), _TEXT_RULES[dataset.folder]
        ),
    )
    invalid_cols = [
        when(is_valid(col(name)), None).otherwise(name)
        for name, is_valid in sorted(_REQUIRED[dataset.folder].items())
    ]
    return parsed_df.withColumn("bad_columns", concat_ws(",", *invalid_cols))

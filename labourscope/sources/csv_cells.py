"""Parse blocks of CSV records into columns of cells, using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from labourscope.functions import csv_text
from labourscope.functions.cells import CellParser, apply_rule
from labourscope.functions.text import string_array_literal
from labourscope.schemas import BIGINT, fields

# Limit the batch size: Arrow's allocator retains several times the memory needed for parsing.
_RECORDS_AT_ONCE = 5_000
_BYTES_AT_ONCE = 4 << 20
# Spark sends 10,000 rows per batch to Python, so rows must be small to keep batches small.
_ROW_BYTES = 512
_BLOCK_COLUMNS = ("separator", "header", "data_rows", "first_row", "records")

Cells = list[pa.DictionaryArray]


def header_positions(names: Column | Sequence[str]) -> Column:
    """Return the zero-based index of each name's first occurrence in `header`, or -1 if absent."""
    names = names if isinstance(names, Column) else string_array_literal(names)
    return transform(names, lambda name: zeroifnull(array_position("header", name)) - 1)


def map_cells(
    blocks: DataFrame,
    positions: Column,
    schema: StructType,
    map_batch: Callable[[pa.RecordBatch, Cells], Sequence[pa.Array]],
) -> DataFrame:
    """Apply `map_batch` to each batch of blocks and its parsed cells, one array per position.

    Missing cells are null. `map_batch` must return columns that match `schema`.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _batch_by_separator(batch):
                yield pa.record_batch(
                    list(map_batch(chunk, _cut(chunk))), schema=arrow_schema
                )
            pa.default_memory_pool().release_unused()

    separator = col("separator")
    quoted = transform(
        "records", lambda record: csv_text.split_quoted_cells(record, separator)
    )
    # Positions repeat on every row after the split; as bigints they would be larger than the records.
    small_blocks = _split_blocks(
        blocks.withColumn("positions", positions.cast("array<int>")).drop("header")
    )
    # For records that Spark has already parsed, send only the cells to Python.
    unparsed = zip_with(
        "records", "quoted", lambda record, cells: when(cells.isNull(), record)
    )
    input_df = small_blocks.withColumn("quoted", quoted).withColumn("records", unparsed)
    return input_df.mapInArrow(process_batches, schema)


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Split blocks to about `_ROW_BYTES` each, or to a single record if that is larger."""
    step = f"int({_ROW_BYTES}L * size(records) DIV (octet_length(concat_ws(' ', records)) + 1)) + 1"
    return blocks.selectExpr("*", f"greatest({step}, 1) AS step").selectExpr(
        "* EXCEPT (first_row, records, step)",
        """inline(transform(sequence(0, greatest(size(records) - 1, 0), step),
            at -> (first_row + at AS first_row, slice(records, at + 1, step) AS records)))""",
    )


def _batch_by_separator(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches of blocks that share a separator."""
    record_counts = pc.list_value_length(blocks["records"]).fill_null(0).to_numpy()
    batch_ids = record_counts.cumsum() // _RECORDS_AT_ONCE
    _, starts, lengths = np.unique(batch_ids, return_index=True, return_counts=True)
    for start, length in zip(starts, lengths):
        for batch in _split_oversized_batch(blocks.slice(start, length)):
            separators = batch["separator"].fill_null("")
            yield from (
                batch.filter(pc.equal(separators, sep)) for sep in separators.unique()
            )


def _split_oversized_batch(blocks: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Halve a batch recursively until each slice fits in `_BYTES_AT_ONCE` or is a single block."""
    if len(blocks) == 1 or blocks.nbytes <= _BYTES_AT_ONCE:
        yield blocks
    else:
        yield from _split_oversized_batch(blocks[: len(blocks) // 2])
        yield from _split_oversized_batch(blocks[len(blocks) // 2 :])


def _cut(blocks: pa.RecordBatch) -> Cells:
    unquoted = pc.split_pattern(
        blocks["records"].flatten(), blocks["separator"][0].as_py() or ","
    )
    records = pc.coalesce(blocks["quoted"].flatten().cast(unquoted.type), unquoted)
    cell_counts = pc.list_value_length(records).fill_null(0).to_numpy()
    offsets = cell_counts.cumsum() - cell_counts
    cells = records.flatten()
    block_indices = pc.list_parent_indices(blocks["records"]).to_numpy()
    positions = blocks["positions"].flatten().to_numpy().reshape(len(blocks), -1)
    return [
        cells.take(
            pa.array(offsets + idx, mask=(idx < 0) | (idx >= cell_counts))
        ).dictionary_encode()
        for idx in (position[block_indices] for position in positions.T)
    ]


def read_rows(
    blocks: DataFrame,
    positions: Column,
    columns: Sequence[StructField],
    convert: Callable[[Cells], Sequence[pa.Array]],
) -> DataFrame:
    """Return one row per data record: file metadata, a one-based `row_no` and converted `columns`.

    A file with no records produces a single row with a null `row_no`.
    """
    file_fields = [field for field in blocks.schema if field.name not in _BLOCK_COLUMNS]
    names = [field.name for field in file_fields]

    def build_rows(batch: pa.RecordBatch, cells: Cells) -> list[pa.Array]:
        block_indices = pc.list_parent_indices(batch["records"]).to_numpy()
        row_offsets = np.arange(len(block_indices)) - np.searchsorted(
            block_indices, block_indices
        )
        row_no = pc.add(batch["first_row"].take(block_indices), row_offsets)
        return [
            *batch.select(names).take(block_indices).columns,
            row_no,
            *convert(cells),
        ]

    placeholder_columns = {
        "first_row": expr("IF(records IS NULL, NULL, first_row)"),
        "records": expr("coalesce(records, array(NULL))"),
    }
    schema = StructType([*file_fields, *fields(BIGINT, "row_no"), *columns])
    return map_cells(
        blocks.withColumns(placeholder_columns), positions, schema, build_rows
    )


def read_columns(
    blocks: DataFrame,
    positions: Column,
    columns: Sequence[tuple[str, DataType, CellParser]],
) -> DataFrame:
    """Call `read_rows` using a (name, type, parser) specification for each position."""
    parsers = [parser for _, _, parser in columns]
    schema = [StructField(name, data_type) for name, data_type, _ in columns]
    return read_rows(
        blocks, positions, schema, lambda cells: list(map(apply_rule, parsers, cells))
    )

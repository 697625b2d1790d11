"""Split CSV files that are too large for one task into record-aligned parts.

A line break ends a record only outside quotes, and a task that starts mid-file does not know the
quote state. Each line-aligned *split* is therefore scanned for both starting states. Combining the
results in order, one small row per split, resolves the actual state and where *parts* can begin.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    decode,
    expr,
    lit,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from labourscope.functions import csv_text
from labourscope.functions.evaluation import with_columns_evaluated_once
from labourscope.sources import storage
from labourscope.sources.csv_format import LATIN_1, CsvFormat, scan_records
from labourscope.sources.trees import CONTENT, repartition_by_size, flat_map, is_packed
from labourscope.sources.workspace import checkpoint

PIECE_BYTES = 16 << 20

_EMPTY_LINES = (b"\n", b"\r\n")
_FINDINGS = ("decoded", "header", "record_count", "widest", "ends_open")
_FILE = "OVER (PARTITION BY path)"
_IN_ORDER = "OVER (PARTITION BY path ORDER BY start)"


def split_by_size(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the files to read whole and the files to read in parts (None if there are none).

    A file in a packed tree is a single Parquet value, so it can only be read whole.
    """
    is_large = col("size") > PIECE_BYTES
    if is_packed(files) or files.filter(is_large).isEmpty():
        return files, None
    return files.filter(~is_large), files.filter(is_large)


def _next_line_offset(source: NativeFile, offset: int) -> int:
    """Return the byte offset of the first line that starts at or after `offset`."""
    offset -= 1
    while chunk := source.read_at(1 << 16, offset):
        if b"\n" in chunk:
            return offset + chunk.index(b"\n") + 1
        offset += len(chunk)
    return offset


def _read_range(whole_lines: bool, row: dict) -> Iterator[dict]:
    start, end = row["start"], row["end"]
    with storage.open_file(row["location"]) as source:
        if whole_lines:
            start, end = start and _next_line_offset(source, start), _next_line_offset(
                source, end
            )
        if start < end:
            bom_length = row.get("mark_length", 0) if start == 0 else 0
            # Replace the byte order mark with newlines to preserve byte offsets.
            content = b"\n" * bom_length + source.read_at(
                end - start - bom_length, start + bom_length
            )
            yield {**row, "start": start, "end": end, "content": content}


def _with_content(ranges: DataFrame, whole_lines: bool = False) -> DataFrame:
    """Read each byte range from `start` to `end` into `content`, distributed across tasks.

    With `whole_lines`, read the complete lines that start within the range instead.
    """
    repartitioned = repartition_by_size(ranges, "end - start")
    schema = StructType(ranges.schema.fields + CONTENT)
    return flat_map(repartitioned, partial(_read_range, whole_lines), schema)


def _read_first_lines(file: dict) -> Iterator[dict]:
    with io.BufferedReader(storage.open_file(file["location"])) as source:
        # Keep the first line even if it is empty, since a byte order mark is only valid there.
        first_line = source.readline()
        non_empty_lines = (line for line in source if line not in _EMPTY_LINES)
        remaining = csv_text.SNIFFED_LINES - (first_line not in _EMPTY_LINES)
        yield {
            **file,
            "content": b"".join([first_line, *islice(non_empty_lines, remaining)]),
        }


def with_first_lines(files: DataFrame) -> DataFrame:
    """Add a `content` column with the lines needed for sniffing, regardless of their length."""
    return flat_map(files, _read_first_lines, StructType(files.schema.fields + CONTENT))


def _scan_splits(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Scan each split for both starting quote states.

    Return the `scan_records` metadata assuming it starts outside quotes, plus its final quote state
    and the end of its first record assuming it starts inside quotes.
    """
    content = col("content")
    separator = col("separator")
    sniffed_files = with_first_lines(files).select(
        *files.columns,
        form.separator_of(content).alias("separator"),
        form.mark_length(content).alias("mark_length"),
    )
    ranges = checkpoint(sniffed_files).withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {PIECE_BYTES}L))")
    )
    ranges = ranges.withColumn("end", expr(f"least(start + {PIECE_BYTES}, size)"))
    # Latin-1 has one byte per character and encodes quotes and separators the same way as UTF-8.
    # A split with no quote character cannot close a quote, so it needs no second parse.
    text = when(contains(content, lit(b'"')), decode(content, LATIN_1)).otherwise("")
    splits = with_columns_evaluated_once(
        _with_content(ranges, whole_lines=True),
        inside=csv_text.split_records(concat(lit('"'), text), separator),
    )

    def has_open_quote_at(position: int):
        record = try_element_at("inside", lit(position))
        return coalesce(csv_text.has_open_quote(record, separator), lit(False))

    record_end = when(~has_open_quote_at(1), expr("start + length(get(inside, 0)) - 1"))
    splits = splits.withColumns(
        {"stays_open": has_open_quote_at(-1), "record_end": record_end}
    )
    return scan_records(splits.drop("inside"), content, form).selectExpr(
        "* EXCEPT (records)",
        "coalesce(ends_open, false) AS opens",
        "(start, end) AS piece",
    )


def _record_aligned_parts(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Return record-aligned byte ranges with the file-level flags `all_valid` and `never_closes`."""
    # Each split either resets the quote state to a fixed value, preserves it or toggles it.
    toggle_count = f"count_if(opens AND NOT stays_open) {_IN_ORDER}"
    last_reset = (
        f"last(IF(opens = stays_open, int(opens) + swaps, NULL), true) {_IN_ORDER}"
    )
    return (
        _scan_splits(files, form)
        .selectExpr(
            "*", f"{toggle_count} AS swaps", f"bool_and(decoded) {_FILE} AS all_valid"
        )
        .selectExpr("*", f"(coalesce({last_reset}, 0) + swaps) % 2 = 1 AS open_after")
        .selectExpr("*", f"max_by(open_after, start) {_FILE} AS never_closes")
        .withColumn(
            "start", expr(f"IF(lag(open_after) {_IN_ORDER}, record_end, start)")
        )
        .filter("start < size")
        # Everything after an unclosed quote is one record of unbounded size, so skip reading it.
        .withColumn(
            "end",
            expr(f"coalesce(lead(start) {_IN_ORDER}, IF(never_closes, end, size))"),
        )
        .drop("opens", "stays_open", "record_end", "swaps", "open_after")
    )


def scan_parts(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Return one row per part, with its `records_before` count and file-level `scan` metadata.

    A part matches its split unless a boundary falls on a quoted line break; only then is it re-read.
    """
    parts = checkpoint(_record_aligned_parts(files, form))
    realigned = _with_content(parts.filter("piece != (start, end)").drop(*_FINDINGS))
    rescanned = scan_records(realigned, col("content"), form).drop("records")
    file_metadata_exprs = {
        "decoded": "all_valid",
        "ends_open": "never_closes",
        "header": f"min_by(header, IF(header IS NULL, NULL, start)) {_FILE}",
        "widest": f"max(widest) {_FILE}",
        "record_count": f"sum(record_count) {_FILE}",
        "records_before": f"sum(record_count) {_IN_ORDER} - record_count",
    }
    return checkpoint(
        parts.filter("piece = (start, end)")
        .unionByName(rescanned)
        .drop("piece")
        .withColumns({name: expr(sql) for name, sql in file_metadata_exprs.items()})
    )


def with_records(parts: DataFrame, form: CsvFormat) -> DataFrame:
    records = csv_text.split_records(form.text_of(col("content")), col("separator"))
    return with_columns_evaluated_once(_with_content(parts), records=records)

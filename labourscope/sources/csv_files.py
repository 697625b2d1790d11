"""Read CSV files with different layouts in a single scan, and write CSV output.

Spark's CSV source applies one schema by position to every file in a scan, hides invalid bytes and
cannot number records. Here each file's header is a column alongside its records, so the query plan
does not depend on the number of layouts, and one bad file never fails the others.

A file's `status` is the first that applies: `bad_encoding`, `no_separator` (only when sniffing),
`empty`, `malformed` (an unclosed quote, or a record with more cells than the header) or `ok`.
"""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, decode, expr

from labourscope.functions import csv_text
from labourscope.functions.evaluation import with_columns_evaluated_once
from labourscope.sources import csv_parts
from labourscope.sources.csv_format import LATIN_1, CsvFormat, scan
from labourscope.sources.trees import is_packed, with_content

BLOCK_RECORDS = 1000

# These options ensure that cell values round-trip unchanged.
WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def sniff_files(files: DataFrame) -> DataFrame:
    """Detect each file's `separator` and column count (`cells`) from its first lines."""
    small_files, large_files = csv_parts.split_by_size(files)
    samples = with_content(small_files)
    if large_files is not None:
        samples = samples.unionByName(
            csv_parts.with_first_lines(large_files).select(*samples.columns)
        )
    lines = col("lines")
    return (
        with_columns_evaluated_once(
            samples, lines=csv_text.get_sample_lines(decode("content", LATIN_1))
        )
        .withColumn("separator", csv_text.sniff_separator(lines))
        .withColumn(
            "cells", csv_text.consistent_separator_count(lines, col("separator")) + 1
        )
        .drop("content", "lines")
    )


def _with_file_status(scanned: DataFrame) -> DataFrame:
    status = """
        CASE WHEN NOT decoded THEN 'bad_encoding'
             WHEN separator IS NULL THEN 'no_separator'
             WHEN header IS NULL THEN 'empty'
             WHEN ends_open OR widest > size(header) THEN 'malformed'
             ELSE 'ok' END"""
    return scanned.selectExpr(
        "* EXCEPT (decoded, widest, ends_open, record_count)",
        f"{status} AS status",
        f"IF({status} = 'ok', record_count - 1, NULL) AS data_rows",
    )


def describe_files(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Add each file's `separator`, `status`, `header` and `data_rows` (null unless it is `ok`)."""
    small_files, large_files = csv_parts.split_by_size(files)
    scanned = scan(with_content(small_files), form).drop("records")
    if large_files is not None:
        first_parts = csv_parts.scan_parts(large_files, form).filter("start = 0")
        scanned = scanned.unionByName(first_parts.select(*scanned.columns))
    return _with_file_status(scanned)


def read_blocks(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Return one row per block of data `records`, with `first_row` and the `describe_files` columns.

    Parsing and casting a large file is distributed across tasks: a file in a folder is read in
    parts, and blocks from a packed tree are shuffled. A file with no usable records produces a
    single block with null `records`.
    """
    small_files, large_files = csv_parts.split_by_size(files)
    parts = _with_file_status(scan(with_content(small_files), form)).withColumn(
        "records_before", expr("0L")
    )
    if large_files is not None:
        usable = _with_file_status(csv_parts.scan_parts(large_files, form)).filter(
            "start = 0 OR data_rows > 0"
        )
        parts = parts.unionByName(
            csv_parts.with_records(usable, form).select(*parts.columns)
        )
    # The header is record 0, so a record's index in its file equals its row number.
    first = "greatest(records_before, 1)"
    last = "records_before + size(records) - 1"
    block_starts = f"""
        CASE WHEN coalesce(data_rows, 0) = 0 THEN array(1L)
             WHEN {first} <= {last} THEN sequence({first}, {last}, {BLOCK_RECORDS}L) END"""
    block_records = (
        f"slice(records, CAST(first_row - records_before AS INT) + 1, {BLOCK_RECORDS})"
    )
    blocks = parts.selectExpr(
        "* EXCEPT (records, records_before)",
        f"""inline(transform({block_starts},
            first_row -> (first_row, IF(data_rows > 0, {block_records}, NULL) AS records)))""",
    )
    return blocks.hint("rebalance", "path", "first_row") if is_packed(files) else blocks


def csv_writer(df: DataFrame, separator: str) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV files, each with a header row."""
    return df.write.format("csv").options(sep=separator, header=True, **WRITE_OPTIONS)

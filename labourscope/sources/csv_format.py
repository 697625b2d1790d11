"""CSV format options and a single-pass scan that splits raw bytes into records."""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    decode,
    get,
    inline,
    lit,
    startswith,
    struct,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from labourscope.functions import csv_text
from labourscope.functions.evaluation import evaluate_once, with_columns_evaluated_once
from labourscope.functions.text import normal_name

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading CSV files.

    If `separator` is None, it is detected per file. Header names are normalised unless
    `exact_header` is set.
    """

    encoding: str
    separator: str | None
    exact_header: bool = False

    def mark_length(self, content: Column) -> Column:
        """Return the length in bytes of the leading byte order mark (BOM). Always 0 for Latin-1."""
        if self.encoding != UTF_8:
            return lit(0)
        has_bom = startswith(content, lit(codecs.BOM_UTF8))
        return when(has_bom, len(codecs.BOM_UTF8)).otherwise(0)

    def separator_of(self, content: Column) -> Column:
        if self.separator:
            return lit(self.separator)
        return evaluate_once(
            csv_text.get_sample_lines(decode(content, LATIN_1)),
            csv_text.sniff_separator,
        )

    def text_of(self, content: Column) -> Column:
        """Decode `content`, returning null if the bytes are invalid in this encoding."""
        if self.encoding == UTF_8:
            return try_validate_utf8(content.cast("string"))
        return decode(content, self.encoding)


def scan(files: DataFrame, form: CsvFormat) -> DataFrame:
    """Run `scan_records` on whole files, skipping any leading byte order mark."""
    content = col("content")
    if form.separator:
        files = files.withColumn("separator", form.separator_of(content))
    else:
        files = with_columns_evaluated_once(files, separator=form.separator_of(content))
    return scan_records(files, substr(content, form.mark_length(content) + 1), form)


def scan_records(df: DataFrame, content: Column, form: CsvFormat) -> DataFrame:
    """Replace `content` with its `records`, parsed using `separator`, and add validation columns.

    These columns determine a file's status: `decoded` (decoding succeeded), `header` (the first
    record), `record_count`, `widest` (maximum cells per record) and `ends_open` (unclosed quote).
    """
    separator = col("separator")

    def build_scan_result(records: Column) -> Column:
        header = csv_text.split_cells(get(records, 0), separator)
        cell_counts = transform(
            records, lambda record: csv_text.count_cells(record, separator)
        )
        last_record = try_element_at(records, lit(-1))
        return struct(
            records.alias("records"),
            records.isNotNull().alias("decoded"),
            (header if form.exact_header else transform(header, normal_name)).alias(
                "header"
            ),
            array_size(records).cast("bigint").alias("record_count"),
            array_max(cell_counts).alias("widest"),
            csv_text.has_open_quote(last_record, separator).alias("ends_open"),
        )

    # Fall back to a comma for files with no separator, only to check that they can be decoded.
    effective_separator = coalesce(separator, lit(","))
    records = evaluate_once(
        form.text_of(content),
        lambda text: csv_text.split_records(text, effective_separator),
    )
    return df.select("*", inline(transform(array(records), build_scan_result))).drop(
        "content"
    )

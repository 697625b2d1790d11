"""Column expressions that split CSV text into records and cells.

Records end at LF or CRLF, and empty lines are skipped. A cell that starts with `"` is quoted up to
the next unescaped `"`; it may contain separators, line breaks and escaped quotes (`""`), and text
after the closing quote is appended to the cell. Elsewhere `"` is a literal. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# In these patterns `~` is a placeholder for the separator.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_INSIDE_QUOTES}"?+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^~\n]){_QUOTED}|"|\r(?!\n))++'
_CELL_AFTER_SEPARATOR = rf"~((?:{_QUOTED})?+[^~]*+)"
_CLOSED_CELL = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^~]*+'
_CLOSED_RECORD = rf"\A{_CLOSED_CELL}(?:~{_CLOSED_CELL})*+\z"
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"

SNIFFED_LINES = 3
# Candidate separators, in order of precedence.
SEPARATORS = (",", ";")


def _build_pattern(template: str, separator: Column) -> Column:
    return replace(lit(template), lit("~"), separator)


def split_records(text: Column, separator: Column) -> Column:
    """Split CSV text into records. An unterminated quote consumes the rest of the text."""
    lines = array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")
    quote_aware_records = regexp_extract_all(
        text, _build_pattern(_RECORD, separator), 0
    )
    return when(text.contains('"'), quote_aware_records).otherwise(lines)


def has_open_quote(record: Column, separator: Column) -> Column:
    is_closed = regexp_like(record, _build_pattern(_CLOSED_RECORD, separator))
    return record.contains('"') & ~is_closed


def split_quoted_cells(record: Column, separator: Column) -> Column:
    """Split a record into cells and unquote them. Return null if the record has no quotes."""
    return when(
        record.contains('"'), transform(_extract_raw_cells(record, separator), _unquote)
    )


def split_cells(record: Column, separator: Column) -> Column:
    return coalesce(split_quoted_cells(record, separator), split(record, separator))


def count_cells(record: Column, separator: Column) -> Column:
    """Count the cells `split_cells` would return, without splitting records that have no quotes."""
    quote_aware_count = size(_extract_raw_cells(record, separator))
    return when(record.contains('"'), quote_aware_count).otherwise(
        _count_occurrences(record, separator) + 1
    )


def _extract_raw_cells(record: Column, separator: Column) -> Column:
    pattern = _build_pattern(_CELL_AFTER_SEPARATOR, separator)
    return regexp_extract_all(concat(separator, record), pattern, 1)


def _unquote(cell: Column) -> Column:
    quoted_content = regexp_extract(cell, rf'\A"({_INSIDE_QUOTES})', 1)
    suffix = regexp_replace(cell, rf"\A{_QUOTED}", "")
    unquoted = concat(replace(quoted_content, lit('""'), lit('"')), suffix)
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _count_occurrences(text: Column, character: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, character))


def get_sample_lines(text: Column) -> Column:
    """Return the first `SNIFFED_LINES` non-empty lines, with quoted sections removed."""
    head = regexp_extract(text, rf"\A(?:(?:\r?\n)*+{_LINE}){{0,{SNIFFED_LINES}}}+", 0)
    lines = regexp_extract_all(head, lit(_LINE), 0)
    return transform(lines, lambda line: regexp_replace(line, '"[^"]*+"?', ""))


def consistent_separator_count(lines: Column, separator: Column) -> Column:
    """Return the separator count per line if it is non-zero and equal on all lines, else null."""
    counts = transform(lines, lambda line: _count_occurrences(line, separator))
    return when(
        array_min(counts) == greatest(array_max(counts), lit(1)), get(counts, 0)
    )


def sniff_separator(lines: Column) -> Column:
    """Detect the separator from the output of `get_sample_lines`; null if none is consistent."""
    candidates = [lit(separator) for separator in SEPARATORS]
    return coalesce(
        *(
            when(consistent_separator_count(lines, sep).isNotNull(), sep)
            for sep in candidates
        )
    )

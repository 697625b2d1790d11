"""Parse CSV cells into typed values with vectorised Arrow kernels. Invalid values become null.

These parsers are the only part of the read path not written in Spark SQL. For a hundred columns,
the equivalent SQL exceeds the JVM's compilation limits and runs several times slower.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from labourscope.functions.text import WHITE_SPACE

# Missing-value markers written by statistical packages and spreadsheets.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

CITY_CODE_WIDTH = 6

CellParser = Callable[[pa.Array], pa.Array]


def apply_rule(rule: CellParser, cells: pa.DictionaryArray) -> pa.Array:
    """Parse each distinct value once, since coded survey answers have low cardinality."""
    return rule(cells.dictionary).take(cells.indices)


def _null_unless(condition: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(condition, values, pa.nulls(len(values), values.type))


def _keep_full_matches(cells: pa.Array, pattern: str) -> pa.Array:
    """Strip whitespace and replace cells that don't fully match the pattern with null."""
    stripped = pc.utf8_trim(cells, WHITE_SPACE)
    return _null_unless(
        pc.match_substring_regex(stripped, rf"\A(?s:{pattern})\z"), stripped
    )


def present(cells: pa.Array) -> pa.Array:
    """Replace missing-value tokens with null, leaving other cells unchanged."""
    return _null_unless(pc.invert(pc.is_in(cells, pa.array(MISSING_TOKENS))), cells)


def to_stripped_text(cells: pa.Array) -> pa.Array:
    """Strip whitespace, returning null for missing-value tokens and blank cells."""
    return _keep_full_matches(present(cells), ".+")


def to_text(cells: pa.Array) -> pa.Array:
    """Like `to_stripped_text`, but preserve the whitespace around non-null values."""
    return _null_unless(to_stripped_text(cells).is_valid(), cells)


def to_city(cells: pa.Array) -> pa.Array:
    """Zero-pad city codes, as spreadsheets drop leading zeros. Longer codes are not truncated."""
    return pc.utf8_zero_fill(to_stripped_text(cells), CITY_CODE_WIDTH)


def to_integer(cells: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Parse digits with an optional minus sign. Overflows, `+5` and `1.0` become null."""
    numbers = _keep_full_matches(cells, "-?0*[0-9]{1,38}").cast(pa.decimal128(38))
    if pa.types.is_decimal(data_type):
        return numbers
    downcast = numbers.cast(data_type, safe=False)
    return _null_unless(pc.equal(downcast.cast(numbers.type), numbers), downcast)


def overflows(cells: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Check whether each cell is a well-formed integer that is out of range for the type."""
    return pc.and_(
        _keep_full_matches(cells, "-?[0-9]+").is_valid(),
        to_integer(cells, data_type).is_null(),
    )


def to_count(cells: pa.Array) -> pa.Array:
    """Parse unsigned digits as int32, returning null on overflow."""
    return to_integer(_keep_full_matches(cells, "[0-9]+"), pa.int32())


def to_number(cells: pa.Array) -> pa.Array:
    """Parse finite numbers in decimal or scientific notation."""
    numeric_strings = _keep_full_matches(
        cells, r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    numbers = numeric_strings.cast(pa.float64())
    return _null_unless(pc.is_finite(numbers), numbers)


def to_comma_number(cells: pa.Array) -> pa.Array:
    """Parse numbers that may use a comma as the decimal separator."""
    return to_number(pc.replace_substring(cells, ",", "."))


def to_amount(cells: pa.Array) -> pa.Array:
    """Parse numbers that may have a decimal comma and spaces between digits, e.g. `1 234,5`."""
    return to_comma_number(pc.replace_substring(cells, " ", ""))


def to_weight(cells: pa.Array) -> pa.Array:
    """Parse the first run of digits and decimal separators: `w=8` gives 8, `-5` gives 5."""
    matches = pc.extract_regex(present(cells), "(?P<run>[0-9.,]+)")
    return to_comma_number(pc.struct_field(matches, "run"))

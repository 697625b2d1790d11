"""String helpers that handle Unicode whitespace, unlike Spark's `trim`."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

_LATIN_UPPERCASE = "".join(filter(str.isupper, map(chr, range(256))))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sending all values to the JVM in a single call."""
    return split(lit("\n".join(values)), "\n")


def normal_name(text: Column) -> Column:
    """Normalise a header name or label for comparison by trimming and lowercasing it.

    Most names are already normalised. Spark's `lower` takes seconds to load its case mappings on
    each executor, so it is only used for the rare names with characters outside Latin-1.
    """
    stripped = btrim(text, lit(WHITE_SPACE))
    latin_lower = translate(stripped, _LATIN_UPPERCASE, _LATIN_UPPERCASE.lower())
    return (
        when(text.rlike(r"\A[a-z0-9_]*+\z"), text)
        .when(text.rlike(r"\A[\x00-\xff]*+\z"), latin_lower)
        .otherwise(lower(stripped))
    )


def contains_pattern(name: Column, pattern: str) -> Column:
    """Check whether the name contains a case-insensitive match of the regex."""
    return name.rlike(f"(?i){pattern}")


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return substring_index(path, "/", -1)


def slugify(label: Column | str) -> Column:
    """Convert a label to a folder name: `Año 2020 - I` gives `Año_2020_I`."""
    return btrim(regexp_replace(label, r"[^\p{L}\p{N}_]+", "_"), lit("_"))

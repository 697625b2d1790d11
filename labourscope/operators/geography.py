"""Place names for `ciudad`, which has two characters each for province, canton and parish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, substring

from labourscope.schemas import PLACE_CODES, PLACE_NAMES

# Length of the code prefix that identifies a place at each level.
LEVEL_WIDTHS = {"country": 0, "province": 2, "canton": 4, "parish": 6}


def geo_code() -> Column:
    """Extract the parish-level code from `ciudad`."""
    return substring("ciudad", 1, LEVEL_WIDTHS["parish"]).alias("geo_code")


def province(code_col: str = "ciudad") -> Column:
    return substring(code_col, 1, LEVEL_WIDTHS["province"]).alias("province")


def explode_geo_levels(parishes_df: DataFrame, output_col: str) -> DataFrame:
    """Explode each row into one row per `geo_level`, with that level's code in `output_col`."""
    level_structs = (
        f"('{level}' AS geo_level, left(geo_code, {width}) AS {output_col})"
        for level, width in LEVEL_WIDTHS.items()
    )
    return parishes_df.selectExpr("*", f"inline(array({', '.join(level_structs)}))")


def with_place_codes(df: DataFrame) -> DataFrame:
    """Split `geo_code` into the dictionary's three code columns, without trimming or padding."""
    return df.withColumns(
        {
            name: substring("geo_code", 2 * index + 1, 2)
            for index, name in enumerate(PLACE_CODES)
        }
    )


def deduplicate_parishes(dictionary_df: DataFrame) -> DataFrame:
    """Keep the names that sort first for each parish code, so joins do not fan out."""
    min_names = F.min(struct(*PLACE_NAMES)).alias("names")
    return (
        dictionary_df.groupBy(*PLACE_CODES)
        .agg(min_names)
        .select(*PLACE_CODES, "names.*")
    )


def with_place_names(totals_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Join place names to rows already aggregated by `geo_code`, so the join key is not skewed.

    A code with conflicting dictionary names produces one row per variant. Unmatched codes get
    empty strings as names.
    """
    names_df = dictionary_df.select(*PLACE_CODES, *PLACE_NAMES).distinct()
    joined_df = with_place_codes(totals_df).join(names_df, list(PLACE_CODES), "left")
    return joined_df.fillna("", PLACE_NAMES).drop(*PLACE_CODES)

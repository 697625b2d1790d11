"""Build the national, parish and poverty tables from one table of parish-level sums."""

from pyspark.sql import DataFrame

from labourscope.operators.geography import geo_code, with_place_names
from labourscope.operators.indicators import LABOUR, LABOUR_AND_POVERTY, POVERTY
from labourscope.operators.keys import PERIOD_AND_AREA, with_indicator_keys
from labourscope.schemas import PLACE_NAMES

PARISH_KEY = ("geo_code", *PERIOD_AND_AREA)


def aggregate_by_parish(persons_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the sums needed by all three tables per parish, period and area."""
    return LABOUR_AND_POVERTY.summarize(
        with_indicator_keys(persons_df), geo_code(), *PERIOD_AND_AREA, *extra_keys
    )


def build_national_table(sums_df: DataFrame) -> DataFrame:
    return LABOUR.finish(LABOUR.merge(sums_df, *PERIOD_AND_AREA), *PERIOD_AND_AREA)


def build_poverty_table(sums_df: DataFrame) -> DataFrame:
    return POVERTY.finish(POVERTY.merge(sums_df, *PERIOD_AND_AREA), *PERIOD_AND_AREA)


def build_parish_table(sums_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Build the parish table from one row of sums per key.

    Place names are joined last, so duplicate dictionary entries cannot inflate the measures.
    """
    measures_df = LABOUR.finish(sums_df, *PARISH_KEY)
    return with_place_names(measures_df, dictionary_df).selectExpr(
        "geo_code", *PLACE_NAMES, *PERIOD_AND_AREA, *LABOUR.measures
    )

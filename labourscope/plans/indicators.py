"""Jobs that compute the indicator tables and related breakdowns from the persons table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, to_date

from labourscope.functions import cohorts as who
from labourscope.functions.weighted import percent, sum_where, snap_to_zero
from labourscope.operators import indicator_tables
from labourscope.operators.geography import explode_geo_levels, geo_code
from labourscope.operators.indicators import (
    LABOUR,
    LABOUR_AND_POVERTY,
    POVERTY,
    UNROUNDED_REPORT,
    IndicatorSet,
    poverty,
)
from labourscope.operators.keys import PERIOD, PERIOD_AND_AREA, with_indicator_keys
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import write_table

YEAR_END_SCORECARD = r"""
    WITH months AS (
        SELECT *, max(periodo_num) OVER (PARTITION BY anio) AS last_month
        FROM national_indicators WHERE periodo_num BETWEEN 1 AND 12
    ), parish_counts AS (
        SELECT anio, periodo_num, area, count(DISTINCT geo_code) AS parishes
        FROM parish_indicators GROUP BY ALL
    ), dwelling_counts AS (
        SELECT try_cast(substr(periodo, 1, 4) AS INT) AS anio,
               try_cast(substr(periodo, 5, 2) AS INT) AS periodo_num,
               try_cast(area AS INT) AS area,
               count(*) AS dwelling_rows
        FROM dwellings WHERE periodo RLIKE '^[0-9]{6}' AND area RLIKE r'^[0-9]+\z' GROUP BY ALL
    )
    SELECT anio, periodo_num, area, td, adecuado, informal, tasa_pobreza_ingresos, parishes,
           coalesce(dwelling_rows, 0) AS dwelling_rows
    FROM months
    JOIN poverty_indicators USING (anio, periodo_num, area)
    JOIN parish_counts USING (anio, periodo_num, area)
    LEFT JOIN dwelling_counts USING (anio, periodo_num, area)
    WHERE periodo_num = last_month
"""

LABOUR_FORCE_WITH_RATES = r"""
    WITH labour_force AS (
        SELECT source_file, loaded_at, row_no, cod_inf, condact, left(ciudad, 6) AS geo_code,
               try_cast(substr(periodo, 1, 4) AS INT) AS anio,
               try_cast(substr(periodo, 5, 2) AS INT) AS periodo_num,
               try_cast(area AS INT) AS area
        FROM persons
        WHERE condact BETWEEN 1 AND 8 AND periodo RLIKE '^[0-9]{6}' AND area RLIKE r'^[0-9]+\z'
    ), parish_rates AS (
        SELECT DISTINCT geo_code, anio, periodo_num, area, td AS parish_td FROM parish_indicators
    )
    SELECT source_file, loaded_at, row_no, cod_inf, condact, geo_code, anio, periodo_num, area,
           parish_td, td AS national_td
    FROM labour_force
    JOIN (SELECT * FROM parish_rates JOIN national_indicators USING (anio, periodo_num, area))
    USING (geo_code, anio, periodo_num, area)
"""


def _keyed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_indicator_keys(DataFolder(spark, data_dir).table("persons"))


def national_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 16 weighted labour indicators per period and area."""
    table = LABOUR.compute(_keyed_persons(spark, data_dir), *PERIOD_AND_AREA)
    return write_table(
        table.orderBy(*PERIOD_AND_AREA), output_dir, "national_indicators"
    )


def parish_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the 16 weighted labour indicators per parish, period and area, with place names."""
    sums = LABOUR.summarize(
        _keyed_persons(spark, data_dir), geo_code(), *PERIOD_AND_AREA
    )
    table = indicator_tables.build_parish_table(
        sums, DataFolder(spark, data_dir).table("geo_dictionary")
    )
    return write_table(
        table.orderBy(*indicator_tables.PARISH_KEY), output_dir, "parish_indicators"
    )


def poverty_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weighted rates of income poverty and extreme poverty per period and area."""
    table = POVERTY.compute(_keyed_persons(spark, data_dir), *PERIOD_AND_AREA)
    return write_table(
        table.orderBy(*PERIOD_AND_AREA), output_dir, "poverty_indicators"
    )


def dashboard_sql(
    spark: SparkSession, data_dir: str, sql: str = YEAR_END_SCORECARD
) -> DataFrame:
    """Run a SQL query on the loaded and indicator tables (default: the year-end scorecard).

    The tables are registered as temp views, so a query reads only the tables and columns it needs.
    """
    data = DataFolder(spark, data_dir)
    views = {
        name: data.table(name) for name in ("persons", "dwellings", "geo_dictionary")
    }
    keyed_persons = with_indicator_keys(views["persons"])
    parish_sums = LABOUR.summarize(keyed_persons, geo_code(), *PERIOD_AND_AREA)
    views |= {
        "national_indicators": LABOUR.compute(keyed_persons, *PERIOD_AND_AREA),
        "parish_indicators": indicator_tables.build_parish_table(
            parish_sums, views["geo_dictionary"]
        ),
        "poverty_indicators": POVERTY.compute(keyed_persons, *PERIOD_AND_AREA),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return spark.sql(sql)


def export_sql_answer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = LABOUR_FORCE_WITH_RATES,
    preview: int = 0,
) -> DataFrame:
    """Write the full result of a query on the dashboard tables to Parquet and read it back.

    The default query returns each member of the labour force with the parish and national
    unemployment rates. `preview` is the number of written rows to print.
    """
    result = write_table(dashboard_sql(spark, data_dir, sql), output_dir, "sql_answer")
    if preview:
        result.show(preview, truncate=False)
    return result


def indicators_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 indicators separately for each load, so deliveries can be compared."""
    keys = ("source_file", "loaded_at", *PERIOD_AND_AREA)
    sums = LABOUR_AND_POVERTY.summarize(_keyed_persons(spark, data_dir), *keys)
    return LABOUR_AND_POVERTY.finish(sums, *keys, "sample_rows")


def indicator_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 indicators per period for the country, provinces, cantons and parishes."""
    parish_sums = LABOUR_AND_POVERTY.summarize(
        _keyed_persons(spark, data_dir), geo_code(), *PERIOD
    )
    exploded_sums = explode_geo_levels(parish_sums, "place").withColumn(
        "geo_code", col("place")
    )
    keys = ("geo_level", "geo_code", *PERIOD)
    sums = LABOUR_AND_POVERTY.merge(exploded_sums, *keys)
    return LABOUR_AND_POVERTY.finish(
        sums, *keys, "sample_rows", "coalesce(population, 0) AS population"
    )


def annual_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 indicators over each year's pooled periods, per area and overall (area -1)."""
    period_sums = LABOUR_AND_POVERTY.summarize(
        _keyed_persons(spark, data_dir), *PERIOD_AND_AREA
    )
    sums_with_rounds = period_sums.selectExpr(
        "*",
        "CAST(size(collect_set(periodo_num) OVER (PARTITION BY anio)) AS BIGINT) AS rounds",
    )
    keys = ("anio", "area", "rounds")
    sums = LABOUR_AND_POVERTY.merge(
        sums_with_rounds.withColumn("area", expr("explode(array(area, -1))")), *keys
    )
    measures = LABOUR_AND_POVERTY.finish(sums, *keys, "sample_rows", "population")
    return measures.withColumn("population", expr("coalesce(population, 0) / rounds"))


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period and year-over-year change in each national indicator."""
    persons = _keyed_persons(spark, data_dir).filter("periodo_num BETWEEN 1 AND 12")
    series = LABOUR_AND_POVERTY.compute(persons, *PERIOD_AND_AREA).unpivot(
        list(PERIOD_AND_AREA), None, "measure", "rate"
    )
    period = "100 * anio + periodo_num"
    series_window = f"PARTITION BY area, measure ORDER BY {period}"
    prior_year_window = f"{series_window} RANGE BETWEEN 100 PRECEDING AND 100 PRECEDING"
    return series.selectExpr(
        "*",
        f"lag({period}) OVER ({series_window}) AS previous_round",
        f"rate - lag(rate) OVER ({series_window}) AS change_previous",
        f"rate - max(rate) OVER ({prior_year_window}) AS change_year",
    ).withColumns(
        {name: expr(snap_to_zero(name)) for name in ("change_previous", "change_year")}
    )


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag differences between the table and report indicator definitions on the same persons."""
    persons = _keyed_persons(spark, data_dir).withColumn(
        "not_studying", expr("p07 = 2")
    )
    measure_structs = ", ".join(
        f"('{name}' AS measure, {sql} AS view_value,"
        f" {UNROUNDED_REPORT.measures[name]} AS report_value)"
        for name, sql in LABOUR.measures.items()
    )
    return (
        (LABOUR | UNROUNDED_REPORT)
        .summarize(persons, *PERIOD_AND_AREA)
        .selectExpr(*PERIOD_AND_AREA, f"inline(array({measure_structs}))")
        .withColumn(
            "differs", expr("coalesce(abs(report_value - view_value) > 0.005, true)")
        )
    )


def poverty_with_yearly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute poverty rates and gap using each year's poverty lines, falling back to defaults."""
    defaults = {
        "linea_pobreza": who.POVERTY_LINE,
        "linea_extrema": who.EXTREME_POVERTY_LINE,
    }
    poverty_lines = (
        DataFolder(spark, data_dir).table("poverty_lines").select("anio", *defaults)
    )
    # Safe to broadcast: one row per four-digit year, so at most 10,000 rows.
    poverty_lines = broadcast(poverty_lines.filter("anio BETWEEN 0 AND 9999"))
    persons = (
        _keyed_persons(spark, data_dir)
        .join(poverty_lines, "anio", "left")
        .fillna(defaults)
    )
    poverty_gap = IndicatorSet(
        {
            "w_shortfall": sum_where(
                who.poor("linea_pobreza"), "fexp * (1 - ingpc / linea_pobreza)"
            )
        },
        {"poverty_gap": f"coalesce({percent('w_shortfall', 'population')}, 0)"},
    )
    return (poverty(*defaults) | poverty_gap).compute(
        persons, *PERIOD_AND_AREA, *defaults
    )


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 18 indicators as of each load date, to show the effect of late-arriving files.

    `td_revision` is the change in the unemployment rate since that date.
    """
    keys = (*PERIOD_AND_AREA, "load_day")
    persons = _keyed_persons(spark, data_dir).withColumn(
        "load_day", to_date("loaded_at")
    )
    partition_clause = f"PARTITION BY {', '.join(PERIOD_AND_AREA)}"
    cumulative_sums = LABOUR_AND_POVERTY.summarize(persons, *keys).selectExpr(
        *keys,
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY load_day) AS {name}"
            for name in LABOUR_AND_POVERTY.sums
        ),
    )
    revision_expr = snap_to_zero(f"max_by(td, load_day) OVER ({partition_clause}) - td")
    return LABOUR_AND_POVERTY.finish(cumulative_sums, *keys, "sample_rows").withColumn(
        "td_revision", expr(revision_expr)
    )

"""Jobs that estimate sample coverage and adjust survey weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from labourscope.functions import cohorts as who
from labourscope.functions.weighted import alias_expressions, percent, sum_where, total
from labourscope.operators.geography import province
from labourscope.operators.keys import with_valid_period
from labourscope.operators.reweighting import rake, with_trimmed_weights
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import write_table

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
HLL_PRECISION = 14


def approx_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of persons, households and sampling units by year and province.

    Sketches are built once per year and province, then merged for the totals (-1, `all`).
    """
    id_columns = {"people": "id_persona", "households": "id_hogar", "units": "upm"}
    sketches = {
        name: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {HLL_PRECISION})"
        for name, column in id_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_columns
    }
    return (
        with_valid_period(DataFolder(spark, data_dir).stored("persons"))
        .groupBy("anio", province())
        .agg(*alias_expressions(sample_rows="count(*)", **sketches))
        .cube("anio", "province")
        .agg(*alias_expressions(sample_rows="sum(sample_rows)", **estimates))
        .fillna({"anio": -1, "province": "all"})
    )


def rake_income_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake income respondents' weights to the totals for all earners by sex, area and education."""
    margins = ["p02", "area", "nnivins"]
    has_reported_income = f"ingrl < {who.UNREPORTED_INCOME}"
    cells = (
        with_valid_period(DataFolder(spark, data_dir).weighted("persons"))
        .filter(
            f"{who.PAID} AND p02 IN (1, 2) AND area IN ('1', '2') AND nnivins IS NOT NULL"
        )
        .groupBy("anio", *margins)
        .agg(
            *alias_expressions(
                respondents=f"count_if({has_reported_income})",
                start_weight=total(has_reported_income),
                target="sum(fexp)",
            )
        )
        .filter("respondents > 0")
    )
    raked = rake(cells, ["anio"], margins).drop("target")
    return raked.withColumn("factor", expr("raked_weight / start_weight"))


def trim_extreme_weights(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap_multiplier: float = 3.5,
) -> DataFrame:
    """Write persons with trimmed weights that preserve period totals, and summarize the effect."""

    def effective_sample_size(weight_column: str) -> str:
        return f"pow(sum({weight_column}), 2) / sum({weight_column} * {weight_column})"

    persons = DataFolder(spark, data_dir).weighted("persons")
    trimmed = write_table(
        with_trimmed_weights(persons, ["periodo"], cap_multiplier),
        output_dir,
        "trimmed_persons",
    )
    return trimmed.groupBy("periodo").agg(
        *alias_expressions(
            sample_rows="count(*)",
            capped_rows="count_if(factor * fexp > cap)",
            cap="max(cap)",
            factor="max(factor)",
            effective_before=effective_sample_size("fexp"),
            effective_after=effective_sample_size("final_weight"),
            td_after=percent(
                total(who.UNEMPLOYED, "final_weight"),
                sum_where(who.ACTIVE, "final_weight"),
            ),
        )
    )

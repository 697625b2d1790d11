"""Jobs that analyse income distribution, pay gaps and the precision of the poverty rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from labourscope.functions import cohorts as who
from labourscope.functions.weighted import (
    alias_expressions,
    rate,
    relative_gap,
    weighted_mean,
    snap_to_zero,
)
from labourscope.operators import distributions
from labourscope.operators.geography import province
from labourscope.operators.indicators import LABOUR
from labourscope.operators.keys import with_valid_period
from labourscope.operators.regression import weighted_least_squares
from labourscope.operators.sampling import bootstrap_errors
from labourscope.sources.inputs import DataFolder

_EARNERS = (
    f"{who.WORKING_AGE} AND {who.EMPLOYED} AND p02 IN (1, 2) AND {who.REPORTED_INCOME}"
)


def _weighted_persons(
    spark: SparkSession, data_dir: str, *positive_columns: str
) -> DataFrame:
    return with_valid_period(
        DataFolder(spark, data_dir).weighted("persons", *positive_columns)
    )


def pay_gap_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare men's and women's mean labour income in each industry and year."""
    men_mean, women_mean = (weighted_mean("ingrl", sex) for sex in (who.MAN, who.WOMAN))
    return (
        _weighted_persons(spark, data_dir, "ingrl")
        .filter(_EARNERS)
        .groupBy("anio", "rama1")
        .agg(
            *alias_expressions(
                men_rows=f"count_if({who.MAN})",
                women_rows=f"count_if({who.WOMAN})",
                men_mean=men_mean,
                women_mean=women_mean,
                pay_gap=snap_to_zero(relative_gap(men_mean, women_mean)),
                women_share=rate(who.WOMAN),
            )
        )
    )


def adjusted_pay_gap(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Estimate the yearly pay gap by regression, controlling for age, education and hours."""
    earners = _weighted_persons(spark, data_dir, "ingrl").filter(
        f"{_EARNERS} AND p03 <= 98 AND p24 > 0 AND nnivins IS NOT NULL"
    )
    # Centring age, hours and income on typical values does not affect the reported coefficients.
    regressors = {
        "female": f"IF({who.WOMAN}, 1, 0)",
        "age": "p03 - 40",
        "age_squared": "(p03 - 40) * (p03 - 40)",
        "education": "nnivins",
        "log_hours": "ln(p24 / 40)",
    }
    fits = weighted_least_squares(
        earners, ["anio"], "ln(ingrl / 400)", regressors, min_rows
    )
    return fits.selectExpr(
        "anio",
        "sample_rows",
        "female_coef",
        "education_coef",
        "100 * (1 - exp(female_coef)) AS adjusted_gap",
        "r_squared",
    )


def income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weighted percentiles of labour income by year and sex."""
    earners = _weighted_persons(spark, data_dir, "ingrl").filter(_EARNERS)
    earners = earners.withColumnRenamed("p02", "sex")
    percentiles = distributions.percentiles(
        earners, ["anio", "sex"], "ingrl", [10, 25, 50, 75, 90, 99]
    )
    return percentiles.withColumnRenamed("percentile", "income")


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per capita income percentiles by year and province, within 1% rank error."""
    persons = _weighted_persons(spark, data_dir, "ingpc").select("*", province())
    percentiles = distributions.approximate_percentiles(
        persons, ["anio", "province"], "ingpc", [10, 25, 50, 75, 90]
    )
    return percentiles.withColumnRenamed("percentile", "income")


def income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini index and top-decile share of per capita income by year."""
    return distributions.compute_inequality(
        _weighted_persons(spark, data_dir, "ingpc"), ["anio"], "ingpc"
    )


def inequality_between_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each year's Theil index of income into within- and between-province components."""
    log_mean_income = "ln(sum(income) / sum(people))"
    return (
        _weighted_persons(spark, data_dir, "ingpc")
        .groupBy("anio", province())
        .agg(
            *alias_expressions(
                people="sum(fexp)",
                income="sum(fexp * ingpc)",
                logs="sum(fexp * ingpc * ln(ingpc))",
            )
        )
        .groupBy("anio")
        .agg(
            *alias_expressions(
                provinces="count(*)",
                theil=f"sum(logs) / sum(income) - {log_mean_income}",
                theil_between=f"sum(income * ln(income / people)) / sum(income) - {log_mean_income}",
            )
        )
        .withColumn("theil_within", expr("theil - theil_between"))
    )


def indicators_by_income_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 labour indicators by year and income quintile."""
    persons = _weighted_persons(spark, data_dir).filter("ingpc >= 0")
    sums = (
        distributions.with_income_quantile(
            persons, ["anio"], "ingpc", classes=5, name="quintile"
        )
        .groupBy("anio", "quintile")
        .agg(
            *alias_expressions(
                **LABOUR.sums, min_income="min(ingpc)", max_income="max(ingpc)"
            )
        )
    )
    return LABOUR.finish(
        sums,
        "anio",
        "quintile",
        "sample_rows",
        "population",
        "min_income",
        "max_income",
    )


def bootstrap_poverty_errors(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 1
) -> DataFrame:
    """Estimate the error of each year's poverty rate with a cluster bootstrap of sampling units."""
    persons = _weighted_persons(spark, data_dir).filter("upm IS NOT NULL")
    return bootstrap_errors(persons, ["anio"], who.poor(), "true", resamples, seed)

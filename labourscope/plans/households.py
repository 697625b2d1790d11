"""Jobs that analyse households and their dwellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from labourscope.functions import cohorts as who
from labourscope.functions.text import string_array_literal
from labourscope.functions.weighted import alias_expressions, share_of_group, total
from labourscope.operators.indicators import POVERTY
from labourscope.operators.keys import with_valid_period
from labourscope.operators.sampling import uniform_draw
from labourscope.operators.versions import (
    HOUSEHOLD_KEY,
    current_dwellings,
    current_persons,
)
from labourscope.schemas import DWELLING_QUESTIONS
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import write_table


def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest person records to one row per household and period."""
    persons = DataFolder(spark, data_dir).table("persons")
    return (
        current_persons(persons, "id_hogar", "condact", "p03", "p24", "ingrl")
        .filter("id_hogar IS NOT NULL")
        .groupBy("periodo", "id_hogar")
        .agg(
            *alias_expressions(
                members="count(*)",
                children=f"count_if(NOT {who.WORKING_AGE})",
                employed=f"count_if({who.EMPLOYED})",
                unemployed=f"count_if({who.UNEMPLOYED})",
                working_children=f"count_if({who.WORKING_CHILD})",
                labour_income=total(who.REPORTED_INCOME, "ingrl"),
            )
        )
        .withColumn("jobless", expr("unemployed > 0 AND employed = 0"))
    )


def poverty_by_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join persons to their dwelling and compare poverty across dwelling types.

    Persons are pre-aggregated by household, so the join key is unique on both sides.
    """
    data = DataFolder(spark, data_dir)
    persons = data.weighted("persons")
    households = with_valid_period(POVERTY.summarize(persons, *HOUSEHOLD_KEY))
    dwellings = current_dwellings(data.stored("dwellings"), "vi01").withColumn(
        "linked", lit(True)
    )
    joined = households.join(dwellings, list(HOUSEHOLD_KEY), "left").fillna(
        {"linked": False}
    )
    group_keys = ("anio", "linked", "vi01")
    return POVERTY.finish(
        POVERTY.merge(joined, *group_keys), *group_keys, "sample_rows", "population"
    )


def dwelling_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabulate the weighted answers to all 93 dwelling questions per period."""
    return (
        DataFolder(spark, data_dir)
        .weighted("dwellings")
        .selectExpr(
            "periodo",
            "fexp",
            f"posexplode(array({', '.join(DWELLING_QUESTIONS)})) AS (question, answer)",
        )
        .filter("answer IS NOT NULL")
        .groupBy("periodo", "question", "answer")
        .agg(*alias_expressions(sample_rows="count(*)", households="sum(fexp)"))
        .withColumn("share", share_of_group("households", "periodo", "question"))
        .withColumn(
            "question", string_array_literal(DWELLING_QUESTIONS)[col("question")]
        )
    )


def sample_households(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Sample households deterministically by ID and write all their persons with scaled weights."""
    persons = (
        DataFolder(spark, data_dir).table("persons").filter("id_hogar IS NOT NULL")
    )
    is_sampled = expr(
        f"{uniform_draw(seed, 'CAST(id_hogar AS STRING)')} * {one_in} < 1"
    )
    sample = persons.filter(is_sampled).withColumn("fexp", col("fexp") * one_in)
    write_table(sample, output_dir, "sampled_persons")
    households = persons.groupBy("id_hogar").agg(
        *alias_expressions(person_rows="count(*)", rounds="count(DISTINCT periodo)")
    )
    return households.withColumn("drawn", is_sampled)

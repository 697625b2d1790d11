"""Data quality jobs for the stored tables: keys, geography, responses and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from labourscope.functions import cohorts as who
from labourscope.functions.periods import is_area
from labourscope.functions.text import string_array_literal
from labourscope.functions.weighted import alias_expressions, rate, total
from labourscope.operators.geography import geo_code, with_place_codes
from labourscope.operators.keys import with_period
from labourscope.schemas import INT, PERSONS, PLACE_CODES, PLACE_NAMES
from labourscope.sources.inputs import DataFolder


def round_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the period and area keys, and report rows excluded from the indicator tables."""
    persons = DataFolder(spark, data_dir).table("persons")
    key_totals = persons.groupBy("periodo", "area").agg(
        *alias_expressions(person_rows="count(*)", weight=total())
    )
    area = col("area")
    return (
        with_period(key_totals)
        .withColumn("area_code", when(is_area(area), area.cast("int")))
        .selectExpr(
            "periodo",
            "area",
            "anio",
            "periodo_num",
            "area_code",
            """CASE WHEN anio IS NULL THEN 'bad_periodo'
                    WHEN area_code IS NULL THEN 'bad_area'
                    WHEN periodo_num NOT BETWEEN 1 AND 12 THEN 'odd_month'
                    ELSE 'ok' END AS finding""",
            "person_rows",
            "weight",
        )
    )


def geography_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parish codes with missing, duplicate, conflicting or unused dictionary entries."""
    data = DataFolder(spark, data_dir)
    person_totals = (
        data.table("persons")
        .groupBy(geo_code())
        .agg(*alias_expressions(person_rows="count(*)", weight=total()))
    )
    dictionary_counts = (
        data.table("geo_dictionary")
        .groupBy(*PLACE_CODES)
        .agg(
            *alias_expressions(
                dictionary_rows="count(*)",
                name_variants=f"count(DISTINCT {', '.join(PLACE_NAMES)})",
            )
        )
    )
    finding_expr = """
        CASE WHEN dictionary_rows = 0 THEN 'unmatched'
             WHEN name_variants > 1 THEN 'conflict'
             WHEN dictionary_rows > 1 THEN 'repeated'
             WHEN person_rows = 0 THEN 'unused'
             ELSE 'ok' END"""
    joined = dictionary_counts.join(
        with_place_codes(person_totals).drop("geo_code"), list(PLACE_CODES), "full"
    )
    return joined.fillna(0).withColumn("finding", expr(finding_expr))


def person_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each coded person column per period to detect dropped, recoded or lost questions."""
    column_names = PERSONS.names_of(INT)
    persons = DataFolder(spark, data_dir).stored("persons")
    # Most values are null (skipped questions). Deriving null counts from row counts halves the work.
    row_counts = persons.groupBy("periodo").agg(*alias_expressions(asked="count(*)"))
    row_counts = row_counts.selectExpr(
        "*", f"explode(sequence(0, {len(column_names) - 1})) AS at"
    )
    return (
        persons.selectExpr(
            "periodo", f"posexplode(array({', '.join(column_names)})) AS (at, answer)"
        )
        .filter("answer IS NOT NULL")
        .groupBy("periodo", "at", "answer")
        .count()
        .unionByName(row_counts, allowMissingColumns=True)
        .groupBy(
            "periodo",
            string_array_literal(column_names)[col("at")].alias("column_name"),
        )
        .agg(
            *alias_expressions(
                filled=total(amount="count"),
                nulls=f"sum(asked) - {total(amount='count')}",
                distinct_values="count(answer)",
                min_value="min(answer)",
                max_value="max(answer)",
                top_value="min_by(answer, (-count, answer)) FILTER (WHERE answer IS NOT NULL)",
            )
        )
    )


def person_dwelling_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that persons and dwellings have matching household IDs and cities in each period."""
    data = DataFolder(spark, data_dir)
    shared_columns = ("id_hogar", "periodo", "ciudad")
    persons = data.stored("persons").selectExpr(*shared_columns, "true AS is_person")
    dwellings = data.stored("dwellings").selectExpr(
        *shared_columns, "false AS is_person"
    )
    households = (
        persons.union(dwellings)
        .groupBy("id_hogar", "periodo")
        .agg(
            *alias_expressions(
                cases="count(*)",
                has_persons="id_hogar IS NOT NULL AND bool_or(is_person)",
                has_dwelling="id_hogar IS NOT NULL AND bool_or(NOT is_person)",
                several_cities="min(ciudad) < max(ciudad)",
            )
        )
    )
    return households.groupBy("periodo").agg(
        *alias_expressions(
            linked="count_if(has_persons AND has_dwelling)",
            persons_only="count_if(has_persons AND NOT has_dwelling)",
            dwellings_only="count_if(has_dwelling AND NOT has_persons)",
            city_conflicts="count_if(has_persons AND has_dwelling AND several_cities)",
            rows_without_id=total("id_hogar IS NULL", "cases"),
        )
    )


def published_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published employment, unemployment and poverty flags with our own definitions.

    Mismatches in a period suggest a recoded question or a different poverty line.
    """
    definitions = {
        "empleo": who.EMPLOYED,
        "desempleo": who.UNEMPLOYED,
        "epobreza": who.poor(),
    }

    def build_comparison(flag: str, cohort: str) -> str:
        has_valid_flag = f"{flag} IN (0, 1)"
        computed_flag = f"coalesce({cohort}, false)"
        return f"""(
            '{flag}' AS flag,
            count_if({has_valid_flag}) AS flagged_rows,
            count_if({flag} = 1 AND NOT {computed_flag}) AS only_published,
            count_if({flag} = 0 AND {computed_flag}) AS only_computed,
            {rate(f"{flag} = 1", has_valid_flag)} AS published_share,
            {rate(computed_flag, has_valid_flag)} AS computed_share)"""

    comparisons = ", ".join(
        build_comparison(*definition) for definition in definitions.items()
    )
    persons = DataFolder(spark, data_dir).weighted("persons")
    per_period = persons.groupBy("periodo").agg(
        *alias_expressions(flags=f"array({comparisons})")
    )
    return per_period.selectExpr("periodo", "inline(flags)")

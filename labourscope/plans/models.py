"""Modelling jobs for income imputation, classification, clustering and small-area estimation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr

from labourscope.functions import cohorts as who
from labourscope.functions.weighted import alias_expressions, rate
from labourscope.operators import learning
from labourscope.operators.geography import (
    geo_code,
    deduplicate_parishes,
    with_place_names,
)
from labourscope.operators.keys import filter_calendar_months, with_period
from labourscope.operators.learning import Features
from labourscope.operators.small_areas import small_area_rates
from labourscope.operators.versions import HOUSEHOLD_KEY, current_dwellings
from labourscope.schemas import DWELLING_QUESTIONS, PLACE_CODES, PLACE_NAMES
from labourscope.sources.inputs import DataFolder

# Hold out the latest years so evaluation matches how the models are used: scoring later periods.
TEST_YEARS = ("2024", "2025")
_TRAIN_OR_TEST = f"IF(left(periodo, 4) IN {TEST_YEARS}, 'test', 'train')"

_ROW_KEY = ("source_file", "loaded_at", "row_no")
_JOB_COLUMNS = ("area", "ciudad", "p02", "p03", "p24", "p42", "nnivins", "rama1")
_AGE = "IF(p03 < 99, (p03 - 40) / 10, NULL)"
_JOB_CATEGORICAL_FEATURES = (
    "area",
    "left(ciudad, 2)",
    "p02",
    "p42",
    "nnivins",
    "rama1",
    "p03 < 99",
    "p24 > 0",
)
_JOB_NUMERIC_FEATURES = (
    _AGE,
    f"pow({_AGE}, 2)",
    "IF(p24 > 0, ln(least(p24, 168) / 40), NULL)",
)

INFORMALITY_FEATURES = Features(
    _JOB_CATEGORICAL_FEATURES, _JOB_NUMERIC_FEATURES, size=4096
)
INCOME_FEATURES = Features(
    (*_JOB_CATEGORICAL_FEATURES, "secemp"), (*_JOB_NUMERIC_FEATURES, "anio - 2020")
)
# `vi141` is a monetary amount; all other dwelling responses are categorical codes.
HOUSING_FEATURES = Features(
    ["area", *(name for name in DWELLING_QUESTIONS if name != "vi141"), "vi141 > 0"],
    [f"IF(vi141 > 0 AND vi141 < {who.UNREPORTED_INCOME}, ln(vi141), NULL)"],
    size=4096,
)


def impute_labour_income(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing income for paid workers with a regression on demographic and job features."""
    role = f"""
        CASE WHEN ingrl IS NULL OR ingrl >= {who.UNREPORTED_INCOME} THEN 'missing'
             WHEN ingrl <= 0 THEN 'no_income' ELSE {_TRAIN_OR_TEST} END"""
    workers = (
        with_period(DataFolder(spark, data_dir).table("persons"))
        .filter(f"{who.WORKING_AGE} AND {who.PAID}")
        .selectExpr(
            *_ROW_KEY, *_JOB_COLUMNS, "secemp", "anio", "ingrl", f"{role} AS role"
        )
        .distinct()
        .withColumn("label", expr(f"IF({who.REPORTED_INCOME}, ln(ingrl), NULL)"))
    )
    scored = learning.with_prediction(
        INCOME_FEATURES.vectorize(workers, [*_ROW_KEY, "ingrl"])
    )
    learning.report_quality(
        learning.regression_quality(scored), output_dir, "income_model_quality"
    )
    return scored.selectExpr(
        *_ROW_KEY,
        "role",
        "exp(prediction) AS predicted",
        "IF(role = 'missing', exp(prediction), ingrl) AS filled_income",
    )


def _with_train_test_split(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "role", expr(f"IF(label IS NULL, 'unlabelled', {_TRAIN_OR_TEST})")
    )


def predict_informality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for informal-sector employment and score all employed persons."""
    label = f"CASE WHEN {who.INFORMAL} THEN 1 WHEN secemp IN (1, 3) THEN 0 END"
    workers = (
        DataFolder(spark, data_dir)
        .stored("persons")
        .filter(f"{who.WORKING_AGE} AND {who.EMPLOYED}")
        .selectExpr(*_ROW_KEY, *_JOB_COLUMNS, "periodo", f"{label} AS label")
        .distinct()
    )
    vectors = INFORMALITY_FEATURES.vectorize(_with_train_test_split(workers), _ROW_KEY)
    scored = learning.with_probability(vectors, prior_rows=20)
    learning.report_quality(
        learning.classification_quality(scored), output_dir, "informality_model_quality"
    )
    return scored.select(*_ROW_KEY, "role", "label", "probability")


def predict_household_poverty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a proxy means test for poverty on dwelling features and score all households."""
    data = DataFolder(spark, data_dir)
    labels = (
        data.table("persons")
        .filter("ingpc > 0")
        .groupBy(*HOUSEHOLD_KEY)
        .agg(*alias_expressions(label=f"CAST(max(ingpc) < {who.POVERTY_LINE} AS INT)"))
    )
    dwellings = current_dwellings(data.stored("dwellings"), "area", *DWELLING_QUESTIONS)
    households = _with_train_test_split(
        dwellings.join(labels, list(HOUSEHOLD_KEY), "left")
    )
    vectors = HOUSING_FEATURES.vectorize(households, HOUSEHOLD_KEY)
    # Use strong regularization: most of the 93 questions are weak predictors of income.
    scored = learning.with_probability(vectors, prior_rows=500)
    learning.report_quality(
        learning.classification_quality(scored), output_dir, "poverty_model_quality"
    )
    return scored.select("periodo", "id_hogar", "role", "label", "probability")


def cluster_parishes(
    spark: SparkSession,
    data_dir: str,
    segments: int = 5,
    min_rows: int = 10,
    seed: int = 1,
    partitions: int = 2,
) -> DataFrame:
    """Cluster parishes into labour market segments by labour force composition."""
    feature_exprs = {
        "adecuado": rate(who.ADEQUATE),
        "subempleo": rate(who.UNDEREMPLOYED),
        "otro_no_pleno": rate(who.OTHER_NON_FULL),
        "no_remunerado": rate(who.UNPAID),
        "td": rate(who.UNEMPLOYED),
    }
    parishes = (
        DataFolder(spark, data_dir)
        .weighted("persons")
        .filter(who.ACTIVE)
        .groupBy(geo_code())
        .agg(*alias_expressions(sample_rows="count(*)", **feature_exprs))
        .filter(f"sample_rows >= {min_rows}")
    )
    return learning.with_segments(
        parishes, "geo_code", list(feature_exprs), segments, seed, partitions
    )


def small_area_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parish's unemployment, smoothing with parent regions and nearby periods."""
    return _parish_unemployment(DataFolder(spark, data_dir), "persons")


def local_survey_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute small-area unemployment estimates from the short local survey of adults."""
    return _parish_unemployment(DataFolder(spark, data_dir), "local_survey")


def _parish_unemployment(data: DataFolder, survey_table: str) -> DataFrame:
    labour_force = filter_calendar_months(data.weighted(survey_table)).filter(
        who.ACTIVE
    )
    dictionary = deduplicate_parishes(data.table("geo_dictionary"))
    valid_entries = dictionary.filter(
        " AND ".join(f"length({code}) = 2" for code in PLACE_CODES)
    )
    parishes = valid_entries.select(concat(*PLACE_CODES).alias("geo_code"))
    return with_place_names(
        small_area_rates(labour_force, parishes, who.UNEMPLOYED), dictionary
    ).selectExpr(
        "geo_code",
        *PLACE_NAMES,
        "periodo",
        "sample_rows",
        "direct AS td_direct",
        "estimate AS td_estimate",
        "std_error",
        "own_share",
    )

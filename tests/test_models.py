"""Evaluate models against held-out rows or ground-truth rates not used in training."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from labourscope.plans import models
from labourscope.plans.shared_sql import PERSONS
from tests.support import builders
from tests.support.compare import assert_same_rows, collect_rows, run_sql

TRAIN_TEST_SPLIT_SQL = (
    "IF(periodo LIKE '2024%' OR periodo LIKE '2025%', 'test', 'train')"
)
ROLE_SQL = f"IF(label IS NULL, 'unlabelled', {TRAIN_TEST_SPLIT_SQL}) AS role"


def area_under_roc(test_df: pd.DataFrame) -> float:
    positives, negatives = (
        test_df.probability[test_df.label == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_income_imputation_outperforms_constant_baseline(
    spark, data_dir, sample_dir, tmp_path
):
    workers_sql = f"""
        SELECT DISTINCT source_file, loaded_at, row_no, ingrl,
               CASE WHEN coalesce(ingrl, 999999) >= 999999 THEN 'missing'
                    WHEN ingrl <= 0 THEN 'no_income' ELSE {TRAIN_TEST_SPLIT_SQL} END AS role
        FROM {PERSONS} WHERE p03 >= 15 AND condact IN (1, 2, 3, 4, 6)"""
    expected = pd.DataFrame(run_sql(workers_sql, data_dir))
    actual = models.impute_labour_income(spark, data_dir, str(tmp_path)).toPandas()
    joined = actual.merge(expected)
    assert len(actual) == len(joined) == len(expected)
    assert joined.predicted.between(0, np.inf, inclusive="neither").all()
    assert joined.filled_income.equals(
        joined.predicted.where(joined.role == "missing", joined.ingrl)
    )

    test_df = joined[joined.role == "test"]
    mse = (np.log(test_df.predicted / test_df.ingrl) ** 2).mean()
    assert pd.read_parquet(tmp_path / "income_model_quality").mean_squared_error[
        0
    ] == pytest.approx(mse)
    if data_dir == sample_dir:
        assert mse <= 0.65 * np.log(test_df.ingrl).var(ddof=0)


def test_predicts_informality(spark, data_dir, sample_dir, tmp_path):
    workers_sql = f"""
        SELECT DISTINCT source_file, loaded_at, row_no,
               CASE WHEN secemp IN (1, 2, 3) THEN (secemp = 2)::INT END AS label, {ROLE_SQL}
        FROM persons WHERE p03 >= 15 AND condact BETWEEN 1 AND 6"""
    scored_df = models.predict_informality(spark, data_dir, str(tmp_path))
    assert_same_rows(scored_df.drop("probability"), run_sql(workers_sql, data_dir))
    actual = scored_df.toPandas()
    assert actual.probability.between(0, 1).all()

    test_df = actual[actual.role == "test"]
    reported_auc = pd.read_parquet(
        tmp_path / "informality_model_quality"
    ).area_under_roc[0]
    assert reported_auc == pytest.approx(area_under_roc(test_df), abs=0.005)
    if data_dir == sample_dir:
        assert area_under_roc(test_df) >= 0.72
        assert test_df.probability.mean() == pytest.approx(
            test_df.label.mean(), abs=0.08
        )


def test_predicts_household_poverty(spark, data_dir, sample_dir):
    labels_sql = f"""
        SELECT periodo, id_hogar, (max(ingpc) FILTER (ingpc > 0) < 91.43)::INT AS label
        FROM dwellings LEFT JOIN {PERSONS} USING (periodo, id_hogar)
        WHERE id_hogar IS NOT NULL GROUP BY ALL"""
    scored_df = models.predict_household_poverty(spark, data_dir)
    assert_same_rows(
        scored_df.drop("probability"),
        run_sql(f"SELECT *, {ROLE_SQL} FROM ({labels_sql})", data_dir),
    )
    actual = scored_df.toPandas()
    assert actual.probability.between(0, 1).all()
    if data_dir == sample_dir:
        assert area_under_roc(actual[actual.role == "test"]) >= 0.6


def test_held_out_years_do_not_leak_into_training(spark, tmp_path):
    worker = {"p03": 30, "condact": 1}
    persons = builders.stored_rows(
        {**worker, "secemp": 1, "ingrl": 250.0},
        {**worker, "secemp": 1},
        {**worker, "secemp": 2, "ingrl": 900.0, "periodo": "202401"},
    )
    data_dir = builders.write_data(tmp_path, persons=persons)
    assert [
        row["probability"]
        for row in collect_rows(models.predict_informality(spark, data_dir))
    ] == [None] * 3
    predicted = [
        row["predicted"]
        for row in collect_rows(models.impute_labour_income(spark, data_dir))
    ]
    assert predicted == pytest.approx([250] * 3)


def test_parish_clusters_are_compact_and_deterministic(spark, data_dir):
    actual, rerun = (
        models.cluster_parishes(spark, data_dir).orderBy("geo_code").toPandas()
        for _ in range(2)
    )
    pd.testing.assert_frame_equal(actual, rerun)
    assert set(actual.segment) <= set(range(5))
    features = actual[["adecuado", "subempleo", "otro_no_pleno", "no_remunerado", "td"]]
    centroids = features.groupby(actual.segment).mean()
    assigned_sq_dist = (
        (features.to_numpy() - centroids.loc[actual.segment].to_numpy()) ** 2
    ).sum(axis=1)
    min_sq_dist = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= min_sq_dist + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("statuses", [[1], [1, 1, 1], [1, 7, 7]])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, tmp_path, statuses
):
    persons = [
        {"ciudad": f"01015{i}", "condact": status} for i, status in enumerate(statuses)
    ]
    data_dir = builders.write_data(
        tmp_path, persons=builders.stored_rows(*persons * 10)
    )
    actual = collect_rows(models.cluster_parishes(spark, data_dir))
    assert len(actual) == len(statuses)
    assert len({row["segment"] for row in actual}) == len(set(statuses))


def test_small_area_estimates_have_lower_error_than_direct_estimates(spark, tmp_path):
    rng = random.Random(5)
    true_rates = {
        f"{province:02}{canton:02}{parish:02}": 4
        + 5 * province
        + 2 * canton
        + rng.uniform(-3, 3)
        for province in range(4)
        for canton in range(4)
        for parish in range(6)
    }
    persons = [
        {"ciudad": code, "periodo": period, "fexp": rng.uniform(50, 150)}
        | {"condact": 7 if rng.random() < rate / 100 else 1}
        for code, rate in true_rates.items()
        for period in ("202303", "202306", "202309", "202312")
        for _ in range([0, 0, 3, 8, 20, 120][int(code[4:])])
    ]
    columns = builders.SCHEMAS["geo_dictionary"].names
    geo_rows = [
        dict(zip(columns, [code[:2], code[2:4], code[4:], "P", "C", code]))
        for code in true_rates
    ]
    data_dir = builders.write_data(
        tmp_path, persons=builders.stored_rows(*persons), geo_dictionary=geo_rows
    )

    actual = models.small_area_unemployment(spark, data_dir).toPandas()
    true_rate = actual.geo_code.map(true_rates)
    is_sampled = actual.sample_rows > 0
    error = actual.td_estimate - true_rate
    assert (
        len(actual)
        == len(actual.groupby(["geo_code", "periodo"]))
        == 4 * len(true_rates)
    )
    assert (error[is_sampled] ** 2).mean() < 0.25 * (
        (actual.td_direct - true_rate) ** 2
    ).mean()
    assert (error[~is_sampled] ** 2).mean() < 0.5 * true_rate.var()
    assert (error.abs() <= 2 * actual.std_error).mean() > 0.85
    assert (actual.own_share[~is_sampled] == 0).all()


def test_repeated_panel_visits_do_not_inflate_between_parish_variance(spark, tmp_path):
    rng = random.Random(5)
    panel = [
        {"id_hogar": i, "ciudad": f"01{i % 10:02}{i % 150 // 10:02}"}
        | {"condact": 7 if rng.random() < 0.1 else 1}
        for i in range(3000)
    ]
    visits = [
        person | {"periodo": f"2023{month:02}"}
        for person in panel
        for month in (3, 6, 9, 12)
    ]
    data_dir = builders.write_data(tmp_path, persons=builders.stored_rows(*visits))
    actual = models.small_area_unemployment(spark, data_dir).toPandas()
    assert ((actual.td_estimate - 10) ** 2).mean() < 0.1 * (
        (actual.td_direct - 10) ** 2
    ).mean()


def test_local_estimates_outperform_baselines_on_held_out_subsample(
    spark, sample_dir, tmp_path
):
    rows = builders.read_rows(sample_dir, "local_survey")
    geo_rows = builders.read_rows(sample_dir, "geo_dictionary")
    train_rows = [row for row in rows if row["submuestra"] != 5]
    data_dir = builders.write_data(
        tmp_path, local_survey=train_rows, geo_dictionary=geo_rows
    )
    held_out = pd.DataFrame(rows).query(
        "submuestra == 5 and fexp > 0 and 1 <= condact <= 8"
    )
    estimates = models.local_survey_unemployment(spark, data_dir).toPandas()
    joined = held_out.assign(geo_code=held_out.ciudad.str[:6]).merge(estimates)
    unemployed_pct = 100.0 * (joined.condact >= 7)

    def mse(prediction) -> float:
        return ((prediction - unemployed_pct) ** 2).mean()

    direct_estimates = joined.td_direct.fillna(unemployed_pct.mean())
    assert mse(joined.td_estimate) < min(
        mse(unemployed_pct.mean()), mse(direct_estimates)
    )


def test_local_estimates_do_not_require_row_numbers(spark, tmp_path):
    adult = {"periodo": "202312", "ciudad": "010150", "fexp": 1.0}
    adults = [
        adult
        | {"id_persona": i, "id_hogar": i % 3 or None, "condact": 1 if i % 4 else 7}
        for i in range(40)
    ]
    data_dir = builders.write_data(tmp_path, local_survey=adults)
    [row] = collect_rows(models.local_survey_unemployment(spark, data_dir))
    assert (row["geo_code"], row["periodo"], row["sample_rows"]) == (
        "010150",
        "202312",
        40,
    )
    assert [row["td_direct"], row["td_estimate"]] == pytest.approx([25, 25])


def test_local_estimates_cover_full_sample_survey(spark, sample_dir):
    direct_estimates_sql = f"""
        SELECT left(ciudad, 6) AS geo_code, periodo, count(*) AS sample_rows,
               100 * sum(IF(condact >= 7, fexp, 0)) / sum(fexp) AS td_direct
        FROM read_parquet('{sample_dir}/local_survey.parquet')
        WHERE fexp > 0 AND isfinite(fexp) AND condact BETWEEN 1 AND 8
          AND regexp_full_match(periodo, '[0-9]{{4}}(0[1-9]|1[0-2])')
        GROUP BY ALL"""
    estimates_df = models.local_survey_unemployment(spark, sample_dir)
    sampled_df = estimates_df.where("sample_rows > 0")
    assert_same_rows(
        sampled_df.select("geo_code", "periodo", "sample_rows", "td_direct"),
        run_sql(direct_estimates_sql, sample_dir),
    )
    assert estimates_df.toPandas().td_estimate.between(0, 100).all()


@pytest.fixture
def observed_session(spark):
    """Return a session that has used an `Observation`, as it would have after any load job."""
    spark.range(1).observe(Observation(), count("*")).collect()
    return spark


def test_predicts_informality_after_observation(observed_session, tmp_path):
    workers = [
        {"p03": 30, "condact": 1, "secemp": sector, "p42": sector} for sector in (1, 2)
    ]
    data_dir = builders.write_data(
        tmp_path, persons=builders.stored_rows(*workers * 10)
    )
    actual = collect_rows(models.predict_informality(observed_session, data_dir))
    assert len(actual) == 20
    assert all(round(row["probability"]) == row["label"] for row in actual)


def test_predicts_household_poverty_after_observation(observed_session, tmp_path):
    persons = [{"id_hogar": i, "ingpc": [500.0, 50.0][i % 2]} for i in range(20)]
    dwellings = [{"id_hogar": i, "area": "12"[i % 2]} for i in range(20)]
    data_dir = builders.write_data(
        tmp_path,
        persons=builders.stored_rows(*persons),
        dwellings=builders.stored_rows(*dwellings),
    )
    actual = collect_rows(models.predict_household_poverty(observed_session, data_dir))
    assert len(actual) == 20
    assert all(round(row["probability"]) == row["label"] for row in actual)

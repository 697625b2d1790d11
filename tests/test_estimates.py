"""Test jobs that cannot be expressed in SQL against brute-force NumPy implementations."""

import re

import numpy as np
import pandas as pd
import pytest

from labourscope.plans import households, incomes, sample_design
from tests.support import builders
from tests.support.compare import assert_same_rows, collect_rows


def load_persons(data_dir: str) -> pd.DataFrame:
    persons = pd.read_parquet(f"{data_dir}/persons.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    persons["anio"] = [
        int(period[:4]) if re.match("[0-9]{6}", period) else None
        for period in persons.periodo
    ]
    return persons.assign(province=persons.ciudad.str[:2])


def test_gini_matches_pairwise_mean_difference(spark, odd_dir, many_partitions):
    actual = {
        row["anio"]: row["gini"]
        for row in collect_rows(incomes.income_inequality(spark, odd_dir))
    }
    for year, group in (
        load_persons(odd_dir).query("fexp > 0 and ingpc > 0").groupby("anio")
    ):
        w = group.fexp.to_numpy()
        x = group.ingpc.to_numpy()
        abs_diff_sum = w @ np.abs(x[:, None] - x) @ w
        assert actual.pop(year) == pytest.approx(abs_diff_sum / (2 * (w @ x) * w.sum()))
    assert not actual


def test_approx_percentile_rank_error_is_within_one_point(spark, data_dir):
    actual = (
        incomes.approx_income_percentiles(spark, data_dir).toPandas().sort_values("pct")
    )
    groups = (
        load_persons(data_dir)
        .query("fexp > 0 and ingpc > 0")
        .groupby(["anio", "province"])
    )
    assert len(actual) == 5 * groups.ngroups
    for key, estimates in actual.groupby(["anio", "province"]):
        group = groups.get_group(key)
        weight_pct = 100 * group.fexp / group.fexp.sum()
        assert (
            estimates.income.is_monotonic_increasing
            and estimates.income.isin(group.ingpc).all()
        )
        for row in estimates.itertuples():
            assert row.sample_rows == len(group)
            assert weight_pct[group.ingpc < row.income].sum() <= row.pct + 1
            assert weight_pct[group.ingpc <= row.income].sum() >= row.pct - 1


def test_percentiles_are_exact_below_histogram_resolution(
    spark, tmp_path, many_partitions
):
    persons = builders.stored_rows(
        *({"ingpc": 100 + rank * 1e-6} for rank in range(1, 101))
    )
    actual = collect_rows(
        incomes.approx_income_percentiles(
            spark, builders.write_data(tmp_path, persons=persons)
        )
    )
    assert {row["pct"]: row["income"] for row in actual} == {
        p: 100 + p * 1e-6 for p in (10, 25, 50, 75, 90)
    }


def test_approx_coverage_is_close_to_exact_distinct_counts(spark, data_dir):
    persons = load_persons(data_dir).dropna(subset="anio")
    year_levels = [persons, persons.assign(anio=-1)]
    groups = pd.concat(
        year_levels + [df.assign(province="all") for df in year_levels]
    ).groupby(["anio", "province"])
    actual = collect_rows(sample_design.approx_sample_coverage(spark, data_dir))
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group((row["anio"], row["province"]))
        assert row["sample_rows"] == len(group)
        for metric, column in [
            ("people", "id_persona"),
            ("households", "id_hogar"),
            ("units", "upm"),
        ]:
            exact = group[column].nunique()
            assert row[metric] == (
                pytest.approx(exact, rel=0.05, abs=3) if exact else 0
            )


def test_bootstrap_is_deterministic_and_matches_linearization(spark, data_dir):
    actual = collect_rows(
        incomes.bootstrap_poverty_errors(spark, data_dir).orderBy("anio")
    )
    assert actual == collect_rows(
        incomes.bootstrap_poverty_errors(spark, data_dir).orderBy("anio")
    )
    persons = load_persons(data_dir).query("fexp > 0").dropna(subset=["anio", "upm"])
    persons["poor"] = persons.fexp.where(
        (persons.ingpc > 0) & (persons.ingpc < 91.43), 0
    )
    for row, (year, group) in zip(actual, persons.groupby("anio"), strict=True):
        x, y = group.groupby("upm")[["fexp", "poor"]].sum().to_numpy().T
        assert (row["anio"], row["units"], row["rate"]) == (
            year,
            len(x),
            pytest.approx(100 * y.sum() / x.sum()),
        )
        assert 0 <= row["ci_low"] <= row["ci_high"] <= 100
        if len(x) >= 30:
            linearized_se = 100 * np.linalg.norm(y - x * y.sum() / x.sum()) / x.sum()
            assert row["std_error"] == pytest.approx(linearized_se, rel=0.35)
            assert row["ci_low"] <= row["rate"] <= row["ci_high"]


def test_household_sampling_keeps_all_members_and_depends_only_on_id(
    spark, sample_dir, tmp_path
):
    actual = (
        households.sample_households(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("id_hogar")
    )
    persons = load_persons(sample_dir)
    assert actual.person_rows.to_dict() == persons.groupby("id_hogar").size().to_dict()
    assert (
        actual.rounds.to_dict()
        == persons.groupby("id_hogar").periodo.nunique().to_dict()
    )
    assert abs(actual.drawn.sum() - len(actual) / 10) <= 1.5 * len(actual) ** 0.5

    sampled_persons = persons[persons.id_hogar.isin(actual.index[actual.drawn])]
    written = pd.read_parquet(tmp_path / "sampled_persons")
    assert (len(written), written.fexp.sum()) == (
        len(sampled_persons),
        pytest.approx(10 * sampled_persons.fexp.sum()),
    )

    same_id_rows = builders.stored_rows(
        {"id_hogar": None}, *({"id_hogar": id_hogar} for id_hogar in actual.index)
    )
    rerun = households.sample_households(
        spark, builders.write_data(tmp_path / "others", persons=same_id_rows)
    )
    assert {
        row["id_hogar"]: row["drawn"] for row in collect_rows(rerun)
    } == actual.drawn.to_dict()


def test_raked_weights_match_all_marginal_totals(spark, data_dir):
    cell_keys = ["anio", "p02", "area", "nnivins"]
    earners = load_persons(data_dir).query(
        "fexp > 0 and condact in (1, 2, 3, 4, 6) and p02 in (1, 2) and area in ('1', '2')"
    )
    initial = (
        earners.query("ingrl < 999999").groupby(cell_keys).fexp.agg(["size", "sum"])
    )
    targets, weights = (
        earners.groupby(cell_keys).fexp.sum()[initial.index],
        initial["sum"],
    )
    for margin in cell_keys[1:] * 200:
        margin_totals = [
            series.groupby(["anio", margin]).transform("sum")
            for series in (targets, weights)
        ]
        weights = weights * margin_totals[0] / margin_totals[1]
    expected = initial.set_axis(["respondents", "start_weight"], axis=1).assign(
        raked_weight=weights, factor=weights / initial["sum"]
    )
    actual = (
        sample_design.rake_income_respondents(spark, data_dir)
        .toPandas()
        .set_index(cell_keys)
        .sort_index()
    )
    pd.testing.assert_frame_equal(actual, expected, check_index_type=False, rtol=1e-6)


def test_weight_trimming_matches_iterative_capping_and_rescaling(
    spark, data_dir, tmp_path, many_partitions
):
    expected = []
    for periodo, group in load_persons(data_dir).query("fexp > 0").groupby("periodo"):
        weights = group.fexp
        cap = 3.5 * group.fexp.mean()
        factor = 1.0
        for _ in range(50):
            is_capped = factor * weights > cap
            factor = (weights.sum() - cap * is_capped.sum()) / weights[~is_capped].sum()
        trimmed_weights = np.minimum(cap, factor * weights)
        labour_force = trimmed_weights[group.condact.between(1, 8)].sum()
        expected.append(
            {
                "periodo": periodo,
                "sample_rows": len(group),
                "capped_rows": int(is_capped.sum()),
                "cap": cap,
                "factor": factor,
                "effective_before": weights.sum() ** 2 / (weights**2).sum(),
                "effective_after": trimmed_weights.sum() ** 2
                / (trimmed_weights**2).sum(),
                "td_after": (
                    100
                    * trimmed_weights[group.condact.isin([7, 8])].sum()
                    / labour_force
                    if labour_force
                    else None
                ),
            }
        )
    assert any(row["capped_rows"] for row in expected)
    assert_same_rows(
        sample_design.trim_extreme_weights(spark, data_dir, str(tmp_path)), expected
    )
    written = pd.read_parquet(tmp_path / "trimmed_persons")
    assert written.final_weight.sum() == pytest.approx(written.fexp.sum())


def test_earnings_regression_matches_weighted_least_squares(spark, data_dir):
    earners = load_persons(data_dir).query(
        "fexp > 0 and 1 <= condact <= 6 and p02 in (1, 2) and 15 <= p03 <= 98 and p24 > 0"
        " and nnivins == nnivins and 0 < ingrl < 999999"
    )
    expected = []
    for year, g in earners.groupby("anio"):
        x = np.column_stack(
            [np.ones(len(g)), g.p02 == 2, g.p03, g.p03**2, g.nnivins, np.log(g.p24)]
        )
        y = np.log(g.ingrl.to_numpy())
        w = g.fexp.to_numpy()
        fit = dict.fromkeys(
            ["female_coef", "education_coef", "adjusted_gap", "r_squared"]
        )
        if len(g) >= 30:
            beta = np.linalg.lstsq(x * np.sqrt(w)[:, None], y * np.sqrt(w))[0]
            unexplained = (
                w @ (y - x @ beta) ** 2 / (w @ (y - np.average(y, weights=w)) ** 2)
            )
            fit = dict(
                zip(
                    fit,
                    [beta[1], beta[4], 100 * (1 - np.exp(beta[1])), 1 - unexplained],
                )
            )
        expected.append({"anio": int(year), "sample_rows": len(g), **fit})
    assert_same_rows(
        incomes.adjusted_pay_gap(spark, data_dir), expected, tolerance=1e-8
    )


def test_earnings_regression_is_null_for_degenerate_inputs(spark, tmp_path):
    overrides_by_year = {
        2020: lambda i: {},
        2021: lambda i: {"ingrl": 333.3},
        2022: lambda i: {"p24": 37},
        2023: lambda i: {"p03": 23 + 14 * (i % 3 == 0)},
        2024: lambda i: {"nnivins": 2 + i % 2},
    }
    persons = [
        {
            "periodo": f"{year}12",
            "fexp": 1.1 + i,
            "condact": 1,
            "p02": 1 + i % 2,
            "p03": 20 + i,
        }
        | {
            "p24": 10 + i % 7,
            "nnivins": i % 5,
            "ingrl": 100.0 + i * i % 41,
            **get_overrides(i),
        }
        for year, get_overrides in overrides_by_year.items()
        for i in range(40)
    ]
    fits_df = incomes.adjusted_pay_gap(
        spark, builders.write_data(tmp_path, persons=builders.stored_rows(*persons))
    )
    assert {row["anio"]: row["r_squared"] is None for row in collect_rows(fits_df)} == {
        y: y > 2020 for y in overrides_by_year
    }

"""Scalability tests: few shuffles, pruned scans, and large groups split across tasks."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from labourscope.operators.indicators import LABOUR
from labourscope.operators.joins import join_lookup
from labourscope.operators.keys import PERIOD_AND_AREA, with_indicator_keys
from labourscope.operators.ordering import with_row_numbers, with_running_totals
from labourscope.plans import incomes, incomes_sql, indicators, releases, reports
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import shared_folder
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_indicators_use_one_shuffle_eleven_columns_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        LABOUR.compute(
            with_indicator_keys(DataFolder(spark, sample_dir).table("persons")),
            *PERIOD_AND_AREA
        )
    )
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == 11
    assert "partial_sum" in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("job", [releases.missing_periods, reports.report_file_periods])
def test_file_name_jobs_prune_content_column(spark, sample_dir, plan_of, job):
    assert "content" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, many_partitions, plan_of, how
):
    df = spark.range(6000).selectExpr(
        "id", "IF(id < 4000, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(25).selectExpr("id AS key", "-id AS found")
    salted_df = join_lookup(
        df, lookup_df, ["key"], how, spread_by=["id"], broadcast_bytes=100
    )
    assert not re.search(r"BroadcastExchange\nInput.*found", plan_of(salted_df))
    assert "SortMergeJoin" in plan_of(salted_df)
    assert "SortMergeJoin" not in plan_of(join_lookup(df, lookup_df, ["key"], how))
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in salted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_running_totals_continue_across_partitions(spark, many_partitions):
    df = spark.range(1000).selectExpr(
        "int(id >= 900) AS key", "id AS value", "id % 7 AS amount"
    )
    rows = (
        with_running_totals(df, ["key"], "value", ["amount"]).orderBy("value").collect()
    )
    for group in (rows[:900], rows[900:]):
        sums = list(accumulate((row.amount for row in group), initial=0))
        assert [row[3:] for row in group] == [
            (a, b, sums[-1]) for a, b in zip(sums, sums[1:])
        ]


def test_row_numbers_continue_across_partitions(spark, many_partitions):
    numbered_df = with_row_numbers(
        spark.range(1000).selectExpr("1000 - id AS value"), ["value"], "no"
    )
    assert sorted(numbered_df.collect()) == [(i, i) for i in range(1, 1001)]


@pytest.mark.parametrize(
    "job",
    [
        incomes.income_quantiles,
        incomes.income_inequality,
        incomes.indicators_by_income_quintile,
    ],
)
def test_distributions_are_exact_when_groups_span_partitions(
    spark, odd_dir, many_partitions, job
):
    assert_same_rows(
        job(spark, odd_dir),
        run_sql(getattr(incomes_sql, job.__name__.upper()), odd_dir),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_weight_and_income_filters_are_pushed_down(spark, sample_dir, plan_of):
    pushed = re.search(
        "PushedFilters: .*", plan_of(incomes.pay_gap_by_industry(spark, sample_dir))
    )
    assert (
        "GreaterThan(fexp,0.0)" in pushed[0] and "GreaterThan(ingrl,0.0)" in pushed[0]
    )


def test_geo_dictionary_query_does_not_scan_persons(spark, sample_dir, plan_of):
    spark.sparkContext.setJobGroup("places", "A question about places")
    try:
        result_df = indicators.dashboard_sql(
            spark, sample_dir, "SELECT count(*) FROM geo_dictionary"
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    schema_lookups = 3
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("places"))
        <= schema_lookups
    )
    assert plan_of(result_df).count("ReadSchema") == 1 and "geo_dictionary" in plan_of(
        result_df
    )

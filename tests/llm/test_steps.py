from labourscope.llm.steps import (
    BROADCAST_THRESHOLD_CONF,
    bounded_sample,
    broadcast_if_small,
    store,
)


def test_broadcasts_only_tables_below_size_threshold(spark, no_broadcasts):
    def get_join_plan(notes_expr: str) -> str:
        lookup_df = store(spark.range(10).selectExpr("id", f"{notes_expr} AS notes"))
        return (
            spark.range(99)
            .join(broadcast_if_small(lookup_df), "id")
            ._jdf.queryExecution()
            .toString()
        )

    spark.conf.set(BROADCAST_THRESHOLD_CONF, "5000")
    assert "BroadcastHashJoin" in get_join_plan("array(named_struct('word', 'short'))")
    assert "SortMergeJoin" in get_join_plan(
        "array(named_struct('word', repeat('long', 500)))"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        bounded_sample(spark.range(0, 5000, 1, n), 40).collect() for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 40
    assert bounded_sample(spark.range(5), 40).count() == 5

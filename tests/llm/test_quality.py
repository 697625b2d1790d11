import zlib

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from labourscope.llm import queries
from labourscope.llm.quality import fit_labels, fit_preferences, text_features
from tests.llm.corpus import (
    assert_preserves_columns,
    sorted_rows,
    make_df,
    edge_case_rows,
    generate_text,
)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 60).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    true_labels = dict(sample_rows("labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_edge_case_rows_and_labels(spark):
    clean_rows = [(n, generate_text(n, 60)) for n in range(60)]
    documents_df = make_df(
        spark,
        clean_rows
        + [(n, generate_corrupted_text(n)) for n in range(60, 80)]
        + edge_case_rows(),
    )
    labels = [(n, int(n < 60)) for n in range(0, 80, 2)]
    labels += [
        (2, 1),
        (None, 0),
        (3, None),
        (5, 0),
        (5, 1),
        (900, 1),
        (904, 1),
        (7777, 0),
    ]
    result = fit_labels(
        documents_df, make_labels_df(spark, labels), max_pairs=25
    ).keep_good(documents_df)
    assert_preserves_columns(result)
    long_text_rows = [row for row in edge_case_rows() if len(row[1] or "") > 50]
    assert sorted_rows(
        result.filter("NOT doc_id <=> -7").select("doc_id", "text")
    ) == sorted_rows(clean_rows + long_text_rows)


def test_preference_ranker_quantile_threshold_does_not_split_ties(spark):
    pairs = [(generate_text(n, 60), generate_corrupted_text(n)) for n in range(30)] + [
        (None, "x"),
        ("x", ""),
    ]
    ranker = fit_preferences(
        make_df(spark, pairs, better=pa.string(), worse=pa.string())
    )
    rows = [(n, generate_text(1, 60) + " BUY!!" * 3 * min(n, 16)) for n in range(20)]
    documents_df = make_df(spark, rows)
    features_df = documents_df.select(text_features(col("text")).alias("features"))
    for reject_fraction, expected_count in ((0, 20), (0.15, 16), (0.5, 10), (1, 0)):
        filtered_df = ranker.rejecting(reject_fraction, features_df).keep_good(
            documents_df
        )
        assert sorted(row.doc_id for row in filtered_df.collect()) == list(
            range(expected_count)
        )


def test_single_class_or_empty_training_set_gives_neutral_score(spark):
    documents_df = make_df(spark, [(1, "some words"), (2, None)])
    for train_df, labels in ((documents_df, [(1, 1)]), (make_df(spark, []), [])):
        score = fit_labels(train_df, make_labels_df(spark, labels)).score(col("text"))
        assert sorted_rows(documents_df.select("doc_id", score)) == [
            (1, pytest.approx(0.5)),
            (2, 0.0),
        ]

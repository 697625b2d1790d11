import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from labourscope.llm import queries, vector_search
from labourscope.llm.vector_search import to_fixed_point, top_inner_products
from tests.llm.corpus import sorted_rows, make_df

INT64_MAX = 2**63 - 1


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = [
            (
                max(
                    -INT64_MAX,
                    min(
                        INT64_MAX, sum(a * b for a, b in zip(vectors[query_id], vector))
                    ),
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("bits", [1, 8])
def test_many_shards_and_blocks_match_brute_force(spark, bits):
    rng = random.Random(bits)
    vectors = {n: [rng.randint(-3, 3) for _ in range(6)] for n in range(200)}
    vectors |= {n: [3] * 6 for n in range(200, 300)}
    vectors |= {-5: [], 305: [9], 310: [0] * 6, 315: [2**40] * 6, 316: [-(2**62)] * 6}
    ignored_rows = [
        (None, [9] * 6),
        (400, None),
        (405, [9, None]),
        (5, vectors[5]),
        (10, [-9] * 6),
    ]
    vectors_df = make_vectors_df(spark, [*vectors.items(), *ignored_rows])
    result = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 4, bits, part_components=300
    )
    assert sorted_rows(result) == sorted_rows(
        brute_force_top_k(vectors, [n for n in vectors if n % 5 == 0], 4)
    )


def test_sample_embeddings_match_brute_force(spark, sample_dir, sample_rows):
    rows = sample_rows("embeddings", "vec_id", "embedding")
    vectors = {n: [math.floor(256 * x) for x in vector] for n, vector in rows}
    result = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted_rows(result) == sorted_rows(
        brute_force_top_k(vectors, [n for n in vectors if n % 50 == 0], 5)
    )


def test_refinement_stops_early_once_top_k_is_final(monkeypatch):
    vectors = np.arange(1000)[:, None]
    batch_sizes = []
    original_inner_products = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda q, v: batch_sizes.append(v.shape[1]) or original_inner_products(q, v),
    )
    nearest, _ = vector_search._refine_candidates(
        np.array([[1]]), vectors, -3 - vectors.T, 90 - vectors.T, 2
    )
    assert nearest.tolist() == [[999, 998]] and sum(batch_sizes) <= 8


def test_to_fixed_point_returns_null_for_non_finite_or_null_components(spark):
    rows = [([0.5, -0.001],), ([1, math.nan],), ([-math.inf],), ([None, 1],), (None,)]
    embeddings_df = make_df(spark, rows, embedding=pa.list_(pa.float32()))
    assert sorted_rows(
        embeddings_df.select(to_fixed_point(col("embedding"), 256))
    ) == sorted_rows([([128, -1],), *[(None,)] * 4])


def test_fewer_than_k_candidates(spark):
    vectors_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted_rows(top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_inner_products(empty_df, vectors_df).count()
        == top_inner_products(vectors_df, empty_df).count()
        == 0
    )

"""Exact top-k search by inner product over vector-approximation files (Weber et al., 1998).

Each vector shard has one VA-file, which quantizes every component to a cell index of a few bits.
The cells give lower and upper bounds on each distance, defined here as the negated inner product.
Exact vectors are scored in ascending lower-bound order until no remaining one can enter the top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from labourscope.llm.steps import store

_BLOCK = "part int, ids array<long>, vectors binary, kind string"
_FILE = f"{_BLOCK}, cells binary, lows binary, highs binary"
_BOUNDS_AT_ONCE = 1 << 20
_LARGEST_SCORE = np.iinfo(np.int64).max


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x), or return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    bits: int = 6,
    part_components: int = 1 << 21,
) -> DataFrame:
    """Return the top `k` vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `vector`; other columns are ignored. A query never
    matches its own ID, and ties go to the smaller ID. Rows with a null ID, vector or component are
    dropped, duplicate IDs keep their lexicographically greatest vector, and shorter vectors are
    zero-padded. Scores are clamped to 64 bits. If either input is empty, so is the result.

    Vectors and queries are hash-partitioned by ID into about `part_components` components per
    partition, and a task holds one partition of each at a time. Nothing is broadcast, so both
    inputs may be of any size.
    """
    if k < 1 or not 1 <= bits <= 8:
        raise ValueError("k must be positive, and bits between 1 and 8")
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    shards, n_shards = _partition_vectors(
        vectors, part_components, at_least=parallelism
    )
    blocks, n_blocks = _partition_vectors(queries, part_components, at_least=1)

    def build_va_file(table: pa.Table) -> pa.Table:
        return _build_approximation_file(table, bits, k)

    def build_query_block(table: pa.Table) -> pa.Table:
        return _serialize_partition(table, *_to_matrix(table))

    def replicate_for_join(
        df: DataFrame, key: str, other_key: str, n_replicas: int
    ) -> DataFrame:
        other_key_col = explode(sequence(lit(0), lit(n_replicas - 1))).alias(other_key)
        row_struct = struct("*").alias(f"{key}s")
        return store(df).select(col("part").alias(key), other_key_col, row_struct)

    files_df = replicate_for_join(
        shards.applyInArrow(build_va_file, _FILE), "shard", "block", n_blocks
    )
    blocks_df = replicate_for_join(
        blocks.applyInArrow(build_query_block, _BLOCK), "block", "shard", n_shards
    )
    shard_top_k_df = files_df.join(
        blocks_df.hint("merge"), ["shard", "block"]
    ).mapInArrow(partial(_search_files, k), "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = shard_top_k_df.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _partition_vectors(
    df: DataFrame, part_components: int, at_least: int
) -> tuple[GroupedData, int]:
    """Return the valid, deduplicated rows grouped by hash partition, and the partition count."""
    valid_df = df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduped_df = store(
        valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(col("vector").cast("array<long>")).alias("vector")
        )
    )
    count, n_dims = deduped_df.agg(F.count("*"), F.max(size("vector"))).first()
    n_partitions = max(at_least, math.ceil(count * (n_dims or 1) / part_components))
    partition_id = pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")
    return deduped_df.withColumn("part", partition_id).groupBy("part"), n_partitions


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted IDs and their vectors as a zero-padded matrix."""
    table = table.sort_by("vec_id")
    vector_lists = table["vector"].combine_chunks()
    lengths = vector_lists.value_lengths().to_numpy()
    vectors = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        vector_lists.flatten().to_numpy()
    )
    return table["vec_id"].to_numpy(), vectors


def _serialize_partition(
    table: pa.Table, ids: np.ndarray, vectors: np.ndarray, **extra_arrays: np.ndarray
) -> pa.Table:
    """Serialize a partition to one row, downcasting the vectors to the smallest dtype that fits."""
    downcast = vectors.astype(np.min_scalar_type(min(vectors.min(), ~vectors.max())))
    packed = {
        name: [array.tobytes()]
        for name, array in {"vectors": downcast, **extra_arrays}.items()
    }
    return pa.table(
        {
            "part": table["part"][:1],
            "ids": [ids],
            "kind": [downcast.dtype.str],
            **packed,
        }
    )


def _deserialize_partition(row: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    ids = row["ids"].values.to_numpy()
    vectors = np.frombuffer(row["vectors"].as_py(), row["kind"].as_py())
    return ids, vectors.reshape(len(ids), -1).astype(np.int64)


def _build_approximation_file(table: pa.Table, bits: int, k: int) -> pa.Table:
    """Quantize each dimension into equal-frequency cells and record each cell's min and max."""
    ids, vectors = _to_matrix(table)
    # Only the first k + 1 duplicates of a vector can appear in a result: k, plus one in case the
    # query itself is among them.
    group_ids = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    group_order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.arange(len(ids)) - np.searchsorted(
        group_ids[group_order], group_ids[group_order]
    )
    eligible_indices = np.sort(group_order[rank_in_group <= k])
    ids, vectors = ids[eligible_indices], vectors[eligible_indices]

    n_cells, n_dims = 1 << bits, vectors.shape[1]
    lows = np.sort(vectors, axis=0)[np.arange(n_cells) * len(ids) // n_cells]
    cells = np.column_stack(
        [np.searchsorted(lows[:, d], vectors[:, d], "right") - 1 for d in range(n_dims)]
    )
    highs = lows.copy()
    np.maximum.at(highs, (cells, np.arange(n_dims)), vectors)
    return _serialize_partition(
        table, ids, vectors, cells=cells.astype(np.uint8), lows=lows, highs=highs
    )


def _search_files(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, block in zip(batch["shards"], batch["blocks"]):
            yield from _search_file(file, block, k)


def _search_file(
    file: pa.StructScalar, block: pa.StructScalar, k: int
) -> Iterator[pa.RecordBatch]:
    (ids, vectors), (query_ids, queries) = _deserialize_partition(
        file
    ), _deserialize_partition(block)
    cell_bounds = _compute_cell_bounds(file, vectors.shape)
    n_dims = min(vectors.shape[1], queries.shape[1])
    centres, radii, vectors, queries = (
        matrix[:, :n_dims] for matrix in (*cell_bounds, vectors, queries)
    )
    batch_size = max(1, _BOUNDS_AT_ONCE // max(len(ids), 2 * k * n_dims))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        estimate = -batch_queries.astype(float) @ centres.T
        margin = np.abs(batch_queries, dtype=float) @ radii.T
        lower, upper = np.clip(
            [estimate - margin, estimate + margin], -_LARGEST_SCORE, _LARGEST_SCORE
        )
        self_matches = np.nonzero(batch_ids[:, None] == ids)
        lower[self_matches] = upper[self_matches] = np.inf
        nearest, distances = _refine_candidates(batch_queries, vectors, lower, upper, k)
        rows, ranks = np.nonzero(nearest < len(ids))
        result_columns = [
            batch_ids[rows],
            ids[nearest[rows, ranks]],
            -distances[rows, ranks],
        ]
        yield pa.record_batch(result_columns, ["query_id", "vec_id", "score"])


def _compute_cell_bounds(
    file: pa.StructScalar, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and radii of each vector's cell, widened to cover rounding error."""
    cells = np.frombuffer(file["cells"].as_py(), np.uint8).reshape(shape)
    edges = (np.frombuffer(file[name].as_py(), np.int64) for name in ("lows", "highs"))
    lows, highs = (
        np.take_along_axis(edge.reshape(-1, shape[1]) / 2, cells, 0) for edge in edges
    )
    tolerance = (np.abs(lows) + np.abs(highs)) * shape[1] * 2.0**-48
    return lows + highs, highs - lows + tolerance


def _refine_candidates(
    queries: np.ndarray,
    vectors: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates by ascending lower bound until the next bound exceeds the kth best distance.

    Only lower bounds up to the kth smallest upper bound need sorting. Returns the indices and
    distances of the nearest neighbours; an index of `len(vectors)` means no match.
    """
    n_vectors = len(vectors)
    kth = min(k, len(vectors)) - 1
    n_candidates = (lower <= np.partition(upper, kth)[:, [kth]]).sum(axis=1).max()
    candidates = np.argpartition(lower, n_candidates - 1)[:, :n_candidates]
    candidates = np.take_along_axis(
        candidates, np.take_along_axis(lower, candidates, 1).argsort(), 1
    )
    nearest = np.full((len(queries), k), n_vectors)
    distances = np.full((len(queries), k), _LARGEST_SCORE)
    active = np.arange(len(queries))
    for start in range(0, n_candidates, 2 * k):
        active = active[
            lower[active, candidates[active, start]] <= distances[active, -1]
        ]
        if not len(active):
            break
        batch_indices = candidates[active, start : start + 2 * k]
        exact_distances = -_inner_products(queries[active], vectors[batch_indices])
        is_self_match = np.isinf(lower[active[:, None], batch_indices])
        merged_indices = np.hstack(
            [nearest[active], np.where(is_self_match, n_vectors, batch_indices)]
        )
        merged_distances = np.hstack(
            [
                distances[active],
                np.where(is_self_match, _LARGEST_SCORE, exact_distances),
            ]
        )
        top_k = np.lexsort((merged_indices, merged_distances))[:, :k]
        nearest[active] = np.take_along_axis(merged_indices, top_k, 1)
        distances[active] = np.take_along_axis(merged_distances, top_k, 1)
    return nearest, distances


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products between each query and its candidate vectors.

    Falls back to Python integers and clamps the result if int64 could overflow.
    """
    max_product = (
        np.abs(queries, dtype=float).max() * np.abs(vectors, dtype=float).max()
    )
    if max_product * queries.shape[1] < 2.0**62:
        return np.einsum("qd,qnd->qn", queries, vectors)
    products = (queries.astype(object)[:, None] * vectors.astype(object)).sum(axis=2)
    return np.clip(products, -_LARGEST_SCORE, _LARGEST_SCORE).astype(np.int64)

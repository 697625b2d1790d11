"""Exact Hamming-distance self-join of 64-bit fingerprints with vantage-point trees.

Each node partitions fingerprints by their distance from its vantage point. By the triangle
inequality, a search of radius r descends into both branches only within r of the split boundary.
The top levels of a tree are built from a sample, with shards as leaves. Each fingerprint has one
primary shard and is replicated to shards that its search radius overlaps. Tasks build the remaining
levels locally within each shard.

Distances over 64 bits concentrate around 32, where a radius of 3 prunes little. However, a pair
within r bits is within r // 2 in at least one 32-bit half, so one tree is built per half. Its nodes
split on that half where possible, and fall back to all 64 bits when the half no longer
distinguishes the fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from labourscope.llm.components import union_nodes
from labourscope.llm.steps import bounded_sample
from labourscope.llm.texts import batch_by_size

SHARD_SIZE = 1 << 15
# Sample size per shard, and the overall cap, for building the top levels of the trees.
SAMPLE_PER_SHARD = 128
MAX_SAMPLE = 1 << 21

_ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
_HALF_MASKS = (np.uint64(0x00000000FFFFFFFF), np.uint64(0xFFFFFFFF00000000))
_VANTAGE_TRIALS = 8
_LEAF_COMPARISONS = 1 << 17
_LINKS_PER_BATCH = 1 << 20
_ROUTING_BATCH_SIZE = 1 << 18

# (vantage point, bit mask, boundary distance, search radius on the masked bits)
type Split = tuple[np.uint64, np.uint64, int, int]
# Either a shard ID (leaf) or a split with its inner and outer subtrees.
type Tree = int | tuple[Split, Tree, Tree]


def find_close_pairs(
    fingerprints_df: DataFrame,
    max_distance: int,
    spanning: bool = False,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each pair (`one`, `other`) of distinct `fingerprint` values within `max_distance` once.

    With `spanning`, each shard emits star graphs with the same connected components as its pairs,
    so a dense cluster needs only one edge per member.
    """
    n_shards = math.ceil(fingerprints_df.count() / shard_size)
    trees = [0, 0]
    if n_shards > 1:
        sample_df = bounded_sample(
            fingerprints_df, min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE)
        )
        points = _as_uint64(sample_df.toArrow()["fingerprint"])
        leaf_size = max(math.ceil(len(points) / n_shards), min(shard_size, 16))
        shard_ids = iter(range(2 * len(points)))
        trees = [
            _build_tree(points, half, max_distance, leaf_size, shard_ids)
            for half in range(2)
        ]
    broadcast_trees = fingerprints_df.sparkSession.sparkContext.broadcast(trees)
    routed_df = fingerprints_df.mapInArrow(
        partial(_route_to_shards, broadcast_trees),
        "half long, shard long, fingerprint long, resident boolean",
    )

    def search(table: pa.Table) -> pa.Table:
        return _search_shard(table, max_distance, spanning)

    return routed_df.groupBy("half", "shard").applyInArrow(
        search, "one long, other long"
    )


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _choose_split(points: np.ndarray, half: int, max_distance: int) -> Split:
    """Return the candidate split that prunes the most pairs. Needs at least two distinct points."""
    sample = points[:: max(1, len(points) // 256)]
    vantage_points = sample[:: max(1, len(sample) // _VANTAGE_TRIALS)]
    candidates = []
    for mask, radius in (
        (_HALF_MASKS[half], max_distance // 2),
        (_ALL_BITS, max_distance),
    ):
        distances = np.bitwise_count((vantage_points[:, None] ^ sample) & mask)
        bins = distances + 130 * np.arange(len(vantage_points))[:, None]
        counts = np.bincount(bins.ravel(), minlength=130 * len(vantage_points))
        n_inside = counts.reshape(-1, 130).cumsum(axis=1)
        n_outside = len(sample) - n_inside
        # If no boundary prunes any pairs, the most balanced split still shrinks the branches.
        gain = n_inside[:, :64] * (
            n_outside[:, radius : radius + 64] + n_outside[:, :64] / 16
        )
        trial, boundary = np.unravel_index(gain.argmax(), gain.shape)
        candidates.append(
            (gain.max(), (vantage_points[trial], mask, int(boundary), radius))
        )
    return max(candidates)[1]


def _signed_boundary_distance(points: np.ndarray, split: Split) -> np.ndarray:
    """Return each point's signed distance from the boundary; <= 0 means the inner branch."""
    vantage_point, mask, boundary, _ = split
    return np.bitwise_count((points ^ vantage_point) & mask).view(np.int8) - np.int8(
        boundary
    )


def _build_tree(
    points: np.ndarray,
    half: int,
    max_distance: int,
    leaf_size: int,
    shard_ids: Iterator[int],
) -> Tree:
    if len(points) <= leaf_size:
        return next(shard_ids)
    split = _choose_split(points, half, max_distance)
    is_inner = _signed_boundary_distance(points, split) <= 0
    branches = points[is_inner], points[~is_inner]
    return split, *(
        _build_tree(branch, half, max_distance, leaf_size, shard_ids)
        for branch in branches
    )


def _assign_branches(
    points: np.ndarray, is_primary: np.ndarray, split: Split
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a routing mask and the routed points' primary flags for the inner, then outer branch.

    Primary points are only replicated outwards, so a pair that straddles the boundary is compared
    once.
    """
    distances = _signed_boundary_distance(points, split)
    radius = split[3]
    inner_mask = distances <= np.where(is_primary, 0, radius)
    outer_mask = distances > -radius
    yield inner_mask, is_primary[inner_mask]
    yield outer_mask, (is_primary & (distances > 0))[outer_mask]


def _route_to_shards(
    trees: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def traverse(
        tree: Tree, points: np.ndarray, is_primary: np.ndarray
    ) -> Iterator[tuple]:
        if isinstance(tree, int):
            yield np.full(len(points), tree), points.view(np.int64), is_primary
        elif len(points):
            for branch, (mask, primary_flags) in zip(
                tree[1:], _assign_branches(points, is_primary, tree[0])
            ):
                yield from traverse(branch, points[mask], primary_flags)

    for batch_group in batch_by_size(filter(len, batches), len, _ROUTING_BATCH_SIZE):
        points = np.concatenate(
            [_as_uint64(batch["fingerprint"]) for batch in batch_group]
        )
        for half, tree in enumerate(trees.value):
            assignments = traverse(tree, points, np.ones(len(points), bool))
            shard_ids, fingerprints, is_primary = map(np.concatenate, zip(*assignments))
            yield pa.record_batch(
                [np.full(len(shard_ids), half), shard_ids, fingerprints, is_primary],
                ["half", "shard", "fingerprint", "resident"],
            )


def _search_tree(
    points: np.ndarray, is_primary: np.ndarray, half: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield, per leaf, the indices of close pairs assigned to `half` that include a primary point."""
    stack = [(np.arange(len(points)), is_primary)]
    while stack:
        indices, is_primary = stack.pop()
        primary_indices = indices[is_primary]
        if (
            len(primary_indices) > 1
            and len(primary_indices) * len(indices) > _LEAF_COMPARISONS
        ):
            split = _choose_split(points[primary_indices], half, max_distance)
            branches = _assign_branches(points[indices], is_primary, split)
            stack += [
                (indices[mask], primary_flags) for mask, primary_flags in branches
            ]
            continue
        differences = points[indices][:, None] ^ points[primary_indices]
        rows, columns = np.nonzero(np.bitwise_count(differences) <= max_distance)
        in_first_half = (
            np.bitwise_count(differences[rows, columns] & _HALF_MASKS[0])
            <= max_distance // 2
        )
        dedup_mask = (in_first_half == (half == 0)) & (
            ~is_primary[rows] | (indices[rows] < primary_indices[columns])
        )
        yield np.stack(
            [indices[rows[dedup_mask]], primary_indices[columns[dedup_mask]]]
        )


def _search_shard(table: pa.Table, max_distance: int, spanning: bool) -> pa.Table:
    table = table.sort_by("fingerprint")
    fingerprints = table["fingerprint"].to_numpy()
    is_primary = table["resident"].to_numpy()
    roots = np.arange(len(fingerprints))
    edge_buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in _search_tree(
        fingerprints.view(np.uint64), is_primary, table["half"][0].as_py(), max_distance
    ):
        edge_buffer.append(edges)
        n_buffered += edges.shape[1]
        if spanning and n_buffered > _LINKS_PER_BATCH:
            union_nodes(roots, *np.hstack(edge_buffer))
            edge_buffer, n_buffered = edge_buffer[:1], 0
    src, dst = np.hstack(edge_buffer)
    if spanning:
        union_nodes(roots, src, dst)
        src = np.flatnonzero(roots != np.arange(len(fingerprints)))
        dst = roots[src]
    return pa.table({"one": fingerprints[src], "other": fingerprints[dst]})

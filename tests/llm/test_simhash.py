import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from labourscope.llm import queries
from labourscope.llm.components import connected_components
from labourscope.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from labourscope.llm.vantage_trees import find_close_pairs
from tests.llm.corpus import (
    assert_preserves_columns,
    sorted_rows,
    make_df,
    edge_case_rows,
    generate_text,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows, max_bits=3):
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for i in range(len(rows)):
        for j in range(i):
            if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_bits:
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters):
        yield doc_id, fingerprint, min(
            {rows[i][0] for i in cluster} - {None}, default=None
        )


def near_duplicate_rows():
    words = generate_text(1, 300).split()
    variants = [
        " ".join(words[:i] + ["CHANGED"] + words[i + 1 :]) for i in range(0, 300, 9)
    ]
    return edge_case_rows() + list(
        enumerate([*variants, "Two words", "two\x0bWORDS", "two\xa0words"])
    )


def test_edge_case_documents_match_brute_force(spark, no_broadcasts):
    result = find_near_duplicate_groups(
        make_df(spark, near_duplicate_rows()), shard_size=6
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in sorted_rows(result)
    ]
    assert sorted_rows(unsigned_rows) == sorted_rows(
        brute_force_clusters(near_duplicate_rows())
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = brute_force_clusters(sample_rows("documents", "doc_id", "text"))
    assert sorted_rows(queries.simhash_components(spark, sample_dir)) == sorted_rows(
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in expected
    )


@pytest.mark.parametrize("max_bits, shard_size", [(3, 100), (6, 2000)])
def test_vantage_point_trees_find_each_pair_once(spark, max_bits, shard_size):
    rng, fingerprints = random.Random(max_bits), set()
    for centre in [rng.getrandbits(64) for _ in range(150)] + [0] * 50:
        for _ in range(15):
            fingerprints.add(
                centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
            )
    fingerprints |= {rng.getrandbits(14) << 40 | 77 for _ in range(1000)}
    points = np.sort(np.array(list(fingerprints), np.uint64).view(np.int64))
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    expected = points[np.argwhere(np.triu(distances <= max_bits, 1))].tolist()
    pairs_df = find_close_pairs(
        spark.createDataFrame(pa.table({"fingerprint": points})),
        max_bits,
        shard_size=shard_size,
    )
    assert sorted(map(sorted, sorted_rows(pairs_df))) == expected


def test_connected_components_on_long_chain_and_star_graphs(spark, tmp_path):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 700)), (7, 7)]
    edges_df = make_df(spark, edges, one=pa.int64(), other=pa.int64())
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert sorted_rows(connected_components(edges_df, str(tmp_path))) == sorted_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = near_duplicate_rows() + [(904, generate_text(904, 50))] * 30
    result = drop_near_duplicates(make_df(spark, rows))
    assert_preserves_columns(result)
    representatives = {row for row in brute_force_clusters(rows) if row[0] == row[2]}
    assert sorted_rows(result.select("doc_id")) == sorted_rows(
        row[:1] for row in representatives
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).count() == 0

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from labourscope.llm import queries
from labourscope.llm.repeated_passages import remove_repeated_passages
from labourscope.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import sorted_rows, make_df, edge_case_rows, generate_text


def brute_force_passage_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + window]) for t in texts for pos in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                duplicate_mask[pos : pos + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(b"ab\x00\xff"), max_size=300).map(bytes))
@example(b"ab" * 400)
@example(b"\x00" * 500)
@example(generate_text(1, 900).encode())
def test_suffix_array_and_lcp_match_naive_sort(data):
    suffix_array = sorted(range(len(data)), key=lambda pos: data[pos:])
    assert build_suffix_array(data).tolist() == suffix_array
    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert (
        compute_permuted_lcp(data, np.array(suffix_array))[suffix_array][1:].tolist()
        == expected_lcp
    )


def passage_edge_case_rows():
    shared = generate_text(1, 200).encode("ascii", "ignore").decode()
    return edge_case_rows() + [
        (1, f"<{shared[:200]}>"),
        (2, f"[{shared[:200]}]"),
        (3, f"<{shared[300:499]}>"),
        (4, f"[{shared[300:499]}]"),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, "abc" * 3000),
        (8, f"{generate_text(8, 60)}|{generate_text(9, 30)}|{generate_text(8, 60)}"),
        (9, shared[600:700]),
        (10, shared[700:800]),
        (11, shared[600:800]),
        (12, generate_text(903, 30_000)[60_000:61_000]),
    ]


def test_edge_case_documents_match_brute_force(spark):
    result = remove_repeated_passages(make_df(spark, passage_edge_case_rows()))
    assert sorted_rows(result) == sorted_rows(
        brute_force_passage_dedup(passage_edge_case_rows(), 200)
    )


def test_skewed_anchor_is_split_without_losing_matches(spark, no_broadcasts):
    rows = [
        (n, f"{generate_text(n % 90, 4)} all rights are reserved {generate_text(n, 4)}")
        for n in range(120)
    ]
    result = remove_repeated_passages(make_df(spark, rows), window=32, shard_bytes=300)
    assert sorted_rows(result) == sorted_rows(brute_force_passage_dedup(rows, 32))


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_passage_dedup(
            sample_rows("documents", "doc_id", "text"), 200
        )
    ]
    assert sorted_rows(
        queries.repeated_passage_removal(spark, sample_dir)
    ) == sorted_rows(expected)


def test_accepts_empty_input_and_rejects_short_window(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeated_passages(make_df(spark, []), window=3)

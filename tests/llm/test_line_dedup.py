import random
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, least, levenshtein, lit

from labourscope.llm import line_dedup
from labourscope.llm.edit_join import banded_distance, code_points
from labourscope.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    find_similar_lines,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    sorted_rows,
    make_df,
    edge_case_rows,
    generate_text,
)


def apply_random_edits(
    line: str, num_edits: int, rng: random.Random, alphabet: str
) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos] + rng.choice(["", *alphabet]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def variants(seed: int) -> list[str]:
    rng = random.Random(seed)
    bases = ["".join(rng.choices("abcde", k=size)) for size in (2, 5, 9, 17, 40)] + [
        "a" * 12
    ]
    lines = (
        apply_random_edits(rng.choice(bases), rng.randint(0, 4), rng, "abe")
        for _ in range(300)
    )
    return [line for line in lines if line]


def brute_force_similar_pairs(lines: list[str], max_edits: int) -> list[tuple]:
    pairs = pa.table(
        list(zip(*combinations(dict.fromkeys(lines), 2))), ["earlier", "later"]
    )
    # DuckDB's levenshtein counts bytes, so map multi-byte characters to digits (unused in the input).
    operands = ", ".join(
        f"translate({column}, 'é一', '01')" for column in pairs.column_names
    )
    distances = duckdb.from_arrow(pairs).select(
        f"*, levenshtein({operands}) AS distance"
    )
    return distances.filter(f"distance <= {max_edits}").fetchall()


@pytest.mark.parametrize("max_edits", [0, 2, 7])
def test_banded_distance_matches_capped_levenshtein(spark, max_edits):
    rng, pairs = random.Random(max_edits), []
    for _ in range(3000):
        line = "".join(rng.choices("ab😀", k=rng.randint(10, 90)))
        edited = apply_random_edits(line, rng.randint(0, max_edits + 2), rng, "aé😀")
        pairs.append(sorted([line, edited], key=len, reverse=True))
    pairs_df = make_df(spark, pairs, a=pa.string(), b=pa.string())
    banded = banded_distance(col("x"), col("y"), max_edits)
    code_points_df = pairs_df.withColumns(
        {"x": code_points(pairs_df.a), "y": code_points(pairs_df.b)}
    )
    distances = sorted_rows(
        code_points_df.select(banded, least(levenshtein("a", "b"), lit(max_edits + 1)))
    )
    assert all(actual == expected for actual, expected in distances)


@pytest.mark.parametrize("max_edits", [1, 3])
def test_finds_all_pairs_when_buckets_are_sliced(spark, monkeypatch, max_edits):
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 3)
    lines = variants(max_edits)
    pairs_df = find_similar_lines(
        make_df(spark, list(enumerate(lines))), max_edits, min_length=1
    )
    assert sorted_rows(pairs_df) == sorted_rows(
        brute_force_similar_pairs(lines, max_edits)
    )


def test_documents_match_brute_force(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(line_dedup, "SLICE_LINES", 9)
    lines = variants(2)
    similar_pairs = brute_force_similar_pairs(
        [line for line in lines if len(line) >= 8], 2
    )
    rows, expected = [], []
    for start in range(0, len(lines), 7):
        doc_lines = lines[start : start + 7]
        first_seen = [
            line for i, line in enumerate(doc_lines, start) if line not in lines[:i]
        ]
        retained = [
            line
            for line in first_seen
            if all(line != later for _, later, _ in similar_pairs)
        ]
        rows.append((start, "\n".join(doc_lines)))
        counts = (
            len(doc_lines),
            len(doc_lines) - len(first_seen),
            len(first_seen) - len(retained),
        )
        expected.append((start, "\n".join(retained), *counts))
    result = deduplicate_lines(make_df(spark, rows), min_length=8)
    assert sorted_rows(result) == sorted_rows(expected)


def test_edge_cases_preserve_columns_and_emptied_documents_are_dropped(spark):
    line = generate_text(1, 12)
    long_line = generate_text(903, 30_000)
    unchanged_rows = edge_case_rows() + [(1, f"{line}\n\nYes.\n\nYet.")]
    rows_with_duplicates = [
        (2, f"{line}!\n\nYes.\nnew\nnew"),
        (3, f"{line}\n \n"),
        (None, f"{line}\nmine"),
        (950, f"é{long_line[:-1]}\nend"),
    ]
    result = drop_repeated_lines(make_df(spark, unchanged_rows + rows_with_duplicates))
    assert_preserves_columns(result)
    expected = unchanged_rows + [(2, "\nnew"), (None, "mine"), (950, "end")]
    assert sorted_rows(result.select("doc_id", "text")) == sorted_rows(expected)


def test_null_text_and_empty_input(spark):
    assert sorted_rows(deduplicate_lines(make_df(spark, [(1, None)]))) == [
        (1, None, 0, 0, 0)
    ]
    assert deduplicate_lines(make_df(spark, [])).count() == 0


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = line_dedup._LineIndex._verified

    def spy_verified(index, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verified(index, pairs_df)

    monkeypatch.setattr(line_dedup._LineIndex, "_verified", spy_verified)
    rows = [
        (n, f"The same line but for {chr(0x4E00 + n)} in the middle")
        for n in range(3000)
    ]
    assert sorted_rows(drop_repeated_lines(make_df(spark, rows)).select("doc_id")) == [
        (0,)
    ]
    assert sum(candidate_counts) < 10 * len(rows)


def test_template_variants_are_partitioned_by_variable_field(spark, monkeypatch):
    pair_counts = []
    original_partition = line_dedup._LineIndex._parted_by_cores

    def spy_partition(index, members_df):
        partitioned_df = original_partition(index, members_df)
        for df in (members_df, partitioned_df):
            pair_counts.append(
                df.groupBy("family").count().selectExpr("sum(count * count)").first()[0]
            )
        return partitioned_df

    monkeypatch.setattr(line_dedup._LineIndex, "_parted_by_cores", spy_partition)
    monkeypatch.setattr(line_dedup, "FAMILY_LINES", 8)
    rng = random.Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyzé一"
    fields = [
        "".join(rng.choices(alphabet, k=size)) for size in [7] * 1200 + [*range(5)] * 8
    ]
    fields += [
        apply_random_edits(field, rng.randint(1, 3), rng, alphabet)
        for field in fields[-200:]
    ]
    lines = [
        f"Your parcel with the code {field} is on its way to you" for field in fields
    ]
    pairs_df = find_similar_lines(make_df(spark, list(enumerate(lines))))
    assert sorted_rows(pairs_df) == sorted_rows(brute_force_similar_pairs(lines, 2))
    before, after = pair_counts
    assert after < before / 3


def test_edit_distance_counts_unicode_code_points(spark):
    lines = [
        "a plain line of some length",
        "á plain line of some length😀",
        "一二三四五六七八九十" * 2,
    ]
    lines += [lines[2][1:], lines[2][::-1]]
    pairs_df = find_similar_lines(make_df(spark, list(enumerate(lines))))
    assert sorted_rows(pairs_df) == sorted_rows(
        [(lines[0], lines[1], 2), (lines[2], lines[3], 1)]
    )

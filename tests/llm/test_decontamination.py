import hashlib
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from labourscope.llm import queries
from labourscope.llm.decontamination import (
    PART_BYTES,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    sorted_rows,
    make_df,
    edge_case_rows,
    generate_text,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"zero {QUESTION}"),
    (11, "Short, ÉTÉ item"),
    (12, "abcdefgh1stuvwxyz"),
    (13, "?!"),
    (14, None),
    (None, "no name"),
    (15, generate_text(903, 30_000)[-90:]),
]
DOCUMENTS = edge_case_rows() + [
    (1, f"é {QUESTION.upper().replace(' ', '_-')}; rest"),
    (2, QUESTION.replace("six", "6")),
    (3, "short ÉtÉ\nitem, short été item"),
    (4, "abcdefgh2stuvwxyz"),
    (5, "abcdefgh1stuvwxyz no name"),
    (5, "abcdefgh1stuvwxyz no name"),
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force_contamination(rows, items):
    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index[words[i : i + 10]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for i, size in ((i, n) for n in ngram_sizes for i in range(len(words) - n + 1)):
            if words[i : i + size] in ngram_index:
                matched_positions.update(range(i, i + size))
                matched_ids |= ngram_index[words[i : i + size]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 1500])
def test_edge_cases_match_brute_force_regardless_of_part_size(spark, part_bytes):
    documents = make_df(spark, DOCUMENTS)
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS)
    result = find_contamination(documents, benchmark, part_bytes=part_bytes).drop(
        "spans"
    )
    assert sorted_rows(result) == sorted_rows(
        brute_force_contamination(DOCUMENTS, BENCHMARK_ITEMS)
    )


def test_sample_documents_match_brute_force(spark, sample_dir, sample_rows):
    rows = sample_rows("documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, ids in brute_force_contamination(
            rows, sample_rows("benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sorted_rows(expected)


def test_removes_contaminated_documents_or_spans(spark):
    documents = make_df(spark, DOCUMENTS)
    benchmark = make_benchmark_df(spark, BENCHMARK_ITEMS[:4])
    clean_rows = [row for row in DOCUMENTS if row[0] not in (1, 3)]
    redacted_rows = [(1, "é ; rest"), (3, ", short été item")]
    for mode, expected in (
        ("documents", clean_rows),
        ("spans", clean_rows + redacted_rows),
    ):
        result = decontaminate(documents, benchmark, mode)
        assert_preserves_columns(result)
        assert sorted_rows(result.select("doc_id", "text")) == sorted_rows(expected)


def test_empty_tables(spark):
    assert decontaminate(
        make_df(spark, DOCUMENTS), make_benchmark_df(spark, [])
    ).count() == len(DOCUMENTS)
    assert (
        find_contamination(
            make_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )

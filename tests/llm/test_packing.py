import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labourscope.llm import queries
from labourscope.llm.packing import PackingPlan, Piece, pack_documents, pack_tiers
from labourscope.llm.tokens import Encoder
from tests.llm.corpus import make_df, edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return Encoder(tokenizer.to_str(), by_word=True)


def encode_text(tokenizer, text) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list[dict]) -> list[tuple[int, int]]:
    """Return (length, tier) per sequence, asserting its pieces are contiguous and non-empty."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"] == lengths[piece["sequence_id"], piece["tier"]]
            and piece["length"]
        )
        lengths[piece["sequence_id"], piece["tier"]] += piece["length"]
    return [(length, tier) for (_, tier), length in lengths.items()]


FRAGMENTS = [*" \n\t\x0b\x1c\x85\xa0aΣİé'.7😀\x00", "'s", "<|endoftext|>"]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, word_encoder, texts):
    expected = [
        np.array(encode_text(tokenizer, text), "<u4").tobytes() for text in texts
    ]
    assert word_encoder.encode(texts) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 150)))
def test_pack_tiers_fills_windows_and_assigns_each_token_once(lengths):
    packed, remainder = pack_tiers(
        [Piece(n, 0, doc_id, b"") for doc_id, n in enumerate(lengths)], (4, 16, 64)
    )
    assert all(
        sum(p.length for p in window) == tier
        for tier in packed
        for window in packed[tier]
    )
    assert sum(piece.length for piece in remainder) < 4
    pieces = remainder + [
        piece for windows in packed.values() for window in windows for piece in window
    ]
    assert sorted((p.doc_id, p.start + n) for p in pieces for n in range(p.length)) == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


def test_long_window_is_filled_with_unsplit_short_document():
    packed, _ = pack_tiers([Piece(n, 0, n, b"") for n in (50, 14, 9, 7)], (16, 64))
    lengths = {
        tier: [[piece.length for piece in w] for w in packed[tier]] for tier in packed
    }
    assert lengths == {64: [[50, 14]], 16: [[9, 7]]}


def test_sample_documents_round_trip_with_minimal_padding(
    spark, sample_dir, sample_rows, tokenizer
):
    rows = sample_rows("documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 2], "<u4")
        for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).toArrow().to_pylist()
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[start : start + piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert sum(length != tier for length, tier in lengths) <= 1
    assert len({tier for _, tier in lengths}) > 1


def test_edge_cases_in_small_pools_produce_balanced_steps(spark, tokenizer_dir):
    tokenizer_path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = edge_case_rows() + [(n, generate_text(n, 1 + n % 40)) for n in range(800)]
    plan = PackingPlan(tiers=(16, 64), devices=2, device_tokens=128, pool_tokens=30_000)
    result = pack_documents(
        make_df(spark, rows).coalesce(1), tokenizer_path, 50256, plan
    )
    pieces = result.toArrow().to_pylist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert Counter(
        (piece["doc_id"], *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    ) == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*encode_text(tokenizer, text), 50256])
    )
    assert sum(length != tier for length, tier in sequence_lengths(pieces)) <= 1

    token_counts = defaultdict(lambda: [0, 0])
    costs = defaultdict(lambda: [0, 0])
    for piece in pieces:
        token_counts[piece["step_id"]][piece["device"]] += piece["length"]
        costs[piece["step_id"]][piece["device"]] += piece["length"] ** 2
    assert sum(counts != [128, 128] for counts in token_counts.values()) <= len(
        plan.tiers
    )
    assert sum(map(min, costs.values())) > 0.98 * sum(map(max, costs.values()))


def test_empty_input(spark):
    assert queries.training_sequences(make_df(spark, [])).count() == 0


def test_sequence_ids_do_not_collide_after_coalesce(spark):
    documents_df = spark.range(0, 40, 1, 4).selectExpr(
        "id AS doc_id", "repeat('a b ', 90) AS text"
    )
    pieces = queries.training_sequences(documents_df).coalesce(1).toArrow().to_pylist()
    assert sum(length for length, _ in sequence_lengths(pieces)) == 40 * 181

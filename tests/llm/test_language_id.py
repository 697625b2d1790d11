import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from labourscope.llm import queries
from labourscope.llm.language_id import train_language_models
from tests.llm.corpus import sorted_rows, make_df, edge_case_rows, generate_text

OTHER_SYLLABLES = "ka zu mi yo ü".split()
TRAINING_ROWS = [
    ("aa", generate_text(1, 300)),
    ("aa", generate_text(2, 9)),
    ("aa", generate_text(2, 9)),
]
TRAINING_ROWS += [
    ("zz", generate_text(3, 300, OTHER_SYLLABLES)),
    ("zz", None),
    ("zz", ""),
    (None, "qqq"),
    ("xx", ""),
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang=pa.string(), text=pa.string())


def reference_ppm_bits(training_texts: list[str], text: bytes, order: int) -> float:
    """Compute the code length of `text` in bits using byte-level PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    padding = b"\xff" * order
    for data in (padding + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for size in range(order + 1):
                context_counts[data[i - size : i]][data[i]] += 1
    bits, data = 0.0, padding + text
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None, (context_counts[data[i - n : i]] for n in range(order, -1, -1))
        ):
            denominator = sum(
                n for byte, n in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(denominator / (counts[data[i]] or len(counts)))
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    "order, broadcast_bytes",
    [(0, 1 << 20), (3, 1 << 20), (6, 1 << 20), (3, 4000), (6, 0)],
)
def test_code_lengths_match_reference_regardless_of_broadcast_limit(
    spark, no_broadcasts, order, broadcast_bytes
):
    models = train_language_models(
        make_labelled_df(spark, TRAINING_ROWS), order, broadcast_bytes
    )
    assert models.languages == ["aa", "zz"]
    assert sum(array.nbytes for array in models.frequent) <= broadcast_bytes
    assert (models.rare is None) == (broadcast_bytes == 1 << 20)
    texts = {
        1: generate_text(7, 80),
        2: "",
        None: generate_text(8, 40, OTHER_SYLLABLES),
        4: "Q\x00😀an",
        5: None,
    }
    rows = [*texts.items(), (1, texts[1]), (1, texts[1])]
    results = models.code_lengths(make_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    training_sets = [
        [text for lang, text in TRAINING_ROWS if lang == name and text]
        for name in models.languages
    ]
    for row in results:
        data = (texts[row.doc_id] or "").encode()
        expected = [
            reference_ppm_bits(training_texts, data, order)
            for training_texts in training_sets
        ]
        assert row.bits == pytest.approx(expected, rel=1e-9)


def test_identifies_edge_cases_and_long_texts_without_truncation(spark):
    rows = edge_case_rows() + [
        (1, generate_text(1, 900) + generate_text(2, 300_000, OTHER_SYLLABLES)),
        (2, "12 + 3 😀"),
    ]

    def train_and_predict(**options):
        models = train_language_models(
            make_labelled_df(spark, TRAINING_ROWS), **options
        )
        assert models.identify(make_df(spark, [])).isEmpty()
        return sorted_rows(models.identify(make_df(spark, rows)))

    predictions = train_and_predict()
    assert len(predictions) == len(rows)
    for doc_id, lang, score, _ in predictions:
        expected = {
            900: "und",
            901: "und",
            902: "und",
            2: "und",
            1: "zz",
            903: "aa",
            904: "aa",
        }
        assert lang == expected.get(doc_id, lang)
        assert score == 0 if lang == "und" else 0.5 <= score <= 1
    assert train_and_predict(broadcast_bytes=4000) == [
        pytest.approx(row) for row in predictions
    ]


def test_handles_ties_and_empty_training_data(spark):
    def train_and_predict(rows):
        models = train_language_models(make_labelled_df(spark, rows))
        return models.identify(make_df(spark, [(1, "some text")])).first()[1:3]

    assert train_and_predict([("b", "same"), ("a", "same")]) == ("a", 0.5)
    assert train_and_predict([]) == ("und", 0)


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)

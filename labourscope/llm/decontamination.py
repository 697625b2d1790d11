"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash filter. Documents are scanned
without a shuffle, and each candidate match is verified against the window's words.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from labourscope.llm.steps import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    broadcast_if_small,
    store,
)
from labourscope.llm.texts import (
    ARROW_SPANS_TYPE,
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    total_span_length,
    each,
    sliding_uint64,
    merge_spans,
    mix64,
    union_spans,
    encode_utf8,
    remove_spans,
)
from labourscope.sources.workspace import scratch_folder

WINDOW_WORDS = 10
PART_BYTES = 64 << 20
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Lowercases A-Z and maps every non-word byte to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
# Memory overhead per window in a task, excluding its text.
_ENTRY_BYTES = 200
_MATCH_SCHEMA = (
    f"n_words long, words {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
)
_ARROW_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": ARROW_SPANS_TYPE,
        "spans": ARROW_SPANS_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched byte `spans` and sorted `item_ids` per row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is any `window_words` consecutive words of a benchmark `text`, or the whole item if it is
    shorter. `n_hit` counts the words covered by at least one matching window.

    Null and empty texts have no words, in either table. Each document row is scanned in full and
    independently, regardless of its id. `item_ids` is deduplicated; items with a null id match but
    are not listed. Other columns are ignored, and an empty benchmark produces no matches.

    If the benchmark's windows exceed `part_bytes`, they are broadcast in parts, one scan per part.
    """
    return _with_matches(documents, benchmark, window_words, part_bytes).select(
        "row.doc_id",
        "n_words",
        total_span_length(col("words")).alias("n_hit"),
        "spans",
        "item_ids",
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the `documents` or only the `spans` that `find_contamination` reports.

    All columns are preserved. Rows without a match, including those with null text, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    matches_df = _with_matches(documents, benchmark, window_words, part_bytes)
    is_clean = size("spans") == 0
    if remove == "documents":
        return matches_df.filter(is_clean).select("row.*")
    cleaned_text = remove_spans(encode_utf8("row.text"), col("spans")).cast("string")
    text = when(is_clean, col("row.text")).otherwise(cleaned_text)
    return matches_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        return transform(
            starts, lambda i: concat_ws(" ", F.slice(words, i, window_words))
        )

    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    windows = transform(
        array(regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0)), build_ngrams
    )[0]
    exploded_df = benchmark.select(
        col("item_id").cast("string"), explode(windows).alias("phrase")
    )
    return (
        exploded_df.filter("phrase != ''")
        .withColumn("phrase", encode_utf8("phrase"))
        .distinct()
    )


def _with_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, part_bytes: int
) -> DataFrame:
    """Return each input `row` with `n_words` and its matched `words`, byte `spans`, `item_ids`."""
    keyed_df = wrap_with_document_key(documents)
    with scratch_folder(documents.sparkSession) as scratch_dir:
        windows_df = store(
            _build_benchmark_windows(benchmark, window_words), scratch_dir
        )
        entry_bytes = (
            octet_length("phrase") + octet_length(encode_utf8("item_id")) + _ENTRY_BYTES
        )
        num_parts = math.ceil(
            (windows_df.agg(F.sum(entry_bytes)).first()[0] or 1) / part_bytes
        )

        def scan_part(part: int) -> DataFrame:
            part_df = windows_df.filter(
                pmod(xxhash64("phrase", "item_id"), lit(num_parts)) == part
            )
            match_col = _find_window_matches(col("row.text"), part_df).alias("finding")
            return keyed_df.select("*", match_col).select(
                *keyed_df.columns, "finding.*"
            )

        matches_df = scan_part(0)
        if num_parts == 1:
            return matches_df
        array_cols = ["words", "spans", "item_ids"]
        part_matches = (
            store(
                scan_part(part)
                .filter("size(spans) > 0")
                .select(*DOCUMENT_KEY, *array_cols),
                scratch_dir,
            )
            for part in range(1, num_parts)
        )
        agg_exprs = (
            flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols
        )
        extra_matches_df = store(
            reduce(DataFrame.unionByName, part_matches)
            .groupBy(*DOCUMENT_KEY)
            .agg(*agg_exprs)
        )
    words, spans, item_ids = (
        coalesce(concat(name, f"more_{name}"), name) for name in array_cols
    )
    return matches_df.join(
        broadcast_if_small(extra_matches_df), DOCUMENT_KEY, "left"
    ).withColumns(
        {
            "words": merge_spans(words),
            "spans": merge_spans(spans),
            "item_ids": array_sort(array_distinct(item_ids)),
        }
    )


def _words(normalized: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets, and a hash of its length, prefix and suffix."""
    in_word = np.frombuffer(b" " + normalized + b" ", np.uint8) != 32
    boundaries = (in_word[1:] != in_word[:-1]).nonzero()[0]
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    blocks = sliding_uint64(normalized)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    prefix, suffix = (
        blocks[offsets] << excess_bits
        for offsets in (starts, np.maximum(starts, ends - 8))
    )
    return (
        starts,
        ends,
        mix64(mix64(prefix >> excess_bits) + suffix + lengths.view(np.uint64)),
    )


def _window_hashes(
    word_hashes: np.ndarray, widths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width, in words, with the hashes of all sliding windows of that width."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for width in range(1, min(max(widths, default=0), len(word_hashes)) + 1):
        hashes = (hashes[:-1] + word_hashes[width - 1 :]) * GOLDEN_RATIO_64
        if width in widths:
            yield width, hashes


def _build_hash_filter(phrases: list[bytes]) -> tuple[set[int], np.ndarray, np.uint64]:
    """Return the window widths, a membership filter indexed by `hash >> shift`, and the shift."""
    word_counts = np.array([phrase.count(b" ") + 1 for phrase in phrases], np.int64)
    offsets = np.cumsum(word_counts) - word_counts
    widths = set(word_counts.tolist())
    index_bits = max(22, (64 * len(phrases)).bit_length())
    hash_filter = np.zeros(1 << index_bits, bool)
    shift = np.uint64(64 - index_bits)
    for width, hashes in _window_hashes(_words(b" ".join(phrases))[2], widths):
        hash_filter[hashes[offsets[word_counts == width]] >> shift] = True
    return widths, hash_filter, shift


def _find_window_matches(text: Column, windows_df: DataFrame) -> Column:
    table = windows_df.toArrow()
    ids_by_phrase = defaultdict(list)
    for phrase, item_id in zip(
        table["phrase"].to_pylist(), table["item_id"].to_pylist()
    ):
        ids_by_phrase[phrase].append(item_id)
    broadcast_index = windows_df.sparkSession.sparkContext.broadcast(
        (*_build_hash_filter([*ids_by_phrase]), dict(ids_by_phrase))
    )

    def match_text(data: bytes) -> tuple:
        widths, hash_filter, shift, phrase_lookup = broadcast_index.value
        normalized = data.translate(_NORMALIZATION_TABLE)
        starts, ends, word_hashes = _words(normalized)
        word_spans, byte_spans, item_ids = [], [], set()
        for width, hashes in _window_hashes(word_hashes, widths):
            for first_word in (
                hash_filter[(hashes >> shift).view(np.int64)].nonzero()[0].tolist()
            ):
                start = int(starts[first_word])
                end = int(ends[first_word + width - 1])
                if matched_ids := phrase_lookup.get(
                    b" ".join(normalized[start:end].split())
                ):
                    word_spans.append((first_word, first_word + width))
                    byte_spans.append((start, end))
                    item_ids.update(matched_ids)
        return (
            len(word_hashes),
            union_spans(word_spans),
            union_spans(byte_spans),
            sorted(item_ids - {None}),
        )

    def scan_windows(texts: pa.Array) -> pa.Array:
        return pa.array(map(match_text, each(texts)), _ARROW_MATCH_TYPE)

    return arrow_udf(scan_windows, _MATCH_SCHEMA)(encode_utf8(text))

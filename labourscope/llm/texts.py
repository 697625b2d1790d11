"""Utilities for UTF-8 encoded text and byte spans."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, coalesce, col, lit

# Spans are zero-based, half-open intervals: [start, end).
SPANS_TYPE = "array<struct<start: int, end: int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

type Span = tuple[int, int]


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8, mapping null to empty bytes."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding a batch in memory twice."""
    return (value.as_py() for value in values)


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group items into batches, yielding each once its total size reaches `target_size`."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def iter_tuple_lists(lists: pa.ListArray) -> Iterator[list[tuple]]:
    """Yield each list of numeric structs as a list of tuples, treating null as an empty list."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    start = 0
    for size in lists.value_lengths().fill_null(0).to_pylist():
        yield list(zip(*(field[start : start + size].tolist() for field in fields)))
        start += size


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each offset from 0 through `len(data)`, zero-padded."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def union_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    merged = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def merge_spans(spans: Column) -> Column:
    """Merge each row's overlapping or adjacent spans and return them sorted by start."""

    def merge_batch(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [union_spans(row) for row in iter_tuple_lists(span_lists)], ARROW_SPANS_TYPE
        )

    return arrow_udf(merge_batch, SPANS_TYPE)(spans)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the spans from a binary column. Spans must be sorted and non-overlapping."""

    def remove_from_text(text: bytes, text_spans: list[Span]) -> bytes:
        offsets = [0, *(offset for span in text_spans for offset in span), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_from_text, each(texts), iter_tuple_lists(span_lists)),
            pa.binary(),
        )

    return arrow_udf(remove_from_batch, "binary")(data, spans)

"""Exact substring deduplication with sharded suffix arrays.

A window is any substring of `window` bytes, and its anchor (minimizer) is the smallest hash among
its n-grams. Identical windows have the same anchor, so sharding by anchor misses no matches, and
windows whose anchor is unique in the corpus need no sorting. Consecutive windows with the same
anchor are grouped into a passage. Each shard's suffix array then confirms which windows repeat.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from labourscope.llm.steps import DOCUMENT_KEY, document_key, broadcast_if_small, store
from labourscope.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from labourscope.llm.texts import (
    SPANS_TYPE,
    each,
    sliding_uint64,
    merge_spans,
    mix64,
    iter_tuple_lists,
    encode_utf8,
    remove_spans,
)
from labourscope.sources.workspace import scratch_folder

MIN_WINDOW_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 1 << 15

_RUN_SCHEMA = (
    "owner long, digest long, anchor long, start int, windows int, weight long"
)
_PASSAGE_SCHEMA = (
    "owner long, digest long, offset long, anchor long, data binary, copies long"
)
_MATCH_SCHEMA = "owner long, digest long, start long, end long"

type Batches = Iterator[pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame, window: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of `window` bytes that occurs more than once.

    Returns `doc_id`, `n_bytes`, the merged `removed` spans and the `kept` bytes for each input row.
    All occurrences are removed, even if they overlap or fall within one text; matches never cross
    text boundaries. A span may split a multi-byte character, so `kept` is binary.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Every row is
    a separate document regardless of id, so duplicate rows count as repeats. Other columns are
    ignored. No task sorts more than twice `shard_bytes` at once, regardless of text length or
    passage frequency.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"The window must have at least {MIN_WINDOW_BYTES} bytes")
    texts = documents.select(
        *document_key(), "doc_id", encode_utf8("text").alias("data")
    )
    gram_sizes = sorted(
        {max(MIN_WINDOW_BYTES, window * fifths // 5) for fifths in (1, 3, 5)}
    )
    with scratch_folder(documents.sparkSession) as folder:
        weighted_texts = texts.select(
            *DOCUMENT_KEY, "data", lit(1).cast("long").alias("copies")
        )
        spans = _find_repeated_spans(
            weighted_texts, window, gram_sizes, shard_bytes, folder
        )
        span_set = collect_set(struct("start", "end")).cast(SPANS_TYPE)
        removals = store(
            spans.groupBy(*DOCUMENT_KEY).agg(merge_spans(span_set).alias("removed"))
        )
    return texts.join(broadcast_if_small(removals), DOCUMENT_KEY, "left").select(
        "doc_id",
        octet_length("data").cast("long").alias("n_bytes"),
        coalesce("removed", array().cast(SPANS_TYPE)).alias("removed"),
        remove_spans(col("data"), col("removed")).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    gram_sizes: Sequence[int],
    shard_bytes: int,
    folder: str,
) -> DataFrame:
    """Find spans covering repeated windows in keyed texts, counting each text `copies` times.

    Passages are deduplicated before sorting. If an anchor's distinct passages still exceed the
    shard size, they are processed recursively with longer n-grams. The last pass hashes whole
    windows, so only identical windows share an anchor.
    """
    candidates = _find_candidate_passages(texts, window, gram_sizes[0], folder)
    by_passage = candidates.groupBy(
        expr("anchor AS owner"), expr("passage AS digest"), "data"
    )
    passages = store(by_passage.agg(F.sum("copies").alias("copies")), folder)

    def find_matches(df: DataFrame) -> DataFrame:
        by_anchor = df.repartition("owner").sortWithinPartitions("owner")
        return by_anchor.mapInArrow(
            partial(_search_shards, window, shard_bytes), _MATCH_SCHEMA
        )

    sizes = passages.groupBy("owner").agg(F.sum(octet_length("data")).alias("bytes"))
    skewed_anchors = store(
        sizes.filter(col("bytes") > shard_bytes).select("owner"), folder
    )
    if len(gram_sizes) == 1 or skewed_anchors.isEmpty():
        matches = find_matches(passages)
    else:
        skewed_anchors = broadcast_if_small(skewed_anchors)
        overflow = passages.join(skewed_anchors, "owner", "semi")
        matches = find_matches(
            passages.join(skewed_anchors, "owner", "anti")
        ).unionByName(
            _find_repeated_spans(
                store(overflow, folder), window, gram_sizes[1:], shard_bytes, folder
            )
        )
    matches = store(matches, folder).withColumnsRenamed(
        {"owner": "anchor", "digest": "passage"}
    )
    return candidates.join(
        broadcast_if_small(matches), ["anchor", "passage"]
    ).selectExpr(*DOCUMENT_KEY, "offset + start AS start", "offset + end AS end")


def _find_candidate_passages(
    texts: DataFrame, window: int, gram: int, folder: str
) -> DataFrame:
    """Return passages whose anchor occurs more than once, with their document key and offset."""
    runs = store(
        texts.mapInArrow(partial(_iter_run_batches, window, gram), _RUN_SCHEMA), folder
    )
    weights = runs.groupBy("anchor").agg(F.sum("weight").alias("weight"))
    repeated_anchors = store(weights.filter("weight > 1").select("anchor"), folder)
    candidate_runs = (
        runs.join(broadcast_if_small(repeated_anchors), "anchor", "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("anchor", "start", "windows")).alias("runs"))
    )
    texts_with_runs = texts.join(
        broadcast_if_small(store(candidate_runs, folder)), DOCUMENT_KEY
    )
    candidates = texts_with_runs.mapInArrow(
        partial(_extract_passages, window), _PASSAGE_SCHEMA
    )
    return store(candidates.withColumn("passage", xxhash64("data")), folder)


def _find_anchor_runs(data: bytes, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share an anchor.

    Returns each run's anchor, start offset, window count, and whether the anchor recurs within it.
    """
    hashes = sliding_uint64(data)[: len(data) - 7].copy()
    width = 8
    while width < gram:
        step = min(width, gram - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width = width + step
    anchors = hashes = mix64(hashes).view(np.int64)
    while width < window:
        step = min(width - gram + 1, window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_boundary = np.ones(len(anchors) + 1, bool)
    recurs = np.zeros(len(anchors), bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    # If the n-gram that just left the window matches the current anchor, it occurs again.
    recurs[1:] = hashes[: len(anchors) - 1] == anchors[1:]
    bounds = is_boundary.nonzero()[0]
    starts = bounds[:-1]
    return (
        anchors[starts],
        starts,
        bounds[1:] - starts,
        np.logical_or.reduceat(recurs, starts),
    )


def _iter_run_batches(window: int, gram: int, batches: Batches) -> Batches:
    for batch in batches:
        parts = []
        for row, data in enumerate(each(batch["data"])):
            for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
                chunk = data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
                anchors, starts, n_windows, recurs = _find_anchor_runs(
                    chunk, window, gram
                )
                parts.append(
                    (
                        np.full(len(starts), row),
                        anchors,
                        starts + offset,
                        n_windows,
                        recurs,
                    )
                )
        if parts:
            rows, anchors, starts, n_windows, recurs = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in DOCUMENT_KEY}
                | {
                    "anchor": anchors,
                    "start": starts.astype(np.int32),
                    "windows": n_windows.astype(np.int32),
                    "weight": batch["copies"].to_numpy()[rows] + recurs,
                }
            )


def _texts_of(batch: pa.RecordBatch) -> Iterator[tuple[int, int, bytes, int]]:
    owners, digests, copies = (
        batch[n].to_numpy().tolist() for n in (*DOCUMENT_KEY, "copies")
    )
    return zip(owners, digests, each(batch["data"]), copies)


def _extract_passages(window: int, batches: Batches) -> Batches:
    """Extract each run's bytes, splitting long runs (as in periodic text) into several passages."""

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [*DOCUMENT_KEY, "offset", "anchor", "data", "copies"]
        return pa.record_batch([pa.array(column) for column in zip(*rows)], names)

    passages = []
    for batch in batches:
        texts_with_runs = zip(_texts_of(batch), iter_tuple_lists(batch["runs"]))
        for (owner, digest, data, copies), runs in texts_with_runs:
            for anchor, start, n_windows in runs:
                for offset in range(start, start + n_windows, window):
                    end = min(offset + window, start + n_windows) + window - 1
                    passages.append(
                        (owner, digest, offset, anchor, data[offset:end], copies)
                    )
                if len(passages) >= _ROWS_PER_BATCH:
                    yield to_record_batch(passages)
                    passages = []
    if passages:
        yield to_record_batch(passages)


def _search_shards(window: int, shard_bytes: int, batches: Batches) -> Batches:
    """Group anchor-sorted passages into shards without splitting an anchor, and search each."""
    shard, size = [], 0
    for batch in batches:
        for passage in _texts_of(batch):
            if size >= shard_bytes and passage[0] != shard[-1][0]:
                yield _search_shard(shard, window)
                shard, size = [], 0
            shard.append(passage)
            size += len(passage[2])
    if shard:
        yield _search_shard(shard, window)


def _search_shard(shard: list[tuple], window: int) -> pa.RecordBatch:
    anchors, digests, passages, copies = zip(*shard)
    data = b"".join(passages)
    lengths = np.array([len(passage) for passage in passages])
    suffixes = build_suffix_array(data)
    is_group_start = (compute_permuted_lcp(data, suffixes) < window)[suffixes]

    # Suffixes that start with the same window are adjacent in the suffix array. Windows extending
    # past the end of their passage get zero weight, so matches cannot cross text boundaries.
    segment_lengths = np.column_stack(
        [lengths - window + 1, np.full(len(shard), window - 1)]
    )
    segment_weights = np.column_stack(
        [np.minimum(copies, 2), np.zeros(len(shard))]
    ).astype(np.int8)
    weights = np.repeat(segment_weights.ravel(), segment_lengths.ravel())[suffixes]
    group_starts = np.flatnonzero(is_group_start)
    is_duplicate = np.add.reduceat(weights, group_starts, dtype=np.int32) > 1
    repeated = np.zeros(len(data), np.int8)
    repeated[suffixes] = np.repeat(
        is_duplicate, np.diff(group_starts, append=len(data))
    ) & (weights > 0)

    bounds = np.flatnonzero(np.diff(repeated, prepend=np.int8(0)))
    starts = bounds[::2]
    ends = bounds[1::2] + window - 1
    offsets = np.cumsum(lengths) - lengths
    rows = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "owner": np.array(anchors)[rows],
            "digest": np.array(digests)[rows],
            "start": starts - offsets[rows],
            "end": ends - offsets[rows],
        }
    )

"""Hierarchical packing of documents into sequences of several lengths (based on Wang et al., 2025).

Short documents do not need a long context, and attention cost is quadratic in piece length. Each
document is therefore assigned to the shortest tier that fits it, and sequences with similar cost
are grouped into the same training step.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from labourscope.llm.texts import each, batch_by_size, encode_utf8
from labourscope.llm.tokens import TOKEN_ID_DTYPE, Encoder

_TEXT_BYTES_PER_BATCH = 4 << 20
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "tier": pa.int32(),
        "step_id": pa.int64(),
        "device": pa.int32(),
    }
)


@dataclass(frozen=True)
class PackingPlan:
    """Packing configuration: sequence lengths, training step shape, and pool size in tokens."""

    tiers: tuple[int, ...] = (256, 1024, 4096)
    devices: int = 8
    device_tokens: int = 8192
    pool_tokens: int = 1 << 22

    def __post_init__(self):
        if (
            any(tier < 1 or self.device_tokens % tier for tier in self.tiers)
            or not self.tiers
        ):
            raise ValueError(
                "Each tier must divide the tokens that a device takes in a step"
            )


class Piece(NamedTuple):
    length: int
    start: int
    doc_id: int | None
    document: bytes

    def cut(self, offset: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(
            length=self.length - offset, start=self.start + offset
        )
        return self._replace(length=offset), remainder


type Window = list[Piece]
_LENGTH = itemgetter(0)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    plan: PackingPlan = PackingPlan(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per document piece, with its token `ids` (32-bit little-endian) and placement.
    Each document is its token ids followed by `end_id`, and every token belongs to exactly one
    piece. Pieces fill a sequence contiguously from offset 0. Every sequence is exactly `tier`
    tokens long, except at most one in the shortest tier per input partition. Sequences with the
    same `step_id` share a tier and are assigned to devices to balance attention cost.

    A null or empty text produces only `end_id`, and long texts are split. Every row is packed
    regardless of its id, including duplicates; other columns are ignored. For `by_word`, see
    `tokens.Encoder`.

    No shuffle is required: each task packs its own partition independently, in pools of bounded
    size.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_definition = sc.broadcast(Path(tokenizer_file).read_text("utf-8"))
    texts = documents.select(
        col("doc_id").cast("long"),
        encode_utf8("text").alias("data"),
        spark_partition_id().alias("partition"),
    )
    return texts.mapInArrow(
        partial(_pack_partition, tokenizer_definition, by_word, end_id, plan),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def pack_tiers(
    pieces: list[Piece], tiers: tuple[int, ...]
) -> tuple[dict[int, list[Window]], Window]:
    """Return the full windows per tier, and leftover pieces that cannot fill the shortest window."""
    sizes = sorted(set(tiers), reverse=True)
    windows = {}
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        pieces = sorted(
            (part for piece in pieces for part in _split_piece(piece, size)),
            key=_LENGTH,
        )
        split_index = bisect_right(pieces, next_size, key=_LENGTH)
        pieces, tier_pieces = pieces[:split_index], pieces[split_index:]
        windows[size] = _fill_gaps(_pack_best_fit(tier_pieces, size), pieces)
    return windows, pieces


def _split_piece(piece: Piece, size: int) -> Iterator[Piece]:
    while piece.length > size:
        head, piece = piece.cut(size)
        yield head
    yield piece


def _pack_best_fit(sorted_pieces: list[Piece], size: int) -> list[tuple[int, Window]]:
    """Pack pieces into windows using best-fit decreasing bin packing.

    Expects pieces in ascending length order. Returns (gap, window) pairs sorted by gap.
    """
    windows = []
    for piece in reversed(sorted_pieces):
        index = bisect_left(windows, piece.length, key=_LENGTH)
        gap, window = windows.pop(index) if index < len(windows) else (size, [])
        window.append(piece)
        insort(windows, (gap - piece.length, window), key=_LENGTH)
    return windows


def _fill_gaps(
    windows_by_gap: list[tuple[int, Window]], fillers: list[Piece]
) -> list[Window]:
    """Fill window gaps from the length-sorted `fillers`, leaving unused pieces in that list.

    The longest piece that fits is used first, and a piece is split only when none fits. When the
    fillers run out, the emptiest window is unpacked and its pieces become fillers.
    """
    full_windows = []
    while len(full_windows) < len(windows_by_gap):
        gap, window = windows_by_gap[len(full_windows)]
        while gap:
            if not fillers:
                fillers += sorted(windows_by_gap.pop()[1], key=_LENGTH)
                if len(full_windows) == len(windows_by_gap):
                    return full_windows
            piece = fillers.pop(max(bisect_right(fillers, gap, key=_LENGTH) - 1, 0))
            if piece.length > gap:
                piece, remainder = piece.cut(gap)
                insort(fillers, remainder, key=_LENGTH)
            window.append(piece)
            gap -= piece.length
        full_windows.append(window)
    return full_windows


def _attention_cost(window: Window) -> int:
    return sum(piece.length**2 for piece in window)


def plan_steps(
    documents: Iterator[Piece], plan: PackingPlan
) -> Iterator[tuple[int, list[Window]]]:
    """Yield (tier, windows ordered by cost) per step. Only a tier's last step may be partial."""
    pending = {tier: [] for tier in plan.tiers}
    leftovers = []
    for pool in batch_by_size(
        documents, lambda piece: piece.length + 64, plan.pool_tokens
    ):
        packed, leftovers = pack_tiers(pool + leftovers, plan.tiers)
        for tier, windows in packed.items():
            windows_per_step = plan.devices * plan.device_tokens // tier
            windows = sorted(pending[tier] + windows, key=_attention_cost, reverse=True)
            n_ready = len(windows) - len(windows) % windows_per_step
            yield from (
                (tier, windows[i : i + windows_per_step])
                for i in range(0, n_ready, windows_per_step)
            )
            pending[tier] = windows[n_ready:]
    if leftovers:
        pending[min(plan.tiers)].append(leftovers)
    yield from ((tier, windows) for tier, windows in pending.items() if windows)


def _pack_partition(
    definition: Broadcast,
    by_word: bool,
    end_id: int,
    plan: PackingPlan,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    base_id = first_batch["partition"][0].as_py() << 32
    encoder = Encoder(definition.value, by_word)
    eos_bytes = end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    batches = chain([first_batch], batches)

    def tokenize_documents() -> Iterator[Piece]:
        rows = (
            row
            for batch in batches
            for row in zip(each(batch["doc_id"]), each(batch["data"]))
        )
        for row_batch in batch_by_size(
            rows, lambda row: len(row[1]) + 64, _TEXT_BYTES_PER_BATCH
        ):
            encoded = encoder.encode(
                [data.decode(errors="replace") for _, data in row_batch]
            )
            for (doc_id, _), ids in zip(row_batch, encoded):
                yield Piece(
                    len(ids) // TOKEN_ID_DTYPE.itemsize + 1, 0, doc_id, ids + eos_bytes
                )

    def iter_packed_rows() -> Iterator[tuple]:
        sequence_ids = count(base_id)
        # Snake-order assignment gives each device an expensive sequence for every cheap one.
        device_order = [*range(plan.devices), *reversed(range(plan.devices))]
        for step_id, (tier, windows) in enumerate(
            plan_steps(tokenize_documents(), plan), base_id
        ):
            for i, window in enumerate(windows):
                sequence_id = next(sequence_ids)
                offset = 0
                device = device_order[i % len(device_order)]
                for length, start, doc_id, document in window:
                    ids = document[
                        start
                        * TOKEN_ID_DTYPE.itemsize : (start + length)
                        * TOKEN_ID_DTYPE.itemsize
                    ]
                    piece = (
                        doc_id,
                        len(document) // TOKEN_ID_DTYPE.itemsize,
                        start,
                        length,
                        ids,
                    )
                    yield *piece, sequence_id, offset, tier, step_id, device
                    offset += length

    for rows in batch_by_size(iter_packed_rows(), lambda row: row[3] + 64, 1 << 20):
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

"""Suffix array and longest common prefix (LCP) construction for a single shard.

Induced sorting (SA-IS) follows Nong, Zhang and Chan (2009), and the permuted LCP array follows
Kärkkäinen, Manzini and Puglisi (2009).
"""

import numpy as np

from labourscope.llm.texts import sliding_uint64

_EMPTY_SLOT = -1
# Runs of filled slots are processed as vectorized chunks. Below this size, a scalar loop is faster.
_SHORT_CHUNK_SIZE = 96
_MAX_CHUNK_SIZE = 1 << 15


def build_suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if not data:
        return np.empty(0, np.int64)
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a sequence terminated by a unique zero sentinel."""
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.zeros(len(symbols), bool)
    is_lms[1:] = is_s_type[1:] & ~is_s_type[:-1]
    lms_positions = np.flatnonzero(is_lms)

    substring_order = _induced_sort(symbols, is_s_type, lms_positions)
    ranks = _rank_lms_substrings(
        symbols, lms_positions, substring_order[is_lms[substring_order]]
    )
    del substring_order
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    else:
        sorted_lms = np.empty_like(lms_positions)
        sorted_lms[ranks] = lms_positions
    return _induced_sort(symbols, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, i.e. those smaller than the next suffix.

    All positions in a run of equal symbols take the type of the run's last position.
    """
    run_ends = np.flatnonzero(np.append(symbols[:-1] != symbols[1:], True))
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, giving equal substrings the same rank."""
    lms_index_by_pos = np.empty(len(symbols), np.int32)
    lms_index_by_pos[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_index_by_pos[sorted_lms]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_indices]
    is_new = np.ones(len(lms_positions), bool)
    tied = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(tied):
        tied = tied[
            symbols[sorted_lms[tied] + offset] == symbols[sorted_lms[tied - 1] + offset]
        ]
        offset += 1
        finished = lengths[tied] == offset
        is_new[tied[finished]] = False
        tied = tied[~finished]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of L-type suffixes from the LMS suffixes, then S-type from L-type."""
    bucket_sizes = np.bincount(symbols)
    s_counts = np.bincount(symbols[is_s_type], minlength=len(bucket_sizes))
    bucket_ends = np.cumsum(bucket_sizes)
    sub_bucket_sizes = np.column_stack([bucket_sizes - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Suffix 0 has no predecessor, so slots containing 0 are skipped.
    suffix_array = np.where(is_s_slot, 0, _EMPTY_SLOT)
    _place_in_buckets(
        suffix_array, lms_positions, symbols[lms_positions], bucket_ends - s_counts
    )
    _induce_predecessors(
        suffix_array,
        np.insert(np.where(is_s_type, -1, symbols), 0, -1),
        bucket_ends - bucket_sizes,
    )
    suffix_array[is_s_slot] = _EMPTY_SLOT
    suffix_array[0] = len(symbols) - 1
    _induce_predecessors(
        suffix_array[::-1],
        np.insert(np.where(is_s_type, symbols, -1), 0, -1),
        len(symbols) - bucket_ends,
    )
    return suffix_array


def _induce_predecessors(
    slots: np.ndarray, predecessor_buckets: np.ndarray, next_free: np.ndarray
) -> None:
    """Scan the slots and insert each suffix's predecessor into its bucket, skipping bucket -1."""
    slots_view, buckets_view, next_free_view = map(
        memoryview, (slots, predecessor_buckets, next_free)
    )
    pos, chunk_size = 0, _MAX_CHUNK_SIZE
    while pos < len(slots):
        chunk = slots[pos : pos + chunk_size]
        min_index = chunk.argmin()
        if chunk[min_index] == _EMPTY_SLOT:
            chunk = chunk[:min_index]
        if len(chunk) < _SHORT_CHUNK_SIZE:
            for suffix in slots_view[pos : pos + _SHORT_CHUNK_SIZE]:
                bucket = buckets_view[suffix]
                if bucket >= 0:
                    slots_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
            pos += _SHORT_CHUNK_SIZE
        else:
            buckets = predecessor_buckets[chunk]
            valid_indices = (buckets >= 0).nonzero()[0]
            _place_in_buckets(
                slots, chunk[valid_indices] - 1, buckets[valid_indices], next_free
            )
            pos += len(chunk)
        chunk_size = min(4 * len(chunk) + 1024, _MAX_CHUNK_SIZE)


def _place_in_buckets(
    slots: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, next_free: np.ndarray
) -> None:
    """Insert suffixes into the next free slots of their buckets, preserving input order."""
    indices = np.arange(len(suffixes))
    keys = buckets.astype(np.int64) << 32 | indices
    keys.sort()
    buckets = keys >> 32
    run_starts = indices.copy()
    run_starts[1:] *= buckets[1:] != buckets[:-1]
    targets = next_free[buckets] + indices - np.maximum.accumulate(run_starts)
    slots[targets] = suffixes[keys & 0xFFFFFFFF]
    next_free[buckets] = targets + 1


def compute_permuted_lcp(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, in text order.

    Bytes are compared only for irreducible values, which cannot be derived from the previous
    text position.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int64)
    previous = np.empty(size, np.int64)
    previous[suffix_array[1:]] = suffix_array[:-1]
    previous[suffix_array[0]] = size
    text = np.frombuffer(data, np.uint8)
    words = sliding_uint64(data)
    is_reducible = (
        (np.roll(text, 1) == text[previous - 1]) & (previous > 0) & (previous < size)
    )
    is_reducible[0] = False

    match_ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    pos, prev_pos = starts, previous[starts]
    while len(starts):
        difference = words[pos] ^ words[prev_pos]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(pos, prev_pos))
        match_ends[starts] = pos + step
        active = np.flatnonzero(step == 8)
        starts = starts[active]
        pos = pos[active] + 8
        prev_pos = prev_pos[active] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)

"""Column expressions for joining strings by edit distance, all in Spark SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    call_function,
    encode,
    expr,
    get,
    getbit,
    least,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)


def encode_latin1(text: Column, length: Column) -> Column:
    """Encode text as Latin-1, with `?` for other characters. This never increases edit distance.

    Bytes can be sliced at any offset without scanning the preceding characters.
    """
    latin1_bytes = encode(regexp_replace(text, r"[^\x00-\xff]", "?"), "ISO-8859-1")
    return when(length == octet_length(text), text.cast("binary")).otherwise(
        latin1_bytes
    )


def segment_keys(text_col: str, length_col: str, max_edits: int) -> Column:
    """Return a string's hashed join keys: its index keys followed by its probe keys.

    The first `max_edits + 1` keys hash the string's segments. Up to `max_edits` edits leave one
    segment intact, so a matching string of equal or greater length contains it at a nearby offset.
    The probes are the substrings selected for each shorter length by the multi-match rule of Li,
    Deng, Wang and Feng (2011). Index keys also serve as probe keys and are not repeated.
    """
    num_segments = max_edits + 1

    def build_key(length_diff: int, segment: int, shift: int) -> str:
        indexed_length = f"(CAST({length_col} AS LONG) - {length_diff})"
        start, end = (
            f"({indexed_length} * {boundary} DIV {num_segments})"
            for boundary in (segment, segment + 1)
        )
        substring = (
            f"substring({text_col}, int({start} + {shift + 1}), int({end} - {start}))"
        )
        return f"xxhash64({indexed_length}, {segment}, {substring})"

    index_keys = [build_key(0, segment, 0) for segment in range(num_segments)]
    probe_keys = [
        build_key(length_diff, segment, shift)
        for length_diff in range(num_segments)
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment and (length_diff or shift)
    ]
    return expr(f"array({', '.join(index_keys + probe_keys)})")


def common_affix_lengths(text: Column) -> list[Column]:
    """Return aggregates for the lengths of a group's common prefix (`head`) and suffix (`tail`).

    The two never overlap, and stripping them preserves edit distances within the group.
    """

    def common_prefix_length(strings: Column) -> Column:
        min_chars, max_chars = (
            split(agg_func(strings), "") for agg_func in (F.min, F.max)
        )
        chars_equal = zip_with(
            min_chars, max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(chars_equal, False), False).cast("int") - 1

    prefix_len = common_prefix_length(text)
    suffix_len = least(
        common_prefix_length(reverse(text)), F.min(F.length(text)) - prefix_len
    )
    return [prefix_len.alias("head"), suffix_len.alias("tail")]


def code_points(text: Column) -> Column:
    return transform(split(text, ""), lambda character: F.ascii(character))


def alphabet_keys(codes: Column, max_edits: int) -> Column:
    """Return blocking keys. Strings within `max_edits` share at least one, regardless of alignment.

    Characters are partitioned into `2 * max_edits + 1` buckets, and each key hashes one bucket's
    characters in order. An edit affects at most two buckets. These keys separate the many variants
    of a single template, which share most of their segments.
    """
    num_buckets = 2 * max_edits + 1
    return transform(
        sequence(lit(0), lit(num_buckets - 1)),
        lambda bucket: xxhash64(
            bucket, F.filter(codes, lambda code: code % num_buckets == bucket)
        ),
    )


def tallies(codes: Column) -> Column:
    """Build character and bigram frequency signatures for `may_be_within_distance`.

    Each of 32 buckets is counted modulo 4 in Gray code, so changing a count by one flips one bit.
    """

    def increment_bucket(acc: Column, bucket: Column) -> Column:
        is_odd = getbit(acc, bucket).bitwiseXOR(getbit(acc, bucket + 32))
        return acc.bitwiseXOR(
            call_function("shiftleft", expr("1L"), bucket + 32 * is_odd)
        )

    def build_signature(values: Column) -> Column:
        buckets = transform(values, lambda value: pmod(value, lit(32)).cast("int"))
        return aggregate(buckets, expr("0L"), increment_bucket)

    bigrams = transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
    return struct(
        build_signature(codes).alias("characters"),
        build_signature(bigrams).alias("pairs"),
    )


def may_be_within_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether two `tallies` signatures could belong to strings within `max_edits`.

    Each edit changes at most 2 character counts and 4 bigram counts.
    """
    char_diff, bigram_diff = (
        bit_count(left[field].bitwiseXOR(right[field]))
        for field in ("characters", "pairs")
    )
    return (char_diff <= 2 * max_edits) & (bigram_diff <= 4 * max_edits)


def banded_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Compute the edit distance between two code point arrays, capped at `max_edits + 1`.

    Uses Hyyrö's (2003) diagonal variant of Myers's bit-parallel algorithm. Each bit represents one
    diagonal of the band; `up` and `down` are the positive and negative vertical delta vectors.
    """
    band_width = 2 * max_edits + 1
    band_mask = lit((1 << band_width) - 1).cast("long")
    length_diff = size(longer) - size(shorter)

    def build_match_mask(code: Column, position: Column) -> Column:
        return sum(
            when(get(longer, position + (bit - max_edits)) == code, 1 << bit).otherwise(
                0
            )
            for bit in range(band_width)
        ).cast("long")

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def build_state(up: Column, down: Column, distance: Column) -> Column:
        return struct(
            up.alias("up"), down.alias("down"), distance.cast("int").alias("distance")
        )

    def update_state(state: Column, match_mask: Column) -> Column:
        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = state.down.bitwiseOR(bitwise_nor(diagonal_zero, state.up))
            horizontal_neg = diagonal_zero.bitwiseAND(state.up)
            shifted_diagonal = shiftright(diagonal_zero, 1)
            return build_state(
                horizontal_neg.bitwiseOR(bitwise_nor(shifted_diagonal, horizontal_pos)),
                shifted_diagonal.bitwiseAND(horizontal_pos),
                state.distance + 1 - getbit(diagonal_zero, length_diff + max_edits),
            )

        carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
        diagonal_zero_expr = (
            carry_bits.bitwiseOR(match_mask).bitwiseOR(state.down).bitwiseAND(band_mask)
        )
        next_state = transform(array(diagonal_zero_expr), compute_next_state)[0]
        return when(state.distance > max_edits, state).otherwise(next_state)

    initial_state = build_state(
        band_mask.bitwiseXOR((1 << max_edits) - 1),
        lit(0).cast("long"),
        least(length_diff, lit(max_edits + 1)),
    )
    return aggregate(
        transform(shorter, build_match_mask), initial_state, update_state
    ).distance

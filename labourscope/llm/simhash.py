"""Near-duplicate document detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, isnull, struct

from labourscope.llm.components import connected_components
from labourscope.llm.steps import (
    DOCUMENT_KEY,
    document_key,
    wrap_with_document_key,
    broadcast_if_small,
    store,
)
from labourscope.llm.texts import each, encode_utf8
from labourscope.llm.vantage_trees import SHARD_SIZE, find_close_pairs
from labourscope.sources.workspace import scratch_folder

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42
_HASHES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null and blank texts have the fingerprint 0.
    """

    def hash_text(data: bytes) -> bytes:
        words = data.lower().split()
        if not words:
            return bytes(8)
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.frombuffer(b"".join(map(hash_text, each(texts))), "<i8"))

    return arrow_udf(simhash, "long")(encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance `max_bits`. Only
    distinct fingerprints are searched, so duplicates add no search cost. Null and blank texts share
    the fingerprint 0. Rows with null ids are grouped as usual, but `component_id` is null only if
    every id in the group is null. Other columns are ignored; empty input gives empty output.
    """
    with scratch_folder(documents.sparkSession) as folder:
        members = _with_representatives(
            documents, shingle_words, max_bits, shard_size, folder
        )
        return store(
            members.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by the smaller text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    with scratch_folder(documents.sparkSession) as folder:
        members = _with_representatives(
            documents, shingle_words, max_bits, shard_size, folder
        )
        counts = members.groupBy(
            *DOCUMENT_KEY, expr("member = leader").alias("leads")
        ).count()
        duplicate_keys = store(counts.filter("NOT leads OR count > 1").drop("count"))
    keyed = wrap_with_document_key(documents)
    deduplicated = keyed.join(broadcast_if_small(duplicate_keys), DOCUMENT_KEY, "anti")
    duplicate_leader_keys = duplicate_keys.filter("leads")
    if duplicate_leader_keys.count():
        leader_rows = keyed.join(
            broadcast_if_small(duplicate_leader_keys), DOCUMENT_KEY, "semi"
        )
        deduplicated = deduplicated.unionByName(
            store(leader_rows).dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def _with_representatives(
    documents: DataFrame,
    shingle_words: int,
    max_bits: int,
    shard_size: int,
    folder: str,
) -> DataFrame:
    """Return each row's sort key (`member`) and the smallest key in its group (`leader`)."""
    if shingle_words < 1 or not 0 <= max_bits <= 64:
        raise ValueError(
            "A shingle needs a word, and max_bits must lie between 0 and 64"
        )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    members = store(
        documents.select(*document_key(), "doc_id", fingerprint_col), folder
    ).withColumn(
        "member", struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    )
    distinct_fingerprints = store(members.select("fingerprint").distinct(), folder)
    edges = find_close_pairs(
        distinct_fingerprints, max_bits, spanning=True, shard_size=shard_size
    )
    roots = connected_components(edges, folder).withColumnRenamed("node", "fingerprint")
    grouped = members.join(broadcast_if_small(roots), "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    sizes = grouped.groupBy("root").agg(
        F.min("member").alias("leader"), count("*").alias("size")
    )
    leaders = store(sizes.filter("size > 1").drop("size"), folder)
    return grouped.join(broadcast_if_small(leaders), "root", "left").withColumn(
        "leader", coalesce("leader", "member")
    )

"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it
was observed, after an escape from each longer one (method C of Moffat, 1990, with exclusions).
Counts are not updated during scoring, and the language with the shortest code length is predicted.

The static trees are flattened into a table of additive cost *terms*. A byte costs 8 bits, plus one
term for each of its contexts in the tree, plus one for each context in which it was observed.
Because terms are additive, frequent ones can be broadcast and rare ones joined, without pruning.

An n-gram of up to seven bytes is packed into an integer: a leading 1, then its bytes in text order.
A node's term key is its packed context and byte; a context's term key is its negated packed value.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    map_from_entries,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from labourscope.llm.steps import DOCUMENT_KEY, document_key, broadcast_if_small, store
from labourscope.llm.texts import each, sliding_uint64, encode_utf8
from labourscope.sources.workspace import scratch_folder

UNDETERMINED = "und"
ORDER = 3
BROADCAST_BYTES = 32 << 20

# This byte never occurs in UTF-8. It pads the context at the start of a text and is never scored.
_START_SYMBOL = 0xFF
_COSTS_PER_BATCH = 1 << 22
# Terms are bucketed by log frequency, with this many buckets per doubling.
_FREQUENCY_BUCKETS = 16

type Batches = Iterator[pa.RecordBatch]
# Sorted term keys and their costs in bits, with one row per term and one column per language.
type Costs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModels:
    """Per-language PPM models: in-memory `frequent` terms and an optional table of `rare` terms."""

    order: int
    languages: list[str]
    frequent: Costs
    rare: DataFrame | None

    def identify(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each document.

        Returns one row per input row: `doc_id`, the most likely `lang`, its probability `score`,
        and its code length in `bits`. Texts are scored in full, and ties are broken alphabetically.
        Null texts and texts without letters get `und` with score 0, as do all texts if the model
        has no languages. Null ids and duplicate rows are preserved, other columns are ignored, and
        empty input produces empty output.
        """
        scored = self.code_lengths(documents).withColumn("fewest", array_min("bits"))
        min_bits = col("fewest")
        languages = lit(self.languages).cast("array<string>")
        best_language = get(languages, array_position("bits", min_bits).cast("int") - 1)
        normalizer = aggregate(
            "bits", lit(0.0), lambda acc, bits: acc + F.pow(2, min_bits - bits)
        )
        is_identified = col("has_letter") & min_bits.isNotNull()
        return scored.select(
            "doc_id",
            when(is_identified, best_language).otherwise(UNDETERMINED).alias("lang"),
            when(is_identified, 1 / normalizer).otherwise(0.0).alias("score"),
            when(is_identified, min_bits).alias("bits"),
        )

    def code_lengths(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `has_letter` and the per-language code lengths (`bits`) for each row."""
        order = self.order
        frequent = documents.sparkSession.sparkContext.broadcast(self.frequent)

        def score_batch(texts: pa.Array) -> pa.Array:
            bits = _score_frequent_terms(texts, frequent.value, order)
            offsets = np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1]
            return pa.ListArray.from_arrays(offsets, bits.ravel())

        scored = documents.select(
            *document_key(),
            "doc_id",
            col("text").rlike(r"\p{L}").eqNullSafe(True).alias("has_letter"),
            arrow_udf(score_batch, "array<double>")(encode_utf8("text")).alias("bits"),
        )
        if self.rare is None:
            return scored.drop(*DOCUMENT_KEY)

        scored = store(scored)
        rare_counts = documents.select(
            *document_key(), encode_utf8("text").alias("data")
        ).mapInArrow(
            partial(_count_rare_terms, frequent, order),
            "owner long, digest long, term long, n long",
        )
        sums = (F.sum(col("n") * col("bits")[i]) for i in range(len(self.languages)))
        rare_costs = rare_counts.join(broadcast_if_small(self.rare), "term").groupBy(
            *DOCUMENT_KEY
        )
        rare_costs = rare_costs.agg(array(*sums).alias("owed"))
        # Duplicate rows share a key and each contributes to its sums, so divide by the row count.
        rare_costs = store(
            rare_costs.join(
                scored.groupBy(*DOCUMENT_KEY).count().hint("merge"), DOCUMENT_KEY
            )
        )
        total_bits = zip_with(
            "bits", "owed", lambda bits, rare_bits: bits + rare_bits / col("count")
        )
        return scored.join(broadcast_if_small(rare_costs), DOCUMENT_KEY, "left").select(
            "doc_id", "has_letter", coalesce(total_bits, "bits").alias("bits")
        )


def train_language_models(
    documents: DataFrame, order: int = ORDER, broadcast_bytes: int = BROADCAST_BYTES
) -> LanguageModels:
    """Train one PPM model per `lang` on the full `text`, with contexts of up to `order` bytes.

    The trees are not pruned. The most frequent terms, up to `broadcast_bytes`, are collected to the
    driver and the rest stay on shared storage; this split does not affect code lengths.
    Rows with a null or empty text or a null language contribute nothing, duplicate rows are each
    counted, and other columns are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError("The order must lie between 0 and 6")
    labelled = documents.filter("lang IS NOT NULL").select(
        "lang", encode_utf8("text").alias("data")
    )
    ngram_counts = labelled.mapInArrow(
        partial(_count_ngrams, order), "lang string, node long, n long"
    )
    suffixes = (col("node") % 256**size + 256**size for size in range(1, order + 2))
    with scratch_folder(documents.sparkSession) as folder:
        nodes = store(
            ngram_counts.groupBy("lang", "node")
            .agg(F.sum("n").alias("n"))
            .withColumn("node", explode(array(*suffixes)))
            .groupBy("lang", "node")
            .agg(F.sum("n").alias("n")),
            folder,
        )
        languages = sorted(
            row.lang for row in nodes.select("lang").distinct().collect()
        )
        bits_by_language = map_from_entries(collect_list(struct("lang", "bits"))).alias(
            "bits"
        )
        frequency_bucket = floor(log2(F.sum("n")) * _FREQUENCY_BUCKETS).alias("grade")
        bits_array = transform(
            lit(languages).cast("array<string>"),
            lambda language: coalesce(try_element_at("bits", language), lit(0.0)),
        )
        terms = (
            _compute_term_costs(nodes, folder)
            .groupBy("term")
            .agg(bits_by_language, frequency_bucket)
        )
        terms = store(terms.withColumn("bits", bits_array))
    return LanguageModels(
        order, languages, *_split_by_frequency(terms, len(languages), broadcast_bytes)
    )


def _compute_term_costs(nodes: DataFrame, folder: str) -> DataFrame:
    """Convert node counts to per-language terms with a cost (`bits`) and a frequency (`n`).

    A context term is the context's escape cost. Escaping excludes its bytes from the next shorter
    (suffix) context, which rescales all probabilities there by one factor, included in the term.
    A node term subtracts the escape cost and the byte's cost in the suffix context, and adds the
    byte's cost in the current context.

    Skew is bounded: a context has at most 256 nodes, and a node at most 256 one-byte extensions.
    """
    context = shiftright("node", 8)
    context_window = Window.partitionBy("lang", context)
    nodes = store(
        nodes.withColumn("room", F.sum(col("n") + 1).over(context_window)), folder
    )
    sentinel_bit = expr("shiftleft(1L, length(bin(node)) - 9)")
    suffix_nodes = nodes.toDF("lang", "shorter", "shorter_n", "shorter_room")
    with_suffix = nodes.withColumn("shorter", col("node") % sentinel_bit + sentinel_bit)
    with_suffix = with_suffix.join(
        suffix_nodes.hint("merge"), ["lang", "shorter"], "left"
    )
    excluded_mass = F.sum("shorter_n").over(context_window) / col("shorter_room")
    escape_bits = log2(
        col("room") / F.count("*").over(context_window) * (1 - excluded_mass)
    )
    with_escape = with_suffix.fillna({"shorter_n": 1, "shorter_room": 256}).withColumns(
        {
            "escape": escape_bits,
            "is_first": col("node") == F.min("node").over(context_window),
        }
    )
    node_term = (
        "(node AS term, log2(room / n * shorter_n / shorter_room) - escape AS bits, n)"
    )
    context_term = "(-shiftright(node, 8) AS term, escape AS bits, room AS n)"
    terms = f"IF(is_first, array({node_term}, {context_term}), array({node_term}))"
    return with_escape.selectExpr("lang", f"inline({terms})")


def _split_by_frequency(
    terms: DataFrame, n_languages: int, max_bytes: int
) -> tuple[Costs, DataFrame | None]:
    """Collect the top frequency buckets that fit in `max_bytes`; leave any others in a DataFrame."""
    buckets = sorted(terms.groupBy("grade").count().collect(), reverse=True)
    cumulative_bytes = (
        np.cumsum([count for _, count in buckets]) * 8 * (n_languages + 1)
    )
    is_frequent, rare = lit(True), None
    if (cutoff := np.searchsorted(cumulative_bytes, max_bytes, "right")) < len(buckets):
        is_frequent = col("grade") > buckets[cutoff].grade
        rare = terms.filter(~is_frequent).drop("grade")
    table = terms.filter(is_frequent).drop("grade").toArrow().sort_by("term")
    bits = (
        table["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), n_languages)
    )
    return (table["term"].to_numpy(), bits), rare


def _iter_terms(ngrams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' node terms, then their context terms, for each context length."""
    for size in range(1, order + 2):
        nodes = ngrams & (256**size - 1) | 256**size
        yield nodes
        yield -(nodes >> 8)


def _lookup_terms(
    sorted_terms: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `terms` found in `sorted_terms`, and the positions of the matches."""
    positions = np.searchsorted(sorted_terms, terms)
    found = positions < len(sorted_terms)
    found[found] = sorted_terms[positions[found]] == terms[found]
    return found, positions[found]


def _dictionary_encode_ngrams(
    texts: pa.Array, order: int, chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (distinct n-grams, per-byte dictionary indices, text rows, text offsets) per chunk."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + order + 1
    starts = np.cumsum(lengths) - lengths
    for offset, ngrams in _iter_full_order_ngrams(texts, order, chunk_size):
        encoded = pa.array(ngrams).dictionary_encode()
        first_row = np.searchsorted(starts, offset, "right") - 1
        rows = np.arange(first_row, np.searchsorted(starts, offset + len(ngrams)))
        starts_in_chunk = np.maximum(starts[rows] - offset, 0)
        yield encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), rows, starts_in_chunk


def _score_frequent_terms(texts: pa.Array, frequent: Costs, order: int) -> np.ndarray:
    """Compute each binary text's code length per language, using only the frequent terms."""
    frequent_terms, term_bits = frequent
    n_languages = term_bits.shape[1]
    bits = np.zeros((len(texts), n_languages))
    chunk_size = _COSTS_PER_BATCH // max(n_languages, 4)
    for ngrams, indices, rows, starts in _dictionary_encode_ngrams(
        texts, order, chunk_size
    ):
        sort_order = ngrams.argsort()
        sorted_costs = np.full((len(ngrams), n_languages), 8.0)
        for terms in _iter_terms(ngrams[sort_order], order):
            found, positions = _lookup_terms(frequent_terms, terms)
            sorted_costs[found] += term_bits[positions]
        costs = np.empty_like(sorted_costs)
        costs[sort_order] = sorted_costs
        costs[ngrams & 0xFF == _START_SYMBOL] = 0
        bits[rows] += np.add.reduceat(costs.take(indices, axis=0), starts)
    return bits


def _count_rare_terms(frequent: Broadcast, order: int, batches: Batches) -> Batches:
    """Count occurrences of each term missing from the frequent table, per document key."""
    frequent_terms = frequent.value[0]
    chunk_size = _COSTS_PER_BATCH // 4
    for batch in batches:
        for ngrams, indices, rows, starts in _dictionary_encode_ngrams(
            batch["data"], order, chunk_size
        ):
            for terms in _iter_terms(ngrams, order):
                is_rare = ~_lookup_terms(frequent_terms, terms)[0] & (
                    ngrams & 0xFF != _START_SYMBOL
                )
                positions = np.flatnonzero(is_rare[indices])
                source_rows = rows[np.searchsorted(starts, positions, "right") - 1]
                keys = {name: batch[name].take(source_rows) for name in DOCUMENT_KEY}
                occurrences = pa.table(keys | {"term": terms[indices[positions]]})
                groups = occurrences.group_by(
                    occurrences.column_names, use_threads=False
                )
                counts = groups.aggregate([([], "count_all")])
                yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _iter_full_order_ngrams(
    texts: pa.Array, order: int, chunk_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, n-grams) per chunk, left-padding each text with `order + 1` start symbols."""
    padding = bytes([_START_SYMBOL])
    data = (padding * (order + 1)).join([padding * order, *each(texts)])
    for offset in range(0, len(data) - order, chunk_size):
        chunk = data[offset : offset + chunk_size + order]
        ngrams = sliding_uint64(chunk)[: len(chunk) - order].view(">u8") >> np.uint64(
            56 - 8 * order
        )
        yield offset, ngrams.view(np.int64) | 256 ** (order + 1)


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for batch in batches:
        columns = defaultdict(list)
        for language in batch["lang"].unique():
            texts = batch["data"].filter(pc.equal(batch["lang"], language))
            for _, ngrams in _iter_full_order_ngrams(
                texts, order, _COSTS_PER_BATCH // 2
            ):
                nodes, counts = np.unique(ngrams, return_counts=True)
                is_text_byte = nodes & 0xFF != _START_SYMBOL
                columns["lang"].append(pa.repeat(language, is_text_byte.sum()))
                columns["node"].append(nodes[is_text_byte])
                columns["n"].append(counts[is_text_byte])
        if columns:
            table = pa.table(
                {name: pa.chunked_array(chunks) for name, chunks in columns.items()}
            )
            totals = table.group_by(["lang", "node"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            yield from totals.rename_columns({"n_sum": "n"}).to_batches()

"""Text quality scoring with a Bradley-Terry model (Bradley and Terry, 1952).

A text's strength is linear in its features, and the probability that one text is preferred to
another is the sigmoid of their strength difference. Texts below a strength quantile are rejected.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    col,
    exp,
    floor,
    least,
    lit,
    zip_with,
)

from labourscope.llm.steps import bounded_sample, broadcast_if_small, store
from labourscope.llm.texts import each, encode_utf8
from labourscope.sources.workspace import scratch_folder

PASS_THRESHOLD = 0.3
MAX_PAIRS = 40_000
RIDGE_PENALTY = 1.0

_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    *rb""". , !? :; '" ()[]{} - |/\ #$%&* +<=>@^_`~""".split(),
]
_CLASS_OF_BYTE = np.array(
    [[byte in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
N_FEATURES = len(_BYTE_CLASSES) + 11
# Quantiles come from a histogram with this many bins per unit of strength. Features lie between
# 0 and 1, so the number of bins depends only on the weights.
_GRID = 1000


def features(data: bytes) -> np.ndarray:
    """Compute character, word, repetition and line features in [0, 1]; all NaN for blank text."""
    words = data.split()
    if not words:
        return np.full(N_FEATURES, np.nan)
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    counts = Counter(words)
    class_counts = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    )
    ratios = [
        len(words) / len(data),
        max(counts.values()) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - len(set(zip(words, words[1:]))) / max(len(words) - 1, 1),
        sum(n for word, n in counts.items() if len(word) <= 3 and word.isalpha())
        / len(words),
        sum(n for word, n in counts.items() if word[-1] > 127 or word[-1:].isalpha())
        / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] in b".!?\"'" for line in lines) / len(lines),
        sum(len(line) < 30 for line in lines) / len(lines),
    ]
    log_word_count = math.log1p(len(words))
    size_features = [
        min(log_word_count / 8, 1),
        math.log1p(len(counts)) / log_word_count,
    ]
    return np.concatenate(
        [np.sqrt(class_counts / len(data)), np.sqrt(ratios), size_features]
    )


def text_features(text: Column) -> Column:
    """Return the feature vector of each full text, or null if the text is null or blank."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows = np.array([features(data) for data in each(texts)]).reshape(
            -1, N_FEATURES
        )
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * N_FEATURES
        return pa.ListArray.from_arrays(
            offsets, rows.ravel(), mask=pa.array(np.isnan(rows[:, 0]))
        )

    return arrow_udf(extract_features, "array<double>")(encode_utf8(text))


@dataclass(frozen=True)
class QualityRanker:
    """Feature weights and the minimum passing strength. By default all non-blank texts pass."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    cut: float = math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))

    def strength(self, measured: Column) -> Column:
        terms = zip_with(
            measured, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def score(self, text: Column) -> Column:
        """Return the probability that the text is preferred to a fixed baseline.

        The baseline is chosen so that a text at the cutoff scores `PASS_THRESHOLD`. Identical texts
        get the same score, and a null or blank text scores 0.
        """
        gap_to_cutoff = least(
            self.cut - self.strength(text_features(text)), lit(math.inf)
        )
        return PASS_THRESHOLD / (
            PASS_THRESHOLD + (1 - PASS_THRESHOLD) * exp(gap_to_cutoff)
        )

    def keep_good(self, documents: DataFrame) -> DataFrame:
        """Filter to rows whose `text` scores at least `PASS_THRESHOLD`, preserving all columns."""
        return documents.filter(self.score(col("text")) >= PASS_THRESHOLD)

    def rejecting(self, fraction: float, measured: DataFrame) -> "QualityRanker":
        """Return a ranker whose cutoff rejects about `fraction` of the rows, given their `features`.

        Ties are never split. The cutoff is the midpoint of the gap closest to the target quantile.
        """
        bin_index = floor(self.strength(col("features")) * _GRID).alias("step")
        histogram = (
            measured.filter("features IS NOT NULL").groupBy(bin_index).count().toArrow()
        )
        if not len(histogram):
            return self
        bins, counts = (
            column.to_numpy() for column in histogram.sort_by("step").columns
        )
        cutoffs = np.concatenate(
            [bins[:1] - 1, (bins[:-1] + bins[1:] + 1) / 2, bins[-1:] + 2]
        )
        reject_rates = np.concatenate([[0], counts.cumsum()]) / counts.sum()
        return replace(
            self, cut=float(cutoffs[np.abs(reject_rates - fraction).argmin()]) / _GRID
        )


def fit_preferences(pairs: DataFrame, max_pairs: int = MAX_PAIRS) -> QualityRanker:
    """Fit a ranker on a sample of at most `max_pairs` (`better`, `worse`) text pairs.

    Pairs with a null or blank text are skipped. Use `rejecting` to calibrate the cutoff.
    """
    sample = bounded_sample(pairs.select("better", "worse"), max_pairs)
    features_df = sample.select(
        *(text_features(sample[name]).alias(name) for name in sample.columns)
    )
    better, worse = map(_as_matrix, features_df.toArrow().drop_null().columns)
    return QualityRanker(_fit_weights(better - worse))


def fit_labels(
    documents: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker that prefers documents with `quality` label 1 to those with label 0.

    At most `max_pairs` pairs are drawn, from a sample of up to `max_pairs` documents per class. The
    cutoff is the strength quantile, over all labelled documents, matching the fraction labelled 0.

    Null ids, null labels and blank texts are skipped. Duplicate labels for an id count once if they
    agree and are dropped if they conflict. Other columns are ignored. If either class is empty, the
    default ranker is returned, which scores every non-blank text 0.5.
    """
    with scratch_folder(documents.sparkSession) as folder:
        targets = labels.groupBy("doc_id").agg(avg("quality").alias("good"))
        targets = broadcast_if_small(
            store(targets.filter("doc_id IS NOT NULL AND good IN (0, 1)"), folder)
        )
        # Extract features before the join so that no text is shuffled, regardless of label count.
        features_df = documents.select(
            "doc_id", text_features(col("text")).alias("features")
        )
        labelled = store(features_df.join(targets, "doc_id"), folder).filter(
            "features IS NOT NULL"
        )
        samples = (
            bounded_sample(labelled.filter(f"good = {label}"), max_pairs)
            for label in (1, 0)
        )
        positives, negatives = (
            _as_matrix(sample.toArrow()["features"]) for sample in samples
        )
        if not len(positives) or not len(negatives):
            return QualityRanker()
        n_pairs = min(max_pairs, 8 * max(len(positives), len(negatives)))
        negative_indices = np.random.default_rng(0).permutation(n_pairs) % len(
            negatives
        )
        differences = (
            positives[np.arange(n_pairs) % len(positives)] - negatives[negative_indices]
        )
        negative_fraction = 1 - labelled.agg(avg("good")).first()[0]
        return QualityRanker(_fit_weights(differences)).rejecting(
            negative_fraction, labelled
        )


def _as_matrix(measured: pa.ChunkedArray) -> np.ndarray:
    return measured.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def _fit_weights(differences: np.ndarray) -> tuple[float, ...]:
    """Minimise L2-regularised logistic loss on winner-minus-loser features by Newton's method."""
    weights = np.zeros(N_FEATURES)
    for _ in range(100):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = RIDGE_PENALTY * weights - misrank_prob @ differences
        hessian = (differences.T * (misrank_prob * (1 - misrank_prob))) @ differences
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(N_FEATURES), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the input schema.
See the operator docstrings in `labourscope.llm` for how null, empty, long and duplicate rows are
handled. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from labourscope.llm.decontamination import decontaminate
from labourscope.llm.line_dedup import drop_repeated_lines
from labourscope.llm.queries import quality_ranker, training_sequences
from labourscope.llm.simhash import drop_near_duplicates
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import new_folder, write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts using a ranker trained on the labels in `sf_dir`."""
    return quality_ranker(spark, sf_dir).keep_good(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keep first), drop emptied documents, and recompute `n_chars`."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word n-gram from the benchmark in `sf_dir`."""
    return decontaminate(docs, DataFolder(spark, sf_dir).stored("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning one row per segment with its token ids."""
    return training_sequences(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing a Parquet table named after each."""
    target_dir = output_dir or new_folder(spark, "corpus")
    docs = DataFolder(spark, sf_dir).stored("documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), target_dir, name)
    return docs

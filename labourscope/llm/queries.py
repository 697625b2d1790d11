"""Queries that run each operator on its full input table in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from labourscope.llm import quality, warc
from labourscope.llm.decontamination import find_contamination
from labourscope.llm.language_id import train_language_models
from labourscope.llm.line_dedup import deduplicate_lines
from labourscope.llm.main_text import extract_main_text, train_block_labeller
from labourscope.llm.packing import pack_documents
from labourscope.llm.repeated_passages import remove_repeated_passages
from labourscope.llm.simhash import find_near_duplicate_groups
from labourscope.llm.texts import total_span_length
from labourscope.llm.vector_search import to_fixed_point, top_inner_products
from labourscope.sources.inputs import DataFolder
from labourscope.sources.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by fixed-point inner product."""
    embeddings = DataFolder(spark, data_dir).stored("embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte windows and hash the remainder."""
    documents = DataFolder(spark, data_dir).stored("documents")
    return remove_repeated_passages(documents, window=200).select(
        "doc_id",
        "n_bytes",
        total_span_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return deduplicate_lines(DataFolder(spark, data_dir).stored("documents"))


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the tokenizer in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = pack_documents(documents, tokenizer_file, END_OF_DOCUMENT, by_word=True)
    return chunks.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "tier", "step_id", "device", "ids"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of up to 4096 tokens."""
    documents = DataFolder(spark, data_dir).stored("documents")
    return training_sequences(documents, tokenizer_dir).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and hash the matched item ids."""
    data = DataFolder(spark, data_dir)
    return find_contamination(
        data.stored("documents"), data.stored("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DataFolder(spark, data_dir).stored("documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    documents = DataFolder(spark, data_dir).stored("documents")
    models = train_language_models(documents.filter(_assign_fold(4) != 2))
    held_out = _assign_fold(4).eqNullSafe(2).alias("held_out")
    return models.identify(documents).select(
        "doc_id", held_out, col("lang").alias("lang_pred"), "score", "bits"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = DataFolder(spark, data_dir).stored("pages")
    texts = extract_main_text(pages, train_block_labeller(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    pages = DataFolder(spark, data_dir).stored("pages")
    files = warc.write_archives(pages, archive_dir or new_folder(spark, "archives"))
    digests = warc.read_archives(files).selectExpr(
        *("record_id", "record_type", "refers_to", "page_id"),
        "CAST(octet_length(payload) AS LONG) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    return warc.resolve_revisits(
        digests, ["payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def quality_ranker(spark: SparkSession, data_dir: str) -> quality.QualityRanker:
    """Fit a ranker on the folder's labelled documents, excluding the 20% holdout set."""
    data = DataFolder(spark, data_dir)
    documents, labels = (
        data.stored(name).filter(_assign_fold(5) != 0)
        for name in ("documents", "labels")
    )
    return quality.fit_labels(documents, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the pass threshold."""
    documents = DataFolder(spark, data_dir).stored("documents")
    score = quality_ranker(spark, data_dir).score(col("text"))
    held_out = _assign_fold(5).eqNullSafe(0)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= quality.PASS_THRESHOLD).cast("int")
    )

"""Main text extraction from HTML using a recurrent block labeller (Leonhardt et al., 2020)."""

from collections.abc import Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from labourscope.llm import sequence_labeller
from labourscope.llm.html_blocks import Block, vectorize_blocks, extract_leaf_blocks
from labourscope.llm.page_layouts import RandomLayout, labels_from_markup
from labourscope.llm.sequence_labeller import Weights
from labourscope.llm.steps import bounded_sample
from labourscope.llm.texts import each, batch_by_size, encode_utf8

MAX_PAGES = 256
MAX_PAGE_BYTES = 1 << 17
SYNTHETIC_LAYOUTS = 800
TRAINING_STEPS = 300
_BYTES_PER_BATCH = 2 << 20


def train_block_labeller(
    pages: DataFrame, max_pages: int = MAX_PAGES, max_page_bytes: int = MAX_PAGE_BYTES
) -> Weights:
    """Train the block labeller on a sample of up to `max_pages` pages.

    Pages whose `html` is null or exceeds `max_page_bytes` are skipped. If the sample is empty,
    training uses synthetic layouts only.
    """
    eligible_pages = pages.filter(octet_length("html") <= max_page_bytes).select(
        encode_utf8("html").alias("html")
    )
    return fit_block_labeller(
        bounded_sample(eligible_pages, max_pages).toArrow()["html"].to_pylist()
    )


def fit_block_labeller(sample: Sequence[bytes]) -> Weights:
    parsed = _parse_pages(sample)
    examples = [(page, labels_from_markup(page)) for page in parsed]
    examples = [(page, labels) for page, labels in examples if any(labels)]
    vocabulary = sorted(
        {w for page in parsed for text, *_ in page for w in text.split() if w.isalnum()}
    )
    examples += [
        RandomLayout(vocabulary or ["text"], seed).labelled_blocks()
        for seed in range(SYNTHETIC_LAYOUTS)
    ]
    pages, labels = zip(*examples)
    return sequence_labeller.train(
        _build_feature_sequences(pages),
        [np.array(row) for row in labels],
        TRAINING_STEPS,
    )


def extract_main_text(pages: DataFrame, labeller: Weights) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each row.

    Each block is labelled with the whole page as context. Content blocks have their whitespace
    collapsed and are joined with a blank line. Null or empty HTML, or a page without main text,
    produces an empty string. Null ids, null URLs and duplicate rows are preserved, other columns
    are ignored, and no shuffle is required.
    """

    def extract_texts(htmls: pa.Array) -> pa.Array:
        batches = batch_by_size(each(htmls), len, _BYTES_PER_BATCH)
        texts = (
            text
            for batch in batches
            for text in extract_main_text_batch(batch, labeller)
        )
        return pa.array(texts, pa.string())

    text = arrow_udf(extract_texts, "string")(encode_utf8("html"))
    return pages.select("page_id", "url", text.alias("text"))


def extract_main_text_batch(htmls: Sequence[bytes], labeller: Weights) -> list[str]:
    pages = _parse_pages(htmls)
    logits = iter(
        sequence_labeller.predict(
            labeller, _build_feature_sequences([page for page in pages if page])
        )
    )
    content_blocks = (
        compress(page, next(logits) > 0) if page else () for page in pages
    )
    return ["\n\n".join(text for text, *_ in blocks) for blocks in content_blocks]


def _parse_pages(htmls: Sequence[bytes]) -> list[list[Block]]:
    return [extract_leaf_blocks(html.decode("utf-8-sig", "replace")) for html in htmls]


def _build_feature_sequences(pages: Sequence[list[Block]]) -> list[np.ndarray]:
    end_offsets = np.cumsum([len(page) for page in pages])
    return np.split(vectorize_blocks(pages), end_offsets[:-1]) if pages else []

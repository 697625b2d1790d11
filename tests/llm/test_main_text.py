import html
import re

import numpy as np
import pyarrow as pa
import pytest

from labourscope.llm import queries, sequence_labeller
from labourscope.llm.html_blocks import extract_leaf_blocks
from labourscope.llm.main_text import (
    extract_main_text,
    extract_main_text_batch,
    train_block_labeller,
)
from tests.llm.corpus import sorted_rows, make_df, generate_text

# Synthetic pages with layouts that do not appear in the sample data.
ARTICLE = [
    "A made-up title",
    generate_text(1, 70),
    generate_text(2, 45),
    "Short one.",
    generate_text(3, 90),
]
BODY = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><p>{}</p>".format(*ARTICLE)
LINKS = "<ul>" + '<li><a href="/x">Section name</a></li>' * 5 + "</ul>"
NOTE = generate_text(4, 18)
COMMENT = f"<div><a>Someone</a> wrote</div><p>{generate_text(5, 60)}</p>"
LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}
        <footer>{NOTE}</footer></article><section id="comments"><article>{COMMENT}</article>
        </section></main><aside><p>{generate_text(6, 50)}</p></aside><footer><p>{NOTE}</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-banner"><p>{NOTE}</p><button>OK
        </button></div><div id="mainMenu">{LINKS}</div><div class="post-content">
        {BODY.replace("<p>Short", f"<div class='ad-slot'>{NOTE}</div><p>Short")}</div>
        <div class=comments>{COMMENT * 3}</div><form><label>Mail</label><p>{NOTE}</p></form>""",
    "nameless": f"""<div class="x1">{LINKS}</div><div class="x2">{BODY}</div>
        <div class="x3"><h3>More</h3>{LINKS}</div><div class="x4">© Someone</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a>Imprint</a> | <a>Help</a></table>",
    "bare": f"<html><body>{BODY}</body></html>",
    "bare with furniture": f"<nav>{LINKS}</nav>{BODY}<footer>{NOTE}</footer>",
}


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_block_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def test_blocks_contain_only_visible_text():
    page = f"""<!DOCTYPE html><title>T</title><STYLE>p{{}}</STYLE><script>x="</p>"</script>
        <p title="a>b">1 < 2 &amp;amp;\n <b>bo</b>ld<br>next&nbsp;&#{"0" * 5000}233;<!-- <p>no -->
        <svg/><li>open</i></div>stray<script>never closed"""
    assert [text for text, *_ in extract_leaf_blocks(page)] == [
        "1 < 2 &amp; bold next é",
        "open",
        "stray",
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        n: w.astype(float)
        for n, w in sequence_labeller.initialize_weights(3, rng).items()
    }
    sequences = [rng.normal(size=(size, 3)) for size in (1, 4, 6)]
    labels = [rng.random(len(sequence)) > 0.5 for sequence in sequences]

    def compute_loss(overrides):
        logits = np.concatenate(
            sequence_labeller.predict(weights | overrides, sequences)
        )
        return np.logaddexp(0, np.where(np.concatenate(labels), -logits, logits)).mean()

    for name, gradient in sequence_labeller.compute_gradients(
        weights, sequences, labels
    ).items():
        epsilon = rng.normal(size=gradient.shape) * 1e-6
        loss_delta = compute_loss({name: weights[name] + epsilon}) - compute_loss(
            {name: weights[name] - epsilon}
        )
        assert loss_delta / 2 == pytest.approx((gradient * epsilon).sum(), rel=1e-4)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unseen_layouts(labeller, layout):
    assert (
        extract_main_text_batch([LAYOUTS[layout].encode()], labeller)[0].split("\n\n")
        == ARTICLE
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir, sample_rows):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    assert sorted_rows(queries.page_texts(spark, sample_dir)) == sorted_rows(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in sample_rows("pages", "page_id", "url", "html")
    )


def test_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(n, 1 + n % 50) for n in range(5000)]
    long_page = (
        "<article><p>" + "<p>".join(paragraphs) + "</article><footer>End</footer>"
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}</nav>"),
        (4, "u", long_page),
    ]
    rows += [(None, "u", "<div>" * 20_000 + LAYOUTS["landmarks"])] * 2
    expected_texts = ["", "", "", "\n\n".join(paragraphs), *["\n\n".join(ARTICLE)] * 2]
    assert sorted_rows(
        extract_main_text(make_pages_df(spark, rows), labeller)
    ) == sorted_rows((*row[:2], text) for row, text in zip(rows, expected_texts))


def test_empty_input(spark):
    pages_df = make_pages_df(spark, [])
    assert extract_main_text(pages_df, train_block_labeller(pages_df)).count() == 0

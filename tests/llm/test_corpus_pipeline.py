import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import CLASHING_COLUMNS, edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FOOTER = generate_text(500, 12)
QUESTION = generate_text(501, 30)


def write_folder(folder, rows) -> str:
    ids = pa.array([n for n, _ in rows], "i8")
    texts = pa.array([text for _, text in rows], "str")
    null_columns = {
        name: pa.nulls(len(rows), pa.string())
        for name in ["lang", "source", *CLASHING_COLUMNS]
    }
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.nulls(len(rows), "i8"),
        }
        | null_columns,
        "labels": {"doc_id": list(range(80)), "quality": [1] * 60 + [0] * 20},
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 30 * (1 + n % 9) ** 2)}" + f"\n{FOOTER}" * (n % 2))
        for n in range(60)
    ]
    # Synthetic low-quality documents.
    rows += [
        (n, generate_text(n, 40 * (1 + n % 9)).replace(" ", "### "))
        for n in range(60, 85)
    ]
    rows += [(100, rows[1][1]), (101, generate_text(8, 2430) + " with four more words")]
    rows += [(102, f"{generate_text(102, 40)} {QUESTION}"), *edge_case_rows()[:-1]]
    chunks = corpus_pipeline.run(
        spark, write_folder(tmp_path, rows), str(tmp_path / "out")
    )

    stage_input = pq.read_table(tmp_path / "documents.parquet")
    removed_ids = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "out" / name)
        assert stage_output.schema.equals(stage_input.schema)
        removed_ids.append(
            set(stage_input["doc_id"].to_pylist())
            - set(stage_output["doc_id"].to_pylist())
        )
        stage_input = stage_output
    assert removed_ids == [{*range(60, 85), 900, 901, 902}, {100}, {101}, {102}]
    texts = stage_output["text"].to_pylist()
    assert sum(FOOTER in text for text in texts) == 1 and len(set(texts)) == len(texts)
    assert stage_output["n_chars"].to_pylist() == [len(text) for text in texts]
    assert chunks.filter("start = 0").count() == len(stage_output)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [])).count() == 0

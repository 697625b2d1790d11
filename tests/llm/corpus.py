"""Synthetic test documents, including edge cases."""

import random

import pyarrow as pa

SYLLABLES = "an er in on th re st ou é ñ".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = """row owner digest data line removed fingerprint score features spans finding start root
    leader payload content n_words key count""".split()


def generate_text(seed: int, num_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", "."]) for word in words) + "."


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, a very long text, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, generate_text(900, 60)),
        (None, None),
        (903, generate_text(903, 30_000)),
        (904, generate_text(904, 50)),
        (904, generate_text(904, 50)),
        (905, generate_text(905, 50)),
        (905, generate_text(906, 50)),
        (-7, "É 😀\x00 x"),
    ]


def make_df(spark, rows, **column_types: pa.DataType):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    column_types = column_types or {"doc_id": pa.int64(), "text": pa.string()}
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra))


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as tuples in a deterministic, null-safe order."""
    if hasattr(rows, "toArrow"):
        rows = (row.values() for row in rows.toArrow().to_pylist())
    return sorted(map(tuple, rows), key=repr)


def assert_preserves_columns(result) -> None:
    assert result.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert set(sorted_rows(result.select(*CLASHING_COLUMNS))) <= {
        ("extra",) * len(CLASHING_COLUMNS)
    }

import os

import pyarrow.parquet as pq
import pytest

from labourscope.llm.steps import BROADCAST_THRESHOLD_CONF


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins to exercise the join strategy used for large tables."""
    spark.conf.set(BROADCAST_THRESHOLD_CONF, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_CONF)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    def read_rows(table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
        return list(zip(*(arrow_table[name].to_pylist() for name in columns)))

    return read_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return os.environ["TOKENIZER_DIR"]

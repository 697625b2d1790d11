"""Test that Python workers receive small rows regardless of file size, using synthetic files."""

import pyarrow as pa
import pytest

from labourscope.operators.warehouse import Warehouse
from labourscope.plans import loads
from labourscope.sources import csv_cells
from labourscope.sources.inputs import DataFolder
from labourscope.sources.trees import copy_files
from tests.support import builders

RECORD_COUNT = 2500
LARGE_CSV = (
    "periodo;area;ciudad;p03;condact;fexp\n" + "202312;1;10150;20;1;10\n" * RECORD_COUNT
)
# An Arrow batch has 10,000 rows, so this limit keeps it under 20 MB.
MAX_ROW_BYTES = 2000
MAX_SPLIT_BYTES = 4 << 20


@pytest.fixture(autouse=True)
def only_short_rows(spark, monkeypatch):
    """Patch `mapInArrow` to fail on any input row larger than `MAX_ROW_BYTES`."""
    dataframe_cls = type(spark.range(0))
    original_map = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def check_row_size(batch: pa.RecordBatch) -> pa.RecordBatch:
            largest_row_bytes = max(batch.slice(i, 1).nbytes for i in range(len(batch)))
            if largest_row_bytes > MAX_ROW_BYTES:
                raise MemoryError(
                    f"Python was handed a row of {largest_row_bytes} bytes"
                )
            return batch

        return original_map(
            df, lambda batches: func(map(check_row_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)


@pytest.fixture
def long_delivery(tmp_path) -> str:
    """Create a data directory with one stored `a.csv` row and a large redelivery in the inbox."""
    inbox = builders.packed({"persona/a.csv": LARGE_CSV})
    return builders.write_data(
        tmp_path, persons=builders.stored_rows({}), inbox_files=inbox
    )


def test_packed_files_are_copied_in_chunks(spark, tmp_path):
    pattern = bytes(range(251)) * 24_000
    files = {
        f"in/{size}.bin": pattern[:size]
        for size in (0, 1, 511, 512, 513, 1024, len(pattern))
    }
    data_dir = builders.write_data(
        tmp_path / "data", inbox_files=builders.packed(files)
    )
    copy_files(DataFolder(spark, data_dir).tree("inbox_files"), str(tmp_path))
    assert {
        f"in/{path.name}": path.read_bytes() for path in (tmp_path / "in").iterdir()
    } == files


def test_strict_load_respects_row_size_limit(spark, long_delivery):
    actual = loads.load_persons_stop_on_error(spark, long_delivery).collect()
    assert actual == [("persona/a.csv", "loaded", RECORD_COUNT, None)]


def test_resumed_load_respects_row_size_limit(spark, long_delivery):
    actual = loads.resume_interrupted_load(spark, long_delivery).collect()
    assert actual == [
        ("persona/a.csv", "202312", RECORD_COUNT, RECORD_COUNT, 10.0 * RECORD_COUNT)
    ]


def test_merge_respects_row_size_limit(spark, long_delivery):
    actual = loads.merge_deliveries(spark, long_delivery).collect()
    assert actual == [("persona/a.csv", "persona", 1, "loaded", 0, 1, RECORD_COUNT)]


def test_file_replacement_respects_row_size_limit(spark, long_delivery):
    actual = loads.replace_redelivered_files(spark, long_delivery).collect()
    assert actual == [("a.csv", "replaced", 1, RECORD_COUNT, 10.0 * RECORD_COUNT)]


def test_resumed_load_parses_long_records_in_small_batches(
    spark, tmp_path, monkeypatch
):
    original_split = csv_cells._cut

    def checked_split(blocks: pa.RecordBatch) -> csv_cells.Cells:
        if blocks.nbytes > MAX_SPLIT_BYTES:
            raise MemoryError(f"{blocks.nbytes} bytes were cut at once")
        return original_split(blocks)

    monkeypatch.setattr(csv_cells, "_cut", checked_split)
    notes = {row_no: str(row_no).ljust(1000, "x") for row_no in range(1, 4501)}
    records = "".join(f"202312;1;10150;10;{note}\n" for note in notes.values())
    inbox = builders.packed(
        {"persona/a.csv": f"periodo;area;ciudad;fexp;cod_inf\n{records}"}
    )
    data_dir = builders.write_data(tmp_path, inbox_files=inbox)
    root = str(tmp_path / "warehouse")
    actual = loads.resume_interrupted_load(spark, data_dir, root).collect()
    assert actual == [
        ("persona/a.csv", "202312", len(notes), len(notes), 10.0 * len(notes))
    ]
    stored_df = Warehouse(spark, root).persons.read()
    assert dict(stored_df.select("row_no", "cod_inf").collect()) == notes


def test_merge_into_wide_table_respects_row_size_limit(spark, tmp_path):
    note = "x" * 1200
    inbox = builders.packed(
        {"vivienda/a.csv": f"vi1814;panelm;periodo\n2;{note};202312\n"}
    )
    data_dir = builders.write_data(
        tmp_path, dwellings=builders.stored_rows({}), inbox_files=inbox
    )
    root = str(tmp_path / "warehouse")
    actual = loads.merge_deliveries(spark, data_dir, root).collect()
    assert actual == [("vivienda/a.csv", "vivienda", 1, "loaded", 0, 1, 1)]
    stored_df = Warehouse(spark, root).dwellings.read()
    assert stored_df.select("vi1814", "panelm", "vi01").collect() == [(2, note, None)]


def test_file_replacement_sends_quoted_record_to_python_once(spark, tmp_path):
    note = "a;b\n" * 300
    records = (
        f'202312;1;10150;10;"{note}"\n202312;1;10150;5;plain\n202312;1;10150;1;"a""b"\n'
    )
    inbox = builders.packed(
        {"persona/a.csv": f"periodo;area;ciudad;fexp;cod_inf\n{records}"}
    )
    data_dir = builders.write_data(
        tmp_path, persons=builders.stored_rows({}), inbox_files=inbox
    )
    root = str(tmp_path / "warehouse")
    actual = loads.replace_redelivered_files(spark, data_dir, root).collect()
    assert actual == [("a.csv", "replaced", 1, 3, 16.0)]
    stored_df = Warehouse(spark, root).persons.read()
    assert dict(stored_df.select("row_no", "cod_inf").collect()) == {
        1: note,
        2: "plain",
        3: 'a"b',
    }

"""Tests for replacing imported rows without rewriting unaffected files. All data is synthetic."""

import pytest

from labourscope.operators import loading
from labourscope.operators.warehouse import Warehouse
from labourscope.plans import loads
from labourscope.schemas import PERSONS
from labourscope.sources.inputs import DataFolder
from tests.support import builders
from tests.support.expected_tables import snapshot_file_mtimes
from tests.test_warehouse import inject_partition_overwrite_failure

NEW_VERSION_CSV = "periodo;area;ciudad;fexp;año\n202312;1;10150;10;2023\n"


@pytest.fixture
def data(spark, tmp_path) -> DataFolder:
    """Store three files for one period and redeliver two, one with a deliberately bad encoding."""
    stored = [
        {"source_file": name} for name in ("kept.csv", "corrected.csv", "repaired.csv")
    ]
    files = {
        "persona/corrected.csv": NEW_VERSION_CSV,
        "persona/repaired.csv": NEW_VERSION_CSV.encode("latin-1"),
    }
    tables = {
        "persons": builders.stored_rows(*stored * 2),
        "inbox_files": builders.packed(files),
    }
    return DataFolder(spark, builders.write_data(tmp_path / "data", **tables))


def test_corrections_and_repairs_do_not_rewrite_other_files(
    spark, data, tmp_path, monkeypatch
):
    repaired_files = builders.packed({"persona/repaired.csv": NEW_VERSION_CSV})
    redelivery = DataFolder(
        spark, builders.write_data(tmp_path / "later", inbox_files=repaired_files)
    )
    root = tmp_path / "warehouse"
    original_ingest = loading.ingest
    mtimes = []

    def ingest_spy(*args, **kwargs):
        mtimes.append(snapshot_file_mtimes(root / "persons" / "load_id=0"))
        original_ingest(*args, **kwargs)

    monkeypatch.setattr(loading, "ingest", ingest_spy)
    loads.merge_deliveries(
        spark, data.root, str(root), [data.inbox(), redelivery.inbox()]
    )
    assert mtimes[0] and mtimes[0] == snapshot_file_mtimes(
        root / "persons" / "load_id=0"
    )
    warehouse = Warehouse(spark, str(root))
    row_counts = dict(warehouse.persons.read().groupBy("source_file").count().collect())
    assert row_counts == {"kept.csv": 2, "corrected.csv": 1, "repaired.csv": 1}
    assert warehouse.headline().first().sample_rows == 4


def test_import_retry_without_inbox_does_not_duplicate_rows(
    spark, data, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_partition_overwrite_failure(patch, "national_indicators")
        loading.import_table(warehouse, PERSONS, data.table("persons"), data.inbox())
    loading.import_table(warehouse, PERSONS, data.table("persons"))
    assert (
        warehouse.persons.read().count()
        == warehouse.headline().first().sample_rows
        == 6
    )
    assert [row.stored_rows for row in warehouse.file_totals().collect()] == [2, 2, 2]

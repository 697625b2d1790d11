"""Incremental load tests on synthetic data: late files, crashes, strict mode and corrections."""

import os

import pytest

from labourscope.operators import loading
from labourscope.operators.warehouse import INDICATOR_TABLES, Warehouse
from labourscope.schemas import DICTIONARY, DWELLINGS, INT, PERSONS, STRING, fields
from labourscope.sources.leases import AnotherWriter
from labourscope.sources.tables import Table
from labourscope.sources.trees import list_folder
from labourscope.sources.workspace import shared_folder
from tests.support import builders, by_hand
from tests.support.expected_tables import assert_indicator_tables, snapshot_file_mtimes

GEO_DICTIONARY_HEADER = ";".join(DICTIONARY.schema.names) + "\n"


def make_persons_csv(*periods_and_statuses: tuple[str, int]) -> str:
    records = [
        f"{period};1;10150;20;{status};10" for period, status in periods_and_statuses
    ]
    return "\n".join(["periodo;area;ciudad;p03;condact;fexp", *records])


class WarehouseHarness:
    """Test harness that pairs an inbox folder with its warehouse."""

    def __init__(self, spark, folder, sentinels=False, database=None):
        self.folder = folder
        self.files = {}
        self.warehouse = Warehouse(
            spark, str(folder / "warehouse"), sentinels, database
        )

    def deliver(self, files: dict[str, str | bytes]):
        self.files |= {file["path"]: file["content"] for file in builders.packed(files)}
        return list_folder(
            self.warehouse.spark, builders.write_folder(self.folder / "inbox", files)
        )

    def assert_holds_exactly_its_files(self):
        persons, _, _ = by_hand.load(self.files, "persona")
        stored = (
            self.warehouse.persons.read()
            .select("source_file", "row_no", "periodo")
            .collect()
        )
        assert sorted(map(tuple, stored)) == [
            (row["path"][8:], row["row_no"], row["periodo"]) for row in persons
        ]
        assert_indicator_tables(
            self.warehouse, persons, by_hand.load(self.files, "diccionario")[0]
        )


@pytest.fixture
def site(spark, tmp_path):
    return WarehouseHarness(spark, tmp_path)


def inject_partition_overwrite_failure(monkeypatch, table_name: str) -> None:
    """Simulate a crash by making partition overwrites fail for the given table."""
    original_overwrite = Table.overwrite_partitions

    def overwrite_or_fail(self, *args):
        if self.location.endswith(f"/{table_name}"):
            raise ConnectionError("made-up outage")
        original_overwrite(self, *args)

    monkeypatch.setattr(Table, "overwrite_partitions", overwrite_or_fail)


def test_late_files_merge_into_their_period_without_rewriting_other_partitions(site):
    initial_files = {"persona/a.csv": make_persons_csv(("202312", 1), ("202403", 1))}
    loading.ingest(site.warehouse, site.deliver(initial_files))
    mtimes_2024 = {
        path: mtime
        for path, mtime in snapshot_file_mtimes(site.folder).items()
        if "anio=2024" in path.parts
    }
    assert {path.parts[len(site.folder.parts) + 1] for path in mtimes_2024} == {
        "persons",
        "indicator_sums",
        *INDICATOR_TABLES,
    }

    loading.ingest(
        site.warehouse,
        site.deliver({"persona/late.csv": make_persons_csv(("202312", 7))}),
    )
    site.assert_holds_exactly_its_files()
    assert (
        site.warehouse.national_indicators.read().filter("anio = 2023").first().td == 50
    )
    assert mtimes_2024.items() <= snapshot_file_mtimes(site.folder).items()
    assert not [
        name
        for name in os.listdir(shared_folder(site.warehouse.spark))
        if "scratch" in name
    ]


def test_late_arriving_geo_dictionary_updates_parish_names(site):
    loading.ingest(
        site.warehouse, site.deliver({"persona/a.csv": make_persons_csv(("202312", 1))})
    )
    loading.ingest(
        site.warehouse,
        site.deliver({"diccionario/a.csv": GEO_DICTIONARY_HEADER + "01;01;50;A;B;C"}),
    )
    assert site.warehouse.parish_indicators.read().first().nombreparroquia == "C"


def test_crashed_load_is_rolled_back_even_if_source_file_is_removed(site, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_partition_overwrite_failure(patch, "ledger")
        loading.ingest(
            site.warehouse,
            site.deliver({"persona/wrong.csv": make_persons_csv(("201912", 7))}),
        )
    assert site.warehouse.national_indicators.read().count() == 1

    other_harness = WarehouseHarness(site.warehouse.spark, site.folder / "elsewhere")
    other_harness.warehouse = site.warehouse
    loading.ingest(
        site.warehouse,
        other_harness.deliver({"persona/right.csv": make_persons_csv(("202312", 1))}),
    )
    other_harness.assert_holds_exactly_its_files()


def test_dwellings_load_commits_when_persons_load_fails(site, monkeypatch):
    files = {
        "persona/a.csv": make_persons_csv(("202312", 1)),
        "vivienda/a.csv": "periodo\n202312",
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_partition_overwrite_failure(patch, "indicator_sums")
        loading.ingest(site.warehouse, site.deliver(files), [PERSONS, DWELLINGS])
    assert [row.path for row in site.warehouse.files().collect()] == ["vivienda/a.csv"]

    loading.ingest(site.warehouse, site.deliver({}))
    assert site.warehouse.dwellings.read().count() == 1
    assert site.warehouse.ledger.read().count() == 2
    site.assert_holds_exactly_its_files()


def test_strict_load_resumes_after_invalid_file_is_repaired(site, monkeypatch):
    written_paths = set()
    original_write_table = loading.write_table

    def write_table_spy(df, *args):
        written_df = original_write_table(df, *args)
        written_paths.update(row.path for row in written_df.select("path").collect())
        return written_df

    monkeypatch.setattr(loading, "write_table", write_table_spy)
    files = {
        "persona/a.csv": make_persons_csv(("202312", 1)),
        "persona/b.csv": make_persons_csv(("202312", 1), ("never", 1)),
        "persona/c.csv": make_persons_csv(("202401", 7)),
    }
    with pytest.raises(loading.LoadStopped, match="row 2 of persona/b.csv"):
        loading.ingest(site.warehouse, site.deliver(files), stop_on_error=True)
    assert [row.source_file for row in site.warehouse.persons.read().collect()] == [
        "a.csv"
    ]
    assert written_paths == {"persona/a.csv"}

    repaired = site.deliver(
        {"persona/b.csv": make_persons_csv(("202312", 1), ("202312", 8))}
    )
    loading.ingest(site.warehouse, repaired, stop_on_error=True)
    site.assert_holds_exactly_its_files()


@pytest.mark.parametrize(
    "crash_at", ["indicator_sums", "persons", "contents", "ledger"]
)
def test_correction_recovers_from_crash_and_clears_stale_periods(
    spark, tmp_path, monkeypatch, crash_at
):
    harness = WarehouseHarness(spark, tmp_path, sentinels=True)
    initial_files = {
        "persona/a.csv": make_persons_csv(("202212", 7), ("202312", 7)),
        "persona/b.csv": make_persons_csv(("202312", 1)),
    }
    loading.ingest(harness.warehouse, harness.deliver(initial_files), [PERSONS])
    corrected = harness.deliver({"persona/a.csv": make_persons_csv(("202401", 2))})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_partition_overwrite_failure(patch, crash_at)
        loading.ingest(harness.warehouse, corrected)
    loading.ingest(harness.warehouse, corrected)

    harness.assert_holds_exactly_its_files()
    assert harness.warehouse.persons.read().filter("p07 = -404").count() == 2


def test_warehouses_cannot_share_a_database(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "it's first"), database="contested").create()
    assert spark.table("contested.persons").isEmpty()
    with pytest.raises(ValueError, match="another table"):
        Warehouse(spark, str(tmp_path / "second"), database="contested").create()


def test_repaired_files_are_reloaded_for_each_dataset(site, caplog):
    # Deliberately invalid: one empty file (listed before upload) and two with the wrong encoding.
    repaired = {
        "diccionario/a.csv": GEO_DICTIONARY_HEADER + "01;01;50;Cañar;B;C",
        "vivienda/a.csv": "periodo;panelm\n202312;ñ\n",
        "persona/a.csv": make_persons_csv(("202312", 7)),
    }
    latin1_files = {path: text.encode("latin-1") for path, text in repaired.items()}
    loading.ingest(site.warehouse, site.deliver(latin1_files | {"persona/a.csv": b""}))
    assert "Could not load vivienda/a.csv: bad_encoding" in caplog.text
    loading.ingest(site.warehouse, site.deliver(repaired))
    assert [row.outcome for row in site.warehouse.files().collect()] == ["loaded"] * 3

    corrected = {
        "diccionario/a.csv": GEO_DICTIONARY_HEADER + "01;01;50;A;B;D",
        "vivienda/a.csv": "periodo\nodd\n",
    }
    loading.ingest(site.warehouse, site.deliver(corrected))
    site.assert_holds_exactly_its_files()
    assert [row.periodo for row in site.warehouse.dwellings.read().collect()] == ["odd"]
    mtimes = snapshot_file_mtimes(site.folder)
    loading.ingest(site.warehouse, site.deliver({}))
    assert snapshot_file_mtimes(site.folder) == mtimes


def test_load_prunes_partitions_and_history_can_be_compacted(
    spark, tmp_path, monkeypatch
):
    harness = WarehouseHarness(spark, tmp_path, database="history")
    for year in range(2020, 2024):
        files = {
            f"persona/{year}.csv": make_persons_csv((f"{year}12", 1), ("201912", 7))
        }
        loading.ingest(harness.warehouse, harness.deliver(files))

    periods_read, original_read = set(), Table.read

    def read_spy(table, partitions=((),)):
        partitions = list(partitions)
        if "anio" in table.partition_by:
            periods_read.update(partition[-2:] for partition in partitions)
        return original_read(table, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", read_spy)
        statements, original_sql = [], spark.sql
        patch.setattr(
            spark, "sql", lambda query: statements.append(query) or original_sql(query)
        )
        for status in (7, 8):
            late_files = {"persona/late.csv": make_persons_csv(("202112", status))}
            loading.ingest(harness.warehouse, harness.deliver(late_files))
    assert periods_read == {(2021, 12)}
    assert "ADD IF NOT EXISTS" in str(statements) and "REPAIR" not in str(statements)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_partition_overwrite_failure(patch, "ledger")
        harness.warehouse.compact()
    loading.ingest(harness.warehouse, harness.deliver({}))
    assert len(snapshot_file_mtimes(tmp_path / "warehouse" / "persons")) == 5
    assert spark.table("history.persons").count() == 9

    loading.ingest(
        harness.warehouse,
        harness.deliver({"persona/2020.csv": make_persons_csv(("202401", 7))}),
    )
    harness.assert_holds_exactly_its_files()
    assert spark.table("history.national_indicators").count() == 5


def test_mismatched_sentinel_mode_is_rejected(spark, tmp_path):
    harness = WarehouseHarness(spark, tmp_path, sentinels=True)
    loading.ingest(harness.warehouse, harness.deliver({}))
    with pytest.raises(ValueError, match="sentinels=True"):
        loading.ingest(WarehouseHarness(spark, tmp_path).warehouse, harness.deliver({}))


def test_concurrent_writer_is_rejected_until_lease_is_released_or_expires(spark, site):
    second_writer = WarehouseHarness(spark, site.folder).warehouse
    with site.warehouse.changing(), pytest.raises(AnotherWriter):
        second_writer.compact()
    lease_file = site.folder / "warehouse" / "writers" / "killed"
    lease_file.touch()
    with pytest.raises(AnotherWriter):
        second_writer.compact()
    os.utime(lease_file, (1e9, 1e9))
    second_writer.compact()


def test_loader_populates_columns_added_to_schema(spark, tmp_path):
    harness = WarehouseHarness(spark, tmp_path, database="extended")
    for name in ("extra", "path", "p03", "Zona"):
        with pytest.raises(ValueError):
            harness.warehouse.add_columns(PERSONS, fields(STRING, name))
    harness.warehouse.add_columns(PERSONS, fields(INT, "año") + fields(STRING, "zona"))
    csv_text = (
        "periodo;area;ciudad;AÑO;ano; Zona\n202312;1;1;5;6; 007\nnever;1;1;8;9;sur\n"
    )
    reopened = WarehouseHarness(spark, tmp_path, database="extended")
    loading.ingest(reopened.warehouse, reopened.deliver({"persona/a.csv": csv_text}))
    assert spark.sql("SELECT `año`, zona FROM extended.persons").collect() == [
        (5, " 007")
    ]
    (rejects,) = tmp_path.glob("warehouse/rejects/persona/a.csv/*.csv")
    assert (
        ";año;zona;row_no" in rejects.read_text()
        and ";never;8;sur;2" in rejects.read_text()
    )

"""Streaming tests: process some micro-batches, stop, replay the last one, then process the rest."""

import os
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labourscope.operators import loading
from labourscope.operators.warehouse import Warehouse
from labourscope.plans import indicators_sql
from labourscope.sources.inputs import DataFolder
from labourscope.sources.tables import Table
from labourscope.streaming import files, person_rows
from labourscope.streaming.sources import (
    read_packed_file_stream,
    inserted_persons,
    watch_folder,
)
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.expected_tables import assert_indicator_tables, snapshot_file_mtimes


def run_with_crash_recovery(
    table_file: str, folder: Path, run, first: int = 2, remaining: int = 1
):
    table = pq.read_table(table_file)
    indices = random.Random(1).sample(range(len(table)), len(table))
    (folder / "in").mkdir()
    for batch in range(first + remaining):
        if batch == first:
            run(str(folder / "in"), str(folder / "out"))
            # Delete the commit marker so Spark treats the last batch as incomplete and replays it.
            for marker in folder.glob(f"out/*_state/commits/*{first - 1}*"):
                marker.unlink()
        pq.write_table(
            table.take(indices[batch :: first + remaining]),
            folder / "in" / f"{batch}.parquet",
        )
    # Backdate the last file so its mtime is years older than those of the earlier files.
    os.utime(folder / "in" / f"{batch}.parquet", (1e9, 1e9))
    return run(str(folder / "in"), str(folder / "out"))


def run_persons_stream(spark, data_dir, folder, job, *job_args):
    def run(source, root):
        return job(inserted_persons(spark, source, files_per_batch=1), *job_args, root)

    return run_with_crash_recovery(f"{data_dir}/persons.parquet", folder, run)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (person_rows.maintain_national_indicators, indicators_sql.NATIONAL_INDICATORS),
        (person_rows.maintain_poverty_indicators, indicators_sql.POVERTY_INDICATORS),
    ],
    ids=["national", "poverty"],
)
def test_streaming_indicators_match_batch(spark, odd_dir, tmp_path, job, sql):
    assert_same_rows(
        run_persons_stream(spark, odd_dir, tmp_path, job), run_sql(sql, odd_dir)
    )


def test_streaming_parish_indicators_match_batch(spark, odd_dir, tmp_path):
    dictionary_df = DataFolder(spark, odd_dir).table("geo_dictionary")
    result_df = run_persons_stream(
        spark, odd_dir, tmp_path, person_rows.maintain_parish_indicators, dictionary_df
    )
    assert_same_rows(result_df, run_sql(indicators_sql.PARISH_INDICATORS, odd_dir))


def test_rows_are_deduplicated_by_source_file_and_row_number(spark, odd_dir, tmp_path):
    counts_df = run_persons_stream(
        spark, odd_dir, tmp_path, person_rows.drop_reloaded_rows
    )
    written_df = spark.read.parquet(str(tmp_path / "out" / "first_arrivals"))
    persons = builders.read_rows(odd_dir, "persons")
    assert set(written_df.columns) == set(persons[0])
    keys = Counter(map(tuple, written_df.select("source_file", "row_no").collect()))
    assert keys == dict.fromkeys(
        by_hand.group_rows(persons, "source_file", "row_no"), 1
    )
    assert {name: count for name, count, _ in counts_df.collect()} == Counter(
        name for name, _ in keys
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_load_activity(spark, tmp_path):
    day_90 = datetime(2024, 3, 30, 23, 59)
    day_91 = datetime(2024, 3, 31)
    persons = builders.stored_rows(
        {"loaded_at": day_90},
        {"loaded_at": day_91},
        {"loaded_at": day_91, "source_file": "b.csv", "periodo": "202402"},
        *(
            {"loaded_at": day_91, "periodo": label}
            for label in ("202313", "000001", "202312 ", "")
        ),
    )
    data_dir = builders.write_data(tmp_path, persons=persons * 2)
    activity_df = run_persons_stream(
        spark, data_dir, tmp_path, person_rows.monitor_load_activity
    )
    assert sorted(activity_df.collect()) == [
        (date(2024, 3, 30), 2, 1, 0, 0),
        (date(2024, 3, 31), 12, 2, 2, 8),
    ]


def test_incoming_releases_are_staged_exactly_once(spark, odd_dir, tmp_path):
    processed = [
        DataFolder(spark, odd_dir).tree(name)
        for name in ("inbox_files", "archive_files")
    ]

    def run(source, root):
        return files.stage_arrivals(
            read_packed_file_stream(spark, source, 1), f"{root}/inbox", root, processed
        )

    staged = collect_rows(
        run_with_crash_recovery(f"{odd_dir}/release_files.parquet", tmp_path, run)
    )
    candidates = by_hand.get_staging_candidates(
        builders.read_files(odd_dir, "release_files"),
        builders.read_files(odd_dir, "inbox_files", "archive_files"),
    )
    assert len(staged) == len(candidates) == len(list(tmp_path.glob("out/inbox/*/*")))
    for row in staged:
        target = f"{row['dataset']}/{row['staged_name']}"
        actual = (
            row["path"],
            row["sha256"],
            (tmp_path / "out" / "inbox" / target).read_bytes(),
        )
        assert row["candidates"] == len(candidates[target])
        assert actual in [
            (file["path"], file["sha256"], file["data"]) for file in candidates[target]
        ]


def test_incoming_files_are_loaded_exactly_once(spark, odd_dir, tmp_path):
    def run(source, root):
        files.ingest_arrivals(
            read_packed_file_stream(spark, source, 1), Warehouse(spark, root)
        )
        return Warehouse(spark, root)

    warehouse = run_with_crash_recovery(
        f"{odd_dir}/inbox_files.parquet", tmp_path, run, first=1
    )
    inbox = builders.read_files(odd_dir, "inbox_files")
    accepted, _, ledger = by_hand.load(inbox)
    assert_same_rows(warehouse.ledger.read().select(*loading.LEDGER_COLUMNS), ledger)
    assert warehouse.persons.read().count() + warehouse.dwellings.read().count() == len(
        accepted
    )
    assert_indicator_tables(warehouse, by_hand.load(inbox, "persona")[0], [])


def test_watch_inbox_records_empty_files_in_ledger(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    batches = [
        {"vivienda/año 100%.csv": b"periodo\n202312\n"},
        {"vivienda/nothing.csv": b""},
    ]
    for batch in batches:
        files.watch_inbox(builders.write_folder(tmp_path / "in box", batch), warehouse)
    _, _, ledger = by_hand.load(batches[0] | batches[1])
    assert_same_rows(warehouse.ledger.read().select(*loading.LEDGER_COLUMNS), ledger)


def test_watch_inbox_loads_hidden_and_modified_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for batch in (
        {"vivienda/_a.csv": b""},
        {"vivienda/_a.csv": b"periodo\n202312\n"},
        {},
    ):
        mtimes = snapshot_file_mtimes(tmp_path)
        files.watch_inbox(builders.write_folder(tmp_path / "inbox", batch), warehouse)
    assert [row.source_file for row in warehouse.dwellings.read().collect()] == [
        "_a.csv"
    ]
    assert snapshot_file_mtimes(tmp_path) == mtimes


def test_watch_folder_polls_at_an_interval(spark, tmp_path):
    polls = watch_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "notes"), "10 milliseconds"
    )
    assert next(polls).isStreaming and next(polls).isStreaming


def insert_persons_and_run_job(spark, folder: Path, job, *persons: dict, **job_kwargs):
    (folder / "in").mkdir(exist_ok=True)
    table = builders.arrow_table("persons", builders.stored_rows(*persons))
    pq.write_table(table, folder / "in" / f"{len(os.listdir(folder / 'in'))}.parquet")
    return job(
        inserted_persons(spark, f"{folder}/in"),
        root=f"{folder}/out",
        stores=2,
        **job_kwargs,
    )


def test_batch_does_not_rewrite_parish_partitions_of_other_periods(
    spark, odd_dir, tmp_path
):
    def insert(*persons):
        job = person_rows.maintain_parish_indicators
        data_folder = DataFolder(spark, odd_dir)
        dictionary_df = data_folder.table("geo_dictionary")
        return insert_persons_and_run_job(
            spark, tmp_path, job, *persons, dictionary=dictionary_df
        )

    insert(
        {"periodo": "202212"}, {"ciudad": "888888", "condact": 1}, {"ciudad": "999999"}
    )
    mtimes_2022 = snapshot_file_mtimes(
        tmp_path / "out" / "parish_indicators" / "anio=2022"
    )
    result_df = insert({"ciudad": "888888", "condact": 7}).filter("anio = 2023")
    assert sorted(result_df.select("geo_code", "td").collect()) == [
        ("888888", 50),
        ("999999", 0),
    ]
    assert mtimes_2022 and mtimes_2022.items() <= snapshot_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("out/parish_indicators_state/state/0/[0-9]*"))) == 2


def test_failed_batch_leaves_existing_table_readable(spark, tmp_path, monkeypatch):
    job = person_rows.maintain_national_indicators
    writer = Table._writer
    insert_persons_and_run_job(spark, tmp_path, job, {"condact": 7})
    fail_expr = "assert_true(td < 0, 'made-up outage') IS NULL"
    monkeypatch.setattr(
        Table, "_writer", lambda self, df, n: writer(self, df.filter(fail_expr), n)
    )
    with pytest.raises(Exception, match="made-up outage"):
        insert_persons_and_run_job(spark, tmp_path, job, {"condact": 1})
    assert spark.read.parquet(f"{tmp_path}/out/national_indicators").first().td == 100

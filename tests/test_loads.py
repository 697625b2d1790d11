"""Test the load jobs on complete data directories against the reference implementation."""

import pytest

from labourscope.operators.warehouse import PUBLISHED_TABLES, Warehouse
from labourscope.plans import loads
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows
from tests.support.expected_tables import (
    assert_indicator_tables,
    headline,
    snapshot_file_mtimes,
)


def inbox(data_dir):
    return builders.read_files(data_dir, "inbox_files", "dictionary_files")


def weight(rows):
    return float(sum(row["fexp"] or 0 for row in rows))


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (loads.load_dictionary, "diccionario"),
        (loads.load_dwellings, "vivienda"),
        (loads.load_persons, "persona"),
    ],
)
def test_accepted_rows_are_stored(spark, data_dir, job, dataset):
    accepted, _, _ = by_hand.load(inbox(data_dir), dataset)
    assert accepted
    assert_same_rows(job(spark, data_dir), accepted)


def test_nulls_are_replaced_with_sentinels(spark, odd_dir):
    accepted, _, _ = by_hand.load(inbox(odd_dir), "vivienda")
    sentinel = {
        name: "-404" if dtype == "string" else -404.0 if dtype == "double" else -404
        for name, dtype in by_hand.COLUMN_TYPES["vivienda"].items()
    }
    expected = [
        {
            name: sentinel[name] if value is None else value
            for name, value in row.items()
        }
        for row in accepted
    ]
    assert_same_rows(loads.load_dwellings_with_sentinels(spark, odd_dir), expected)


def test_ingest_populates_all_tables_and_is_idempotent(spark, data_dir, tmp_path):
    persons, dwellings, geo_rows = (
        by_hand.load(inbox(data_dir), name)[0]
        for name in ("persona", "vivienda", "diccionario")
    )
    _, _, ledger = by_hand.load(inbox(data_dir))
    database = tmp_path.name

    assert_same_rows(
        loads.ingest_inbox(spark, data_dir, str(tmp_path), database), ledger
    )
    assert_indicator_tables(Warehouse(spark, str(tmp_path)), persons, geo_rows)
    row_counts = {
        name: spark.table(f"{database}.{name}").count() for name in PUBLISHED_TABLES
    }
    assert [
        row_counts["persons"],
        row_counts["dwellings"],
        row_counts["geo_dictionary"],
    ] == [len(persons), len(dwellings), len(geo_rows)]
    assert row_counts["national_indicators"] == len(headline(persons))

    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert_same_rows(
        loads.ingest_inbox(spark, data_dir, str(tmp_path), database), ledger
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_strict_load_stops_at_first_file_with_rejects(spark, data_dir, tmp_path):
    _, rejects, ledger = by_hand.load(inbox(data_dir), "persona")
    stop_path, stop_row_no = min((row["path"], row["row_no"]) for row in rejects)
    expected = [
        {
            "path": path,
            "outcome": entry["outcome"] if path < stop_path else unloaded_outcome,
            "loaded_rows": entry["accepted"] if path < stop_path else 0,
            "stop_row_no": stop_row_no if path == stop_path else None,
        }
        for entry in ledger
        for path in [entry["path"]]
        for unloaded_outcome in ["stopped" if path == stop_path else "waiting"]
    ]
    for _ in range(2):
        assert_same_rows(
            loads.load_persons_stop_on_error(spark, data_dir, str(tmp_path)), expected
        )
        assert Warehouse(spark, str(tmp_path)).persons.read().count() == sum(
            row["loaded_rows"] for row in expected
        )
        assert [part_file.parent for part_file in tmp_path.glob("rejects/*/*/*")] == [
            tmp_path / "rejects" / stop_path
        ]


def test_interrupted_load_resumes_without_duplicates(spark, data_dir, tmp_path):
    accepted, rejects, ledger = by_hand.load(inbox(data_dir), "persona")
    expected = [
        {
            "path": path,
            "periodo": periodo,
            "stored_rows": len(rows),
            "distinct_rows": len(rows),
            "weight": weight(rows),
        }
        for (path, periodo), rows in by_hand.group_rows(
            accepted, "path", "periodo"
        ).items()
    ]
    assert_same_rows(
        loads.resume_interrupted_load(spark, data_dir, str(tmp_path)), expected
    )

    warehouse = Warehouse(spark, str(tmp_path))
    assert_same_rows(warehouse.ledger.read().select(*ledger[0]), ledger)
    assert_indicator_tables(warehouse, accepted, [])
    written_rejects = [
        by_hand.read_csv(part_file.read_bytes(), ";")[2]
        for part_file in tmp_path.glob("rejects/persona/*/*.csv")
    ]
    assert sum(map(len, written_rejects)) == len(rejects)


def test_release_to_indicators_builds_tables_and_is_idempotent(
    spark, data_dir, tmp_path
):
    candidates_by_target = by_hand.get_staging_candidates(
        builders.read_files(data_dir, "release_files")
    )
    staged = {
        target: candidates[0]["data"]
        for target, candidates in candidates_by_target.items()
    }
    persons, _, _ = by_hand.load(staged, "persona")
    for _ in range(2):
        assert_same_rows(
            loads.release_to_indicators(spark, data_dir, str(tmp_path)),
            headline(persons),
        )

    warehouse = Warehouse(spark, str(tmp_path))
    assert_indicator_tables(
        warehouse, persons, builders.read_rows(data_dir, "geo_dictionary")
    )
    assert warehouse.persons.read().count() == len(persons)
    assert warehouse.dwellings.read().count() == len(
        by_hand.load(staged, "vivienda")[0]
    )


def test_incremental_refresh_matches_full_recompute(spark, data_dir, tmp_path):
    stored = builders.read_rows(data_dir, "persons")
    incoming, _, _ = by_hand.load(inbox(data_dir), "persona")
    incoming_by_key = by_hand.group_rows(
        headline(incoming), "anio", "periodo_num", "area"
    )
    expected = []
    for key, (row,) in by_hand.group_rows(
        headline(stored + incoming), "anio", "periodo_num", "area"
    ).items():
        if key in incoming_by_key:
            new_rows = incoming_by_key[key][0]["sample_rows"]
            expected.append(
                {
                    "stored_rows": row.pop("sample_rows") - new_rows,
                    "new_rows": new_rows,
                    **row,
                }
            )

    assert_same_rows(
        loads.refresh_indicators_from_inbox(spark, data_dir, str(tmp_path)), expected
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_indicator_tables(
        warehouse, stored + incoming, builders.read_rows(data_dir, "geo_dictionary")
    )
    assert warehouse.persons.read().count() == len(stored + incoming)

    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert_same_rows(
        loads.refresh_indicators_from_inbox(spark, data_dir, str(tmp_path)), expected
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_redelivered_files_replace_existing_rows(spark, data_dir, tmp_path):
    stored_by_file = {
        name: rows
        for (name,), rows in by_hand.group_rows(
            builders.read_rows(data_dir, "persons"), "source_file"
        ).items()
    }
    accepted, _, ledger = by_hand.load(inbox(data_dir), "persona")
    by_path = by_hand.group_rows(accepted, "path")
    upserts = {
        e["path"].split("/")[1]: by_path[e["path"],]
        for e in ledger
        if e["outcome"] != "failed"
    }
    merged_by_file = stored_by_file | upserts
    expected = [
        {
            "source_file": name,
            "action": (
                "kept"
                if name not in upserts
                else "replaced" if name in stored_by_file else "added"
            ),
            "rows_before": len(stored_by_file.get(name, [])),
            "rows_after": len(rows),
            "weight_after": weight(rows),
        }
        for name, rows in merged_by_file.items()
    ]
    assert {row["action"] for row in expected} == {"kept", "replaced", "added"}
    assert_same_rows(
        loads.replace_redelivered_files(spark, data_dir, str(tmp_path)), expected
    )
    assert_indicator_tables(
        Warehouse(spark, str(tmp_path)),
        [row for rows in merged_by_file.values() for row in rows],
        builders.read_rows(data_dir, "geo_dictionary"),
    )

    mtimes_before = snapshot_file_mtimes(tmp_path)
    loads.replace_redelivered_files(spark, data_dir, str(tmp_path))
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_load_added_questions_is_idempotent(spark, tmp_path):
    text = 'periodo;area;ciudad;condact;ZONA;observaciones\n202312;1;1;7;01;" a;\nb"\n'
    files = builders.packed({"persona/a.csv": text + "202312;1;1;8;NA; \n"})
    stored = builders.stored_rows({"condact": 1})
    data_dir = builders.write_data(tmp_path, persons=stored, inbox_files=files)
    for _ in range(2):
        assert set(
            loads.load_added_questions(spark, data_dir, f"{tmp_path}/out").collect()
        ) == {
            ("a.csv", 1, False, "202312", 1, None, None, None),
            ("a.csv", 1, True, "202312", 7, "01", None, " a;\nb"),
            ("a.csv", 2, True, "202312", 8, None, None, None),
        }
    assert Warehouse(spark, f"{tmp_path}/out").persons.read().count() == 3


def test_large_household_ids_are_loaded_without_precision_loss(spark, tmp_path):
    large_id = 10**37
    persons = [
        ("007", large_id + 1, 1, 10),
        (7, large_id + 2, 7, 30),
        (large_id, large_id + 3, 8, 10),
    ]
    persons += [(large_id + 1, large_id + 4, 9, 30), (7, large_id + 1, 8, "")]
    records = [";".join(map(str, ["202312;1;1;1", *person])) for person in persons]
    text = "\n".join(
        ["periodo;area;ciudad;fexp;id_hogar;id_persona;condact;ingpc", *records]
    )
    data_dir = builders.write_data(
        tmp_path, inbox_files=builders.packed({"persona/a.csv": text})
    )
    result_df = loads.inbox_to_household_analysis(spark, data_dir)
    assert result_df.dtypes[1] == ("id_hogar", "decimal(38,0)")
    actual = result_df.select(
        "id_hogar", "members", "jobless", "year_mean_income", "year_gini"
    )
    assert sorted(actual.collect()) == [
        (7, 2, True, 20, 0.25),
        (large_id, 1, True, 20, 0.25),
        (large_id + 1, 1, False, 20, 0.25),
    ]


def test_merge_replaces_imported_rows_only_for_readable_files(spark, tmp_path):
    files = {"vivienda/a.csv": "periodo\n", "persona/a.csv": b"\xff"}
    stored = dict.fromkeys(["persons", "dwellings"], builders.stored_rows({}, {}))
    data_dir = builders.write_data(
        tmp_path, inbox_files=builders.packed(files), **stored
    )
    assert sorted(loads.merge_deliveries(spark, data_dir).collect()) == [
        ("persona/a.csv", "persona", 1, "failed", 0, 2, 2),
        ("vivienda/a.csv", "vivienda", 1, "loaded", 0, 2, 0),
    ]

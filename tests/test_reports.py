import pytest

from labourscope.plans import reports
from labourscope.sources import csv_parts
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected_tables import snapshot_file_mtimes
from tests.support.published import CITY_REPORT_HEADER


def archive(data_dir):
    return builders.read_files(data_dir, "archive_files")


def test_delimiters_are_sniffed(spark, data_dir):
    expected = [
        dict(zip(["path", "delimiter", "cells"], [path, *by_hand.sniff(content)]))
        for path, content in archive(data_dir).items()
        if path.endswith(".csv")
    ]
    assert_same_rows(reports.sniff_delimiters(spark, data_dir), expected)


def test_report_columns_are_resolved_from_headers(spark, data_dir):
    expected = [
        {"path": key["path"], "usable": is_usable}
        | {f"{role}_col": name for role, name in columns_by_role.items()}
        for key, columns_by_role, is_usable, *_ in by_hand.read_archive_files(
            archive(data_dir)
        )
    ]
    assert_same_rows(reports.resolve_report_columns(spark, data_dir), expected)


def test_rows_are_harmonized_across_schemas(spark, data_dir):
    expected = [
        {"path": key["path"], "row_no": row_no, **row}
        for key, _, rows in by_hand.harmonize_files(archive(data_dir))
        for row_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(reports.harmonize_report_rows(spark, data_dir), expected)


def test_national_report(spark, data_dir):
    assert_same_rows(
        reports.national_report(spark, data_dir),
        by_hand.national_report(archive(data_dir)),
    )


def test_city_report_is_exported_with_display_headers(spark, data_dir, tmp_path):
    assert_same_rows(
        reports.city_report(spark, data_dir, str(tmp_path)),
        by_hand.build_city_report(archive(data_dir)),
    )
    headers = {
        part_file.read_text("utf-8").split("\n")[0]
        for part_file in tmp_path.glob("report_exports/ciudad/*.csv")
    }
    assert headers == {CITY_REPORT_HEADER}


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (reports.load_national_reports, "nacional"),
        (reports.load_city_reports, "ciudad"),
    ],
)
def test_report_load_is_idempotent(spark, data_dir, tmp_path, job, folder):
    expected = by_hand.load_reports(
        builders.read_files(data_dir, "report_files"), folder
    )
    assert expected
    for _ in range(2):
        assert_same_rows(job(spark, data_dir, str(tmp_path)), expected)


def test_export_and_load_round_trip_is_idempotent(spark, data_dir, tmp_path):
    expected = [
        {**row, "report": "nacional", "ciudad": None}
        for row in by_hand.national_report(archive(data_dir))
    ]
    expected += [
        {**row, "report": "ciudad"}
        for row in by_hand.build_city_report(archive(data_dir))
    ]
    for row in expected:
        del row["path"]
    for _ in range(2):
        assert_same_rows(
            reports.archive_to_report_tables(spark, data_dir, str(tmp_path)), expected
        )


def test_folder_is_read_recursively_and_skipped_files_are_logged(
    spark, odd_dir, tmp_path, caplog
):
    builders.write_folder(tmp_path / "archive_files", archive(odd_dir))
    assert_same_rows(
        reports.national_report(spark, str(tmp_path)),
        by_hand.national_report(archive(odd_dir)),
    )
    for name, status in [
        ("nothing", "no_separator"),
        ("open quote", "malformed"),
        ("latin", "missing_columns"),
    ]:
        assert f"Skipped persona/persona_202301 {name}.csv: {status}" in caplog.text


def test_missing_column_differs_from_empty_column(spark, tmp_path):
    files = {
        "persona/unasked_persona_202301.csv": "p02;p03;condact;fexp;ingrl;secemp\n1;20;9;5;;\n",
        "persona/unanswered_persona_202302.csv": (
            "p02;p03;condact;fexp;ingrl;secemp;p07\n1;20;9;5;;;\n"
        ),
    }
    report_df = reports.national_report(
        spark, builders.write_data(tmp_path, archive_files=builders.packed(files))
    )
    assert {row["mes"]: row["nini"] for row in collect_rows(report_df)} == {
        "Enero": None,
        "Febrero": 0,
    }


def test_every_skipped_file_logs_a_warning(spark, tmp_path, caplog):
    files = {f"persona/persona_202301_{i}.csv": "a;b\n1;2\n" for i in range(130)}
    data_dir = builders.write_data(tmp_path, archive_files=builders.packed(files))
    reports.national_report(spark, data_dir)
    assert sorted(caplog.messages) == sorted(
        f"Skipped {path}: missing_columns" for path in files
    )


def test_sniffing_reads_three_lines_regardless_of_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_parts, "PIECE_BYTES", 1000)
    prefix = "\n" * 3000 + "a;b\n" + "x" * 5000 + ";y\r\n\r\n"
    files = {"uneven.csv": prefix + "1;2;3\n", "even.csv": prefix + "1;2\n1;2;3\n"}
    builders.write_folder(tmp_path / "plain" / "archive_files", files)
    packed_dir = builders.write_data(
        tmp_path / "packed", archive_files=builders.packed(files)
    )
    for data_dir in (str(tmp_path / "plain"), packed_dir):
        actual = sorted(map(tuple, reports.sniff_delimiters(spark, data_dir).collect()))
        assert actual == [("even.csv", ";", 2), ("uneven.csv", None, None)]


def test_changed_report_replaces_its_rows_unless_unreadable(spark, tmp_path):
    def load(**files: str):
        builders.write_folder(tmp_path / "report_files" / "ciudad", files)
        reports_df = reports.load_city_reports(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted((row.path[7:], row.mes) for row in reports_df.collect())

    load(**dict.fromkeys(["grown", "spoilt", "emptied"], "Mes\nEnero\n"))
    expected = [("grown", "Enero"), ("grown", "Febrero"), ("spoilt", "Enero")]
    assert (
        load(grown="Mes\nEnero\nFebrero\n", spoilt='Mes\n"open', emptied="Mes\n")
        == expected
    )
    mtimes = snapshot_file_mtimes(tmp_path / "out" / "city_reports")
    assert (
        load() == expected
        and snapshot_file_mtimes(tmp_path / "out" / "city_reports") == mtimes
    )


def test_release_to_reports_is_idempotent(spark, odd_dir, tmp_path):
    header = "periodo;area;ciudad;p02;p03;condact;fexp;ingrl;secemp\n"
    employed = "202103;1;10150;1;30;1;30;400;1\n"
    unemployed = "202103;1;10150;2;30;7;10;;\n"
    trees = {
        name: builders.read_files(odd_dir, name) for name in builders.FILE_TABLES[:3]
    }
    trees["release_files"]["2021/03/persona.csv"] = (
        header + employed + "x" + unemployed
    ).encode()
    trees["inbox_files"]["persona/persona_202104.csv"] = (
        header + "ñ" + unemployed
    ).encode("latin-1")
    trees["archive_files"]["persona/persona_202104.csv"] = (header + employed).encode()
    data_dir = builders.write_data(
        tmp_path, **{n: builders.packed(t) for n, t in trees.items()}
    )

    release, inbox, existing_archive = trees.values()
    candidates = by_hand.get_staging_candidates(release, inbox | existing_archive)
    pending = inbox | {target: files[0]["data"] for target, files in candidates.items()}
    outcomes = {
        entry["path"]: entry["outcome"] for entry in by_hand.load(pending, "persona")[2]
    }
    archived = existing_archive | {path: pending[path] for path in outcomes}
    origins = {path: "inbox" if path in inbox else "release" for path in outcomes}
    expected = [
        row
        | {
            "origin": origins.get(row["path"], "archive"),
            "outcome": outcomes.get(row["path"]),
        }
        for row in by_hand.national_report(archived)
    ]
    assert {row["origin"] for row in expected} == {"release", "inbox", "archive"}
    for _ in range(2):
        assert_same_rows(
            reports.release_to_reports(spark, data_dir, f"{tmp_path}/out"), expected
        )
    assert spark.read.parquet(f"{tmp_path}/out/national_reports").count() == len(
        expected
    )
    city_reports_df = spark.read.parquet(f"{tmp_path}/out/city_reports")
    assert city_reports_df.count() == len(by_hand.build_city_report(archived))

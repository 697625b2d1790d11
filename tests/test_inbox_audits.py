import csv
from collections import Counter

from labourscope.operators.cell_outcomes import OUTCOMES
from labourscope.plans import inbox_audits
from labourscope.schemas import PERSONS
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows


def inbox(data_dir):
    return builders.read_files(data_dir, "inbox_files", "dictionary_files")


def read_valid_csvs(data_dir, dataset):
    files = by_hand.waiting(inbox(data_dir), dataset)
    return [
        (header, records) for _, _, status, header, records in files if status == "ok"
    ]


def test_file_status(spark, data_dir):
    expected = [
        {
            "path": path,
            "dataset": dataset,
            "status": status,
            "header_cells": len(header) if status == "ok" else None,
            "data_rows": len(records) if status == "ok" else None,
        }
        for path, dataset, status, header, records in by_hand.waiting(inbox(data_dir))
    ]
    assert {row["status"] for row in expected} == {
        "ok",
        "empty",
        "malformed",
        "bad_encoding",
    }
    assert_same_rows(inbox_audits.inbox_file_status(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    expected = []
    for dataset in ("persona", "vivienda"):
        files = read_valid_csvs(data_dir, dataset)
        for name in {
            *by_hand.COLUMN_TYPES[dataset],
            *(name for header, _ in files for name in header),
        }:
            matching_headers = [header for header, _ in files if name in header]
            expected.append(
                {
                    "dataset": dataset,
                    "column_name": name,
                    "in_target": name in by_hand.COLUMN_TYPES[dataset],
                    "files_with": len(matching_headers),
                    "files_without": len(files) - len(matching_headers),
                    "files_repeating": sum(
                        header.count(name) > 1 for header in matching_headers
                    ),
                    "rows_without": sum(
                        len(records) for header, records in files if name not in header
                    ),
                    "positions": len(
                        {header.index(name) for header in matching_headers}
                    ),
                }
            )
    assert_same_rows(inbox_audits.header_drift(spark, data_dir), expected)


def test_coercion_losses(spark, data_dir):
    expected = []
    for dataset in ("persona", "vivienda"):
        records = [
            (header, record)
            for header, records in read_valid_csvs(data_dir, dataset)
            for record in records
        ]
        for name, dtype in by_hand.COLUMN_TYPES[dataset].items():
            if dtype == "string":
                continue
            counts, unparsed = dict.fromkeys(OUTCOMES, 0), Counter()
            for header, record in records:
                text = by_hand.get_cell(header, record, name)
                outcome = (
                    by_hand.parse_numeric_cell(text, dtype)[0]
                    if name in header
                    else "absent"
                )
                counts[outcome] += 1
                unparsed.update([text] * (outcome == "unparsed"))
            top_unparsed = min(
                unparsed, key=lambda text: (-unparsed[text], text), default=None
            )
            expected.append(
                {
                    "dataset": dataset,
                    "column_name": name,
                    **counts,
                    "top_unparsed": top_unparsed,
                }
            )
    assert_same_rows(inbox_audits.coercion_losses(spark, data_dir), expected)


def test_rejects_are_listed_and_written_per_source_file(spark, data_dir, tmp_path):
    _, rejects, _ = by_hand.load(inbox(data_dir))
    assert_same_rows(
        inbox_audits.quarantine_rejects(spark, data_dir, str(tmp_path)), rejects
    )

    written_keys = []
    for part_file in tmp_path.glob("rejects/*/*/*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows = list(csv.DictReader(csv_file, delimiter=";"))
        if part_file.parts[-3] == "persona":
            assert list(rows[0])[:84] == PERSONS.schema.names
        written_keys += [
            ("/".join(part_file.parts[-3:-1]), int(row["row_no"])) for row in rows
        ]
    assert sorted(written_keys) == sorted(
        (row["path"], row["row_no"]) for row in rejects
    )

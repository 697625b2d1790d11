"""Compare the CSV reader with a character-by-character reference parser on random input."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size, spark_partition_id

from labourscope.schemas import STRING
from labourscope.sources import csv_files, csv_parts
from labourscope.sources.csv_cells import read_columns
from labourscope.sources.csv_format import LATIN_1, UTF_8, CsvFormat
from labourscope.sources.inputs import DataFolder
from labourscope.sources.trees import list_folder
from tests.support import builders, by_hand
from tests.support.compare import collect_rows

SEMICOLON_FORMAT = CsvFormat(UTF_8, ";", exact_header=True)
SNIFFED_FORMAT = CsvFormat(LATIN_1, None, exact_header=True)
WIDTH = 6


def random_files(count: int) -> dict[str, bytes]:
    rng = random.Random(3)
    tokens = [
        "a",
        "ñ",
        " ",
        ";",
        ",",
        '"',
        '""',
        ';"',
        '";',
        '"\n',
        '\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "﻿",
    ]
    prefixes = [
        "",
        "\n\n",
        "a;b;c;d;e;f\n",
        '﻿"a\n";b;c;d;e;f\r\n',
        "a,b,c,d\n" * 3,
        "a;b;c;d;e\n" * 3,
    ]
    return {
        f"{i}.csv": (
            rng.choice(prefixes) + "".join(rng.choices(tokens, k=rng.randrange(90)))
        ).encode()
        + rng.choice([b""] * 15 + [b"\xff"])
        for i in range(count)
    }


def reference_read_csv(content: bytes, csv_format: CsvFormat) -> tuple:
    separator = csv_format.separator or by_hand.sniff(content)[0]
    if not separator:
        return "no_separator", []
    status, _, records = by_hand.read_csv(
        content, separator, "utf-8-sig" if csv_format.separator else "latin-1"
    )
    return status, [record + [None] * (WIDTH - len(record)) for record in records]


def assert_matches_reference(
    tree, files: dict[str, bytes], csv_format: CsvFormat
) -> None:
    expected = {
        path: reference_read_csv(content, csv_format) for path, content in files.items()
    }
    file_metadata = collect_rows(
        csv_files.describe_files(tree, csv_format).select("path", "status", "data_rows")
    )
    assert sorted(tuple(row.values()) for row in file_metadata) == sorted(
        (path, status, len(records) if status == "ok" else None)
        for path, (status, records) in expected.items()
    )
    columns = [(f"cell{i}", STRING, lambda values: values) for i in range(WIDTH)]
    parsed_df = read_columns(
        csv_files.read_blocks(tree, csv_format),
        expr(f"sequence(0, {WIDTH - 1})"),
        columns,
    )
    actual = by_hand.group_rows(collect_rows(parsed_df), "path")
    for path, (_, records) in expected.items():
        rows = sorted(
            (row["row_no"], [row[name] for name, *_ in columns])
            for row in actual[path,]
        )
        expected_rows = [
            (row_no, record[:WIDTH]) for row_no, record in enumerate(records, 1)
        ]
        assert rows == (expected_rows or [(None, [None] * WIDTH)]), path


@pytest.mark.parametrize(
    "form", [SEMICOLON_FORMAT, SNIFFED_FORMAT], ids=["utf-8", "sniffed"]
)
@pytest.mark.parametrize(
    "piece_bytes", [32, csv_parts.PIECE_BYTES], ids=["in parts", "whole"]
)
def test_matches_reference_parser_on_random_input(
    spark, tmp_path, monkeypatch, form, piece_bytes
):
    monkeypatch.setattr(csv_parts, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(csv_files, "BLOCK_RECORDS", 3)
    files = random_files(600)
    assert_matches_reference(
        list_folder(spark, builders.write_folder(tmp_path, files)), files, form
    )


def test_long_cells_and_records_do_not_overflow_stack(spark, tmp_path):
    files = {
        "quotes.csv": b'a;b\n"' + b'x""\n;' * 60_000 + b'";1\n',
        "open.csv": b'a;b\n1;"' + b'x""\n' * 60_000,
        "wide.csv": b'"a";' * 30_000 + b"z\n" + b'"1";' * 30_000 + b"9",
    }
    data_dir = builders.write_data(tmp_path, inbox_files=builders.packed(files))
    assert_matches_reference(
        DataFolder(spark, data_dir).tree("inbox_files"), files, SEMICOLON_FORMAT
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, many_partitions):
    data_dir = builders.write_data(
        tmp_path, inbox_files=builders.packed({"long.csv": "a\n" + "1\n" * 40_000})
    )
    blocks_df = csv_files.read_blocks(
        DataFolder(spark, data_dir).tree("inbox_files"), SEMICOLON_FORMAT
    )
    partition_counts = (
        blocks_df.groupBy(spark_partition_id()).agg(F.sum(size("records"))).collect()
    )
    assert sum(count for _, count in partition_counts) == 40_000
    assert max(count for _, count in partition_counts) < 40_000 / 3

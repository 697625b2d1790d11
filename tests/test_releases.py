import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from labourscope.operators import staging
from labourscope.plans import releases
from labourscope.sources import archives
from labourscope.sources.trees import list_folder, with_content
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows, collect_rows


def only(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def read_folder_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_archives_are_expanded(spark, data_dir):
    members = [
        entry
        for entry in by_hand.list_release_files(
            builders.read_files(data_dir, "release_files")
        )
        if entry["member"] is not None
    ]
    result_df = releases.expand_archives(spark, data_dir)
    assert_same_rows(result_df, only(members, *result_df.columns))


def test_duplicate_deliveries_are_detected(spark, data_dir):
    csv_files = by_hand.list_release_csvs(
        builders.read_files(data_dir, "release_files")
    )
    expected = [
        {
            "sha256": sha256,
            "size": size,
            "copies": len(group),
            "folders": len({file["folder"] for file in group}),
            "names": len({file["name"] for file in group}),
            "first_path": min(file["path"] for file in group),
        }
        for (sha256, size), group in by_hand.group_rows(
            csv_files, "sha256", "size"
        ).items()
        if size and len(group) > 1
    ]
    assert expected
    assert_same_rows(releases.duplicate_deliveries(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (releases.stage_person_files, "persona"),
        (releases.stage_dwelling_files, "vivienda"),
    ],
)
def test_staging_copies_exact_bytes_and_is_idempotent(
    spark, data_dir, tmp_path, job, dataset
):
    candidates = by_hand.get_staging_candidates(
        builders.read_files(data_dir, "release_files"),
        builders.read_files(data_dir, "inbox_files", "archive_files"),
    )
    selected = {
        target: files[0]
        for target, files in candidates.items()
        if target.startswith(dataset)
    }
    staged_df = job(spark, data_dir, str(tmp_path))

    expected = [
        {**file, "staged_name": target.split("/")[1]}
        for target, file in selected.items()
    ]
    assert_same_rows(staged_df, only(expected, *staged_df.columns))
    assert read_folder_files(tmp_path / "inbox_files") == {
        target: file["data"] for target, file in selected.items()
    }
    assert {path.name for path in tmp_path.iterdir()} == {
        "inbox_files",
        "invalid_archives",
    }
    assert job(spark, data_dir, str(tmp_path)).isEmpty()


def test_invalid_archives_are_reported(spark, odd_dir, tmp_path, caplog):
    releases.stage_person_files(spark, odd_dir, str(tmp_path))
    assert {
        tuple(row)
        for row in spark.read.parquet(str(tmp_path / "invalid_archives")).collect()
    } == {
        ("2020/Año_móvil/cut.zip", ""),
        ("2020/Año_móvil/none.zip", ""),
        ("2020/Año_móvil/flipped.zip", "bad_persona.csv"),
        ("2021/I_Trimestre/modal_1/b.zip", "false.zip"),
    }
    assert "4 invalid archives" in caplog.text


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_corrupt_archives_do_not_fail_the_job(spark, tmp_path, method):
    # Synthetic data: one archive per byte offset, with that byte corrupted.
    valid_zip = builders.make_zip(
        ("a.csv", "a;b\n" * 50), ("b.csv", "c"), method=method
    )
    corrupt_zips = {
        f"2021/Enero/{i}.zip": valid_zip[:i]
        + bytes([valid_zip[i] ^ 0xFF])
        + valid_zip[i + 1 :]
        for i in range(len(valid_zip))
    }
    builders.write_folder(tmp_path / "release_files", corrupt_zips)
    members = collect_rows(releases.expand_archives(spark, str(tmp_path)))
    assert {member["status"] for member in members} == {"file", "invalid"}
    assert {member["size"] for member in members} == {200, 1, None}


@pytest.mark.parametrize(
    "job",
    [releases.scan_release_tree, releases.expand_archives, releases.stage_person_files],
)
@pytest.mark.parametrize(
    "share_bytes", [300, archives.SHARE_BYTES], ids=["in shares", "whole"]
)
def test_folder_and_packed_tree_give_same_results(
    spark, odd_dir, tmp_path, monkeypatch, job, share_bytes
):
    monkeypatch.setattr(archives, "SHARE_BYTES", share_bytes)
    for tree in builders.FILE_TABLES:
        builders.write_folder(
            tmp_path / "my data ñ" / tree, builders.read_files(odd_dir, tree)
        )
    assert_same_rows(job(spark, str(tmp_path / "my data ñ")), job(spark, odd_dir))


def test_archive_split_across_tasks_is_fully_staged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SHARE_BYTES", 300)
    members = {f"viv_{i}.csv": b"periodo\n%d" % i for i in range(40)}
    release = {"2021/Enero/all.zip": builders.make_zip(*members.items())}
    tree = list_folder(spark, builders.write_folder(tmp_path / "release", release))
    staging.stage(tree, str(tmp_path / "inbox"), str(tmp_path))
    expected = {
        f"vivienda/2021_Enero_{name}": content for name, content in members.items()
    }
    assert read_folder_files(tmp_path / "inbox") == expected


def test_listing_excludes_only_success_markers_and_checksums(spark, tmp_path):
    files = {
        "a.csv": b"1",
        "empty.csv": b"",
        "_x/.hidden": b"2",
        "1/2/3/4/5/a b%20:[ñ].csv": b"3",
    }
    builders.write_folder(
        tmp_path, files | {"1/_SUCCESS": b"", "1/.part-0.csv.crc": b"4"}
    )
    rows = with_content(list_folder(spark, str(tmp_path))).collect()
    assert {row.path: row.content for row in rows} == files
    assert all(row.size == len(row.content) for row in rows)
    assert list_folder(spark, str(tmp_path / "absent")).isEmpty()


def test_dataset_is_inferred_from_file_name(spark):
    cases = [
        ("2018", "201812_personas.csv", True, False),
        ("2018", "persona_201812.csv", False, False),
        ("2019", "personas_201906.csv", True, False),
        ("2019", "persona_tics_201912.csv", True, False),
        ("2020", "Persona_2020_12.csv", True, False),
        ("2020", "personas_2020.csv", False, False),
        ("2020", "persona_tics.csv", False, False),
        ("otros", "persona_viv.csv", False, True),
        ("2021", "viv_hog_2021_03.csv", False, True),
        ("2021", "BDD_vivienda.csv", False, False),
        ("2021", "vivienda_tics.csv", False, False),
    ]
    names_df = spark.createDataFrame([case[:2] for case in cases], ["year", "name"])
    classified_df = names_df.select(
        "*",
        staging.is_person_file(col("name"), col("year")),
        staging.is_dwelling_file(col("name")),
    )
    assert [tuple(row) for row in classified_df.collect()] == cases


def test_large_nested_archive_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "SHARE_BYTES", 300)
    members = {f"viv_{i}.csv": b"periodo\n%d" % i for i in range(30)}
    inner = builders.make_zip(
        ("b.ZIP", builders.make_zip(*members.items())), ("false.zip", "x" * 999)
    )
    release = {"2021/Enero/all.zip": builders.make_zip(("a.zip", inner))}
    tree = list_folder(spark, builders.write_folder(tmp_path / "release", release))
    staged_df = staging.stage(tree, str(tmp_path / "inbox"), str(tmp_path))
    assert {row.member for row in staged_df.collect()} == {
        f"a.zip!b.ZIP!{name}" for name in members
    }
    expected = {
        f"vivienda/2021_Enero_{name}": content for name, content in members.items()
    }
    assert read_folder_files(tmp_path / "inbox") == expected
    invalid_df = spark.read.parquet(str(tmp_path / "invalid_archives"))
    assert [row.member for row in invalid_df.collect()] == ["a.zip!false.zip"]


def test_unwritable_file_name_is_reported_and_other_files_are_staged(
    spark, tmp_path, caplog
):
    long_name = "viv" + "x" * 245 + ".csv"
    release = {
        "2021/Enero/a.zip": builders.make_zip((long_name, "a"), ("viv.csv", "b"))
    }
    tree = list_folder(spark, builders.write_folder(tmp_path / "release", release))
    assert staging.stage(tree, str(tmp_path / "inbox"), str(tmp_path)).count() == 1
    assert read_folder_files(tmp_path / "inbox") == {
        "vivienda/2021_Enero_viv.csv": b"b"
    }
    assert (
        spark.read.parquet(str(tmp_path / "unstaged_files")).first().member == long_name
    )
    assert long_name in caplog.text

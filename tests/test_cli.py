import pyarrow.parquet as pq

from labourscope.cli import main
from labourscope.operators.warehouse import Warehouse
from tests.support import builders

PERSONS_CSV = (
    "periodo;area;ciudad;condact;fexp\n202103;1;10150;1;30\n202103;1;10150;7;10\n"
)


def test_stage_ingest_and_query_end_to_end(spark, tmp_path, capsys):
    release = {"2021/Marzo/datos.zip": builders.make_zip(("persona.csv", PERSONS_CSV))}
    release_dir = builders.write_folder(tmp_path / "release", release)
    inbox = str(tmp_path / "inbox")
    warehouse = str(tmp_path / "ware house")
    assert main(["stage", release_dir, inbox, warehouse]) == 0
    assert main(["ingest", inbox, warehouse, "--database", "first_steps"]) == 0
    capsys.readouterr()
    try:
        sql = (
            "SELECT td, (SELECT count(*) FROM dwellings) AS n FROM national_indicators"
        )
        assert main(["sql", warehouse, sql, "--database", "first_steps"]) == 0
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert "|25.0|0" in capsys.readouterr().out


def test_replace_applies_correction_after_streaming_ingest(spark, tmp_path):
    release_dir = builders.write_folder(
        tmp_path / "release", {"2021/I Trim/persona.csv": PERSONS_CSV}
    )
    inbox = str(tmp_path / "inbox")
    warehouse = str(tmp_path / "warehouse")
    national_table = Warehouse(spark, warehouse).national_indicators
    assert (
        main(["stage", release_dir, inbox, str(tmp_path / "staging"), "--stream"]) == 0
    )
    assert (
        main(["ingest", inbox, warehouse, "--stream", "--database", "corrected"]) == 0
    )
    assert national_table.read().first().td == 25

    correction = {
        "persona/2021_I_Trim_persona.csv": PERSONS_CSV + "202103;1;10150;8;20\n"
    }
    builders.write_folder(tmp_path / "inbox", correction)
    assert main(["replace", inbox, warehouse, "--database", "corrected"]) == 0
    assert national_table.read().first().td == 50
    assert spark.table("corrected.persons").count() == 3


def test_follow_processes_inserted_rows(spark, odd_dir, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    inserted = builders.arrow_table("persons", builders.stored_rows({"condact": 7}))
    pq.write_table(inserted, tmp_path / "in" / "1.parquet")
    folders = [str(tmp_path / "in"), str(tmp_path / "out")]
    dictionary_path = f"{odd_dir}/geo_dictionary.parquet"
    assert main(["follow", "parish", *folders, "--dictionary", dictionary_path]) == 0
    assert "Cuenca" in capsys.readouterr().out


def test_stop_on_error_returns_nonzero_exit_code(spark, tmp_path):
    inbox = builders.write_folder(
        tmp_path / "inbox_files", {"persona/a.csv": PERSONS_CSV + "x;1;1;1;1"}
    )
    assert main(["ingest", inbox, str(tmp_path / "strict"), "--stop-on-error"]) == 1
    assert main(["run", "load_persons_stop_on_error", str(tmp_path)]) == 1


def test_list_prints_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "Gini index" in capsys.readouterr().out


def test_sql_outputs_all_rows_unless_preview_is_set(spark, tmp_path, capsys):
    command = [
        "sql",
        str(tmp_path),
        "SELECT id FROM range(1000)",
        "--database",
        "whole_answers",
    ]
    try:
        for options, line_count in (
            ([], 1001),
            (["--preview", "5"], 6),
            (["--output", tmp_path], 0),
        ):
            assert main([*command, *map(str, options)]) == 0
            assert len(capsys.readouterr().out.splitlines()) == line_count
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert spark.read.parquet(f"{tmp_path}/sql_answer").count() == 1000


def test_reports_and_analyses_run_on_ingested_data(spark, tmp_path):
    large_id = 2**70
    text = f"""periodo;area;ciudad;p02;p03;condact;fexp;ingrl;secemp;ingpc;id_hogar;id_persona
202103;1;10150;1;40;1;30;400;1;100;{large_id};{large_id + 1}
202103;1;10150;2;30;7;10;;;300;{large_id};{large_id + 2}
202103;1;10150;;;;;;;;{large_id};{large_id + 3}"""
    release = builders.write_folder(
        tmp_path / "release", {"2021/Marzo/persona_202103.csv": text}
    )
    inbox = str(tmp_path / "inbox")
    warehouse = str(tmp_path / "warehouse")
    assert main(["stage", release, inbox, warehouse]) == 0
    assert main(["ingest", inbox, warehouse, "--sentinels"]) == 0

    def run_job(job: str, *columns: str):
        assert main(["run", job, warehouse, "--output", f"{tmp_path}/out"]) == 0
        return (
            spark.read.parquet(f"{tmp_path}/out/{job}_result")
            .select(*columns)
            .collect()
        )

    assert run_job("national_report", "mes", "td") == [("Marzo", 25)]
    assert run_job("income_inequality", "mean_income", "gini") == [(150, 0.25)]
    assert run_job("household_profiles", "id_hogar", "members", "children") == [
        (large_id, 3, 0)
    ]

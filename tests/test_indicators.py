"""Test the table and report indicators against known values for fifteen synthetic persons."""

import pytest

from labourscope.operators.indicators import LABOUR_AND_POVERTY
from labourscope.operators.keys import PERIOD_AND_AREA, with_indicator_keys
from labourscope.plans import indicators, reports
from labourscope.sources.inputs import DataFolder
from tests.support import builders, by_hand
from tests.support.compare import assert_same_rows, collect_rows

HEADER, *RECORDS = """\
periodo;area;ciudad;p02;p03;condact;secemp;rama1;p07;p24;fexp;ingrl;ingpc
202312;1;010150;1;40;1;1;3;2;40;100;800;400
202312;1;010150;1;22;2;2;7;2;20;100;200;91.43
202312;1;010150;2;35;1;1;7;2;40;50;400;300
202312;1;010150;2;28;4;2;3;2;30;50;999999;80
202312;1;010150;2;19;7;;;2;;50;;51.53
202312;1;010150;2;50;5;2;1;2;15;50;0;40
202312;1;010150;1;17;9;;;1;;100;;0
202312;1;010150;2;20;9;;;;;100;;
202312;1;010150;1;12;0;;;1;10;100;;60
202312;1;010150;2;14;5;2;3;1;;100;;30
202312;1;010150;1;8;0;;;1;;200;;200
202401;2;999999;1;30;1;1;1;2;40;10;500;200
202401;2;999999;2;30;3;2;1;2;40;10;250;200
202402;1;170150;2;3;0;;;;;10;;100
202403;1;170150;1;30;1;1;3;2;40;0;500;100""".splitlines()

# Expected table and report values for December 2023, followed by January 2024. February contains
# only a three-year-old, and March only a record with zero weight.
EXPECTED = {
    "tpg": (66.6667, 66.67, 100, 100),
    "tpb": (50, 40, 100, 100),
    "td": (10, 12.5, 0, 0),
    "empleo_total": (90, 87.5, 100, 100),
    "formal": (33.3333, 42.86, 50, 50),
    "informal": (66.6667, 57.14, 50, 50),
    "adecuado": (30, 37.5, 50, 50),
    "subempleo": (20, 25, 50, 50),
    "no_remunerado": (30, 12.5, 0, 0),
    "otro_no_pleno": (10, 12.5, 0, 0),
    "brecha_adecuado_hm": (33.3333, 50, 0, 100),
    "brecha_salarial_hm": (-99939.9, 20, 50, 50),
    "nini": (71.4286, 14.29, 0, None),
    "desempleo_juvenil": (25, 25, 0, None),
    "trabajo_infantil": (50, 50, 0, None),
    "manufactura_empleo": (55.5556, 42.86, 0, 0),
}


@pytest.fixture(scope="module")
def fifteen_dir(tmp_path_factory):
    persons, _, _ = by_hand.load(
        {"persona/all.csv": "\n".join([HEADER, *RECORDS]).encode()}
    )
    files = {
        f"persona/persona_{period}.csv": "\n".join(
            [HEADER, *(r for r in RECORDS if r[:6] == period)]
        )
        for period in ("202312", "202401", "202402", "202403")
    }
    return builders.write_data(
        tmp_path_factory.mktemp("fifteen"),
        persons=builders.stored_rows(*persons),
        archive_files=builders.packed(files),
    )


def test_national_indicators_match_known_values(spark, fifteen_dir):
    period_rows = collect_rows(
        indicators.national_indicators(spark, fifteen_dir).orderBy(
            "anio", "periodo_num"
        )
    )
    for name, (december, _, january, _) in EXPECTED.items():
        assert [row[name] for row in period_rows] == pytest.approx(
            [december, january, 0, 0], abs=5e-5
        ), name


def test_national_report_matches_known_values(spark, fifteen_dir):
    period_rows = collect_rows(
        reports.national_report(spark, fifteen_dir).orderBy("path")
    )
    for name, (_, december, _, january) in EXPECTED.items():
        february = 0 if name == "tpb" else None
        assert [row[name] for row in period_rows] == [
            december,
            january,
            february,
            None,
        ], name


def test_poverty_thresholds_are_exclusive(spark, fifteen_dir):
    december = (
        indicators.poverty_indicators(spark, fifteen_dir).filter("anio = 2023").first()
    )
    assert (december.tasa_pobreza_ingresos, december.tasa_pobreza_extrema_ingresos) == (
        35,
        15,
    )


def test_indicators_are_invariant_to_weight_scaling(spark, odd_dir):
    persons_df = with_indicator_keys(DataFolder(spark, odd_dir).table("persons"))
    scaled_df = persons_df.withColumn("fexp", persons_df.fexp * 8)
    assert_same_rows(
        *(
            LABOUR_AND_POVERTY.compute(df, *PERIOD_AND_AREA)
            for df in (scaled_df, persons_df)
        )
    )


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (indicators.national_indicators, PERIOD_AND_AREA),
        (indicators.poverty_indicators, PERIOD_AND_AREA),
        (indicators.parish_indicators, ("geo_code", *PERIOD_AND_AREA)),
    ],
)
def test_table_writes_are_sorted_and_idempotent(spark, odd_dir, tmp_path, job, key):
    row_count = job(spark, odd_dir, str(tmp_path)).count()
    job(spark, odd_dir, str(tmp_path))
    parts = sorted(tmp_path.glob(f"{job.__name__}/part-*"))
    keys = [
        tuple(row)
        for part in parts
        for row in spark.read.parquet(str(part)).select(*key).collect()
    ]
    assert len(keys) == row_count
    assert keys == sorted(keys)


def test_dashboard_accepts_custom_sql(spark, fifteen_dir):
    sql = "SELECT (SELECT count(*) FROM persons) AS persons, max(td) AS td FROM parish_indicators"
    assert collect_rows(indicators.dashboard_sql(spark, fifteen_dir, sql)) == [
        {"persons": 15, "td": 10}
    ]

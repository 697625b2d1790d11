"""Builders for test data folders. All records, files and corrupt archives are synthetic."""

import io
import math
import random
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from labourscope.schemas import DICTIONARY, DWELLINGS, IDENTIFIER, PERSONS, PROVENANCE
from tests.support.published import DISPLAY_HEADERS


def _to_arrow_schema(dataset) -> pa.Schema:
    return pa.schema(
        (
            field.name,
            (
                pa.int64()
                if field.dataType == IDENTIFIER
                else to_arrow_type(field.dataType)
            ),
        )
        for field in dataset.schema.fields + PROVENANCE
    )


FILE_TABLES = (
    "release_files",
    "inbox_files",
    "archive_files",
    "report_files",
    "dictionary_files",
)
SCHEMAS = {
    "persons": _to_arrow_schema(PERSONS),
    "dwellings": _to_arrow_schema(DWELLINGS),
    "local_survey": pa.schema(
        dict.fromkeys(["id_persona", "id_hogar", "upm"], pa.int64())
        | dict.fromkeys(["periodo", "ciudad", "area"], pa.string())
        | dict.fromkeys(["submuestra", "p02", "p03", "condact"], pa.int32())
        | {"fexp": pa.float64()}
    ),
    "geo_dictionary": pa.schema(
        (name, pa.string()) for name in DICTIONARY.schema.names
    ),
    "published_periods": pa.schema(
        {"year_label": pa.string(), "period_label": pa.string()}
    ),
    "poverty_lines": pa.schema(
        {
            "anio": pa.int32(),
            "linea_pobreza": pa.float64(),
            "linea_extrema": pa.float64(),
        }
    ),
} | dict.fromkeys(
    FILE_TABLES,
    pa.schema(
        {"path": pa.string(), "modified_at": pa.timestamp("us"), "content": pa.binary()}
    ),
)

BASE_TIMESTAMP = datetime(2024, 1, 1)


def stored_rows(*rows: dict) -> list[dict]:
    """Fill in required person or dwelling columns, defaulting to a single load of one file."""
    defaults = {"periodo": "202312", "area": "1", "ciudad": "010150", "fexp": 1.0}
    provenance = {"source_file": "a.csv", "loaded_at": BASE_TIMESTAMP}
    return [
        {**defaults, **provenance, "row_no": i, **row} for i, row in enumerate(rows, 1)
    ]


def packed(
    files: dict[str, bytes | str], first_modified_at: datetime = datetime(2019, 12, 20)
) -> list[dict]:
    """Build file table rows with modification times one day apart."""
    return [
        {
            "path": path,
            "modified_at": first_modified_at + timedelta(days=day),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for day, (path, content) in enumerate(files.items())
    ]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def write_data(folder: Path, **tables: list[dict]) -> str:
    """Write every table to the folder as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_folder(folder: Path, files: dict[str, bytes | str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for file in packed(files):
        (folder / file["path"]).parent.mkdir(parents=True, exist_ok=True)
        (folder / file["path"]).write_bytes(file["content"])
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, replacing NaN and infinity with None."""
    return [
        {
            k: None if isinstance(v, float) and not math.isfinite(v) else v
            for k, v in row.items()
        }
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_files(data_dir: str, *tables: str) -> dict[str, bytes]:
    return {
        row["path"]: row["content"]
        for table in tables
        for row in read_rows(data_dir, table)
    }


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


PERIODS = [
    "202212",
    "202306",
    "202312",
    "202312 ",
    "202401",
    "202412",
    "202313",
    "000001",
]
MALFORMED_PERIODS = [
    "",
    "2019",
    "2023-12",
    "202312\n",
    "٢٠٢٣١٢",
    "a/b=c",
    "+20231",
    "2" * 300,
]
AREAS = (
    ["1"] * 6
    + ["2"] * 4
    + ["01", " 1", "1\n", "0", "255", "256", "U", "", "9" * 30, None]
)
CITIES = ["010150"] * 5 + [
    "010151",
    "010250",
    "170150",
    "1701509",
    "999999",
    "01",
    "",
    "Ñ10150",
]
WEIGHTS = [
    1.0,
    2.5,
    10.0,
    12.25,
    40.0,
    40.0,
    64.5,
    900.0,
    0.0,
    -3.0,
    None,
    math.nan,
    math.inf,
]
INCOMES = [
    None,
    -1.0,
    0.0,
    30.0,
    51.53,
    60.0,
    91.43,
    100.0,
    100.01,
    450.5,
    999999.0,
    2e6,
    math.nan,
]


def _generate_edge_case_rows(
    rng: random.Random, count: int, **choices: list
) -> list[dict]:
    choices |= {
        "periodo": PERIODS * 6 + MALFORMED_PERIODS,
        "area": AREAS,
        "fexp": WEIGHTS,
        "id_hogar": [None, -1, 2**62, *range(40), *[7] * 15],
        "upm": [None, *range(12)],
        "source_file": [
            "a.csv",
            "a.csv",
            "A.csv",
            "ñ 100%.csv",
            "\U0001f600.csv",
            "￮.csv",
            "kept.csv",
        ],
        "loaded_at": [
            BASE_TIMESTAMP,
            BASE_TIMESTAMP + timedelta(days=89, hours=23),
            BASE_TIMESTAMP + timedelta(days=90),
        ],
    }
    samples = (
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    )
    rows = [{**row, "row_no": rng.randrange(1, count // 4)} for row in samples]
    distinct_rows = list(
        {
            (row["source_file"], row["loaded_at"], row["row_no"]): row for row in rows
        }.values()
    )
    return distinct_rows + rng.sample(distinct_rows, count // 20)


EDGE_CASE_CELLS = [
    "",
    " ",
    "NA",
    "nan",
    " nan",
    "1.#IND",
    "0",
    "7",
    " 7\t",
    "\xa07",
    "007",
    "-3",
    "+5",
    "--5",
    "1.0",
    "1e3",
    "1e999",
    "12,5",
    "1 234,5",
    "1.2.3",
    "w=8",
    ".5",
    "5.",
    "inf",
    "1_0",
    "x",
    "NO",
    "Ninguno",
    "2147483647",
    "2147483648",
    "-2147483648",
    "0" * 45 + "1",
    "9223372036854775808",
    "9" * 38,
    "1" + "0" * 38,
    '"3"',
    '"a;b,c"',
    '"one\ntwo\r\n\nthree"',
    '"say ""hi"""',
    '"4"5',
    'in"side',
    '""',
    "a\rb",
    '"8\n"',
]


def generate_edge_case_csv(
    rng: random.Random,
    column_values: dict[str, list[str]],
    separator: str,
    num_records: int = 25,
) -> str:
    """Generate a parsable CSV with edge-case cells and shuffled/missing/repeated/padded headers."""
    names = [name for name in column_values if rng.random() < 0.96] + [
        rng.choice(list(column_values)),
        "extra",
    ]
    rng.shuffle(names)
    header_formats = ["{}"] * 30 + ['"{}"']
    if all(name.islower() for name in names):
        header_formats += [" {} ", '" {}"']
    header = [rng.choice(header_formats).format(name) for name in names]
    lines = [separator.join(header)]
    for i in range(num_records):
        cells = [
            rng.choice(
                EDGE_CASE_CELLS
                if i > 1 and rng.random() < 0.12
                else column_values.get(name, ["1"])
            )
            for name in names
        ]
        cells = [
            f'"{cell}"' if separator in cell and '"' not in cell else cell
            for cell in cells
        ]
        lines += [
            separator.join(cells[: rng.choice([None] * 12 + [3]) if i > 1 else None])
        ]
        lines += rng.choice([[]] * 15 + [[""], [lines[0]], [lines[-1]]])
    return rng.choice(["\n", "\r\n"]).join(lines + rng.choice([[], [""]]))


PERSON_CELLS = {
    "periodo": ["202312", "202312", "202401", "202412 ", "2019"],
    "area": ["1", "1", "2", "01", " 1"],
    "ciudad": ["010150", "10150", " 170150", "-5"],
    "p02": ["1", "2"],
    "p03": ["8", "17", "22", "40"],
    "condact": list("0123456789"),
    "secemp": ["1", "2", " ", "2.7"],
    "rama1": ["3", "7"],
    "p07": ["1", "2"],
    "p24": ["0", "40"],
    "fexp": ["10", "12,5", "3.25"],
    "ingrl": ["200", "450,5", "999999", "-1"],
    "ingpc": ["40", "91,43", "300"],
    "hogar": ["1"],
    "id_persona": ["1234567890123"],
    "cod_inf": [" A "],
}
DWELLING_CELLS = {
    "periodo": ["202312", " 202401 ", "dic-23"],
    "area": ["1", " 2"],
    "ciudad": ["10150", " "],
    "estrato": [" 12"],
    "fexp": ["10,5"],
    "id_hogar": ["12"],
    "vi01": ["1", "2"],
    "vi1814": ["2"],
}
LEGACY_PERSON_CELLS = {
    "edad": ["8", "17.0", "22", "40"],
    "sexo": ["1", "2"],
    "condactn": list("0123456789"),
    "fexp_anual": ["99"],
    "peso": ["10", "12,5"],
    "ingrl_mes": ["200", "450,5"],
    "p47a": ["1", "2", " "],
    "p49": ["1", "2", " "],
    "p42b": ["10", "1"],
    "p42a": ["10"],
    "asiste": ["si", "No", "2"],
    "horas": ["0", "12"],
    "ramacciu": ["3", "1"],
    "ciuc_2": ["70150", "070150", "90150"],
}
GEO_DICTIONARY_CELLS = dict(
    zip(
        DICTIONARY.schema.names,
        [
            ["01", "1"],
            ["01", "02"],
            ["50", "51"],
            ["Azuay"],
            ["Cuenca", "cuenca "],
            ["Baños", "Turi"],
        ],
    )
)
REPORT_CELLS = dict.fromkeys(DISPLAY_HEADERS.values(), ["12.5", "", "-3e1"]) | {
    "Año": ["2023", " 2024"],
    "Periodo": ["6", "06"],
    "Mes": ["Junio", " Junio"],
    "Ciudad": ["010150", "10150"],
}

UNREADABLE_FILES = {
    "nothing": b"",
    "blank lines": b"\n\r\n\n",
    "only a mark": b"\xef\xbb\xbf",
    "latin": "periodo;año\n202312;ñ\n".encode("latin-1"),
    "surrogate": b"periodo\n\xed\xa0\x80\n",
    "open quote": b'periodo;area\n202312;1\n202312;1\n"202312;""1\n',
    "too long": b"periodo;area\n202312;1\n202312;1\n202312;1;,,,\n",
    "header only": b"PERIODO;AREA;CIUDAD;P02;P03;CONDACT;FEXP;INGRL;SECEMP",
}


def generate_edge_case_release(rng: random.Random) -> dict[str, bytes | str]:
    persons = [generate_edge_case_csv(rng, PERSON_CELLS, ";") for _ in range(4)]
    dwellings = generate_edge_case_csv(rng, DWELLING_CELLS, ";")
    uncompressed_zip = make_zip(
        ("bad_persona.csv", "abcdef"),
        ("good_viv.csv", dwellings),
        method=zipfile.ZIP_STORED,
    )
    nested_zip = make_zip(
        ("deep/Persona_3.csv", persons[2]),
        ("again.Zip", make_zip(("viv.csv", dwellings))),
    )
    return {
        "top_persona.csv": persons[0],
        "2021/high_persona.csv": persons[0],
        "2021/I Trimestre/persona_1.csv": persons[0],
        "2021/I Trimestre/upper_persona.CSV": persons[0],
        "2021/I Trimestre/seen_persona.csv": persons[1],
        "2021/I_Trimestre/a.zip": make_zip(
            ("persona_1.csv", persons[1]), ("x/persona_2.csv", persons[1])
        ),
        "2021/I_Trimestre/modal_1/b.zip": make_zip(
            ("folder/", ""),
            ("../../persona_2.csv", persons[3]),
            ("twice_viv.csv", "old"),
            ("twice_viv.csv", dwellings),
            ("inner.ZIP", nested_zip),
            ("false.zip", "text"),
            ("persona_tics.csv", "x"),
            ("BDD_viv.csv", "x"),
            ("empty_persona.csv", ""),
            ("léame.txt", "x"),
        ),
        "2019/Junio/_personas 100% ñ.csv": persons[3],
        "2019/Junio/persona_tics.csv": UNREADABLE_FILES["latin"],
        "2018/Junio/persona.csv": persons[0],
        "2018/Junio/viv_personas.csv": persons[1],
        "2020/Año_móvil/personas.csv": b"",
        "2020/Año_móvil/cut.zip": nested_zip[:-30],
        "2020/Año_móvil/none.zip": b"",
        "2020/Año_móvil/hollow.zip": make_zip(),
        "2020/Año_móvil/flipped.zip": uncompressed_zip.replace(b"abcdef", b"abcdeg"),
        "temporal/sin fecha/c.zip": nested_zip,
    }


def write_edge_case_data(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    codes = [None, 1, 1, 2, 2, 3, 9]
    persons = _generate_edge_case_rows(
        rng,
        2400,
        ciudad=CITIES,
        ingrl=INCOMES + [120.0, 380.0, 800.0],
        ingpc=INCOMES,
        estrato=codes,
        id_persona=[None, None, *range(150), *[7] * 70],
        condact=[None, 11, *range(10)],
        p02=codes,
        p03=[None, -1, 4, 5, 14, 15, 18, 24, 25, 29, 30, 45, 65, 98, 999],
        p07=codes,
        p24=[None, 0, 12, 40, 60],
        nnivins=codes,
        secemp=codes,
        rama1=codes,
        p42=[None, 1, 10],
        p47a=codes,
        p49=codes,
        p63=[None, -(2**31), 5],
        empleo=[None, 0, 1],
        desempleo=[None, 0, 1],
        epobreza=[None, 0, 1],
        grupo1=codes,
        panelm=[None, "A", "B"],
    )
    dwellings = _generate_edge_case_rows(
        rng,
        600,
        ciudad=[None, *CITIES],
        vi01=codes,
        vi141=[None, 80, 999999],
        vi1814=codes,
    )

    def make_csvs(
        template: str,
        column_values: dict,
        separator: str,
        count: int,
        encoding: str = "utf-8",
    ) -> dict:
        return {
            template.format(i): generate_edge_case_csv(
                rng, column_values, separator
            ).encode(encoding)
            for i in range(count)
        }

    def make_unreadable_files(template: str) -> dict:
        return {
            template.format(name): content for name, content in UNREADABLE_FILES.items()
        }

    valid_csv = "periodo;area;ciudad;fexp\n202312;1;010150;5\n"
    inbox = (
        {
            "persona/0 fine.csv": valid_csv,
            "persona/a.csv": valid_csv,
            "persona/A.csv": "periodo;area\n",
        }
        | {
            "persona/kept.csv": UNREADABLE_FILES["latin"],
            "persona/2021_I_Trimestre_seen_persona.csv": valid_csv,
        }
        | {
            "persona/sub/x.csv": valid_csv,
            "persona/x.CSV": valid_csv,
            "otros/x.csv": valid_csv,
            "persona/x.csv.bak": valid_csv,
        }
        | make_csvs("persona/p{} ñ 100%.csv", PERSON_CELLS, ";", 10)
        | make_csvs("persona/marked{}.csv", PERSON_CELLS, ";", 2, "utf-8-sig")
        | make_csvs("vivienda/v{}.csv", DWELLING_CELLS, ";", 5)
        | {
            "persona/long.csv": generate_edge_case_csv(rng, PERSON_CELLS, ";", 2100),
            "persona/commas.csv": "a,b\n1,2\n",
        }
        | make_unreadable_files("persona/b {}.csv")
        | make_unreadable_files("vivienda/{}.csv")
    )
    archive = (
        make_csvs("persona/persona_2021_0{}.csv", PERSON_CELLS, ";", 8, "latin-1")
        | make_csvs(
            "persona/old/2009/20091{}_PERSONAS.csv",
            LEGACY_PERSON_CELLS,
            ",",
            4,
            "latin-1",
        )
        | make_csvs(
            "persona/2010ñ0{}_personas.csv", LEGACY_PERSON_CELLS, ";", 6, "latin-1"
        )
        | make_csvs(
            "persona/marked_persona_2022-0{}.csv", PERSON_CELLS, ";", 3, "utf-8-sig"
        )
        | make_unreadable_files("persona/persona_202301 {}.csv")
        | {
            "persona/2022_Anual_persona.csv": valid_csv,
            "persona/hogares_202301.csv": valid_csv,
        }
        | {
            "vivienda/2021_I_Trimestre_viv.csv": "a\tb\n1\t2\n",
            "vivienda/both.csv": "a;b,c\n1;2,3",
        }
    )
    reports = (
        make_csvs("nacional/{}.csv", REPORT_CELLS, ",", 8, "utf-8-sig")
        | make_csvs("ciudad/oficina/{}.txt", REPORT_CELLS, ",", 5)
        | make_unreadable_files("nacional/{}.csv")
        | make_unreadable_files("ciudad/{}.csv")
    )
    geo_rows = [
        ("01", "01", "50", "Azuay", "Cuenca", "Cuenca"),
        ("01", "01", "50", "Azuay", "Cuenca", "Cuenca"),
        ("17", "01", "50", "Pichincha", "Quito", "Quito"),
        ("17", "01", "50", "Pichincha", "QUITO", "Zámbiza"),
        ("1", "01", "51", "Azuay", "Cuenca", "Baños"),
        ("01", "", "", "Azuay", "", ""),
        ("09", "01", "50", "Guayas", "Guayaquil", "Guayaquil"),
        ("01", "02", "50", "Azuay", "Girón", "Girón"),
    ]
    period_labels = [
        ("2021", "I Trimestre"),
        ("2020", "Año móvil"),
        (" 2020 ", "(Año - móvil)"),
        ("2019", "(Anual)"),
        ("2019", "Anual"),
        ("2019", "junio"),
        (None, "Junio"),
        ("2019", "--"),
        ("2019", "\xa0Seleccione uno"),
        ("2021", "high_persona.csv"),
        ("2022", "_a_ _b²_"),
    ]
    poverty_lines = [
        (2023, 100.0, None),
        (2024, math.nan, 31.0),
        (2022, 0.0, -1.0),
        (-5, 1.0, 1.0),
    ]

    def to_records(name: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(SCHEMAS[name].names, row)) for row in rows]

    return write_data(
        folder,
        persons=persons,
        dwellings=dwellings,
        geo_dictionary=to_records("geo_dictionary", geo_rows),
        published_periods=to_records("published_periods", period_labels),
        poverty_lines=to_records("poverty_lines", poverty_lines),
        release_files=packed(generate_edge_case_release(rng)),
        inbox_files=packed(inbox),
        archive_files=packed(archive),
        report_files=packed(reports),
        dictionary_files=packed(
            make_csvs("diccionario/{}.csv", GEO_DICTIONARY_CELLS, ";", 4)
            | make_unreadable_files("diccionario/{}.csv")
        ),
    )

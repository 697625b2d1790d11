from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from labourscope.functions import cells
from labourscope.functions.text import normal_name, slugify
from labourscope.functions.weighted import percent, round_two_decimals

CASES = {
    "amount": (
        cells.to_amount,
        {"12,5": 12.5, "1 234,5": 1234.5, "1e3": 1000, "\t+.5": 0.5}
        | dict.fromkeys(["1.234,56", "abc", "inf", " nan", "1_0", "1d", "1e999", "٣"]),
    ),
    "code": (
        partial(cells.to_integer, data_type=pa.int32()),
        {" 7 ": 7, "-3": -3, "007": 7, " 7\n": 7, "-2147483648": -(2**31)}
        | dict.fromkeys(["+5", "1.0", "--5", " ", "2147483648", "4294967297", "0x1"]),
    ),
    "identifier": (
        partial(cells.to_integer, data_type=pa.decimal128(38)),
        {"9" * 38: Decimal("9" * 38), "0" * 50 + "1": 1, "1" + "0" * 38: None},
    ),
    "overflow": (
        partial(cells.overflows, data_type=pa.int32()),
        {"3000000000": True, "9" * 60: True, "0" * 20: False, "3e10": False},
    ),
    "text": (cells.to_text, {" A ": " A ", " NA": " NA", "NA": None, "\xa0": None}),
    "stripped text": (cells.to_stripped_text, {" A\nB ": "A\nB", " ": None}),
    "as written": (cells.present, {" ": " ", "01": "01", "": None, "#N/A N/A": None}),
    "city": (
        cells.to_city,
        {
            "10150": "010150",
            " 170150": "170150",
            "1234567": "1234567",
            "-5": "-00005",
            " ": None,
        },
    ),
    "weight": (
        cells.to_weight,
        {"123.5": 123.5, "-5": 5, "w=8": 8, "123,45": 123.45}
        | dict.fromkeys(["abc", "1.2.3", "1.#IND"]),
    ),
}


@pytest.mark.parametrize("kind", CASES)
def test_cell_parsing_rules(kind):
    rule, expected = CASES[kind]
    parsed = cells.apply_rule(rule, pa.array([*expected, None]).dictionary_encode())
    assert parsed.to_pylist() == [*expected.values(), None]


def test_slugify_preserves_case_and_accents(spark):
    labels_df = spark.createDataFrame(
        [("Año 2020 - I",), ("(Anual)",), ("--",)], ["label"]
    )
    assert [row[0] for row in labels_df.select(slugify("label")).collect()] == [
        "Año_2020_I",
        "Anual",
        "",
    ]


def test_normalises_unicode_names(spark):
    names = [
        f"\u3000A{chr(code_point)}b\t"[code_point % 2 :]
        for code_point in range(1, 0x500)
    ]
    names_df = spark.createDataFrame([(name,) for name in names], ["name"])
    actual = names_df.select(normal_name(col("name"))).collect()
    assert [row[0] for row in actual] == [name.strip().lower() for name in names]


def test_rounds_half_to_even(spark):
    percent_exprs = [
        round_two_decimals(percent(f"{part}D", total))
        for part, total in [(1, "32"), (3, "32"), (1, "0")]
    ]
    assert tuple(spark.range(1).selectExpr(*percent_exprs).first()) == (
        3.12,
        9.38,
        None,
    )

"""Schemas for the three source datasets: persons, dwellings and the geography dictionary."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
IDENTIFIER = DecimalType(38, 0)
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build nullable fields of one type; each argument may hold several space-separated names."""
    return [StructField(name, data_type) for name in " ".join(names).split()]


@dataclass(frozen=True)
class Dataset:
    """A source dataset: its inbox folder, target table and schema."""

    folder: str
    table: str
    schema: StructType

    def names_of(self, data_type: DataType) -> list[str]:
        return [field.name for field in self.schema if field.dataType == data_type]


# The publisher's column names, in the order of the published record layouts.
PERSONS = Dataset(
    "persona",
    "persons",
    StructType(
        fields(INT, "condact desempleo empleo estrato nnivins secemp rama1")
        + fields(IDENTIFIER, "upm")
        + fields(INT, "vivienda epobreza")
        + fields(DOUBLE, "fexp ingpc ingrl")
        + fields(INT, "grupo1")
        + fields(BIGINT, "hogar")
        + fields(IDENTIFIER, "id_hogar id_persona id_vivienda")
        + fields(STRING, "area ciudad cod_inf panelm")
        + fields(
            INT,
            "p01 p02 p03 p04 p06 p07 p09 p10a p10b p15 p20 p21 p22 p23 p24 p25 p26 p27 p28 p29",
            "p32 p33 p34 p35 p36 p37 p38 p39 p40 p41 p42 p44f p46 p47a p47b p49 p50 p51a p51b p51c",
            "p63 p64a p64b p65 p66 p67 p68a p68b p69 p70a p70b p71a p71b p72a p72b p73a p73b",
            "p74a p74b p75 p76",
        )
        + fields(STRING, "periodo")
    ),
)

DWELLING_QUESTIONS = """
    vi01 vi02 vi03a vi03b vi04a vi04b vi05a vi05b vi06 vi07 vi07a vi07b vi08 vi09 vi09a vi09b
    vi10 vi101 vi102 vi10a vi11 vi12 vi13 vi14 vi141 vi142 vi143 vi144
    vi1511 vi1512 vi1521 vi1522 vi1531 vi1532 vi1533 vi1534 vi1541 vi1542 vi1543 vi1544
    vi1551 vi1552 vi1553 vi1554 vi1561 vi1562 vi1563 vi1564
    vi16 vi161 vi162 vi163 vi164 vi165 vi166 vi167 vi168 vi169 vi1610 vi1611 vi1612 vi1613 vi1614
    vi17 vi171 vi172 vi173 vi174 vi175 vi176 vi177 vi178 vi179 vi1710 vi1711 vi1712 vi1713 vi1714
    vi18 vi181 vi182 vi183 vi184 vi185 vi186 vi187 vi188 vi189 vi1810 vi1811 vi1812 vi1813 vi1814
""".split()

DWELLINGS = Dataset(
    "vivienda",
    "dwellings",
    StructType(
        fields(STRING, "area ciudad conglomerado estrato")
        + fields(DOUBLE, "fexp")
        + fields(BIGINT, "hogar")
        + fields(IDENTIFIER, "id_hogar id_vivienda")
        + fields(STRING, "panelm periodo")
        + fields(INT, "sector")
        + fields(IDENTIFIER, "upm")
        + fields(INT, *DWELLING_QUESTIONS)
    ),
)

PLACE_CODES = ("codigoprovincia", "codigocanton", "codigoparroquia")
PLACE_NAMES = ("nombreprovincia", "nombrecanton", "nombreparroquia")
DICTIONARY = Dataset(
    "diccionario",
    "geo_dictionary",
    StructType(fields(STRING, *PLACE_CODES, *PLACE_NAMES)),
)

# In load order: the dictionary must precede persons, whose indicators use its place names.
DATASETS = (DICTIONARY, DWELLINGS, PERSONS)

# Row-level lineage columns. Rows that match on all three are duplicates.
PROVENANCE = (
    fields(STRING, "source_file")
    + fields(BIGINT, "row_no")
    + fields(TIMESTAMP, "loaded_at")
)

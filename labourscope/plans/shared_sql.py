"""DuckDB SQL fragments shared by the `*_sql` modules.

They import nothing from the Spark code, so a shared bug cannot make a comparison test pass.
"""

PERSONS = """(
    SELECT * REPLACE (
        CASE WHEN isfinite(fexp) THEN fexp END AS fexp,
        CASE WHEN isfinite(ingrl) THEN ingrl END AS ingrl,
        CASE WHEN isfinite(ingpc) THEN ingpc END AS ingpc)
    FROM persons)"""

DWELLINGS = (
    "(SELECT * REPLACE (CASE WHEN isfinite(fexp) THEN fexp END AS fexp) FROM dwellings)"
)

DATED_PERSONS = f"""(
    SELECT *, TRY_CAST(periodo[1:4] AS INT) AS anio, TRY_CAST(periodo[5:6] AS INT) AS periodo_num
    FROM {PERSONS} WHERE regexp_matches(periodo, '^[0-9]{{6}}'))"""

KEYED_PERSONS = f"""(
    SELECT * REPLACE (TRY_CAST(area AS INT) AS area) FROM {DATED_PERSONS}
    WHERE regexp_full_match(area, '[0-9]+') AND TRY_CAST(area AS INT) <= 255)"""

NEWEST_FIRST = "ORDER BY loaded_at DESC, source_file DESC, row_no DESC"

CURRENT_PERSONS = f"""(
    SELECT * FROM {PERSONS} WHERE id_persona IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY periodo, id_persona {NEWEST_FIRST}) = 1)"""

DEDUPLICATED_DICTIONARY = """(
    SELECT * FROM geo_dictionary
    QUALIFY row_number() OVER (
        PARTITION BY codigoprovincia, codigocanton, codigoparroquia
        ORDER BY nombreprovincia, nombrecanton, nombreparroquia) = 1)"""

GEO_JOIN_CONDITION = """codigoprovincia = substr(geo_code, 1, 2) AND codigocanton = substr(geo_code, 3, 2)
    AND codigoparroquia = substr(geo_code, 5, 2)"""

PLACE_NAMES = """coalesce(nombreprovincia, '') AS nombreprovincia,
    coalesce(nombrecanton, '') AS nombrecanton, coalesce(nombreparroquia, '') AS nombreparroquia"""


def share(cohort: str, population: str) -> str:
    """Build SQL for a weighted percentage of `cohort` relative to `population`.

    The result is null if either has no non-null weights, or if the population weights sum to 0.
    """
    return f"100 * sum(fexp) FILTER ({cohort}) / nullif(sum(fexp) FILTER ({population}), 0)"


def share_within(cohort: str, population: str) -> str:
    """Build SQL for the weighted percentage of `population` that is also in `cohort`.

    The result is null unless the population's total weight is positive, and 0 if no rows overlap.
    """
    return f"""CASE WHEN sum(fexp) FILTER ({population}) > 0
        THEN coalesce({share(f"({cohort}) AND ({population})", population)}, 0) END"""


def mean_income(cohort: str) -> str:
    return f"(sum(fexp * ingrl) FILTER ({cohort}) / nullif(sum(fexp) FILTER ({cohort}), 0))"


ACTIVE = "condact BETWEEN 1 AND 8"
EMPLOYED = "condact BETWEEN 1 AND 6"

LABOUR_MEASURES = f"""
    coalesce({share(f"p03 >= 15 AND {ACTIVE}", "p03 >= 15")}, 0) AS tpg,
    coalesce({share(ACTIVE, "true")}, 0) AS tpb,
    coalesce({share("condact IN (7, 8)", ACTIVE)}, 0) AS td,
    coalesce({share(EMPLOYED, ACTIVE)}, 0) AS empleo_total,
    coalesce({share("secemp = 1", EMPLOYED)}, 0) AS formal,
    coalesce({share("secemp = 2", EMPLOYED)}, 0) AS informal,
    coalesce({share("condact = 1", ACTIVE)}, 0) AS adecuado,
    coalesce({share("condact IN (2, 3)", ACTIVE)}, 0) AS subempleo,
    coalesce({share("condact = 5", ACTIVE)}, 0) AS no_remunerado,
    coalesce({share("condact = 4", ACTIVE)}, 0) AS otro_no_pleno,
    coalesce({share("p02 = 1 AND condact = 1", f"p02 = 1 AND {ACTIVE}")}
        - {share("p02 = 2 AND condact = 1", f"p02 = 2 AND {ACTIVE}")}, 0) AS brecha_adecuado_hm,
    coalesce(100 * ({mean_income("p02 = 1 AND ingrl > 0")} - {mean_income("p02 = 2 AND ingrl > 0")})
        / nullif({mean_income("p02 = 1 AND ingrl > 0")}, 0), 0) AS brecha_salarial_hm,
    coalesce({share("p03 BETWEEN 15 AND 24 AND (p07 = 2 OR p07 IS NULL)", "p03 BETWEEN 15 AND 24")},
        0) AS nini,
    coalesce({share("p03 BETWEEN 18 AND 29 AND condact IN (7, 8)",
        f"p03 BETWEEN 18 AND 29 AND {ACTIVE}")}, 0) AS desempleo_juvenil,
    coalesce({share(f"p03 BETWEEN 5 AND 14 AND ({EMPLOYED} OR p24 > 0)", "p03 BETWEEN 5 AND 14")},
        0) AS trabajo_infantil,
    coalesce({share("rama1 = 3", EMPLOYED)}, 0) AS manufactura_empleo"""

POVERTY_MEASURES = f"""
    coalesce({share("ingpc > 0 AND ingpc < 91.43", "true")}, 0) AS tasa_pobreza_ingresos,
    coalesce({share("ingpc > 0 AND ingpc < 51.53", "true")}, 0) AS tasa_pobreza_extrema_ingresos"""

"""DuckDB reference queries for the jobs in `households` that produce exact results."""

from labourscope.plans.shared_sql import (
    CURRENT_PERSONS,
    DATED_PERSONS,
    DWELLINGS,
    EMPLOYED,
    NEWEST_FIRST,
    POVERTY_MEASURES,
)

HOUSEHOLD_PROFILES = f"""
    SELECT *, unemployed > 0 AND employed = 0 AS jobless FROM (
        SELECT periodo, id_hogar, count(*) AS members, count(*) FILTER (p03 < 15) AS children,
               count(*) FILTER ({EMPLOYED}) AS employed,
               count(*) FILTER (condact IN (7, 8)) AS unemployed,
               count(*) FILTER (p03 BETWEEN 5 AND 14 AND ({EMPLOYED} OR p24 > 0))
                   AS working_children,
               sum(IF(ingrl > 0 AND ingrl < 999999, ingrl, 0)) AS labour_income
        FROM {CURRENT_PERSONS} WHERE id_hogar IS NOT NULL GROUP BY ALL)"""

POVERTY_BY_HOUSING = f"""
    SELECT anio, found IS NOT NULL AS linked, vi01, count(*) AS sample_rows,
           sum(fexp) AS population, {POVERTY_MEASURES}
    FROM {DATED_PERSONS}
    LEFT JOIN (
        SELECT periodo, id_hogar, vi01, true AS found FROM dwellings
        QUALIFY row_number() OVER (PARTITION BY periodo, id_hogar {NEWEST_FIRST}) = 1
    ) USING (periodo, id_hogar)
    WHERE fexp > 0 GROUP BY ALL"""

DWELLING_ANSWER_DISTRIBUTION = f"""
    SELECT *, 100 * households / sum(households) OVER (PARTITION BY periodo, question) AS share
    FROM (
        SELECT periodo, question, answer, count(*) AS sample_rows, sum(fexp) AS households
        FROM (UNPIVOT {DWELLINGS} ON COLUMNS('^vi') INTO NAME question VALUE answer)
        WHERE fexp > 0 GROUP BY ALL)"""

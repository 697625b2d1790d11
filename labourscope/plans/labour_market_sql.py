"""DuckDB SQL equivalents of the jobs in `labour_market`."""

from labourscope.plans.shared_sql import (
    ACTIVE,
    CURRENT_PERSONS,
    DATED_PERSONS,
    EMPLOYED,
    DEDUPLICATED_DICTIONARY,
    PERSONS,
    PLACE_NAMES,
    GEO_JOIN_CONDITION,
    mean_income,
    share_within,
)

_WORKING_AGE = "p03 >= 15 AND fexp > 0"
_VALID_PERIOD = "regexp_full_match(periodo, '[0-9]{4}(0[1-9]|1[012])')"

LABOUR_STATUS_TOTALS = f"""
    SELECT periodo, area, count(*) AS sample_rows, coalesce(sum(fexp), 0) AS population,
           sum(IF({_WORKING_AGE}, fexp, 0)) AS working_age,
           sum(IF({_WORKING_AGE} AND {ACTIVE}, fexp, 0)) AS labour_force,
           sum(IF({_WORKING_AGE} AND {EMPLOYED}, fexp, 0)) AS employed,
           sum(IF({_WORKING_AGE} AND condact IN (7, 8), fexp, 0)) AS unemployed,
           {mean_income(f"{_WORKING_AGE} AND {EMPLOYED} AND ingrl > 0 AND ingrl < 999999")}
               AS mean_income
    FROM {PERSONS} GROUP BY ALL"""

DERIVED_SECTOR_AGREEMENT = f"""
    SELECT *, 100 * weight / sum(weight) OVER (PARTITION BY anio) AS share
    FROM (
        SELECT anio, coalesce(secemp, 4) AS reported_sector,
               CASE WHEN p47a = 2 THEN 1 WHEN p47a = 1 AND p49 = 1 THEN 1 WHEN p47a = 1 THEN 2
                    WHEN p42 = 10 THEN 3 ELSE 4 END AS derived_sector,
               count(*) AS sample_rows, sum(fexp) AS weight
        FROM {DATED_PERSONS} WHERE {_WORKING_AGE} AND {EMPLOYED} GROUP BY ALL)"""

PERSONS_WITH_GEOGRAPHY = f"""
    SELECT source_file, row_no, id_persona, periodo, geo_code, {PLACE_NAMES},
           codigoprovincia IS NOT NULL AS matched
    FROM (SELECT *, ciudad[1:6] AS geo_code FROM persons) LEFT JOIN {DEDUPLICATED_DICTIONARY} ON {GEO_JOIN_CONDITION}"""

ROLLING_YEAR_UNEMPLOYMENT = f"""
    WITH active AS (
        SELECT ciudad[1:2] AS province, periodo, fexp, condact,
               12 * TRY_CAST(periodo[1:4] AS INT) + TRY_CAST(periodo[5:6] AS INT) AS months
        FROM {PERSONS} WHERE fexp > 0 AND {ACTIVE} AND {_VALID_PERIOD})
    SELECT e.province, e.periodo, count(DISTINCT a.periodo) AS rounds, count(*) AS sample_rows,
           sum(fexp) AS labour_force, {share_within("condact >= 7", "true")} AS td
    FROM (SELECT DISTINCT province, periodo, months FROM active) e
    JOIN active a ON a.province = e.province AND e.months - a.months BETWEEN 0 AND 11
    GROUP BY ALL"""

PARISH_UNEMPLOYMENT_RANKING = f"""
    SELECT anio, province,
           row_number() OVER (PARTITION BY anio, province ORDER BY round(td, 6) DESC, geo_code)::INT
               AS place,
           geo_code, coalesce(nombreparroquia, '') AS nombreparroquia, sample_rows, td
    FROM (
        SELECT anio, ciudad[1:2] AS province, ciudad[1:6] AS geo_code, count(*) AS sample_rows,
               {share_within("condact >= 7", "true")} AS td
        FROM {DATED_PERSONS} WHERE fexp > 0 AND {ACTIVE} GROUP BY ALL HAVING count(*) >= 10)
    LEFT JOIN {DEDUPLICATED_DICTIONARY} ON {GEO_JOIN_CONDITION}
    QUALIFY place <= 3"""

DEMOGRAPHIC_INDICATOR_CUBE = f"""
    SELECT anio, coalesce(s, 'all') AS sex, coalesce(a, 'all') AS age_band,
           coalesce(e, 'all') AS education, count(*) AS sample_rows, sum(fexp) AS population,
           {share_within(ACTIVE, "true")} AS tpg,
           {share_within("condact >= 7", ACTIVE)} AS td,
           {share_within("condact = 1", ACTIVE)} AS adecuado,
           {share_within("condact IN (2, 3)", ACTIVE)} AS subempleo,
           {share_within("secemp = 2", EMPLOYED)} AS informal
    FROM (
        SELECT *, CASE p02 WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS s,
               CASE WHEN p03 >= 65 THEN '65+' WHEN p03 >= 45 THEN '45-64'
                    WHEN p03 >= 25 THEN '25-44' ELSE '15-24' END AS a,
               coalesce(nnivins::TEXT, 'unknown') AS e
        FROM {DATED_PERSONS} WHERE {_WORKING_AGE})
    GROUP BY anio, CUBE (s, a, e)"""

UNEMPLOYMENT_STANDARD_ERRORS = f"""
    WITH unit_totals AS (
        SELECT periodo, estrato, upm, sum(IF({ACTIVE}, fexp, 0)) AS x,
               sum(IF(condact IN (7, 8), fexp, 0)) AS y
        FROM {PERSONS} WHERE fexp > 0 AND estrato IS NOT NULL AND upm IS NOT NULL GROUP BY ALL
    ), totals AS (
        SELECT periodo, sum(x) AS all_x, sum(y) AS all_y
        FROM unit_totals GROUP BY ALL HAVING sum(x) > 0
    ), by_stratum AS (
        SELECT periodo, estrato, 100 * all_y / all_x AS td, count(*) AS n,
               var_pop((y - x * all_y / all_x) / all_x) * count(*) AS squares
        FROM unit_totals JOIN totals USING (periodo) GROUP BY ALL)
    SELECT * REPLACE (IF(std_error < 1e-9, 0, std_error) AS std_error) FROM (
        SELECT periodo, sum(n)::BIGINT AS units, count(*) AS strata,
               count(*) FILTER (n = 1) AS lone_strata, td,
               100 * sqrt(sum(IF(n > 1, n / (n - 1) * squares, 0))) AS std_error
        FROM by_stratum GROUP BY ALL)"""

_STATES = f"""(
    SELECT periodo, id_persona, fexp, TRY_CAST(periodo AS INT) AS period,
           CASE WHEN condact = 1 THEN 'adequate' WHEN condact <= 6 THEN 'other_employed'
                WHEN condact <= 8 THEN 'unemployed' ELSE 'inactive' END AS state
    FROM {CURRENT_PERSONS} WHERE condact BETWEEN 1 AND 9 AND {_VALID_PERIOD})"""

PANEL_TRANSITIONS = f"""
    WITH states AS {_STATES}
    SELECT *, 100 * weight / sum(weight) OVER (PARTITION BY periodo, from_state) AS share
    FROM (
        SELECT a.periodo, a.state AS from_state, b.state AS to_state, count(*) AS pairs,
               sum(a.fexp) AS weight
        FROM states a JOIN states b ON a.id_persona = b.id_persona AND b.period = a.period + 100
        WHERE a.fexp > 0 GROUP BY ALL)"""

PANEL_ATTRITION = f"""
    SELECT periodo, state, count(*) AS people, count(later) AS followed,
           IF(bool_or(period + 100 IN (
                  SELECT TRY_CAST(periodo AS INT) FROM persons WHERE {_VALID_PERIOD})),
              {share_within("later", "true")}, NULL) AS retention
    FROM {_STATES}
    LEFT JOIN (SELECT id_persona, period - 100 AS period, true AS later FROM {_STATES})
    USING (id_persona, period)
    WHERE fexp > 0 GROUP BY ALL"""

"""DuckDB reference queries for the jobs in `table_audits`."""

from labourscope.plans.shared_sql import PERSONS, share_within

ROUND_KEY_AUDIT = f"""
    WITH parsed AS (
        SELECT *, TRY_CAST(regexp_extract(periodo, '^([0-9]{{4}})([0-9][0-9])', 1) AS INT) AS anio,
               TRY_CAST(regexp_extract(periodo, '^([0-9]{{4}})([0-9][0-9])', 2) AS INT)
                   AS periodo_num,
               IF(regexp_full_match(area, '[0-9]+'), TRY_CAST(area AS UTINYINT)::INT, NULL)
                   AS area_code
        FROM {PERSONS})
    SELECT periodo, area, anio, periodo_num, area_code,
           CASE WHEN anio IS NULL THEN 'bad_periodo' WHEN area_code IS NULL THEN 'bad_area'
                WHEN periodo_num BETWEEN 1 AND 12 THEN 'ok' ELSE 'odd_month' END AS finding,
           count(*) AS person_rows, coalesce(sum(fexp), 0) AS weight
    FROM parsed GROUP BY ALL"""

GEOGRAPHY_AUDIT = f"""
    SELECT *, CASE WHEN dictionary_rows = 0 THEN 'unmatched' WHEN name_variants > 1 THEN 'conflict'
                   WHEN dictionary_rows > 1 THEN 'repeated' WHEN person_rows = 0 THEN 'unused'
                   ELSE 'ok' END AS finding
    FROM (
        SELECT codigoprovincia, codigocanton, codigoparroquia, count(names) AS dictionary_rows,
               count(DISTINCT names) AS name_variants, count(ciudad) AS person_rows,
               coalesce(sum(fexp), 0) AS weight
        FROM (
            SELECT *, [nombreprovincia, nombrecanton, nombreparroquia] AS names FROM geo_dictionary
            UNION ALL BY NAME
            SELECT substr(ciudad, 1, 2) AS codigoprovincia, substr(ciudad, 3, 2) AS codigocanton,
                   substr(ciudad, 5, 2) AS codigoparroquia, ciudad, fexp FROM {PERSONS})
        GROUP BY ALL)"""

PERSON_COLUMN_PROFILE = """
    WITH answers AS (
        SELECT * EXCLUDE (id_persona, id_hogar, id_vivienda, upm, hogar, fexp, ingpc, ingrl, area,
                          ciudad, cod_inf, panelm, source_file, row_no, loaded_at)
        FROM persons
    ), tallies AS (
        SELECT periodo, column_name, answer, count(*) AS cells
        FROM answers
        UNPIVOT INCLUDE NULLS (answer FOR column_name IN (COLUMNS(* EXCLUDE (periodo))))
        GROUP BY ALL)
    SELECT periodo, column_name, sum(IF(answer IS NULL, 0, cells))::BIGINT AS filled,
           sum(IF(answer IS NULL, cells, 0))::BIGINT AS nulls, count(answer) AS distinct_values,
           min(answer) AS min_value, max(answer) AS max_value,
           first(answer ORDER BY answer IS NULL, cells DESC, answer) AS top_value
    FROM tallies GROUP BY ALL"""

PERSON_DWELLING_LINK_AUDIT = """
    WITH households AS (
        SELECT periodo, id_hogar, IF(id_hogar IS NULL, 0, bit_or(side)) AS sides,
               count(DISTINCT ciudad) AS cities, count(*) AS row_count
        FROM (SELECT periodo, id_hogar, ciudad, 1 AS side FROM persons
              UNION ALL SELECT periodo, id_hogar, ciudad, 2 FROM dwellings)
        GROUP BY periodo, id_hogar)
    SELECT periodo, count(*) FILTER (sides = 3) AS linked,
           count(*) FILTER (sides = 1) AS persons_only,
           count(*) FILTER (sides = 2) AS dwellings_only,
           count(*) FILTER (sides = 3 AND cities > 1) AS city_conflicts,
           sum(IF(sides = 0, row_count, 0))::BIGINT AS rows_without_id
    FROM households GROUP BY periodo"""

PUBLISHED_FLAG_AGREEMENT = f"""
    SELECT periodo, flag, count(*) FILTER (published IN (0, 1)) AS flagged_rows,
           count(*) FILTER (published = 1 AND computed IS NOT TRUE) AS only_published,
           count(*) FILTER (published = 0 AND computed) AS only_computed,
           {share_within("published = 1", "published IN (0, 1)")} AS published_share,
           {share_within("computed", "published IN (0, 1)")} AS computed_share
    FROM (
        SELECT periodo, fexp, unnest(['empleo', 'desempleo', 'epobreza']) AS flag,
               unnest([empleo, desempleo, epobreza]) AS published,
               unnest([condact BETWEEN 1 AND 6, condact IN (7, 8), ingpc > 0 AND ingpc < 91.43])
                   AS computed
        FROM {PERSONS} WHERE fexp > 0)
    GROUP BY ALL"""

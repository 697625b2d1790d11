"""DuckDB reference queries for the jobs in `upkeep`."""

from labourscope.plans.shared_sql import CURRENT_PERSONS, DWELLINGS, PERSONS

_SHARED_COLUMNS = "source_file, loaded_at, row_no, periodo, ciudad, fexp"
_BOTH_TABLES = f"""(
    SELECT 'persona' AS dataset, {_SHARED_COLUMNS} FROM {PERSONS}
    UNION ALL SELECT 'vivienda', {_SHARED_COLUMNS} FROM {DWELLINGS})"""

UPSERT_PERSON_RECORDS = f"""
    SELECT periodo, id_persona, source_file, row_no, id_hogar, condact, fexp, ingrl, versions
    FROM {CURRENT_PERSONS}
    JOIN (SELECT periodo, id_persona, count(DISTINCT (source_file, loaded_at, row_no)) AS versions
          FROM persons GROUP BY ALL) USING (periodo, id_persona)"""

UNDO_REPEATED_LOADS = f"""
    WITH kept AS (
        SELECT DISTINCT * FROM {_BOTH_TABLES}
        QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY dataset, source_file))
    SELECT * FROM (
        SELECT dataset, source_file, count(DISTINCT loaded_at) AS loads, count(*) AS rows_before
        FROM {_BOTH_TABLES} GROUP BY ALL)
    JOIN (
        SELECT dataset, source_file, count(*) AS rows_kept, coalesce(sum(fexp), 0) AS weight_kept
        FROM kept GROUP BY ALL) USING (dataset, source_file)"""

COMPACT_BY_PERIOD = f"""
    SELECT dataset, periodo, count(*) AS stored_rows, count(DISTINCT ciudad) AS cities,
           min(ciudad) AS first_city, coalesce(sum(fexp), 0) AS weight
    FROM {_BOTH_TABLES} GROUP BY ALL"""

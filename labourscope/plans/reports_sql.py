"""DuckDB reference query for `reports.report_file_periods`, which depends only on file paths."""

REPORT_FILE_PERIODS = r"""
    WITH stems AS (
        SELECT path, split_part(path, '/', -1)[:-5] AS stem
        FROM archive_files WHERE path LIKE 'persona/%.csv'
    ), dates AS (
        SELECT path, TRY_CAST(regexp_extract(stem, '(\d{4})\D?(\d\d)', 1) AS INT) AS anio,
               TRY_CAST(regexp_extract(stem, '(\d{4})\D?(\d\d)', 2) AS INT) AS periodo
        FROM stems WHERE lower(stem) LIKE '%persona%')
    SELECT path,
           CASE WHEN periodo BETWEEN 1 AND 12 THEN 'ok'
                WHEN periodo IS NULL THEN 'no_period' ELSE 'bad_month' END AS status,
           anio, periodo,
           ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'][periodo] AS mes
    FROM dates"""

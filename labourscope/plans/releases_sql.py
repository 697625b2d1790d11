"""DuckDB SQL equivalents of the jobs in `releases` that only inspect file paths."""

MISSING_PERIODS = r"""
    WITH slugs AS (
        SELECT trim(regexp_replace(year_label, '[^\pL\pN_]+', '_', 'g'), '_') AS year_slug,
               trim(regexp_replace(period_label, '[^\pL\pN_]+', '_', 'g'), '_') AS period_slug
        FROM published_periods
        WHERE NOT regexp_matches(lower(year_label), '^[\s\v\x85\pZ]*seleccione')
          AND NOT regexp_matches(lower(period_label), '^[\s\v\x85\pZ]*seleccione'))
    SELECT year_slug || '/' || period_slug AS folder, year_slug, period_slug, count(*) AS listings
    FROM slugs
    WHERE year_slug != '' AND period_slug != '' AND NOT EXISTS (
        FROM release_files WHERE starts_with(path, year_slug || '/' || period_slug || '/'))
    GROUP BY ALL"""

SCAN_RELEASE_TREE = """
    SELECT *, row_number() OVER (ORDER BY year, period, kind, path) AS visit_no
    FROM (
        SELECT path, split_part(path, '/', 1) AS year, split_part(path, '/', 2) AS period,
               split_part(path, '/', -1) AS name, right(path, 3) AS kind,
               octet_length(content) AS size
        FROM release_files WHERE path LIKE '%/%/%.csv' OR path LIKE '%/%/%.zip')"""

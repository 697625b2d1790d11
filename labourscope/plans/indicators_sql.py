"""DuckDB SQL equivalents of the jobs in `indicators`."""

from labourscope.plans.shared_sql import (
    ACTIVE,
    EMPLOYED,
    LABOUR_MEASURES,
    PLACE_NAMES,
    KEYED_PERSONS,
    POVERTY_MEASURES,
    GEO_JOIN_CONDITION,
    mean_income,
    share,
    share_within,
)

NATIONAL_INDICATORS = f"""
    SELECT anio, periodo_num, area, {LABOUR_MEASURES} FROM {KEYED_PERSONS} GROUP BY ALL"""

POVERTY_INDICATORS = f"""
    SELECT anio, periodo_num, area, {POVERTY_MEASURES} FROM {KEYED_PERSONS} GROUP BY ALL"""

PARISH_INDICATORS = f"""
    SELECT geo_code, {PLACE_NAMES}, anio, periodo_num, area, {LABOUR_MEASURES}
    FROM (SELECT *, ciudad[1:6] AS geo_code FROM {KEYED_PERSONS})
    LEFT JOIN (SELECT DISTINCT * FROM geo_dictionary) ON {GEO_JOIN_CONDITION}
    GROUP BY ALL"""

DASHBOARD_SQL = f"""
    WITH national AS ({NATIONAL_INDICATORS}), parish AS ({PARISH_INDICATORS})
    SELECT anio, periodo_num, area, td, adecuado, informal, tasa_pobreza_ingresos,
           (SELECT count(DISTINCT geo_code) FROM parish p
            WHERE (p.anio, p.periodo_num, p.area) = (n.anio, n.periodo_num, n.area)) AS parishes,
           (SELECT count(*) FROM dwellings d
            WHERE d.periodo[1:6] = printf('%04d%02d', n.anio, n.periodo_num)
              AND regexp_full_match(d.area, '[0-9]+')
              AND TRY_CAST(d.area AS INT) = n.area) AS dwelling_rows
    FROM national n JOIN ({POVERTY_INDICATORS}) USING (anio, periodo_num, area)
    WHERE periodo_num BETWEEN 1 AND 12
    QUALIFY periodo_num = max(periodo_num) OVER (PARTITION BY anio)"""

EXPORT_SQL_ANSWER = f"""
    SELECT source_file, loaded_at, row_no, cod_inf, condact, geo_code, anio, periodo_num, area,
           parish_td, td AS national_td
    FROM (SELECT *, ciudad[1:6] AS geo_code FROM {KEYED_PERSONS} WHERE {ACTIVE})
    JOIN (SELECT geo_code, anio, periodo_num, area, min(td) AS parish_td
          FROM ({PARISH_INDICATORS}) GROUP BY ALL) USING (geo_code, anio, periodo_num, area)
    JOIN ({NATIONAL_INDICATORS}) USING (anio, periodo_num, area)"""

INDICATORS_PER_LOAD = f"""
    SELECT source_file, loaded_at, anio, periodo_num, area, count(*) AS sample_rows,
           {LABOUR_MEASURES}, {POVERTY_MEASURES}
    FROM {KEYED_PERSONS} GROUP BY ALL"""

INDICATOR_GEO_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{level}' AS geo_level, left(ciudad, {width}) AS geo_code, anio, periodo_num,
               count(*) AS sample_rows, coalesce(sum(fexp), 0) AS population,
               {LABOUR_MEASURES}, {POVERTY_MEASURES}
        FROM {KEYED_PERSONS} GROUP BY ALL"""
    for level, width in [("country", 0), ("province", 2), ("canton", 4), ("parish", 6)]
)

ANNUAL_INDICATORS = f"""
    WITH placed AS {KEYED_PERSONS}
    SELECT anio, area, rounds, count(*) AS sample_rows,
           coalesce(sum(fexp), 0) / rounds AS population, {LABOUR_MEASURES}, {POVERTY_MEASURES}
    FROM (FROM placed UNION ALL SELECT * REPLACE (-1 AS area) FROM placed)
    JOIN (SELECT anio, count(DISTINCT periodo_num) AS rounds FROM placed GROUP BY anio) USING (anio)
    GROUP BY anio, area, rounds"""

INDICATOR_TRENDS = f"""
    WITH wide AS (
        SELECT anio, periodo_num, area, {LABOUR_MEASURES}, {POVERTY_MEASURES}
        FROM {KEYED_PERSONS} WHERE periodo_num BETWEEN 1 AND 12 GROUP BY ALL
    ), series AS (
        SELECT *, 100 * anio + periodo_num AS period FROM (
            UNPIVOT wide ON COLUMNS(* EXCLUDE (anio, periodo_num, area))
            INTO NAME measure VALUE rate))
    SELECT s.* EXCLUDE (period), p.period AS previous_round,
           IF(abs(s.rate - p.rate) <= 1e-9, 0, s.rate - p.rate) AS change_previous,
           IF(abs(s.rate - y.rate) <= 1e-9, 0, s.rate - y.rate) AS change_year
    FROM series s
    ASOF LEFT JOIN series p ON s.area = p.area AND s.measure = p.measure AND s.period > p.period
    LEFT JOIN series y ON s.area = y.area AND s.measure = y.measure AND s.period = y.period + 100"""

_WORKING_AGE = "p03 >= 15 AND fexp > 0"
_LABOUR_FORCE = f"{_WORKING_AGE} AND {ACTIVE}"
_WORKING_AGE_EMPLOYED = f"{_WORKING_AGE} AND {EMPLOYED}"
_ADEQUATE_RATE_BY_SEX = [
    share_within("condact = 1", f"{_LABOUR_FORCE} AND p02 = {sex}") for sex in (1, 2)
]
_MEAN_PAY_BY_SEX = [
    mean_income(
        f"{_WORKING_AGE_EMPLOYED} AND ingrl > 0 AND ingrl < 999999 AND p02 = {sex}"
    )
    for sex in (1, 2)
]

REPORT_MEASURES = f"""
    {share_within(ACTIVE, _WORKING_AGE)} AS tpg,
    {share_within(_LABOUR_FORCE, "true")} AS tpb,
    {share_within("condact >= 7", _LABOUR_FORCE)} AS td,
    {share_within("condact <= 6", _LABOUR_FORCE)} AS empleo_total,
    {share_within("secemp = 1", _WORKING_AGE_EMPLOYED)} AS formal,
    {share_within("secemp = 2", _WORKING_AGE_EMPLOYED)} AS informal,
    {share_within("condact = 1", _LABOUR_FORCE)} AS adecuado,
    {share_within("condact IN (2, 3)", _LABOUR_FORCE)} AS subempleo,
    {share_within("condact = 5", _LABOUR_FORCE)} AS no_remunerado,
    {share_within("condact = 4", _LABOUR_FORCE)} AS otro_no_pleno,
    100 * ({_ADEQUATE_RATE_BY_SEX[0]} - {_ADEQUATE_RATE_BY_SEX[1]}) / nullif({_ADEQUATE_RATE_BY_SEX[0]}, 0) AS brecha_adecuado_hm,
    100 * ({_MEAN_PAY_BY_SEX[0]} - {_MEAN_PAY_BY_SEX[1]}) / {_MEAN_PAY_BY_SEX[0]} AS brecha_salarial_hm,
    {share_within("p07 = 2 AND condact IN (7, 8, 9)", "p03 BETWEEN 15 AND 24")} AS nini,
    {share_within("condact >= 7", f"{_LABOUR_FORCE} AND p03 BETWEEN 18 AND 29")} AS desempleo_juvenil,
    {share_within(f"{EMPLOYED} OR p24 > 0", "p03 BETWEEN 5 AND 14")} AS trabajo_infantil,
    {share_within("rama1 = 3", _WORKING_AGE_EMPLOYED)} AS manufactura_empleo"""

PROFILE_COMPARISON = f"""
    WITH tables AS ({NATIONAL_INDICATORS}),
    reports AS (
        SELECT anio, periodo_num, area, {REPORT_MEASURES} FROM {KEYED_PERSONS} GROUP BY ALL)
    SELECT *, report_value IS NULL OR abs(report_value - view_value) > 0.005 AS differs
    FROM (UNPIVOT tables ON COLUMNS(* EXCLUDE (anio, periodo_num, area))
          INTO NAME measure VALUE view_value)
    LEFT JOIN (UNPIVOT reports ON COLUMNS(* EXCLUDE (anio, periodo_num, area))
               INTO NAME measure VALUE report_value)
    USING (anio, periodo_num, area, measure)"""

POVERTY_WITH_YEARLY_LINES = f"""
    SELECT anio, periodo_num, area, linea_pobreza, linea_extrema,
           coalesce({share("ingpc > 0 AND ingpc < linea_pobreza", "true")}, 0)
               AS tasa_pobreza_ingresos,
           coalesce({share("ingpc > 0 AND ingpc < linea_extrema", "true")}, 0)
               AS tasa_pobreza_extrema_ingresos,
           coalesce(100 * sum(fexp * (1 - ingpc / linea_pobreza))
               FILTER (ingpc > 0 AND ingpc < linea_pobreza) / nullif(sum(fexp), 0), 0)
               AS poverty_gap
    FROM (
        SELECT * REPLACE (IF(isfinite(linea_pobreza), linea_pobreza, 91.43) AS linea_pobreza,
                          IF(isfinite(linea_extrema), linea_extrema, 51.53) AS linea_extrema)
        FROM {KEYED_PERSONS} LEFT JOIN poverty_lines USING (anio))
    GROUP BY ALL"""

INDICATOR_REVISIONS = f"""
    SELECT *, first(td) OVER (PARTITION BY anio, periodo_num, area ORDER BY load_day DESC) - td
                  AS td_revision
    FROM (
        SELECT anio, periodo_num, area, load_day, count(*) AS sample_rows,
               {LABOUR_MEASURES}, {POVERTY_MEASURES}
        FROM (SELECT DISTINCT anio, periodo_num, area, loaded_at::DATE AS load_day
              FROM {KEYED_PERSONS})
        JOIN {KEYED_PERSONS} USING (anio, periodo_num, area)
        WHERE loaded_at::DATE <= load_day GROUP BY ALL)"""

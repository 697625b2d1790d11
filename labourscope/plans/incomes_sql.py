"""DuckDB reference queries for the jobs in `incomes` that produce exact results."""

from labourscope.plans.shared_sql import (
    DATED_PERSONS,
    EMPLOYED,
    LABOUR_MEASURES,
    mean_income,
    share_within,
)

_EARNERS = f"""(
    FROM {DATED_PERSONS}
    WHERE p03 >= 15 AND fexp > 0 AND {EMPLOYED} AND p02 IN (1, 2)
      AND ingrl > 0 AND ingrl < 999999)"""

PAY_GAP_BY_INDUSTRY = f"""
    SELECT * EXCLUDE (women_share),
           IF(abs(100 * (men_mean - women_mean) / men_mean) <= 1e-9, 0,
              100 * (men_mean - women_mean) / men_mean) AS pay_gap,
           women_share
    FROM (
        SELECT anio, rama1, count(*) FILTER (p02 = 1) AS men_rows,
               count(*) FILTER (p02 = 2) AS women_rows, {mean_income("p02 = 1")} AS men_mean,
               {mean_income("p02 = 2")} AS women_mean,
               {share_within("p02 = 2", "true")} AS women_share
        FROM {_EARNERS} GROUP BY ALL)"""

INCOME_QUANTILES = f"""
    SELECT anio, p02 AS sex, pct, min(ingrl) AS income, sample_rows
    FROM (
        SELECT anio, p02, ingrl, unnest([10, 25, 50, 75, 90, 99]) AS pct,
               sum(fexp) OVER (PARTITION BY anio, p02 ORDER BY ingrl) AS reached,
               sum(fexp) OVER (PARTITION BY anio, p02) AS whole,
               count(*) OVER (PARTITION BY anio, p02) AS sample_rows
        FROM {_EARNERS})
    WHERE 100 * reached >= pct * whole GROUP BY ALL"""

INCOME_INEQUALITY = f"""
    WITH lorenz AS (
        SELECT anio, fexp, ingpc, sum(fexp) OVER poorest AS people,
               sum(fexp * ingpc) OVER poorest AS money,
               sum(fexp) OVER (PARTITION BY anio) AS all_people
        FROM {DATED_PERSONS} WHERE fexp > 0 AND ingpc > 0
        WINDOW poorest AS (PARTITION BY anio ORDER BY ingpc ROWS UNBOUNDED PRECEDING))
    SELECT anio, count(*) AS sample_rows, sum(fexp * ingpc) / sum(fexp) AS mean_income,
           1 - sum(fexp * (2 * money - fexp * ingpc)) / sum(fexp) / sum(fexp * ingpc) AS gini,
           100 * sum(ingpc * greatest(0, least(fexp, people - all_people * 0.9)))
               / sum(fexp * ingpc) AS top_tenth_share
    FROM lorenz GROUP BY anio"""

INDICATORS_BY_INCOME_QUINTILE = f"""
    SELECT anio, 1 + floor(5 * poorer / whole)::INT AS quintile, count(*) AS sample_rows,
           sum(fexp) AS population, min(ingpc) AS min_income, max(ingpc) AS max_income,
           {LABOUR_MEASURES}
    FROM (
        SELECT *, sum(fexp) OVER (PARTITION BY anio) AS whole,
               coalesce(sum(fexp) OVER (
                   PARTITION BY anio ORDER BY ingpc
                   RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS poorer
        FROM {DATED_PERSONS} WHERE fexp > 0 AND ingpc >= 0)
    GROUP BY ALL"""

INEQUALITY_BETWEEN_PROVINCES = f"""
    SELECT anio, count(DISTINCT ciudad[1:2]) AS provinces,
           sum(fexp * ingpc / mean * ln(ingpc / mean)) / sum(fexp) AS theil,
           sum(fexp * local_mean / mean * ln(local_mean / mean)) / sum(fexp) AS theil_between,
           sum(fexp * ingpc / mean * ln(ingpc / local_mean)) / sum(fexp) AS theil_within
    FROM (
        SELECT *, sum(fexp * ingpc) OVER country / sum(fexp) OVER country AS mean,
               sum(fexp * ingpc) OVER province / sum(fexp) OVER province AS local_mean
        FROM {DATED_PERSONS} WHERE fexp > 0 AND ingpc > 0
        WINDOW country AS (PARTITION BY anio), province AS (PARTITION BY anio, ciudad[1:2]))
    GROUP BY anio"""

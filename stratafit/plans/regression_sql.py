"""DuckDB reference SQL for the queries in ``regression``."""

from stratafit.plans.enrichment_sql import SCREENED_WITH_TRAFFIC
from stratafit.plans.tables_sql import (
    SCREENED_FLIGHTS,
    STANDARD_PREDICTION,
    TERM_VALUES,
    TERMS,
    delay_coefficients_sql,
    weekday_regression_sql,
)

OLS_STANDARD_ERRORS = f"""
SELECT term, estimate, sqrt(rss / (n_used - 8) * leverage) AS std_error,
       estimate / nullif(std_error, 0) AS t_value, n_used
FROM {delay_coefficients_sql(SCREENED_FLIGHTS)}
WHERE estimate IS NOT NULL AND n_used > 8
"""

OLS_BY_CARRIER = f"""
SELECT grp AS carrier, term, estimate, n_used FROM {delay_coefficients_sql(SCREENED_FLIGHTS, "carrier")}
"""

# Solve for the two within-weekday slopes using Cramer's rule.
OLS_LOG_DEPARTURES = f"""
WITH days AS (
    SELECT day_of_week, count(*) AS n, avg(x) AS mean_x, avg(t) AS mean_t, avg(y) AS mean_y,
           var_pop(x) AS xx, covar_pop(x, t) AS xt, var_pop(t) AS tt,
           covar_pop(x, y) AS xy, covar_pop(t, y) AS ty
    FROM (SELECT *, log_departures AS t FROM {SCREENED_WITH_TRAFFIC}) GROUP BY 1
), sums AS (
    SELECT CAST(sum(n) AS BIGINT) AS n_used, list(days ORDER BY day_of_week) AS week,
           sum(n * xx) AS sxx, sum(n * xt) AS sxt, sum(n * tt) AS stt,
           sum(n * xy) AS sxy, sum(n * ty) AS sty
    FROM days
), slopes AS (
    SELECT *, (stt * sxy - sxt * sty) / (sxx * stt - sxt * sxt) AS per_x,
           (sxx * sty - sxt * sxy) / (sxx * stt - sxt * sxt) AS per_t
    FROM sums WHERE len(week) = 7 AND sxx * stt > sxt * sxt
), fit AS (
    SELECT *, [d.mean_y - per_x * d.mean_x - per_t * d.mean_t FOR d IN week] AS levels FROM slopes
)
SELECT unnest({TERMS} || ['log_departures']) AS term,
       unnest([levels[1], per_x] || [l - levels[1] FOR l IN levels[2:]] || [per_t]) AS estimate,
       n_used
FROM fit
"""

OLS_LEAVE_YEAR_OUT = f"""
WITH dated AS (SELECT * FROM {SCREENED_FLIGHTS} WHERE flight_year IS NOT NULL),
training AS (
    SELECT held_out, dated.* FROM (SELECT DISTINCT flight_year AS held_out FROM dated)
    JOIN dated ON flight_year <> held_out
),
means AS (SELECT held_out, count(*) AS n_train, avg(y) AS baseline FROM training GROUP BY 1)
SELECT flight_year, coalesce(max(n_train), 0) AS n_train, count(*) AS n_test,
       sqrt(avg(pow(y - level - slope * x, 2))) AS test_rmse,
       sqrt(avg(pow(y - baseline, 2))) AS baseline_rmse
FROM dated
LEFT JOIN means ON held_out = flight_year
LEFT JOIN {weekday_regression_sql("training", "held_out")} lines
       ON grp = flight_year AND lines.day_of_week = dated.day_of_week
GROUP BY flight_year
"""

FLIGHT_CROSSPRODUCT = f"""
WITH pairs AS (
    SELECT row_term, unnest({TERMS} || ['y']) AS col_term FROM unnest({TERMS}) t(row_term)
),
by_row AS (
    SELECT unnest({TERMS}) AS row_term, unnest({TERM_VALUES}) AS a, {TERM_VALUES} || [y] AS others
    FROM {SCREENED_FLIGHTS}
),
products AS (
    SELECT row_term, unnest({TERMS} || ['y']) AS col_term, a * unnest(others) AS p FROM by_row
)
SELECT row_term, col_term, coalesce(fsum(p), 0) AS product_sum
FROM pairs LEFT JOIN products USING (row_term, col_term) GROUP BY 1, 2
"""

GRADIENT_AND_LOSS = f"""
SELECT term, fsum(value * e) AS gradient, count(*) AS n_used, fsum(e * e) AS rss,
       sqrt(fsum(e * e) / count(*)) AS rmse
FROM (
    SELECT unnest({TERMS}) AS term, unnest({TERM_VALUES}) AS value, {STANDARD_PREDICTION} - y AS e
    FROM {SCREENED_FLIGHTS}
)
GROUP BY term
"""

CARRIER_RESIDUAL_QUANTILES = f"""
SELECT carrier, count(*) AS n_valid, quantile_cont(residual, 0.05) AS p05,
       quantile_cont(residual, 0.5) AS p50, quantile_cont(residual, 0.95) AS p95
FROM (SELECT carrier, y - {STANDARD_PREDICTION} AS residual FROM {SCREENED_FLIGHTS})
GROUP BY carrier
"""

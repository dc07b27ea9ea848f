"""DuckDB SQL equivalents of the queries in ``wide``."""

from stratafit.plans.tables_sql import USABLE_OBSERVATIONS

_ELEMENTS = f"""(
    SELECT *, unnest(features) AS x, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS j
    FROM {USABLE_OBSERVATIONS}
)"""

PREDICTOR_MOMENTS = f"""
SELECT j, count(*) AS n_used, fsum(x) AS sum_x, favg(x) AS mean_x, fsum(x * x) AS sum_sq,
       stddev_pop(x) AS sd_x
FROM {_ELEMENTS} GROUP BY j
"""

PREDICTOR_MEDIANS = f"""
SELECT j, count(*) AS n_used, median(x) AS median_x FROM {_ELEMENTS} GROUP BY j
"""

STANDARDIZE_PREDICTORS = f"""
SELECT obs_id, response,
       list(CASE WHEN sd_x > 0 THEN x - mean_x ELSE 0 END ORDER BY j) AS centred,
       list(CASE WHEN sd_x > 0 THEN (x - mean_x) / sd_x ELSE 0 END ORDER BY j) AS standardised
FROM {_ELEMENTS} JOIN ({PREDICTOR_MOMENTS}) USING (j) GROUP BY obs_id, response
"""

WIDE_CROSSPRODUCT = f"""
WITH matrix_columns AS (
    SELECT k, list(x ORDER BY obs_id) AS entries
    FROM (
        SELECT obs_id, unnest(features || [response]) AS x, unnest(range(101)) AS k
        FROM {USABLE_OBSERVATIONS}
    )
    GROUP BY k
),
pairs AS (
    SELECT CAST(n // 101 AS INTEGER) AS i, CAST(n % 101 AS INTEGER) AS j FROM range(10201) t(n)
)
SELECT i, j, coalesce(list_dot_product(a.entries, b.entries), 0) AS product_sum
FROM pairs LEFT JOIN matrix_columns a ON a.k = i LEFT JOIN matrix_columns b ON b.k = j
"""

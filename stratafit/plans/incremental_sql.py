"""DuckDB SQL reference queries for ``incremental``."""

from stratafit.plans.tables_sql import (
    SCREENED_FLIGHTS,
    STRATUM,
    delay_coefficients_sql,
    typed_records_sql,
)

MERGE_STRATUM_SUMMARY = f"""
SELECT {STRATUM}, count(*) AS n_valid, CAST(sum(arr_delay) AS BIGINT) AS sum_delay,
       sum(arr_delay) / count(*) AS mean_delay
FROM (
    SELECT {STRATUM}, arr_delay FROM flights
    UNION ALL
    SELECT {STRATUM}, arr_delay FROM {typed_records_sql("flight_lines")}
)
WHERE arr_delay IS NOT NULL GROUP BY ALL
"""

OLS_YEARLY_REFIT = f"""
WITH kept AS {SCREENED_FLIGHTS},
so_far AS (
    SELECT through_year, kept.* FROM (SELECT DISTINCT flight_year AS through_year FROM kept)
    JOIN kept ON flight_year <= through_year
)
SELECT grp AS through_year, term, estimate, n_used
FROM {delay_coefficients_sql("so_far", "through_year")}
"""

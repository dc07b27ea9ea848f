"""DuckDB reference SQL for the queries in ``summaries``."""

from stratafit.plans.tables_sql import RECORDS, STRATUM, number

_DELAYS = f"""(
    SELECT * FROM (SELECT {STRATUM}, {number("arr_delay")} AS delay FROM {RECORDS})
    WHERE delay IS NOT NULL
)"""
_QUANTILES = ", ".join(
    f"round(quantile_cont(CAST(arr_delay AS DOUBLE), {percent / 100}), 2) AS p{percent}"
    for percent in (25, 50, 75, 90, 99)
)

ROUTE_COUNTS = f"""
SELECT origin, dest, origin || '-' || dest AS route, count(*) AS n_flights
FROM {RECORDS} GROUP BY 1, 2
"""

BUSIEST_ROUTE = f"""
SELECT origin, dest, n_flights FROM ({ROUTE_COUNTS}) ORDER BY n_flights DESC, origin, dest LIMIT 1
"""

BUSIEST_ROUTES_BY_YEAR = """
SELECT flight_year, CAST(row_number() OVER ranking AS INTEGER) AS route_rank, origin, dest,
       count(*) AS n_flights, avg(arr_delay) AS mean_delay
FROM flights
WHERE flight_year IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
GROUP BY flight_year, origin, dest
WINDOW ranking AS (PARTITION BY flight_year ORDER BY count(*) DESC, origin, dest)
QUALIFY route_rank <= 10
"""

GLOBAL_DELAY_TOTALS = """
SELECT count(*) AS n_flights, count(arr_delay) AS n_valid,
       CAST(sum(arr_delay) AS BIGINT) AS sum_delay, avg(arr_delay) AS mean_delay,
       count(*) FILTER (dep_delay > 30) AS n_late_departures
FROM flights
"""

LIST_STRATA = f"""
SELECT {STRATUM}, count(*) AS n_flights, count(arr_delay) AS n_valid FROM flights GROUP BY ALL
"""

DISTINCT_STRATA = f"""
SELECT count(DISTINCT row(origin)) AS n_origins,
       count(DISTINCT row(origin, dest)) AS n_routes,
       count(DISTINCT row({STRATUM})) AS n_strata,
       count(DISTINCT row({STRATUM})) FILTER (arr_delay IS NOT NULL) AS n_valid_strata
FROM flights
"""

STRATUM_MEAN_DELAY = f"""
SELECT {STRATUM}, concat_ws('-', {STRATUM}) AS stratum, count(*) AS n_valid,
       CAST(sum(delay) AS BIGINT) AS sum_delay, sum(delay) / count(*) AS mean_delay
FROM {_DELAYS} GROUP BY {STRATUM}
"""

STRATUM_MEDIAN_DELAY = f"""
SELECT {STRATUM}, count(*) AS n_valid, median(CAST(delay AS DOUBLE)) AS median_delay
FROM {_DELAYS} GROUP BY ALL
"""

STRATUM_DELAY_SUMMARY = f"""
SELECT {STRATUM}, count(*) AS n_valid, sum(delay) / count(*) AS mean_delay,
       median(CAST(delay AS DOUBLE)) AS median_delay
FROM {_DELAYS} GROUP BY ALL
"""

STRATUM_DELAY_VALUES = f"""
SELECT {STRATUM}, count(*) AS n_valid, list(arr_delay ORDER BY arr_delay) AS delays
FROM flights WHERE arr_delay IS NOT NULL GROUP BY ALL
"""

ORIGIN_DELAY_QUANTILES = f"""
SELECT origin, count(*) AS n_valid, {_QUANTILES} FROM flights WHERE arr_delay IS NOT NULL GROUP BY 1
"""

AIRPORT_DELAY_REPORT = """
SELECT origin, flight_year, airport_name, count(*) AS n_flights,
       sum(arr_delay) / count(arr_delay) AS mean_delay,
       median(CAST(arr_delay AS DOUBLE)) AS median_delay,
       sum(CAST(dep_delay > 30 AS INTEGER)) / count(dep_delay) AS late_share
FROM flights LEFT JOIN airports ON airport_code = origin GROUP BY 1, 2, 3
"""

"""DuckDB SQL equivalents of the queries in ``enrichment``."""

from stratafit.plans.tables_sql import (
    RECORDS,
    STANDARD_PREDICTION,
    STRATUM,
    screened_flights_sql,
)

_INDICATORS = ", ".join(
    f"CAST(day_of_week = {day} AS DOUBLE) AS day{day}" for day in range(2, 8)
)

SCREENED_WITH_TRAFFIC = screened_flights_sql(
    "(SELECT *, ln(count(*) OVER (PARTITION BY origin)) AS log_departures FROM flights)"
)

JOIN_LOOKUPS = """
SELECT flight_id, carrier, origin, dest,
       (SELECT min(carrier_name) FROM carriers WHERE carrier_code = carrier) AS carrier_name,
       o.airport_name AS origin_name, o.state_code AS origin_state,
       d.airport_name AS dest_name, d.state_code AS dest_state
FROM flights
LEFT JOIN airports o ON o.airport_code = origin
LEFT JOIN airports d ON d.airport_code = dest
"""

JOIN_ORIGIN_DEPARTURES = f"""
SELECT line_id, line, origin, count(*) OVER (PARTITION BY origin) AS n_departures FROM {RECORDS}
"""

DELAY_ABOVE_STRATUM_MEDIAN = f"""
SELECT flight_id, median(CAST(arr_delay AS DOUBLE)) OVER (PARTITION BY {STRATUM}) AS stratum_median,
       arr_delay - stratum_median AS excess_delay
FROM flights
"""

DESIGN_MATRIX = f"""
SELECT flight_id, CAST(1 AS DOUBLE) AS intercept, x AS distance_k, {_INDICATORS}, log_departures, y,
       CAST(dep_delay > 30 AS DOUBLE) AS late
FROM {SCREENED_WITH_TRAFFIC}
"""

SCORE_FLIGHTS = f"""
SELECT flight_id, {STANDARD_PREDICTION} AS predicted, arr_delay - predicted AS residual FROM flights
"""

"""DuckDB SQL equivalents of the queries in ``custom``."""

from stratafit.plans.tables_sql import USABLE_OBSERVATIONS

_SCORES = ", ".join(
    f"fsum(x * cos(pi() * {k} * (j + 0.5) / 100)) AS score_{k}" for k in (1, 2, 3)
)

MAP_ROWS = """
SELECT flight_id, (crs_dep_time // 100 * 60 + crs_dep_time % 100) % 1440 AS minute_of_day
FROM flights WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
"""

MAP_BATCHES = f"""
SELECT obs_id, {_SCORES}
FROM (SELECT obs_id, unnest(features) AS x, unnest(range(100)) AS j FROM {USABLE_OBSERVATIONS})
GROUP BY obs_id
"""

REDUCE_GROUPS = """
SELECT origin, dest, count(*) AS n_valid, min(arr_delay) AS min_delay, max(arr_delay) AS max_delay,
       first(flight_id ORDER BY arr_delay DESC, flight_id) AS worst_flight_id
FROM flights WHERE arr_delay IS NOT NULL GROUP BY origin, dest
"""

APPLY_GROUPS = """
SELECT origin, dest, count(*) AS n_valid,
       avg(delay) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean,
       median(abs(delay - middle)) AS mad
FROM (
    SELECT *, count(*) OVER route AS n, median(delay) OVER route AS middle,
           row_number() OVER (route ORDER BY delay) AS place
    FROM (SELECT origin, dest, CAST(arr_delay AS DOUBLE) AS delay FROM flights)
    WHERE delay IS NOT NULL
    WINDOW route AS (PARTITION BY origin, dest)
)
GROUP BY origin, dest
"""

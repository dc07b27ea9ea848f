"""DuckDB SQL reference queries for ``inspection``."""

from stratafit.airline import FIELDS
from stratafit.plans.tables_sql import (
    RECORDS,
    STRATUM,
    number,
    records_sql,
    split_lines_sql,
    typed_records_sql,
)

_LINES = split_lines_sql("flight_lines")
_LINES_OF_FILES = r"""(
    SELECT file_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM flight_files)
)"""

TAKE_FIRST_RECORDS = f"""
SELECT line_id, line, origin || '-' || dest AS route FROM {RECORDS} ORDER BY line_id LIMIT 2
"""

AUDIT_FLIGHT_FILES = f"""
SELECT file_name,
       count(*) AS n_lines,
       count(*) FILTER (status = 'header') AS n_headers,
       count(*) FILTER (status = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (status = 'bad_number') AS n_bad_number,
       count(*) FILTER (status = 'valid') AS n_valid,
       count(*) FILTER (status = 'valid' AND flight_year NOT IN ('NA', '', left(file_name, 4)))
           AS n_other_year
FROM {_LINES} GROUP BY file_name
"""

REJECTED_FLIGHT_LINES = f"""
SELECT line_id, file_name, line, status AS reason
FROM {_LINES} WHERE status NOT IN ('valid', 'header')
"""

PROJECT_FIELDS = f"""
SELECT line_id, flight_year, flight_month, day_of_week, carrier, arr_delay, origin, dest, distance
FROM {typed_records_sql("flight_lines")}
"""

EXPLODE_FILE_RECORDS = (
    f"SELECT file_id, line_no, line FROM {records_sql(_LINES_OF_FILES)}"
)

SCREEN_FUNNEL = f"""
WITH outcomes AS (
    SELECT unnest(['header', 'malformed', 'no_delay', 'no_distance', 'bad_weekday', 'too_early',
                   'too_late', 'kept']) AS outcome
), judged AS (
    SELECT line_id,
           CASE WHEN status = 'header' THEN 'header'
                WHEN status = 'wrong_width' THEN 'malformed'
                WHEN {number("arr_delay")} IS NULL THEN 'no_delay'
                WHEN {number("distance")} IS NULL THEN 'no_distance'
                WHEN coalesce({number("day_of_week")}, 0) NOT BETWEEN 1 AND 7 THEN 'bad_weekday'
                WHEN {number("arr_delay")} <= -30 THEN 'too_early'
                WHEN {number("arr_delay")} >= 720 THEN 'too_late'
                ELSE 'kept' END AS outcome
    FROM {_LINES}
)
SELECT outcome, count(line_id) AS n_lines FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY 1
"""

FLAG_VALID_DELAYS = f"""
SELECT line_id,
       CASE WHEN minutes IS NULL THEN '0' ELSE concat_ws('-', {STRATUM}) END AS stratum,
       CAST(coalesce(minutes, 0) AS DOUBLE) AS delay,
       CAST(minutes IS NOT NULL AS DOUBLE) AS weight
FROM (
    SELECT *, CASE WHEN status IN ('valid', 'bad_number') THEN {number("arr_delay")} END AS minutes
    FROM {_LINES}
)
"""

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT flight_year, '{name}' AS field_name, count(*) AS n_flights,
           count(*) - count({name}) AS n_missing,
           (count(*) - count({name})) / count(*) AS missing_share
    FROM flights GROUP BY flight_year
    """ for name in FIELDS)

KEY_FREQUENCIES = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_name, {name} AS key_value, count(*) AS n_flights,
           count(*) / (SELECT count(*) FROM flights) AS flight_share
    FROM flights GROUP BY {name}
    """ for name in ("carrier", "origin", "dest", "tail_num"))

MONTH_COVERAGE = """
WITH months AS (
    SELECT CAST(1987 + i // 12 AS INTEGER) AS flight_year,
           CAST(1 + i % 12 AS INTEGER) AS flight_month
    FROM range(264) AS t(i)
)
SELECT flight_year, flight_month, count(flight_id) AS n_flights, count(arr_delay) AS n_valid
FROM months LEFT JOIN flights USING (flight_year, flight_month) GROUP BY 1, 2
"""

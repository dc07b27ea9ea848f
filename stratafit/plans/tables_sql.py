"""Subqueries shared by the ``*_sql`` modules.

Those modules define the expected result of each Spark query in DuckDB SQL, over views named after
the input tables. The tests compare each query with its reference SQL, which Spark never runs.
"""

from stratafit.airline import FIELDS, TEXT_FIELDS


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,9}}') THEN CAST({expr} AS INTEGER) END"


def split_lines_sql(table: str) -> str:
    """Build a subquery that splits each line into raw string fields and assigns a ``status``."""
    fields = ", ".join(
        f"parts[{position}] AS {name}" for position, name in enumerate(FIELDS, 1)
    )
    has_valid_numbers = " AND ".join(
        f"regexp_full_match({name}, 'NA|(-?[0-9]{{1,9}})?')"
        for name in FIELDS
        if name not in TEXT_FIELDS
    )
    return f"""(
        SELECT *, CASE WHEN line IS NULL THEN 'no_line'
                       WHEN flight_year = 'Year' THEN 'header'
                       WHEN len(parts) <> {len(FIELDS)} THEN 'wrong_width'
                       WHEN {has_valid_numbers} THEN 'valid'
                       ELSE 'bad_number' END AS status
        FROM (SELECT *, {fields} FROM (SELECT *, string_split(line, ',') AS parts FROM {table}))
    )"""


def records_sql(table: str) -> str:
    return f"(SELECT * FROM {split_lines_sql(table)} WHERE status IN ('valid', 'bad_number'))"


def typed_records_sql(table: str) -> str:
    typed_fields = ", ".join(
        (
            f"nullif(nullif({name}, 'NA'), '') AS {name}"
            if name in TEXT_FIELDS
            else f"{number(name)} AS {name}"
        )
        for name in FIELDS
    )
    return f"(SELECT * REPLACE ({typed_fields}) FROM {records_sql(table)})"


def screened_flights_sql(flights: str) -> str:
    return f"""(
        SELECT *, distance / 1000 AS x, CAST(arr_delay AS DOUBLE) AS y FROM {flights}
        WHERE arr_delay > -30 AND arr_delay < 720 AND distance IS NOT NULL
          AND day_of_week BETWEEN 1 AND 7
    )"""


def weekday_regression_sql(valid_flights: str, group_key: str = "0") -> str:
    """Build a closed-form delay regression subquery, with one row per group (``grp``) and weekday.

    With an indicator per weekday, the model is seven parallel lines. They share the pooled
    within-weekday slope, and each passes through its weekday's means.
    """
    return f"""(
        SELECT *, CASE WHEN is_unique THEN any_slope END AS slope, mean_y - slope * mean_x AS level
        FROM (
            SELECT grp, day_of_week, n, mean_x, mean_y,
                   CAST(sum(n) OVER fit AS BIGINT) AS n_used,
                   sum(xx) OVER fit AS spread,
                   count(*) OVER fit = 7 AND bool_or(varies) OVER fit AS is_unique,
                   CASE WHEN bool_or(varies) OVER fit THEN sum(xy) OVER fit / sum(xx) OVER fit
                        ELSE 0 END AS any_slope,
                   sum(yy) OVER fit - pow(sum(xy) OVER fit, 2) / sum(xx) OVER fit AS rss
            FROM (
                SELECT {group_key} AS grp, day_of_week, count(*) AS n, min(x) < max(x) AS varies,
                       avg(x) AS mean_x, avg(y) AS mean_y, count(*) * var_pop(x) AS xx,
                       count(*) * covar_pop(x, y) AS xy, count(*) * var_pop(y) AS yy
                FROM {valid_flights} GROUP BY 1, 2
            )
            WINDOW fit AS (PARTITION BY grp)
        )
    )"""


def delay_coefficients_sql(valid_flights: str, group_key: str = "0") -> str:
    """Build a subquery that reshapes ``weekday_regression_sql`` to one row per group and term.

    ``leverage`` is the diagonal of the inverse of X'X.
    """
    return f"""(
        WITH lines AS {weekday_regression_sql(valid_flights, group_key)},
        fits AS (
            SELECT grp, max(n_used) AS n_used, max(slope) AS slope, max(spread) AS spread,
                   max(rss) AS rss
            FROM lines GROUP BY grp
        ),
        terms AS (SELECT *, unnest({TERMS}) AS term FROM fits)
        SELECT t.grp, term, t.n_used, t.rss,
               CASE term WHEN 'intercept' THEN monday.level
                         WHEN 'distance' THEN t.slope
                         ELSE own.level - monday.level END AS estimate,
               CASE term WHEN 'intercept' THEN 1 / monday.n + pow(monday.mean_x, 2) / t.spread
                         WHEN 'distance' THEN 1 / t.spread
                         ELSE 1 / monday.n + 1 / own.n
                              + pow(own.mean_x - monday.mean_x, 2) / t.spread END AS leverage
        FROM terms t
        LEFT JOIN lines monday ON monday.grp IS NOT DISTINCT FROM t.grp AND monday.day_of_week = 1
        LEFT JOIN lines own
               ON own.grp IS NOT DISTINCT FROM t.grp AND 'day' || own.day_of_week = term
    )"""


TERMS = "['intercept', 'distance', 'day2', 'day3', 'day4', 'day5', 'day6', 'day7']"
TERM_VALUES = (
    "[1, x, "
    + ", ".join(f"CAST(day_of_week = {d} AS DOUBLE)" for d in range(2, 8))
    + "]"
)
STANDARD_PREDICTION = """(
    6.366239 + 0.76375807 * CAST(distance AS DOUBLE) / 1000
    + CASE day_of_week WHEN 1 THEN 0 WHEN 2 THEN -0.69956913 WHEN 3 THEN 0.39282445
                       WHEN 4 THEN 2.22473943 WHEN 5 THEN 2.88670704 WHEN 6 THEN -2.42725064
                       WHEN 7 THEN -0.13621746 END
)"""

ALL_FIELDS = ", ".join(FIELDS)
STRATUM = "carrier, flight_month, origin, dest"
RECORDS = records_sql("flight_lines")
SCREENED_FLIGHTS = screened_flights_sql("flights")
USABLE_OBSERVATIONS = """(
    SELECT * FROM observations
    WHERE isfinite(response) AND len(features) = 100
      AND len(list_filter(features, lambda x: isfinite(x))) = 100
)"""

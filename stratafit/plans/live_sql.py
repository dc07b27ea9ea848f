"""DuckDB SQL reference queries for ``live``, giving the results after all input is processed."""

from stratafit.plans import tables_sql as shared

_MESSAGES = "(SELECT DISTINCT * FROM flight_feed)"

STREAM_INGEST_FEED = f"""
SELECT message_id, sent_at, {shared.ALL_FIELDS}
FROM {shared.typed_records_sql(_MESSAGES)} WHERE status = 'valid'
"""

STREAM_EXPORT_BY_ORIGIN = f"SELECT origin, line FROM {shared.RECORDS}"

STREAM_ROUTE_COUNTS = f"""
SELECT origin, dest, count(*) AS n_flights FROM {shared.RECORDS} GROUP BY origin, dest
"""

STREAM_STRATUM_MEANS = f"""
SELECT {shared.STRATUM}, count(*) AS n_valid, sum(delay) / count(*) AS mean_delay
FROM (SELECT *, {shared.number("arr_delay")} AS delay FROM {shared.records_sql(_MESSAGES)})
WHERE delay IS NOT NULL GROUP BY ALL
"""

STREAM_DAILY_MODEL_ERROR = f"""
SELECT CAST(make_timestamp(epoch_us(sent_at)) AS DATE) AS sent_day, count(*) AS n_used,
       avg(y - {shared.STANDARD_PREDICTION}) AS mean_residual,
       sqrt(avg(pow(y - {shared.STANDARD_PREDICTION}, 2))) AS rmse
FROM {shared.screened_flights_sql(shared.typed_records_sql(_MESSAGES))}
WHERE sent_at IS NOT NULL GROUP BY 1
"""

STREAM_OLS = f"""
SELECT term, estimate, n_used, sqrt(greatest(rss, 0) / n_used) AS rmse
FROM {shared.delay_coefficients_sql(shared.SCREENED_FLIGHTS)} WHERE estimate IS NOT NULL
"""

"""DuckDB SQL reference queries for ``exports``."""

from stratafit.airline import FIELDS
from stratafit.plans.tables_sql import RECORDS

_FIELDS_AS_TEXT = ", ".join(
    rf"coalesce(regexp_replace(CAST({name} AS VARCHAR), '[,\r\n]', ' ', 'g'), 'NA')"
    for name in FIELDS
)

EXPORT_SFO_SUBSET = f"SELECT line FROM {RECORDS} WHERE contains(origin, 'SFO')"

EXPORT_SFO_SINGLE_FILE = EXPORT_SFO_SUBSET

COLLECT_SFO_SUBSET = f"SELECT line_id, line FROM {RECORDS} WHERE origin = 'SFO'"

EXPORT_BY_ORIGIN = f"SELECT origin, line, CAST(1 AS BIGINT) AS n_files FROM {RECORDS}"

SORT_BY_ORIGIN = f"""
SELECT line_id, origin, row_number() OVER (ORDER BY origin, line_id) AS sort_position FROM {RECORDS}
"""

EXPORT_FLIGHTS_CSV = f"SELECT concat_ws(',', {_FIELDS_AS_TEXT}) AS line FROM flights"

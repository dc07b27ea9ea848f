"""Flight record schema and definitions shared by all delay analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from stratafit.models.design import Design, Factor, Numeric
from stratafit.operators.records import RecordLayout, filter_records
from stratafit.operators.screening import Rules, screen

# The 29 fields of a flight record, in the order they appear in a raw line.
FIELDS = """
    flight_year flight_month day_of_month day_of_week
    dep_time crs_dep_time arr_time crs_arr_time
    carrier flight_num tail_num
    actual_elapsed_time crs_elapsed_time air_time arr_delay dep_delay
    origin dest distance taxi_in taxi_out
    cancelled cancellation_code diverted
    carrier_delay weather_delay nas_delay security_delay late_aircraft_delay
""".split()
TEXT_FIELDS = ("carrier", "tail_num", "origin", "dest", "cancellation_code")

_TYPES = {
    name: StringType() if name in TEXT_FIELDS else IntegerType() for name in FIELDS
}
FLIGHT_LAYOUT = RecordLayout(
    StructType([StructField(*f) for f in _TYPES.items()]), header_mark="Year"
)

ROUTE_COLUMNS = ("origin", "dest")
STRATUM_COLUMNS = ("carrier", "flight_month", "origin", "dest")
REGRESSION_FIELDS = ("day_of_week", "arr_delay", "distance")

# Exclusive bounds, in minutes, on the arrival delays used by models. Summaries use all delays.
MIN_ARRIVAL_DELAY = -30
MAX_ARRIVAL_DELAY = 720
# A departure is late when its delay exceeds this many minutes.
LATE_DEPARTURE_THRESHOLD = 30

DISTANCE = Numeric("distance", unit=1000)
WEEKDAY = Factor("day_of_week", levels=(1, 2, 3, 4, 5, 6, 7), prefix="day")
# Regress arrival delay on distance (thousands of miles) and weekday, with Monday as the baseline.
DELAY_DESIGN = Design("arr_delay", (DISTANCE, WEEKDAY))
LATE_DESIGN = Design("late", (DISTANCE, WEEKDAY))

# Default scoring coefficients: DELAY_DESIGN fitted on US flights from 1987 to 2008.
# In order: intercept, distance, and Tuesday to Sunday.
STANDARD_DELAY_MODEL = (
    6.366239,
    0.76375807,
    -0.69956913,
    0.39282445,
    2.22473943,
    2.88670704,
    -2.42725064,
    -0.13621746,
)


def delay_validation_rules() -> Rules:
    """Return the validation rules for the delay regression, keyed by rejection reason."""
    return {
        "no_delay": isnotnull("arr_delay"),
        "no_distance": DISTANCE.is_known(),
        "bad_weekday": WEEKDAY.is_known(),
        "too_early": col("arr_delay") > MIN_ARRIVAL_DELAY,
        "too_late": col("arr_delay") < MAX_ARRIVAL_DELAY,
    }


def has_plausible_delay() -> Column:
    return (col("arr_delay") > MIN_ARRIVAL_DELAY) & (
        col("arr_delay") < MAX_ARRIVAL_DELAY
    )


def plausible_delay() -> Column:
    """Return the arrival delay if it is within the model bounds, otherwise null."""
    return when(has_plausible_delay(), col("arr_delay"))


def is_late_departure() -> Column:
    """Return whether the flight departed late, or null if its departure delay is unknown."""
    return col("dep_delay") > LATE_DEPARTURE_THRESHOLD


def late_label() -> Column:
    """Return 1 if the departure was late, 0 if not, or null if its delay is unknown."""
    return is_late_departure().cast("double")


def with_late_label(flights: DataFrame) -> DataFrame:
    return flights.withColumn(LATE_DESIGN.response, late_label())


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Filter parsed flights to those valid for the delay regression."""
    return screen(flights, delay_validation_rules())


def parse_valid_records(lines: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse the regression fields and those in ``also`` from raw lines, keeping valid flights."""
    return filter_valid_flights(
        filter_records(lines, FLIGHT_LAYOUT, typed=[*REGRESSION_FIELDS, *also])
    )

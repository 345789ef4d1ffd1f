"""UTC calendar arithmetic that does not depend on the session time zone.

Dates are derived from epoch microseconds with floor division, so the
results are the same whatever ``spark.sql.session.timeZone`` says and
instants before 1970 land on the right day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")




def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))




def week_start(date: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(date, "week")


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def seconds_floor(micros: Column) -> Column:
    """Whole seconds of a non-negative microsecond count, rounded down."""
    return floor_div(micros, MICROS_PER_SECOND)

"""Column expressions for UTC calendar fields and durations.

All values are derived from epoch offsets, so they are independent of the session time zone and daylight saving.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def time_slot(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return F.pmod(time_slot(instant, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def day_start(instant: Column | str) -> Column:
    return start_of_day(utc_date(instant))


def week_of(instant: Column | str) -> Column:
    """Return the date of the Sunday on or before a timestamp. Spark's built-in weeks start on Monday."""
    day = utc_date(instant)
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_start(instant: Column | str) -> Column:
    return start_of_day(week_of(instant))


def month_start(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month. Group by this, then format the result with `month_label`."""
    return F.trunc(utc_date(instant), "month")


def month_label(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def name_of_weekday(dayofweek: Column) -> Column:
    """Return the full English name for a day-of-week number (1 = Sunday)."""
    return F.elt(dayofweek, *map(F.lit, WEEKDAY_NAMES))


def weekday_name(instant: Column | str) -> Column:
    return name_of_weekday(F.dayofweek(utc_date(instant)))


def is_weekend(instant: Column | str) -> Column:
    return F.weekday(utc_date(instant)) >= 5


def duration_micros(
    start: Column | str = "started_at", end: Column | str = "ended_at"
) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def duration_seconds(
    start: Column | str = "started_at", end: Column | str = "ended_at"
) -> Column:
    """Return the duration in whole seconds, truncated toward zero."""
    return F.call_function("div", duration_micros(start, end), F.lit(MICROS_PER_SECOND))


def duration_minutes(
    start: Column | str = "started_at", end: Column | str = "ended_at"
) -> Column:
    """Return the duration in whole minutes, truncated toward zero: 59.9 seconds is 0 and -2.5 minutes is -2."""
    return F.call_function("div", duration_micros(start, end), F.lit(MICROS_PER_MINUTE))

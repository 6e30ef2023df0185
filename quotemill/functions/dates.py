"""Calendar attributes and time arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_part,
    dayofmonth,
    last_day,
    lit,
    make_dt_interval,
    minute,
    month,
    quarter,
    weekday,
    year,
)

# Date format for CSV exports. Dashboard tools load dates as midnight timestamps.
EXPORT_DATE_FORMAT = "yyyy-MM-dd '00:00:00'"

_WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the attribute columns of the date dimension, keyed by name."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "quarter": quarter(date),
        "day_of_week": weekday_name(date),
        "is_month_end": is_month_end(date),
    }


def weekday_name(date: Column) -> Column:
    """Return the full English name of the weekday."""
    return lit(list(_WEEKDAYS))[weekday(date)]


def is_month_end(date: Column) -> Column:
    """Return 1 on the last calendar day of the month (trading day or not), otherwise 0."""
    return (date == last_day(date)).cast("int")


def seconds(n_seconds: int) -> Column:
    """Return a day-time interval of ``n_seconds`` seconds."""
    return make_dt_interval(secs=lit(n_seconds))


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a ``TIMESTAMP_NTZ`` down to a multiple of ``minutes`` within the hour.

    ``date_trunc`` would convert via the session time zone and shift times around DST transitions.
    """
    remainder = make_dt_interval(
        mins=minute(timestamp) % minutes, secs=date_part(lit("SECOND"), timestamp)
    )
    return timestamp - remainder

"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(instant: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``instant``, from the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    hour = timedelta(hours=1)
    return F.timestamp_micros(period_number(instant, hour) * to_micros(hour))


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(period_number(instant, timedelta(days=1)).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return month_start(utc_date(instant))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time.min, timezone.utc))


def format_day_first(day: Column) -> Column:
    """Format a date in the day-first accounting format, such as ``31/12/2024``."""
    return F.date_format(day, "dd/MM/yyyy")

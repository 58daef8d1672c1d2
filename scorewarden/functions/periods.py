"""Derive UTC calendar periods from a timestamp column, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROS_PER_HOUR = 3_600_000_000


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(to_utc_date(timestamp_col), "month")


def quarter_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's quarter."""
    return F.trunc(to_utc_date(timestamp_col), "quarter")


def half_start(timestamp_col: str) -> Column:
    """Return the first day of the timestamp's half-year: 1 January or 1 July."""
    utc_date = to_utc_date(timestamp_col)
    return F.add_months(
        F.trunc(utc_date, "year"), F.when(F.month(utc_date) > 6, 6).otherwise(0)
    )


def is_late_arrival(
    event_time_col: str, received_time_col: str, hours: int = 24
) -> Column:
    """Check whether a row was received more than ``hours`` after its event time."""
    return (
        F.unix_micros(received_time_col) - F.unix_micros(event_time_col)
        > hours * _MICROS_PER_HOUR
    )

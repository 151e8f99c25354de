"""UTC days and hours of timestamps, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.columns import as_column

HOUR_MICROS = 3_600_000_000


def utc_day(time) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(time)) / F.lit(24 * HOUR_MICROS)).cast("int"))


def utc_hour_number(time) -> Column:
    """Full UTC hours from 1970 to a timestamp."""
    return F.floor(F.unix_micros(as_column(time)) / F.lit(HOUR_MICROS))


def hour_start(number) -> Column:
    """The timestamp at which an hour counted by ``utc_hour_number`` begins."""
    return F.timestamp_micros(as_column(number) * F.lit(HOUR_MICROS))

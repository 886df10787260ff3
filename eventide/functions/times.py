"""UTC calendar fields of epoch times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_S = 86_400


def utc_date(epoch_s: Column) -> Column:
    """The UTC date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_s / DAY_S).cast("int"))


def utc_hour(epoch_s: Column) -> Column:
    """The UTC hour (0-23) of an epoch-seconds value."""
    return F.floor(F.pmod(epoch_s, F.lit(DAY_S)) / 3600).cast("int")

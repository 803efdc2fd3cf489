"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session zone."""
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(_DAY_MICROS)) / F.lit(_HOUR_MICROS)).cast("int")

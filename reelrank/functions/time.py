"""Calendar expressions; all independent of the session time zone (UTC by definition)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts_seconds: Column) -> Column:
    """Epoch seconds to the integer ``yyyyMM`` of their UTC calendar month."""
    day = F.date_from_unix_date(F.floor(ts_seconds / F.lit(86400)).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def epoch_ms_to_seconds(ts_ms: Column) -> Column:
    """Epoch milliseconds to epoch seconds, rounded down."""
    return F.floor(ts_ms / F.lit(1000)).cast("long")

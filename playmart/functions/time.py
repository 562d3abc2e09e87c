"""Time expressions over epoch-millisecond event times.

Event times are UTC epoch milliseconds.  The warehouse stores the second in
which a play started as a zone-less ``TIMESTAMP_NTZ`` built by adding whole
seconds to the epoch, so results never depend on the session time zone and
milliseconds never create extra rows.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts_ms: Column | str) -> Column:
    """Whole seconds since the epoch, rounded down (exact integer arithmetic)."""
    ts = _col(ts_ms)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("long")


def epoch_ms_to_timestamp(ts_ms: Column | str) -> Column:
    """Epoch milliseconds to the zone-less second they fall in."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), floor_seconds(ts_ms))


def epoch_ms_to_date(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return epoch_ms_to_timestamp(ts_ms).cast("date")


def day_of_week(t: Column | str) -> Column:
    """Day of week numbered Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def weekday_flag(t: Column | str) -> Column:
    """False on Sunday, true on every other day (Saturday included)."""
    return F.dayofweek(_col(t)) != F.lit(1)


def time_parts(t: Column | str) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday flag."""
    c = _col(t)
    return [
        F.hour(c).cast("int").alias("hour"),
        F.dayofmonth(c).cast("int").alias("day"),
        F.weekofyear(c).cast("int").alias("week"),
        F.month(c).cast("int").alias("month"),
        F.year(c).cast("int").alias("year"),
        weekday_flag(c).alias("weekday"),
    ]

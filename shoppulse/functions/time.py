"""Local dates and hours in a fixed UTC offset, and micro-batch cuts.

Everything is integer arithmetic on epoch values, so results do not depend on the
session time zone and stay exact for any instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoppulse.config import BATCH_SECONDS, LOCAL_UTC_OFFSET_HOURS

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
US_PER_MS = 1_000


# Instants beyond about +-5.8 million years have no calendar date here (NULL instead).
_MAX_DAYS = 2_000_000_000


def _day_of(ms: Column) -> Column:
    days = (ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.when(F.abs(days) < F.lit(_MAX_DAYS), days.cast("int"))


def _local_ms(ms: Column, offset_hours: int) -> Column:
    # try_add: an instant at the very end of the long range gives NULL, not an overflow error.
    return F.try_add(ms, F.lit(offset_hours * MS_PER_HOUR))


def epoch_ms_local_date(ms: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """'yyyy-MM-dd' of an epoch-millisecond instant in UTC+offset."""
    days = _day_of(_local_ms(ms, offset_hours))
    return F.when(days.isNotNull(), F.date_from_unix_date(days).cast("string"))


def epoch_ms_local_hour(ms: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Two-digit hour '00'..'23' of an epoch-millisecond instant in UTC+offset."""
    local = _local_ms(ms, offset_hours)
    hour = (F.pmod(local, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP, rounded down."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(US_PER_MS))) / F.lit(US_PER_MS)).cast("bigint")


def timestamp_local_date(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    return epoch_ms_local_date(timestamp_ms(ts), offset_hours)


def timestamp_local_hour(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    return epoch_ms_local_hour(timestamp_ms(ts), offset_hours)


def batch_id(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    us = F.unix_micros(ts)
    width = seconds * 1_000_000
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("bigint")


def batch_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts``, as a TIMESTAMP."""
    return F.timestamp_seconds(batch_id(ts, seconds) * F.lit(seconds))


def batch_id_start(batch: Column, seconds: int = BATCH_SECONDS) -> Column:
    return F.timestamp_seconds(batch * F.lit(seconds))


WALL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def wall_time_is_valid(text: Column) -> Column:
    """True for a real calendar time written exactly as 'yyyy-MM-dd HH:mm:ss'."""
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(text.rlike(WALL_TIME_TEXT) & parsed.isNotNull(), F.lit(False))


def wall_time_epoch_us(text: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Epoch microseconds of a valid 'yyyy-MM-dd HH:mm:ss' wall time read in UTC+offset."""
    days = F.unix_date(F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")).cast("bigint")
    secs = (
        F.substring(text, 12, 2).cast("bigint") * 3600
        + F.substring(text, 15, 2).cast("bigint") * 60
        + F.substring(text, 18, 2).cast("bigint")
    )
    return (days * 86_400 + secs - offset_hours * 3600) * 1_000_000


def lateness_bucket(delay_us: Column) -> Column:
    """'ahead', 'under_1m', 'under_1h', 'under_1d' or 'over_1d' for a delay in microseconds."""
    return (
        F.when(delay_us < 0, F.lit("ahead"))
        .when(delay_us < 60_000 * US_PER_MS, F.lit("under_1m"))
        .when(delay_us < 3_600_000 * US_PER_MS, F.lit("under_1h"))
        .when(delay_us < 86_400_000 * US_PER_MS, F.lit("under_1d"))
        .otherwise(F.lit("over_1d"))
    )

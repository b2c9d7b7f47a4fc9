"""Derived keys and labels: meter type, time buckets and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MILLIS_PER_HOUR = 3_600_000

# Bucket lengths, in milliseconds, of the five bucket keys.
BUCKET_MILLIS = {
    "second_key": 1_000,
    "s15_key": 15_000,
    "s30_key": 30_000,
    "minute_key": 60_000,
    "hour_key": 3_600_000,
}


def meter_type(meter_id: Column) -> Column:
    """Text of the meter id before its first ``$``; the whole id if it has none."""
    return F.substring_index(meter_id, "$", 1)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since the epoch; microseconds are dropped."""
    return F.unix_millis(ts)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division that stays correct before 1970."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def bucket_key(ts: Column, millis: int) -> Column:
    """``t_<n>`` where n counts whole buckets of ``millis`` since the epoch."""
    return F.concat(F.lit("t_"), floor_div(epoch_millis(ts), millis).cast("string"))


def bucket_start(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    size = int(round(seconds * MICROS_PER_SECOND))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def window_end(ts: Column, seconds: float) -> Column:
    """End of the epoch-aligned tumbling window ``[start, end)`` holding ``ts``."""
    size = int(round(seconds * MICROS_PER_SECOND))
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)) + F.lit(size))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def hour_ending_label(ts: Column) -> Column:
    """Hour-ending label ``yyyy-MM-dd HH:mm``: the hour's start plus one hour."""
    return F.date_format(hour_start(ts) + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:mm")


def meter_hour_key(meter_id: Column, ts: Column) -> Column:
    """``<meter_id>:<whole hours since the epoch of the hour start>``."""
    return F.concat(meter_id, F.lit(":"), floor_div(epoch_millis(ts), MILLIS_PER_HOUR).cast("string"))


def minute_key(minute_start: Column, bucket_millis: int = 60_000) -> Column:
    """``t_<floor(epoch millis / bucket_millis)>`` of a bucket start."""
    return F.concat(F.lit("t_"), floor_div(epoch_millis(minute_start), bucket_millis).cast("string"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is UTC)."""
    return F.to_date(ts)

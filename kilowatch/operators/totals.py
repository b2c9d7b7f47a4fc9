"""Running totals, per-batch aggregates and the usage changelog.

On a static table each running total is a plain aggregate over all readings;
on a stream the same functions run as stateful aggregations in update mode.
Sums are exact (DECIMAL) and unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.keys import bucket_start, hour_ending_label, hour_start, meter_hour_key, minute_key
from kilowatch.functions.sums import as_double, exact_sum, remainder, total
from kilowatch.operators.running import running_sum


def total_usage(readings: DataFrame) -> DataFrame:
    """One row: the exact total usage (0.0 with no readings) and the reading count."""
    return readings.agg(
        F.coalesce(total(F.col("usage_kwh")), F.lit(0.0)).alias("total_usage_kwh"),
        F.count(F.lit(1)).alias("readings"),
    )


def city_usage(readings: DataFrame) -> DataFrame:
    """Exact usage per city exactly as written (case and spaces matter)."""
    return readings.groupBy("city").agg(total(F.col("usage_kwh")).alias("usage_kwh"))


def meter_hour_usage(readings: DataFrame) -> DataFrame:
    """Usage per meter and UTC hour, keyed as hourly lookups expect."""
    return (
        readings.withColumn("hour_start", hour_start(F.col("ts")))
        .groupBy("meter_id", "hour_start")
        .agg(total(F.col("usage_kwh")).alias("usage_kwh"), F.count(F.lit(1)).alias("readings"))
        .select(
            "meter_id",
            "hour_start",
            meter_hour_key(F.col("meter_id"), F.col("hour_start")).alias("meter_hour_key"),
            hour_ending_label(F.col("hour_start")).alias("hour_ending"),
            "usage_kwh",
            "readings",
        )
    )


def minute_usage(readings: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Usage of all meters per epoch-aligned bucket (one minute by default)."""
    return (
        readings.withColumn("minute_start", bucket_start(F.col("ts"), bucket_seconds))
        .groupBy("minute_start")
        .agg(total(F.col("usage_kwh")).alias("usage_kwh"), F.count(F.lit(1)).alias("readings"))
        .select(
            "minute_start",
            minute_key(F.col("minute_start"), 60_000).alias("minute_key"),
            "usage_kwh",
            "readings",
        )
    )


def running_max_voltage(readings: DataFrame) -> DataFrame:
    """Highest maximum voltage seen; null with no readings."""
    return readings.agg(F.max("max_voltage").alias("max_voltage"))


def running_min_voltage(readings: DataFrame) -> DataFrame:
    """Lowest minimum voltage seen; null with no readings."""
    return readings.agg(F.min("min_voltage").alias("min_voltage"))


def arrival_batch(readings: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Add ``batch_start``: the arrival batch, a whole bucket of arrival time."""
    return readings.withColumn("batch_start", bucket_start(F.col("arrival_ts"), batch_seconds))


def batch_meter_hour_usage(readings: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Usage per arrival batch, meter and hour-ending label, without carry-over."""
    return (
        arrival_batch(readings, batch_seconds)
        .withColumn("hour_ending", hour_ending_label(F.col("ts")))
        .groupBy("batch_start", "meter_id", "hour_ending")
        .agg(total(F.col("usage_kwh")).alias("usage_kwh"), F.count(F.lit(1)).alias("readings"))
    )


def batch_voltage_extremes(readings: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Highest maximum and lowest minimum voltage per arrival batch."""
    return (
        arrival_batch(readings, batch_seconds)
        .groupBy("batch_start")
        .agg(F.max("max_voltage").alias("max_voltage"), F.min("min_voltage").alias("min_voltage"))
    )


def reading_count(readings: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Readings per arrival batch, whatever their values."""
    return arrival_batch(readings, batch_seconds).groupBy("batch_start").agg(F.count(F.lit(1)).alias("readings"))


def usage_changelog(readings: DataFrame, key: str = "city", batch_seconds: int = 60) -> DataFrame:
    """After each arrival batch, the new running total of every key it touched.

    Batch totals per key are aggregated first; the running total over batches
    is a two-level prefix sum, so neither a hot key nor a long history is
    held in one task.
    """
    per_batch = (
        arrival_batch(readings, batch_seconds)
        .groupBy("batch_start", key)
        .agg(exact_sum(F.col("usage_kwh")).alias("batch_kwh"), F.sum(remainder(F.col("usage_kwh"))).alias("batch_rest"))
    )
    return running_sum(
        per_batch, [key], "batch_start", {"total": "batch_kwh", "rest": "batch_rest"}, F.to_date("batch_start")
    ).select("batch_start", key, (as_double(F.col("total")) + F.col("rest")).alias("total_kwh"))


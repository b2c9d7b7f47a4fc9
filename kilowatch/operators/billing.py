"""Energy for billing: half hours with estimates for lost readings, and an hourly history without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.keys import bucket_start
from kilowatch.functions.sums import total

HALF_HOUR_SECONDS = 1800
HOUR_SECONDS = 3600
HOURS_PER_WEEK = 168


def latest_versions(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Each meter's reading of each time once: the given columns of the copy that arrived last, as in the keyed store."""
    winner = F.max_by(F.struct(*columns), F.struct("arrival_ts", "partition_id", "offset_no"))
    return readings.groupBy("meter_id", "ts").agg(winner.alias("_w")).select("meter_id", "ts", *[F.col(f"_w.{c}").alias(c) for c in columns])


def half_hourly_settlement(readings: DataFrame, interval_seconds: int = 15, fewest: int = 60) -> DataFrame:
    """Energy per meter and half hour, lost readings estimated from the half hour's own mean.

    A complete half hour has one reading per ``interval_seconds``. With fewer than ``fewest`` readings nothing is
    estimated or settled. Retries of a reading count once.
    """
    expected = HALF_HOUR_SECONDS // interval_seconds
    halves = (
        latest_versions(readings, ["usage_kwh"])
        .withColumn("half_hour_start", bucket_start(F.col("ts"), HALF_HOUR_SECONDS))
        .groupBy("meter_id", "half_hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), total(F.col("usage_kwh")).alias("measured_kwh"))
    )
    missing = F.greatest(F.lit(expected) - F.col("readings"), F.lit(0)).cast("long")
    estimated = F.when(F.col("readings") >= fewest, F.col("missing") * F.col("measured_kwh") / F.col("readings"))
    return halves.withColumn("missing", missing).withColumn("estimated_kwh", estimated).select(
        "meter_id", "half_hour_start", "readings", "missing", "measured_kwh", "estimated_kwh",
        (F.col("measured_kwh") + F.col("estimated_kwh")).alias("settled_kwh"),
    )


def complete_usage_history(history: DataFrame, start: str, end: str) -> DataFrame:
    """One row per meter and hour of ``[start, end)``: the delivered value, or the meter's mean at that hour of the week.

    Empty hours are added to the delivered ones and both are grouped by meter and hour of the week, so one shuffle
    serves for removing repeated rows and for the means, and a group holds one value per week.
    """
    first, last = (F.lit(t).cast("timestamp") for t in (start, end))
    inside = history.where((F.col("hour_start") >= first) & (F.col("hour_start") < last)).select("meter_id", "hour_start", "usage_kwh")
    hours = F.sequence(first, last - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    empty = inside.select("meter_id").distinct().select("meter_id", F.explode(hours).alias("hour_start"), F.lit(None).cast("double").alias("usage_kwh"))
    hour_of_week = F.expr(f"unix_seconds(hour_start) div {HOUR_SECONDS} % {HOURS_PER_WEEK}")
    every = inside.unionByName(empty).withColumn("_slot", hour_of_week).repartition("meter_id", "_slot")
    once = every.groupBy("meter_id", "_slot", "hour_start").agg(F.max("usage_kwh").alias("_delivered"))
    mean = F.avg("_delivered").over(Window.partitionBy("meter_id", "_slot"))
    return once.withColumn("_mean", mean).select(
        "meter_id", "hour_start", F.coalesce("_delivered", "_mean").alias("usage_kwh"), F.col("_delivered").isNotNull().alias("delivered")
    )

"""Batch queries: running totals, per-batch aggregates and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.sums import as_double, exact, remainder
from kilowatch.operators import lookups, totals
from kilowatch.operators import windows as W
from kilowatch.operators.running import running_sum
from kilowatch.plans.common import load_readings
from kilowatch.session import new_work_dir, use_utc
from kilowatch.sources.tables import read_lookup_requests


def total_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total energy and reading count over all readings."""
    return totals.total_usage(load_readings(spark, base_dir, ["usage_kwh"]))


def city_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per city as written."""
    return totals.city_usage(load_readings(spark, base_dir, ["city", "usage_kwh"]))


def meter_hour_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per meter and UTC hour with lookup keys."""
    return totals.meter_hour_usage(load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh"]))


def minute_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy of all meters per minute."""
    return totals.minute_usage(load_readings(spark, base_dir, ["ts", "usage_kwh"]))


def running_max_voltage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest maximum voltage."""
    return totals.running_max_voltage(load_readings(spark, base_dir, ["max_voltage"]))


def running_min_voltage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest minimum voltage."""
    return totals.running_min_voltage(load_readings(spark, base_dir, ["min_voltage"]))


def batch_meter_hour_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per arrival minute, meter and hour-ending label."""
    return totals.batch_meter_hour_usage(load_readings(spark, base_dir, ["arrival_ts", "meter_id", "ts", "usage_kwh"]))


def batch_voltage_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voltage extremes per arrival minute."""
    return totals.batch_voltage_extremes(load_readings(spark, base_dir, ["arrival_ts", "max_voltage", "min_voltage"]))


def reading_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per arrival minute."""
    return totals.reading_count(load_readings(spark, base_dir, ["arrival_ts"]))


def changelog_job(readings: DataFrame, location: str) -> None:
    """Store the per-batch city changelog, one partition per batch date.

    Each run rewrites exactly the dates it computes (dynamic partition
    overwrite), so replaying batches leaves the stored changelog unchanged.
    """
    rows = totals.usage_changelog(readings).withColumn("batch_date", F.to_date("batch_start"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(
        f"{location.rstrip('/')}/usage_changelog"
    )


def usage_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """New running total of each city touched by each arrival minute, stored and read back."""
    use_utc(spark)
    location = new_work_dir(spark, "changelog")
    changelog_job(load_readings(spark, base_dir, ["arrival_ts", "city", "usage_kwh"]), location)
    return spark.read.parquet(f"{location}/usage_changelog").select("batch_start", "city", "total_kwh")


def cumulative_window_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-city total of the rounded 15-second window values."""
    readings = load_readings(spark, base_dir, ["ts", "city", "usage_kwh"])
    usage = F.col("usage_kwh")
    windows = W.window_city_consumption(readings).withColumns({"_v": exact(usage), "_r": remainder(usage)})
    return running_sum(windows, ["city"], "window_end", {"_c": "_v", "_rest": "_r"}, F.to_date("window_end")).select(
        "window_end", "city", usage.alias("window_kwh"), (as_double(F.col("_c")) + F.col("_rest")).alias("cumulative_kwh")
    )


def lookup_total_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to total-usage requests."""
    readings = load_readings(spark, base_dir, ["usage_kwh"])
    return lookups.answer_total_usage(read_lookup_requests(spark, base_dir), readings)


def lookup_city_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to city-usage requests."""
    readings = load_readings(spark, base_dir, ["city", "usage_kwh"])
    return lookups.answer_city_usage(read_lookup_requests(spark, base_dir), readings)


def lookup_meter_hour_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to customer-hourly-usage requests."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh"])
    return lookups.answer_meter_hour_usage(read_lookup_requests(spark, base_dir), readings)


def lookup_minute_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answers to minute-total-usage requests."""
    readings = load_readings(spark, base_dir, ["ts", "usage_kwh"])
    return lookups.answer_minute_usage(read_lookup_requests(spark, base_dir), readings)

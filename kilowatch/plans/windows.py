"""Batch queries: 15-second consumption and voltage, and window reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators import windows as W
from kilowatch.plans.common import load_readings


def window_city_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per city in each 15-second event-time window."""
    return W.window_city_consumption(load_readings(spark, base_dir, ["ts", "city", "usage_kwh"]))


def window_national_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city and national energy in each 15-second window."""
    return W.window_national_consumption(load_readings(spark, base_dir, ["ts", "city", "usage_kwh"]))


def window_city_voltage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Voltage range per city in each 15-second window."""
    return W.window_city_voltage(load_readings(spark, base_dir, ["ts", "city", "min_voltage", "max_voltage"]))


def window_national_voltage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city and national voltage range in each 15-second window."""
    return W.window_national_voltage(load_readings(spark, base_dir, ["ts", "city", "min_voltage", "max_voltage"]))


def window_total_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded energy of all meters per one-second window."""
    return W.window_total_usage(load_readings(spark, base_dir, ["ts", "usage_kwh"]), seconds=1)


def arrival_window_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city and national energy in 15-second windows of arrival time."""
    readings = load_readings(spark, base_dir, ["arrival_ts", "city", "usage_kwh"])
    return W.window_national_consumption(readings, time_col="arrival_ts")


def window_reading_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and distinct meters per city and 15-second window."""
    return W.window_reading_count(load_readings(spark, base_dir, ["ts", "city", "meter_id"]))


def distinct_meters_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct meters per city and 15-minute window."""
    return W.distinct_meters_per_window(load_readings(spark, base_dir, ["ts", "city", "meter_id"]), seconds=900)


def sliding_window_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per city in one-minute windows sliding every 15 seconds."""
    return W.sliding_window_consumption(load_readings(spark, base_dir, ["ts", "city", "usage_kwh"]), 60, 15)


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings that arrived after their window closed, with 30 s lateness allowed."""
    readings = load_readings(spark, base_dir, ["partition_id", "offset_no", "meter_id", "city", "ts", "arrival_ts"])
    return W.late_readings(readings, lateness_seconds=30)


def city_share_of_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city's share of national consumption per 15-second window."""
    readings = load_readings(spark, base_dir, ["ts", "city", "usage_kwh"])
    return W.city_share_of_national(W.window_national_consumption(readings))


def peak_window_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and day, the 15-second window with the most energy."""
    readings = load_readings(spark, base_dir, ["ts", "city", "usage_kwh"])
    return W.peak_window_per_city(W.window_city_consumption(readings))

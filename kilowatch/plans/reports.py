"""Batch queries: meter behaviour, registry checks and operational reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators import activity, audit, billing, outages, registry, reports
from kilowatch.operators.parse import distinct_records
from kilowatch.plans.common import load_messages, load_readings
from kilowatch.plans.tables import archive_job, read_archive
from kilowatch.session import new_work_dir, use_utc
from kilowatch.sources.tables import read_registry, read_report_areas, read_substations, read_table

CURRENT_COLUMNS = ["meter_id", "updated_at", "meter_type", "substation_id", "city", "status", "installed_on", "firmware", "versions"]
INTERVAL_COLUMNS = [
    "meter_id", "valid_from", "valid_to", "is_current", "meter_type", "substation_id", "city", "status", "installed_on", "firmware",
]


def _fresh_location(spark: SparkSession, name: str) -> str:
    use_utc(spark)
    return new_work_dir(spark, name)


def meter_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting sessions per meter, split by five-minute silences."""
    return activity.meter_sessions(load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh"]), gap_seconds=300)


def meter_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reporting gaps longer than 60 seconds per meter."""
    return activity.meter_reporting_gaps(load_readings(spark, base_dir, ["meter_id", "ts"]), threshold_seconds=60)


def clock_skew_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meters stamping readings more than 5 seconds after their arrival."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "arrival_ts"])
    return activity.clock_skew_meters(readings, tolerance_seconds=5)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings received more than once for the same meter and time."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh", "arrival_ts"])
    return activity.producer_retry_duplicates(readings)


def reading_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery delay percentiles per city and hour."""
    return activity.reading_delay_quantiles(load_readings(spark, base_dir, ["city", "ts", "arrival_ts"]))


def heavy_hitter_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message keys holding at least 1% of keyed records."""
    records = distinct_records(load_messages(spark, base_dir).select("partition_id", "offset_no", "meter_key"))
    return activity.heavy_hitter_meters(records, share=0.01)


def daily_meter_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy and readings per meter and UTC day."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh", "powercut_duration"])
    return reports.daily_meter_usage(readings)


def meter_type_hourly_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly energy per city and meter type."""
    readings = load_readings(spark, base_dir, ["ts", "city", "meter_type", "usage_kwh", "meter_id"])
    return reports.meter_type_hourly_usage(readings)


def substation_window_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy, load and utilization per substation in 15-minute windows."""
    readings = load_readings(spark, base_dir, ["substation_id", "ts", "usage_kwh"])
    return reports.substation_window_load(readings, read_substations(spark, base_dir))


def top_meters_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest-usage meters per city."""
    return reports.top_meters_by_city(load_readings(spark, base_dir, ["city", "meter_id", "usage_kwh"]), top_n=10)


def hour_over_hour_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly city energy against the previous hour."""
    return reports.hour_over_hour_change(load_readings(spark, base_dir, ["city", "ts", "usage_kwh"]))


def voltage_excursions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings outside the 216.2 V to 253.0 V band."""
    readings = load_readings(spark, base_dir, ["partition_id", "offset_no", "meter_id", "substation_id", "city", "ts", "min_voltage", "max_voltage", "powercut_duration"])
    return reports.voltage_excursions(readings)


def powercut_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Powercuts per substation and day."""
    readings = load_readings(spark, base_dir, ["substation_id", "ts", "meter_id", "powercut_duration", "min_voltage"])
    return reports.powercut_summary(readings, read_substations(spark, base_dir))


def national_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One national summary row per day."""
    readings = load_readings(spark, base_dir, ["ts", "arrival_ts", "usage_kwh", "meter_id", "city", "max_voltage", "min_voltage", "powercut_duration"])
    return reports.national_daily_summary(readings)


def city_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """City spellings seen in readings and their report areas."""
    return reports.city_spelling_variants(load_readings(spark, base_dir, ["city"]), read_report_areas(spark, base_dir))


def meter_daily_usage_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles of meter-day energy per day, city and meter type."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "partition_id", "offset_no", "city", "usage_kwh", "meter_type"])
    return reports.meter_daily_usage_quantiles(readings)


def current_meter_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every registered meter, merged into a stored table."""
    location = _fresh_location(spark, "registry")
    registry.merge_registry_tables(spark, read_registry(spark, base_dir), location)
    return registry.read_registry_table(spark, location, "current_registry").select(*CURRENT_COLUMNS)


def registry_validity_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of registry versions, merged into a stored table."""
    location = _fresh_location(spark, "registry")
    registry.merge_registry_tables(spark, read_registry(spark, base_dir), location)
    return registry.read_registry_table(spark, location, "registry_intervals").select(*INTERVAL_COLUMNS)


def registry_city_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings naming another city than the registry version valid then."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "city"])
    return registry.registry_city_mismatch(readings, read_registry(spark, base_dir))


def unregistered_meter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of meters missing from the registry, per meter."""
    readings = load_readings(spark, base_dir, ["meter_id", "ts", "usage_kwh"])
    return registry.unregistered_meter_readings(readings, read_registry(spark, base_dir))


def silent_meters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active registered meters without any accepted reading."""
    return registry.silent_meters(load_readings(spark, base_dir, ["meter_id"]), read_registry(spark, base_dir))


def substation_voltage_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of out-of-band readings and worst sag per substation and day."""
    columns = ["substation_id", "ts", "meter_id", "min_voltage", "max_voltage"]
    return reports.substation_voltage_quality(load_readings(spark, base_dir, columns))


RECORD_ORDER = ["meter_id", "ts", "arrival_ts", "partition_id", "offset_no"]


def half_hourly_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed energy per meter and half hour, with lost readings estimated."""
    return billing.half_hourly_settlement(load_readings(spark, base_dir, [*RECORD_ORDER, "usage_kwh"]))


def complete_usage_history(spark: SparkSession, base_dir: str, start: str = "2026-02-02", end: str = "2026-03-02") -> DataFrame:
    """Hourly usage of every meter without gaps, estimates marked."""
    use_utc(spark)
    return billing.complete_usage_history(read_table(spark, base_dir, "usage_history"), start, end)


def substation_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages per substation, put together from its meters' powercuts."""
    readings = load_readings(spark, base_dir, [*RECORD_ORDER, "substation_id", "powercut_duration", "min_voltage"])
    return outages.substation_outages(readings, read_substations(spark, base_dir), gap_seconds=60)


def delivery_audit(spark: SparkSession, base_dir: str, archive_location: str | None = None) -> DataFrame:
    """Delivered, archived, rejected and lost records per topic partition; fills an archive first if none is named."""
    messages = load_messages(spark, base_dir)
    if archive_location is None:
        archive_location = _fresh_location(spark, "audit")
        archive_job(spark, load_readings(spark, base_dir), archive_location)
    return audit.delivery_audit(messages, read_archive(spark, archive_location))

"""Batch queries on the raw topic dump: decoding, validation and feed health.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.keys import BUCKET_MILLIS, bucket_key, hour_ending_label, meter_hour_key
from kilowatch.operators import parse
from kilowatch.plans.common import load_messages, load_readings
from kilowatch.session import new_work_dir, use_utc
from kilowatch.sources import storage


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings of every well-formed record."""
    return load_readings(spark, base_dir)


QUARANTINE_SCHEMA = "partition_id int, offset_no bigint, arrival_ts timestamp, payload string, reason string, arrival_date date"


def quarantine_job(spark: SparkSession, messages: DataFrame, location: str) -> None:
    """Append rejected records not yet quarantined, partitioned by arrival date."""
    store_rejects(spark, parse.malformed_readings(messages), location)


def store_rejects(spark: SparkSession, rejects: DataFrame, location: str) -> None:
    """The same for records that are decoded already."""
    rows = rejects.withColumn("arrival_date", F.to_date("arrival_ts"))
    schema = spark.createDataFrame([], QUARANTINE_SCHEMA).schema
    storage.append_new(spark, rows, f"{location.rstrip('/')}/quarantine", schema, ["partition_id", "offset_no"], "arrival_date")


def malformed_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine rejected records with payload and reason; read the table back."""
    use_utc(spark)
    location = new_work_dir(spark, "quarantine")
    quarantine_job(spark, load_messages(spark, base_dir), location)
    return spark.read.parquet(f"{location}/quarantine").select("partition_id", "offset_no", "arrival_ts", "payload", "reason")


def strict_parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings, failing the job on the first malformed record."""
    return parse.strict_parse_readings(load_messages(spark, base_dir))


def clean_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight cleaned text fields of each long-enough record."""
    return parse.clean_fields(load_messages(spark, base_dir))


def ingest_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected counts per arrival hour and reason."""
    return parse.ingest_quality_report(load_messages(spark, base_dir))


def meter_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and meters per meter type."""
    return parse.meter_type_counts(load_readings(spark, base_dir, ["meter_type", "meter_id"]))


def time_bucket_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading tagged with its 1 s, 15 s, 30 s, minute and hour bucket keys."""
    readings = load_readings(spark, base_dir, ["partition_id", "offset_no", "ts"])
    keys = [bucket_key(F.col("ts"), millis).alias(name) for name, millis in BUCKET_MILLIS.items()]
    return readings.select("partition_id", "offset_no", "ts", *keys)


def meter_hour_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading tagged with its hour-ending label and meter-hour key."""
    readings = load_readings(spark, base_dir, ["partition_id", "offset_no", "meter_id", "ts"])
    return readings.select(
        "partition_id",
        "offset_no",
        "meter_id",
        "ts",
        hour_ending_label(F.col("ts")).alias("hour_ending"),
        meter_hour_key(F.col("meter_id"), F.col("ts")).alias("meter_hour_key"),
    )


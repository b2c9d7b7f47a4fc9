"""Readers for the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Reads select columns by name so Parquet pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.schema import MESSAGE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table by name."""
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the topic dump ``meter_messages`` with its fixed schema.

    Delivered copies of a record are still present; operators that need each
    record once remove them after narrowing the rows (see ``distinct_records``).
    """
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(base_dir, "meter_messages"))
    return df.select(*[F.col(f.name) for f in MESSAGE_SCHEMA.fields])


def read_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_registry")


def read_substations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "substations")


def read_report_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_areas")


def read_lookup_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lookup_requests")


def read_inspections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_inspections")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")

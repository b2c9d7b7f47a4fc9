"""Shared loading steps of the batch queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.parse import parse_readings
from kilowatch.schema import RECORD_KEY
from kilowatch.session import use_utc
from kilowatch.sources.tables import read_messages


def load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic dump. Records are decoded where they are read, whatever the input's size."""
    use_utc(spark)
    return read_messages(spark, base_dir)


def load_readings(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Typed, validated readings of ``meter_messages``, each record once.

    ``columns`` are those that the query uses (all by default). Removing copies
    shuffles the record key and every column named, so name no more than needed.
    """
    return parse_readings(load_messages(spark, base_dir), columns=columns)


def load_spread_readings(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """The same, with copies removed before decoding, so that all tasks share the decoding however few files there are.

    ``columns`` are decoded fields. Whole payloads are shuffled, which pays where the readings are aggregated right away.
    """
    records = load_messages(spark, base_dir).select(*RECORD_KEY, "payload")
    return parse_readings(records.repartition(*records.columns).distinct(), dedupe=False, columns=columns)

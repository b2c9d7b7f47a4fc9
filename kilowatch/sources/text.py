"""Messages delivered as plain text files, one payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kilowatch.operators.parse import parse_readings
from kilowatch.schema import READING_FIELDS
from kilowatch.streaming.sources import message_stream, text_messages

TEXT_READING_COLUMNS = READING_FIELDS + ["meter_type"]


def read_text_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in ``folder`` as a payload-only record."""
    return text_messages(spark.read.text(folder))


def text_readings(messages: DataFrame) -> DataFrame:
    """Readings of payload-only records. Lines carry no record key, so a
    repeated line is a repeated reading and nothing is de-duplicated."""
    return parse_readings(messages, dedupe=False, columns=TEXT_READING_COLUMNS)


def text_reading_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings of text files as they land in ``folder`` (a file stream)."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    return text_readings(message_stream(spark, folder, "text", options))

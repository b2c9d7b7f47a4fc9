"""Stored tables and streaming jobs: idempotent writes, backfill ranges, and
restarts that neither lose nor double anything."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from kilowatch.operators.parse import parse_readings
from kilowatch.plans.common import load_readings
from kilowatch.schema import MESSAGE_SCHEMA
from kilowatch.sources.tables import read_messages
from kilowatch.streaming import jobs, kept
from tests.rows import readings

AREAS = ["london", "birmingham", "manchester", "glasgow"]


def _split_dump(spark, sf001, folder, parts=4):
    """Write the dump as ``parts`` files, split on arrival time, to replay as a stream."""
    msgs = read_messages(spark, sf001)
    bounds = msgs.agg(F.min("arrival_ts").cast("long"), F.max("arrival_ts").cast("long")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    part = ((F.col("arrival_ts").cast("long") - bounds[0]) / step).cast("int")
    for i in range(parts):
        msgs.where(part == i).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}"))
    return [os.path.join(folder, f"batch-{i}") for i in range(parts)]


def test_message_schema_is_stable(spark, sf001):
    assert read_messages(spark, sf001).schema == MESSAGE_SCHEMA


def test_quarantine_and_changelog_tables_are_idempotent(spark, sf001, scratch):
    from kilowatch.plans.common import load_messages
    from kilowatch.plans.ingest import quarantine_job
    from kilowatch.plans.totals import changelog_job

    msgs = load_messages(spark, sf001)
    rs = load_readings(spark, sf001, ["arrival_ts", "city", "usage_kwh"])
    for _ in range(2):
        quarantine_job(spark, msgs, scratch)
        changelog_job(rs, scratch)
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.count() == quarantine.select("partition_id", "offset_no").distinct().count() > 0
    changelog = spark.read.parquet(f"{scratch}/usage_changelog")
    assert changelog.count() == changelog.select("batch_start", "city").distinct().count() > 0

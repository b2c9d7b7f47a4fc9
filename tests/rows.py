"""Small hand-built inputs for behaviour tests.

All meter ids, cities and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kilowatch.schema import MESSAGE_SCHEMA, READING_SCHEMA

SAMPLE = "2025-11-20 05:31:22.900|H$41|0.0625|ss7|Glasgow|237.0|229.5|1.25"
ARRIVAL = dt.datetime(2025, 11, 20, 5, 31, 24)


def messages(spark: SparkSession, payloads: list[str | None], arrival: dt.datetime = ARRIVAL) -> DataFrame:
    """One record per payload, in partition 0 at rising offsets."""
    rows = [(0, i, arrival, None, p, "meter-readings") for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Readings from (ts, meter_id, usage, city, max_v, min_v[, arrival]) tuples."""
    out = []
    for i, r in enumerate(rows):
        ts, meter, usage, city, vmax, vmin = r[:6]
        arrival = r[6] if len(r) > 6 else ts
        out.append((ts, meter, usage, "ss1", city, vmax, vmin, 0.0, meter.split("$")[0], 0, i, arrival))
    return spark.createDataFrame(out, READING_SCHEMA)


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)

"""Schemas and fixed names of the meter data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Input topic dump: one row per delivered record.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("meter_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("topic", T.StringType()),
    ]
)

# The eight payload fields, in wire order (max voltage comes before min).
READING_FIELDS = [
    "ts",
    "meter_id",
    "usage_kwh",
    "substation_id",
    "city",
    "max_voltage",
    "min_voltage",
    "powercut_duration",
]
TEXT_FIELDS = ["meter_id", "substation_id", "city"]
NUMBER_FIELDS = ["usage_kwh", "max_voltage", "min_voltage", "powercut_duration"]

# Columns of a parsed reading, as every downstream operator expects them.
READING_COLUMNS = READING_FIELDS + ["meter_type", "partition_id", "offset_no", "arrival_ts"]

READING_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("usage_kwh", T.DoubleType()),
        T.StructField("substation_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("max_voltage", T.DoubleType()),
        T.StructField("min_voltage", T.DoubleType()),
        T.StructField("powercut_duration", T.DoubleType()),
        T.StructField("meter_type", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# Identity of a delivered record: copies of a record share both values.
RECORD_KEY = ["partition_id", "offset_no"]

# Label of the national total row in long window results.
NATIONAL_AREA = "uk"

# Report areas used when no report_areas table is given (lower case, national last).
DEFAULT_AREAS = ["london", "birmingham", "manchester", "glasgow"]

# Rejection reasons, in the order the checks are applied.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_NUMBER = "bad_number"

# Window lengths of the reference job, in seconds.
CONSUMPTION_WINDOW_SECONDS = 15
TOTAL_USAGE_WINDOW_SECONDS = 1

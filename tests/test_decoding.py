"""Decoding and validation of single messages, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from pyspark.sql import functions as F

from kilowatch.functions.fields import clean_text
from kilowatch.operators.parse import clean_fields, malformed_readings, parse_readings, strict_parse_readings
from tests.rows import SAMPLE, messages


def _field(i: int, value: str) -> str:
    parts = SAMPLE.split("|")
    parts[i] = value
    return "|".join(parts)


def _parse_one(spark, payload):
    rows = parse_readings(messages(spark, [payload])).collect()
    bad = malformed_readings(messages(spark, [payload])).collect()
    return (rows[0] if rows else None), (bad[0].reason if bad else None)


def test_sample_message_decodes(spark):
    row, reason = _parse_one(spark, SAMPLE)
    assert reason is None
    assert row.ts == dt.datetime(2025, 11, 20, 5, 31, 22, 900000)
    assert (row.meter_id, row.usage_kwh, row.substation_id, row.city) == ("H$41", 0.0625, "ss7", "Glasgow")
    assert (row.max_voltage, row.min_voltage, row.powercut_duration, row.meter_type) == (237.0, 229.5, 1.25, "H")


@pytest.mark.parametrize(
    "payload, field, expected",
    [
        (_field(4, " \tLon\tdon\n \r"), "city", "London"),
        (SAMPLE + "|extra diagnostics", "city", "Glasgow"),
        (_field(4, ""), "city", ""),
        (_field(2, "1e-3"), "usage_kwh", 0.001),
        (_field(2, "1.5d"), "usage_kwh", 1.5),
        (_field(2, "-0.25F"), "usage_kwh", -0.25),
        (_field(1, "R$7$x"), "meter_type", "R"),
        (_field(1, "$"), "meter_type", ""),
        (_field(1, "LG10000004"), "meter_type", "LG10000004"),
        (_field(4, "Lon don\r"), "city", "Lon don"),
        (_field(4, "Lon\rdon"), "city", "Lon\rdon"),
        (_field(4, "London "), "city", "London "),
        (_field(0, "2025-1-9 8:4:2"), "ts", dt.datetime(2025, 1, 9, 8, 4, 2)),
        (_field(0, "2025-11-20 05:31:22.123456789"), "ts", dt.datetime(2025, 11, 20, 5, 31, 22, 123456)),
        (_field(0, "2024-02-29 00:00:00"), "ts", dt.datetime(2024, 2, 29)),
    ],
)
def test_accepted_edge_cases(spark, payload, field, expected):
    row, reason = _parse_one(spark, payload)
    assert reason is None
    assert getattr(row, field) == expected


@pytest.mark.parametrize(
    "payload, reason",
    [
        ("|".join(SAMPLE.split("|")[:7]), "too_few_fields"),
        ("", "too_few_fields"),
        (None, "too_few_fields"),
        ("PING 12", "too_few_fields"),
        (_field(2, ""), "bad_number"),
        (_field(2, "1,5"), "bad_number"),
        (_field(2, "n/a"), "bad_number"),
        (_field(2, "NaN"), "bad_number"),
        (_field(2, "Infinity"), "bad_number"),
        (_field(2, "1e400"), "bad_number"),
        (_field(7, "0x10"), "bad_number"),
        (_field(0, "2025-11-20"), "bad_timestamp"),
        (_field(0, "2025-11-20T05:31:22Z"), "bad_timestamp"),
        (_field(0, "2025-02-30 00:00:00"), "bad_timestamp"),
        (_field(0, "2015-02-29 00:00:00"), "bad_timestamp"),
        (_field(0, "2025-11-20 24:00:00"), "bad_timestamp"),
        (_field(0, "2025-11-20 05:31:60"), "bad_timestamp"),
        *[(_field(0, "2025-11-20 05:31:22" + end), "bad_timestamp") for end in ("\u0085", "\u2028", "\u2029")],
        (_field(0, "16-07-03 18:42:20"), "bad_timestamp"),
        # The timestamp is checked before the numbers.
        (_field(2, "x").replace("2025-11-20 05:31:22.900", "2025-13-01 00:00:00"), "bad_timestamp"),
    ],
)
def test_rejected_edge_cases(spark, payload, reason):
    row, got = _parse_one(spark, payload)
    assert row is None
    assert got == reason


def test_accepted_plus_rejected_equals_distinct_records(spark):
    payloads = [SAMPLE, _field(2, "NaN"), None, SAMPLE, _field(4, " x ")]
    df = messages(spark, payloads)
    # A delivered copy of record 0: same partition and offset, identical row.
    df = df.unionByName(df.where("offset_no = 0"))
    accepted = parse_readings(df).count()
    rejected = malformed_readings(df).count()
    assert (accepted, rejected) == (3, 2)


def test_strict_parse_fails_naming_the_payload(spark):
    bad = _field(2, "NaN")
    with pytest.raises(PySparkException, match="NaN"):
        strict_parse_readings(messages(spark, [SAMPLE, bad])).collect()
    with pytest.raises(PySparkException, match="null"):
        strict_parse_readings(messages(spark, [SAMPLE, None])).collect()


def test_strict_parse_passes_clean_input(spark):
    df = messages(spark, [SAMPLE, _field(4, "Leeds")])
    assert sorted(r.city for r in strict_parse_readings(df).collect()) == ["Glasgow", "Leeds"]


def test_cleaning_is_idempotent(spark):
    df = messages(spark, [_field(4, " \t a\tb \n"), _field(1, "\r x \r")])
    once = clean_fields(df)
    again = once.select("partition_id", "offset_no", *[clean_text(F.col(f"f{i}")).alias(f"f{i}") for i in range(1, 9)])
    assert sorted(once.collect()) == sorted(again.collect())
    assert {r.f5 for r in once.collect()} == {"ab", "Glasgow"}

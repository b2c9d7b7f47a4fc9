"""Reports on five readings made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from kilowatch.operators import activity, registry, totals, windows
from tests.rows import readings, t

DAY = dt.date(2025, 12, 1)


def at(time: str) -> dt.datetime:
    return t(f"2025-12-01 {time}")


# Time, meter, usage, city, highest and lowest voltage, arrival. The last row is a producer's second try.
ROWS = [
    (at("08:00:01"), "A$1", 1.0, "Leeds", 255.0, 240.0, at("08:00:03")),
    (at("08:00:10"), "A$1", 2.0, "Leeds", 245.0, 210.0, at("08:01:00")),
    (at("08:00:14"), "B$2", 1.0, "York", 250.0, 230.0, at("08:00:04")),
    (at("09:00:00"), "A$1", 6.0, "Leeds", 256.0, 200.0, at("09:00:02")),
    (at("09:00:00"), "A$1", 6.0, "Leeds", 240.0, 230.0, at("09:00:05")),
]


@pytest.fixture(scope="module")
def rows(spark):
    return readings(spark, ROWS)


@pytest.fixture(scope="module")
def meters(spark):
    versions = [
        ("A$1", t("2025-01-01 00:00:00"), "A", "ss1", "York", "active", None, "1"),
        ("A$1", at("08:30:00"), "A", "ss1", "leeds ", "active", None, "2"),
        ("C$3", at("08:00:00"), "C", "ss1", "York", "active", None, "1"),
        ("D$4", at("08:00:00"), "D", "ss1", "York", "retired", None, "1"),
    ]
    schema = "meter_id string, updated_at timestamp, meter_type string, substation_id string, city string, status string, installed_on date, firmware string"
    return spark.createDataFrame(versions, schema)


@pytest.fixture(scope="module")
def substations(spark):
    return spark.createDataFrame([("ss1", "Leeds", 32.0)], "substation_id string, city string, capacity_kva double")


def found(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_windows(rows):
    ends = at("08:00:02"), at("08:00:11"), at("08:00:15"), at("09:00:01")
    assert found(windows.window_total_usage(rows)) == {(ends[0], 1.0, 1), (ends[1], 2.0, 1), (ends[2], 1.0, 1), (ends[3], 12.0, 2)}
    assert found(windows.late_readings(rows, 30), "offset_no", "window_end", "delay_seconds") == {(1, at("08:00:15"), 50.0)}
    early, late = ("08:00:15", "08:00:30", "08:00:45", "08:01:00"), ("09:00:15", "09:00:30", "09:00:45", "09:01:00")
    assert found(windows.sliding_window_consumption(rows, 60, 15)) == (
        {(at(e), "Leeds", 3.0, 2) for e in early} | {(at(e), "York", 1.0, 1) for e in early} | {(at(e), "Leeds", 12.0, 2) for e in late}
    )
    shares = windows.city_share_of_national(windows.window_national_consumption(rows))
    assert found(shares, "window_end", "city", "share") == {
        (at("08:00:15"), "Leeds", 0.75), (at("08:00:15"), "York", 0.25), (at("09:00:15"), "Leeds", 1.0),
    }
    assert found(windows.peak_window_per_city(windows.window_city_consumption(rows))) == {
        ("Leeds", DAY, at("09:00:15"), 12.0, 2), ("York", DAY, at("08:00:15"), 1.0, 1),
    }


def test_arrival_batches(rows):
    first, second, third = at("08:00:00"), at("08:01:00"), at("09:00:00")
    assert found(totals.usage_changelog(rows)) == {(first, "Leeds", 1.0), (second, "Leeds", 3.0), (third, "Leeds", 15.0), (first, "York", 1.0)}
    assert found(totals.batch_meter_hour_usage(rows)) == {
        (first, "A$1", "2025-12-01 09:00", 1.0, 1), (second, "A$1", "2025-12-01 09:00", 2.0, 1),
        (first, "B$2", "2025-12-01 09:00", 1.0, 1), (third, "A$1", "2025-12-01 10:00", 12.0, 2),
    }
    assert found(totals.batch_voltage_extremes(rows)) == {(first, 255.0, 230.0), (second, 245.0, 210.0), (third, 256.0, 200.0)}


def test_meter_behaviour(rows):
    assert found(activity.clock_skew_meters(rows, 5)) == {("B$2", 1, 1, 10.0)}
    assert found(activity.producer_retry_duplicates(rows)) == {("A$1", at("09:00:00"), 2, 1, at("09:00:02"), at("09:00:05"))}


def test_registry_checks(spark, rows, meters):
    assert found(registry.silent_meters(rows, meters), "meter_id") == {("C$3",)}
    once = at("08:00:14")
    assert found(registry.unregistered_meter_readings(rows, meters)) == {("B$2", 1, 1.0, once, once)}
    assert found(registry.registry_city_mismatch(rows, meters)) == {("A$1", "Leeds", "York", 2)}
    odd = readings(spark, [(t("2126-01-01 00:00:00"), "A$1", 1.0, "Hull", 240.0, 230.0), (t("2024-12-31 00:00:00"), "A$1", 1.0, "Hull", 240.0, 230.0)])
    assert found(registry.registry_city_mismatch(odd, meters)) == {("A$1", "Hull", "leeds ", 1)}

"""Window, running-total and lookup semantics on the sample rows and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kilowatch.functions.keys import BUCKET_MILLIS, bucket_key, hour_ending_label, meter_hour_key
from kilowatch.operators import totals, windows
from kilowatch.operators.wide import consumption_rows, voltage_rows
from tests.rows import readings, t

# Made up for the tests: three meters in two cities, two of them within one 15-second window.
ROWS = [
    (t("2025-11-20 05:00:07.250"), "H$41", 0.125, "Glasgow", 238.5, 231.25),
    (t("2025-11-20 05:10:58.400"), "K$9", 0.4, "London", 251.0, 244.75),
    (t("2025-11-20 05:10:59"), "J$2", 0.01, "London", 252.25, 243.0),
    (t("2025-11-20 05:31:22.900"), "H$41", 0.0625, "Glasgow", 237.0, 229.5),
    (t("2025-11-20 06:00:00"), "K$9", 0.05, "London", 249.5, 246.0),
]


def test_bucket_keys_of_sample(spark):
    df = readings(spark, ROWS).select(*[bucket_key(F.col("ts"), m).alias(n) for n, m in BUCKET_MILLIS.items()])
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("t_1763614807", "t_117574320", "t_58787160", "t_29393580", "t_489893"),
        ("t_1763615458", "t_117574363", "t_58787181", "t_29393590", "t_489893"),
        ("t_1763615459", "t_117574363", "t_58787181", "t_29393590", "t_489893"),
        ("t_1763616682", "t_117574445", "t_58787222", "t_29393611", "t_489893"),
        ("t_1763618400", "t_117574560", "t_58787280", "t_29393640", "t_489894"),
    ]


def test_hour_labels_and_keys(spark):
    rows = ROWS + [
        (t("2025-11-20 23:30:00"), "C3", 0.1, "Leeds", 240.0, 230.0),
    ]
    df = readings(spark, rows).select(hour_ending_label(F.col("ts")).alias("h"), meter_hour_key(F.col("meter_id"), F.col("ts")).alias("k"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == ["2025-11-20 06:00"] * 4 + ["2025-11-20 07:00", "2025-11-21 00:00"]
    assert [g[1] for g in got[:2]] == ["H$41:489893", "K$9:489893"]


def test_running_totals_of_sample(spark):
    df = readings(spark, ROWS)
    assert totals.total_usage(df).first().total_usage_kwh == 0.6475
    assert {r.city: r.usage_kwh for r in totals.city_usage(df).collect()} == {"Glasgow": 0.1875, "London": 0.46}
    hourly = {r.meter_hour_key: r.usage_kwh for r in totals.meter_hour_usage(df).collect()}
    assert hourly == {"H$41:489893": 0.1875, "K$9:489893": 0.4, "J$2:489893": 0.01, "K$9:489894": 0.05}
    assert totals.reading_count(df).agg(F.sum("readings")).first()[0] == 5


def test_voltage_extremes_of_sample(spark):
    df = readings(spark, ROWS)
    assert totals.running_max_voltage(df).first().max_voltage == 252.25
    assert totals.running_min_voltage(df).first().min_voltage == 229.5


def test_national_window_with_one_shared_time(spark):
    shared = t("2025-11-20 05:31:22")
    df = readings(spark, [(shared,) + r[1:] for r in ROWS])
    usage = {r.area: r.usage_kwh for r in windows.window_national_consumption(df).collect()}
    assert usage == {"Glasgow": 0.1875, "London": 0.46, "uk": 0.6475}
    volts = {r.area: (r.min_voltage, r.max_voltage) for r in windows.window_national_voltage(df).collect()}
    assert volts == {"Glasgow": (229.5, 238.5), "London": (243.0, 252.25), "uk": (229.5, 252.25)}


def test_window_bounds_and_exact_rounding(spark):
    rows = [
        (t("2024-01-01 00:00:14.999"), "R$1", 0.5, "Leeds", 240.0, 230.0),
        (t("2024-01-01 00:00:15"), "R$1", 0.5, "Leeds", 240.0, 230.0),
    ] + [(t("2024-01-01 00:01:00"), "R$2", 0.00004, "Leeds", 240.0, 230.0)] * 10
    got = {r.window_end: r.usage_kwh for r in windows.window_city_consumption(readings(spark, rows)).collect()}
    assert got == {
        dt.datetime(2024, 1, 1, 0, 0, 15): 0.5,
        dt.datetime(2024, 1, 1, 0, 0, 30): 0.5,
        dt.datetime(2024, 1, 1, 0, 1, 15): 0.0004,
    }


def test_sums_hold_very_large_and_very_small_numbers(spark):
    at = t("2025-11-20 05:00:00")
    small = readings(spark, [(at, "H$1", 4e-11, "Leeds", 1e19, 1e-12)] * 10)
    assert abs(totals.total_usage(small).first().total_usage_kwh - 4e-10) < 1e-20
    large = readings(spark, [(at, "H$1", 1e19, "Leeds", 1e19, 1e-12), (at, "H$1", 1e300, "Leeds", 1e19, 1e-12)])
    assert totals.total_usage(large).first().total_usage_kwh == 1e300
    assert windows.window_city_consumption(large).first().usage_kwh == 1e300
    assert windows.window_city_voltage(large).first().max_voltage == 1e19


def test_empty_input(spark):
    df = readings(spark, ROWS).where("false")
    assert totals.total_usage(df).first() == (0.0, 0)
    assert totals.running_max_voltage(df).first()[0] is None
    assert totals.running_min_voltage(df).first()[0] is None
    assert windows.window_national_consumption(df).count() == 0


def test_case_variants_long_and_wide(spark):
    at = t("2024-01-01 00:00:01")
    rows = [(at, "R$1", 0.1, "London", 240.0, 230.0), (at, "R$2", 0.2, "LONDON", 241.0, 229.0),
            (at, "R$3", 0.4, "Leeds", 250.0, 220.0), (at, "R$4", 0.8, "uk", 240.0, 230.0)]
    df = readings(spark, rows)
    long = {(r.area, r.is_national): r.usage_kwh for r in windows.window_national_consumption(df).collect()}
    assert long == {("London", False): 0.1, ("LONDON", False): 0.2, ("Leeds", False): 0.4, ("uk", False): 0.8, ("uk", True): 1.5}
    wide = consumption_rows(df, ["london", "birmingham"]).first()
    assert (wide.london_kwh, wide.birmingham_kwh, wide.uk_kwh) == (0.3, None, 1.5)
    volts = voltage_rows(df, ["london"]).first()
    assert (volts.london_min, volts.london_max, volts.uk_min, volts.uk_max) == (229.0, 241.0, 220.0, 250.0)

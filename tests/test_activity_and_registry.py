"""Per-meter scans, top-k, as-of registry joins and approximate aggregates
against brute-force versions on small built rows and on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from kilowatch.operators import activity, registry, windows
from kilowatch.plans.common import load_messages, load_readings
from kilowatch.operators.parse import distinct_records
from tests.rows import readings, t


def _hot_meter_rows():
    """A busy meter reporting across hour buckets with gaps, plus a quiet one."""
    base = t("2024-03-01 00:50:00")
    offsets = [0, 30, 60, 330, 331, 331, 600, 660, 900, 4000, 4299, 4300, 4300, 8000]
    rows = [(base + dt.timedelta(seconds=s), "C$1", 0.001 * (i + 1), "London", 240.0, 230.0) for i, s in enumerate(offsets)]
    rows += [(base + dt.timedelta(seconds=s), "R$2", 0.5, "Leeds", 240.0, 230.0) for s in (10, 400)]
    return rows


def _brute_sessions(rows, gap):
    out = []
    for meter in sorted({r[1] for r in rows}):
        times = sorted((r[0], r[2]) for r in rows if r[1] == meter)
        start, prev, n, total = None, None, 0, 0.0
        for ts, usage in times:
            if prev is None or (ts - prev).total_seconds() >= gap:
                if start is not None:
                    out.append((meter, start, prev, n, round(total, 10)))
                start, n, total = ts, 0, 0.0
            n, total, prev = n + 1, total + usage, ts
        out.append((meter, start, prev, n, round(total, 10)))
    return sorted(out)


def test_sessions_across_buckets_match_brute_force(spark):
    rows = _hot_meter_rows()
    for bucket in (60, 600, 3600):
        got = sorted(
            (r.meter_id, r.session_start, r.session_end, r.readings, round(r.usage_kwh, 10))
            for r in activity.meter_sessions(readings(spark, rows), 300, bucket).collect()
        )
        assert got == _brute_sessions(rows, 300)


def test_gaps_across_buckets_match_brute_force(spark):
    rows = _hot_meter_rows()
    expected = []
    for meter in {r[1] for r in rows}:
        times = sorted({r[0] for r in rows if r[1] == meter})
        expected += [(meter, a, b) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 60]
    for bucket in (60, 3600):
        got = activity.meter_reporting_gaps(readings(spark, rows), 60, bucket).collect()
        assert sorted((r.meter_id, r.gap_start, r.gap_end) for r in got) == sorted(expected)


def test_registry_as_of_join_matches_brute_force(spark):
    reg = spark.createDataFrame(
        [("R$1", t("2024-01-01 00:00:00"), "R", "ss1", " london", "active", dt.date(2020, 1, 1), "1.0"),
         ("R$1", t("2024-01-03 12:00:00"), "R", "ss1", "Leeds", "active", dt.date(2020, 1, 1), "1.1"),
         ("R$1", t("2024-01-03 12:00:00"), "R", "ss1", "Leeds", "active", dt.date(2020, 1, 1), "1.1"),
         ("R$2", t("2024-01-02 00:00:00"), None, None, None, "suspended", dt.date(2021, 1, 1), "2.0")],
        "meter_id string, updated_at timestamp, meter_type string, substation_id string, city string, status string, installed_on date, firmware string",
    )
    rows = [(t("2023-12-31 23:00:00"), "R$1", 0.1, "London", 240.0, 230.0),
            (t("2024-01-02 10:00:00"), "R$1", 0.1, "London", 240.0, 230.0),
            (t("2024-01-03 12:00:00"), "R$1", 0.1, "London", 240.0, 230.0),
            (t("2024-01-05 00:00:00"), "R$1", 0.1, "Leeds", 240.0, 230.0),
            (t("2024-01-02 10:00:00"), "R$2", 0.1, "Glasgow", 240.0, 230.0),
            (t("2024-01-02 10:00:00"), "R$9", 0.1, "Glasgow", 240.0, 230.0)]
    got = sorted(tuple(r) for r in registry.registry_city_mismatch(readings(spark, rows), reg).collect())
    assert got == [("R$1", "London", "Leeds", 1), ("R$2", "Glasgow", None, 1)]
    current = {r.meter_id: (r.city, r.versions) for r in registry.current_meter_registry(reg).collect()}
    assert current == {"R$1": ("Leeds", 2), "R$2": (None, 1)}


def test_heavy_hitters_match_exact_shares(spark, sf001):
    records = distinct_records(load_messages(spark, sf001).select("partition_id", "offset_no", "meter_key"))
    got = {r.meter_key: r.messages for r in activity.heavy_hitter_meters(records, 0.01).collect()}
    counts = records.where(F.col("meter_key").isNotNull()).groupBy("meter_key").count().toPandas()
    total = counts["count"].sum()
    must = set(counts[counts["count"] >= 0.01 * total].meter_key)
    never = set(counts[counts["count"] < 0.009 * total].meter_key)
    assert must <= set(got) and not (never & set(got))
    exact = dict(zip(counts.meter_key, counts["count"]))
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def _rank_ok(values, value, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_delay_quantiles_within_rank_error(spark, sf001):
    rs = load_readings(spark, sf001)
    got = activity.reading_delay_quantiles(rs).toPandas()
    raw = rs.select("city", F.date_trunc("hour", "ts").alias("hour_start"),
                    ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1e6).alias("d")).toPandas()
    groups = {k: g.d.tolist() for k, g in raw.groupby(["city", "hour_start"])}
    for row in got.itertuples():
        values = groups[(row.city, row.hour_start)]
        assert row.readings == len(values)
        assert row.max_delay == max(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q, 0.01)


def test_distinct_meter_estimates_within_bounds(spark, sf001):
    rs = load_readings(spark, sf001)
    approx = windows.distinct_meters_per_window(rs, 900).toPandas()
    exact = windows.with_window_end(rs, 900).groupBy("window_end", "city").agg(F.countDistinct("meter_id").alias("m")).toPandas()
    merged = approx.merge(exact, on=["window_end", "city"])
    assert len(merged) == len(approx) == len(exact)
    err = (merged.meters - merged.m).abs() / merged.m
    assert (err <= 0.15).all() and (err <= 0.05).mean() >= 0.95


def test_registry_merge_rewrites_only_touched_buckets(spark, scratch):
    import datetime as dt

    cols = "meter_id string, updated_at timestamp, meter_type string, substation_id string, city string, status string, installed_on date, firmware string"
    # Made-up registry change log.
    first = [(f"R${i}", t("2024-01-01 00:00:00"), "R", "ss1", "Leeds", "active", dt.date(2020, 1, 1), "1.0") for i in range(40)]
    log = spark.createDataFrame(first, cols)
    registry.merge_registry_tables(spark, log, scratch, buckets=8)
    change = [("R$3", t("2024-02-01 00:00:00"), "R", "ss2", "York", "suspended", dt.date(2020, 1, 1), "1.1")]
    changes = spark.createDataFrame(change, cols)
    grown = log.unionByName(changes)
    for _ in range(2):
        registry.merge_registry_tables(spark, grown, scratch, changes=changes, buckets=8)
    current = {r.meter_id: (r.city, r.versions) for r in registry.read_registry_table(spark, scratch, "current_registry").collect()}
    assert len(current) == 40 and current["R$3"] == ("York", 2) and current["R$4"] == ("Leeds", 1)
    intervals = registry.read_registry_table(spark, scratch, "registry_intervals").where("meter_id = 'R$3'").orderBy("valid_from").collect()
    assert [(r.valid_to is None, r.is_current) for r in intervals] == [(False, False), (True, True)]

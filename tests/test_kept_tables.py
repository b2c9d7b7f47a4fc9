"""Jobs that keep exact tables: many micro-batches, lagging partitions, repeats, crashes and very large values."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from kilowatch.operators.parse import parse_readings
from kilowatch.operators.totals import usage_changelog
from kilowatch.operators.wide import consumption_rows, voltage_rows
from kilowatch.plans import reference_sql as R
from kilowatch.plans import totals
from kilowatch.sources.tables import read_messages
from kilowatch.streaming import kept
from tests.rows import messages, readings, t

AREAS = ["london", "birmingham", "manchester", "glasgow"]


@pytest.fixture(scope="module")
def feed(spark, odd, tmp_path_factory):
    """The dump in four deliveries: one partition lags behind, and some records are delivered again much later."""
    folder = tmp_path_factory.mktemp("feed")
    dump = read_messages(spark, odd)
    middle = F.lit(dump.agg(F.percentile_approx("arrival_ts", 0.5)).first()[0])
    lagging = F.col("partition_id") == dump.agg(F.max("partition_id")).first()[0]
    deliveries = [
        dump.where(~lagging & (F.col("arrival_ts") < middle)),
        dump.where(~lagging & (F.col("arrival_ts") >= middle)).unionByName(dump.where("offset_no % 7 = 0").where(~lagging)),
        dump.where(lagging & (F.col("offset_no") % 2 == 0)),
        dump.where(lagging).unionByName(dump.where("offset_no % 11 = 0")),
    ]
    for i, rows in enumerate(deliveries):
        rows.coalesce(1).write.parquet(str(folder / f"{i}"))
    return folder


def deliver(feed, incoming: str, numbers) -> None:
    """Put deliveries where the stream looks for files, in order of time."""
    os.makedirs(incoming, exist_ok=True)
    for i in numbers:
        for name in os.listdir(feed / f"{i}"):
            if name.endswith(".parquet"):
                target = os.path.join(incoming, f"{i}-{name}")
                os.link(feed / f"{i}" / name, target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_very_large_values_count_everywhere(spark, scratch):
    rows = [(t("2026-03-02 10:00:01"), "R$1", 2e18, "London", 1e19, 230.0), (t("2026-03-02 10:00:02"), "R$2", 0.5, "London", 240.0, 5e18)]
    huge = readings(spark, rows)
    wide = consumption_rows(huge, AREAS).first()
    assert wide.london_kwh == wide.uk_kwh == 2e18
    volts = voltage_rows(huge, AREAS).first()
    assert (volts.london_min, volts.uk_max) == (230.0, 1e19)
    assert usage_changelog(huge).first().total_kwh == 2e18
    payloads = [f"2026-03-02 10:00:{i:02d}|R$1|{v}|ss1|London|240|230|0" for i, v in ((1, 2e18), (40, 1))]
    messages(spark, payloads).write.parquet(f"{scratch}/meter_messages.parquet")
    assert [r.cumulative_kwh for r in totals.cumulative_window_usage(spark, scratch).orderBy("window_end").collect()] == [2e18, 2e18]


@pytest.mark.parametrize(("count", "missing", "settled"), [(59, 61, None), (60, 60, 12.0), (120, 0, 12.0), (130, 0, 13.0)])
def test_settlement_estimates_from_sixty_readings_on(spark, count, missing, settled):
    from kilowatch.operators.billing import half_hourly_settlement

    start = t("2026-03-02 10:00:00").timestamp()
    once = [(start + i * 13, 0.1) for i in range(count)]
    rows = [(t("2026-03-02 10:00:00").fromtimestamp(s), "R$1", v, "London", 240.0, 230.0) for s, v in once + once[:5]]
    row = half_hourly_settlement(readings(spark, rows)).first()
    assert (row.readings, row.missing) == (count, missing)
    assert row.settled_kwh == (None if settled is None else pytest.approx(settled))


def test_an_outage_crosses_the_hour_and_ends_after_a_minute(spark):
    from kilowatch.operators.outages import substation_outages

    times = {"R$1": ["10:59:30", "11:00:10"], "R$2": ["11:00:10", "11:01:09.9"], "R$3": ["11:02:09.9"]}
    rows = [(t(f"2026-03-02 {x}"), m, 0.1, "London", 240.0, 5.0) for m, xs in times.items() for x in xs]
    cuts = readings(spark, rows).withColumn("powercut_duration", F.lit(1.5))
    stations = spark.createDataFrame([("ss1", "London")], "substation_id string, city string")
    got = [(str(r.outage_start)[11:], r.cut_readings, r.meters, r.total_cut) for r in substation_outages(cuts, stations).orderBy("outage_start").collect()]
    assert got == [("10:59:30", 4, 2, 6.0), ("11:02:09.900000", 1, 1, 1.5)]

"""Corrections, alerts and facts over several micro-batches, with late readings, retries and late registry changes.

All readings and registry rows here are made up for the tests.
"""

from __future__ import annotations

import os

from kilowatch.plans import reference_sql as R
from kilowatch.schema import MESSAGE_SCHEMA
from kilowatch.streaming import corrections, facts, jobs
from kilowatch.streaming.sources import message_stream
from tests.rows import t

DAY = "2026-03-02"


class Feed:
    """A topic with one partition: each delivery is one micro-batch of ``job``."""

    def __init__(self, spark, scratch, job):
        self.spark, self.job, self.sent = spark, job, 0
        self.incoming, self.location, self.checkpoint = (os.path.join(scratch, x) for x in ("incoming", "tables", "checkpoints"))

    def deliver(self, *rows):
        """Rows are (meter, time of reading, usage, time of arrival) on one day."""
        records = []
        for meter, ts, usage, arrival in rows:
            payload = f"{DAY} {ts}|{meter}|{usage}|ss1|London|240.0|230.0|0.0"
            records.append((0, self.sent, t(f"{DAY} {arrival}"), meter, payload, "meter-readings"))
            self.sent += 1
        self.spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.incoming)
        jobs.await_all([self.job(message_stream(self.spark, self.incoming), self.location, self.checkpoint)])


def test_a_late_reading_makes_a_new_version_and_changes_no_old_one(spark, scratch):
    topic = Feed(spark, scratch, lambda *a: corrections.corrections_job(*a, partitions=1))

    def national():
        rows = corrections.read_corrections(spark, topic.location).where("is_national").orderBy("window_end", "version").collect()
        return [(str(r.window_end)[11:], r.version, str(r.published_at)[11:], r.usage_kwh, r.readings) for r in rows]

    topic.deliver(("R$1", "10:00:01", 0.5, "10:00:02"), ("R$2", "10:00:03", 0.25, "10:00:59"))
    assert national() == []  # 10:01 isn't over yet
    topic.deliver(("R$1", "10:01:10", 1.0, "10:01:11"))
    first = [("10:00:15", 1, "10:01:00", 0.75, 2)]
    assert national() == first
    topic.deliver(("R$3", "10:00:14", 2.0, "10:05:00"), ("R$1", "10:06:00", 1.0, "10:06:00"))
    second = [*first, ("10:00:15", 2, "10:06:00", 2.75, 3), ("10:01:15", 1, "10:02:00", 1.0, 1)]
    assert national() == second
    corrections.publish_rest(spark, topic.location)
    assert national() == [*second, ("10:06:15", 1, "10:07:00", 1.0, 1)]


def test_late_registry_versions_correct_stored_facts(spark, scratch):
    schema = "meter_id string, updated_at timestamp, meter_type string, substation_id string, city string, status string, installed_on date, firmware string"

    def registry(*versions):
        return spark.createDataFrame([("R$1", t(f"{DAY} {at}"), "R", station, "London", status, None, "1") for at, station, status in versions], schema)

    stations = spark.createDataFrame([("ss1", "South", 500)], "substation_id string, region string, capacity_kva int")
    early, late = ("09:00:00", "ss1", "active"), ("10:30:00", None, "suspended")
    topic = Feed(spark, scratch, lambda stream, *a: facts.reading_facts_job(stream, registry(early), stations, *a))

    def stored():
        rows = facts.read_facts(spark, topic.location).orderBy("ts", "meter_id").collect()
        return [(r.meter_id, str(r.ts)[11:], r.usage_kwh, r.status, r.registry_substation_id, r.region) for r in rows]

    topic.deliver(("R$1", "08:00:00", 1.0, "08:00:01"), ("R$1", "10:00:00", 1.0, "10:00:01"), ("R$1", "11:00:00", 1.0, "11:00:01"))
    topic.deliver(("R$1", "10:00:00", 2.0, "10:00:09"), ("R$9", "11:00:00", 1.0, "11:00:09"))
    before = [("R$1", "08:00:00", 1.0, None, None, "South"), ("R$1", "10:00:00", 2.0, "active", "ss1", "South")]
    unknown = ("R$9", "11:00:00", 1.0, None, None, "South")
    assert stored() == [*before, ("R$1", "11:00:00", 1.0, "active", "ss1", "South"), unknown]
    for _ in range(2):  # the same changes again change nothing
        facts.correct_facts(spark, registry(early, late, late), stations, topic.location)
        assert stored() == [*before, ("R$1", "11:00:00", 1.0, "suspended", None, "South"), unknown]

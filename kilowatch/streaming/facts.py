"""The fact table for reporting: every reading once, with what the registry and its substation said at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.operators.dimensions import join_dimension
from kilowatch.operators.joins import keyed_join
from kilowatch.operators.registry import meter_bucket, readings_with_registry, registry_validity_intervals
from kilowatch.streaming.kept import keep
from kilowatch.streaming.state import KeptTable, new_version

READING = "meter_id string, ts timestamp, usage_kwh double, substation_id string, city string, arrival_ts timestamp, partition_id int, offset_no long"
FACTS = KeptTable("reading_facts", f"{READING}, version_from timestamp, status string, registry_substation_id string, region string, capacity_kva int")
KNOWN = KeptTable("known_registry", "meter_id string, valid_from timestamp")
COLUMNS = ["meter_id", "ts", "usage_kwh", "substation_id", "city", "version_from", "status", "registry_substation_id", "region", "capacity_kva"]
FROM_REGISTRY = {"valid_from": "version_from", "status": "status", "substation_id": "registry_substation_id"}


def days_to_correct(spark: SparkSession, changed: DataFrame, days: set[str]) -> set[str]:
    """Those of the stored ``days`` in which a changed registry version was valid."""
    if not days:
        return set()
    stored = spark.createDataFrame([(d,) for d in sorted(days)], "day string")  # one row per day of data
    spans = changed.select(F.date_format("valid_from", "yyyy-MM-dd").alias("_first"), F.date_format("valid_to", "yyyy-MM-dd").alias("_last")).distinct()
    valid = (F.col("day") >= F.col("_first")) & (F.col("_last").isNull() | (F.col("day") <= F.col("_last")))
    return {r.day for r in stored.join(spans, valid, "left_semi").collect()}


def update_facts(readings: DataFrame, registry: DataFrame, substations: DataFrame, location: str, version: int) -> None:
    """Merge readings into their UTC days and bring days with changed registry versions up to date.

    Of readings with the same meter and time the last to arrive stays.
    """
    spark = readings.sparkSession
    versions = registry_validity_intervals(registry.where("meter_id is not null"))
    changed = keyed_join(versions, KNOWN.read(spark, location, version - 1), ["meter_id", "valid_from"], "left_anti").persist()
    stale = days_to_correct(spark, changed, FACTS.buckets(spark, location, version - 1))
    stations = substations.select("substation_id", "region", "capacity_kva")

    def merge(rows: DataFrame) -> DataFrame:
        order = F.struct("arrival_ts", "partition_id", "offset_no")
        fields = F.struct("usage_kwh", "substation_id", "city", "arrival_ts", "partition_id", "offset_no")
        latest = rows.groupBy("bucket", "meter_id", "ts").agg(F.max_by(fields, order).alias("_r")).select("bucket", "meter_id", "ts", "_r.*")
        return join_dimension(readings_with_registry(latest, registry, FROM_REGISTRY, "left"), stations, "substation_id")

    empty = {c: F.lit(None) for c in ("version_from", "status", "registry_substation_id", "region", "capacity_kva")}
    FACTS.update(readings.withColumns(empty).withColumn("bucket", F.date_format("ts", "yyyy-MM-dd")), location, version, merge, stale, hold=False)
    KNOWN.update(changed.withColumn("bucket", meter_bucket(F.col("meter_id")).cast("string")), location, version, lambda rows: rows)
    changed.unpersist()


def reading_facts_job(
    messages: DataFrame, registry: DataFrame, substations: DataFrame, location: str, checkpoint: str, quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the fact table up to date with the topic. A micro-batch rewrites the days that it touches: let it run hourly or daily."""
    location = location.rstrip("/")

    def update(readings: DataFrame, version: int) -> None:
        update_facts(readings, registry, substations, location, version)

    return keep(messages, location, checkpoint, "reading_facts", update, quarantine, trigger)


def correct_facts(spark: SparkSession, registry: DataFrame, substations: DataFrame, location: str) -> None:
    """Take up registry versions that came after their readings, without waiting for new readings. The job must not be running."""
    location = location.rstrip("/")
    none = FACTS.read(spark, location, 0)
    new_version(spark, location, lambda version: update_facts(none, registry, substations, location, version))


def read_facts(spark: SparkSession, location: str) -> DataFrame:
    return FACTS.read(spark, location.rstrip("/")).select(*COLUMNS)

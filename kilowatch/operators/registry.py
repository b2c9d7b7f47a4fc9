"""Meter registry change log: current versions, validity intervals and checks.

The registry holds one row per meter and change time; exact repeats occur
and rows equal in (meter_id, updated_at) are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.sums import total
from kilowatch.operators.joins import keyed_join

REGISTRY_COLUMNS = ["meter_id", "updated_at", "meter_type", "substation_id", "city", "status", "installed_on", "firmware"]


def registry_versions(registry: DataFrame) -> DataFrame:
    """Each (meter_id, updated_at) version once."""
    return registry.select(*REGISTRY_COLUMNS).dropDuplicates(["meter_id", "updated_at"])


def current_meter_registry(registry: DataFrame) -> DataFrame:
    """Latest version of every meter plus its number of versions.

    One aggregation per meter: ``max_by`` picks the latest row, so no window
    sorts a meter's history.
    """
    latest = F.max_by(F.struct(*REGISTRY_COLUMNS[1:]), F.col("updated_at"))
    return (
        registry.select(*REGISTRY_COLUMNS)
        .groupBy("meter_id")
        .agg(latest.alias("_v"), F.countDistinct("updated_at").alias("versions"))
        .select("meter_id", *[F.col(f"_v.{c}").alias(c) for c in REGISTRY_COLUMNS[1:]], "versions")
    )


def registry_validity_intervals(registry: DataFrame) -> DataFrame:
    """Versions with ``[valid_from, valid_to)`` intervals; the latest is open."""
    nxt = F.lead("updated_at").over(Window.partitionBy("meter_id").orderBy("updated_at"))
    return (
        registry_versions(registry)
        .withColumn("valid_to", nxt)
        .select(
            "meter_id",
            F.col("updated_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
            "meter_type",
            "substation_id",
            "city",
            "status",
            "installed_on",
            "firmware",
        )
    )


#: Parts that each meter's readings are dealt into before they meet its registry versions.
READING_SLICES = 16


def readings_with_registry(readings: DataFrame, registry: DataFrame, columns: dict[str, str], how: str = "inner") -> DataFrame:
    """Attach to each reading the registry version valid at its time (as-of join).

    ``columns`` maps columns of ``registry_validity_intervals`` to their names in the result. A reading meets the few
    versions of its own meter, and the one whose interval holds its time is kept. Readings are dealt into slices by
    time and versions copied to each, so a meter with a third of all readings is spread over several tasks. Readings
    before a meter's first version, or of unregistered meters, are dropped, or stay without a version if ``how`` is
    ``left``.
    """
    named = [F.col(c).alias(name) for c, name in columns.items()]
    slices = F.explode(F.sequence(F.lit(0), F.lit(READING_SLICES - 1))).alias("_slice")
    intervals = registry_validity_intervals(registry).select(
        F.col("meter_id").alias("_meter"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"), *named, slices
    )
    same = (F.col("meter_id") == F.col("_meter")) & (F.pmod(F.xxhash64("ts"), F.lit(READING_SLICES)).cast("int") == F.col("_slice"))
    valid = (F.col("ts") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("ts") < F.col("_to")))
    return readings.join(intervals, same & valid, how).drop("_meter", "_from", "_to", "_slice")


def _strip(col):
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def registry_city_mismatch(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose city differs from the registry version valid at their time."""
    joined = readings_with_registry(readings.select("meter_id", "ts", "city"), registry, {"city": "registry_city"})
    same = F.lower(_strip(F.col("city"))) == F.lower(_strip(F.col("registry_city")))
    return (
        joined.where(~F.coalesce(same, F.lit(False)))
        .groupBy("meter_id", F.col("city").alias("reading_city"), "registry_city")
        .agg(F.count(F.lit(1)).alias("readings"))
    )


def unregistered_meter_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per-meter summary of readings from meters absent from the registry."""
    per_meter = readings.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        total(F.col("usage_kwh")).alias("usage_kwh"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    registered = registry.select("meter_id").where(F.col("meter_id").isNotNull()).distinct()
    return keyed_join(per_meter, registered, ["meter_id"], "left_anti")


def silent_meters(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Active registered meters that sent no accepted reading."""
    current = current_meter_registry(registry).where(F.col("status") == "active")
    reporting = readings.select("meter_id").distinct()
    return keyed_join(current, reporting, ["meter_id"], "left_anti").select("meter_id", "substation_id", "city", "updated_at")


# Hash buckets of the stored registry tables: a merge rewrites only the
# buckets holding meters that changed.
REGISTRY_BUCKETS = 64


def meter_bucket(col, buckets: int = REGISTRY_BUCKETS):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def merge_registry_tables(
    spark,
    change_log: DataFrame,
    location: str,
    changes: DataFrame | None = None,
    buckets: int = REGISTRY_BUCKETS,
) -> None:
    """Bring the stored current-registry and validity-interval tables up to date.

    ``change_log`` is the full registry change log; ``changes`` the rows
    that arrived since the last merge (all of the log when omitted). The
    meters of every hash bucket touched by a change are recomputed from the
    log and their bucket partitions overwritten; other buckets stay as they
    are. Merging the same changes again rewrites the same rows.
    """
    changed = change_log if changes is None else changes
    touched = changed.select(meter_bucket(F.col("meter_id"), buckets).alias("bucket")).distinct()
    log = keyed_join(change_log.withColumn("bucket", meter_bucket(F.col("meter_id"), buckets)), touched, ["bucket"], "left_semi")
    outputs = {
        "current_registry": current_meter_registry(log),
        "registry_intervals": registry_validity_intervals(log),
    }
    for name, rows in outputs.items():
        (
            rows.withColumn("bucket", meter_bucket(F.col("meter_id"), buckets))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{location.rstrip('/')}/{name}")
        )


def read_registry_table(spark, location: str, name: str) -> DataFrame:
    """A stored registry table without its bucket column."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}").drop("bucket")

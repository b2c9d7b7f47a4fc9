"""Continuous jobs that keep their results in stored tables, exact after every micro-batch.

Each job is one streaming query. It takes every delivered record once (see
``state.once``), decodes it once, adds it up and merges the sums into its tables,
so neither old readings nor record keys are ever looked at again. Readings may
come in any order and however late. Tables that other tools read are plain Parquet.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from kilowatch.functions.keys import bucket_start, hour_ending_label, hour_start, meter_hour_key, utc_date
from kilowatch.functions.sums import exact, remainder, rounded
from kilowatch.operators import lookups, totals
from kilowatch.operators.parse import accepted, judge_records, rejected, strict_parse_readings
from kilowatch.operators.running import running
from kilowatch.operators.wide import consumption_measures, voltage_measures
from kilowatch.operators.windows import with_national, with_window_end
from kilowatch.plans.ingest import store_rejects
from kilowatch.plans.tables import archive_job
from kilowatch.schema import MESSAGE_SCHEMA, READING_COLUMNS, RECORD_KEY
from kilowatch.sources import storage
from kilowatch.streaming.jobs import start_query
from kilowatch.streaming.state import KeptTable, last_version, once

#: An exact sum of energy: what a decimal holds, what it leaves out, and the readings in it.
SUMS = "kwh decimal(38,10), kwh_rest double, readings long"
WINDOW_PARTS = KeptTable("window_parts", f"window_end timestamp, city string, {SUMS}, min_voltage double, max_voltage double")
HOURLY_USAGE = KeptTable("hourly_meter_usage", f"meter_id string, hour_start timestamp, {SUMS}")
MINUTE_VOLTAGE = KeptTable("minute_voltage", "batch_start timestamp, max_voltage double, min_voltage double")
RUNNING_VOLTAGE = KeptTable("running_voltage", "batch_start timestamp, max_voltage double, min_voltage double")
SECOND_USAGE = KeptTable("one_second_usage", f"window_end timestamp, {SUMS}")
INCREMENTS = KeptTable("usage_increments", f"function_name string, key string, batch_start timestamp, part string, {SUMS}")
DAILY_INCREMENTS = KeptTable("daily_increments", f"function_name string, key string, day date, {SUMS}")
CHANGELOG = KeptTable("usage_changelog", "function_name string, key string, batch_start timestamp, total_kwh double")


def first_sums() -> list[Column]:
    """Sums over readings."""
    usage = F.col("usage_kwh")
    return [F.sum(exact(usage)).cast("decimal(38,10)").alias("kwh"), F.sum(remainder(usage)).alias("kwh_rest"), F.count(F.lit(1)).alias("readings")]


def added_sums() -> list[Column]:
    """Sums over rows that hold sums."""
    return [F.sum("kwh").cast("decimal(38,10)").alias("kwh"), F.sum("kwh_rest").alias("kwh_rest"), F.sum("readings").alias("readings")]


def kwh() -> Column:
    return F.col("kwh").cast("double") + F.col("kwh_rest")


def hour_of(time_col: str) -> Column:
    return F.date_format(time_col, "yyyy-MM-dd-HH")


def merged(keys: list[str], measures: list[Column]) -> Callable[[DataFrame], DataFrame]:
    """Stored and new rows of the same keys as one row."""
    return lambda rows: rows.groupBy("bucket", *keys).agg(*measures)


def keep(
    messages: DataFrame,
    location: str,
    checkpoint: str,
    name: str,
    update: Callable[[DataFrame, int], None],
    quarantine: bool = False,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``update`` on the new readings of every micro-batch, with the number of the version that it makes.

    A malformed message stops the job before its micro-batch changes anything; with ``quarantine`` on it is stored in
    the quarantine table and the rest proceed.
    """
    location = location.rstrip("/")

    def decode(records: DataFrame) -> DataFrame:
        return judge_records(records, [*READING_COLUMNS, "payload"], dedupe=False) if quarantine else strict_parse_readings(records, dedupe=False)

    def apply(decoded: DataFrame, version: int) -> None:
        if quarantine:
            store_rejects(decoded.sparkSession, rejected(decoded), location)
            update(accepted(decoded), version)
        else:
            decoded.count()  # a malformed message fails here, ahead of every write
            update(decoded, version)

    needed = messages.select(*RECORD_KEY, "arrival_ts", "payload")
    return start_query(needed.writeStream.foreachBatch(once(apply, location, decode)), name, checkpoint, trigger)


# Raw records.


def raw_records_job(messages: DataFrame, location: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every delivered record once, as it came."""
    location = location.rstrip("/")

    def apply(records: DataFrame, version: int) -> None:
        records.write.mode("overwrite").parquet(f"{location}/raw/version={version}")

    return start_query(messages.writeStream.foreachBatch(once(apply, location)), "raw", checkpoint, trigger)


def read_raw_records(spark: SparkSession, location: str) -> DataFrame:
    """The stored records of all finished micro-batches."""
    schema = StructType([*MESSAGE_SCHEMA.fields, StructField("version", LongType())])
    records = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/raw")
    return records.where(F.col("version") <= last_version(spark, location)[0]).drop("version")


# 15-second windows.


def update_windows(readings: DataFrame, location: str, version: int, areas: list[str], time_col: str = "ts") -> None:
    """Merge readings into the parts of their windows and store these windows' rows of both wide tables anew."""
    spark = readings.sparkSession
    extremes = [F.min("min_voltage").alias("min_voltage"), F.max("max_voltage").alias("max_voltage")]
    changes = with_window_end(readings, time_col=time_col).groupBy("window_end", "city").agg(*first_sums(), *extremes)
    changes = changes.withColumn("bucket", hour_of("window_end")).persist()
    touched = WINDOW_PARTS.update(changes, location, version, merged(["window_end", "city"], [*added_sums(), *extremes]), hold=False)
    parts = WINDOW_PARTS.read(spark, location, version, touched).join(
        changes.select(F.col("window_end").alias("_changed")).distinct(), F.col("window_end") == F.col("_changed"), "left_semi"
    )
    for table, measures in ((storage.CONSUMPTION, consumption_measures(areas, usage_of_parts)), (storage.VOLTAGE, voltage_measures(areas))):
        rows = storage.with_window_date(parts.groupBy("window_end").agg(*measures), time.time_ns() // 1000)
        storage.gathered(rows, "window_date").write.mode("append").partitionBy("window_date").parquet(storage.table_location(location, table))
    changes.unpersist()


def usage_of_parts(condition: Column) -> Column:
    return rounded(F.sum(F.when(condition, F.col("kwh"))), F.sum(F.when(condition, F.col("kwh_rest"))))


def read_windows(spark: SparkSession, location: str) -> DataFrame:
    """One row per window and city as written, and a national one: energy and voltage range, rounded once."""
    return with_national(WINDOW_PARTS.read(spark, location), [
        usage_of_parts(F.lit(True)).alias("usage_kwh"),
        F.bround(F.min("min_voltage"), 4).alias("min_voltage"),
        F.bround(F.max("max_voltage"), 4).alias("max_voltage"),
    ])


def statistics_job(
    spark: SparkSession, messages: DataFrame, location: str, checkpoint: str, areas: list[str], quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """The main job: readings archive, consumption table and voltage table from one topic.

    Tables are created first if missing. The archive takes only records that it lacks, so batch jobs may fill it too;
    of its files, those of the micro-batch's own dates are opened.
    """
    storage.ensure_tables(spark, location, areas)

    def update(readings: DataFrame, version: int) -> None:
        archive_job(spark, readings, location)
        update_windows(readings, location, version, areas)

    return keep(messages, location, checkpoint, "statistics", update, quarantine, trigger)


def arrival_windows_job(
    spark: SparkSession, messages: DataFrame, location: str, checkpoint: str, areas: list[str], quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Consumption and voltage tables per 15 seconds of arrival, whatever times the meters stamp on their readings."""
    storage.ensure_tables(spark, location, areas)

    def update(readings: DataFrame, version: int) -> None:
        update_windows(readings, location, version, areas, "arrival_ts")

    return keep(messages, location, checkpoint, "arrival_windows", update, quarantine, trigger)


# Energy per meter and hour.


def hourly_usage_job(messages: DataFrame, location: str, checkpoint: str, quarantine: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """One stored row per meter and hour; a late reading changes its hour's row."""

    def update(readings: DataFrame, version: int) -> None:
        hours = readings.withColumn("hour_start", hour_start(F.col("ts"))).groupBy("meter_id", "hour_start").agg(*first_sums())
        HOURLY_USAGE.update(hours.withColumn("bucket", hour_of("hour_start")), location, version, merged(["meter_id", "hour_start"], added_sums()))

    return keep(messages, location, checkpoint, "hourly_meter_usage", update, quarantine, trigger)


def read_hourly_usage(spark: SparkSession, location: str) -> DataFrame:
    """The hourly table with its lookup key and label."""
    hour = F.col("hour_start")
    return HOURLY_USAGE.read(spark, location).select(
        "meter_id", "hour_start", meter_hour_key(F.col("meter_id"), hour).alias("meter_hour_key"),
        hour_ending_label(hour).alias("hour_ending"), kwh().alias("usage_kwh"), "readings",
    )


# Voltage extremes so far.


def running_voltage_job(messages: DataFrame, location: str, checkpoint: str, quarantine: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Publish, for every minute of arrival, the extremes of all readings up to its end.

    Kept are one row per minute and what was published. If a topic partition lags behind, the minutes from its oldest
    record on are published again.
    """
    extremes = [F.max("max_voltage").alias("max_voltage"), F.min("min_voltage").alias("min_voltage")]
    day = F.date_format("batch_start", "yyyy-MM-dd")

    def update(readings: DataFrame, version: int) -> None:
        changes = totals.batch_voltage_extremes(readings).withColumn("bucket", day)
        MINUTE_VOLTAGE.update(changes, location, version, merged(["batch_start"], extremes))
        minutes = MINUTE_VOLTAGE.read(readings.sparkSession, location, version).withColumnsRenamed({"max_voltage": "_high", "min_voltage": "_low"})
        published = running(minutes, [], "batch_start", {"max_voltage": ("max", "_high"), "min_voltage": ("min", "_low")}, F.to_date("batch_start"))
        first = changes.agg(F.min("batch_start")).first()[0]
        since = published.where(F.col("batch_start") >= F.lit(first)).withColumn("bucket", day)
        # Extremes only ever widen, so the wider of an old and a new row is the new one.
        RUNNING_VOLTAGE.update(since, location, version, merged(["batch_start"], extremes))

    return keep(messages, location, checkpoint, "running_voltage", update, quarantine, trigger)


# Running totals and the answers taken from them.


def update_changelog(readings: DataFrame, location: str, version: int, functions: list[str], batch_seconds: int = 60) -> None:
    """Add the new running total of every key that the readings touch, per batch of arrival.

    Increments are filed by day of arrival for the nation and cities and by hour of the key for meter-hours and minutes,
    whose whole history then lies together. Totals are rebuilt where increments changed, on top of what earlier days
    add up to. If a topic partition lags behind, that includes the days after its oldest record.
    """
    spark = readings.sparkSession
    endless = [f for f in functions if f in (lookups.TOTAL_USAGE, lookups.CITY_USAGE)]
    batch = bucket_start(F.col("arrival_ts"), batch_seconds)
    pairs = [
        F.struct(
            F.lit(f).alias("function_name"), lookups.lookup_key(f).alias("key"),
            F.concat(F.lit(f"{f}."), F.date_format(batch, "yyyy-MM-dd") if f in endless else hour_of("ts")).alias("part"),
        )
        for f in functions
    ]
    stacked = readings.select(F.inline(F.array(*pairs)), batch.alias("batch_start"), "usage_kwh")
    keys = ["function_name", "key", "batch_start", "part"]
    changes = stacked.groupBy(*keys).agg(*first_sums()).withColumn("bucket", F.col("part")).persist()
    touched = INCREMENTS.update(changes, location, version, merged(keys, added_sums()), hold=False)
    days = changes.where(F.col("function_name").isin(endless)).withColumns({"day": utc_date(F.col("batch_start")), "bucket": F.date_format("batch_start", "yyyy-MM")})
    DAILY_INCREMENTS.update(
        days.groupBy("function_name", "key", "day", "bucket").agg(*added_sums()), location, version, merged(["function_name", "key", "day"], added_sums())
    )
    changes.unpersist()
    first = {f: min((b for b in touched if b.startswith(f"{f}.")), default="~") for f in endless}
    later = {b for b in INCREMENTS.buckets(spark, location, version) for f in endless if b.startswith(f"{f}.") and b > first[f]}

    increments = INCREMENTS.read(spark, location, version, touched | later)
    sums = {"_kwh": ("sum", "kwh"), "_rest": ("sum", "kwh_rest")}
    inside = running(increments, ["function_name", "key", "part"], "batch_start", sums, hour_start(F.col("batch_start")))
    # One row per city and day; a day starts with what all earlier ones add up to.
    daily = DAILY_INCREMENTS.read(spark, location, version).withColumn("next", F.date_add("day", 1))
    starts = increments.where(F.col("function_name").isin(endless)).select("function_name", "key", utc_date(F.col("batch_start")).alias("next")).distinct()
    known = daily.unionByName(starts, allowMissingColumns=True)
    carried = running(known, ["function_name", "key"], "next", {"_kwh_before": ("sum", "kwh"), "_rest_before": ("sum", "kwh_rest")}, F.trunc("next", "year"))
    carried = carried.where("day is null").select(
        F.col("function_name").alias("_fn"), F.col("key").alias("_key"), F.col("next").alias("_day"), "_kwh_before", "_rest_before"
    )
    same = (F.col("function_name") == F.col("_fn")) & (F.col("key") == F.col("_key")) & (utc_date(F.col("batch_start")) == F.col("_day"))
    total = (F.col("_kwh") + F.coalesce("_kwh_before", F.lit(0))).cast("double") + F.col("_rest") + F.coalesce("_rest_before", F.lit(0.0))
    entries = inside.join(carried, same, "left").select("function_name", "key", "batch_start", total.alias("total_kwh"), F.col("part").alias("bucket"))
    CHANGELOG.update(entries, location, version)


ALL_FUNCTIONS = [lookups.TOTAL_USAGE, lookups.CITY_USAGE, lookups.METER_HOUR_USAGE, lookups.MINUTE_USAGE]


def changelog_job(
    messages: DataFrame, location: str, checkpoint: str, functions: list[str] | None = None, quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the running totals behind the lookup functions and a changelog of them, one entry per key and minute of arrival."""

    def update(readings: DataFrame, version: int) -> None:
        update_changelog(readings, location, version, functions or ALL_FUNCTIONS)

    return keep(messages, location, checkpoint, "usage_changelog", update, quarantine, trigger)


def usage_totals_job(
    messages: DataFrame, location: str, checkpoint: str, functions: list[str], quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """The changelog job, with the archive for answers to the second and the energy of every second beside it."""

    def update(readings: DataFrame, version: int) -> None:
        archive_job(readings.sparkSession, readings, location)
        update_changelog(readings, location, version, functions)
        seconds = with_window_end(readings, 1).groupBy("window_end").agg(*first_sums()).withColumn("bucket", hour_of("window_end"))
        SECOND_USAGE.update(seconds, location, version, merged(["window_end"], added_sums()))

    return keep(messages, location, checkpoint, "usage_totals", update, quarantine, trigger)

"""Window results published as they close, and corrected when late readings change them.

Readings are summed per window, city and the minute at which they enter the
published results. A minute is published once every topic partition has moved past
it, so published rows never change. A reading that comes later still enters with the
next minute to be published; none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.functions.keys import window_end
from kilowatch.functions.sums import rounded
from kilowatch.operators.windows import with_window_end
from kilowatch.schema import NATIONAL_AREA
from kilowatch.streaming.kept import SUMS, added_sums, first_sums, hour_of, keep, merged
from kilowatch.streaming.state import KeptTable, last_version, new_version

MINUTE = 60_000_000
RESULT = ["window_end", "area", "is_national"]
ENTRIES = KeptTable("window_entries", f"window_end timestamp, city string, published_at timestamp, {SUMS}")
LATEST = KeptTable("latest_windows", f"window_end timestamp, area string, is_national boolean, version int, published_at timestamp, {SUMS}")
#: Per topic partition the newest arrival, and the last minute published, in microseconds since the epoch.
PROGRESS = KeptTable("progress", "partition_id int, newest_arrival long, published_to long")
CORRECTIONS = "window_corrections"
COLUMNS = ["window_end", "area", "is_national", "version", "published_at", "usage_kwh", "readings"]


def entry_minute(delay_seconds: int = 30):
    """The first whole minute later than a reading's arrival and at least ``delay_seconds`` after its window's end."""
    closed = F.col("window_end") + F.expr(f"INTERVAL {delay_seconds} SECONDS") - F.expr("INTERVAL 1 MICROSECOND")
    return F.greatest(window_end(F.col("arrival_ts"), 60), window_end(closed, 60))


def corrections_job(
    messages: DataFrame, location: str, checkpoint: str, partitions: int | None = None, delay_seconds: int = 30, quarantine: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Publish each window's energy when it closes, and a new version for every later minute that brings readings.

    ``partitions`` is the number of topic partitions: minutes are published while the job runs once all of them have
    passed. Without it, readings are only gathered until ``publish_rest``.
    """
    location = location.rstrip("/")

    def update(readings: DataFrame, version: int) -> None:
        spark = readings.sparkSession
        before = PROGRESS.read(spark, location, version - 1).collect()  # one row per topic partition
        newest = {r.partition_id: r.newest_arrival for r in before}
        arrivals = readings.where("partition_id is not null").groupBy("partition_id").agg(F.max(F.unix_micros("arrival_ts")).alias("newest"))
        for row in arrivals.collect():
            newest[row.partition_id] = max(row.newest, newest.get(row.partition_id, row.newest))
        published_to = max((r.published_to for r in before), default=0)
        enters = F.greatest(entry_minute(delay_seconds), F.timestamp_micros(F.lit(published_to + MINUTE)))
        keys = ["window_end", "city", "published_at"]
        entries = with_window_end(readings).withColumn("published_at", enters).groupBy(*keys).agg(*first_sums())
        ENTRIES.update(entries.withColumn("bucket", hour_of("published_at")), location, version, merged(keys, added_sums()))
        complete = partitions is not None and len(newest) >= partitions
        until = max(published_to, min(newest.values()) // MINUTE * MINUTE) if complete else published_to
        publish(spark, location, version, published_to, until)
        rows = [(p, n, until, "all") for p, n in newest.items()]
        PROGRESS.update(spark.createDataFrame(rows, f"{PROGRESS.schema}, bucket string"), location, version)

    return keep(messages, location, checkpoint, "window_corrections", update, quarantine, trigger)


def publish(spark: SparkSession, location: str, version: int, after: int, until: int | None) -> int:
    """Append the results of all minutes in ``(after, until]`` and note them as the latest. Returns the last minute."""
    minute = F.unix_micros("published_at")
    first = spark.range(1).select(hour_of(F.timestamp_micros(F.lit(after)))).first()[0]
    hours = {b for b in ENTRIES.buckets(spark, location, version) if b >= first}
    due = ENTRIES.read(spark, location, version, hours).where((minute > after) & (F.lit(until is None) | (minute <= F.lit(until))))
    areas = F.array(
        F.struct(F.col("city").alias("area"), F.lit(False).alias("is_national")), F.struct(F.lit(NATIONAL_AREA).alias("area"), F.lit(True).alias("is_national"))
    )
    steps = due.select("*", F.inline(areas)).groupBy(*RESULT, "published_at").agg(*added_sums())
    # One row per result and minute: late readings of a window come in a limited number of minutes.
    so_far = Window.partitionBy(*RESULT).orderBy("published_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    windows = due.select(hour_of("window_end")).distinct().collect()
    old = LATEST.read(spark, location, version - 1, {r[0] for r in windows})
    old = old.select(*[F.col(c).alias(f"_{c}") for c in old.columns])
    same = F.col("area").eqNullSafe(F.col("_area")) & (F.col("window_end") == F.col("_window_end")) & (F.col("is_national") == F.col("_is_national"))
    sums = {c: (F.sum(c).over(so_far) + F.coalesce(f"_{c}", F.lit(0))).cast(t) for c, t in (("kwh", "decimal(38,10)"), ("kwh_rest", "double"), ("readings", "long"))}
    number = F.count(F.lit(1)).over(so_far) + F.coalesce("_version", F.lit(0))
    results = steps.join(old, same, "left").select(*RESULT, number.cast("int").alias("version"), "published_at", *[c.alias(n) for n, c in sums.items()]).persist()
    rows = results.withColumn("usage_kwh", rounded(F.col("kwh"), F.col("kwh_rest"))).select(*COLUMNS)
    rows.write.mode("overwrite").parquet(f"{location}/{CORRECTIONS}/batch={version}")
    newest = F.max_by(F.struct("version", "published_at", "kwh", "kwh_rest", "readings"), "version").alias("_newest")
    LATEST.update(
        results.withColumn("bucket", hour_of("window_end")), location, version,
        lambda both: both.groupBy("bucket", *RESULT).agg(newest).select("bucket", *RESULT, "_newest.*"), hold=False,
    )
    last = results.agg(F.max(minute)).first()[0]
    results.unpersist()
    return max(after, last or after)


def publish_rest(spark: SparkSession, location: str) -> None:
    """Publish everything gathered so far, once a feed has ended or by the clock. The job must not be running."""
    location = location.rstrip("/")

    def update(version: int) -> None:
        before = PROGRESS.read(spark, location, version - 1).collect()
        ENTRIES.update(ENTRIES.read(spark, location, 0).withColumn("bucket", F.lit("")), location, version)
        last = publish(spark, location, version, max((r.published_to for r in before), default=0), None)
        rows = [(r.partition_id, r.newest_arrival, last, "all") for r in before]
        PROGRESS.update(spark.createDataFrame(rows, f"{PROGRESS.schema}, bucket string"), location, version)

    new_version(spark, location, update)


def read_corrections(spark: SparkSession, location: str) -> DataFrame:
    """All published versions, in the order of ``version`` per window and area."""
    schema = "window_end timestamp, area string, is_national boolean, version int, published_at timestamp, usage_kwh double, readings long, batch long"
    rows = spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{CORRECTIONS}")
    return rows.where(F.col("batch") <= last_version(spark, location)[0]).select(*COLUMNS)

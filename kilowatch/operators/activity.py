"""Per-meter reporting behaviour: sessions, gaps, retries, clocks and delays.

Ordered per-meter scans (sessions, gaps) never put a whole meter in one
task: a relaying gateway can send a large share of all messages. Rows are
partitioned by (meter, time bucket) for one ordered pass; what crosses a
bucket border is resolved on small per-bucket results (session fragments,
first and last times) with a window per meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.keys import bucket_start, hour_start
from kilowatch.functions.sums import as_double, exact_sum, remainder

MICROS = 1_000_000.0


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS)


def meter_sessions(readings: DataFrame, gap_seconds: float = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Sessions of continuous reporting per meter, split by silences of ``gap``.

    A reading starts a new session when it follows the previous reading of
    its meter by ``gap`` or more. One ordered pass over the readings,
    partitioned by (meter, time bucket), cuts each bucket into session
    fragments; the fragments (a handful per meter and bucket) are then
    stitched across bucket borders with a window per meter, so a meter's
    whole history never sits in one task. Columns: meter_id, session_start,
    session_end, readings, usage_kwh.
    """
    gap = F.lit(gap_seconds)
    rows = readings.select("meter_id", "ts", "usage_kwh").withColumn("_bucket", bucket_start(F.col("ts"), bucket_seconds))
    in_bucket = Window.partitionBy("meter_id", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(in_bucket)
    starts = rows.withColumn("_new", F.when(prev.isNull() | (_seconds_between(F.col("ts"), prev) >= gap), 1).otherwise(0))
    cut = starts.withColumn("_piece", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy("meter_id", "_bucket", "_piece").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("readings"),
        exact_sum(F.col("usage_kwh")).alias("_kwh"),
        F.sum(remainder(F.col("usage_kwh"))).alias("_rest"),
    )
    by_meter = Window.partitionBy("meter_id").orderBy("_first", "_bucket", "_piece")
    prev_last = F.lag("_last").over(by_meter)
    joins_previous = (F.col("_piece") == 1) & prev_last.isNotNull() & (_seconds_between(F.col("_first"), prev_last) < gap)
    marked = pieces.withColumn("_start", F.when(joins_previous, F.lit(None)).otherwise(F.col("_first")))
    opened = marked.withColumn(
        "session_start", F.max("_start").over(by_meter.rowsBetween(Window.unboundedPreceding, 0))
    )
    return opened.groupBy("meter_id", "session_start").agg(
        F.max("_last").alias("session_end"),
        F.sum("readings").alias("readings"),
        (as_double(F.sum("_kwh")) + F.sum("_rest")).alias("usage_kwh"),
    )


def meter_reporting_gaps(readings: DataFrame, threshold_seconds: float = 60, bucket_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct reading times of a meter more than ``threshold`` apart.

    Gaps inside a (meter, time bucket) come from one ordered pass; gaps that
    cross a bucket border come from a small per-bucket summary (first and
    last time) ordered per meter.
    """
    times = readings.select("meter_id", "ts").distinct().withColumn("_bucket", bucket_start(F.col("ts"), bucket_seconds))
    in_bucket = Window.partitionBy("meter_id", "_bucket").orderBy("ts")
    inner = times.select("meter_id", F.lag("ts").over(in_bucket).alias("gap_start"), F.col("ts").alias("gap_end"))
    summary = times.groupBy("meter_id", "_bucket").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_meter = Window.partitionBy("meter_id").orderBy("_bucket")
    border = summary.select("meter_id", F.lag("_last").over(by_meter).alias("gap_start"), F.col("_first").alias("gap_end"))
    gaps = inner.unionByName(border)
    seconds = _seconds_between(F.col("gap_end"), F.col("gap_start"))
    return gaps.where(F.col("gap_start").isNotNull() & (seconds > F.lit(threshold_seconds))).select(
        "meter_id", "gap_start", "gap_end", seconds.alias("gap_seconds")
    )


def clock_skew_meters(readings: DataFrame, tolerance_seconds: float = 5) -> DataFrame:
    """Meters with readings stamped later than their arrival plus the tolerance."""
    ahead = _seconds_between(F.col("ts"), F.col("arrival_ts"))
    return (
        readings.groupBy("meter_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(ahead > F.lit(tolerance_seconds), True)).alias("ahead_readings"),
            F.max(ahead).alias("max_ahead_seconds"),
        )
        .where(F.col("ahead_readings") > 0)
    )


def producer_retry_duplicates(readings: DataFrame) -> DataFrame:
    """Meter and time pairs received more than once (producer retries)."""
    return (
        readings.groupBy("meter_id", "ts")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("usage_kwh").alias("distinct_usages"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
    )


def reading_delay_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-delay percentiles per city and hour of reading time.

    ``percentile_approx`` keeps mergeable quantile summaries, so the work is
    partial-aggregated map-side; the rank error is at most count/accuracy.
    """
    delay = _seconds_between(F.col("arrival_ts"), F.col("ts"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (
        readings.withColumn("hour_start", hour_start(F.col("ts")))
        .groupBy("city", "hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.max(delay).alias("max_delay"))
        .select(
            "city",
            "hour_start",
            "readings",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
            "max_delay",
        )
    )


def heavy_hitter_meters(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Message keys holding at least ``share`` of all keyed records.

    Counts are exact: a keyed count is one hash aggregation with map-side
    combining, so even a key holding a third of the records costs one
    partial count per task. The total is a scalar subquery.
    """
    keyed = records.where(F.col("meter_key").isNotNull())
    counts = keyed.groupBy("meter_key").agg(F.count(F.lit(1)).alias("messages"))
    total = keyed.agg(F.count(F.lit(1))).scalar()
    return counts.select("meter_key", "messages", (F.col("messages") / total).alias("share")).where(
        F.col("share") >= F.lit(share)
    )

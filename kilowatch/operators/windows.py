"""Tumbling and sliding window aggregations over readings.

Windows are epoch-aligned ``[start, end)`` intervals of a time column (event
time ``ts`` by default, ``arrival_ts`` for clock windows) and are labelled by
their end. Energy is summed exactly as DECIMAL and rounded once, half to even,
to four places. Every aggregate here is a single hash aggregation with
map-side partial aggregation, so a hot city or meter is reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.keys import window_end
from kilowatch.functions.sums import rounded_total, total
from kilowatch.schema import CONSUMPTION_WINDOW_SECONDS, NATIONAL_AREA


def with_window_end(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    return readings.withColumn("window_end", window_end(F.col(time_col), seconds))


def window_city_consumption(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """Energy per case-sensitive city in each window, rounded to 4 places."""
    return (
        with_window_end(readings, seconds, time_col)
        .groupBy("window_end", "city")
        .agg(rounded_total(F.col("usage_kwh")).alias("usage_kwh"))
    )


def with_national(grouped: DataFrame, measures: list) -> DataFrame:
    """Aggregate per (window, city) and per window in one grouping-sets pass."""
    rolled = grouped.groupingSets([["window_end", "city"], ["window_end"]], "window_end", "city").agg(
        *measures, F.grouping("city").alias("_national")
    )
    is_national = F.col("_national") == 1
    return rolled.select(
        "window_end",
        F.when(is_national, F.lit(NATIONAL_AREA)).otherwise(F.col("city")).alias("area"),
        is_national.alias("is_national"),
        *[c for c in rolled.columns if c not in ("window_end", "city", "_national")],
    )


def window_national_consumption(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """City rows plus one national ``uk`` row per window (the headline result).

    The national row sums every reading of the window, whatever its city.
    """
    return with_national(
        with_window_end(readings, seconds, time_col),
        [rounded_total(F.col("usage_kwh")).alias("usage_kwh")],
    )


def window_city_voltage(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """Lowest minimum and highest maximum voltage per city and window."""
    return (
        with_window_end(readings, seconds, time_col)
        .groupBy("window_end", "city")
        .agg(
            F.bround(F.min("min_voltage"), 4).alias("min_voltage"),
            F.bround(F.max("max_voltage"), 4).alias("max_voltage"),
        )
    )


def window_national_voltage(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS, time_col: str = "ts") -> DataFrame:
    """City voltage ranges plus a national envelope row per window."""
    return with_national(
        with_window_end(readings, seconds, time_col),
        [
            F.bround(F.min("min_voltage"), 4).alias("min_voltage"),
            F.bround(F.max("max_voltage"), 4).alias("max_voltage"),
        ],
    )


def window_total_usage(readings: DataFrame, seconds: float = 1, time_col: str = "ts") -> DataFrame:
    """Unrounded energy of all meters and reading count per window."""
    return (
        with_window_end(readings, seconds, time_col)
        .groupBy("window_end")
        .agg(total(F.col("usage_kwh")).alias("usage_kwh"), F.count(F.lit(1)).alias("readings"))
    )


def window_reading_count(readings: DataFrame, seconds: float = CONSUMPTION_WINDOW_SECONDS) -> DataFrame:
    """Readings and exact distinct meters per city and window."""
    return (
        with_window_end(readings, seconds)
        .groupBy("window_end", "city")
        .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("meter_id").alias("meters"))
    )


def distinct_meters_per_window(readings: DataFrame, seconds: float = 900, relative_sd: float = 0.01) -> DataFrame:
    """Readings and an approximate distinct-meter count per city and window.

    HyperLogLog++ sketches merge map-side, so no group is ever held whole.
    """
    return (
        with_window_end(readings, seconds)
        .groupBy("window_end", "city")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("meter_id", relative_sd).alias("meters"),
        )
    )


def sliding_window_consumption(readings: DataFrame, length_seconds: int = 60, slide_seconds: int = 15) -> DataFrame:
    """Energy per city in windows of ``length`` starting every ``slide``."""
    win = F.window("ts", f"{length_seconds} seconds", f"{slide_seconds} seconds")
    return (
        readings.select(win.end.alias("window_end"), "city", "usage_kwh")
        .groupBy("window_end", "city")
        .agg(rounded_total(F.col("usage_kwh")).alias("usage_kwh"), F.count(F.lit(1)).alias("readings"))
    )


def late_readings(readings: DataFrame, lateness_seconds: float = 30, seconds: float = CONSUMPTION_WINDOW_SECONDS) -> DataFrame:
    """Readings that arrived after their window closed plus the allowed lateness."""
    end = window_end(F.col("ts"), seconds)
    limit = F.timestamp_micros(F.unix_micros(end) + F.lit(int(round(lateness_seconds * 1_000_000))))
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return readings.where(F.col("arrival_ts") > limit).select(
        "partition_id",
        "offset_no",
        "meter_id",
        "city",
        "ts",
        "arrival_ts",
        end.alias("window_end"),
        delay.alias("delay_seconds"),
    )


def city_share_of_national(national: DataFrame) -> DataFrame:
    """Each city's share of its window's national consumption.

    Takes the long output of ``window_national_consumption``; the national
    value is spread to the city rows with a window partitioned by window end
    (a handful of rows per partition key).
    """
    per_window = Window.partitionBy("window_end")
    uk = F.max(F.when(F.col("is_national"), F.col("usage_kwh"))).over(per_window)
    return (
        national.withColumn("uk_kwh", uk)
        .where(~F.col("is_national"))
        .select(
            "window_end",
            F.col("area").alias("city"),
            "usage_kwh",
            "uk_kwh",
            F.when(F.col("uk_kwh") != 0, F.col("usage_kwh") / F.col("uk_kwh")).alias("share"),
        )
    )


def peak_window_per_city(city_windows: DataFrame) -> DataFrame:
    """Per city and day, the window with the most energy; ties go to the earliest."""
    day = F.to_date(F.col("window_end") - F.expr("INTERVAL 15 SECONDS"))
    best = F.min(F.struct((-F.col("usage_kwh")).alias("neg_kwh"), F.col("window_end").alias("end")))
    return (
        city_windows.withColumn("day", day)
        .groupBy("city", "day")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("windows"))
        .select(
            "city",
            "day",
            F.col("best.end").alias("peak_window_end"),
            (-F.col("best.neg_kwh")).alias("peak_kwh"),
            "windows",
        )
    )

"""Outages of substations, put together from the powercuts that their meters report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.keys import bucket_start
from kilowatch.functions.sums import total
from kilowatch.operators.billing import latest_versions
from kilowatch.operators.dimensions import join_dimension
from kilowatch.operators.joins import keyed_join


def with_episode(rows: DataFrame, key: str, gap_seconds: float, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``episode_start``: the time of the first row of the run that a row belongs to.

    Rows of a key belong to one run while each follows the one before by less than the gap. Runs are cut in time
    buckets first and joined across their borders on one small row per piece, so a busy key is never in one task.
    """
    gap = int(gap_seconds * 1_000_000)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy("ts")
    since = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(in_bucket))
    cut = rows.withColumn("_bucket", bucket_start(F.col("ts"), bucket_seconds)).withColumn("_new", F.coalesce(since >= gap, F.lit(True)).cast("int"))
    cut = cut.withColumn("_piece", F.sum("_new").over(in_bucket)).drop("_new")
    pieces = cut.groupBy(key, "_bucket", "_piece").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    in_key = Window.partitionBy(key).orderBy("_first")
    apart = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_key))
    begun = pieces.withColumn("_begun", F.when(F.coalesce(apart >= gap, F.lit(True)), F.col("_first")))
    starts = begun.select(key, "_bucket", "_piece", F.max("_begun").over(in_key).alias("episode_start"))
    return keyed_join(cut, starts, [key, "_bucket", "_piece"]).drop("_bucket", "_piece")


def substation_outages(readings: DataFrame, substations: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """One row per outage: its span, its readings with a powercut, the meters affected and the lowest voltage."""
    measures = ["substation_id", "powercut_duration", "min_voltage"]
    cuts = latest_versions(readings, measures).where("powercut_duration > 0")
    episodes = with_episode(cuts, "substation_id", gap_seconds)
    outages = episodes.groupBy("substation_id", F.col("episode_start").alias("outage_start")).agg(
        F.max("ts").alias("outage_end"),
        F.count(F.lit(1)).alias("cut_readings"),
        F.countDistinct("meter_id").alias("meters"),
        total(F.col("powercut_duration")).alias("total_cut"),
        F.min("min_voltage").alias("lowest_voltage"),
    )
    return join_dimension(outages, substations.select("substation_id", "city"), "substation_id").select(
        "substation_id", "outage_start", "outage_end", "city", "cut_readings", "meters", "total_cut", "lowest_voltage"
    )

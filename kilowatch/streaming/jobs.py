"""Streaming queries built on Spark's own state, and what all streaming jobs share.

Jobs that keep tables exact after every micro-batch are in ``streaming.kept``. Here are
the queries that need no table of their own: a changelog of stateful totals, windows
emitted once when a watermark closes them, and the answering of streamed requests
against stored totals. Each keeps its own checkpoint, so a stopped query resumes where
it left off, and a replayed micro-batch overwrites what it wrote before.

``trigger`` defaults to ``availableNow`` (process what is there, then stop);
pass ``{"processingTime": "15 seconds"}`` to run continuously.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.functions.sums import exact, remainder, rounded, total
from kilowatch.operators import lookups
from kilowatch.sources import storage

DEFAULT_TRIGGER = {"availableNow": True}


def start_query(writer, name: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        writer.queryName(name)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish; when one fails, stop the others and raise its error."""
    try:
        while any([q.isActive for q in queries]):
            for q in queries:
                q.awaitTermination(1)
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            q.stop()


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def changelog_stream(
    readings: DataFrame,
    keys: dict[str, Column],
    location: str,
    checkpoint: str,
    name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running usage total per key, published after each micro-batch.

    The totals are streaming state; each micro-batch writes the new totals
    of the keys it touched into its own ``batch_id`` partition, overwriting
    it, so a replayed batch leaves the changelog unchanged.
    """
    totals = (
        readings.select(*[c.alias(k) for k, c in keys.items()], "usage_kwh")
        .groupBy(*keys)
        .agg(total(F.col("usage_kwh")).alias("total_kwh"), F.count(F.lit(1)).alias("readings"))
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(changelog_writer(f"{location.rstrip('/')}/{name}"))
    return start_query(writer, name, checkpoint, trigger)


def read_changelog(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A changelog table with its ``batch_id`` per row."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}")


def latest_totals(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest total of each key: the row of its highest batch id."""
    latest = F.max_by(F.struct("total_kwh", "readings"), F.col("batch_id"))
    return changelog.groupBy(*keys).agg(latest.alias("_t")).select(*keys, "_t.total_kwh", "_t.readings")


def streamed_window_consumption(readings: DataFrame) -> DataFrame:
    """City and national 15-second windows, each emitted once in append mode.

    ``readings`` carry the event-time watermark that closes windows (for
    example 30 seconds, via ``stream_readings(event_time_delay=...)``). A
    window is emitted once the watermark passes its end; later readings for
    it are dropped. City and national rows come from one grouping-sets
    aggregation.
    """
    framed = readings.withColumn("w", F.window("ts", "15 seconds"))
    rolled = framed.groupingSets([["w", "city"], ["w"]], "w", "city").agg(
        F.sum(exact(F.col("usage_kwh"))).alias("_kwh"), F.sum(remainder(F.col("usage_kwh"))).alias("_rest"), F.grouping("city").alias("_national")
    )
    national = F.col("_national") == 1
    return rolled.select(
        F.col("w.end").alias("window_end"),
        F.when(national, F.lit("uk")).otherwise(F.col("city")).alias("area"),
        national.alias("is_national"),
        rounded(F.col("_kwh"), F.col("_rest")).alias("usage_kwh"),
    )


def store_answer_table(readings: DataFrame, location: str) -> str:
    """Write the stacked totals (function, key, answer) that requests are answered from.

    Returns the folder of all versions. Rerun it to refresh the totals: each run adds a version, so a running answer
    stream is not disturbed and uses the new one from its next micro-batch on.
    """
    path = f"{location.rstrip('/')}/answer_totals"
    lookups.answer_table(readings).write.parquet(f"{path}/{time.time_ns():020d}")
    return path


def newest_answer_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest version of the totals that was written to its end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = sorted(v.getPath().toString() for v in files.listStatus(folder))
    return spark.read.parquet(next(v for v in reversed(versions) if storage.path_exists(spark, f"{v}/_SUCCESS")))


def answer_stream(
    spark: SparkSession,
    requests: DataFrame,
    totals_path: str,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Answer a stream of lookup requests against the stored totals.

    Each micro-batch joins its requests to the newest version of the totals and overwrites its own partition of the
    answers, so each request is answered once, also across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        answers = lookups.join_answers(batch, newest_answer_table(batch.sparkSession, totals_path))
        changelog_writer(f"{location.rstrip('/')}/answers")(answers, batch_id)

    return start_query(requests.writeStream.foreachBatch(write), "answers", checkpoint, trigger)

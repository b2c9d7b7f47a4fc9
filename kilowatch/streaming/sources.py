"""Streaming inputs: raw topic records from Kafka or from replayed files.

The source format and its options are parameters, so one plan serves a live
Kafka topic and a folder of dumped records alike. Progress (offsets or the
files already read) lives in each query's checkpoint, so a restarted query
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.operators.parse import decode_messages
from kilowatch.schema import MESSAGE_SCHEMA, READING_COLUMNS, RECORD_KEY
from kilowatch.sources.storage import path_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows in the topic-dump shape used everywhere else."""
    return records.select(
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("key").cast("string").alias("meter_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("topic"),
    )


def file_table_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a table: a folder of files, or one file on its own."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).load(parent)


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw topic records as an unbounded stream.

    ``fmt='kafka'`` subscribes with the given options (for example
    ``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``);
    ``fmt='text'`` reads one payload per line; any file format with the
    topic-dump columns (Parquet by default) replays a dump.
    """
    options = dict(options or {})
    if fmt == "kafka":
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    if fmt == "text":
        lines = spark.readStream.options(**options).text(path)
        return text_messages(lines)
    stream = file_table_stream(spark, path, MESSAGE_SCHEMA, fmt, max_files_per_trigger)
    return stream.select(*[f.name for f in MESSAGE_SCHEMA.fields])


def text_messages(lines: DataFrame) -> DataFrame:
    """Text lines (column ``value``) as payload-only records."""
    return lines.select(
        F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("long").alias("offset_no"),
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.lit(None).cast("string").alias("meter_key"),
        F.col("value").alias("payload"),
        F.lit(None).cast("string").alias("topic"),
    )


def distinct_stream_records(messages: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a record, however late they or the record come.

    The keys seen so far are streaming state and are never given up, so no record is lost. Keep that state in RocksDB
    on a cluster (``build_session(rocksdb_state=True)``). Jobs that write to a stored table drop copies by
    looking them up there instead.
    """
    return messages.dropDuplicates(RECORD_KEY)


def stream_readings(
    messages: DataFrame,
    dedupe: bool = True,
    columns: list[str] | None = None,
    event_time_delay: str | None = None,
) -> DataFrame:
    """Typed, validated readings of a message stream, each record once.

    A query that emits each event-time window once, when it is complete, passes
    ``event_time_delay``: its watermark is then set on ``ts`` with that delay, and
    readings older than it are left out. Without it no reading is.
    """
    wanted = list(columns) if columns else list(READING_COLUMNS)
    keep = list(dict.fromkeys(RECORD_KEY + ["arrival_ts"] + wanted))
    if event_time_delay:
        decoded = decode_messages(messages).where(F.col("reason").isNull()).select(*keep)
        deduped = decoded.withWatermark("ts", event_time_delay).dropDuplicatesWithinWatermark(RECORD_KEY)
        return deduped.select(*wanted)
    records = distinct_stream_records(messages) if dedupe else messages
    return decode_messages(records).where(F.col("reason").isNull()).select(*wanted)


def stream_rejects(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quarantine rows of a message stream: rejected records with payload and reason."""
    records = distinct_stream_records(messages) if dedupe else messages
    return decode_messages(records).where(F.col("reason").isNotNull()).select(
        "partition_id", "offset_no", "arrival_ts", "payload", "reason"
    )

"""Parquet tables written by the jobs: archive, consumption and voltage.

Tables live in folders under a storage location chosen by the caller. Writes
are idempotent at the level Parquet allows without a transactional table
format: appends add only records or windows not yet stored (an anti-join on
the key, limited to the partitions being written), and replacements
overwrite whole date partitions dynamically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kilowatch.functions.keys import epoch_millis, utc_date
from kilowatch.operators.joins import keyed_join
from kilowatch.operators.wide import consumption_columns, voltage_columns

ARCHIVE = "readings"
CONSUMPTION = "consumption"
VOLTAGE = "voltage"

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("offset_no", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("meter_type", T.StringType()),
        T.StructField("usage_kwh", T.DoubleType()),
        T.StructField("substation_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("max_voltage", T.DoubleType()),
        T.StructField("min_voltage", T.DoubleType()),
        T.StructField("powercut_duration", T.DoubleType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("reading_date", T.DateType()),
    ]
)
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE_SCHEMA.fields]


def _double_table(columns: list[str]) -> T.StructType:
    fields = [T.StructField("window_end", T.TimestampType())]
    fields += [T.StructField(c, T.DoubleType()) for c in columns[1:]]
    fields.append(T.StructField("version", T.LongType()))
    fields.append(T.StructField("window_date", T.DateType()))
    return T.StructType(fields)


def consumption_schema(areas: list[str]) -> T.StructType:
    return _double_table(consumption_columns(areas))


def voltage_schema(areas: list[str]) -> T.StructType:
    return _double_table(voltage_columns(areas))


def table_schemas(areas: list[str]) -> dict[str, tuple[T.StructType, str]]:
    """Schema and partition column of each stored table."""
    return {
        ARCHIVE: (ARCHIVE_SCHEMA, "reading_date"),
        CONSUMPTION: (consumption_schema(areas), "window_date"),
        VOLTAGE: (voltage_schema(areas), "window_date"),
    }


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder))


def table_location(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}"


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its fixed schema; empty if it does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ensure_tables(spark: SparkSession, location: str, areas: list[str]) -> DataFrame:
    """Create missing tables empty; leave existing ones and their rows alone.

    Returns one row per table: (table_name, created).
    """
    created = []
    for name, (schema, partition) in table_schemas(areas).items():
        path = table_location(location, name)
        if path_exists(spark, path):
            created.append((name, False))
            continue
        spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(partition).parquet(path)
        created.append((name, True))
    return spark.createDataFrame(created, "table_name string, created boolean")


def archive_rows(readings: DataFrame) -> DataFrame:
    """Readings in archive form: meter type, epoch milliseconds and UTC date added."""
    return readings.withColumns(
        {"ts_ms": epoch_millis(F.col("ts")), "reading_date": utc_date(F.col("ts"))}
    ).select(*ARCHIVE_COLUMNS)


def gathered(rows: DataFrame, partition: str) -> DataFrame:
    """Rows of a stored partition side by side, so that it gets few files however many tasks made the rows.

    Large partitions are split over several tasks by size.
    """
    return rows.hint("rebalance", F.col(partition))


def append_new(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, key: list[str], partition: str) -> None:
    """Append the rows whose key is not stored yet, partitioned by ``partition``.

    Only partitions that receive rows are read for the anti-join: their values,
    a few dates, are collected first, so that no file of another date is opened.
    A rerun of the same input appends nothing. A table that holds no rows yet (the first load) is written
    directly, evaluating the input once.
    """
    stored = read_stored(spark, path, schema)
    columns = [f.name for f in schema.fields]
    if not any(name.startswith(f"{partition}=") for name in children(spark, path)):
        gathered(rows.select(*columns), partition).write.mode("append").partitionBy(partition).parquet(path)
        return
    touched = [r[0] for r in rows.select(partition).distinct().collect()]
    existing = stored.where(F.col(partition).isin(touched)).select(*key)
    fresh = keyed_join(rows, existing, key, "left_anti")
    gathered(fresh.select(*columns), partition).write.mode("append").partitionBy(partition).parquet(path)


def replace_partitions(rows: DataFrame, path: str, schema: T.StructType, partition: str) -> None:
    """Overwrite exactly the partitions present in ``rows``; others stay."""
    (
        gathered(rows.select(*[f.name for f in schema.fields]), partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def with_window_date(rows: DataFrame, version: int = 0) -> DataFrame:
    """Add ``window_date`` (the UTC date of the window's start) and ``version``."""
    return rows.withColumns(
        {
            "window_date": utc_date(F.col("window_end") - F.expr("INTERVAL 15 SECONDS")),
            "version": F.lit(version).cast("long"),
        }
    )


def latest_windows(stored: DataFrame, columns: list[str]) -> DataFrame:
    """The newest version of every stored window.

    A window table may hold several versions of a window: a streaming job in
    update mode appends a window again whenever late readings change it, and
    a replayed micro-batch appends identical rows again. One aggregation per
    window keeps the row of the highest version.
    """
    values = [c for c in columns if c != "window_end"]
    latest = F.max_by(F.struct(*values), F.col("version"))
    return stored.groupBy("window_end").agg(latest.alias("_v")).select(
        "window_end", *[F.col(f"_v.{c}").alias(c) for c in values]
    )

"""Cut a corpus into contiguous shards of nearly equal size in bytes.

Documents are put in key order by a range partitioning of narrow rows (key,
size and checksum, never the text). Each partition's total gives the position
where the next one starts, so a document's place on the byte line of the whole
corpus is its partition's start plus a running sum inside the partition. The
line is cut at equal targets; a document belongs to the shard that its middle
falls into, which keeps every cut within half a document of its target.

Defined results: a null text has no bytes and a checksum of 0; each document
counts one byte more than its text, so empty ones take part too. Null keys come
first, rows with equal keys follow in order of checksum and size. An empty
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.session import new_work_dir


def balanced_shards(docs: DataFrame, n_shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return per document ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its position in the shard."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("key"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    order = [F.col("key").asc_nulls_first(), F.col("text_crc32"), F.col("size")]
    # Stored once, so that totals and running sums see the same partitions even if an executor is lost between them.
    location = new_work_dir(spark, "shard-order")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    narrow.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).write.parquet(location)
    placed = spark.read.parquet(location)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    lined = (
        placed.withColumns({"end": F.sum("size").over(inside), "row": F.row_number().over(inside)})
        .join(F.broadcast(starts), "part")
        .withColumns({"end": F.col("end") + F.col("bytes_before"), "row": F.col("row") + F.col("rows_before")})
        .withColumn("shard", F.expr(f"(2 * end - size) * {n_shards} div (2 * total)").cast("int"))
    )
    firsts = lined.groupBy("shard").agg(F.min("row").alias("first"))
    return lined.join(F.broadcast(firsts), "shard").select(
        "key", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )

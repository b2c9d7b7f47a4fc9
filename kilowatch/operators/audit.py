"""Account for every delivered record: archived, rejected, lost, repeated or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.operators.joins import keyed_join
from kilowatch.operators.parse import judge_records
from kilowatch.schema import RECORD_KEY


def delivery_audit(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per topic partition of ``messages``, compared with the stored ``archive``.

    Only record keys are compared; payloads stay where they are decoded. Every step adds up within its task first, so
    a busy partition of the topic costs one row per task.
    """
    delivered = messages.groupBy("partition_id").agg(
        F.min("offset_no").alias("first_offset"), F.max("offset_no").alias("last_offset"), F.count(F.lit(1)).alias("_rows")
    )
    stored = archive.select(*RECORD_KEY, F.lit(1).alias("_stored"))
    judged = keyed_join(judge_records(messages, RECORD_KEY, dedupe=True), stored.distinct(), RECORD_KEY, "left")
    good = F.col("_code") == 0
    records = judged.groupBy("partition_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(good).alias("accepted"), F.count_if(~good).alias("rejected"),
        F.count_if(good & F.col("_stored").isNull()).alias("lost"),
    )
    archived = stored.groupBy("partition_id").agg(F.count(F.lit(1)).alias("archived"))
    audit = keyed_join(keyed_join(delivered, records, ["partition_id"]), archived, ["partition_id"], "left")
    return audit.select(
        "partition_id", "first_offset", "last_offset", "records", (F.col("_rows") - F.col("records")).alias("repeats"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "accepted", "rejected", F.coalesce("archived", F.lit(0)).alias("archived"), "lost",
    )

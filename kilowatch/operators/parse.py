"""Decoding and validation of raw meter messages.

A message is one pipe-delimited payload of eight fields:
``ts|meter_id|usage_kwh|substation_id|city|max_voltage|min_voltage|powercut_duration``.
Every field is cleaned (ends trimmed, tabs and newlines removed), the time
must be ``yyyy-M-d H:m:s[.fraction]`` on a real date, and the four numbers
must be finite decimals. A message that fails gets the reason of its first
failing check: too few fields, bad timestamp, then bad number.

Plan shape: a few staged projections decode the fields (each field is
cleaned and checked once), copies of a record are removed on the narrow
decoded rows (a hash aggregation with map-side partial de-duplication), and
only then rows are split into accepted and rejected. A caller names the
columns it needs, so a query on ``ts``, ``city`` and ``usage_kwh`` does not
shuffle the ids or the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.fields import (
    MIN_FIELDS,
    clean_parts,
    field_count,
    parse_number,
    parse_timestamp,
    split_payload,
)
from kilowatch.functions.keys import meter_type
from kilowatch.schema import (
    NUMBER_FIELDS,
    READING_COLUMNS,
    READING_FIELDS,
    REASON_BAD_NUMBER,
    REASON_BAD_TIMESTAMP,
    REASON_TOO_FEW_FIELDS,
    RECORD_KEY,
)


def decode_messages(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the decoded reading fields, ``meter_type`` and ``reason``.

    ``reason`` is null for a well-formed message. All other input columns are
    kept, so record keys and arrival times travel with the reading.

    Decoding is staged over a few projections (split, clean, check, convert)
    so that each field is cleaned and checked once; the optimizer keeps the
    stages apart rather than inlining an expensive column twice.
    """
    base = messages.columns
    parts = messages.withColumn("_parts", split_payload(F.col(payload_col)))
    cleaned = parts.withColumns({"_clean": clean_parts(F.col(payload_col), F.col("_parts")), "_n_fields": field_count(F.col("_parts"))})
    cleaned = cleaned.withColumns({f"_f{i}": F.get("_clean", F.lit(i)) for i in range(MIN_FIELDS)}).drop("_parts", "_clean")
    number_cols = {name: f"_f{READING_FIELDS.index(name)}" for name in NUMBER_FIELDS}
    checked = cleaned.withColumns(
        {"_ts": parse_timestamp(F.col("_f0"))} | {f"_{n}": parse_number(F.col(c)) for n, c in number_cols.items()}
    )
    numbers_ok: Column = F.lit(True)
    for name in NUMBER_FIELDS:
        numbers_ok = numbers_ok & F.col(f"_{name}").isNotNull()
    reason = (
        F.when(F.col("_n_fields") < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.col("_ts").isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
    )
    decoded = [
        F.col("_ts").alias("ts"),
        F.col("_f1").alias("meter_id"),
        F.col("_usage_kwh").alias("usage_kwh"),
        F.col("_f3").alias("substation_id"),
        F.col("_f4").alias("city"),
        F.col("_max_voltage").alias("max_voltage"),
        F.col("_min_voltage").alias("min_voltage"),
        F.col("_powercut_duration").alias("powercut_duration"),
        meter_type(F.col("_f1")).alias("meter_type"),
        reason.alias("reason"),
    ]
    # The decoded fields leave through a one-row generator: predicates on
    # them (a user filter, or a not-null filter inferred from a join) then
    # run on the computed values instead of being pushed below and
    # re-evaluating the decoding inline, possibly ahead of a repartition.
    return checked.select(*base, F.inline(F.array(F.struct(*decoded))))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep each delivered record once.

    Copies of a record (same partition and offset) are identical rows, so a
    ``distinct`` over the record key and the columns in use removes them.
    It runs as a hash aggregation with map-side partial de-duplication; an
    input already hash-partitioned by the record key is not shuffled again.
    Select only the columns a job needs before calling it: a distinct keeps
    every column it is given.
    """
    return df.distinct()


def one_per_key(records: DataFrame) -> DataFrame:
    """One row of each record, whole, whatever its copies hold. Records without a partition or offset all stay.

    Rows go straight to the task of their key, so no task holds more than its share of them. The offset comes first
    because rows are sorted by it fastest.
    """
    unknown = F.col("partition_id").isNull() | F.col("offset_no").isNull()
    key = ["offset_no", "partition_id", "_unknown"]
    return records.withColumn("_unknown", F.when(unknown, F.monotonically_increasing_id())).repartition(*key).dropDuplicates(key).drop("_unknown")


# Outcome codes of a decoded record: 0 accepted, then one per rejection reason.
_REASONS = [REASON_TOO_FEW_FIELDS, REASON_BAD_TIMESTAMP, REASON_BAD_NUMBER]


def judge_records(messages: DataFrame, columns: list[str], dedupe: bool) -> DataFrame:
    """Decoded ``columns`` plus ``_code``, the record's outcome, each record once.

    The outcome travels as an aggregated integer so that selecting accepted
    or rejected rows happens after de-duplication: a filter on a grouping
    column would be pushed below the shuffle and re-run the decoding there.
    """
    reason = F.col("reason")
    code = F.when(reason.isNull(), F.lit(0))
    for i, name in enumerate(_REASONS, start=1):
        code = code.when(reason == F.lit(name), F.lit(i))
    keep = list(dict.fromkeys((RECORD_KEY if dedupe else []) + columns))
    # Only rejected records are shown with their payload; the others don't carry it through the shuffle.
    shown = [F.when(reason.isNotNull(), F.col(c)).alias(c) if c == "payload" else F.col(c) for c in keep]
    narrowed = decode_messages(messages).select(*shown, code.alias("_code"))
    if not dedupe:
        return narrowed
    return narrowed.groupBy(*keep).agg(F.max("_code").alias("_code"))


def _reason_of(code):
    return F.element_at(F.array(*[F.lit(r) for r in _REASONS]), code)


def accepted(judged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The readings among judged records."""
    return judged.where(F.col("_code") == 0).select(*(columns or READING_COLUMNS))


def rejected(judged: DataFrame) -> DataFrame:
    """The quarantine rows among judged records."""
    kept = ["partition_id", "offset_no", "arrival_ts", "payload"]
    return judged.where(F.col("_code") > 0).select(*kept, _reason_of(F.col("_code")).alias("reason"))


def parse_readings(messages: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Typed readings of every well-formed record, each record once.

    Columns: the eight reading fields, ``meter_type``, ``partition_id``,
    ``offset_no`` and ``arrival_ts``, or only ``columns`` when given (the
    narrower the rows, the cheaper the de-duplication shuffle). Set
    ``dedupe=False`` for an input that already holds each record once.
    """
    wanted = list(columns) if columns else list(READING_COLUMNS)
    return accepted(judge_records(messages, wanted, dedupe), wanted)


def malformed_readings(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Quarantine rows: each rejected record with its raw payload and reason."""
    cols = ["partition_id", "offset_no", "arrival_ts", "payload"]
    return rejected(judge_records(messages, cols, dedupe))


def strict_parse_readings(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Readings as in ``parse_readings``, but the job fails on a malformed record.

    The error message names the payload of a rejected record (``null`` for a
    null payload). The check sits in a filter, so pruning cannot drop it.
    """
    failure = F.raise_error(
        F.concat(F.lit("malformed meter message: "), F.coalesce(F.col("payload"), F.lit("null")))
    )
    judged = judge_records(messages, list(READING_COLUMNS) + ["payload"], dedupe)
    return judged.where(F.when(F.col("_code") == 0, F.lit(True)).otherwise(failure)).select(*READING_COLUMNS)


def clean_fields(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """The first eight fields of each long-enough message, cleaned, as text.

    One row per record with a non-null payload of at least eight fields;
    columns ``f1`` to ``f8`` in wire order.
    """
    if dedupe:
        messages = one_per_key(messages.select(*RECORD_KEY, "payload"))
    parts = messages.select(*RECORD_KEY, "payload", split_payload(F.col("payload")).alias("_parts"))
    cleaned = parts.where(field_count(F.col("_parts")) >= MIN_FIELDS).withColumn("_clean", clean_parts(F.col("payload"), F.col("_parts")))
    return cleaned.select(*RECORD_KEY, *[F.get("_clean", F.lit(i)).alias(f"f{i + 1}") for i in range(MIN_FIELDS)])


def ingest_quality_report(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted and rejected record counts per arrival hour and outcome."""
    judged = judge_records(messages, ["arrival_ts"], dedupe)
    outcome = F.when(F.col("_code") == 0, F.lit("accepted")).otherwise(_reason_of(F.col("_code")))
    return (
        judged.select(F.date_trunc("hour", "arrival_ts").alias("arrival_hour"), outcome.alias("outcome"))
        .groupBy("arrival_hour", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def meter_type_counts(readings: DataFrame) -> DataFrame:
    """Readings and distinct meter ids per meter type."""
    return readings.groupBy("meter_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("meter_id").alias("meters"),
    )

"""Corpus queries: each applies one operator to the whole stored tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm import bpe, collocations, decontaminate, html_text, merkle, passages, personal_data, ppm, quality, shards, simhash, token_files
from kilowatch.sources.tables import read_table


def tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    encoded = bpe.encode_texts(read_table(spark, base_dir, "documents"), tokenizer_file())
    return bpe.decode_ids(encoded, tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which benchmark items occur in each document and how many of its words they cover."""
    found = decontaminate.find_passages(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), columns=["doc_id"]
    )
    return found.select(
        "doc.doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
        "spans",
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = html_text.main_text(read_table(spark, base_dir, "pages"), columns=["page_id", "url"])
    return found.select("doc.page_id", "doc.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents")).select(
        F.col("key").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, its chances to reach each grade, and whether it is kept for training."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_grades(docs, quality.graded(read_table(spark, base_dir, "labels")))
    return quality.grade(docs, model, columns=["doc_id"]).select("doc.doc_id", "expected_grade", "reaches", "keep")


def byte_balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen contiguous shards of nearly equal size in bytes."""
    return shards.balanced_shards(read_table(spark, base_dir, "documents")).select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely a model of nine tenths of the documents finds each document; the rest is held out."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10))
    found = ppm.score_documents(read_table(spark, base_dir, "documents"), remainder != 0, ["doc_id"])
    remainder = F.pmod(F.crc32(F.col("doc.doc_id").cast("string")), F.lit(10))
    return found.select("doc.doc_id", F.coalesce(remainder == 0, F.lit(True)).alias("held_out"), *found.columns[1:])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document when passages that an earlier one has are removed."""
    found = passages.without_repeats(read_table(spark, base_dir, "documents"), columns=["doc_id"])
    return found.select(
        "doc.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list every document as read back from them."""
    docs = read_table(spark, base_dir, "documents")
    return token_files.token_file_directory(docs, tokenizer_file(), end_id=2).withColumnRenamed("key", "doc_id")


#: ASCII capitals and the small letters that stand for them.
CAPITALS, SMALL = string.ascii_uppercase, string.ascii_lowercase


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest tree over all documents, and whether it notices that every third text lost its capitals."""
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    later = F.when(altered, F.translate("text", CAPITALS, SMALL)).otherwise(F.col("text"))
    found = merkle.manifest(read_table(spark, base_dir, "documents"), fields, fields | {"text": later})
    return found.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def collocated_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.best_phrases(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    found = personal_data.personal_spans(read_table(spark, base_dir, "documents"), columns=["doc_id"])
    checked = list(personal_data.CHECKED)
    return found.select(
        "doc.doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in checked],
        F.sha2(personal_data.span_list(checked), 256).alias("base_sha256"),
        personal_data.span_list([*checked, "number", "secret"]).alias("spans"),
    )

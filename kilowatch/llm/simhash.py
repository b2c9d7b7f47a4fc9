"""Near-duplicates by SimHash.

A text's fingerprint has 64 bits: a bit is set if it is set in over half of the
hashes of the text's word shingles. Texts are near-duplicates if a chain of
fingerprints with at most ``MAX_BITS`` different bits from one to the next
connects them.

Two different bits touch at most two of a fingerprint's eight bytes, so linked
fingerprints have at least six equal bytes at equal positions. An inverted
index over byte positions finds them: its terms are five bytes at fixed
positions, chosen so that whichever two bytes differ, one term is free of both.
For each pair in a list the equal positional bytes are tallied, pairs with
fewer than six are dropped, and the different bits of the rest are counted.

Fingerprints that are all alike but for three bytes can fill a list with
thousands of entries. Lists over ``PAIRED`` entries are not paired: each entry is
filed under itself and under every fingerprint one free bit away. Two entries
have a file in common exactly if they differ in two bits or fewer, and all
entries of a file are linked through its smallest one. This finds the same
groups with work in proportion to the list.

Equal fingerprints are merged before any of this, so exact copies cost nothing.

Defined results: a null or empty text, or one of white space, has the
fingerprint zero and is linked like any other. Fewer words than a shingle count
as one shingle. Null keys take part; a group's key is its smallest one that is
not null. Repeated rows belong to the same group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kilowatch.llm.components import connected_components
from kilowatch.llm.text import LOWER, slices, with_text
from kilowatch.session import new_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Equal positional bytes that two fingerprints with at most two different bits have at least.
LEAST_EQUAL_BYTES = 6
#: Byte positions left out of each index term: every two positions are left out together by one of them.
LEFT_OUT = (
    (0, 1, 6), (0, 2, 5), (0, 3, 4), (0, 5, 7), (1, 2, 4), (1, 2, 7), (1, 3, 5), (2, 3, 6), (2, 4, 7), (3, 6, 7), (4, 5, 6),
)
#: Longest list whose entries are compared pair by pair.
PAIRED = 32


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhashes(texts: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text, as a signed 64-bit number."""
    words = [text.translate(LOWER).split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for group in words for w in group]
    line = b" ".join(flat)
    sizes = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
    stops = np.cumsum(sizes) - 1
    firsts = np.cumsum(counts) - counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    at = np.arange(shingles.sum()) - np.repeat(np.cumsum(shingles) - shingles - firsts, shingles)
    until = np.minimum(at + shingle, np.repeat(firsts + counts, shingles)) - 1
    parts = map(line.__getitem__, map(slice, (stops[at] + 1 - sizes[at]).tolist(), stops[until].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, len(at))
    out = np.zeros((len(texts), 64), np.uint8)
    filled = np.flatnonzero(shingles)
    if len(filled):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        set_ = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[filled], 0, np.int32)
        out[filled] = 2 * set_ > shingles[filled, None]
    return np.packbits(out, 1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprinted(docs: DataFrame, text_col: str, columns: list[str] | None, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc`` (the given columns) and ``fingerprint``. Only the text goes to Python, where about a megabyte at a time is hashed."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [simhashes(part.column("text").to_pylist(), shingle) for part in slices(iter([rows]), 1 << 20)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return with_text(docs, text_col, columns).select("doc", fingerprint("text").alias("fingerprint"))


def links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that connect distinct ``fingerprint`` values with at most two different bits."""
    masks = [sum(0xFF << (8 * p) for p in left_out) for left_out in LEFT_OUT]
    terms = [F.struct(F.lit(i).alias("term"), F.col("fingerprint").bitwiseAND(signed(~m % (1 << 64))).alias("bytes")) for i, m in enumerate(masks)]
    index = fingerprints.select("fingerprint", F.explode(F.array(*terms)).alias("key")).select("fingerprint", "key.*")
    # A list has at most 2**24 entries, as only three bytes are free.
    lists = index.groupBy("term", "bytes").agg(F.sort_array(F.collect_list("fingerprint")).alias("entries")).where("size(entries) > 1")

    differ = "(a ^ b)"
    equal_bytes = " + ".join(f"int(({differ} & {signed(0xFF << (8 * p))}L) = 0)" for p in range(8))
    paired = (
        lists.where(F.size("entries") <= PAIRED)
        .select("entries", F.posexplode("entries").alias("at", "a"))
        .select("a", F.explode(F.expr("slice(entries, at + 2, size(entries))")).alias("b"))
        .where(f"{equal_bytes} >= {LEAST_EQUAL_BYTES}")
        .where(f"bit_count({differ}) <= {MAX_BITS}")
    )
    free = [[0, *(signed(1 << b) for p in left_out for b in range(8 * p, 8 * p + 8))] for left_out in LEFT_OUT]
    near = F.element_at(F.lit(free), F.col("term") + 1)
    filed = (
        lists.where(F.size("entries") > PAIRED)
        .select("term", F.explode("entries").alias("entry"))
        .select("entry", F.explode(F.transform(near, lambda bit: F.col("entry").bitwiseXOR(bit))).alias("file"))
        .distinct()
        .groupBy("file")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(F.col("entries")[0].alias("a"), F.explode(F.expr("slice(entries, 2, size(entries))")).alias("b"))
    )
    return paired.union(filed)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``group``, the smallest key among a document's near-duplicates."""
    spark = docs.sparkSession
    location = new_work_dir(spark, "simhash")
    fingerprinted(docs, text_col, [id_col], shingle).select(F.col("doc")[id_col].alias("key"), "fingerprint").write.parquet(location)
    found = spark.read.parquet(location)
    return found.join(group_keys(found), "fingerprint", "left").select("key", "fingerprint", "group")


def group_keys(found: DataFrame) -> DataFrame:
    """For every distinct ``fingerprint`` its ``group``: the smallest ``key`` of all that it is connected with."""
    distinct = found.groupBy("fingerprint").agg(F.min("key").alias("key"))
    roots = connected_components(links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("key").alias("group"))
    return rooted.join(groups, "root").select("fingerprint", "group")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, with one of each group of near-duplicates: that with the smallest key."""
    spark = docs.sparkSession
    location = new_work_dir(spark, "simhash-rows")
    rows = fingerprinted(docs, text_col, None).withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(location)
    rows = spark.read.parquet(location)
    # A row's rank: its key, nulls last, then its number, so that exactly one row of a group comes first.
    rank = F.struct(F.col("doc")[id_col].isNull().alias("no_key"), F.col("doc")[id_col].alias("id"), F.col("row"))
    first = group_keys(rows.select("fingerprint", rank.alias("key")))
    kept = first.select(F.col("group.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")

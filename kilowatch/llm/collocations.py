"""Find the phrases whose words belong together, best ones first, in every language.

A phrase of two or three words scores the square of its count over the product of
its parts' counts, for the cut where that is least. Counting all phrases of three
words would cost more than the corpus itself, and few of them matter. Their
beginnings say enough: no phrase is more frequent than its first or its last two
words, so their counts, over those of the first and the last word, bound its score.

Phrases therefore grow best first. After words and pairs are counted, each
language gets a floor, the score of a pair some way below the last place wanted.
Only pairs whose bound reaches the floor grow to three words. If enough phrases at
or above the floor survive, no other can enter the list, ties included, and the
search ends; otherwise the floor drops and more pairs grow.

Words travel as 64-bit hashes of language and word. Which of them matter is told
to tasks by bitmaps of a fixed size; a bit set by chance costs time, never a result.

Defined results: a null language counts as ``und`` and a null text has no words.
Repeated rows count as often as they occur. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kilowatch.llm.text import slices
from kilowatch.session import new_work_dir

#: Times that a phrase must occur.
LEAST = 10
#: A phrase is dropped if a longer one makes up this share of it, in percent.
SHARE = 50
#: Bits of each bitmap (4 MB).
BITS = 1 << 25

#: Ends of pieces that phrases never cross.
STOPS = b".,;:!?\n\x0b\x0c\r"
#: ASCII capitals to small letters and every stop to a full stop.
FOLD = bytes(46 if b in STOPS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(texts: list[bytes], lang: bytes) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The texts' words and stops as numbers, and the word and the hash behind each number. A stop has number 0."""
    joined = b".".join([b"", *texts, b""]).translate(FOLD)
    coded = pa.array(joined.replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
    words = coded.dictionary.to_pylist()
    seed = xxh64_intdigest(lang) & 0xFFFFFFFF
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))
    return coded.indices.to_numpy(), words, hashes.view(np.int64)


def tally(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct row of the columns, and how often the row occurs."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        if column is not columns[1]:
            key = np.unique(key, return_inverse=True)[1]
        key = key * (int(column.max(initial=0)) + 1) + column
    _, places, counts = np.unique(key, return_index=True, return_counts=True)
    return places, counts


def marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether each slot's bit is set."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def pair_slots(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (second.view(np.uint64) >> np.uint64(7)).view(np.int64)) & (BITS - 1)


#: The same for Spark columns ``w1`` and ``w2``, and the slot of a word.
PAIR_SLOT, WORD_SLOT = f"(w1 ^ shiftrightunsigned(w2, 7)) & {BITS - 1}", f"w1 & {BITS - 1}"


def bitmap(rows: DataFrame, slot: str) -> np.ndarray:
    """A bitmap with the slots of all rows set. Spark builds it in pieces; the driver joins them."""
    # The functions number positions from 1.
    position = F.expr(f"({slot}) + 1")
    pieces = rows.groupBy(F.bitmap_bucket_number(position).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for piece, content in pieces.collect():
        start = (piece - 1) * len(content)
        bits[start : start + len(content)] = np.frombuffer(content, np.uint8)
    return bits


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of each language, several megabytes at a time."""
    for batch in slices(batches, 1 << 23):
        found: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found.setdefault(lang, []).append(text)
        yield from found.items()


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``w1`` (hash), ``word`` and ``n`` of every word; the null word stands for all of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in by_language(batches):
            codes, words, hashes = tokens(texts, lang.encode())
            counts = np.bincount(codes, minlength=len(words))
            counts[0] = len(codes) - counts[0]
            columns = [pa.array([lang] * len(words)), pa.array(hashes), pa.array([None, *words[1:]], pa.binary()).cast(pa.string()), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "w1", "word", "n"])

    return docs.mapInArrow(count, "lang string, w1 long, word string, n long").groupBy("lang", "w1", "word").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``w1``, ``w2`` and count ``a`` of neighbouring words that are both marked as frequent."""
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in by_language(batches):
            codes, _, hashes = tokens(texts, lang.encode())
            useful = marked(held.value, hashes & (BITS - 1))
            useful[0] = False
            at = np.flatnonzero(useful[codes[:-1]] & useful[codes[1:]])
            places, counts = tally(codes[at], codes[at + 1])
            first = at[places]
            columns = [hashes[codes[first]], hashes[codes[first + 1]], counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["w1", "w2", "a"])

    return docs.mapInArrow(count, "w1 long, w2 long, a long").groupBy("w1", "w2").agg(F.sum("a").alias("a")).where(f"a >= {LEAST}")


def triple_counts(docs: DataFrame, leading: np.ndarray, trailing: np.ndarray, contending: np.ndarray) -> DataFrame:
    """``w1`` to ``w3`` and count ``a`` of phrases that may reach the floor, or that hold a pair which does."""
    held = docs.sparkSession.sparkContext.broadcast((leading, trailing, contending))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading, trailing, contending = held.value
        for lang, texts in by_language(batches):
            codes, _, hashes = tokens(texts, lang.encode())
            words = hashes[codes]
            slots = pair_slots(words[:-1], words[1:])
            contends = marked(contending, slots)
            grows = marked(leading, slots[:-1]) & marked(trailing, slots[1:]) | contends[:-1] | contends[1:]
            at = np.flatnonzero(grows & (codes[:-2] > 0) & (codes[1:-1] > 0) & (codes[2:] > 0))
            places, counts = tally(codes[at], codes[at + 1], codes[at + 2])
            first = at[places]
            columns = [words[first], words[first + 1], words[first + 2], counts]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["w1", "w2", "w3", "a"])

    counted = docs.mapInArrow(count, "w1 long, w2 long, w3 long, a long")
    return counted.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(f"a >= {LEAST}")


def score(left: str, right: str) -> Column:
    """A million times the squared count over the parts' counts, without its fraction."""
    whole, parts = "cast(a as decimal(15, 0))", f"(cast({left} as decimal(15, 0)) * cast({right} as decimal(15, 0)))"
    return F.expr(f"({whole} * {whole} * 1000000) div {parts}")


def stored(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.parquet(location)


def floors(pairs: DataFrame, place: int) -> DataFrame:
    """``lang`` and ``floor``: the score at this place among the language's pairs, or 0 if it has fewer."""
    # At most a million and one different scores a language, however many pairs there are.
    scores = pairs.groupBy("lang", "score").agg(F.count("*").alias("n"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return scores.withColumn("reached", reached).groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= place, F.col("score"))), F.lit(0)).alias("floor")
    )


def phrases_above(docs: DataFrame, pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """All phrases with a score at or above their language's floor that no longer phrase makes up:
    ``lang``, ``w1`` to ``w3`` (null in pairs), ``a``, ``l``, ``r``, ``score`` and ``floor``."""
    pairs = pairs.join(limits, "lang")
    contending = pairs.where("score >= floor")
    # A phrase's score is at most its pairs' counts over those of its first and its last word.
    bound = "cast(a as decimal(15, 0)) * 1000000 >= cast({} as decimal(15, 0)) * floor"
    triples = triple_counts(
        docs, bitmap(pairs.where(bound.format("n1")), PAIR_SLOT), bitmap(pairs.where(bound.format("n2")), PAIR_SLOT), bitmap(contending, PAIR_SLOT)
    )
    triples = stored(triples, new_work_dir(docs.sparkSession, "triples"))

    inside = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    alone = contending.join(inside, ["w1", "w2"], "left").where(f"longer is null or 100 * longer < {SHARE} * a")
    begins = pairs.select("lang", "floor", "w1", "w2", F.col("a").alias("n12"), "n1")
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("n23"), F.col("n2").alias("n3"))
    cut = triples.join(begins, ["w1", "w2"]).join(ends, ["w2", "w3"]).withColumns({"early": score("n1", "n23"), "late": score("n12", "n3")})
    early = F.col("early") <= F.col("late")
    grown = cut.select(
        "lang", "w1", "w2", "w3", "a", F.when(early, F.col("n1")).otherwise(F.col("n12")).alias("l"),
        F.when(early, F.col("n23")).otherwise(F.col("n3")).alias("r"), F.least("early", "late").alias("score"), "floor",
    ).where("score >= floor")
    return grown.unionByName(
        alone.select("lang", "w1", "w2", F.lit(None).cast("long").alias("w3"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"), "score", "floor")
    )


def best_phrases(docs: DataFrame, most: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, its parts' counts
    ``l`` and ``r``, the language's words ``n`` and ``score``. Ties go to the more frequent phrase, then by its bytes."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text.alias("text"))

    base = new_work_dir(spark, "phrases")
    counted = stored(word_counts(docs).where(f"n >= {LEAST} or word is null"), f"{base}/words")
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", F.col("n").alias("all"))
    pairs = pair_counts(docs, bitmap(words, WORD_SLOT))
    first = words.select("w1", "lang", F.col("n").alias("n1"))
    second = words.select(F.col("w1").alias("w2"), F.col("n").alias("n2"))
    pairs = stored(pairs.join(first, "w1").join(second, "w2").withColumn("score", score("n1", "n2")), f"{base}/pairs")

    place = 2 * most
    while True:
        found = stored(phrases_above(docs, pairs, floors(pairs, place)), f"{base}/above-{place}")
        enough = found.groupBy("lang").agg(F.count("*").alias("n"))
        short = floors(pairs, place).where("floor > 0").join(enough, "lang", "left").where(f"coalesce(n, 0) < {most}")
        if short.isEmpty():
            break
        place *= 8

    # The order of equal scores needs the words themselves.
    best = found.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(f"place <= {most}")
    for w in ("w1", "w2", "w3"):
        best = best.join(words.select(F.col("w1").alias(w), F.col("word").alias(f"{w}_text")), w, "left")
    phrase = F.concat_ws(" ", "w1_text", "w2_text", "w3_text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = best.withColumn("phrase", phrase).withColumn("rank", rank.cast("long")).where(f"rank <= {most}")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")

"""Score documents by prediction by partial matching.

A document's score is the logarithm of the chance that the model gives to its
bytes in order and to its end. Each byte is coded in the context of the ``ORDER``
bytes before it, across words and back to the start of the document:

* A context that was seen in training gives each byte that followed it its count less
  ``DISCOUNT``. What is left over is the chance to escape to the context that is one byte shorter.
* After an escape, the bytes that followed the longer context can't come any more.
  They are excluded, and the others share their part.
* Bytes that followed no context share the last escape equally. So the chances of all
  bytes after any context add up to one.

The longest contexts count every occurrence in the training documents. Shorter ones are asked for
what the longer ones have not seen, so they count a byte once for each context one byte longer.
Contexts of two bytes, which are counted first, count every occurrence too.

A gram is a byte with its context, as a number that starts with the nearest byte of the context. Sorted
grams are thus the trie of all contexts, depth first. The work is spread as follows:

* Contexts of up to two bytes are at most 256 ** 3 counts, which every task gets.
* Longer ones are dealt into shards by their three nearest bytes. A shard holds about
  ``SHARD_GRAMS`` different grams, so the number of shards grows with the corpus. No context is dropped.
* Documents are taken together in slices of ``SLICE_BYTES``. A slice sends each shard its different grams once,
  as packed arrays, and gets their scores back. A passage that many documents share costs little more than one.

Beside it stands a simpler score, from the smoothed frequencies of whole words.

Defined results: capitals count as small letters (ASCII only), and white space between words as one
space. A null or empty text has its end only. A document without a key is not
learned from. With nothing to learn from, all bytes are equally likely. Repeated rows are scored each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import LOWER, doc_schema, slices, with_text
from kilowatch.session import new_work_dir

#: Longest context in bytes.
ORDER = 6
#: Part of a count that each different byte of a context leaves to the escape.
DISCOUNT = 0.75
#: Different grams in a shard, roughly.
SHARD_GRAMS = 1 << 20
#: Bytes of the documents that ask for scores together.
SLICE_BYTES = 1 << 25
#: Bytes that a task turns into grams, or compresses, at once.
PIECE_BYTES = 1 << 22
#: Upper bound on the words that every task holds; the others are joined.
FREQUENT = 1 << 18
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 1 << 18
#: Stands for the end of a document; no word contains it.
END = b"\n"
#: Added to the count of each word in the simpler score.
SMOOTHING = 0.1


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words, then the end."""
    return [*text.translate(LOWER).split(), END]


def line_of(words: list[bytes]) -> bytes:
    """The bytes that are coded."""
    return b" ".join(words[:-1]) + END


def grams_of(line: bytes, order: int) -> Iterator[np.ndarray]:
    """The gram of each byte: the byte in the lowest 8 bits, the nearest byte of its context in the highest."""
    data = np.frombuffer(END * order + line, np.uint8)
    for at in range(0, len(line), PIECE_BYTES):
        part = data[at : at + PIECE_BYTES + order].astype(np.int64)
        grams = part[order:].copy()
        for back in range(1, order + 1):
            grams |= part[order - back : len(part) - back] << 8 * (order + 1 - back)
        yield grams


def shorten(grams: np.ndarray) -> np.ndarray:
    """Grams without the farthest byte of their context."""
    return grams >> 16 << 8 | grams & 255


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct grams with the sums of their counts."""
    grams, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class Counts:
    """Counts of grams, merged whenever as many are waiting as there are already."""

    def __init__(self):
        self.parts, self.waiting, self.held = [], 0, 1 << 18

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((grams, counts))
        self.waiting += len(grams)
        if self.waiting > 2 * self.held:
            self.parts = [self.total()]
            self.waiting = len(self.parts[0][0])
            self.held = max(self.held, self.waiting)

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        return merged([(np.zeros(0, np.int64), np.zeros(0, np.int64)), *self.parts])


def pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers; equal places of all numbers stand together."""
    places = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(places.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(places.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(grams: np.ndarray) -> bytes:
    return pack(np.diff(grams, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.int64))


def find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place in the sorted table for each number, and whether the number is there."""
    places = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return places, table[places] == wanted


class Scores:
    """Scores of grams by a scrambled form of each gram, whose first bits give its place but for a few steps."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray):
        scrambled = self.scramble(grams)
        order = np.argsort(scrambled)
        self.grams, self.scores = scrambled[order], scores[order].astype(np.float64)
        bits = len(grams).bit_length()
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.grams, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    @staticmethod
    def scramble(grams: np.ndarray) -> np.ndarray:
        return grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def total(self, grams: np.ndarray) -> float:
        """Sum of the scores of grams that are all in the table."""
        wanted = self.scramble(grams)
        places = self.first[(wanted >> self.shift).view(np.int64)]
        later = np.flatnonzero(self.grams[places] != wanted)
        while len(later):
            places[later] += 1
            later = later[self.grams[places[later]] != wanted[later]]
        return float(self.scores[places].sum())


class Level:
    """All contexts of one length: what followed them, and how much of the next shorter context that excludes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shorter: Level | None):
        self.grams, self.counts = grams, counts
        if not len(grams):
            return
        starts = np.flatnonzero(np.diff(grams >> 8, prepend=-1))
        self.contexts = grams[starts] >> 8
        self.total, self.kinds = np.add.reduceat(counts, starts), np.diff(starts, append=len(grams))
        if shorter:
            self.excluded = np.add.reduceat(shorter.counts[np.searchsorted(shorter.grams, shorten(grams))], starts)
        else:
            self.excluded = np.zeros(len(starts), np.int64)


def short_levels(grams: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Levels of two, one and no bytes from the counts of grams with two."""
    one, of_one = np.unique(shorten(grams), return_counts=True)
    none, of_none = np.unique(shorten(one), return_counts=True)
    last = Level(none, of_none, None)
    middle = Level(one, of_one, last)
    return [Level(grams, counts, middle), middle, last]


def all_levels(grams: np.ndarray, counts: np.ndarray, short: list[Level]) -> list[Level]:
    """Levels from the longest contexts, whose grams are given, to the shortest."""
    tables = [(grams, counts)]
    while len(tables) < ORDER - 2:
        tables.append(np.unique(shorten(tables[-1][0]), return_counts=True))
    levels = short
    for table in reversed(tables):
        levels = [Level(*table, levels[0]), *levels]
    return levels


def log_chances(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    """Logarithm to base 10 of each byte's chance in its context."""
    scores, rest = np.zeros(len(grams)), np.arange(len(grams))
    excluded = excluded_kinds = np.zeros(len(grams), np.int64)
    for level in levels:
        if len(level.grams) and len(rest):
            context, seen = find(level.contexts, grams >> 8)
            place, found = find(level.grams, grams)
            total, kinds = level.total[context] - excluded, level.kinds[context] - excluded_kinds
            asked = seen & (kinds > 0)
            part = np.where(found, level.counts[place] - DISCOUNT, DISCOUNT * kinds)
            scores[rest[asked]] += np.log10(part[asked] / total[asked])
            rest, grams = rest[~found], grams[~found]
            excluded, excluded_kinds = (np.where(seen, x[context], 0)[~found] for x in (level.excluded, level.kinds))
        grams = shorten(grams)
    scores[rest] -= np.log10(256 - len(levels[-1].grams))
    return scores


def count_words(prepared: DataFrame) -> DataFrame:
    """``n``, the occurrences in training documents, of every ``word`` of the corpus and of every ``gram`` with two bytes of context."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, other, grams = Counter(), set(), Counts()

        def counted() -> pa.RecordBatch:
            words = [*learned, *other.difference(learned)]
            columns = [pa.array(words, pa.binary()), pa.nulls(len(words), pa.int64()), pa.array([learned[w] for w in words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])

        for batch in slices(batches, 1 << 22):
            seen = []
            for text, learn in zip(batch.column("text").to_pylist(), batch.column("learn").to_pylist(), strict=True):
                words = words_of(text)
                (learned if learn else other).update(words)
                if learn:
                    seen.extend(x.astype(np.int32) for x in grams_of(line_of(words), 2))
            if seen:
                found, counts = np.unique(np.concatenate(seen), return_counts=True)
                grams.add(found.astype(np.int64), counts)
            if len(learned) + len(other) > COUNTED_WORDS:
                yield counted()
                learned, other = Counter(), set()
        yield counted()
        found, counts = grams.total()
        yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.binary()), pa.array(found), pa.array(counts)], ["word", "gram", "n"])

    counted = prepared.select("text", "learn").mapInArrow(count, "word binary, gram long, n long")
    return counted.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def shard_borders(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """First three nearest bytes of each shard but the first, so that all shards hold about as many different grams.

    Different grams grow slower than occurrences; a power of 0.75 comes close.
    """
    nearest = (grams & 255) << 16 | grams >> 8
    order = np.argsort(nearest)
    shard = np.cumsum(counts[order] ** 0.75) // SHARD_GRAMS
    return nearest[order][np.flatnonzero(np.diff(shard, prepend=0))]


def ask_shards(lines: DataFrame, borders: np.ndarray) -> DataFrame:
    """What each slice of documents sends to each shard: counts to learn from (``slice`` -1), and the grams to score."""
    schema = "shard int, slice long, grams binary, counts binary"
    held = lines.sparkSession.sparkContext.broadcast(borders)

    def dealt(number: int, grams: np.ndarray, counts: np.ndarray | None) -> Iterator[tuple]:
        shards = np.searchsorted(held.value, grams >> 32, side="right")
        starts = np.flatnonzero(np.diff(shards, prepend=-1)).tolist()
        for a, b in pairwise([*starts, len(grams)]):
            yield int(shards[a]), number, pack_sorted(grams[a:b]), None if counts is None else pack(counts[a:b])

    def asked(number: int, counts: Counts) -> pa.RecordBatch:
        grams, uses = counts.total()
        learned = uses > 0
        rows = [*dealt(-1, grams[learned], uses[learned]), *dealt(number, grams, None)]
        types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["shard", "slice", "grams", "counts"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, waiting, size = None, Counts(), {True: [], False: []}, 0

        def count_waiting() -> None:
            for learn, parts in waiting.items():
                if parts:
                    grams, uses = np.unique(np.concatenate(parts), return_counts=True)
                    counts.add(grams, uses * learn)
                    parts.clear()

        for batch in batches:
            for number, learn, line in zip(*(batch.column(c) for c in ("slice", "learn", "line")), strict=True):
                if number.as_py() != current:
                    count_waiting()
                    if counts.parts:
                        yield asked(current, counts)
                    current, counts, size = number.as_py(), Counts(), 0
                for grams in grams_of(line.as_py(), ORDER):
                    waiting[learn.as_py()].append(grams)
                    size += len(grams)
                    if size > PIECE_BYTES:
                        count_waiting()
                        size = 0
        count_waiting()
        if counts.parts:
            yield asked(current, counts)

    return lines.select("slice", "learn", "line").mapInArrow(ask, schema)


def answer(questions: DataFrame, grams: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``scores`` of the ``grams`` that each slice asked of each shard. A shard learns first, then answers slice by slice."""
    held = questions.sparkSession.sparkContext.broadcast((grams, counts))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, current, learned, levels = short_levels(*held.value), None, Counts(), None
        for batch in batches:
            for shard, number, packed, counts in zip(*batch.columns, strict=True):
                if shard.as_py() != current:
                    current, learned, levels = shard.as_py(), Counts(), None
                grams = unpack_sorted(packed.as_py())
                if number.as_py() < 0:
                    learned.add(grams, unpack(counts.as_py(), np.int64))
                    continue
                if levels is None:
                    levels, learned = all_levels(*learned.total(), short), None
                # Many grams have the same score: each different one is sent once.
                values, which = np.unique(log_chances(levels, grams).astype(np.float32), return_inverse=True)
                row = {"slice": number.as_py(), "grams": packed.as_py(), "scores": pack(values), "which": pack(which.astype(np.uint32))}
                yield pa.RecordBatch.from_pylist([row], made)

    made = pa.schema([("slice", pa.int64()), ("grams", pa.binary()), ("scores", pa.binary()), ("which", pa.binary())])
    in_order = questions.repartition("shard").sortWithinPartitions("shard", "slice")
    return in_order.mapInArrow(answered, "slice long, grams binary, scores binary, which binary")


def pack_lines(lines: DataFrame) -> DataFrame:
    """``rows`` and ``lines`` of each slice, compressed together."""

    def packed(number: int, rows: list[int], lines: list[bytes]) -> pa.RecordBatch:
        text = zstandard.ZstdCompressor(level=3).compress(b"".join(lines))
        return pa.RecordBatch.from_pydict({"slice": [number], "rows": [pack_sorted(np.array(rows, np.int64))], "lines": [text]})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, lines, size = None, [], [], 0
        for batch in batches:
            for number, row, line in zip(*(batch.column(c).to_pylist() for c in ("slice", "row", "line")), strict=True):
                if rows and (number != current or size > PIECE_BYTES):
                    yield packed(current, rows, lines)
                    rows, lines, size = [], [], 0
                current, size = number, size + len(line)
                rows.append(row)
                lines.append(line)
        if rows:
            yield packed(current, rows, lines)

    return lines.select("slice", "row", "line").mapInArrow(collect, "slice long, rows binary, lines binary")


def add_scores(lines: DataFrame, answers: DataFrame) -> DataFrame:
    """``row`` and ``score``, the sum over the bytes of each line. A slice's answers come first, then its lines."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, table = None, [], None
        for batch in batches:
            for number, grams, scores, which, rows, text in zip(*batch.columns, strict=True):
                if number.as_py() != current:
                    current, parts, table = number.as_py(), [], None
                if not rows.is_valid:
                    parts.append((unpack_sorted(grams.as_py()), unpack(scores.as_py(), np.float32)[unpack(which.as_py(), np.uint32)]))
                    continue
                if table is None:
                    table, parts = Scores(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
                # A line holds its end only as its last byte.
                found = zstandard.ZstdDecompressor().decompress(text.as_py()).split(END)[:-1]
                sums = [sum(map(table.total, grams_of(line + END, ORDER))) for line in found]
                yield pa.RecordBatch.from_arrays([pa.array(unpack_sorted(rows.as_py())), pa.array(sums, pa.float64())], ["row", "score"])

    both = answers.unionByName(pack_lines(lines), allowMissingColumns=True)
    in_order = both.repartition("slice").sortWithinPartitions("slice", F.col("rows").isNotNull())
    return in_order.select("slice", "grams", "scores", "which", "rows", "lines").mapInArrow(added, "row long, score double")


def most_frequent(words: DataFrame) -> DataFrame:
    """The words with the most occurrences in training documents, ``FREQUENT`` at most."""
    step = F.floor(F.log2("count") * 8)
    least, rows = None, 0
    for r in sorted(words.where("count > 0").groupBy(step.alias("step")).count().collect(), reverse=True):
        rows += r["count"]
        if rows > FREQUENT:
            break
        least = r["step"]
    return words.where(F.lit(False) if least is None else (F.col("count") > 0) & (step >= least))


def score_documents(docs: DataFrame, learn: Column, columns: list[str], text_col: str = "text") -> DataFrame:
    """Score every whole text with what the documents marked by ``learn`` teach.

    Returns ``doc`` (the given columns), ``n_tokens``, ``n_known`` (tokens that occur in training documents),
    ``train_tokens``, ``base_score`` and ``score``, both logarithms to base 10.
    """
    spark = docs.sparkSession
    base = new_work_dir(spark, "ppm")
    prepared = with_text(docs.withColumn("learn from it", F.coalesce(learn, F.lit(False))), text_col, [*columns, "learn from it"])
    prepared = prepared.withColumn("learn", F.col("doc")["learn from it"])

    count_words(prepared).write.parquet(f"{base}/counts")
    counts = spark.read.parquet(f"{base}/counts")
    short = counts.where("gram IS NOT NULL").select("gram", "n").orderBy("gram").toArrow()
    grams, uses = (short.column(c).to_numpy() for c in ("gram", "n"))
    words = counts.where("word IS NOT NULL").select("word", F.col("n").alias("count"))
    tokens, kinds = (x or 0 for x in words.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first())
    words = words.select("word", "count", F.log10(F.col("count") + SMOOTHING).alias("base"), (F.col("count") > 0).cast("long").alias("known"))
    common = most_frequent(words).toArrow()
    index = {w: i for i, w in enumerate(common.column("word").to_pylist())}
    common_words = spark.sparkContext.broadcast((index, common.column("base").to_numpy()))
    schema = doc_schema(prepared, "n_tokens long, n_known long, base double, words array<binary>, learn boolean, line binary, slice long")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, bases = common_words.value
        number, filled = TaskContext.get().partitionId() << 32, 0
        for batch in slices(batches, 1 << 20):
            rows = []
            for text in batch.column("text").to_pylist():
                found = words_of(text)
                at = np.fromiter(map(index.get, found, repeat(-1)), np.int64, len(found))
                known = at[at >= 0]
                rare = [found[i] for i in np.flatnonzero(at < 0).tolist()]
                line = line_of(found)
                if filled and filled + len(line) > SLICE_BYTES:
                    number, filled = number + 1, 0
                filled += len(line)
                rows.append((len(found), len(known), float(bases[known].sum()), rare, line, number))
            n_tokens, n_known, sums, rare, lines, numbers = zip(*rows, strict=True)
            made = [
                pa.array(n_tokens, pa.int64()),
                pa.array(n_known, pa.int64()),
                pa.array(sums, pa.float64()),
                pa.array(rare, pa.list_(pa.binary())),
                batch.column("learn"),
                pa.array(lines, pa.binary()),
                pa.array(numbers, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *made], schema.names)

    summed = prepared.select("doc", "text", "learn").mapInArrow(add_up, schema).withColumn("row", F.monotonically_increasing_id())
    summed.write.option("compression", "zstd").parquet(f"{base}/documents")
    summed = spark.read.parquet(f"{base}/documents")
    rare_words = summed.select("row", F.explode("words").alias("word")).join(words, "word").groupBy("row")
    rare_words = rare_words.agg(F.sum("known").alias("more_known"), F.sum("base").alias("more_base"))
    scores = add_scores(summed, answer(ask_shards(summed, shard_borders(grams, uses)), grams, uses))
    both = summed.drop("words", "line").join(scores, "row").join(rare_words, "row", "left").na.fill(0, ["more_known", "more_base"])
    divisor = float(np.log10(tokens + SMOOTHING * (kinds + 1)))
    return both.select(
        F.struct(*[F.col("doc")[c].alias(c) for c in columns]).alias("doc"),
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * divisor).alias("base_score"),
        "score",
    )

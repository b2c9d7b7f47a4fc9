"""Remove passages that an earlier document already has.

A byte goes if it is covered by a string of ``LEAST`` bytes that also starts in
a document with a smaller key. The work runs in four steps over slices of a few
megabytes of texts, which are packed and stored once.

1. In every stretch of ``LEAST`` bytes one short gram is its anchor: the one
   with the smallest hash. Equal stretches have equal anchors, so a stretch can
   only repeat if its anchor does. Anchors' hashes are dealt into buckets, and a
   bucket tells each slice which of its anchors other documents have too.
2. The surroundings of these anchors, all that a stretch around the anchor can
   reach, are dealt into shards by the anchor's hash.
3. A shard sorts the suffixes of its distinct surroundings. On their
   Burrows-Wheeler transform, intervals of suffixes are extended backwards by one
   byte at a time, all of a length together. This yields the places where
   neighbouring suffixes share 0, 1, 2 ... bytes, in this order, and stops at
   ``LEAST``. What is not separated by then is a group of suffixes with the same
   ``LEAST`` bytes, and all of them but those of its first document are repeats.
4. Each slice gets the spans found in it and drops them from its texts.

Surroundings that are equal as a whole are merged before suffixes are sorted, so
thousands of copies of a passage cost little more than one.

Defined results: a null or empty text stays empty. A null key counts as larger
than all others. Rows with the same key are one document: they do not make each
other's text a repeat. Strings never reach from one document into the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kilowatch.llm.text import doc_schema, release_memory, slices, with_text
from kilowatch.session import new_work_dir

LEAST = 50
#: Bytes of an anchor.
GRAM = 16
#: Bytes that a stretch can reach before its anchor, and the length of all that stretches around an anchor can cover.
BEFORE = LEAST - GRAM
AROUND = 2 * LEAST - GRAM
#: Bytes of text in a slice.
SLICE_BYTES = 1 << 22
#: Stretches whose anchors are looked for at a time, which bounds the memory this takes.
BLOCK = 1 << 18
#: Shards and buckets for each shuffle partition.
SHARDS_PER_PARTITION = 4
NO_KEY = 2**63 - 1
#: Stands for what lies outside a document; no UTF-8 text contains this byte.
OUTSIDE = np.uint8(255)


def packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed; read back by ``loose``."""
    return pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True) + len(values.tobytes()).to_bytes(8, "little")


def loose(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[:-8], int.from_bytes(data[-8:], "little"), "zstd", asbytes=True), kind)


def anchors_of(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of the stretches that start at each byte marked ``inside``, each once, and their hashes."""
    grams = data.astype(np.uint64)
    for width in (1, 2, 4):
        grams = grams[:-width] | (grams[width:] << np.uint64(8 * width))
    hashes = grams[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ (grams[8:] + np.uint64(0x7F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(29)
    # The smallest hash of each stretch, the leftmost among equals: the position fills the low bits.
    low = np.uint64(31)
    best = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, BEFORE + 1
    while width < wanted:
        step = min(width, wanted - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    chosen = (best[inside] & np.uint64(2**31 - 1)).astype(np.int64)
    chosen = chosen[np.diff(chosen, prepend=-1) > 0]
    return chosen, hashes[chosen]


class Slice:
    """The texts of a slice as one array of bytes, with their anchors."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch, self.texts = batch, batch.column("text").to_pylist()
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.stops = np.cumsum(self.sizes)
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)
        self.keys = batch.column("key").fill_null(NO_KEY).to_numpy()
        self.find_anchors()

    def find_anchors(self) -> None:
        """Set ``anchors``, positions in ascending order, and ``hashes``, one for each."""
        count = max(len(self.data) - LEAST + 1, 0)
        inside = np.ones(count, bool)
        for stop, size in zip(self.stops.tolist(), self.sizes.tolist(), strict=True):
            inside[max(stop - min(size, LEAST - 1), 0) : stop] = False
        anchors, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at in range(0, count, BLOCK):
            chosen, found = anchors_of(self.data[at : at + BLOCK + LEAST - 1], inside[at : at + BLOCK])
            anchors.append(chosen + at)
            hashes.append(found)
        every = np.concatenate(anchors)
        first = np.diff(every, prepend=-1) > 0  # they never step back
        self.anchors, self.hashes = every[first], np.concatenate(hashes)[first]

    def owners(self) -> np.ndarray:
        return np.searchsorted(self.stops, self.anchors, "right")

    def distinct_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The different hashes, and for each whether anchors of more than one document have it."""
        order = np.argsort(self.hashes)
        hashes, keys = self.hashes[order], self.keys[self.owners()][order]
        starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        if not len(starts):
            return hashes, np.zeros(0, bool)
        return hashes[starts], np.minimum.reduceat(keys, starts) < np.maximum.reduceat(keys, starts)


def dealt(places: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of each value below ``count`` that occurs in ``places``."""
    order = np.argsort(places, kind="stable")
    cuts = np.searchsorted(places[order], np.arange(count + 1))
    for place in np.flatnonzero(np.diff(cuts)).tolist():
        yield place, order[cuts[place] : cuts[place + 1]]


def tags(hashes: np.ndarray) -> np.ndarray:
    """The part of a hash that tells anchors of one bucket apart."""
    return (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def places_of(hashes: np.ndarray, count: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(count)).astype(np.int64)


def shared_tags(rows: pa.Table) -> pa.Table:
    """For one bucket: which tags of each slice occur in more than one document."""
    single = [loose(x, "<u4") for x in rows.column("single").to_pylist()]
    several = [loose(x, "<u4") for x in rows.column("several").to_pylist()]
    _, value, counts = np.unique(np.concatenate([*single, *several, *several]), return_inverse=True, return_counts=True)
    shared = np.split(counts[value] > 1, np.cumsum([len(x) for x in single]))
    found = [squeezed(np.concatenate([a[s], b])) for a, b, s in zip(single, several, shared[:-1], strict=True)]
    return pa.table({"slice": rows.column("slice"), "bucket": rows.column("bucket"), "tags": pa.array(found, pa.binary())})


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions ordered by the ``LEAST`` bytes (at least) that follow them.

    Also the rank of each position by fewer bytes, the last that sorting went through, and how many these are.
    """
    size, width = len(text), 7
    padded = np.concatenate([text, np.zeros(width, text.dtype)]).astype(np.int64)
    ranks = np.zeros(size, np.int64)
    for i in range(width):
        ranks = ranks * 257 + padded[i : i + size]
    order, bits = np.argsort(ranks), (size + 1).bit_length()
    while width < LEAST:
        ordered = ranks[order]
        ranks[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        joined, shorter, length = ranks, ranks, width
        for i in range(1, 63 // bits):  # as many ranks in a row as fit into a number
            following = np.zeros_like(ranks)
            following[: max(size - i * width, 0)] = ranks[i * width :]
            joined = joined << bits | following
        ranks, width = joined, width * (63 // bits)
        order = np.argsort(ranks)
    return order, shorter, length


def equal_groups(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its group with the same first ``LEAST`` bytes.

    ``source`` is the backward step read the other way: the row of the suffix that is one byte shorter. Two
    neighbours that begin with the same byte part at length ``l + 1`` if their sources part at length ``l``.
    Sorting has told already which neighbours part at its shorter lengths, so the steps begin after these.
    The text ends with ``OUTSIDE``. Groups hold for suffixes that have ``LEAST`` bytes before the next ``OUTSIDE``;
    this byte sorts last, so the others can be left aside as soon as they reach it.
    """
    order, shorter, known = suffix_order(text)
    row = np.empty_like(order)
    row[order] = np.arange(len(order))
    source = row[np.minimum(order + 1, len(order) - 1)].astype(np.int32)
    ends = np.where(text == OUTSIDE, np.arange(len(text)), len(text))
    room = (np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(text)))[order]
    ranks = shorter[order]
    parted = np.concatenate([[True], ranks[1:] != ranks[:-1]])
    together = np.flatnonzero(~parted & (room > known))
    left, right, room = source[together - 1], source[together], room[together]
    for length in range(known + 1, LEAST + 1):
        groups = np.cumsum(parted, dtype=np.int32)
        apart = groups[right] != groups[left]
        if not apart.any():
            break
        parted[together[apart]] = True
        still = np.flatnonzero(~apart & (room > length))
        together, left, right, room = together[still], left[still], right[still], room[still]
    return order, np.cumsum(parted) - 1


def has_equal(rows: np.ndarray) -> np.ndarray:
    """For each row of bytes, whether another one is the same."""
    _, kind, often = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), return_inverse=True, return_counts=True)
    return often[kind] > 1


def repeats(around: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each surrounding, a row of bytes, the starts of stretches that an earlier document has."""
    kinds, kind = np.unique(around.view(f"V{AROUND}").ravel(), return_inverse=True)
    kinds = kinds.view(np.uint8).reshape(-1, AROUND)
    earliest = np.full(len(kinds), NO_KEY)
    np.minimum.at(earliest, kind, keys)
    outside = np.pad(np.cumsum(kinds == OUTSIDE, 1), ((0, 0), (1, 0)))
    whole = outside[:, LEAST:] == outside[:, :-LEAST]

    # Equal stretches of different surroundings have the same anchor, and half of their other bytes lie on one side of it.
    half = BEFORE // 2
    compared = np.flatnonzero(has_equal(kinds[:, BEFORE - half : LEAST]) | has_equal(kinds[:, BEFORE : LEAST + half]))
    found = np.zeros((len(kinds), BEFORE + 1), bool)
    if len(compared):
        order, groups = equal_groups(np.pad(kinds[compared], ((0, 0), (0, 1)), constant_values=OUTSIDE).ravel())
        line, at = compared[order // (AROUND + 1)], order % (AROUND + 1)
        real = at <= BEFORE
        real[real] = whole[line[real], at[real]]
        line, at, groups = line[real], at[real], groups[real]
        least = np.full(groups.max(initial=0) + 1, NO_KEY)
        np.minimum.at(least, groups, earliest[line])
        found[line, at] = least[groups] < earliest[line]
    return np.where((keys > earliest[kind])[:, None], whole[kind], found[kind])


def repeated_spans(rows: pa.Table) -> pa.Table:
    """For one shard: the spans in each slice that repeat an earlier document."""
    around = np.concatenate([loose(x, "u1") for x in rows.column("around").to_pylist()]).reshape(-1, AROUND)
    keys = [loose(x, "<i8") for x in rows.column("keys").to_pylist()]
    anchors = [loose(x, "<i8") for x in rows.column("anchors").to_pylist()]
    found, at, spans = repeats(around, np.concatenate(keys)), 0, []
    for positions in anchors:
        which, start = np.nonzero(found[at : at + len(positions)])
        starts = np.sort(positions[which] - BEFORE + start, kind="stable")  # nearly in order already
        gaps = np.flatnonzero(np.diff(starts) > 1)
        spans.append(squeezed(np.stack([np.r_[starts[:1], starts[gaps + 1]], np.r_[starts[gaps], starts[-1:]] + LEAST])))
        at += len(positions)
    return pa.table({"slice": rows.column("slice"), "spans": pa.array(spans, pa.binary())})


def without_repeats(docs: DataFrame, columns: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc`` (the given columns), ``n_bytes``, ``spans`` (removed byte ranges, merged) and ``kept``, the
    remaining bytes in a row."""
    spark = docs.sparkSession
    count = SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = docs.columns if columns is None else columns
    prepared = with_text(docs.withColumn("sort key", F.col(id_col).cast("long")), text_col, [*names, "sort key"])
    prepared = prepared.select("doc", "text", F.col("doc")["sort key"].alias("key"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([packed(batch)])], ["slice", "texts"])
            number += 1

    location = new_work_dir(spark, "passages")
    prepared.mapInArrow(pack, "slice long, texts binary").write.option("compression", "none").parquet(location)
    # Said outright, so that both joins below read the same rows and share one shuffle of the texts.
    stored = spark.read.parquet(location).where("slice is not null")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in each_row(batches):
            part = Slice(unpacked(texts))
            hashes, several = part.distinct_hashes()
            rows = [
                (place, number, squeezed(tags(hashes[at][~several[at]])), squeezed(tags(hashes[at][several[at]])))
                for place, at in dealt(places_of(hashes, count), count)
            ]
            if rows:
                yield batch_of(rows, ["bucket", "slice", "single", "several"])

    asked = stored.mapInArrow(ask, "bucket long, slice long, single binary, several binary")
    answers = asked.groupBy("bucket").applyInArrow(shared_tags, "slice long, bucket long, tags binary")
    answers = answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "tags")).alias("shared"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts, shared in each_row(batches):
            part = Slice(unpacked(texts))
            known = [np.uint64(x["bucket"] << 32) | loose(x["tags"], "<u4").astype(np.uint64) for x in shared]
            own = places_of(part.hashes, count).astype(np.uint64) << np.uint64(32) | tags(part.hashes)
            chosen = np.isin(own, np.concatenate(known))
            owners, anchors, hashes = part.owners()[chosen], part.anchors[chosen], part.hashes[chosen]
            rows = []
            for place, at in dealt(places_of(hashes, count), count):
                reach = anchors[at, None] - BEFORE + np.arange(AROUND)
                stops = part.stops[owners[at], None]
                inside = (reach >= stops - part.sizes[owners[at], None]) & (reach < stops)
                around = np.where(inside, part.data[np.clip(reach, 0, len(part.data) - 1)], OUTSIDE)
                rows.append((place, number, squeezed(around), squeezed(part.keys[owners[at]]), squeezed(anchors[at])))
            if rows:
                yield batch_of(rows, ["shard", "slice", "around", "keys", "anchors"])

    around = stored.join(answers, "slice").select("slice", "texts", "shared")
    around = around.mapInArrow(surround, "shard long, slice long, around binary, keys binary, anchors binary")
    found = around.groupBy("shard").applyInArrow(repeated_spans, "slice long, spans binary")
    found = found.groupBy("slice").agg(F.collect_list("spans").alias("found"))
    schema = doc_schema(prepared, "n_bytes long, spans array<struct<start:long,stop:long>>, kept binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, found in each_row(batches):
            batch = unpacked(texts)
            pieces = batch.column("text").to_pylist()
            sizes = [len(t) for t in pieces]
            marks = np.zeros(sum(sizes) + 1, np.int32)
            for data in found or ():
                starts, stops = loose(data, "<i8").reshape(2, -1)
                np.add.at(marks, starts, 1)
                np.add.at(marks, stops, -1)
            gone, at, spans, kept = np.cumsum(marks) > 0, 0, [], []
            for text, size in zip(pieces, sizes, strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[at : at + size], [False]]))).tolist()
                spans.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(b"".join([text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], size], strict=True)]))
                at += size
            made = zip((sizes, spans, kept), (f.dataType for f in schema.fields[1:]), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(x, to_arrow_type(t)) for x, t in made)], schema.names)

    return stored.join(found, "slice", "left").select("slice", "texts", "found").mapInArrow(remove, schema)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield tuple(column[at].as_py() for column in batch.columns)
            release_memory()


def batch_of(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with repeated passages cut out of their text.

    A character that a cut goes through is dropped. Documents of which nothing is left are dropped too, unless they
    were empty before.
    """
    found = without_repeats(docs, id_col=id_col, text_col=text_col).where("n_bytes = 0 or length(kept) > 0")
    before, mark = F.col("doc")[text_col], F.lit("\ufffd")
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    cut = F.when(before.contains(mark), valid).otherwise(F.replace(valid, mark, F.lit("")))
    text = F.when(F.size("spans") == 0, before).otherwise(cut)
    return found.select(*[text.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns])

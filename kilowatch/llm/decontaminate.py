"""Find passages of a benchmark in documents, so that they can be kept out of training data.

Documents are searched shard by shard, a shard being a few megabytes of texts
that one task has at hand. A shard's words are indexed once, by an FM-index:
the Burrows-Wheeler transform of its word sequence in a wavelet matrix, which
counts any word up to any position. All benchmark phrases are then looked up
together by backward search, one word at a time from their last. Occurrences
are located by stepping back to the nearest sampled suffix position, and
overlapping ones are merged into spans.

Words that the benchmark does not have cannot be part of an occurrence. Only
stretches between them that are long enough for the shortest phrase are
indexed, which changes no result and keeps the index small.

Nothing is shuffled. The benchmark is sent to the tasks in blocks of at most
``BLOCK_WORDS`` words; a larger one is searched block after block in one pass
over the documents.

Defined results: a null or empty text has no words and no hits. A benchmark
item without words has no phrase. Items with the same id count as one; an item
whose id is null marks words but is not listed. Repeated documents are each
searched on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import doc_schema, slices, with_text

#: Consecutive words that make an occurrence; an item with fewer is one phrase.
WINDOW_WORDS = 13
#: Words of the benchmark that a task holds at once.
BLOCK_WORDS = 1 << 20
#: Bytes of text in a shard.
SHARD_BYTES = 1 << 23
#: One suffix position in so many is stored.
SAMPLE_EVERY = 8
#: Words are runs of digits, letters and bytes of characters beyond ASCII; capitals count as small letters.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FIELDS = "n_words long, spans array<struct<start:int,stop:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a number sequence by prefix doubling. The last number must be the only smallest one."""
    ranks = np.unique(text, return_inverse=True)[1].astype(np.int64)
    order, step = np.argsort(ranks, kind="stable"), 1
    while True:
        following = np.zeros_like(ranks)
        following[:-step] = ranks[step:] + 1
        keys = ranks * (len(text) + 2) + following
        order = np.argsort(keys, kind="stable")
        ranks = np.empty_like(ranks)
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) > 0)])
        if ranks[order[-1]] == len(text) - 1 or step >= len(text):
            return order
        step *= 2


class WaveletMatrix:
    """Counts of every symbol before every position, one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.bits = range(max(int(symbols.max(initial=0)).bit_length(), 1) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            is_one = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(is_one)]))
            self.zeros.append(len(symbols) - self.ones[-1][-1])
            symbols = np.concatenate([symbols[is_one == 0], symbols[is_one == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            is_one = (symbols >> bit) & 1 == 1
            starts, ends = (np.where(is_one, zeros + ones[x], x - ones[x]) for x in (starts, ends))
        return ends - starts


class FmIndex:
    """Search index over a sequence of positive numbers; 0 stands between separate stretches."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text + 1, [0]])
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.counts = WaveletMatrix(self.last)
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.sample_at, self.samples = np.cumsum(self.sampled) - 1, suffixes[self.sampled]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of phrases, given right-aligned in the rows of a matrix."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for back in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= back) & (low < high))
            symbols = phrases[open_, -back] + 1
            known = symbols < len(self.before) - 1
            high[open_[~known]] = low[open_[~known]]
            open_, symbols = open_[known], symbols[known]
            for edge in (low, high):
                edge[open_] = self.before[symbols] + self.counts.rank(symbols, edge[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, found by stepping back to a sampled one."""
        out, steps, left = np.zeros_like(rows), np.zeros_like(rows), np.arange(len(rows))
        rows = rows.copy()
        while len(left):
            here = self.sampled[rows[left]]
            done = left[here]
            out[done] = self.samples[self.sample_at[rows[done]]] + steps[done]
            left = left[~here]
            symbols = self.last[rows[left]]
            rows[left] = self.before[symbols] + self.counts.rank(symbols, rows[left])
            steps[left] += 1
        return out


class Phrases:
    """The distinct phrases of a benchmark block and the items they come from."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}), 1)}
        owners = defaultdict(set)
        for item, words in items:
            ids = tuple(map(self.vocabulary.__getitem__, words))
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[ids[at : at + window]].add(item)
        self.owners = [sorted(x for x in found if x is not None) for found in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.shortest = int(self.lengths.min(initial=window))
        self.rows = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.rows, owners, strict=True):
            row[window - len(phrase) :] = phrase

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and first word of every occurrence in a word sequence with 0 for other words."""
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids > 0, [False]])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        starts, stops = starts[long], stops[long]
        if not len(starts) or not len(self.rows):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = stops - starts + 1
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        inside = at < np.repeat(stops, sizes)
        text = np.where(inside, ids[np.minimum(at, len(ids) - 1)], 0)
        index = FmIndex(text)
        low, high = index.find(self.rows, self.lengths)
        found = np.repeat(np.arange(len(low)), high - low)
        rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - high, high - low)
        return found, at[index.locate(rows)]


def search(texts: list[bytes], phrases: Phrases) -> tuple[list[int], list[list[tuple[int, int]]], list[list[str]]]:
    """For each text: its number of words, the merged spans of words inside occurrences, the items that occur."""
    numbers, ends, at = [], [], 0
    for text in texts:
        words = words_of(text)
        numbers.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int64, len(words)))
        ends.append(at := at + len(words) + 1)
        numbers.append(np.zeros(1, np.int64))
    counts = np.diff([0, *ends]) - 1
    ends = np.array(ends)
    found, first = phrases.occurrences(np.concatenate(numbers))
    marks = np.bincount(first, minlength=at + 1) - np.bincount(first + phrases.lengths[found], minlength=at + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(marks) > 0, [False]])))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    owner = np.searchsorted(ends, edges[::2], "right")
    base = ends - counts - 1
    for doc, start, stop in zip(owner.tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        spans[doc].append((start - int(base[doc]), stop - int(base[doc])))
    for doc, phrase in np.unique(np.stack([np.searchsorted(ends, first, "right"), found], 1), axis=0).tolist():
        items[doc].update(phrases.owners[phrase])
    return counts.tolist(), spans, [sorted(x) for x in items]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, most: int) -> Iterator[tuple[list, bool]]:
    """The benchmark's items as lists of words, in blocks of about ``most`` words, and whether a block is the last."""
    block, size = [], 0
    rows = benchmark.select(F.col(item_col).cast("string"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text))
        if block and size + len(words) > most:
            yield block, False
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block, True


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    columns: list[str] | None = None,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Search every whole text for the benchmark's phrases.

    Returns ``doc`` (the given columns of the document), ``n_words``, ``spans`` (word positions inside
    occurrences, merged) and ``items`` (ids of the items that occur, sorted as strings).
    """
    prepared = with_text(docs, text_col, columns)
    schema = doc_schema(prepared, "text binary, " + FIELDS)
    empty = {"n_words": F.lit(0).cast("long")} | {k: F.lit(None).cast(schema[k].dataType) for k in ("spans", "items")}
    out = prepared.withColumns(empty)
    for block, is_last in benchmark_blocks(benchmark, item_col, item_text_col, BLOCK_WORDS):
        held = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))

        def find(batches: Iterator[pa.RecordBatch], held=held, is_last=is_last) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, SHARD_BYTES):
                counts, spans, items = search(batch.column("text").to_pylist(), held.value)
                earlier = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                spans = [merged([*((s["start"], s["stop"]) for s in a or ()), *b]) for a, b in zip(earlier[0], spans, strict=True)]
                items = [sorted({*(a or ()), *b}) for a, b in zip(earlier[1], items, strict=True)]
                spans = [[{"start": a, "stop": b} for a, b in x] for x in spans]
                text = pa.nulls(len(batch), pa.binary()) if is_last else batch.column("text")
                made = zip((counts, spans, items), batch.schema.types[2:], strict=True)
                columns = [batch.column("doc"), text, *(pa.array(x, kind) for x, kind in made)]
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

        out = out.mapInArrow(find, schema)
    return out.drop("text")


def hit_words() -> Column:
    """Number of words inside occurrences."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def contaminated() -> Column:
    """Whether at least one word in twenty lies inside occurrences."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, without those that the benchmark contaminates."""
    return find_passages(docs, benchmark, text_col=text_col).where(~contaminated()).select("doc.*")

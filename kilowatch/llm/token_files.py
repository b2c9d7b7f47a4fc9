"""Token-id files with keyed access.

Documents are laid out in ascending key order and cut into shards. A shard
holds the raw ids of its documents one after the other, and an index: a minimal
perfect hash sends a document's key to its slot, and the slot stores the
document's offset, length and a fingerprint of its key. A key is found by one
hash computation, whatever the shard's size; a key that is not in the shard
fails the fingerprint comparison.

The perfect hash has levels. On each level the keys that are left are hashed
into a bit array; keys that are alone in their place stay, the others go on to
the next level. A key's slot is the number of occupied places before its own.

Shards are rows of a Parquet dataset, so they can lie in any store that Spark
writes to. Ids take two bytes where the vocabulary allows it, else four.

Defined results: a null or empty text holds the end id alone. A null key comes
first. Rows with the same key keep one entry each, in order of their text's
hash; they are told apart by their number among equals. An empty table gives
no shards.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from kilowatch.llm.bpe import SEPARATOR_CONTROLS
from kilowatch.session import new_work_dir

#: Ids after which a shard is closed.
SHARD_IDS = 1 << 20
#: Places per key on each level of the perfect hash.
PLACES_PER_KEY = 2
#: Words and word pieces whose ids a Python worker remembers. Pieces are worth more room: most new words consist of known ones.
CACHED_WORDS, CACHED_PIECES = 1 << 19, 1 << 20
#: Words that the tokenizer is given at once.
WORDS_PER_LINE = 100
#: Where a letter meets punctuation. Apostrophes are left out, as endings like 's are tokens of their own.
LETTER, MARK = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-&(-/:-@\[-^`{-~]"
BORDERS = re.compile(f"(?<={LETTER})(?={MARK})|(?<={MARK})(?={LETTER})")

ARROW_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("n_docs", pa.int32()),
        ("n_ids", pa.int64()),
        ("id_bytes", pa.int32()),
        ("payload", pa.binary()),
        ("keys", pa.binary()),
        ("levels", pa.binary()),
        ("level_sizes", pa.list_(pa.int32())),
        ("slots", pa.binary()),
    ]
)
SHARD_SCHEMA = from_arrow_schema(ARROW_SCHEMA)
SLOT = np.dtype([("offset", "<u4"), ("length", "<u4"), ("fingerprint", "<u4")])
KEY = np.dtype([("key", "<i8"), ("is_null", "u1"), ("copy", "<u4")])


def mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Spread 64-bit numbers evenly (a multiply-and-shift finaliser)."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def key_numbers(keys: np.ndarray) -> np.ndarray:
    """One 64-bit number per key: equal only for equal keys, nulls and copies included, but for chance."""
    extra = keys["copy"].astype(np.uint64) * np.uint64(2) + keys["is_null"]
    return mix(keys["key"].view(np.uint64), 101) ^ mix(extra, 102)


class PerfectHash:
    """Minimal perfect hash over distinct 64-bit numbers."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.concatenate([[0], np.cumsum(level, dtype=np.int64)]) for level in levels]
        starts = np.cumsum([0] + [c[-1] for c in counts])
        self.ranks = [c + s for c, s in zip(counts, starts, strict=False)]

    @classmethod
    def build(cls, numbers: np.ndarray) -> PerfectHash:
        levels, left = [], np.unique(numbers)
        while len(left):
            size = PLACES_PER_KEY * len(left) + 1
            places = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(levels)

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        """Slot of each number; -1 where no level has a place for it."""
        out, left = np.full(len(numbers), -1), np.arange(len(numbers))
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = (mix(numbers[left], seed) % np.uint64(len(level))).astype(np.int64)
            here = level[places]
            out[left[here]] = ranks[places[here]]
            left = left[~here]
        return out

    def pack(self) -> tuple[bytes, list[int]]:
        return b"".join(np.packbits(x).tobytes() for x in self.levels), [len(x) for x in self.levels]

    @classmethod
    def unpack(cls, data: bytes, sizes: list[int]) -> PerfectHash:
        levels, at = [], 0
        for size in sizes:
            width = -(-size // 8)
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size).astype(bool))
            at += width
        return cls(levels)


class Shard:
    """One shard's documents, found by key."""

    def __init__(self, row: dict):
        self.index = PerfectHash.unpack(row["levels"], row["level_sizes"])
        self.table = np.frombuffer(row["slots"], SLOT)
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Offset and length of each key's ids; a length of zero where the shard lacks the key."""
        numbers = key_numbers(keys)
        slots = self.index.slots(numbers)
        found = self.table[slots] if len(self.table) else np.zeros(len(keys), SLOT)
        missing = (slots < 0) | (found["fingerprint"] != (numbers >> np.uint64(32)))
        found = found.copy()
        found[missing] = np.zeros((), SLOT)
        return found

    def get(self, key: int, copy: int = 0) -> np.ndarray | None:
        """A document's ids, its end id included; None where the shard lacks the key."""
        place = self.find(np.array([(key, 0, copy)], KEY))[0]
        return self.ids[place["offset"] : place["offset"] + place["length"]] if place["length"] else None


class WordIds(dict):
    """Ids of words, as raw bytes; words it lacks are encoded together by the tokenizer."""

    def __init__(self, spec: str, id_bytes: int):
        super().__init__()
        self.tokenizer, self.kind = Tokenizer.from_str(spec), f"<u{id_bytes}"
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        self.cuts_at_borders = splitter is not None and len(splitter.pre_tokenize_str("a.a")) == 3
        steps = self.tokenizer.normalizer
        self.ignores_case = steps is not None and steps.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self.special = [self.folded(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}

    def folded(self, text: str) -> str:
        """The text with small letters for A-Z where capitals don't matter, so that a word is known wherever it stands."""
        return text.encode().lower().decode() if self.ignores_case else text  # bytes change no other letters

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.kind).tobytes() for x in found]

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word. Most new words are known ones with other punctuation, so the pieces between borders are remembered."""
        if not self.cuts_at_borders:
            return self.encode_pieces(words)
        cut = BORDERS.sub("\n", " ".join(words))
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        new = list(set(cut.split()).difference(self.pieces))
        self.pieces.update(zip(new, self.encode_pieces(new), strict=True))
        found = self.pieces.__getitem__
        return (b"".join(map(found, word.split("\n"))) if "\n" in word else found(word) for word in cut.split(" ") if word)

    def encode_pieces(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words or pieces of them. They go to the tokenizer as lines of text, whose ids are told apart by their offsets."""
        lines = [words[i : i + WORDS_PER_LINE] for i in range(0, len(words), WORDS_PER_LINE)]
        found = self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)
        for line, encoded in zip(lines, found, strict=True):
            starts = np.cumsum([0, *(len(word) + 1 for word in line)])
            ids = np.array(encoded.ids, self.kind)
            cuts = np.searchsorted(np.array([start for start, _ in encoded.offsets], np.int64), starts) * ids.itemsize
            data, cuts = ids.tobytes(), cuts.tolist()
            yield from (data[a:b] for a, b in pairwise(cuts))

    def documents(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts. White space never joins or changes its neighbours' tokens, so words are encoded once."""
        plain = [self.folded(t or "") for t in texts]
        whole = {i for i, t in enumerate(plain) if any(s in t for s in (*SEPARATOR_CONTROLS, *self.special))}
        words = [[] if i in whole else t.split() for i, t in enumerate(plain)]
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list(set().union(*words).difference(self))
        self.update(zip(new, self.encode_words(new), strict=True))
        out = [b"".join(map(self.__getitem__, w)) for w in words]
        for i, ids in zip(whole, self.encode([texts[i] for i in whole]), strict=True):
            out[i] = ids
        return out


@lru_cache(maxsize=2)
def word_ids(spec: str, id_bytes: int) -> WordIds:
    """A Python worker keeps the tokenizer and the words it has met between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordIds(spec, id_bytes)


def build_shard(part: int, number: int, keys: np.ndarray, ids: list[bytes], id_bytes: int) -> dict:
    """Lay out the documents in the given order and index them."""
    lengths = np.array([len(x) // id_bytes for x in ids], np.int64)
    numbers = key_numbers(keys)
    index = PerfectHash.build(numbers)
    slots = np.zeros(len(keys), SLOT)
    at = index.slots(numbers)
    slots["offset"][at], slots["length"][at] = np.cumsum(lengths) - lengths, lengths
    slots["fingerprint"][at] = numbers >> np.uint64(32)
    levels, sizes = index.pack()
    return {
        "part": part,
        "number": number,
        "n_docs": len(keys),
        "n_ids": int(lengths.sum()),
        "id_bytes": id_bytes,
        "payload": b"".join(ids),
        "keys": keys.tobytes(),
        "levels": levels,
        "level_sizes": sizes,
        "slots": slots.tobytes(),
    }


def write_token_files(
    docs: DataFrame, tokenizer_file: str, location: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` and write the shards to ``location``."""
    spark = docs.sparkSession
    text = Path(tokenizer_file).read_text()
    id_bytes = 2 if max(Tokenizer.from_str(text).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    spec = spark.sparkContext.broadcast(text)
    end = np.array([end_id], f"<u{id_bytes}").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_ids(spec.value, id_bytes), TaskContext.get().partitionId()
        held, ids, size, number, last, copy = [], [], 0, 0, None, 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([build_shard(part, number, np.array(held, KEY), ids, id_bytes)], ARROW_SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                texts = encoder.documents(rows.column(1).to_pylist())
                for key, found in zip(rows.column(0).to_pylist(), texts, strict=True):
                    copy = copy + 1 if key == last and (held or number) else 0
                    last = key
                    held.append((key or 0, key is None, copy))
                    ids.append(found + end)
                    size += len(ids[-1]) // id_bytes
                    if size >= SHARD_IDS:
                        yield closed()
                        held, ids, size, number = [], [], 0, number + 1
        if held:
            yield closed()

    chosen = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = chosen.repartitionByRange(parts, F.col("key").asc_nulls_first()).sortWithinPartitions(
        F.col("key").asc_nulls_first(), F.xxhash64("text")
    )
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(location)


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Every document in the files: ``key``, ``start`` (ids of all documents before it), size and the CRC-32 of its ids.

    Each shard's first position follows from the totals of the shards before it, one number per shard.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(location)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                shard, keys = Shard(row), np.frombuffer(row["keys"], KEY)
                places = shard.find(keys)
                ids = [shard.ids[o : o + n].astype("<u4").tobytes() for o, n in zip(places["offset"].tolist(), places["length"].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys["key"].copy(), mask=keys["is_null"].astype(bool)),
                        pa.array(row["base"] + places["offset"].astype(np.int64)),
                        pa.array(places["length"].astype(np.int64)),
                        pa.array([crc32(x) for x in ids], pa.int64()),
                    ],
                    ["key", "start", "n_tokens", "ids_crc32"],
                )

    placed = shards.join(F.broadcast(starts), ["part", "number"])
    return placed.mapInArrow(documents, "key long, start long, n_tokens long, ids_crc32 long")


def token_file_directory(docs: DataFrame, tokenizer_file: str, end_id: int, location: str | None = None) -> DataFrame:
    """Write the token files of all documents and list what they hold, read back through the index."""
    location = location or new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_file, location, end_id)
    return read_token_files(docs.sparkSession, location)

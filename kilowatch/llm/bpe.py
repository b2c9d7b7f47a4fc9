"""Byte-pair encoding and decoding of whole texts.

A word's symbols form a doubly linked list, and every adjacent pair that has a
merge rank waits in a priority queue. The lowest rank is merged first, the
leftmost pair among equals. A queue entry whose symbols have changed since it
was pushed is stale and skipped. Decoding looks up each id's vocabulary string
and concatenates them with the separator of the vocabulary's decoder.

The vocabulary is a ``tokenizers`` JSON file of the kind "BPE with word ends":
NFC, white space collapsed, lower case, one pattern that splits words.

Defined results: a null or empty text has no ids and decodes to the empty
string; repeated rows are encoded each on its own; texts of any length are
encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import release_memory

#: Characters that ``str.split`` takes for white space although Unicode does not.
SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"
#: Words and word pieces whose ids a task remembers. Pieces are worth more room: most new words consist of known ones.
CACHED_WORDS, CACHED_PIECES = 1 << 17, 1 << 19
#: Documents that are encoded into one Arrow batch.
ROWS_PER_BATCH = 1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


class Remembered(dict):
    """A dictionary that computes what it lacks and, when it is full, forgets what was not used lately."""

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordBpe:
    """Encoder for one vocabulary file."""

    def __init__(self, spec: str):
        rules = json.loads(spec)
        model, steps = rules["model"], rules["pre_tokenizer"]["pretokenizers"]
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[vocab[left], vocab[right]] = rank, vocab[left + right]
        letters = byte_characters()
        self.inner = [vocab[c] for c in letters]
        self.last = [vocab[c + self.suffix] for c in letters]
        self.pieces = Remembered(self.encode_piece, CACHED_PIECES)
        self.words = Remembered(self.encode_word, CACHED_WORDS)

    def forget(self) -> None:
        """Drop the remembered words and pieces. An idle worker, or one that decodes, would hold them beside those that encode."""
        for known in (self.words, self.pieces):
            known.clear()
            known.older = {}
        release_memory()

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a word's symbols in order of their rank."""
        merges, end = self.merges, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [
            (*found, i, symbols[i], symbols[i + 1])
            for i in range(end - 1)
            if (found := merges.get((symbols[i], symbols[i + 1])))
        ]
        heapify(queue)
        while queue:
            _, merged, i, left, right = heappop(queue)
            j = after[i]
            if symbols[i] != left or j == end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((merged, symbols[k])):
                    heappush(queue, (*found, i, merged, symbols[k]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))):
                heappush(queue, (*found, h, symbols[h], merged))
        return [s for s in symbols if s >= 0]

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return np.array(self.merge(symbols), "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of a stretch without white space, as little-endian 32-bit numbers."""
        # Lower case letter by letter: a capital sigma at a word's end becomes the ordinary small one.
        word = normalize("NFC", word).replace("Σ", "σ").lower()
        return b"".join([self.pieces[p] for p in self.pattern.findall(word)])

    def encode_plain(self, text: str) -> bytes:
        if any(c in text for c in SEPARATOR_CONTROLS):
            return b"".join(map(self.words.__getitem__, regex.findall(r"\S+", text)))
        return b"".join(map(self.words.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; the strings of special tokens in it become their ids."""
        if not text:
            return b""
        if not any(s in text for s in self.special):
            return self.encode_plain(text)
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += [self.encode_plain(text[at : found.start()]), np.array([self.special[found[0]]], "<u4").tobytes()]
            at = found.end()
        return b"".join([*out, self.encode_plain(text[at:])])


@lru_cache(maxsize=2)
def word_bpe(spec: str) -> WordBpe:
    """The encoder of a vocabulary; a Python worker keeps it between tasks."""
    return WordBpe(spec)


@lru_cache(maxsize=2)
def token_strings(spec: str) -> pa.Array:
    """The vocabulary's string of each id; null where an id has none."""
    rules = json.loads(spec)
    strings = {i: s for s, i in rules["model"]["vocab"].items()} | {t["id"]: t["content"] for t in rules["added_tokens"]}
    return pa.array(map(strings.get, range(max(strings) + 1)), pa.string())


def joined_strings(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """Vocabulary strings of each row's ids, joined as a vocabulary without a decoder does: by one space."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
    tokens = strings.take(ids.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``ids``, the token ids of each whole text."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = word_bpe(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                ids = [codec.encode(text) for text in part.column(1).to_pylist()]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, flat)], ["key", "ids"])
        codec.forget()

    chosen = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"key {kind}, ids array<int>").withColumnRenamed("key", id_col)


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, to ``id_col`` and ``ids``."""
    spec = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = token_strings(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                yield pa.RecordBatch.from_arrays([*part.columns, joined_strings(part.column(1), strings)], ["key", "ids", "decoded"])
        release_memory()

    chosen = encoded.select(F.col(id_col).alias("key"), "ids")
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(decode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", id_col)

"""Document fingerprints from prefix polynomial hashes.

The code points of a text are the coefficients of a polynomial. With the
prefix sums of that polynomial modulo a prime in an array, the hash of any span
follows from two array entries, so two spans are compared without reading them,
and the longest extension that two positions have in common is found by binary
search. Two primes together make a chance equality negligible (one in 2**61).

A fingerprint keeps, for each of ``CELLS`` classes of spans, the smallest hash
among a text's spans of ``SPAN`` code points. Two fingerprints agree in a cell
about as often as the texts share spans, wherever in the texts they stand.

Defined results: a null text counts as empty. The empty text has a fingerprint
of its own, which agrees fully with itself and with no other. A text shorter
than a span is one span. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import doc_schema

PRIMES = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 998_244_353 % (2**31 - 19))
#: Code points in a span.
SPAN = 16
#: Hash values in a fingerprint.
CELLS = 64
#: Digits of one value.
CELL_DIGITS = 4
#: Code points that are hashed together.
SLICE_POINTS = 1 << 20


@lru_cache(maxsize=8)
def power_table(base: int, prime: int, size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)])
    return out


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo ``prime``."""
    return power_table(base, prime, max(2 * SLICE_POINTS, 1 << n.bit_length()))[:n]


class PrefixHashes:
    """Hashes of all spans of a code-point sequence."""

    def __init__(self, points: np.ndarray):
        n = len(points)
        self.sums, self.inverse = [], []
        for base, prime in zip(BASES, PRIMES, strict=True):
            terms = (points.astype(np.uint64) + np.uint64(1)) * powers(base, prime, n) % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]) % np.uint64(prime))
            self.inverse.append(powers(pow(base, -1, prime), prime, n + 1))

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A 62-bit hash of each span, the same wherever equal spans stand."""
        out = np.zeros(len(starts), np.uint64)
        for prime, sums, inverse in zip(PRIMES, self.sums, self.inverse, strict=True):
            p = np.uint64(prime)
            out = (out << np.uint64(31)) | ((sums[stops] + p - sums[starts]) * inverse[starts] % p)
        return out

    def common(self, first: np.ndarray, second: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Longest common extension from each pair of positions, ``most`` at the longest."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.spans(first, first + middle) == self.spans(second, second + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def fingerprint_cells(hashes: PrefixHashes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The fingerprint values of several texts that lie in one sequence: one row each."""
    count = np.maximum(lengths - SPAN + 1, np.minimum(lengths, 1))
    owner = np.repeat(np.arange(len(starts)), count)
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
    values = hashes.spans(at, np.minimum(at + SPAN, (starts + lengths)[owner]))
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    cells = np.full(len(starts) * CELLS, 2**64 - 1, np.uint64)
    np.minimum.at(cells, owner * CELLS + (values >> np.uint64(58)).astype(np.int64), values & np.uint64(2**58 - 1))
    return filled(cells.reshape(-1, CELLS))


def filled(cells: np.ndarray) -> np.ndarray:
    """Give cells without a span the value of the next one that has some, changed by the distance."""
    empty = np.uint64(2**64 - 1)
    out = cells.copy()
    for step in range(1, CELLS):
        lacking = out == empty
        if not lacking.any():
            break
        out = np.where(lacking & (np.roll(cells, -step, 1) != empty), np.roll(cells, -step, 1) + np.uint64(step), out)
    return out


def fingerprint_text(cells: np.ndarray) -> list[str]:
    """Each row as a string of hexadecimal digits."""
    return [row.tobytes().hex() for row in (cells & np.uint64(0xFFFF)).astype(">u2")]


def likeness(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Share of text that pairs of fingerprints indicate in common, from 0 to 1.

    With ``j`` the share of equal cells, two texts of equal length have about ``2j / (1 + j)`` of their spans in common.
    """
    equal = (first & np.uint64(0xFFFF) == second & np.uint64(0xFFFF)).sum(1)
    return 2 * equal / (CELLS + equal)


def compare_columns(columns: list[list[str]]) -> list[list]:
    """Fingerprints of the first column's texts, then for each other column its fingerprints, likeness and common start."""
    places = {text: i for i, text in enumerate(dict.fromkeys(t for column in columns for t in column))}
    points = np.frombuffer("".join(places).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(t) for t in places], np.int64)
    starts = np.cumsum(lengths) - lengths
    hashes = PrefixHashes(points)
    cells = fingerprint_cells(hashes, starts, lengths)
    digits = fingerprint_text(cells)
    base, *others = (np.array([places[t] for t in column], np.int64) for column in columns)
    out = [[digits[i] for i in base]]
    for other in others:
        shared = hashes.common(starts[base], starts[other], np.minimum(lengths[base], lengths[other]))
        out += [[digits[i] for i in other], likeness(cells[base], cells[other]), shared]
    return out


def compare_fingerprints(rows: DataFrame, text_col: str, other_cols: list[str], keep: list[str]) -> DataFrame:
    """Fingerprint a row's text and other versions of it, and compare them.

    Returns ``doc`` (the columns in ``keep``), ``fingerprint`` and, for each other column, a struct of its name with
    its ``fingerprint``, its ``likeness`` to the first text's and ``common``, the code points both begin with.
    """
    names = [text_col, *other_cols]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"text{i}") for i, c in enumerate(names)]
    prepared = rows.select(F.struct(*keep).alias("doc"), *texts)
    kinds = "".join(f", fingerprint{i} string, likeness{i} double, common{i} long" for i in range(1, len(names)))
    schema = doc_schema(prepared, "fingerprint string" + kinds)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[1:]]
            ends = np.cumsum(np.sum([[len(t) for t in c] for c in columns], 0))
            cuts = np.flatnonzero(np.diff(ends // SLICE_POINTS)) + 1
            for at, to in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if at < to:
                    made = [pa.array(x) for x in compare_columns([c[at:to] for c in columns])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), *made], schema.names)

    found = prepared.mapInArrow(compare, schema)
    others = [
        F.struct(F.col(f"fingerprint{i}").alias("fingerprint"), F.col(f"likeness{i}").alias("likeness"), F.col(f"common{i}").alias("common"))
        .alias(name)
        for i, name in enumerate(other_cols, 1)
    ]
    return found.select("doc", "fingerprint", *others)

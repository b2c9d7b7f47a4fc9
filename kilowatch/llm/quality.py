"""Grade documents with an ordinal regression on hashed text.

A document's grade is one of 0 (toxic), 1 (harmless but poor) and 2 (good). The
model has one weight per hashed text feature and one threshold between
neighbouring grades. The weights' sum over a document's features is its score,
and the chance to reach a grade is the logistic function of the score minus the
grade's threshold. All grades share the weights, so the rare lowest one learns
from the others. The expected grade is the sum of these chances.

Features of a whole text are its distinct words in lower case and their first
letters, the punctuation and capitals they come with and how common each such
pattern is, and the share of tokens that are distinct.

The model is fitted by one task on a sample of at most about ``SAMPLE_ROWS``
labelled documents, chosen by a hash of their key; scoring covers every document.

Defined results: a null or empty text has no features and gets the grade of the
thresholds alone. Labels that are null, contradict each other for one document
or name no document are not learned from. Without labels every document is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.llm.text import LOWER, release_memory, slices, with_text

#: Labelled documents that the model is fitted on, about.
SAMPLE_ROWS = 16_000
GRADES = 3
#: Places that features are hashed to.
PLACES = 1 << 18
#: Strength of the pull of weights towards zero, and number of descent steps.
RIDGE, STEPS = 1e-3, 100
#: Words whose features a task remembers.
CACHED_WORDS = 1 << 17

#: Bytes of letters, digits and characters beyond ASCII; the table turns all others into spaces.
WORD_BYTES = bytes(b for b in range(256) if chr(b).isalnum() or b >= 128)
TO_WORD = bytes(b if b in WORD_BYTES else 32 for b in range(256))


def place(feature: bytes) -> int:
    return crc32(feature) % PLACES


class Features(dict):
    """Hashed features of the tokens met so far: the pattern first, then the words and their beginnings."""

    def __missing__(self, token: bytes) -> tuple[int, ...]:
        marks = token.translate(None, WORD_BYTES)[:8]
        words = token.translate(LOWER).translate(TO_WORD).split()
        pattern = place((b" A" if token.isupper() else b" a") + marks)
        found = (pattern, *(place(x) for w in words for x in {w, w[:4]}))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[token] = found
        return found


def feature_places(text: bytes, features: Features) -> np.ndarray:
    """Distinct feature places of a whole text. ``features`` keeps those of its words for the next texts."""
    tokens = text.split()
    distinct = set(tokens)
    found = list(map(features.__getitem__, distinct))
    places = set(chain.from_iterable(found))
    for pattern, count in Counter(map(itemgetter(0), found)).items():
        places.add((31 * pattern + (len(distinct) // count).bit_length()) % PLACES)
    places.add(place(b"distinct %d" % (10 * len(distinct) // max(len(tokens), 1))))
    return np.fromiter(places, np.int32, len(places))


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade`` from the labels ``quality`` and ``toxic``, where they are clear."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1))
    found = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(grade).alias("grade"), F.max(grade).alias("other"))
    return found.where("grade = other").select("doc_id", "grade")


def chances(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Chance to reach each grade above the lowest, one column each."""
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -40, 40)))


def fit(grades: np.ndarray, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the given grades likely (gradient descent with momentum and scaled steps)."""
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used, column = np.unique(np.concatenate(texts), return_inverse=True)
    often = np.bincount(column) >= 5
    owner, column = owner[often[column]], column[often[column]]
    values = np.concatenate([np.zeros(len(used)), np.linspace(-1, 1, GRADES - 1)])
    speed, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[: len(used)], values[len(used) :]
        scores = np.bincount(owner, weights[column], len(texts))
        reach = chances(scores, thresholds)
        # With edges 1 and 0 outside, a grade's chance is the difference of two neighbours in this table.
        edges = np.hstack([np.ones((len(texts), 1)), reach, np.zeros((len(texts), 1))])
        rows = np.arange(len(texts))
        above, below = edges[rows, grades], edges[rows, grades + 1]
        chance = np.maximum(above - below, 1e-9)
        slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
        by_score = (slope_below - slope_above) / len(texts)
        by_threshold = [(slope_above[grades == k].sum() - slope_below[grades == k - 1].sum()) / len(texts) for k in range(1, GRADES)]
        slope = np.concatenate([np.bincount(column, by_score[owner], len(used)) + RIDGE * weights, by_threshold])
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        values -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        values[len(used) :] = np.maximum.accumulate(values[len(used) :])
    weights = np.zeros(PLACES)
    weights[used] = np.where(often, values[: len(used)], 0)
    return weights, values[len(used) :]


def fit_grades(docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text", most: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on documents whose ``grades`` (``doc_id``, ``grade``) are known."""
    share = min(1.0, most / max(grades.count(), 1))
    sample = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    known = texts.join(F.broadcast(sample), "doc_id").select("grade", "text")  # at most about SAMPLE_ROWS pairs of numbers

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in slices(batches, 1 << 22):
            found = [feature_places(t, features).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], ["grade", "places"])

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in zip(b.column("grade").to_pylist(), b.column("places").to_pylist(), strict=True)]
        if rows:
            rows.sort()
            weights, thresholds = fit(np.array([g for g, _ in rows]), [np.frombuffer(p, np.int32) for _, p in rows])
            yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f8").tobytes()]), pa.array([thresholds.tobytes()])], ["weights", "thresholds"])

    model = known.mapInArrow(extract, "grade int, places binary").repartition(1).mapInArrow(fit_all, "weights binary, thresholds binary").first()
    if model is None:
        return np.zeros(PLACES), np.full(GRADES - 1, -40.0)
    return np.frombuffer(model[0]), np.frombuffer(model[1])


def grade(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], columns: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """Grade every whole text: ``doc`` (the given columns), ``expected_grade``, ``reaches`` (chance of each grade
    above the lowest, or a higher one) and ``keep``: whether the top grade is more likely than all others together.

    Only the text goes to Python and only its grade comes back; the row itself waits in Spark."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def reach(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (weights, thresholds), features = held.value, Features()
        for texts in batches:
            scores = np.array([weights[feature_places(t.as_py(), features)].sum() for t in texts])
            yield pa.array(list(chances(scores, thresholds)), pa.list_(pa.float64()))
        features.clear()
        release_memory()

    graded_docs = with_text(docs, text_col, columns).select("doc", reach("text").alias("reaches"))
    expected = F.aggregate("reaches", F.lit(0.0), lambda total, chance: total + chance)
    return graded_docs.select("doc", expected.alias("expected_grade"), "reaches", (F.element_at("reaches", -1) >= 0.5).alias("keep"))


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents, all columns unchanged, that the model expects to be good."""
    return grade(docs, fit_grades(docs, graded(labels), text_col=text_col), text_col=text_col).where("keep").select("doc.*")

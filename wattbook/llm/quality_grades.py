"""Document quality by ordinal regression on graded ratings.

A document gets one score: the sum of shared weights of its hashed words. Ordered
thresholds cut the score into grades (a cumulative link model), so ratings of all
grades train the same weights. The model gives the expected grade and the
probability of reaching a grade, by which documents are selected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import small_batches
from .word_memo import WordMemo

# Weights; words share one if their hashes meet.
WEIGHTS = 1 << 18
# Most rated documents that a model is fitted on: those with the smallest id hashes.
# The driver holds their word numbers, about 1.5 KB each.
SAMPLE = 12_000
STEPS = 200
# A weight that rated documents use less often stays 0.
MIN_USES = 10
RATE = 0.05
RIDGE = 6e-4


_MARKS = re.compile(r"\W*")


def _slot(feature: str) -> int:
    return crc32(feature.encode()) % WEIGHTS


def word_slots(word: str) -> tuple[int, ...]:
    """Weights of a word as written: for the word itself, and for unusual marks around it."""
    start = _MARKS.match(word).end()
    end = len(word) - _MARKS.match(word[::-1]).end() if start < len(word) else start
    before, core, after = word[:start], word[start:end], word[end:]
    slots = (_slot(core.lower()),) if core else ()
    return slots if before + after in ("", ".", ",") else (*slots, _slot(f"{before} {after}"))


def repetition_slot(words: int, distinct: int) -> int:
    """The weight for how much a text of this length repeats itself."""
    return _slot(f" repeats {words.bit_length()} {10 * distinct // max(1, words)}")


@dataclass
class GradeModel:
    """Weights of the words, and the thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """For each score the probabilities of grade 1 or more, 2 or more, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(grades: np.ndarray, slots: list[np.ndarray], n_grades: int) -> GradeModel:
    """Maximum likelihood with a small ridge, by adaptive gradient steps.

    ``slots`` has the weights that each rated document uses.
    """
    n = len(slots)
    if not n:
        return GradeModel(np.zeros(WEIGHTS), np.full(n_grades - 1, -50.0))
    flat = np.concatenate(slots)
    doc = np.repeat(np.arange(n), [len(s) for s in slots])
    common = np.bincount(flat, minlength=WEIGHTS) >= MIN_USES
    flat, doc = flat[common[flat]], doc[common[flat]]
    each, ends = np.arange(n), np.array([[0.0], [1.0]])
    reached = np.array([(grades > k).mean() for k in range(n_grades - 1)]).clip(0.01, 0.99)
    thresholds = np.log(1 / reached - 1)
    weights, slow, fast = np.zeros((3, WEIGHTS))
    for step in range(1, STEPS + 1):
        scores = np.bincount(doc, weights[flat], n)
        cut = 1 / (1 + np.exp(np.clip(scores[:, None] - thresholds, -50, 50)))
        below = np.hstack([np.tile(ends[0], (n, 1)), cut, np.tile(ends[1], (n, 1))])
        upper, lower = below[each, grades + 1], below[each, grades]
        gradient = np.bincount(flat, (1 - upper - lower)[doc], WEIGHTS) / n + RIDGE * weights
        slow = 0.9 * slow + 0.1 * gradient
        fast = 0.99 * fast + 0.01 * gradient ** 2
        weights = weights - RATE * slow / (1 - 0.9 ** step) / (
            np.sqrt(fast / (1 - 0.99 ** step)) + 1e-8)
        slope = cut * (1 - cut) / np.maximum(upper - lower, 1e-9)[:, None]
        up = np.array([slope[grades == k, k].sum() - slope[grades == k + 1, k].sum()
                       for k in range(n_grades - 1)])
        thresholds = np.maximum.accumulate(thresholds + up / n)
    return GradeModel(weights, thresholds)


def text_slots(text: str | None) -> np.ndarray:
    """The weights that a whole text uses; each distinct word counts once."""
    words = (text or "").split()
    distinct = set(words)
    slots = [slot for word in distinct for slot in word_slots(word)]
    return np.array([*slots, repetition_slot(len(words), len(distinct))], dtype=np.int32)


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE,
               id_column: str = "doc_id", text_column: str = "text") -> GradeModel:
    """Fit on at most ``sample`` documents that ``ratings`` (``doc_id``, ``grade`` from 0)
    grades; ratings without a grade are left out, and of several the lowest counts.

    Without any rated document the model puts everything in the highest grade.
    """
    chosen = (
        ratings.filter("doc_id is not null and grade is not null")
        .groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grades, texts in small_batches(batches):
            slots = pa.array([text_slots(text) for text in texts.to_pylist()], pa.list_(pa.int32()))
            yield pa.record_batch([grades, slots], names=["grade", "slots"])

    # The sample's size is bounded, so it can go to every task and back to the driver.
    rated = (
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("_text"))
        .join(F.broadcast(chosen), "doc_id")
        # One text for each rating, also if its document is repeated.
        .groupBy("doc_id", "grade").agg(F.min("_text").alias("_text")).select("grade", "_text")
        .mapInArrow(number, "grade int, slots array<int>").toArrow()
    )
    slots = rated["slots"].combine_chunks()
    ends = np.cumsum(slots.value_lengths().to_numpy(zero_copy_only=False)) if len(slots) else []
    parts = np.split(slots.flatten().to_numpy(), ends[:-1]) if len(slots) else []
    return fit(rated["grade"].to_numpy(), parts, n_grades)


def _scorer(model: GradeModel):
    """A function from texts to the model's grade probabilities."""
    weights = model.weights
    words = WordMemo(lambda word: float(sum(weights[slot] for slot in word_slots(word))))

    def score(texts: list[str | None]) -> np.ndarray:
        scores = []
        for text in texts:
            found = (text or "").split()
            distinct = set(found)
            scores.append(sum(map(words.__getitem__, distinct))
                          + weights[repetition_slot(len(found), len(distinct))])
        return model.at_least(np.array(scores))

    return score


def grade_documents(docs: DataFrame, model: GradeModel, grade: int, min_probability: float = 0.6,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every document its ``expected_grade``, the ``probability`` of ``grade`` or
    more, and whether it is ``selected``: whether that reaches ``min_probability``.

    A null text is empty; repeated rows are graded alike. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for doc_ids, texts in small_batches(batches):
            reached = score(texts.to_pylist())
            tail = reached[:, grade - 1]
            yield pa.record_batch(
                [doc_ids, pa.array(reached.sum(axis=1)), pa.array(tail),
                 pa.array(tail >= min_probability)],
                names=["doc_id", "expected_grade", "probability", "selected"])

    return docs.select(F.col(id_column).cast("bigint"), F.col(text_column)).mapInArrow(
        run, "doc_id bigint, expected_grade double, probability double, selected boolean")


def select_documents(docs: DataFrame, model: GradeModel, grade: int, min_probability: float = 0.6,
                     text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``grade_documents`` selects, with all their columns."""
    column = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(model)
        for batch in batches:
            if batch.num_rows:
                reached = score(batch.column(column).to_pylist())[:, grade - 1]
                yield batch.filter(pa.array(reached >= min_probability))

    return docs.mapInArrow(run, docs.schema)


def ratings_of_labels(labels: DataFrame) -> DataFrame:
    """Grades from the flags ``toxic`` and ``quality``: 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1)
                         .alias("grade"))

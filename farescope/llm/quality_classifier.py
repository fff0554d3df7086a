"""Text quality by logistic regression on hashed word n-grams.

A text is cut into runs of letters and digits and runs of other marks, letters
in lower case; a run equal to the one before it becomes the mark "again", so
that senseless repetition looks alike in every language. Single runs and pairs
of neighbours are hashed into a fixed number of features. The weights are
learned with follow-the-regularised-leader updates, one text at a time, and a
score is a sparse dot product: sums of weights over the features of a text.

Learning uses a bounded sample of labelled texts, chosen by a hash of their id.
Its features are made on the executors; only those of the sample reach the
session's own process, where the updates run in sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farescope.llm import words as W

SAMPLE_TEXTS = 8_000
FEATURE_BITS = 18
_MARKS = W.UNSPACED & ~W.ALPHANUMERIC
_AGAIN = np.uint64(0xA5A5_5A5A_0F0F_F0F0)


@dataclass
class QualityModel:
    """One weight for each hashed feature, and the weight all texts have in common."""

    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts, one text after another, and how many each has."""
    words, marks = W.hashed_words(texts, W.ALPHANUMERIC), W.hashed_words(texts, _MARKS)
    order = np.argsort(np.concatenate([words.starts, marks.starts]), kind="stable")
    runs = np.concatenate([words.hashes, marks.hashes])[order]
    owner = np.concatenate([words.text_of_word, marks.text_of_word])[order]
    together = owner[1:] == owner[:-1]
    again = np.flatnonzero(together & (runs[1:] == runs[:-1])) + 1
    runs[again] = _AGAIN
    pairs = W.rolling(runs, 2)[together] if len(runs) > 1 else runs[:0]
    owners = np.concatenate([owner, owner[1:][together]])
    features = (np.concatenate([W.mix(runs, 1), pairs]) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)
    return features[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(texts))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``sample_texts`` labelled documents are used. Labels without an id
    or a value are ignored; of several labels of one document the mean counts,
    one half as good. Without labels every text scores one half.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInArrow(
        _sample_features, "doc_id long, good boolean, features binary, times binary")
    rows = sorted(found.toArrow().to_pylist(), key=lambda row: (hash((row["doc_id"], 7)), row["features"], row["times"]))
    return _follow_the_regularised_leader([(np.frombuffer(r["features"], np.uint32), np.frombuffer(r["times"], np.uint32), r["good"]) for r in rows])


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct features and how often it has them, which bounds its size."""
    for batch in W.small_batches(batches):
        features, counts = text_features(batch.column("text"))
        ends = np.cumsum(counts)
        parts = [np.unique(features[end - count : end], return_counts=True) for end, count in zip(ends, counts)]
        columns = (pa.array([part[number].astype(np.uint32).tobytes() for part in parts], pa.binary()) for number in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), *columns], ["doc_id", "good", "features", "times"])


def _follow_the_regularised_leader(
    texts: list[tuple[np.ndarray, np.ndarray, bool]], passes: int = 4, rate: float = 0.3, l1: float = 0.02, l2: float = 0.5
) -> QualityModel:
    size = (1 << FEATURE_BITS) + 1  # the last feature is the one of all texts
    leader, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = leader[at]
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(passes):
        for features, times, good in texts:
            at = np.append(features, size - 1).astype(np.int64)
            values = np.append(times / np.sqrt(max(times.sum(), 1)), 1.0)
            now = weights(at)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - good
            step = error * values
            grown = squares[at] + step * step
            leader[at] += step - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    final = weights(slice(None))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1]))


def quality_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Scores from 0 to 1; a text without words has the score of the common weight."""
    features, counts = text_features(texts)
    sums = np.bincount(np.repeat(np.arange(len(counts)), counts), model.weights[features], minlength=len(counts))
    return 1 / (1 + np.exp(-np.clip(model.bias + sums / np.sqrt(np.maximum(counts, 1)), -30, 30)))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(quality_scores(batch.column("text"), shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns as they are, with a score of ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            yield batch.filter(pa.array(quality_scores(batch.column("text"), shared.value) >= least))

    return docs.mapInArrow(keep, docs.schema)


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))

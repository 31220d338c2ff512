"""Toxicity classifier: a linear model over character n-grams scaled by naive Bayes log-count ratios.

A feature is the presence of a hashed n-gram of 4 or 5 characters. Its value is the log ratio of
its smoothed document frequencies in the two classes, and a logistic regression over these values
gives the score. Fitting uses a bounded sample of labelled documents; scoring reads every text
whole, in one narrow pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.samples import LABELLED_ROWS, labelled_rows, labelled_texts
from strata.llm.storage import stored
from strata.llm.words import text_slices

SIZES = (4, 5)
BUCKETS = 1 << 18
THRESHOLD = 0.3

#: Standard errors that a feature's log-count ratio must lie from 0 for the regression to use it.
LEAST_ERRORS = 3.0

_PARTS = 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _lower_table() -> np.ndarray:
    table = np.arange(0x10000, dtype=np.uint32)
    for c in range(0x10000):
        if not 0xD800 <= c < 0xE000 and len(low := chr(c).lower()) == 1:
            table[c] = ord(low)
    return table


_LOWER = _lower_table()


def present_ngrams(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every distinct hashed n-gram of a slice's texts; only ``wanted`` buckets if given."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    narrow = points < 0x10000
    points = np.where(narrow, _LOWER[np.where(narrow, points, 0)], points).astype(np.uint64)
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    ends = heads[offsets]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    rows, found = [], []
    h = points * _MULTIPLIER
    for n in range(2, max(SIZES) + 1):
        if len(points) < n:
            break
        h = (h[:-1] ^ (h[:-1] >> np.uint64(29))) * _MULTIPLIER + points[n - 1 :]
        if n not in SIZES:
            continue
        bucket = ((h * _MULTIPLIER) >> np.uint64(64 - 18)).astype(np.int64)
        keep = owner[: len(h)] == owner[n - 1 :]
        if wanted is not None:
            keep &= wanted[bucket]
        at = np.flatnonzero(keep)
        rows.append(owner[at])
        found.append(bucket[at])
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.unique(np.concatenate(rows) * BUCKETS + np.concatenate(found))
    return both // BUCKETS, both % BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each bucket (log-count ratio times regression weight) and the intercept."""

    weights: np.ndarray
    intercept: float


def _regression(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, steps: int = 200, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of sparse rows by accelerated gradient descent."""
    n = len(labels)
    squares = np.bincount(rows, values**2, n)
    rate = 4.0 / (squares.mean() * 4 + 1.0)
    w, b = np.zeros(width), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
    ahead_w, ahead_b = w, b
    for step in range(steps):
        margin = np.bincount(rows, values * ahead_w[columns], n) + ahead_b
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        next_w = ahead_w - rate * (np.bincount(columns, values * error[rows], width) / n + decay * ahead_w)
        next_b = ahead_b - rate * error.mean()
        pace = step / (step + 3)
        ahead_w, ahead_b = next_w + pace * (next_w - w), next_b + pace * (next_b - b)
        w, b = next_w, next_b
    return w, b


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", training: Column | None = None, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, among those for which ``training`` holds on ``labels``.

    Without labelled documents of both classes the model gives every text the share of toxic labels.
    """
    known = labelled_rows(labels if training is None else labels.where(training), label, rows, id_col)
    sample = stored(labelled_texts(docs, known, id_col, text_col).select(F.coalesce("text", F.lit("")).alias("text"), "label").repartition(_PARTS))

    def frequencies(batches):
        counts = np.zeros((2, BUCKETS), dtype=np.int32)
        documents = np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            documents += np.bincount(toxic, minlength=2)
            for first, data, offsets in text_slices(batch.column(0)):
                owner, bucket = present_ngrams(data, offsets)
                of = toxic[first + owner]
                for c in (0, 1):
                    counts[c] += np.bincount(bucket[of == c], minlength=BUCKETS).astype(np.int32)
        if documents.any():
            yield pa.RecordBatch.from_arrays([pa.array([documents.tobytes()]), pa.array([counts.tobytes()])], names=["documents", "counts"])

    documents, counts = np.zeros(2), np.zeros((2, BUCKETS))
    for row in sample.mapInArrow(frequencies, "documents binary, counts binary").toLocalIterator():
        documents += np.frombuffer(row["documents"], np.int64)
        counts += np.frombuffer(row["counts"], np.int32).reshape(2, BUCKETS)
    if not documents.all():
        share = (documents[1] + 1e-3) / (documents.sum() + 1)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    ratio = np.log((counts[1] + 1) / (documents[1] + 2)) - np.log((counts[0] + 1) / (documents[0] + 2))
    chosen = np.abs(ratio) >= LEAST_ERRORS * np.sqrt(1 / (counts[0] + 1) + 1 / (counts[1] + 1))

    def features(batches):
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                owner, bucket = present_ngrams(data, offsets, chosen)
                cuts = np.searchsorted(owner, np.arange(len(offsets)))
                held = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(bucket, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(offsets) - 1), held], names=["label", "buckets"])

    table = sample.mapInArrow(features, "label int, buckets array<int>").toArrow()
    lists = table["buckets"].combine_chunks()
    columns = np.asarray(lists.flatten())
    owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    weights, intercept = _regression(owner, columns, ratio[columns], np.asarray(table["label"], dtype=float), BUCKETS)
    return ToxicityModel(weights * ratio, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every text.

    Null and empty texts have no features and get the score of the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    def score(batches):
        weights, intercept = shared.value
        used = weights != 0
        for batch in batches:
            margin = np.full(batch.num_rows, intercept)
            for first, data, offsets in text_slices(batch.column(1)):
                owner, bucket = present_ngrams(data, offsets, used)
                margin[first : first + len(offsets) - 1] += np.bincount(owner, weights[bucket], len(offsets) - 1)
            chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance), pa.array((chance >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"doc_id {kind}, score double, predicted int")

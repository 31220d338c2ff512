"""Quality filter by importance resampling towards a target corpus.

Two generative models over hashed word unigrams and bigrams are estimated: one of the target text
(documents labelled good), one of the raw corpus (all documents). A document's log importance is
the log ratio of its probability under both. Adding Gumbel noise to it and keeping the k
largest draws k documents without replacement, likelier the higher their importance.

Neighbouring words are not independent, so the plain sum over a long text overstates its evidence;
the log importance is therefore the sum divided by the square root of the number of features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.samples import LABELLED_ROWS, labelled_rows, labelled_texts
from strata.llm.storage import stored
from strata.llm.words import ngrams, text_slices, word_hashes

BUCKETS = 1 << 16

#: Pseudo-count of each bucket, as a share of the mean count of the target model.
SMOOTHING = 0.01

#: How far below even odds a document's log importance may lie and still count towards k.
MARGIN = 1.5

#: Scale of the Gumbel noise: documents are drawn in proportion to importance to the power of its inverse.
TEMPERATURE = 0.25

_BLOCK = 1 << 12


def _features(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair of a slice, and the text that each belongs to."""
    words, bounds = word_hashes(data, offsets)
    pairs, starts = ngrams(words, bounds, 2)
    ids = (np.concatenate([words, pairs]) >> np.uint64(32)).astype(np.int64) % buckets
    rows = np.arange(len(offsets) - 1)
    return ids, np.concatenate([np.repeat(rows, np.diff(bounds)), np.repeat(rows, np.diff(starts))])


def bucket_counts(labelled: DataFrame, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Features per bucket in documents whose ``label`` is 1, and in all documents."""

    def count(batches):
        good, every = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            label = np.asarray(batch.column(1).fill_null(0))
            for first, data, offsets in text_slices(batch.column(0)):
                ids, rows = _features(data, offsets, buckets)
                every += np.bincount(ids, minlength=buckets)
                good += np.bincount(ids[label[first + rows] == 1], minlength=buckets)
        blocks = [(i, good[i : i + _BLOCK].tolist(), every[i : i + _BLOCK].tolist()) for i in range(0, buckets, _BLOCK)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*blocks), (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
            names=["block", "good", "every"],
        )

    def total(table: pa.Table) -> pa.Table:
        sums = [np.sum([np.asarray(x.values) for x in table[c]], axis=0).tolist() for c in ("good", "every")]
        return pa.table({"block": table["block"].slice(0, 1), "good": pa.array([sums[0]], pa.list_(pa.int64())), "every": pa.array([sums[1]], pa.list_(pa.int64()))})

    schema = "block int, good array<long>, every array<long>"
    blocks = labelled.select("text", "label").mapInArrow(count, schema).groupBy("block").applyInArrow(total, schema)
    good, every = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
    for row in blocks.collect():
        good[row["block"] : row["block"] + _BLOCK] = row["good"]
        every[row["block"] : row["block"] + _BLOCK] = row["every"]
    return good, every


def log_importance(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", rows: int = LABELLED_ROWS) -> DataFrame:
    """``doc_id`` and ``log_importance`` of every document: 0 for texts without words.

    The target model learns from at most ``rows`` documents labelled 1; the raw model counts all
    documents. Without any target document every importance is 0.
    """
    good_rows = labelled_rows(labels.where(F.col(label) == 1), label, rows)
    good, every = bucket_counts(labelled_texts(docs, good_rows, id_col, text_col, "left"))
    if good.sum():
        ratio = np.log((good + SMOOTHING * good.mean()) / (good.sum() * (1 + SMOOTHING)))
        pseudo = SMOOTHING * every.mean()
        ratio -= np.log((every + pseudo) / (every.sum() * (1 + SMOOTHING)))
        ratio[every == 0] = 0.0
    else:
        ratio = np.zeros(BUCKETS)
    weights = docs.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))

    def score(batches):
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            for first, data, offsets in text_slices(batch.column(1)):
                ids, owner = _features(data, offsets, BUCKETS)
                n = len(offsets) - 1
                total = np.bincount(owner, weights.value[ids], n)
                sums[first : first + n] = total / np.sqrt(np.maximum(np.bincount(owner, minlength=n), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums)], names=["doc_id", "log_importance"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"doc_id {kind}, log_importance double")


def key_of_rank(keys: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The k-th largest value of ``column``, by counting ever finer bins; -inf if there are fewer."""
    span = keys.agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count(column).alias("n")).first()
    if k >= span["n"]:
        return float("-inf")
    low, high, above = span["low"], span["high"], 0
    while high - low > 1e-9 * max(1.0, abs(high)):
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = keys.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).count().collect()
        for row in sorted(counts, key=lambda r: -r["bin"]):
            if above + row["count"] >= k:
                break
            above += row["count"]
        if row["count"] == 1 or width <= 0:
            edge = keys.where(F.col(column).between(low, high) & (place == row["bin"])).agg(F.min(column)).first()[0]
            return edge
        low, high = low + row["bin"] * width, min(high, low + (row["bin"] + 1) * width)
    return low


def resample(importance: DataFrame, k: int | None = None, seed: int = 0, temperature: float = TEMPERATURE) -> DataFrame:
    """Draw ``k`` documents by Gumbel top-k: adds ``sampling_key`` and ``kept``.

    By default k is the number of documents that the target model explains at least nearly as well
    as the raw model (``MARGIN``), so that the draw takes out only what clearly departs from the
    target. Rows with equal ids and texts draw alike; rows tied at the cut are all kept.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = stored(importance.withColumn("sampling_key", F.col("log_importance") - temperature * F.log(-F.log(uniform))))
    if k is None:
        k = drawn.where(F.col("log_importance") >= -MARGIN).count()
    cut = key_of_rank(drawn, "sampling_key", k) if k > 0 else float("inf")
    return drawn.withColumn("kept", F.col("sampling_key") >= F.lit(cut))

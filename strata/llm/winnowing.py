"""Document fingerprints by winnowing.

Every k-gram of characters is hashed. Of each window of w consecutive hashes the smallest is
selected, the rightmost one on ties, and kept with its position. Any passage of at least
``w + k - 1`` characters that two texts share therefore leaves a common hash in both fingerprints,
and no hash of a passage shorter than k is ever compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix

GRAM = 16
WINDOW = 48

_BASE = 0x9E3779B97F4A7C15

#: Accuracy of the quantiles of the ids that cut the documents into ranges.
_ACCURACY = 100_000


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected 32-bit hashes of a text and their positions, in code points.

    A text shorter than ``gram`` is one k-gram of its own; an empty text has no fingerprint. A text
    with fewer than ``window`` k-grams is one window.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int32)
    size = min(gram, len(points))
    # hashes of spans that double in length are joined into the hash of the k-gram
    span, width = points + np.uint64(1), 1
    hashes, done = None, 0
    while True:
        if size & width:
            if hashes is None:
                hashes = span
            else:
                n = len(points) - (done + width) + 1
                hashes = hashes[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + span[done : done + n]
            done += width
        if done == size:
            break
        span = span[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + span[width:]
        width *= 2
    hashes = mix(hashes + np.uint64(size)) >> np.uint64(32)
    # the low half makes the rightmost of equal hashes the smallest
    keys = (hashes << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    reach, most = 1, min(window, len(keys))
    while reach < most:
        step = min(reach, most - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    return (keys >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.int32)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; two empty ones are alike."""
    a, b = np.unique(left), np.unique(right)
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def fingerprint_text(hashes: np.ndarray) -> str:
    """The hashes as text, eight hexadecimal digits each."""
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of every text; null texts count as empty."""

    def select(batches):
        for batch in batches:
            found = [winnow(t or "", gram, window) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())), pa.array([p for _, p in found], pa.list_(pa.int32()))],
                names=["doc_id", "hashes", "positions"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(select, f"doc_id {kind}, hashes array<long>, positions array<int>")


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts by descending id in partitions that each end with the first text of the next one.

    Adds ``guest``, true for that repeated text; the last partition ends with the first text of all.
    The texts are shuffled once. Ids at the cuts are taken from the data, so the rows to repeat are
    known before the shuffle. Rows of equal id are ordered by text.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = [i / parts for i in range(1, parts)]
    ids = docs.agg(F.max(id_col).alias("top"), F.percentile_approx(id_col, shares or [0.5], _ACCURACY).alias("cuts")).first()
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if ids["top"] is None:
        return named.withColumn("part", F.lit(0)).withColumn("guest", F.lit(False)).coalesce(1)
    heads = sorted({ids["top"], *(ids["cuts"] if parts > 1 else [])}, reverse=True)
    array = F.array(*[F.lit(h).cast("long") for h in reversed(heads)])
    # heads at or above the id: the last of them opens the id's range
    above = F.when(F.col("doc_id").isNull(), F.lit(len(heads))).otherwise(F.size(F.filter(array, lambda h: h >= F.col("doc_id"))))
    own = (above - 1).cast("int")
    before = F.when(own == 0, F.lit(len(heads) - 1)).otherwise(own - 1).cast("int")
    opens = F.coalesce(F.array_contains(array, F.col("doc_id")), F.lit(False))
    places = F.when(opens, F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest"))))
    places = places.otherwise(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest"))))
    dealt = named.select("doc_id", "text", F.inline(places))
    return dealt.repartitionById(len(heads), F.col("part")).sortWithinPartitions("guest", F.desc_nulls_last("doc_id"), "text")


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch], gram: int, window: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "positions", "edited_positions"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int32()), pa.list_(pa.int32())]

    def row(doc_id, text, found, following, next_found):
        edited = _edited(text, following)
        new = winnow(edited, gram, window)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        near = likeness(found[0], new[0]), likeness(found[0], next_found[0])
        return (doc_id, len(text), digest, fingerprint_text(found[0]), fingerprint_text(new[0]), *near, found[1], new[1])

    held, rows = None, []
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if guest and held is None:
                break  # further guests of one id follow no row of this partition
            found = winnow(text, gram, window)
            if held is not None:
                rows.append(row(*held, text, found))
            held = None if guest else (doc_id, text, found)
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows = []
    if held is not None:  # only without any id: the last row is followed by nothing
        rows.append(row(*held, "", winnow("", gram, window)))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def edit_robustness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How fingerprints hold up when the second half of each text is replaced by another text.

    Each text is compared with its edited form, whose last half comes from the start of the text
    with the next lower id, and with that next text itself. Returns one row per document with both
    fingerprints, their positions and both likenesses. The lowest id is followed by the highest;
    rows without an id come last, in the order of their texts.
    """
    ordered = in_order_with_next(docs, id_col, text_col).select("doc_id", "text", "guest")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, positions array<int>, edited_positions array<int>"
    )
    return ordered.mapInArrow(partial(_compare, gram=gram, window=window), schema)

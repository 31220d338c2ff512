"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
LABELLED_ROWS = 12_000


def labelled_rows(labels: DataFrame, label: str, rows: int = LABELLED_ROWS, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled ids, drawn by a hash of the id: ``doc_id`` and ``label``.

    Rows without an id or a label are left out; of contradicting labels the larger counts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
    single = known.groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
    return single.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: str = "inner") -> DataFrame:
    """``text`` and ``label`` of documents in a sample from :func:`labelled_rows`, whose bound allows a broadcast."""
    known = labels.select(F.col("doc_id").alias("labelled_id"), "label")
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(known), F.col("text_id") == F.col("labelled_id"), how).select("text", "label")

"""Cutting lineage through storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.sources.workspace import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the session's checkpoint folder.

    Later steps read them from there, so a lost executor costs no recomputation. The folder is
    the one the session names in ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """Like :func:`stored`, for steps that repeat: the rows are written as Parquet and read back.

    A checkpoint passes on the size that was estimated for its plan, and estimates of joins multiply;
    a table has the size of its files.
    """
    path = f"{checkpoint_root(df.sparkSession)}/step-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

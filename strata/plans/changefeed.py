"""Stored tables maintained from the change feed, merged in place run by run.

- The registry table: ids from delivered files, then each run's winning events applied in
  the touched hash buckets (deletes kept as flagged rows, hidden when read).
- The SCD2 history: a log of the distinct valid events and the history derived from it, both
  rewritten only in the buckets a run's events touch. A late event lands in its id's bucket,
  which is recomputed whole, so the versions around it are closed or reopened correctly.

Every run is idempotent: rerunning it, or rerunning after a failure part-way, gives the same
tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cdc import apply_winners, registry_rows, scd2_history, valid_events, winning_events
from strata.plans.keyed import (
    BUCKET,
    BUCKETS_PROPERTY,
    bucket_of,
    buckets_for_rows,
    rewrite_buckets,
    stored_buckets,
)
from strata.sources.catalog import read_table, replace_table

REGISTRY_COLUMNS = (
    "municipio_id", "municipio_name", "state", "region", "source", "deleted", "changed_at", "change_seq", BUCKET,
)
EVENT_COLUMNS = ("change_seq", "op", "municipio_id", "municipio_name", "state", "population", "changed_at")
HISTORY_COLUMNS = ("municipio_id", "change_seq", "municipio_name", "state", "population", "valid_from", "valid_to", "is_current")


def store_registry(registry: DataFrame, table: str, buckets: int | None = None) -> int:
    """Replace ``table`` with registry rows (id, name, state) from files, bucketed by id.

    Without ``buckets`` the rows are staged first and the bucket count follows their number.
    """
    spark = registry.sparkSession
    rows = apply_winners(registry_rows(registry), spark.createDataFrame(
        [], "municipio_id BIGINT, op STRING, municipio_name STRING, state STRING, changed_at TIMESTAMP, change_seq BIGINT"))
    if buckets is None:
        staging = f"{table}__rows_{uuid.uuid4().hex[:12]}"
        buckets = buckets_for_rows(replace_table(rows, staging))
        rows = read_table(spark, staging)
    else:
        staging = None
    rows = rows.withColumn(BUCKET, bucket_of("municipio_id", buckets)).select(*REGISTRY_COLUMNS)
    written = replace_table(rows, table, partition_by=[BUCKET], properties={BUCKETS_PROPERTY: str(buckets)})
    if staging:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return written


def merge_changes(changes: DataFrame, table: str) -> None:
    """Apply the winning event of every id in ``changes`` to the stored registry, in place.

    Each row remembers the event it last took, so batches may arrive in any order (a late,
    older event never undoes a newer one) and merging a batch twice changes nothing.
    """
    buckets = stored_buckets(changes.sparkSession, table)
    if buckets is None:
        raise ValueError(f"store the registry in {table} before merging changes into it")
    winners = winning_events(changes).withColumn(BUCKET, bucket_of("municipio_id", buckets))

    def merge(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
        base = stored if stored is not None else registry_rows(
            updates.sparkSession.createDataFrame([], "municipio_id BIGINT, municipio_name STRING, state STRING"))
        merged = apply_winners(base.drop(BUCKET, "region"), updates.drop(BUCKET))
        return merged.withColumn(BUCKET, bucket_of("municipio_id", buckets)).select(*REGISTRY_COLUMNS)

    rewrite_buckets(winners, table, merge, buckets)


def read_registry(spark: SparkSession, table: str) -> DataFrame:
    """The stored registry without deleted ids."""
    return read_table(spark, table).where(~F.col("deleted")).select(
        "municipio_id", "municipio_name", "state", "region", "source"
    )


def update_history(changes: DataFrame, events_table: str, history_table: str,
                   buckets: int | None = None) -> None:
    """Add a run's events to the event log and recompute the history of the buckets they touch.

    The first run fixes the bucket count (``buckets``, or one per million of its events).
    """
    spark = changes.sparkSession
    valid = valid_events(changes).select(*EVENT_COLUMNS)
    buckets = stored_buckets(spark, events_table) or buckets or buckets_for_rows(valid.count())
    new = valid.withColumn(BUCKET, bucket_of("municipio_id", buckets))

    def add_events(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
        return updates if stored is None else stored.unionByName(updates).distinct()

    rewrite_buckets(new, events_table, add_events, buckets)
    touched = new.select(BUCKET).distinct()
    events = read_table(spark, events_table).join(touched, BUCKET, "left_semi").drop(BUCKET)
    history = scd2_history(events).withColumn(BUCKET, bucket_of("municipio_id", buckets))
    rewrite_buckets(history, history_table, lambda stored, updates: updates, buckets)


def read_history(spark: SparkSession, history_table: str) -> DataFrame:
    return read_table(spark, history_table).select(*HISTORY_COLUMNS)


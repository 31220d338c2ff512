"""Streaming over the change feed: a keyed upsert of the current registry, and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.cdc import STATE_COLUMNS, normalized_op, winning_events
from strata.functions.text import standardize
from strata.operators.sequence import latest_per_key
from strata.plans.keyed import BUCKET, DEFAULT_BUCKETS, bucket_of, rewrite_buckets, stored_buckets
from strata.sources.catalog import read_table, replace_table, table_exists

CHANGES_SCHEMA = (
    "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, "
    "population BIGINT, changed_at TIMESTAMP, captured_at TIMESTAMP"
)
KEYED_COLUMNS = (*STATE_COLUMNS, "deleted", BUCKET)


def read_changes_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change events as a stream of new Parquet files under ``path`` (a directory or a glob)."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def keyed_rows(events: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Each id's winning event as a stored row: deletes kept as tombstones, with a hash bucket."""
    winners = winning_events(events)
    return winners.select(
        "municipio_id",
        standardize("municipio_name").alias("municipio_name"),
        standardize("state").alias("state"),
        "population",
        "changed_at",
        "change_seq",
        (F.col("op") == "D").alias("deleted"),
        bucket_of("municipio_id", buckets).alias(BUCKET),
    )


def _newest(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    both = updates.select(*KEYED_COLUMNS)
    if stored is not None:
        both = stored.select(*KEYED_COLUMNS).unionByName(both)
    merged = latest_per_key(both, ["municipio_id"], ["changed_at", "change_seq"],
                            ["municipio_name", "state", "population", "deleted", BUCKET])
    return merged.select(*KEYED_COLUMNS)


def merge_keyed(updates: DataFrame, table: str, buckets: int = DEFAULT_BUCKETS, staging: str | None = None) -> None:
    """Merge winning rows into the keyed table, rewriting only the hash buckets they touch.

    The newer row by (changed_at, change_seq) wins, so a late event older than the stored row
    changes nothing, a delete stays as a tombstone that older events cannot undo, and
    merging the same rows twice gives the same table.
    """
    rewrite_buckets(updates, table, _newest, buckets, staging)


def start_upsert(events: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute", buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Merge each micro-batch of change events into the keyed registry table.

    A stream's first batch says little about the table's final size, so the bucket count is
    a parameter; an existing table keeps the count it was created with.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        n = stored_buckets(batch.sparkSession, table) or buckets
        merge_keyed(keyed_rows(batch, n), table, n)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The current registry from the keyed table: tombstones hidden."""
    return read_table(spark, table).where(~F.col("deleted")).select(*STATE_COLUMNS)


def daily_counts_stream(events: DataFrame, lateness_hours: int = 24) -> DataFrame:
    """Counted events per one-day window of changed_at (UTC) and normalised op.

    An event counts only if captured at most ``lateness_hours`` after its window ends. The
    watermark (window length plus lateness plus one hour) never drops an event that rule
    keeps when events arrive in capture order, and it lets Spark drop old windows' state and
    deduplication keys.
    """
    delay = f"{24 + lateness_hours + 1} hours"
    deduped = events.withWatermark("changed_at", delay).dropDuplicates(["change_seq", "changed_at"])
    windowed = deduped.select(
        F.window("changed_at", "1 day").alias("w"), normalized_op().alias("op"), "captured_at"
    ).where(
        F.unix_micros("captured_at") <= F.unix_micros(F.col("w.end")) + F.lit(lateness_hours * 3600 * 1_000_000)
    )
    return windowed.groupBy("w", "op").agg(F.count(F.lit(1)).alias("events")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op", "events"
    )


def start_daily_counts(events: DataFrame, table: str, checkpoint: str, lateness_hours: int = 24,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Keep ``table`` holding the daily counts; each micro-batch replaces the windows it updated."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if table_exists(spark, table):
            kept = read_table(spark, table).join(batch.select("window_start", "op"), ["window_start", "op"], "left_anti")
            batch = kept.unionByName(batch)
        replace_table(batch, table)

    writer = (
        daily_counts_stream(events, lateness_hours)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

"""Streaming bronze ingest and streaming per-state gold counts over landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.text import standardize
from strata.operators.records import trimmed_records
from strata.sources.catalog import ensure_namespace, namespace_of, replace_table

LINES_SCHEMA = "line_id BIGINT, file_id BIGINT, line_no INT, line STRING"
BRONZE_STREAM_COLUMNS = ("line_id", "file_id", "municipio_id", "municipio_name", "state", "ingestion_date")


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream of new Parquet files under ``path`` (a directory or a glob)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def bronze_stream(lines: DataFrame) -> DataFrame:
    """Bronze rows of streamed lines, stamped with the date each micro-batch is processed."""
    records = trimmed_records(lines, keep=("line_id", "file_id"))
    return records.withColumn("ingestion_date", F.current_date()).select(*BRONZE_STREAM_COLUMNS)


def start_bronze_ingest(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Append streamed bronze rows to ``table``, exactly once across restarts.

    The file sink commits each micro-batch in its own metadata log together with the
    checkpointed source offsets, so a restart neither loses nor repeats a line.
    """
    spark = lines.sparkSession
    ensure_namespace(spark, namespace_of(table))
    writer = bronze_stream(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.toTable(table)


def gold_counts_stream(lines: DataFrame) -> DataFrame:
    """Running silver row count per standardised state (NULL a group); NULL ids are dropped."""
    records = trimmed_records(lines, keep=())
    kept = records.where(F.col("municipio_id").isNotNull())
    return kept.select(standardize("state").alias("state")).groupBy("state").agg(
        F.count(F.lit(1)).alias("municipality_count")
    )


def start_gold_by_state(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Keep ``table`` equal to the per-state counts of everything streamed so far.

    The aggregation state lives in the checkpoint; after each micro-batch the full updated
    result (one row per state, so small) replaces the table. Replaying a batch after a
    restart publishes the same table again.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    writer = (
        gold_counts_stream(lines)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

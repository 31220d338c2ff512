"""Incremental, partitioned and streaming jobs over the landed tables.

Each job builds its tables in namespaces of its own and a fresh checkpoint location, runs
its work, runs it again to show that a rerun or restart changes nothing, and returns the
final table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.registry import DEFAULT_AS_OF_INSTANT
from strata.jobs.sql_common import with_records
from strata.functions.time import utc_instant
from strata.plans.incremental import (
    DAILY_COLUMNS,
    IncrementalTables,
    append_new_files,
    overwrite_dates,
    read_incremental_bronze,
)
from strata.plans.layers import fresh_table
from strata.sources.catalog import read_table
from strata.sources.landed import landing_files, municipio_lines, stream_path
from strata.sources.workspace import new_checkpoint
from strata.streaming import changes as change_streams
from strata.streaming import layers as line_streams

# The jobs of this module, each a function of (spark, source_dir).
JOBS = (
    "incremental_bronze_append",
    "bronze_daily_overwrite",
    "streaming_bronze_ingest",
    "streaming_gold_by_state",
    "cdc_streaming_upsert",
    "cdc_changes_per_day",
)

INCREMENTAL_COLUMNS = ("file_id", "line_no", "municipio_id", "municipio_name", "state", "ingestion_date")


def incremental_bronze_append(spark: SparkSession, source_dir: str, landed_by: dt.datetime = DEFAULT_AS_OF_INSTANT,
                              bronze: str | None = None) -> DataFrame:
    """Append newly landed files to bronze run by run; returns bronze after every file was taken.

    The first run sees the manifest as it stood at ``landed_by``, the second the whole
    manifest, and a third finds nothing new and writes nothing.
    """
    tables = IncrementalTables.beside(bronze or fresh_table("bronze", "municipios"))
    files = landing_files(spark, source_dir)
    lines = municipio_lines(spark, source_dir)
    append_new_files(files.where(F.col("landed_at") <= utc_instant(landed_by)), lines, tables)
    append_new_files(files, lines, tables)
    append_new_files(files, lines, tables)
    return read_incremental_bronze(spark, tables).select(*INCREMENTAL_COLUMNS)


def bronze_daily_overwrite(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Bronze stored by business date: a run for all dates, then a rerun of the earliest date."""
    table = table or fresh_table("bronze", "municipios_by_date")
    files = landing_files(spark, source_dir)
    lines = municipio_lines(spark, source_dir)
    overwrite_dates(files, lines, table)
    earliest = files.agg(F.min("delivered_for")).first()[0]
    if earliest is not None:
        overwrite_dates(files, lines, table, [earliest])
    return read_table(spark, table).select("delivered_for", *[c for c in DAILY_COLUMNS if c != "delivered_for"])


def streaming_bronze_ingest(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Stream the landed lines into bronze, stop, restart from the checkpoint; returns bronze."""
    table = table or fresh_table("bronze", "municipios_stream")
    checkpoint = new_checkpoint(spark, "bronze-stream")
    for _ in range(2):
        lines = line_streams.read_lines_stream(spark, stream_path(source_dir, "municipio_lines"))
        line_streams.start_bronze_ingest(lines, table, checkpoint).awaitTermination()
    return read_table(spark, table).select(*line_streams.BRONZE_STREAM_COLUMNS)


def streaming_gold_by_state(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Stream the landed lines into per-state gold counts, restart once; returns the published table."""
    table = table or fresh_table("gold", "municipios_by_state_stream")
    checkpoint = new_checkpoint(spark, "gold-stream")
    for _ in range(2):
        lines = line_streams.read_lines_stream(spark, stream_path(source_dir, "municipio_lines"))
        line_streams.start_gold_by_state(lines, table, checkpoint).awaitTermination()
    return read_table(spark, table).select("state", "municipality_count")


def cdc_streaming_upsert(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Merge the streamed change feed into a keyed registry table, restart once; returns it."""
    table = table or fresh_table("silver", "registry_stream")
    checkpoint = new_checkpoint(spark, "cdc-upsert")
    for _ in range(2):
        events = change_streams.read_changes_stream(spark, stream_path(source_dir, "municipio_changes"))
        change_streams.start_upsert(events, table, checkpoint).awaitTermination()
    return change_streams.read_upserted(spark, table)


def cdc_changes_per_day(spark: SparkSession, source_dir: str, lateness_hours: int = 24,
                        table: str | None = None) -> DataFrame:
    """Daily event counts per op from the streamed feed, dropping events captured too late."""
    table = table or fresh_table("gold", "changes_per_day")
    checkpoint = new_checkpoint(spark, "cdc-daily")
    for _ in range(2):
        events = change_streams.read_changes_stream(spark, stream_path(source_dir, "municipio_changes"))
        change_streams.start_daily_counts(events, table, checkpoint, lateness_hours).awaitTermination()
    return read_table(spark, table).select("window_start", "window_end", "op", "events")


# Open ingestion dates are the date of the run: CURRENT_DATE in these statements.
INCREMENTAL_BRONZE_APPEND_SQL = with_records(
    "SELECT file_id, line_no, municipio_id, municipio_name, state, CURRENT_DATE AS ingestion_date FROM bronze_rows"
)

BRONZE_DAILY_OVERWRITE_SQL = with_records(
    """SELECT f.delivered_for, b.file_id, b.line_no, b.municipio_id, b.municipio_name, b.state, CURRENT_DATE AS ingestion_date
FROM bronze_rows b JOIN landing_files f USING (file_id)"""
)

STREAMING_BRONZE_INGEST_SQL = with_records(
    "SELECT line_id, file_id, municipio_id, municipio_name, state, CURRENT_DATE AS ingestion_date FROM bronze_rows"
)

STREAMING_GOLD_BY_STATE_SQL = with_records(
    "SELECT state, count(*) AS municipality_count FROM silver_rows GROUP BY state"
)

CDC_CHANGES_PER_DAY_SQL = """
WITH d AS (SELECT DISTINCT ON (change_seq) * FROM municipio_changes ORDER BY change_seq),
w AS (
  SELECT floor(epoch(changed_at) / 86400) * 86400 AS day_start, upper(trim(op, ' ')) AS op, epoch(captured_at) AS captured
  FROM d
)
SELECT to_timestamp(day_start) AS window_start, to_timestamp(day_start + 86400) AS window_end, op, count(*) AS events
FROM w WHERE captured <= day_start + 2 * 86400
GROUP BY day_start, op
"""

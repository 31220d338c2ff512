"""Stopping and restarting incremental and streaming jobs neither loses nor repeats input."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.jobs import cdc, streams
from strata.plans import incremental
from strata.plans.incremental import IncrementalTables, append_new_files, read_incremental_bronze
from strata.plans.layers import LayerTables
from strata.sources.catalog import read_table
from strata.sources.landed import landing_files, municipio_changes, municipio_lines
from strata.streaming import changes as change_streams
from strata.streaming import layers as line_streams
from tests.oracle import assert_same_rows


def _write_parts(df, order_col, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="strata-parts-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return folder


def _stop_after_first_batch(query, timeout=60):
    start = time.time()
    while time.time() - start < timeout:
        progress = query.recentProgress
        if any(p.get("numInputRows", 0) > 0 for p in progress):
            break
        time.sleep(0.2)
    query.stop()


def test_incremental_append_resumes_after_a_stop_before_commit(spark, sf001, monkeypatch):
    tables = IncrementalTables.beside(LayerTables.fresh().bronze)
    files, lines = landing_files(spark, sf001), municipio_lines(spark, sf001)
    first_half = files.where(F.col("delivered_for") < F.lit("2024-01-01").cast("date"))
    append_new_files(first_half, lines, tables)
    real_append = incremental.append_table

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(incremental, "append_table", crash)
    with pytest.raises(RuntimeError):
        append_new_files(files, lines, tables)
    monkeypatch.setattr(incremental, "append_table", real_append)
    assert append_new_files(files, lines, tables) > 0
    assert append_new_files(files, lines, tables) == 0
    result = read_incremental_bronze(spark, tables).select(*streams.INCREMENTAL_COLUMNS)
    assert_same_rows(result, streams.INCREMENTAL_BRONZE_APPEND_SQL, sf001)


def test_incremental_append_of_no_files_gives_an_empty_table(spark, sf0001):
    tables = IncrementalTables.beside(LayerTables.fresh().bronze)
    files, lines = landing_files(spark, sf0001), municipio_lines(spark, sf0001)
    assert append_new_files(files.limit(0), lines, tables) == 0
    empty = read_incremental_bronze(spark, tables)
    assert empty.count() == 0 and empty.columns == [*streams.INCREMENTAL_COLUMNS]
    append_new_files(files, lines, tables)
    assert_same_rows(read_incremental_bronze(spark, tables), streams.INCREMENTAL_BRONZE_APPEND_SQL, sf0001)


def test_streaming_bronze_restart_mid_stream(spark, sf001):
    folder = _write_parts(municipio_lines(spark, sf001), "line_id", 6)
    table = LayerTables.fresh().bronze + "_stream"
    checkpoint = tempfile.mkdtemp(prefix="strata-cp-")
    q = line_streams.start_bronze_ingest(
        line_streams.read_lines_stream(spark, folder + "/*", 1), table, checkpoint, available_now=False, interval="0 seconds"
    )
    _stop_after_first_batch(q)
    line_streams.start_bronze_ingest(line_streams.read_lines_stream(spark, folder + "/*", 1), table, checkpoint).awaitTermination()
    result = read_table(spark, table).select(*line_streams.BRONZE_STREAM_COLUMNS)
    assert_same_rows(result, streams.STREAMING_BRONZE_INGEST_SQL, sf001)


def test_streaming_gold_restart_mid_stream(spark, sf001):
    folder = _write_parts(municipio_lines(spark, sf001), "line_id", 5)
    table = LayerTables.fresh().gold + "_stream"
    checkpoint = tempfile.mkdtemp(prefix="strata-cp-")
    q = line_streams.start_gold_by_state(
        line_streams.read_lines_stream(spark, folder + "/*", 1), table, checkpoint, available_now=False, interval="0 seconds"
    )
    _stop_after_first_batch(q)
    line_streams.start_gold_by_state(line_streams.read_lines_stream(spark, folder + "/*", 1), table, checkpoint).awaitTermination()
    assert_same_rows(read_table(spark, table).select("state", "municipality_count"), streams.STREAMING_GOLD_BY_STATE_SQL, sf001)


def test_streaming_upsert_in_capture_order_with_restart(spark, sf001):
    folder = _write_parts(municipio_changes(spark, sf001), "captured_at", 6)
    table = LayerTables.fresh().silver.replace(".municipios", ".registry_stream")
    checkpoint = tempfile.mkdtemp(prefix="strata-cp-")
    q = change_streams.start_upsert(
        change_streams.read_changes_stream(spark, folder + "/*", 1), table, checkpoint, available_now=False, interval="0 seconds"
    )
    _stop_after_first_batch(q)
    change_streams.start_upsert(change_streams.read_changes_stream(spark, folder + "/*", 1), table, checkpoint).awaitTermination()
    assert_same_rows(change_streams.read_upserted(spark, table), cdc.CDC_CURRENT_STATE_SQL, sf001)


def test_daily_counts_in_capture_order_with_restart(spark, sf001):
    folder = _write_parts(municipio_changes(spark, sf001), "captured_at", 6)
    table = LayerTables.fresh().gold.replace(".municipios_by_state", ".changes_per_day")
    checkpoint = tempfile.mkdtemp(prefix="strata-cp-")
    q = change_streams.start_daily_counts(
        change_streams.read_changes_stream(spark, folder + "/*", 1), table, checkpoint, available_now=False, interval="0 seconds"
    )
    _stop_after_first_batch(q)
    change_streams.start_daily_counts(change_streams.read_changes_stream(spark, folder + "/*", 1), table, checkpoint).awaitTermination()
    result = read_table(spark, table).select("window_start", "window_end", "op", "events")
    assert_same_rows(result, streams.CDC_CHANGES_PER_DAY_SQL, sf001)

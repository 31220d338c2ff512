"""The landed tables: the delivery manifest, the delivered lines and the change feed.

Each reader returns the table lazily; Catalyst prunes the columns and pushes filters into
the Parquet scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per delivered file: file_id, file_name, sender, delivered_for, landed_at, declared_lines."""
    return _read(spark, source_dir, "landing_files")


def municipio_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per physical line of a delivered file: line_id, file_id, line_no, line."""
    return _read(spark, source_dir, "municipio_lines")


def municipio_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry's change feed: change_seq, op, municipio_id, name, state, population, times."""
    return _read(spark, source_dir, "municipio_changes")


def sender_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per file that a sender is expected to deliver: schedule_id, sender, expected_for."""
    return _read(spark, source_dir, "sender_schedule")


def layer_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per past refresh of the layers: run_id, started_at, ended_at, outcome, failed_layer."""
    return _read(spark, source_dir, "layer_runs")


def stream_path(source_dir: str, name: str) -> str:
    """A path pattern for a landed table that a file stream source accepts.

    A file stream needs a directory or a glob; the bracket makes the table's own path a glob
    that matches it whether it is stored as one file or as a directory of parts.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"

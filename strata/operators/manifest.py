"""Checks of the delivery manifest against the lines that actually landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.time import utc_day_start_seconds

LATE_AFTER_HOURS = 48


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Physical lines per file id, empty lines included: one row per file that has lines."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_lines"))


def reconcile(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Declared against landed line counts per manifest row, with a status.

    Lines are reduced to one count per file before the join, so the join moves one row per
    file whatever the number of lines.
    """
    joined = files.select("file_id", "file_name", "declared_lines").join(lines_per_file(lines), "file_id", "left")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    declared = F.col("declared_lines")
    return joined.select(
        "file_id",
        "file_name",
        "declared_lines",
        actual.alias("actual_lines"),
        (actual - declared.cast("bigint")).alias("difference"),
        F.when(declared.isNull(), "missing_declaration")
        .when(actual == declared, "match")
        .otherwise("mismatch")
        .alias("status"),
    )


def first_delivery(files: DataFrame) -> DataFrame:
    """Per file name: the delivery with the earliest landed_at, ties to the smaller file_id."""
    return files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("first_file_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def kept_first_deliveries(files: DataFrame) -> DataFrame:
    """The file ids to keep when re-deliveries are dropped: one per file name."""
    return first_delivery(files).select(F.col("first_file_id").alias("file_id"))


def later_deliveries(files: DataFrame) -> DataFrame:
    """The file ids of every delivery after the first of its file name."""
    return files.select("file_id").join(kept_first_deliveries(files), "file_id", "left_anti")


def redelivered(files: DataFrame, lines: DataFrame) -> DataFrame:
    """File names delivered more than once and whether all deliveries hold the same lines.

    Exact, without comparing deliveries pairwise: each distinct (line_no, line) pair of a
    name is counted over the deliveries holding it; the deliveries are identical exactly
    when every pair is held by all of them.
    """
    names = first_delivery(files).where(F.col("deliveries") >= 2)
    repeated = files.select("file_id", "file_name").join(names.select("file_name", "deliveries"), "file_name")
    pairs = (
        lines.select("file_id", "line_no", "line")
        .join(repeated, "file_id")
        .groupBy("file_name", "deliveries", "line_no", "line")
        .agg(F.count_distinct("file_id").alias("holders"))
    )
    per_name = pairs.groupBy("file_name").agg(
        F.min(F.col("holders") == F.col("deliveries")).alias("identical")
    )
    return names.join(per_name, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_file_id",
        "first_landed_at",
        "last_landed_at",
        F.coalesce(F.col("identical"), F.lit(True)).alias("identical"),
    )


def delay_hours(files: DataFrame) -> Column:
    """Hours from 00:00 UTC of the business date to landing, as a fraction."""
    return (
        F.unix_micros(F.col("landed_at")) / F.lit(1_000_000.0) - utc_day_start_seconds("delivered_for")
    ) / F.lit(3600.0)


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """True when a file landed more than ``hours`` after 00:00 UTC of its business date."""
    deadline_seconds = utc_day_start_seconds("delivered_for") + F.lit(hours * 3600)
    return F.unix_micros(F.col("landed_at")) > deadline_seconds * F.lit(1_000_000)


def late_files(files: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Files that landed more than ``hours`` after their business date began.

    ``landed_after_later_date`` compares with the earliest landing of every later business
    date. That needs one row per date, not per file: a suffix minimum over the dates, joined
    back by date.
    """
    per_date = files.groupBy("delivered_for").agg(F.min("landed_at").alias("first_landed"))
    later = Window.orderBy(F.desc("delivered_for")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_date.select("delivered_for", F.min("first_landed").over(later).alias("later_first_landed"))
    late = files.where(is_late(hours))
    return late.join(suffix, "delivered_for", "left").select(
        "file_id",
        "file_name",
        "delivered_for",
        "landed_at",
        delay_hours(late).alias("delay_hours"),
        F.coalesce(F.col("later_first_landed") < F.col("landed_at"), F.lit(False)).alias("landed_after_later_date"),
    )


def sender_scorecard(files: DataFrame, per_file_records: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per sender (NULL a group): files, records, rejected records and their share, late files.

    ``per_file_records`` holds one row per file id with ``records`` and ``rejected``.
    """
    joined = files.select("file_id", "sender", is_late(hours).alias("late")).join(per_file_records, "file_id", "left")
    per_sender = joined.groupBy("sender").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.sum(F.col("late").cast("bigint")).alias("late_files"),
    )
    share = F.when(F.col("records") > 0, F.col("rejected") / F.col("records"))
    return per_sender.select(
        "sender", "files", "records", "rejected", share.alias("rejected_share"), "late_files"
    ).orderBy(F.col("rejected_share").desc_nulls_last(), F.col("sender").asc_nulls_first())


def late_share_by_state(per_file: DataFrame, files: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per state: silver rows, rows from files that landed late, those late files, and the share.

    ``per_file`` holds silver row counts per (file_id, state) in ``rows``; counting before the
    join keeps the manifest join at one row per file and state. Sizes what a late delivery
    changes in gold, and so what to reprocess when late files keep arriving.
    """
    flagged = per_file.join(files.select("file_id", is_late(hours).alias("late")), "file_id")
    per_state = flagged.groupBy("state").agg(
        F.sum("rows").alias("municipality_count"),
        F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).alias("late_rows"),
        F.countDistinct(F.when(F.col("late"), F.col("file_id"))).alias("late_files"),
    )
    return per_state.select(
        "state",
        "municipality_count",
        "late_rows",
        "late_files",
        (F.col("late_rows") / F.col("municipality_count")).alias("late_share"),
    ).orderBy(F.col("late_rows").desc(), F.col("state").asc_nulls_first())

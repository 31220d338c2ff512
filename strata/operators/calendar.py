"""Deliveries against the senders' schedule, and refreshes over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_date

LAYERS = ("bronze", "silver", "gold")


def _code(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def delivery_calendar(schedule: DataFrame, files: DataFrame) -> DataFrame:
    """Expected and delivered files per sender and business date, and whether any are missing.

    Codes compare without case and outer spaces. A file delivered again counts once. Both sides are
    counted before they meet, and files without a sender are a sender of their own.
    """
    expected = schedule.groupBy(_code("sender").alias("sender"), F.col("expected_for").alias("business_date")).agg(F.count(F.lit(1)).alias("expected_files"))
    names = files.select(_code("sender").alias("sender"), F.col("delivered_for").alias("business_date"), "file_name").distinct()
    delivered = names.groupBy("sender", "business_date").agg(F.count(F.lit(1)).alias("delivered_files"))
    both = expected.unionByName(delivered, allowMissingColumns=True).groupBy("sender", "business_date")
    counts = both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("expected_files", "delivered_files")))
    status = (
        F.when(F.col("expected_files") == 0, "unexpected")
        .when(F.col("delivered_files") == 0, "missing")
        .when(F.col("delivered_files") < F.col("expected_files"), "partial")
        .otherwise("complete")
    )
    return counts.withColumn("status", status)


def run_report(runs: DataFrame) -> DataFrame:
    """Refreshes per month (UTC) of their start: outcomes, failures by layer, and run times of successful ones."""
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    rows = runs.select(F.trunc(utc_date("started_at"), "month").alias("month"), F.coalesce(_code("outcome"), F.lit("")).alias("outcome"), _code("failed_layer").alias("layer"), seconds.alias("seconds"))
    succeeded, failed = F.col("outcome") == "succeeded", F.col("outcome") == "failed"
    times = F.when(succeeded, F.col("seconds"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(~succeeded & ~failed).alias("unfinished"),
        *(F.count_if(failed & (F.col("layer") == layer)).alias(f"failed_{layer}") for layer in LAYERS),
        F.median(times).alias("median_seconds"),
        F.max(times).alias("longest_seconds"),
    )

"""Splitting records into a clean silver table and a quarantine of rejected records."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.quality import classify_records
from strata.plans.layers import silver
from strata.presets import DEFAULT_RUN_DATE, MUNICIPALITIES
from strata.sources.catalog import publish_table, read_table, replace_table


class RecordCountMismatch(RuntimeError):
    """Raised when clean and quarantined rows do not add up to the records read."""


def split_and_store(records: DataFrame, clean_table: str, quarantine_table: str,
                    run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Write clean records, standardised as silver, and rejected records with their reason.

    ``records`` are trimmed records with lineage columns. They are judged once and stored; both tables are then
    staged from there, and replace the old ones only if clean plus rejected equals all records. Returns
    the stored quarantine table.
    """
    spark, token = records.sparkSession, uuid.uuid4().hex[:12]
    judged, clean, rejected = (f"{table}__{kind}_{token}" for table, kind in ((clean_table, "judged"), (clean_table, "clean"), (quarantine_table, "rejected")))
    try:
        total = replace_table(classify_records(records), judged)
        rows = read_table(spark, judged)
        passed = rows.where(F.col("reason").isNull()).drop("reason").withColumn("ingestion_date", F.lit(run_date))
        counts = replace_table(silver(passed, MUNICIPALITIES), clean), replace_table(rows.where(F.col("reason").isNotNull()), rejected)
        if sum(counts) != total:
            raise RecordCountMismatch(f"{counts[0]} clean + {counts[1]} rejected != {total} records")
        publish_table(spark, clean, clean_table)
        publish_table(spark, rejected, quarantine_table)
    finally:
        for table in (judged, clean, rejected):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    return read_table(spark, quarantine_table)

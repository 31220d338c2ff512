"""A full refresh that admits only files and records that pass their checks, and checks first.

Everything is staged and counted before any table is replaced: the files refused, the records of the others
with the reason for which they are rejected, and the three layers built from what is left. A refresh that
finds nothing to accept, or whose counts don't add up, leaves all tables as they were.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.manifest import later_deliveries
from strata.operators.quality import classify_records
from strata.operators.records import trimmed_records
from strata.plans.layers import EmptyInputError, LayerTables, gold, silver, stamp_date
from strata.plans.quarantine import RecordCountMismatch
from strata.presets import DEFAULT_RUN_DATE, MUNICIPALITIES
from strata.sources.catalog import publish_table, read_table, replace_table


@dataclass(frozen=True)
class CheckedTables:
    """The layers, the files refused and the records rejected."""

    layers: LayerTables
    refused: str
    quarantine: str

    @classmethod
    def beside(cls, layers: LayerTables) -> "CheckedTables":
        return cls(layers, refused=f"{layers.bronze}_refused_files", quarantine=f"{layers.silver}_quarantine")


def refused_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that may not enter the layers, each with its first reason: file_id, file_name, reason.

    ``not_in_manifest``: lines without a manifest row. ``line_count``: another number of lines than declared.
    ``delivered_before``: of the remaining files with one name, all but the first landed.
    """
    landed = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("landed_lines"))
    both = files.select("file_id", "file_name", "landed_at", "declared_lines", F.lit(True).alias("declared")).join(landed, "file_id", "full_outer")
    reason = F.when(F.col("declared").isNull(), "not_in_manifest").when(
        F.col("declared_lines") != F.coalesce("landed_lines", F.lit(0)), "line_count"
    )
    judged = both.withColumn("reason", reason)
    later = later_deliveries(judged.where(F.col("reason").isNull())).select("file_id", F.lit("delivered_before").alias("again"))
    judged = judged.join(later, "file_id", "left")
    return judged.select("file_id", "file_name", F.coalesce("reason", "again").alias("reason")).where(F.col("reason").isNotNull())


def checked_refresh(files: DataFrame, lines: DataFrame, tables: CheckedTables, on: dt.date = DEFAULT_RUN_DATE) -> dict[str, int]:
    """Replace bronze, silver and gold from the files and records that pass; returns the rows of each table."""
    spark = lines.sparkSession
    token = uuid.uuid4().hex[:12]
    names = {"refused": tables.refused, "quarantine": tables.quarantine, "bronze": tables.layers.bronze, "silver": tables.layers.silver, "gold": tables.layers.gold}
    staged = {kind: f"{name}__checked_{token}" for kind, name in names.items()}
    parsed = f"{tables.layers.bronze}__parsed_{token}"
    rows = {}

    def stage(kind: str, df: DataFrame) -> DataFrame:
        rows[kind] = replace_table(df, staged[kind])
        return read_table(spark, staged[kind])

    try:
        refused = stage("refused", refused_files(files, lines))
        admitted = trimmed_records(lines.join(refused, "file_id", "left_anti"))
        replace_table(stamp_date(classify_records(admitted), on=on), parsed)  # lines are parsed once for three tables
        records = read_table(spark, parsed)
        accepted = F.col("reason").isNull()
        stage("bronze", records.select(*MUNICIPALITIES.fields, "ingestion_date"))
        stage("quarantine", records.where(~accepted).drop("ingestion_date"))
        clean = stage("silver", silver(records.where(accepted).select(*MUNICIPALITIES.fields, "ingestion_date")))
        stage("gold", gold(clean))
        if not rows["silver"]:
            raise EmptyInputError("no record passed the checks; all tables were left unchanged")
        if rows["silver"] + rows["quarantine"] != rows["bronze"]:
            raise RecordCountMismatch(f"{rows['silver']} accepted + {rows['quarantine']} rejected != {rows['bronze']} records")
        for kind, name in names.items():
            publish_table(spark, staged[kind], name)
    finally:
        for name in (parsed, *staged.values()):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    return rows

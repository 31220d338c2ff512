"""Gold kept up to date run by run, from the lines of newly landed files only.

Each run stores which files it took and how many silver rows each of them has per state, in partitions of
its own. Gold adds up those summaries over the deliveries that count: the last landed one of every file
name. Lines taken before are never read again, and a replaced file leaves gold without being reread.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.records import trimmed_records
from strata.operators.sequence import latest_per_key
from strata.operators.summaries import largest_first
from strata.plans.incremental import lines_of
from strata.plans.layers import silver, stamp_date
from strata.sources.catalog import append_table, overwrite_partitions, read_table, replace_table, table_exists

DATE = "ingestion_date"


@dataclass(frozen=True)
class GoldRunTables:
    """Gold, the files taken, their summaries, and the log of finished runs."""

    gold: str
    files: str
    summaries: str
    runs: str

    @classmethod
    def beside(cls, gold: str) -> "GoldRunTables":
        return cls(gold, f"{gold}_files", f"{gold}_by_file", f"{gold}_runs")


def take_landed(files: DataFrame, lines: DataFrame, tables: GoldRunTables, run_date: dt.date) -> bool:
    """Add newly landed ``files`` to gold, their records dated ``run_date``; returns whether the run was new.

    A finished run is left as it is. One that was stopped is done again: it replaces its own partitions only.
    """
    spark = files.sparkSession
    if table_exists(spark, tables.runs) and not read_table(spark, tables.runs).where(F.col(DATE) == F.lit(run_date)).isEmpty():
        return False
    taken = stamp_date(files.select("file_id", "file_name", "landed_at"), DATE, run_date)
    overwrite_partitions(taken, tables.files, [DATE])
    rows = silver(stamp_date(trimmed_records(lines_of(lines, files)), DATE, run_date))
    per_file = rows.groupBy("file_id", "state").agg(F.count(F.lit(1)).alias("rows")).withColumn(DATE, F.lit(run_date))
    overwrite_partitions(per_file, tables.summaries, [DATE])
    replace_table(summed_gold(read_table(spark, tables.files), read_table(spark, tables.summaries)), tables.gold)
    append_table(spark.createDataFrame([(run_date,)], f"{DATE} DATE"), tables.runs)
    return True


def summed_gold(files: DataFrame, summaries: DataFrame) -> DataFrame:
    """Gold from per-file summaries, over the last landed delivery of every file name."""
    counting = latest_per_key(files, ["file_name"], ["landed_at", "file_id"], []).select("file_id")
    summary = summaries.join(counting, "file_id", "left_semi").groupBy("state").agg(
        F.sum("rows").alias("municipality_count"), F.max(DATE).alias("reference_ingestion_date")
    )
    return largest_first(summary, "municipality_count", ["state"])

"""Landing-driven bronze maintenance: append only new files, or replace one business date.

``append_new_files`` keeps a durable record of which files each run took. A run

1. numbers itself one past the last committed run;
2. stores its claim: the manifest's files that no committed run took (one partition per run);
3. writes the records of the claimed files into bronze's partition for that run number;
4. commits by appending its run number to the commit log.

A run that stops anywhere before step 4 is redone under the same number on the next start,
and steps 2 and 3 replace only that run's partitions, so nothing is lost or written twice and
earlier runs' rows are never rewritten. A run that finds no new file writes nothing.

``overwrite_dates`` stores bronze partitioned by business date; a run for some dates replaces
exactly those dates' partitions, so reruns are idempotent and other dates are untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.operators.records import trimmed_records
from strata.plans.layers import run_date_column
from strata.sources.catalog import append_table, create_table, drop_partitions, overwrite_partitions, read_table, replace_table, table_exists

RUN_COLUMN = "ingest_run"


@dataclass(frozen=True)
class IncrementalTables:
    """Bronze, the per-run claims of file ids, and the log of committed runs."""

    bronze: str
    claims: str
    commits: str

    @classmethod
    def beside(cls, bronze: str) -> "IncrementalTables":
        return cls(bronze=bronze, claims=f"{bronze}_claims", commits=f"{bronze}_commits")


def _next_run(spark, tables: IncrementalTables) -> int:
    if not table_exists(spark, tables.commits):
        return 1
    last = read_table(spark, tables.commits).agg(F.max(RUN_COLUMN)).first()[0]
    return 1 if last is None else int(last) + 1


def _taken(spark, tables: IncrementalTables) -> DataFrame | None:
    if not (table_exists(spark, tables.commits) and table_exists(spark, tables.claims)):
        return None
    committed = read_table(spark, tables.commits).select(RUN_COLUMN)
    return read_table(spark, tables.claims).join(committed, RUN_COLUMN, "left_semi").select("file_id")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``; the range of their ids reaches the scan, which skips what lies outside."""
    first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
    return lines.where(F.col("file_id").between(first, last)).join(files.select("file_id"), "file_id", "left_semi")


def _run_records(lines: DataFrame, run: int, on: dt.date | None) -> DataFrame:
    return trimmed_records(lines).withColumn("ingestion_date", run_date_column(on)).withColumn(RUN_COLUMN, F.lit(run))


def _create_missing(lines: DataFrame, tables: IncrementalTables) -> None:
    """Create what a first run needs, so that bronze can be read even if no file ever landed."""
    spark = lines.sparkSession
    for table, like, partitions in (
        (tables.bronze, _run_records(lines, 0, None), [RUN_COLUMN]),
        (tables.claims, lines.select("file_id", F.lit(0).alias(RUN_COLUMN)), [RUN_COLUMN]),
        (tables.commits, lines.select(F.lit(0).alias(RUN_COLUMN)), None),
    ):
        if not table_exists(spark, table):
            create_table(spark, table, like, partition_by=partitions)


def append_new_files(files: DataFrame, lines: DataFrame, tables: IncrementalTables,
                     on: dt.date | None = None) -> int:
    """Append the records of files no committed run took; returns the rows appended (0 if none).

    ``on`` pins the ingestion date; by default it is the date of the run.
    """
    spark = files.sparkSession
    run = _next_run(spark, tables)
    _create_missing(lines, tables)
    new = files.select("file_id")
    taken = _taken(spark, tables)
    if taken is not None:
        new = new.join(taken, "file_id", "left_anti")
    if new.isEmpty():
        return 0
    # The claim is computed from the claims table itself, so stage it before the overwrite.
    staged = f"{tables.claims}__run_{uuid.uuid4().hex[:12]}"
    replace_table(new.withColumn(RUN_COLUMN, F.lit(run)), staged)
    overwrite_partitions(read_table(spark, staged), tables.claims, [RUN_COLUMN])
    spark.sql(f"DROP TABLE IF EXISTS {staged}")
    claimed = read_table(spark, tables.claims).where(F.col(RUN_COLUMN) == run)
    written = overwrite_partitions(_run_records(lines_of(lines, claimed), run, on), tables.bronze, [RUN_COLUMN])
    append_table(spark.createDataFrame([(run,)], f"{RUN_COLUMN} INT"), tables.commits)
    return written


def read_incremental_bronze(spark, tables: IncrementalTables) -> DataFrame:
    """Bronze rows of committed runs only: a run that stopped half-way is invisible."""
    committed = read_table(spark, tables.commits).select(RUN_COLUMN)
    return read_table(spark, tables.bronze).join(committed, RUN_COLUMN, "left_semi").drop(RUN_COLUMN)


DAILY_COLUMNS = ("file_id", "line_no", "municipio_id", "municipio_name", "state", "ingestion_date", "delivered_for")


def overwrite_dates(files: DataFrame, lines: DataFrame, table: str, dates: Sequence[dt.date] | None = None,
                    on: dt.date | None = None) -> int:
    """Replace bronze's partitions for ``dates`` (all stored and manifest dates when None) with their records.

    A date that no longer has any record loses its partition.
    """
    chosen = files.select("file_id", "delivered_for")
    if dates is not None:
        chosen = chosen.where(F.col("delivered_for").isin(list(dates)))
    rows = trimmed_records(lines.join(chosen, "file_id"), keep=("file_id", "line_no", "delivered_for"))
    rows = rows.withColumn("ingestion_date", run_date_column(on)).select(*DAILY_COLUMNS)
    filled = Observation(f"dates_{uuid.uuid4().hex[:12]}")
    rows = rows.observe(filled, F.collect_set("delivered_for").alias("dates"))  # one value per calendar date at most
    before = set()
    if table_exists(files.sparkSession, table):
        stored = read_table(files.sparkSession, table).select("delivered_for").distinct()
        before = {r[0] for r in stored.collect()}
    written = overwrite_partitions(rows, table, ["delivered_for"])
    asked = before if dates is None else before & set(dates)
    drop_partitions(files.sparkSession, table, "delivered_for", sorted(asked - set(filled.get["dates"])))
    return written

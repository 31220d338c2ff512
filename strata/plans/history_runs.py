"""The version history kept up run by run, each run from newly captured events only.

The timeline table is a log of what runs found: every valid event with the instant of its id's next one, and
a further short row for an event whenever a run learns of an earlier next one. New events can only bring that
instant forward, so the earliest one noted is the valid one, and no run has to write old events again. A run

1. stages its new events and the old ones whose next event changed, beside what was known before the run;
2. stores them in the timeline, in partitions of its own;
3. counts from the staged rows what changed, and logs it.

A run stopped before step 1 is done has changed nothing. One stopped later finds its staged rows again, so
it neither takes an event twice nor miscounts; a logged run does nothing. Within a run, rows lie in hash
buckets of the id, of which a run reads those that its events touch. Buckets hold a bounded number of
events: when the table outgrows them, it is stored anew with more and one row per event, which doubling
makes rare.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cdc import valid_events, versions, with_valid_to
from strata.plans.changefeed import EVENT_COLUMNS
from strata.plans.keyed import BUCKET, BUCKETS_PROPERTY, bucket_of, buckets_for_rows, stored_buckets
from strata.sources.catalog import append_table, create_table, overwrite_partitions, read_table, replace_table, table_exists

RUN_COLUMNS = "run_start DATE, events BIGINT, opened BIGINT, closed BIGINT, corrected BIGINT, open_versions BIGINT"

#: How many times its wanted number of rows a bucket may hold before the table gets more buckets.
FULL = 2

#: The run that noted a row of the timeline.
NOTED = "noted_in"
TIMELINE_COLUMNS = (*EVENT_COLUMNS, "valid_to", NOTED, BUCKET)

EVENT_KEY = ("municipio_id", "changed_at", "change_seq")
#: What only the first row of an event holds.
DETAILS = ("municipio_name", "state", "population")


@dataclass(frozen=True)
class HistoryTables:
    """The timeline of events and the log of runs."""

    timeline: str
    runs: str

    @classmethod
    def beside(cls, timeline: str) -> "HistoryTables":
        return cls(timeline=timeline, runs=f"{timeline}_runs")


def read_runs(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """One row per finished run, with the versions that it opened, closed and corrected."""
    if not table_exists(spark, tables.runs):
        create_table(spark, tables.runs, spark.createDataFrame([], RUN_COLUMNS))
    return read_table(spark, tables.runs)


def _one_per_event(noted: DataFrame, *more: Column) -> DataFrame:
    """Events from all that was noted of them: their details and the earliest next event."""
    return noted.groupBy(*EVENT_KEY).agg(*[F.max(c).alias(c) for c in ("op", *DETAILS)], F.min("valid_to").alias("valid_to"), *more)


def read_versions(spark: SparkSession, tables: HistoryTables) -> DataFrame:
    """The stored history: every version with its validity interval."""
    return versions(_one_per_event(read_table(spark, tables.timeline)))


def _prepare(spark: SparkSession, tables: HistoryTables, taken: int) -> int:
    """Create the timeline, or store it anew if ``taken`` more events overfill its buckets; returns their number."""
    stored = read_runs(spark, tables).agg(F.sum("events").alias("events"), F.max("run_start").alias("last")).first()
    current = stored_buckets(spark, tables.timeline)
    wanted = buckets_for_rows((stored.events or 0) + taken)
    layout = {"partition_by": [NOTED, BUCKET], "properties": {BUCKETS_PROPERTY: str(wanted)}}
    if current is None:
        schema = "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, population BIGINT, changed_at TIMESTAMP, valid_to TIMESTAMP"
        create_table(spark, tables.timeline, spark.createDataFrame([], f"{schema}, {NOTED} DATE, {BUCKET} INT"), **layout)
        return wanted
    noted = read_table(spark, tables.timeline)
    # A timeline without the run of each row is one that runs used to rewrite.
    if stored.last is None or wanted <= FULL * current and NOTED in noted.columns:
        return current
    events = _one_per_event(noted)
    events = events.withColumns({NOTED: F.lit(stored.last), BUCKET: bucket_of("municipio_id", wanted)})
    replace_table(events.select(*TIMELINE_COLUMNS), tables.timeline, **layout)
    return wanted


def _stage(events: DataFrame, tables: HistoryTables, staged: str, run_start: dt.date) -> None:
    """Store the run's new events, and the old ones whose next event it changes, with what was known before."""
    spark = events.sparkSession
    size = events.agg(F.count_distinct("change_seq").alias("events"), F.min(F.unix_micros("changed_at")).alias("first_change")).first()
    bucket = bucket_of("municipio_id", _prepare(spark, tables, size.events))
    new = valid_events(events).select(*EVENT_COLUMNS).withColumn(BUCKET, bucket)
    stored = read_table(spark, tables.timeline).join(new.select(BUCKET).distinct(), BUCKET, "left_semi")
    # Of old events, the details stay where they are.
    stored = stored.select(*EVENT_KEY, "op", "valid_to", F.lit(True).alias("known"))
    noted = stored.unionByName(new.drop(BUCKET).withColumn("known", F.lit(False)), allowMissingColumns=True)
    # An event delivered again, in this run or a later one, is the one already there. Old events that end
    # before the first new one keep their next event, and are no new event's neighbour.
    rows = _one_per_event(noted, F.max("known").alias("known")).withColumnRenamed("valid_to", "known_to")
    # Kept for two passes: the search for ids with very many events, and the one for next events.
    near = rows.where(~F.col("known") | F.col("known_to").isNull() | (F.unix_micros("known_to") >= size.first_change)).persist()
    try:
        changed = with_valid_to(near).where(~F.col("known") | ~F.col("valid_to").eqNullSafe(F.col("known_to")))
        replace_table(changed.withColumns({NOTED: F.lit(run_start), BUCKET: bucket}), staged)
    finally:
        near.unpersist()


def take_events(events: DataFrame, tables: HistoryTables, run_start: dt.date) -> None:
    """Bring the history up to date with the events captured in the run's period; see the module's notes.

    Runs go in order of ``run_start``, which names them. A finished run is left as it is.
    """
    spark = events.sparkSession
    staged = f"{tables.timeline}__run_{run_start:%Y%m%d}"
    runs = read_runs(spark, tables)
    if runs.where(F.col("run_start") == F.lit(run_start)).isEmpty():
        if not table_exists(spark, staged):
            _stage(events, tables, staged, run_start)
        rows = read_table(spark, staged)
        overwrite_partitions(rows.select(*TIMELINE_COLUMNS), tables.timeline, [NOTED, BUCKET])
        closed = F.col("valid_to").isNotNull()
        count = lambda condition: F.count_if(condition).cast("bigint")
        figures = rows.where(F.col("op") != "D").agg(
            count(~F.col("known")).alias("opened"),
            count(closed & F.col("known_to").isNull()).alias("closed"),
            count(closed & (F.col("known_to") != F.col("valid_to"))).alias("corrected"),
        ).first()
        opened_before = runs.agg(F.sum(F.col("opened") - F.col("closed"))).first()[0] or 0
        taken = events.select("change_seq").distinct().count()
        row = (run_start, taken, *figures, opened_before + figures.opened - figures.closed)
        append_table(spark.createDataFrame([row], RUN_COLUMNS), tables.runs)
    spark.sql(f"DROP TABLE IF EXISTS {staged}")

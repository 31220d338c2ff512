"""What was known when about every version of a municipality.

Inserting an event into an id's history changes the end of one version only: that of its predecessor among the
events captured by then. So a history has at most two stretches of knowledge per event.

An event is on time if no later change of its id was captured before it. The neighbours that an event had at any
moment lie no further away than the nearest event on time on either side. Cut at those, histories fall
into runs: an event on time, the late ones after it, and the next one on time. However many events an id has, a run is
as long as its longest row of late ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from strata.operators.cdc import dedup_events, valid_events, versions
from strata.operators.sequence import DEFAULT_SPLIT_ROWS, earlier_minimum, earlier_sum

STRETCHES = StructType([StructField(name, ArrayType(LongType())) for name in ("version", "known_from", "valid_to")])


@F.pandas_udf(STRETCHES)
def _successors(seqs: pd.Series, captured: pd.Series, changed: pd.Series) -> pd.DataFrame:
    """For a run's events in order of change: which event followed which version, and since when that was known."""
    return pd.DataFrame([_followed(*run) for run in zip(seqs, captured, changed)], columns=STRETCHES.names)


def _followed(seqs, captured, changed) -> tuple[list[int], list[int], list[int]]:
    found, waiting = [], []  # waiting: events captured in this order, which a later change may still follow
    for event in range(len(seqs)):
        while waiting and captured[waiting[-1]] > captured[event]:
            version = waiting.pop()
            found.append((seqs[version], captured[version], changed[event]))
        if waiting:
            found.append((seqs[waiting[-1]], captured[event], changed[event]))
        waiting.append(event)
    return tuple(map(list, zip(*found))) if found else ([], [], [])


def _runs(events: DataFrame, split_rows: int) -> DataFrame:
    """The runs of every id, each as an array of its events in order of change."""
    moments = events.select("municipio_id", "change_seq", F.unix_micros("changed_at").alias("changed"), F.unix_micros("captured_at").alias("captured"))
    backwards = moments.withColumns({"back": -F.col("changed"), "back_seq": -F.col("change_seq")})
    later = earlier_minimum(backwards, ["municipio_id"], ["back", "back_seq"], {"later_capture": "captured"}, split_rows)
    late = F.coalesce(F.col("later_capture") < F.col("captured"), F.lit(False))
    timed = later.select("municipio_id", "change_seq", "changed", "captured", (~late).cast("int").alias("on_time"))
    numbered = earlier_sum(timed, ["municipio_id"], ["changed", "change_seq"], {"before": "on_time"}, split_rows)
    # An event on time opens a run and ends the one before.
    run = F.when(F.col("on_time") == 1, F.array(F.col("before"), F.col("before") + 1)).otherwise(F.array("before"))
    members = numbered.select("municipio_id", F.explode(run).alias("run"), F.struct("changed", "change_seq", "captured").alias("event"))
    return members.groupBy("municipio_id", "run").agg(F.array_sort(F.collect_list("event")).alias("events"))


def bitemporal_history(changes: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every version with its validity interval, once for each stretch of time in which that was known to be so.

    A stretch begins when the version's own event, or one that changed its end, was captured, and lasts
    until the next one begins (``known_to``, NULL for the last). Events captured at one instant become known together.
    """
    events = valid_events(dedup_events(changes))
    runs = _runs(events, split_rows)
    first, second = F.col("events")[0], F.col("events")[1]
    prompt = runs.where(F.size("events") == 2).select(
        first["change_seq"].alias("version"), F.greatest(first["captured"], second["captured"]).alias("known_from"), second["changed"].alias("valid_to"))
    followed = _successors(F.col("events.change_seq"), F.col("events.captured"), F.col("events.changed"))
    with_late = runs.where(F.size("events") > 2).select(followed.alias("f")).select(F.inline(F.arrays_zip("f.version", "f.known_from", "f.valid_to")))
    own = events.select(F.col("change_seq").alias("version"), F.unix_micros("captured_at").alias("known_from"), F.lit(None).cast("bigint").alias("valid_to"))
    known = own.unionByName(prompt).unionByName(with_late.toDF("version", "known_from", "valid_to")).groupBy("version", "known_from").agg(F.min("valid_to").alias("end"))

    in_time = Window.partitionBy("version").orderBy("known_from")
    news = known.withColumn("same", F.col("end").eqNullSafe(F.lag("end").over(in_time)) & (F.row_number().over(in_time) > 1)).where("not same")
    stretches = news.select(
        F.col("version").alias("change_seq"), F.timestamp_micros("end").alias("valid_to"),
        F.timestamp_micros("known_from").alias("known_from"), F.timestamp_micros(F.lead("known_from").over(in_time)).alias("known_to"),
    )
    records = versions(events.withColumn("valid_to", F.lit(None).cast("timestamp"))).drop("valid_to", "is_current")
    return records.join(stretches, "change_seq").select(
        "municipio_id", "change_seq", "municipio_name", "state", "population", "valid_from", "valid_to", "known_from", "known_to"
    )

"""What becomes of a delivered file: when gold first shows it, and how its mix of states departs from the sender's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import seconds_between
from strata.operators.sequence import DEFAULT_SPLIT_ROWS, earlier_sum, later_minimum


def publication_delay(files: DataFrame, runs: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per delivered file, the refresh that first published it, the delay, and the failed refreshes in between.

    A refresh reads what landed by its start. Of the successful ones that started since the landing, the
    one that ended first publishes the file. Files and refreshes stand in one order of time, where a running count
    of failures and the earliest end still to come answer this for every file without joining it to the refreshes.
    """
    succeeded = F.coalesce((F.lower(F.trim("outcome")) == "succeeded") & F.col("ended_at").isNotNull(), F.lit(False))
    runs = runs.select("run_id", "started_at", "ended_at", succeeded.alias("succeeded"))
    failures = runs.where("not succeeded").select(F.col("started_at").alias("at"), F.lit(1).alias("failures"))
    landed = files.select("file_id", "sender", "landed_at", F.col("landed_at").alias("at"), F.lit(0).alias("failures"))
    ends = runs.where("succeeded").select("run_id", "started_at", "ended_at", F.col("ended_at").alias("at"), F.lit(0).alias("failures"))

    # Of equal instants, landings and ends come before the failures that start then.
    moments = landed.unionByName(ends, allowMissingColumns=True).unionByName(failures, allowMissingColumns=True).withColumn("all", F.lit(0))
    counted = earlier_sum(moments, ["all"], ["at", "failures"], {"failed_before": "failures"}, split_rows).where("failures = 0")

    # A refresh comes after the files that landed at its very start.
    place = F.when(F.col("run_id").isNull(), F.unix_micros("landed_at") * 2).otherwise(F.unix_micros("started_at") * 2 + 1)
    refresh = F.when(F.col("run_id").isNotNull(), F.struct("ended_at", "run_id", "failed_before"))
    placed = counted.select("all", "file_id", "sender", "landed_at", "failed_before", place.alias("place"), refresh.alias("refresh"))
    published = later_minimum(placed, ["all"], "place", "refresh", "by", split_rows).where(F.col("file_id").isNotNull())
    failed_until = F.coalesce(F.col("by.failed_before"), F.lit(failures.count()))
    return published.select(
        "file_id", "sender", "landed_at", F.col("by.run_id").alias("run_id"), F.col("by.ended_at").alias("published_at"),
        seconds_between("landed_at", F.col("by.ended_at")).alias("delay_seconds"),
        F.greatest(failed_until - F.col("failed_before"), F.lit(0)).cast("bigint").alias("failed_runs"),
    )


def state_mix(silver_rows: DataFrame) -> DataFrame:
    """Silver rows per file and state."""
    return silver_rows.groupBy("file_id", "state").agg(F.count(F.lit(1)).alias("records"))


def delivery_drift(files: DataFrame, mix: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per delivered file, how far its mix of states lies from that of all earlier files of its sender.

    ``mix`` is a ``state_mix``. The drift is half the sum of the absolute differences of the states' shares: 0 for
    the same mix, 1 for no state in common, NULL where either side has no records. Files without a sender
    form one sender.

    Only the states that a file holds are compared one by one: the others add their earlier shares,
    which is what the file's own states leave of 1.
    """
    order = ["landed_at", "file_id"]
    placed = files.select("file_id", "sender", "landed_at")
    # Keys as JSON, since a NULL sender or state is a value of its own here.
    per_state = mix.join(placed, "file_id").withColumn("key", F.to_json(F.struct("sender", "state")))
    per_state = earlier_sum(per_state, ["key"], order, {"earlier": "records"}, split_rows)
    totals = placed.join(mix.groupBy("file_id").agg(F.sum("records").alias("records")), "file_id", "left")
    totals = totals.withColumns({"records": F.coalesce("records", F.lit(0)), "key": F.to_json(F.struct("sender"))})
    totals = earlier_sum(totals, ["key"], order, {"earlier_records": "records"}, split_rows)

    states = per_state.select("file_id", F.col("records").alias("held"), "earlier")
    share, earlier_share = F.try_divide("held", "records"), F.try_divide("earlier", "earlier_records")
    drift = (F.sum(F.abs(share - earlier_share) - earlier_share) + 1) / 2
    return totals.join(states, "file_id", "left").groupBy("file_id", "sender", "records", "earlier_records").agg(
        F.count_if(F.col("earlier") == 0).alias("new_states"),
        F.greatest(F.least(drift, F.lit(1.0)), F.lit(0.0)).alias("drift"),
    ).select("file_id", "sender", "records", "earlier_records", "new_states", F.when((F.col("records") > 0) & (F.col("earlier_records") > 0), F.col("drift")).alias("drift"))

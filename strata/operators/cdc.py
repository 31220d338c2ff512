"""The registry's change feed: deduplication, current state, history, audits and merges.

Events arrive in capture order, which is not change order; the order that decides which
event wins is (changed_at, change_seq). Redelivered copies share change_seq and are
identical, so a maximum over that order is indifferent to them, and the "latest event per
id" operators need no separate deduplication pass: one grouped ``max(struct(...))``, partially
aggregated in every task, gives the winner per id even for the few ids that carry a large
share of all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.classify import classify
from strata.functions.text import standardize
from strata.functions.time import utc_instant
from strata.operators.quality import valid_state
from strata.operators.sequence import DEFAULT_SPLIT_ROWS, later_minimum, with_next
from strata.presets import REGION_STATES, UNKNOWN_REGION

VALID_OPS = ("I", "U", "D")
UPSERT_OPS = ("I", "U")
EVENT_ORDER = ("changed_at", "change_seq")
PAYLOAD = ("op", "municipio_name", "state", "population")
STATE_COLUMNS = ("municipio_id", "municipio_name", "state", "population", "changed_at", "change_seq")


def normalized_op(c: str = "op") -> Column:
    """The operation trimmed of U+0020 and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def dedup_events(changes: DataFrame) -> DataFrame:
    """One row per change_seq.

    Rows sharing a change_seq are identical copies, so removing duplicate rows is the same as
    keeping one row per change_seq; grouping on the row itself stays a hash aggregation,
    where keeping "any" row per change_seq would sort every event.
    """
    return changes.distinct()


def valid_events(changes: DataFrame) -> DataFrame:
    """Events whose normalised op is I, U or D, with ``op`` replaced by its normalised form."""
    return changes.withColumn("op", normalized_op()).where(F.col("op").isin(list(VALID_OPS)))


def winning_events(changes: DataFrame) -> DataFrame:
    """Per id, the valid event with the largest (changed_at, change_seq), whatever the capture order."""
    best = F.max(F.struct(*[F.col(c) for c in (*EVENT_ORDER, *PAYLOAD)])).alias("w")
    agg = valid_events(changes).groupBy("municipio_id").agg(best)
    return agg.select("municipio_id", *[F.col(f"w.{c}").alias(c) for c in (*EVENT_ORDER, *PAYLOAD)])


def _state_row(winners: DataFrame) -> DataFrame:
    return winners.where(F.col("op") != "D").select(
        "municipio_id",
        standardize("municipio_name").alias("municipio_name"),
        standardize("state").alias("state"),
        "population",
        "changed_at",
        "change_seq",
    )


def current_state(changes: DataFrame) -> DataFrame:
    """Each id's record after applying every valid event; an id whose winner is a delete has none."""
    return _state_row(winning_events(changes))


def state_as_of(changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Records as they stood at ``as_of`` (UTC): only events changed at or before it count."""
    return current_state(changes.where(F.col("changed_at") <= utc_instant(as_of)))


def deleted(changes: DataFrame) -> DataFrame:
    """Ids whose winning event is a delete, with the name of their last upsert before it.

    The last upsert is the largest I or U event in the same order; since the delete wins, it
    necessarily comes before the delete. Both come out of one grouped aggregation.
    """
    events = valid_events(changes)
    is_upsert = F.col("op").isin(list(UPSERT_OPS))
    agg = events.groupBy("municipio_id").agg(
        F.max(F.struct("changed_at", "change_seq", "op")).alias("w"),
        F.max(F.when(is_upsert, F.struct("changed_at", "change_seq", "municipio_name"))).alias("u"),
    )
    return agg.where(F.col("w.op") == "D").select(
        "municipio_id",
        F.col("w.changed_at").alias("deleted_at"),
        F.col("w.change_seq").alias("change_seq"),
        standardize(F.col("u.municipio_name")).alias("previous_name"),
    )


def event_position() -> Column:
    """A number that never decreases along (changed_at, change_seq), distinct per event.

    Microseconds since 1970 (offset by 2**62 so they are never negative) and the sequence
    number (clamped into 0 .. 2**63 - 1) packed into one DECIMAL(38,0).
    """
    micros = (F.unix_micros("changed_at") + F.lit(2**62)).cast("decimal(38,0)")
    seq = F.least(F.greatest(F.col("change_seq"), F.lit(0)), F.lit(2**63 - 1)).cast("decimal(38,0)")
    return (micros * F.lit(str(2**63)).cast("decimal(38,0)") + seq).cast("decimal(38,0)")


def scd2_history(changes: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every version of each id: an I or U opens one, the id's next valid event closes it."""
    events = valid_events(dedup_events(changes))
    return versions(with_valid_to(events, split_rows))


def with_valid_to(events: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Add to distinct valid events the instant of their id's next one, or NULL."""
    nxt = with_next(events, ["municipio_id"], EVENT_ORDER, {"valid_to": "changed_at"}, split_rows, event_position())
    return nxt.drop("_has_neighbour")


def versions(events: DataFrame) -> DataFrame:
    """The versions that inserts and updates open, from events with their ``valid_to``."""
    return events.where(F.col("op").isin(list(UPSERT_OPS))).select(
        "municipio_id",
        "change_seq",
        standardize("municipio_name").alias("municipio_name"),
        standardize("state").alias("state"),
        "population",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def invalid_reason() -> Column:
    """The first reason an event cannot be applied, else NULL; expects the raw ``op`` column."""
    op = normalized_op()
    upsert = op.isin(list(UPSERT_OPS))
    name, state = F.trim(F.col("municipio_name")), F.trim(F.col("state"))
    return (
        F.when(~op.isin(list(VALID_OPS)), "unknown_op")
        .when(upsert & (name.isNull() | (name == "")), "missing_name")
        .when(upsert & (state.isNull() | (state == "")), "missing_state")
        .when(upsert & ~valid_state(F.col("state")), "unknown_state")
    )


def invalid_events(changes: DataFrame) -> DataFrame:
    """Events that cannot be applied, each with its first reason; op as given."""
    rows = dedup_events(changes).select("change_seq", "op", "municipio_id", invalid_reason().alias("reason"))
    return rows.where(F.col("reason").isNotNull())


def out_of_order(changes: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Events captured after a later change of the same id had already been captured.

    Per id, the earliest capture among events changed strictly later is a suffix minimum
    over the change order; an event is out of order when that minimum precedes its capture.
    """
    events = dedup_events(changes)
    flagged = later_minimum(events, ["municipio_id"], "changed_at", "captured_at", "_first_later_capture", split_rows)
    return flagged.where(F.col("_first_later_capture") < F.col("captured_at")).select(
        "change_seq",
        "municipio_id",
        "changed_at",
        "captured_at",
        F.floor(
            (F.unix_micros("captured_at") - F.unix_micros("changed_at")) / F.lit(1_000_000)
        ).cast("bigint").alias("capture_delay_seconds"),
    )


def top_changed(changes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ids with the most distinct events, ties to the smaller id, ranked 1 to ``n``.

    The top-n is taken per task and merged, so only ``n`` rows per task reach the final step.
    """
    per_id = dedup_events(changes).groupBy("municipio_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("changed_at").alias("last_changed_at")
    )
    top = per_id.orderBy(F.col("events").desc(), F.col("municipio_id").asc()).limit(n)
    rank = Window.orderBy(F.col("events").desc(), F.col("municipio_id").asc())
    return top.select(F.row_number().over(rank).alias("rank_no"), "municipio_id", "events", "last_changed_at")


def capture_lag_percentiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per normalised op: event count, approximate p50/p95/p99 and the exact maximum capture delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with rank error at most
    1/``accuracy`` of the group's size.
    """
    events = dedup_events(changes).select(
        normalized_op().alias("op"),
        ((F.unix_micros("captured_at") - F.unix_micros("changed_at")) / F.lit(1_000_000.0)).alias("delay"),
    )
    agg = events.groupBy("op").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy).alias("p"),
        F.max("delay").alias("max_delay"),
    )
    return agg.select(
        "op",
        "events",
        F.col("p")[0].cast("double").alias("p50"),
        F.col("p")[1].cast("double").alias("p95"),
        F.col("p")[2].cast("double").alias("p99"),
        F.floor("max_delay").cast("bigint").alias("max_delay_seconds"),
    )


def apply_winners(registry: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply winning events to registry rows; returns the rows with the event each one last took.

    ``registry``: municipio_id (BIGINT), municipio_name, state, source, deleted, changed_at,
    change_seq (the last two NULL for rows that came from files). ``winners``: one row per id
    with op (normalised), municipio_name and state as captured, changed_at and change_seq.
    A winner applies when its (changed_at, change_seq) is later than the event the row last
    took, or the row took none: a delete flags the id as deleted, an upsert sets the
    standardised name and state (adding the id if new) and clears the flag, and the row's
    source becomes 'changes'. Batches of events can therefore be applied in any order, and
    applying the same winners again changes nothing. One full outer join on the id.
    """
    w = winners.select(
        "municipio_id",
        F.col("op").alias("_op"),
        standardize("municipio_name").alias("_name"),
        standardize("state").alias("_state"),
        F.struct(F.col("changed_at"), F.col("change_seq")).alias("_event"),
    )
    joined = registry.join(w, "municipio_id", "full_outer")
    stored = F.struct(F.col("changed_at"), F.col("change_seq"))
    applies = F.col("_op").isNotNull() & (F.col("changed_at").isNull() | (F.col("_event") > stored))
    upsert = applies & (F.col("_op") != "D")
    state = F.when(upsert, F.col("_state")).otherwise(F.col("state"))
    return joined.select(
        "municipio_id",
        F.when(upsert, F.col("_name")).otherwise(F.col("municipio_name")).alias("municipio_name"),
        state.alias("state"),
        classify(state, REGION_STATES, UNKNOWN_REGION).alias("region"),
        F.when(applies, "changes").otherwise(F.col("source")).alias("source"),
        F.when(applies, F.col("_op") == "D").otherwise(F.coalesce(F.col("deleted"), F.lit(False))).alias("deleted"),
        F.when(applies, F.col("_event.changed_at")).otherwise(F.col("changed_at")).alias("changed_at"),
        F.when(applies, F.col("_event.change_seq")).otherwise(F.col("change_seq")).alias("change_seq"),
    )


def registry_rows(registry: DataFrame, source: str = "files") -> DataFrame:
    """Registry rows (id, name, state) in the form ``apply_winners`` expects, with no event taken."""
    return registry.select(
        F.col("municipio_id").cast("bigint").alias("municipio_id"),
        "municipio_name",
        "state",
        F.lit(source).alias("source"),
        F.lit(False).alias("deleted"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("change_seq"),
    )


def merge_into_registry(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each id's winning event to a registry of (municipio_id, municipio_name, state).

    Deletes remove the id, upserts set name and state or add the id, and ids without a valid
    event keep their values, with source 'files'.
    """
    merged = apply_winners(registry_rows(registry), winning_events(changes))
    return merged.where(~F.col("deleted")).select("municipio_id", "municipio_name", "state", "region", "source")


def mismatches(registry: DataFrame, feed_state: DataFrame) -> DataFrame:
    """Ids present on one side only, or on both with a different name or state (NULL equals NULL)."""
    files = registry.select(
        F.col("municipio_id").cast("bigint").alias("municipio_id"),
        F.col("municipio_name").alias("registry_name"),
        F.col("state").alias("registry_state"),
        F.lit(True).alias("_in_files"),
    )
    feed = feed_state.select(
        "municipio_id",
        F.col("municipio_name").alias("feed_name"),
        F.col("state").alias("feed_state"),
        F.lit(True).alias("_in_feed"),
    )
    joined = files.join(feed, "municipio_id", "full_outer")
    status = (
        F.when(F.col("_in_feed").isNull(), "files_only")
        .when(F.col("_in_files").isNull(), "feed_only")
        .when(
            ~F.col("registry_name").eqNullSafe(F.col("feed_name"))
            | ~F.col("registry_state").eqNullSafe(F.col("feed_state")),
            "different",
        )
    )
    return joined.select(
        "municipio_id", "registry_name", "registry_state", "feed_name", "feed_state", status.alias("status")
    ).where(F.col("status").isNotNull())

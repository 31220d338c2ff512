"""The municipality registry that delivered files describe: latest record per id and its history.

Records carry their line's file_id and line_no and the file's delivered_for and landed_at.
The latest record of an id is the one with the largest (delivered_for, landed_at, file_id,
line_no).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.classify import classify
from strata.operators.sequence import DEFAULT_SPLIT_ROWS, latest_per_key, with_previous
from strata.presets import REGION_STATES, UNKNOWN_REGION

RECENCY = ("delivered_for", "landed_at", "file_id", "line_no")


def _pack(parts: list[tuple[Column, int]]) -> Column:
    """Pack non-negative parts of given bit widths into one DECIMAL(38,0), in order of priority.

    A part outside [0, 2**bits - 1] is clamped, and every later part is then taken as 0, so the
    packed value never decreases when the tuple of parts increases lexicographically.
    """
    packed = F.lit(0).cast("decimal(38,0)")
    cut = F.lit(False)
    for value, bits in parts:
        top = 2**bits - 1
        clamped = F.when(cut, F.lit(0)).otherwise(F.least(F.greatest(value, F.lit(0)), F.lit(top)))
        packed = (packed * F.lit(str(2**bits)).cast("decimal(38,0)") + clamped.cast("decimal(38,0)")).cast("decimal(38,0)")
        cut = cut | (value < F.lit(0)) | (value > F.lit(top))
    return packed


def delivery_position() -> Column:
    """A number that never decreases along (delivered_for, landed_at, file_id, line_no).

    Business day (offset so that it is never negative), microseconds from the start of that day
    to the landing, file id and line number are packed into one DECIMAL(38,0) with 19 + 44 +
    32 + 31 bits. Records that differ within those ranges get distinct positions, so a
    municipality with very many records, even within one file, can be cut into ranges.
    """
    day = F.unix_date(F.col("delivered_for")).cast("bigint")
    since_start = F.unix_micros(F.col("landed_at")) - day * F.lit(86_400_000_000)
    return _pack([
        (day + F.lit(2**18), 19),
        (since_start, 44),
        (F.col("file_id"), 32),
        (F.col("line_no").cast("bigint"), 31),
    ])


def with_delivery(rows: DataFrame, files: DataFrame, columns: tuple[str, ...] = ("delivered_for", "landed_at")) -> DataFrame:
    """Attach the delivering file's manifest columns to rows that carry a file_id.

    The manifest has one row per file, so the join never multiplies rows. Spark broadcasts it
    only when its measured size is under the broadcast threshold; otherwise both sides are
    shuffled by file_id and adaptive execution splits a file that holds many lines.
    """
    return rows.join(files.select("file_id", *columns), "file_id")


def current_registry(silver_rows: DataFrame) -> DataFrame:
    """One row per non-NULL id from its latest record, with first delivery date and record count."""
    keyed = silver_rows.where(F.col("municipio_id").isNotNull())
    best = F.max(F.struct(*[F.col(c) for c in RECENCY], "municipio_name", "state", "region")).alias("w")
    agg = keyed.groupBy("municipio_id").agg(
        best,
        F.min("delivered_for").alias("first_delivered_for"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "municipio_id",
        F.col("w.municipio_name").alias("municipio_name"),
        F.col("w.state").alias("state"),
        F.col("w.region").alias("region"),
        F.col("w.delivered_for").alias("delivered_for"),
        "first_delivered_for",
        F.col("w.file_id").alias("file_id"),
        F.col("w.line_no").alias("line_no"),
        "records",
    )


def registry_as_of(silver_rows: DataFrame, as_of: dt.date) -> DataFrame:
    """The latest record per id among files for business dates up to ``as_of``."""
    rows = silver_rows.where((F.col("delivered_for") <= F.lit(as_of)) & F.col("municipio_id").isNotNull())
    latest = latest_per_key(rows, ["municipio_id"], RECENCY, ["municipio_name", "state", "region"])
    return latest.select("municipio_id", "municipio_name", "state", "region", "delivered_for")


def count_by_state(registry: DataFrame) -> DataFrame:
    """Registry ids per state of their latest record, with the state's region, largest first."""
    return (
        registry.groupBy("state")
        .agg(F.count(F.lit(1)).alias("municipios"))
        .select("state", classify("state", REGION_STATES, UNKNOWN_REGION).alias("region"), "municipios")
        .orderBy(F.col("municipios").desc(), F.col("state").asc_nulls_first())
    )


def name_changes(silver_rows: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Renames: rows whose standardised name differs from the previous record of the same id.

    Dropping rows equal to their predecessor and comparing with the previous kept row is the
    same as comparing each row with its immediate predecessor, so one ordered pass suffices.
    """
    rows = silver_rows.where(F.col("municipio_id").isNotNull()).select(
        "municipio_id", "municipio_name", *RECENCY
    )
    prev = with_previous(rows, ["municipio_id"], RECENCY, {"old_name": "municipio_name"}, split_rows,
                         delivery_position())
    changed = prev.where(F.col("_has_neighbour") & ~F.col("old_name").eqNullSafe(F.col("municipio_name")))
    return changed.select(
        "municipio_id",
        "old_name",
        F.col("municipio_name").alias("new_name"),
        F.col("delivered_for").alias("changed_for"),
        "file_id",
        "line_no",
    )


def state_changes(silver_rows: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Records whose standardised state differs from the previous record of the same id.

    A municipality does not move between states, so each row points at a delivery that
    contradicts the one before it: a typo, an unknown code or an id assigned twice.
    """
    rows = silver_rows.where(F.col("municipio_id").isNotNull()).select("municipio_id", "state", *RECENCY)
    prev = with_previous(rows, ["municipio_id"], RECENCY, {"old_state": "state"}, split_rows, delivery_position())
    changed = prev.where(F.col("_has_neighbour") & ~F.col("old_state").eqNullSafe(F.col("state")))
    return changed.select(
        "municipio_id",
        "old_state",
        F.col("state").alias("new_state"),
        F.col("delivered_for").alias("changed_for"),
        "file_id",
        "line_no",
    )


def ids_in_several_states(silver_rows: DataFrame) -> DataFrame:
    """Ids recorded under more than one non-NULL standardised state, with those states sorted.

    The set per id holds distinct state values only, so its size is bounded by the number of
    state spellings, not by the id's record count; it is built by partial aggregation.
    """
    rows = silver_rows.where(F.col("municipio_id").isNotNull())
    per_id = rows.groupBy("municipio_id").agg(
        F.array_sort(F.collect_set("state")).alias("states"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_id.where(F.size("states") > 1).select(
        "municipio_id", F.size("states").alias("state_count"), "states", "records"
    )


def population_by_state(rows: DataFrame) -> DataFrame:
    """Sum of each id's latest reported population by the state of that record.

    ``rows`` are standardised records with ``population``, lineage and delivery columns.
    """
    kept = rows.where(F.col("municipio_id").isNotNull() & F.col("population").isNotNull())
    latest = latest_per_key(kept, ["municipio_id"], RECENCY, ["state", "population"])
    return latest.groupBy("state").agg(
        F.count(F.lit(1)).alias("municipios"), F.sum("population").alias("population")
    )


def registry_changes(silver_rows: DataFrame, before: dt.date, after: dt.date | None = None) -> DataFrame:
    """Ids whose latest record up to ``before`` and up to ``after`` (None: all records) differ.

    Both latest records come out of one grouped pass as conditional ``max(struct(...))`` values
    and are compared in the same row: one scan, one exchange, no join.
    """
    rows = silver_rows.where(F.col("municipio_id").isNotNull())
    record = F.struct(*[F.col(c) for c in RECENCY], "municipio_name", "state")
    upto_after = F.lit(True) if after is None else F.col("delivered_for") <= F.lit(after)
    both = rows.groupBy("municipio_id").agg(
        F.max(F.when(F.col("delivered_for") <= F.lit(before), record)).alias("b"),
        F.max(F.when(upto_after, record)).alias("a"),
    )
    compared = both.select(
        "municipio_id",
        F.col("b.municipio_name").alias("old_name"),
        F.col("a.municipio_name").alias("new_name"),
        F.col("b.state").alias("old_state"),
        F.col("a.state").alias("new_state"),
        F.col("b").isNotNull().alias("_old"),
        F.col("a").isNotNull().alias("_new"),
    )
    return _classify_changes(compared)


def _classify_changes(compared: DataFrame) -> DataFrame:
    renamed = ~F.col("old_name").eqNullSafe(F.col("new_name"))
    moved = ~F.col("old_state").eqNullSafe(F.col("new_state"))
    change = (
        F.when(~F.col("_old"), "added")
        .when(~F.col("_new"), "removed")
        .when(renamed & moved, "renamed_and_moved")
        .when(renamed, "renamed")
        .when(moved, "moved")
    )
    return compared.select(
        "municipio_id", change.alias("change"), "old_name", "new_name", "old_state", "new_state"
    ).where(F.col("change").isNotNull())


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose registry record differs between two snapshots of (municipio_id, name, state).

    change: 'added', 'removed', 'renamed', 'moved' (state changed) or 'renamed_and_moved'.
    One full outer join on the id; NULL equals NULL when names or states are compared.
    """
    old = before.select("municipio_id", F.col("municipio_name").alias("old_name"),
                        F.col("state").alias("old_state"), F.lit(True).alias("_old"))
    new = after.select("municipio_id", F.col("municipio_name").alias("new_name"),
                       F.col("state").alias("new_state"), F.lit(True).alias("_new"))
    joined = old.join(new, "municipio_id", "full_outer").withColumns(
        {"_old": F.col("_old").isNotNull(), "_new": F.col("_new").isNotNull()}
    )
    return _classify_changes(joined)

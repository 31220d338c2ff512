"""Latest row per key, and neighbours and suffix minima in a per-key order, safe under skew.

``latest_per_key`` is one grouped aggregation of ``max(struct(order..., payload...))``:
partial aggregation keeps one candidate per key per task before the exchange, so a key that
holds a third of all rows costs no more than any other.

A window partitioned by key would sort each key's rows in a single task. The neighbour
operators therefore split hot keys first: a key with more than ``split_rows`` rows is cut into
ceil(rows / split_rows) consecutive ranges of its first order column (equal-width ranges
between the key's smallest and largest value; rows with equal values stay together). The
window runs per (key, range), and the rows at range edges take their neighbour from a small
table of per-range first and last rows. That table has at most total_rows / split_rows rows;
Spark broadcasts it when its measured size allows. When no key is hot, the split costs one partial
aggregation and the window runs per key as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

WINNER = "_winner"
RANGE = "_range"
HOT = "_hot"
DEFAULT_SPLIT_ROWS = 2_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per key: the ``order`` and ``payload`` values of the row with the largest order.

    Order columns compare left to right, so ties on the first go to the second, and so on;
    they must not be NULL.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias(WINNER)
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"{WINNER}.{c}").alias(c) for c in fields])


def _as_number(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(column)).cast("bigint")
    return F.col(column).cast("bigint")


def split_hot_keys(df: DataFrame, keys: Sequence[str], order_column: str,
                   split_rows: int = DEFAULT_SPLIT_ROWS, position: Column | None = None) -> tuple[DataFrame, bool]:
    """Add ``_range`` (0 for ordinary keys, the range index within a hot key) and ``_hot``.

    Returns the frame and whether any key is hot. Ranges cut ``position``, a number that never
    decreases along the key's order (by default ``order_column`` as a number), so all rows of
    range i come before all rows of range i + 1. A finer position splits a hot key further:
    rows with equal positions always share a range.
    """
    x = _as_number(df, order_column) if position is None else position
    stats = (
        df.select(*keys, x.alias("_x"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
        .where(F.col("_rows") > F.lit(split_rows))
        .select(*keys, "_lo", "_hi", F.ceil(F.col("_rows") / F.lit(split_rows)).alias("_parts"))
    )
    if stats.isEmpty():
        return df.withColumns({RANGE: F.lit(0).cast("bigint"), HOT: F.lit(False)}), False
    # At most total_rows / split_rows hot keys: small by construction.
    joined = df.join(stats, list(keys), "left")
    span = (F.col("_hi") - F.col("_lo")).cast("double") + F.lit(1.0)
    scaled = F.floor((x - F.col("_lo")).cast("double") * F.col("_parts") / span).cast("bigint")
    # Wide positions lose their last digits as doubles; the clamp keeps the top value in range.
    index = F.least(scaled, (F.col("_parts") - 1).cast("bigint"))
    return joined.withColumns(
        {RANGE: F.coalesce(index, F.lit(0).cast("bigint")), HOT: F.col("_parts").isNotNull()}
    ).drop("_lo", "_hi", "_parts"), True


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
               direction: str = "previous", split_rows: int = DEFAULT_SPLIT_ROWS,
               position: Column | None = None) -> DataFrame:
    """Add, per row, values of the previous (or next) row of its key in ``order``.

    ``columns`` maps new column names to source columns; a row without such a neighbour gets
    NULLs. Also adds ``_has_neighbour``. ``order`` must be a total order within each key;
    ``position`` (see ``split_hot_keys``) defaults to the first order column.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    ranged, hot = split_hot_keys(df, keys, order[0], split_rows, position)
    w = Window.partitionBy(*keys, RANGE).orderBy(*[F.col(c).asc() for c in order])
    shift = F.lag if direction == "previous" else F.lead
    edge_flag = F.row_number().over(w) == 1 if direction == "previous" else F.lead(F.lit(1)).over(w).isNull()
    shifted = ranged.withColumns(
        {"_edge": edge_flag, **{name: shift(src).over(w) for name, src in columns.items()}}
    )
    if not hot:
        return shifted.withColumn("_has_neighbour", ~F.col("_edge")).drop("_edge", RANGE, HOT)
    # Ranges of one key are consecutive in its order: a range's edge row takes the nearest
    # non-empty neighbouring range's last (or first) row.
    edges = (
        ranged.where(F.col(HOT))
        .groupBy(*keys, RANGE)
        .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(s).alias(f"_v_{n}") for n, s in columns.items()])).alias("_last"),
             F.min(F.struct(*[F.col(c) for c in order], *[F.col(s).alias(f"_v_{n}") for n, s in columns.items()])).alias("_first"))
    )
    by_range = Window.partitionBy(*keys).orderBy(RANGE)
    across = edges.select(
        *keys, RANGE,
        (F.lag("_last").over(by_range) if direction == "previous" else F.lead("_first").over(by_range)).alias("_across"),
    )
    joined = shifted.join(across, [*keys, RANGE], "left")
    edge = F.col("_edge")
    filled = {
        name: F.when(edge, F.col(f"_across._v_{name}")).otherwise(F.col(name)) for name in columns
    }
    return (
        joined.withColumns(filled)
        .withColumn("_has_neighbour", ~edge | F.col("_across").isNotNull())
        .drop("_edge", "_across", RANGE, HOT)
    )


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
                  split_rows: int = DEFAULT_SPLIT_ROWS, position: Column | None = None) -> DataFrame:
    """Values of the previous row of the same key; ``_has_neighbour`` tells whether there is one."""
    return neighbours(df, keys, order, columns, "previous", split_rows, position)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
              split_rows: int = DEFAULT_SPLIT_ROWS, position: Column | None = None) -> DataFrame:
    """Values of the next row of the same key; ``_has_neighbour`` tells whether there is one."""
    return neighbours(df, keys, order, columns, "next", split_rows, position)


def later_minimum(df: DataFrame, keys: Sequence[str], order_column: str, value: str, out: str,
                  split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over rows of the same key with a strictly larger ``order_column``.

    Hot keys are split into ranges of ``order_column`` (equal values share a range); the
    minimum over later ranges comes from a per-range summary with one row per range. The windows
    run from the latest row back, so each row adds to a running minimum.
    """
    ranged, hot = split_hot_keys(df, keys, order_column, split_rows)
    x = _as_number(df, order_column)
    ranged = ranged.withColumn("_x", x)
    later = Window.partitionBy(*keys, RANGE).orderBy(F.desc("_x")).rangeBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn(out, F.min(value).over(later))
    if not hot:
        return inside.drop("_x", RANGE, HOT)
    per_range = ranged.where(F.col(HOT)).groupBy(*keys, RANGE).agg(F.min(value).alias("_range_min"))
    after = Window.partitionBy(*keys).orderBy(F.desc(RANGE)).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_range.select(*keys, RANGE, F.min("_range_min").over(after).alias("_later_ranges"))
    joined = inside.join(suffix, [*keys, RANGE], "left")
    return joined.withColumn(out, F.least(F.col(out), F.col("_later_ranges"))).drop("_x", RANGE, HOT, "_later_ranges")


def _earlier(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str], split_rows: int,
             aggregate: Callable[[str], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    ranged, hot = split_hot_keys(df, keys, order[0], split_rows)
    before = Window.partitionBy(*keys, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumns({out: aggregate(c).over(before) for out, c in columns.items()})
    if not hot:
        return inside.drop(RANGE, HOT)
    per_range = ranged.where(F.col(HOT)).groupBy(*keys, RANGE).agg(*(aggregate(c).alias(f"_in_{out}") for out, c in columns.items()))
    ranges_before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_range.select(*keys, RANGE, *(aggregate(f"_in_{out}").over(ranges_before).alias(f"_start_{out}") for out in columns))
    joined = inside.join(starts, [*keys, RANGE], "left")
    added = {out: both(F.col(out), F.col(f"_start_{out}")) for out in columns}
    return joined.withColumns(added).drop(RANGE, HOT, *(f"_start_{out}" for out in columns))


def earlier_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
                split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Add, per row, sums over the rows of its key that come before it in ``order``, 0 where there are none.

    ``columns`` maps new column names to the columns summed. Hot keys are split into ranges of the first
    order column; a range starts from the sums of the ranges before it.
    """
    known = lambda c: F.coalesce(c, F.lit(0))
    sums = _earlier(df, keys, order, columns, split_rows, F.sum, lambda a, b: known(a) + known(b))
    return sums.withColumns({out: known(F.col(out)) for out in columns})


def earlier_minimum(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Mapping[str, str],
                    split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """As ``earlier_sum``, but minima, NULL where no row comes before."""
    return _earlier(df, keys, order, columns, split_rows, F.min, F.least)

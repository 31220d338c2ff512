"""Keyed tables stored in hash buckets, merged in place bucket by bucket.

Without a table format that rewrites only the files a MERGE touches, a keyed table is stored
partitioned by ``bucket = pmod(xxhash64(key), n)``. A merge reads only the buckets its updates
touch (partition pruning through the semi join), computes their new contents, stages them and
replaces exactly those partitions. Rows are never removed by a merge: a removal is kept as a
row with a flag, so a touched bucket is never left empty and stale. Merges whose rule is
idempotent can be rerun or retried after a failure without changing the result.

The number of buckets is fixed when a table is created and kept as a table property: about
one bucket per ``ROWS_PER_BUCKET`` rows of the first contents, so a touched bucket stays a
bounded rewrite as the table grows large, and a small table is not scattered over many files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.catalog import create_table, overwrite_partitions, read_table, replace_table, table_exists

BUCKET = "bucket"
BUCKETS_PROPERTY = "strata.buckets"
ROWS_PER_BUCKET = 1_000_000
DEFAULT_BUCKETS = 64


def buckets_for_rows(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of ``rows`` rows: one per ``rows_per_bucket``, at least 1."""
    return max(1, math.ceil(rows / rows_per_bucket))


def stored_buckets(spark: SparkSession, table: str) -> int | None:
    """The bucket count a keyed table was created with, or None when the table does not exist."""
    if not table_exists(spark, table):
        return None
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    if BUCKETS_PROPERTY not in props:
        raise ValueError(f"{table} exists but records no bucket count ({BUCKETS_PROPERTY}); it is not a keyed table")
    return int(props[BUCKETS_PROPERTY])


def bucket_of(key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """The hash bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def rewrite_buckets(
    updates: DataFrame,
    table: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    buckets: int,
    staging: str | None = None,
) -> None:
    """Merge ``updates`` (which carry ``bucket``) into ``table`` by ``merge(stored, updates)``.

    ``merge`` receives the stored rows of the touched buckets (None when the table is new)
    and must return their complete new contents, in the table's columns, ``bucket`` last.
    ``buckets`` is the bucket count the updates were computed with; it must be the table's.
    """
    spark = updates.sparkSession
    staging = staging or f"{table}__merge_{uuid.uuid4().hex[:12]}"
    known = stored_buckets(spark, table)
    if known is not None and known != buckets:
        raise ValueError(f"{table} has {known} buckets, the updates were bucketed into {buckets}")
    if known is not None:
        touched = updates.select(BUCKET).distinct()
        current = read_table(spark, table)
        stored = current.join(touched, BUCKET, "left_semi").select(*current.columns)
    else:
        stored = None
    # Rows of one bucket are gathered before staging, so each bucket is rewritten as few files.
    merged = merge(stored, updates).hint("rebalance", BUCKET)
    # The table cannot be overwritten by a query that reads it, so the new buckets are staged.
    replace_table(merged, staging)
    staged = read_table(spark, staging)
    if known is None:
        # Table and bucket count appear together: a run stopped after this point can be repeated.
        create_table(spark, table, staged, properties={BUCKETS_PROPERTY: str(buckets)}, partition_by=[BUCKET])
    overwrite_partitions(staged, table, [BUCKET])
    spark.sql(f"DROP TABLE IF EXISTS {staging}")

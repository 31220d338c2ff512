"""Catalog tables: namespaces, reads, whole-table replacement and appends.

``replace_table`` gives create-or-replace semantics on Spark's session catalog, which has no
atomic replace for file tables: rows are written to a uniquely named staging table first and
only then swapped in by renames, so a failed write leaves the previous table readable and a
job may read the very table it replaces. The rows written are counted by an observation on
the write itself, not by evaluating the source a second time.
"""

from __future__ import annotations

import contextlib
import logging
import threading
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("strata")

# Partition overwrites switch the session's overwrite mode for one write; writes from other
# threads of this process wait, so none of them runs under the other mode.
_OVERWRITE_MODE = threading.Lock()


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    key = "spark.sql.sources.partitionOverwriteMode"
    with _OVERWRITE_MODE:
        previous = spark.conf.get(key)
        spark.conf.set(key, mode)
        try:
            yield
        finally:
            spark.conf.set(key, previous)


def namespace_of(table: str) -> str:
    """The namespace part of ``namespace.table`` (or ``catalog.namespace.table``)."""
    parts = table.split(".")
    if len(parts) < 2:
        raise ValueError(f"table name needs a namespace: {table!r}")
    return ".".join(parts[:-1])


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a namespace if it is missing; safe to repeat and never touches existing tables."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {name}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current contents of a catalog table."""
    return spark.table(table)


def replaces_tables(spark: SparkSession, table: str) -> bool:
    """Whether the table's catalog is one that replaces tables itself, rather than Spark's own."""
    parts = table.split(".")
    name = parts[0] if len(parts) > 2 else spark.catalog.currentCatalog()
    return spark.conf.get(f"spark.sql.catalog.{name}", None) is not None


def recover_table(spark: SparkSession, table: str) -> None:
    """Finish a replacement that was stopped after the old table gave up its name and before the new one took it.

    Only the job that writes the table may call this, as it would also finish a replacement under way.
    """
    if table_exists(spark, table):
        return
    namespace, name = namespace_of(table), table.split(".")[-1]
    if not spark.catalog.databaseExists(namespace):
        return
    found = {r.tableName for r in spark.sql(f"SHOW TABLES IN {namespace} LIKE '{name}__*'").collect()}
    for retired in sorted(t for t in found if t.startswith(f"{name}__retired_".lower())):
        staged = retired.replace("__retired_", "__staging_")
        if staged in found:
            _rename(spark, f"{namespace}.{staged}", table, _is_partitioned(spark, f"{namespace}.{staged}"))
            spark.sql(f"DROP TABLE {namespace}.{retired}")
            return


def _is_partitioned(spark: SparkSession, table: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(table))


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_written_{label}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def replace_table(
    df: DataFrame,
    table: str,
    provider: str = "parquet",
    properties: Mapping[str, str] | None = None,
    partition_by: Sequence[str] | None = None,
    native: bool | None = None,
) -> int:
    """Replace the rows and schema of ``table`` with ``df``, creating it if needed.

    Creates the table's namespace when missing. Returns the number of rows written.
    A catalog of its own (Iceberg, Delta and other V2 catalogs) replaces the table itself, by one
    ``createOrReplace`` call; ``native`` overrides that choice.
    The new table is written whole, with its properties and partitions, before it takes the name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace_of(table))
    native = replaces_tables(spark, table) if native is None else native
    if not native:
        recover_table(spark, table)
    token = uuid.uuid4().hex[:12]
    if partition_by and not native:
        df = df.hint("rebalance", *partition_by)
    counted, obs = _counted(df, token)
    staging = f"{table}__staging_{token}"
    writer = counted.writeTo(table if native else staging).using(provider)
    for key, value in (properties or {}).items():
        writer = writer.tableProperty(key, value)
    if partition_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
    if native:
        writer.createOrReplace()
    else:
        try:
            writer.create()
        except Exception:
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
            raise
        _take_name(spark, staging, table, f"{table}__retired_{token}", bool(partition_by))
        spark.catalog.refreshTable(table)
    rows = int(obs.get["rows"])
    log.info("replaced %s: %d rows written", table, rows)
    return rows


def _rename(spark: SparkSession, table: str, name: str, partitioned: bool) -> None:
    """Rename a table and point its partitions to where they now lie.

    Without that, the partitions keep the old table's folder, and dropping the renamed table
    would delete what has since been stored there.
    """
    spark.sql(f"ALTER TABLE {table} RENAME TO {name}")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def _take_name(spark: SparkSession, staging: str, table: str, retired: str, partitioned: bool) -> None:
    """Give a finished staging table its name; the table that had it goes only afterwards."""
    if not table_exists(spark, table):
        _rename(spark, staging, table, partitioned)
        return
    was_partitioned = _is_partitioned(spark, table)
    _rename(spark, table, retired, was_partitioned)
    try:
        _rename(spark, staging, table, partitioned)
    except Exception:
        _rename(spark, retired, table, was_partitioned)
        raise
    spark.sql(f"DROP TABLE {retired}")


def create_table(spark: SparkSession, table: str, like: DataFrame, provider: str = "parquet",
                 properties: Mapping[str, str] | None = None, partition_by: Sequence[str] | None = None) -> None:
    """Create an empty table with the columns of ``like``, its properties and partitioning in one step."""
    ensure_namespace(spark, namespace_of(table))
    writer = spark.createDataFrame([], like.schema).writeTo(table).using(provider)
    for key, value in (properties or {}).items():
        writer = writer.tableProperty(key, value)
    if partition_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
    writer.create()


def drop_partitions(spark: SparkSession, table: str, column: str, values: Sequence[object]) -> None:
    """Drop the partitions of ``table`` for these values of its date or number column."""
    for value in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{value}')")
    spark.catalog.refreshTable(table)


def append_table(
    df: DataFrame,
    table: str,
    provider: str = "parquet",
    partition_by: Sequence[str] | None = None,
) -> int:
    """Append ``df`` to ``table`` (created on first use); returns the rows appended."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace_of(table))
    counted, obs = _counted(df, uuid.uuid4().hex[:12])
    if table_exists(spark, table):
        counted.write.insertInto(table)
    else:
        writer = counted.write.format(provider).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
    spark.catalog.refreshTable(table)
    rows = int(obs.get["rows"])
    log.info("appended to %s: %d rows written", table, rows)
    return rows


def overwrite_partitions(df: DataFrame, table: str, partition_by: Sequence[str], provider: str = "parquet") -> int:
    """Replace only the partitions of ``table`` that ``df`` holds rows for; others stay.

    Uses dynamic partition overwrite, so a rerun for the same partition values is idempotent.
    The table is created, partitioned by ``partition_by``, on first use; later writes match
    ``df``'s columns to the table's by name.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace_of(table))
    # Gather each partition's rows into few tasks (adaptive execution splits a large
    # partition and merges small ones), so a write makes few files per partition, not one per task.
    counted, obs = _counted(df.hint("rebalance", *partition_by), uuid.uuid4().hex[:12])
    if not table_exists(spark, table):
        counted.write.format(provider).partitionBy(*partition_by).mode("errorifexists").saveAsTable(table)
    else:
        # insertInto follows the session's overwrite mode only, so switch it for this write.
        counted = counted.select(*read_table(spark, table).columns)
        with _overwrite_mode(spark, "dynamic"):
            counted.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    rows = int(obs.get["rows"])
    log.info("overwrote partitions of %s: %d rows written", table, rows)
    return rows


def publish_table(spark: SparkSession, staged: str, table: str) -> None:
    """Give a finished, unpartitioned table in the same namespace the name ``table``, replacing what has it."""
    token = uuid.uuid4().hex[:12]
    _rename(spark, staged, f"{table}__staging_{token}", False)
    _take_name(spark, f"{table}__staging_{token}", table, f"{table}__retired_{token}", False)
    spark.catalog.refreshTable(table)


def stored_size(spark: SparkSession, table: str) -> tuple[int, int]:
    """The number of data files that hold a file table's rows, and their total size in bytes."""
    files = read_table(spark, table).select("_metadata.file_path", "_metadata.file_size").distinct()
    found = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    return found[0], found[1]

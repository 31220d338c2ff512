"""Two file layouts in one bronze table that gains a population column.

Files whose first line is the second layout's header carry a fourth field, population; in
them the header is not a record. All other files keep the first layout, where every
non-empty line is a record. The layout is decided once per file from its first line and
joined back by file id: one row per file, never per line.

The table evolves without rewriting what it holds: a column the stored table lacks is added
with ``ALTER TABLE ... ADD COLUMNS`` (a metadata change; earlier rows read it as NULL), and new
rows are appended by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.delimited import field_at
from strata.functions.numbers import digits_to_long
from strata.operators.quality import is_second_layout
from strata.operators.records import FIELDS, all_fields_trimmed, bind_fields, split_lines, trim_columns
from strata.plans.layers import run_date_column
from strata.presets import DEFAULT_RUN_DATE, MUNICIPALITIES
from strata.sources.catalog import append_table, ensure_namespace, namespace_of, read_table, table_exists

EVOLVED_COLUMNS = ("municipio_id", "municipio_name", "state", "ingestion_date", "population", "file_id", "line_no")


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file that has a first line: ``file_id`` and ``v2`` (second layout or not)."""
    first = split_lines(lines.where(F.col("line_no") == 1))
    return first.select("file_id", is_second_layout(all_fields_trimmed(F.col(FIELDS))).alias("v2"))


def layout_records(lines: DataFrame, on: dt.date | None = DEFAULT_RUN_DATE,
                   file_facts: DataFrame | None = None) -> DataFrame:
    """Bronze rows of both layouts with population, file_id and line_no, in the evolved column order.

    ``file_facts`` (one row per file_id, e.g. manifest columns) is joined to the layouts first,
    so the lines meet a single per-file table; its other columns follow ``v2`` in the result.
    """
    per_file = file_layouts(lines)
    extra: list[str] = []
    if file_facts is not None:
        extra = [c for c in file_facts.columns if c != "file_id"]
        per_file = file_facts.join(per_file, "file_id", "left")
    with_layout = lines.join(per_file, "file_id", "left").withColumn(
        "v2", F.coalesce(F.col("v2"), F.lit(False))
    )
    records = split_lines(
        with_layout.where((F.col("line") != "") & ~(F.col("v2") & (F.col("line_no") == 1)))
    )
    population = F.when(F.col("v2"), digits_to_long(F.trim(field_at(F.col(FIELDS), 3))))
    bound = records.select(
        *bind_fields(MUNICIPALITIES.fields),
        run_date_column(on).alias("ingestion_date"),
        population.alias("population"),
        "file_id",
        "line_no",
        "v2",
        *extra,
    )
    return trim_columns(bound, MUNICIPALITIES.fields)


def append_evolving(df: DataFrame, table: str) -> int:
    """Append ``df`` by column name, first adding any of its columns the table lacks."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace_of(table))
    if table_exists(spark, table):
        stored = read_table(spark, table)
        have = {c.lower() for c in stored.columns}
        missing = [f for f in df.schema.fields if f.name.lower() not in have]
        if missing:
            cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in missing)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
            spark.catalog.refreshTable(table)
        order = read_table(spark, table).columns
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in order])
    return append_table(df, table)

"""The three refinement layers and the full refresh that chains them.

- bronze: every raw record, each field trimmed of U+0020, stamped with the ingestion date;
- silver: rows with a non-NULL key, key cast to an integer, text trimmed and upper-cased,
  the state classified into a region;
- gold: silver rows and the latest ingestion date per state, largest state first.

``bronze``, ``silver`` and ``gold`` are pure ``DataFrame -> DataFrame`` transforms, so they
compose with ``DataFrame.transform`` and run the same on a batch or a stream. The ``run_*``
functions store each layer through ``replace_table`` and read the layer before it back by
name, as a scheduled refresh does. Bronze and silver are narrow (no exchange); gold does one
partial aggregation per task, a hash exchange of at most one row per state per task, and a
range exchange for the final order, so a dominant state costs nothing extra.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.classify import classify
from strata.functions.numbers import lenient_int, strict_int
from strata.functions.text import standardize
from strata.operators.records import trim_columns
from strata.operators.summaries import largest_first, summarize
from strata.presets import DEFAULT_RUN_DATE, MUNICIPALITIES, DatasetSpec
from strata.sources.catalog import read_table, replace_table


class EmptyInputError(RuntimeError):
    """Raised when a refresh is asked to replace its tables from an input with no records."""


def run_date_column(on: dt.date | None = DEFAULT_RUN_DATE) -> Column:
    """The ingestion date: a pinned date, or the date of the run when ``on`` is None."""
    return F.current_date() if on is None else F.lit(on)


def stamp_date(df: DataFrame, name: str = "ingestion_date", on: dt.date | None = DEFAULT_RUN_DATE) -> DataFrame:
    """Add (or replace in place) a date column holding the run date."""
    return df.withColumn(name, run_date_column(on))


def require_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose given columns are not NULL; an empty string passes."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def bronze(raw: DataFrame, spec: DatasetSpec = MUNICIPALITIES, on: dt.date | None = DEFAULT_RUN_DATE) -> DataFrame:
    """Trim every raw field and stamp the ingestion date; other columns pass through in front."""
    return stamp_date(trim_columns(raw, spec.fields), "ingestion_date", on)


def silver(bronze_df: DataFrame, spec: DatasetSpec = MUNICIPALITIES, strict: bool = False) -> DataFrame:
    """Standardise bronze rows.

    The NULL filter runs before the cast, so text that is not a number stays as a NULL key
    unless ``strict`` asks for the query to fail on it. Neither path depends on ANSI mode.
    """
    key = spec.key
    cast = strict_int(key, spec.key_type, what=key) if strict else lenient_int(key, spec.key_type)
    out = require_values(bronze_df, [key]).withColumns(
        {key: cast, **{c: standardize(c) for c in spec.text_columns}}
    )
    if spec.class_column and spec.class_source:
        out = out.withColumn(
            spec.class_column, classify(spec.class_source, spec.class_groups, spec.class_default)
        )
    return out


def gold(silver_df: DataFrame, spec: DatasetSpec = MUNICIPALITIES) -> DataFrame:
    """Rows per group value and the latest ingestion date, largest group first, NULL a group."""
    summary = summarize(silver_df, [spec.group_by], count_as=spec.count_as, latest={spec.latest_as: "ingestion_date"})
    return largest_first(summary, spec.count_as, [spec.group_by])


def fresh_table(layer: str, name: str) -> str:
    """``<layer>_<token>.<name>``: a table in a namespace of its own, for a run that must not meet earlier tables."""
    return f"{layer}_{uuid.uuid4().hex[:10]}.{name}"


@dataclass(frozen=True)
class LayerTables:
    """Catalog names of the three layer tables, each as ``namespace.table``."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def named(cls, dataset: str = "municipios", gold_name: str | None = None, suffix: str = "") -> "LayerTables":
        return cls(
            bronze=f"bronze{suffix}.{dataset}",
            silver=f"silver{suffix}.{dataset}",
            gold=f"gold{suffix}.{gold_name or dataset + '_by_state'}",
        )

    @classmethod
    def fresh(cls, dataset: str = "municipios", gold_name: str | None = None) -> "LayerTables":
        """Names in namespaces of their own, for a run that must not meet earlier tables."""
        return cls.named(dataset, gold_name, suffix="_" + uuid.uuid4().hex[:10])


@dataclass(frozen=True)
class TableSink:
    """How layer tables are written: provider, table properties, and whether the catalog replaces them itself (None: ask it)."""

    provider: str = "parquet"
    properties: Mapping[str, str] = field(default_factory=dict)
    native: bool | None = None

    def replace(self, df: DataFrame, table: str) -> int:
        return replace_table(df, table, self.provider, self.properties, native=self.native)


def run_bronze(raw: DataFrame, tables: LayerTables, spec: DatasetSpec = MUNICIPALITIES,
               on: dt.date | None = DEFAULT_RUN_DATE, sink: TableSink = TableSink()) -> int:
    """Replace the bronze table with ``raw`` refined to bronze; returns rows written."""
    return sink.replace(bronze(raw.select(*spec.fields), spec, on), tables.bronze)


def run_silver(spark: SparkSession, tables: LayerTables, spec: DatasetSpec = MUNICIPALITIES,
               strict: bool = False, sink: TableSink = TableSink()) -> int:
    """Replace the silver table from the stored bronze table; returns rows written."""
    return sink.replace(silver(read_table(spark, tables.bronze), spec, strict), tables.silver)


def run_gold(spark: SparkSession, tables: LayerTables, spec: DatasetSpec = MUNICIPALITIES,
             sink: TableSink = TableSink()) -> int:
    """Replace the gold table from the stored silver table; returns rows written."""
    return sink.replace(gold(read_table(spark, tables.silver), spec), tables.gold)


def refresh(raw: DataFrame, tables: LayerTables, spec: DatasetSpec = MUNICIPALITIES,
            on: dt.date | None = DEFAULT_RUN_DATE, strict: bool = False,
            guard_empty: bool = False, sink: TableSink = TableSink()) -> dict[str, int]:
    """Bronze, then silver, then gold, each reading the stored table before it.

    A failing layer raises before the later ones run and leaves its own table as it was.
    With ``guard_empty`` the input is checked for records before any table is replaced.
    Returns the rows written per layer.
    """
    spark = raw.sparkSession
    if guard_empty and raw.isEmpty():
        raise EmptyInputError("the input holds no records; bronze, silver and gold were left unchanged")
    rows = {"bronze": run_bronze(raw, tables, spec, on, sink)}
    rows["silver"] = run_silver(spark, tables, spec, strict, sink)
    rows["gold"] = run_gold(spark, tables, spec, sink)
    return rows


def resume(spark: SparkSession, tables: LayerTables, first_layer: str = "silver", spec: DatasetSpec = MUNICIPALITIES,
           strict: bool = False, sink: TableSink = TableSink()) -> dict[str, int]:
    """Run ``first_layer`` ('silver' or 'gold') and the layers after it from the stored table before it.

    Returns the rows written per layer; earlier layers are left as they are.
    """
    steps = {"silver": lambda: run_silver(spark, tables, spec, strict, sink), "gold": lambda: run_gold(spark, tables, spec, sink)}
    if first_layer not in steps:
        raise ValueError(f"first_layer must be one of {', '.join(steps)}: {first_layer!r}")
    names = list(steps)
    return {name: steps[name]() for name in names[names.index(first_layer) :]}


def read_gold(spark: SparkSession, tables: LayerTables, spec: DatasetSpec = MUNICIPALITIES) -> DataFrame:
    """The stored gold table in its promised order (a table scan itself promises none)."""
    return largest_first(read_table(spark, tables.gold), spec.count_as, [spec.group_by])

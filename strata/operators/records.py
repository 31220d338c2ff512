"""From landed lines to delimited records.

A record is a non-empty line. Its fields are split on the separator outside double quotes,
fields 1 to ``n`` are bound by position to the dataset's columns (missing ones NULL, extra
ones ignored), and the number of fields on the line is kept for audits. All of this is a
narrow projection: no shuffle, and the work of each line stays in its input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.delimited import field_at, split_outside_quotes
from strata.functions.text import trim_spaces
from strata.presets import MUNICIPALITIES

FIELDS = "_fields"


def non_empty(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that hold a record: every line except the empty string."""
    return lines.where(F.col(line_col) != "")


def split_lines(lines: DataFrame, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Add the raw split fields of each line as an array column ``_fields``."""
    return lines.withColumn(FIELDS, split_outside_quotes(line_col, sep))


def bind_fields(names: Sequence[str]) -> list[Column]:
    """Columns binding split fields to ``names`` by position, empty fields as NULL."""
    return [field_at(F.col(FIELDS), i).alias(name) for i, name in enumerate(names)]


def raw_records(
    lines: DataFrame,
    names: Sequence[str] = MUNICIPALITIES.fields,
    keep: Sequence[str] = ("file_id", "line_no"),
    sep: str = ";",
    with_field_count: bool = True,
) -> DataFrame:
    """One row per non-empty line: ``keep`` columns, then the untrimmed fields, then ``n_fields``."""
    split = split_lines(non_empty(lines), sep=sep)
    cols = [F.col(c) for c in keep] + bind_fields(names)
    if with_field_count:
        cols.append(F.size(F.col(FIELDS)).alias("n_fields"))
    return split.select(*cols)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim U+0020 from the given string columns in place; a field of spaces becomes ''."""
    return df.withColumns({c: trim_spaces(c) for c in columns})


def trimmed_records(
    lines: DataFrame,
    names: Sequence[str] = MUNICIPALITIES.fields,
    keep: Sequence[str] = ("file_id", "line_no"),
    sep: str = ";",
) -> DataFrame:
    """Records as bronze holds them (fields trimmed), with the ``keep`` lineage columns first."""
    parsed = trim_columns(raw_records(lines, names, keep, sep, with_field_count=False), names)
    # Filters on the fields stay above this step, so that each line is split once and not again in them.
    return parsed.select(*keep, F.inline(F.array(F.struct(*names))))


def all_fields_trimmed(fields: Column) -> Column:
    """Every split field trimmed of U+0020, quotes removed, empty fields as ''."""
    return F.transform(fields, lambda f: F.trim(F.regexp_replace(f, r'(?s)^"(.*)"\z', "$1")))

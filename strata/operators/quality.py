"""Data-quality views of the landed records: what silver hides, nulls or drops, and why.

Every check is a column expression evaluated once per record, and the per-file and
per-value views are single grouped aggregations with partial aggregation in each task, so
a file or value that holds a large share of all lines adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numbers import int_text_form, is_int_text
from strata.functions.text import standardize
from strata.operators.records import FIELDS, all_fields_trimmed, bind_fields, split_lines
from strata.presets import MUNICIPALITIES, SECOND_LAYOUT_HEADER, STATE_CODES

# U+FFFD, left in text whose encoding was damaged.
REPLACEMENT_CHAR = "\ufffd"


def valid_state(state: Column) -> Column:
    """True when the trimmed, upper-cased state is one of the 27 codes; False for NULL."""
    return F.coalesce(standardize(state).isin(list(STATE_CODES)), F.lit(False))


def rejection_reason(id_col: Column, state_col: Column) -> Column:
    """The first reason a trimmed record cannot become a clean silver row, else NULL."""
    return (
        F.when(id_col.isNull() | (id_col == ""), "null_id")
        .when(~is_int_text(id_col), "bad_id")
        .when(state_col.isNull() | (state_col == ""), "missing_state")
        .when(~valid_state(state_col), "unknown_state")
    )


def header_first_field(first_field: Column) -> Column:
    """True when a first line's trimmed first field is a header: not NULL, not '', no digit."""
    trimmed = F.trim(first_field)
    return trimmed.isNotNull() & (trimmed != "") & ~trimmed.rlike("[0-9]")


def is_second_layout(trimmed_fields: Column) -> Column:
    """True when a line's trimmed fields, lower-cased, are exactly the second layout's header."""
    return F.coalesce(
        F.transform(trimmed_fields, lambda f: F.lower(f)) == F.array(*[F.lit(h) for h in SECOND_LAYOUT_HEADER]),
        F.lit(False),
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines with their split fields, the first field bound and the field count."""
    split = split_lines(lines.where(F.col("line") != ""))
    return split.select(
        "*",
        bind_fields(["first_field"])[0],
        F.size(F.col(FIELDS)).alias("n_fields"),
    )


def header_lines(lines: DataFrame) -> DataFrame:
    """First lines whose id field holds no digit: headers that a headerless reader ingests as data."""
    first = parsed_lines(lines.where(F.col("line_no") == 1))
    return first.where(header_first_field(F.col("first_field"))).select(
        "file_id", "line_no", "line", all_fields_trimmed(F.col(FIELDS)).alias("header_fields")
    )


def layout_by_file(lines: DataFrame) -> DataFrame:
    """Per file: whether line 1 is a header, that header, field-count range of other lines, layout.

    Field counts come from one hash aggregation over all lines (numbers and flags only); the
    header text and layout come from the first lines alone, one row per file, joined on.
    """
    split = split_lines(lines)
    first_field = bind_fields(["first_field"])[0]
    is_header = (F.col("line_no") == 1) & header_first_field(first_field)
    counted = F.when((F.col("line") != "") & ~is_header, F.size(F.col(FIELDS)))
    per_file = split.select("file_id", counted.alias("n_fields")).groupBy("file_id").agg(
        F.min("n_fields").cast("int").alias("min_fields"),
        F.max("n_fields").cast("int").alias("max_fields"),
    )
    first = split_lines(lines.where(F.col("line_no") == 1))
    headers = first.where(header_first_field(first_field)).select(
        "file_id",
        F.col("line").alias("header"),
        is_second_layout(all_fields_trimmed(F.col(FIELDS))).alias("v2"),
    )
    return per_file.join(headers, "file_id", "left").select(
        "file_id",
        F.col("header").isNotNull().alias("has_header"),
        "header",
        "min_fields",
        "max_fields",
        F.when(F.coalesce(F.col("v2"), F.lit(False)), "v2").otherwise("v1").alias("layout"),
    )


def record_checks(lines: DataFrame) -> DataFrame:
    """Per line: flags for each defect kind, before any record is trimmed or cast."""
    split = split_lines(lines)
    id_raw, _, state_raw = bind_fields(MUNICIPALITIES.fields)
    n = F.size(F.col(FIELDS))
    is_record = F.col("line") != ""
    tid = F.trim(id_raw)
    return split.select(
        "file_id",
        is_record.alias("is_record"),
        (~is_record).alias("is_empty"),
        (is_record & id_raw.isNull()).alias("null_id"),
        (is_record & (tid == "")).alias("blank_id"),
        (is_record & (tid != "") & ~is_int_text(tid)).alias("bad_id"),
        (is_record & (n < 3)).alias("short_record"),
        (is_record & (n > 3)).alias("extra_fields"),
        (is_record & ~valid_state(state_raw)).alias("unknown_state"),
        (is_record & F.col("line").contains(REPLACEMENT_CHAR)).alias("damaged_text"),
    )


def _count_if(c: str) -> Column:
    return F.sum(F.col(c).cast("bigint"))


def quality_profile(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per manifest file: physical lines and counts of each defect kind; zeros when none."""
    per_file = record_checks(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("physical_lines"),
        _count_if("is_empty").alias("empty_lines"),
        _count_if("is_record").alias("records"),
        _count_if("null_id").alias("null_ids"),
        _count_if("blank_id").alias("blank_ids"),
        _count_if("bad_id").alias("bad_ids"),
        _count_if("short_record").alias("short_records"),
        _count_if("extra_fields").alias("extra_fields"),
        _count_if("unknown_state").alias("unknown_states"),
        _count_if("damaged_text").alias("damaged_text"),
    )
    counts = [c for c in per_file.columns if c != "file_id"]
    joined = files.select("file_id", "file_name").join(per_file, "file_id", "left")
    zero_filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    return joined.select("file_id", "file_name", *zero_filled)


def classify_records(records: DataFrame) -> DataFrame:
    """Trimmed records with ``reason``: NULL for clean records, else the first rejection reason."""
    return records.withColumn("reason", rejection_reason(F.col("municipio_id"), F.col("state")))


def id_forms(records: DataFrame) -> DataFrame:
    """Per id form of trimmed records: how many and the smallest id in code-point order."""
    return (
        records.select(int_text_form(F.col("municipio_id")).alias("id_form"), "municipio_id")
        .groupBy("id_form")
        .agg(F.count(F.lit(1)).alias("records"), F.min("municipio_id").alias("example"))
    )


def duplicate_records(records: DataFrame, keys: tuple[str, ...] = MUNICIPALITIES.fields) -> DataFrame:
    """Per file with repeats: records, distinct records (NULL equal to NULL) and repeats.

    Two grouped aggregations: the first collapses identical records in each file (grouping
    treats NULLs as equal), the second counts per file.
    """
    per_record = records.groupBy("file_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_record.groupBy("file_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    return per_file.where(F.col("records") > F.col("distinct_records")).select(
        "file_id", "records", "distinct_records", (F.col("records") - F.col("distinct_records")).alias("repeats")
    )


def unknown_states(silver_rows: DataFrame) -> DataFrame:
    """Silver state values classified UNKNOWN: occurrences and distinct files, most frequent first."""
    # UNKNOWN is exactly "not one of the codes"; testing that directly keeps the pushed-down
    # filter to one membership test instead of the whole region CASE.
    return (
        silver_rows.where(~F.coalesce(F.col("state").isin(list(STATE_CODES)), F.lit(False)))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_id").alias("files"))
        .orderBy(F.col("occurrences").desc(), F.col("state").asc_nulls_first())
    )


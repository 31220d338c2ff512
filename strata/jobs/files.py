"""Jobs that audit delivered files: headers, layouts, manifest checks, defects and quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.sql_common import STATE_CODES_SQL, with_records
from strata.operators import manifest, quality
from strata.operators.records import trimmed_records
from strata.plans.layers import fresh_table, silver
from strata.plans.quarantine import split_and_store
from strata.presets import DEFAULT_RUN_DATE
from strata.sources.landed import landing_files, municipio_lines

# The jobs of this module, each a function of (spark, source_dir).
JOBS = (
    "header_line_detection",
    "schema_layout_by_file",
    "manifest_reconciliation",
    "redelivered_files",
    "late_landed_files",
    "quality_profile_by_file",
    "id_cast_audit",
    "duplicate_records_by_file",
    "unknown_state_values",
    "sender_quality_scorecard",
    "quarantine_invalid_records",
)


def header_line_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """First lines of files that are headers ingested as data, with their trimmed fields."""
    return quality.header_lines(municipio_lines(spark, source_dir))


def schema_layout_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each file's header, field-count range and layout, to route it to the right schema."""
    return quality.layout_by_file(municipio_lines(spark, source_dir))


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared against landed line counts per delivered file."""
    return manifest.reconcile(landing_files(spark, source_dir), municipio_lines(spark, source_dir))


def redelivered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """File names delivered more than once, and whether the deliveries carry the same lines."""
    return manifest.redelivered(landing_files(spark, source_dir), municipio_lines(spark, source_dir))


def late_landed_files(spark: SparkSession, source_dir: str, hours: int = manifest.LATE_AFTER_HOURS) -> DataFrame:
    """Files that landed more than ``hours`` after the start of their business date."""
    return manifest.late_files(landing_files(spark, source_dir), hours)


def quality_profile_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines and the defect kinds that silver hides or drops."""
    return quality.quality_profile(municipio_lines(spark, source_dir), landing_files(spark, source_dir))


def id_cast_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record's trimmed id by form: what the lenient cast keeps, truncates or nulls."""
    return quality.id_forms(trimmed_records(municipio_lines(spark, source_dir), keep=()))


def duplicate_records_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files holding repeated records, which gold counts as separate municipalities."""
    return quality.duplicate_records(trimmed_records(municipio_lines(spark, source_dir), keep=("file_id",)))


def silver_with_files(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver rows with the file_id and line_no of the line each came from."""
    records = trimmed_records(municipio_lines(spark, source_dir))
    return silver(records.withColumn("ingestion_date", F.lit(run_date)))


def unknown_state_values(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """State values silver classifies UNKNOWN, with occurrences and files, most frequent first."""
    return quality.unknown_states(silver_with_files(spark, source_dir, run_date))


def sender_quality_scorecard(spark: SparkSession, source_dir: str,
                             hours: int = manifest.LATE_AFTER_HOURS) -> DataFrame:
    """Each sender's volume, rejected-record share and late files, worst share first."""
    records = quality.classify_records(trimmed_records(municipio_lines(spark, source_dir), keep=("file_id",)))
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reason").alias("rejected"),
    )
    return manifest.sender_scorecard(landing_files(spark, source_dir), per_file, hours)


def quarantine_invalid_records(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                               clean_table: str | None = None, quarantine_table: str | None = None) -> DataFrame:
    """Store clean silver rows and rejected records apart; returns the stored quarantine."""
    clean_table = clean_table or fresh_table("silver", "municipios_clean")
    quarantine_table = quarantine_table or fresh_table("silver", "municipios_quarantine")
    records = trimmed_records(municipio_lines(spark, source_dir))
    return split_and_store(records, clean_table, quarantine_table, run_date)


HEADER_LINE_DETECTION_SQL = with_records(
    """SELECT file_id, line_no, line,
       list_transform(f, lambda x: coalesce(trim(regexp_replace(x, '^"(.*)"$', '\\1'), ' '), '')) AS header_fields
FROM raw_records
WHERE line_no = 1 AND trim(municipio_id, ' ') <> '' AND NOT regexp_matches(trim(municipio_id, ' '), '[0-9]')"""
)

SCHEMA_LAYOUT_BY_FILE_SQL = with_records(
    """, marked AS (
  SELECT l.file_id,
         (r.line_no = 1 AND trim(r.municipio_id, ' ') <> ''
          AND NOT regexp_matches(trim(r.municipio_id, ' '), '[0-9]')) AS is_header,
         r.line, r.n_fields, r.f
  FROM municipio_lines l LEFT JOIN raw_records r ON l.line_id = r.line_id
)
SELECT file_id,
       coalesce(bool_or(is_header), false) AS has_header,
       max(CASE WHEN is_header THEN line END) AS header,
       CAST(min(CASE WHEN NOT coalesce(is_header, false) THEN n_fields END) AS INTEGER) AS min_fields,
       CAST(max(CASE WHEN NOT coalesce(is_header, false) THEN n_fields END) AS INTEGER) AS max_fields,
       CASE WHEN coalesce(bool_or(is_header AND list_transform(f,
            lambda x: lower(trim(regexp_replace(x, '^"(.*)"$', '\\1'), ' ')))
            = ['municipio_id', 'municipio_name', 'state', 'population']), false)
            THEN 'v2' ELSE 'v1' END AS layout
FROM marked GROUP BY file_id"""
)

MANIFEST_RECONCILIATION_SQL = """
SELECT f.file_id, f.file_name, f.declared_lines,
       coalesce(c.n, 0) AS actual_lines,
       coalesce(c.n, 0) - f.declared_lines AS difference,
       CASE WHEN f.declared_lines IS NULL THEN 'missing_declaration'
            WHEN coalesce(c.n, 0) = f.declared_lines THEN 'match' ELSE 'mismatch' END AS status
FROM landing_files f
LEFT JOIN (SELECT file_id, count(*) AS n FROM municipio_lines GROUP BY file_id) c USING (file_id)
"""

REDELIVERED_FILES_SQL = """
WITH names AS (
  SELECT file_name, count(*) AS deliveries,
         arg_min(file_id, (landed_at, file_id)) AS first_file_id,
         min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM landing_files GROUP BY file_name HAVING count(*) >= 2
), sets AS (
  SELECT f.file_name, f.file_id,
         coalesce(list_sort(list((l.line_no, l.line)) FILTER (WHERE l.line_id IS NOT NULL)), []) AS pairs
  FROM landing_files f LEFT JOIN municipio_lines l USING (file_id)
  WHERE f.file_name IN (SELECT file_name FROM names)
  GROUP BY f.file_name, f.file_id
)
SELECT n.file_name, n.deliveries, n.first_file_id, n.first_landed_at, n.last_landed_at,
       (SELECT count(DISTINCT s.pairs) = 1 FROM sets s WHERE s.file_name = n.file_name) AS identical
FROM names n
"""

LATE_LANDED_FILES_SQL = """
SELECT f.file_id, f.file_name, f.delivered_for, f.landed_at,
       (epoch(f.landed_at) - date_diff('day', DATE '1970-01-01', f.delivered_for) * 86400) / 3600.0 AS delay_hours,
       EXISTS (SELECT 1 FROM landing_files g
               WHERE g.delivered_for > f.delivered_for AND g.landed_at < f.landed_at) AS landed_after_later_date
FROM landing_files f
WHERE epoch(f.landed_at) > date_diff('day', DATE '1970-01-01', f.delivered_for) * 86400 + 48 * 3600
"""

QUALITY_PROFILE_BY_FILE_SQL = with_records(
    f""", checks AS (
  SELECT l.file_id, l.line = '' AS is_empty, r.line_id IS NOT NULL AS is_record,
         r.municipio_id IS NULL AND r.line_id IS NOT NULL AS null_id,
         trim(r.municipio_id, ' ') = '' AS blank_id,
         trim(r.municipio_id, ' ') <> '' AND TRY_CAST(NULLIF(regexp_extract(trim(r.municipio_id, ' '),
              '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER) IS NULL AS bad_id,
         r.n_fields < 3 AS short_record, r.n_fields > 3 AS extra_fields,
         r.line_id IS NOT NULL AND NOT coalesce(upper(trim(r.state, ' ')) IN {STATE_CODES_SQL}, false) AS unknown_state,
         r.line_id IS NOT NULL AND contains(l.line, '�') AS damaged_text
  FROM municipio_lines l LEFT JOIN raw_records r ON l.line_id = r.line_id
), per_file AS (
  SELECT file_id, count(*) AS physical_lines,
         count(*) FILTER (WHERE is_empty) AS empty_lines,
         count(*) FILTER (WHERE is_record) AS records,
         count(*) FILTER (WHERE null_id) AS null_ids,
         count(*) FILTER (WHERE blank_id) AS blank_ids,
         count(*) FILTER (WHERE bad_id) AS bad_ids,
         count(*) FILTER (WHERE short_record) AS short_records,
         count(*) FILTER (WHERE extra_fields) AS extra_fields,
         count(*) FILTER (WHERE unknown_state) AS unknown_states,
         count(*) FILTER (WHERE damaged_text) AS damaged_text
  FROM checks GROUP BY file_id
)
SELECT f.file_id, f.file_name,
       coalesce(physical_lines, 0) AS physical_lines, coalesce(empty_lines, 0) AS empty_lines,
       coalesce(records, 0) AS records, coalesce(null_ids, 0) AS null_ids,
       coalesce(blank_ids, 0) AS blank_ids, coalesce(bad_ids, 0) AS bad_ids,
       coalesce(short_records, 0) AS short_records, coalesce(extra_fields, 0) AS extra_fields,
       coalesce(unknown_states, 0) AS unknown_states, coalesce(damaged_text, 0) AS damaged_text
FROM landing_files f LEFT JOIN per_file USING (file_id)"""
)

ID_FORM_CASE = """CASE WHEN municipio_id IS NULL THEN 'null'
     WHEN municipio_id = '' THEN 'blank'
     WHEN regexp_matches(municipio_id, '^[+-]?[0-9]+$') AND TRY_CAST(municipio_id AS INTEGER) IS NOT NULL THEN 'integer'
     WHEN regexp_matches(municipio_id, '^[+-]?[0-9]+\\.[0-9]+$')
          AND TRY_CAST(split_part(municipio_id, '.', 1) AS INTEGER) IS NOT NULL THEN 'fraction'
     WHEN regexp_matches(municipio_id, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN 'out_of_range'
     ELSE 'other' END"""

ID_CAST_AUDIT_SQL = with_records(
    f"""SELECT {ID_FORM_CASE} AS id_form, count(*) AS records, min(municipio_id) AS example
FROM bronze_rows GROUP BY 1"""
)

DUPLICATE_RECORDS_BY_FILE_SQL = with_records(
    """, per_record AS (
  SELECT file_id, municipio_id, municipio_name, state, count(*) AS n FROM bronze_rows GROUP BY ALL
)
SELECT file_id, sum(n) AS records, count(*) AS distinct_records, sum(n) - count(*) AS repeats
FROM per_record GROUP BY file_id HAVING sum(n) > count(*)"""
)

UNKNOWN_STATE_VALUES_SQL = with_records(
    """SELECT state, count(*) AS occurrences, count(DISTINCT file_id) AS files
FROM silver_rows WHERE region = 'UNKNOWN' GROUP BY state
ORDER BY occurrences DESC, state ASC NULLS FIRST"""
)

REJECTION_CASE = f"""CASE WHEN municipio_id IS NULL OR municipio_id = '' THEN 'null_id'
     WHEN TRY_CAST(NULLIF(regexp_extract(municipio_id, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER) IS NULL THEN 'bad_id'
     WHEN state IS NULL OR state = '' THEN 'missing_state'
     WHEN upper(state) NOT IN {STATE_CODES_SQL} THEN 'unknown_state' END"""

QUARANTINE_INVALID_RECORDS_SQL = with_records(
    f"""SELECT * FROM (
  SELECT file_id, line_no, municipio_id, municipio_name, state, {REJECTION_CASE} AS reason FROM bronze_rows
) WHERE reason IS NOT NULL"""
)

SENDER_QUALITY_SCORECARD_SQL = with_records(
    f""", per_file AS (
  SELECT file_id, count(*) AS records, count({REJECTION_CASE}) AS rejected FROM bronze_rows GROUP BY file_id
), per_sender AS (
  SELECT f.sender, count(*) AS files, coalesce(sum(p.records), 0) AS records,
         coalesce(sum(p.rejected), 0) AS rejected,
         count(*) FILTER (WHERE epoch(f.landed_at) > date_diff('day', DATE '1970-01-01', f.delivered_for) * 86400 + 48 * 3600) AS late_files
  FROM landing_files f LEFT JOIN per_file p USING (file_id) GROUP BY f.sender
)
SELECT sender, CAST(files AS BIGINT) AS files, CAST(records AS BIGINT) AS records, CAST(rejected AS BIGINT) AS rejected,
       CASE WHEN records > 0 THEN rejected / records END AS rejected_share, CAST(late_files AS BIGINT) AS late_files
FROM per_sender ORDER BY rejected_share DESC NULLS LAST, sender ASC NULLS FIRST"""
)

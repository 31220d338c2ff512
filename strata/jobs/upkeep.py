"""Jobs that keep the layers right and up to date: checks before a refresh, repairs, gold run by run, reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.cdc import in_period, quarters
from strata.jobs.sql_common import STATE_CODES_SQL, with_records
from strata.operators.calendar import delivery_calendar, run_report
from strata.operators.records import trimmed_records
from strata.operators.repair import is_sound, repaired_records
from strata.plans.checked import CheckedTables
from strata.plans.checked import checked_refresh as refresh_checked
from strata.plans.gold_runs import GoldRunTables, take_landed
from strata.plans.layers import LayerTables, fresh_table, read_gold, silver, stamp_date
from strata.presets import DEFAULT_RUN_DATE
from strata.sources.catalog import read_table, replace_table
from strata.sources.landed import landing_files, layer_runs, municipio_lines, sender_schedule

# The jobs of this module, each a function of (spark, source_dir).
JOBS = ("checked_refresh", "silver_repair", "incremental_gold", "sender_delivery_calendar", "refresh_run_report")


def checked_refresh(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, tables: LayerTables | None = None) -> DataFrame:
    """Full refresh from only those files and records that pass their checks; returns gold read back."""
    tables = tables or LayerTables.fresh()
    refresh_checked(landing_files(spark, source_dir), municipio_lines(spark, source_dir), CheckedTables.beside(tables), run_date)
    return read_gold(spark, tables)


def silver_repair(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE, table: str | None = None) -> DataFrame:
    """Repair records that silver drops or damages and store a silver table of all sound ones; returns the repairs."""
    table = table or fresh_table("silver", "municipios_repaired")
    # An empty id passes silver's filter and becomes NULL, so records without an id stay, too.
    raw = trimmed_records(municipio_lines(spark, source_dir)).withColumn("municipio_id", F.coalesce("municipio_id", F.lit("")))
    files = landing_files(spark, source_dir).select("file_id", "delivered_for", "landed_at")
    records = silver(stamp_date(raw, on=run_date)).join(files, "file_id", "left")
    repairs = f"{table}_repairs"
    replace_table(repaired_records(records), repairs)
    repaired = read_table(spark, repairs)
    rows = records.where(is_sound()).select("file_id", "line_no", "municipio_id", "municipio_name", "state", "region")
    both = rows.unionByName(repaired.where("repaired").drop("repaired"))
    replace_table(stamp_date(both, on=run_date), table)
    return repaired


def incremental_gold(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Keep gold up to date by one run per quarter of landed files, reading only their lines; returns gold.

    With the name of an earlier gold table, only quarters without a finished run are taken.
    """
    tables = GoldRunTables.beside(table or fresh_table("gold", "municipios_by_state"))
    files, lines = landing_files(spark, source_dir), municipio_lines(spark, source_dir)
    for start, end in quarters(files, "landed_at"):
        take_landed(files.where(in_period("landed_at", start, end)), lines, tables, end - dt.timedelta(days=1))
    return read_table(spark, tables.gold)


def sender_delivery_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sender and business date, the files expected and delivered, to flag missing deliveries."""
    return delivery_calendar(sender_schedule(spark, source_dir), landing_files(spark, source_dir))


def refresh_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly report of refresh run times and of failures by layer."""
    return run_report(layer_runs(spark, source_dir))


CHECKED_REFRESH_SQL = with_records(
    f""", landed AS (SELECT file_id, count(*) AS n FROM municipio_lines GROUP BY file_id
), passing AS (
  SELECT f.* FROM landing_files f LEFT JOIN landed l USING (file_id)
  WHERE f.declared_lines IS NULL OR f.declared_lines = coalesce(l.n, 0)
), admitted AS (
  SELECT file_id FROM passing QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) = 1
)
SELECT state, count(*) AS municipality_count, max(ingestion_date) AS reference_ingestion_date
FROM silver_rows SEMI JOIN admitted USING (file_id)
WHERE municipio_id IS NOT NULL AND state IN {STATE_CODES_SQL} GROUP BY state"""
)

SILVER_REPAIR_SQL = with_records(
    f""", every AS (
  SELECT file_id, line_no, municipio_id, municipio_name, state FROM silver_rows
  UNION ALL SELECT file_id, line_no, NULL, upper(municipio_name), upper(state) FROM bronze_rows WHERE municipio_id IS NULL
), judged AS (
  SELECT e.*, f.delivered_for, f.landed_at,
         coalesce(municipio_name <> '' AND NOT contains(municipio_name, chr(65533)), false) AS name_ok,
         coalesce(state IN {STATE_CODES_SQL}, false) AS state_ok
  FROM every e LEFT JOIN landing_files f USING (file_id)
), sound AS (SELECT * FROM judged WHERE municipio_id IS NOT NULL AND name_ok AND state_ok
), ids AS (
  SELECT municipio_name, state, min(municipio_id) AS id FROM sound GROUP BY ALL HAVING count(DISTINCT municipio_id) = 1
), latest AS (
  SELECT municipio_id AS id, municipio_name AS name, state AS st FROM sound
  QUALIFY row_number() OVER (PARTITION BY municipio_id ORDER BY delivered_for DESC, landed_at DESC, file_id DESC, line_no DESC) = 1
), mended AS (
  SELECT j.file_id, j.line_no, coalesce(j.municipio_id, i.id) AS municipio_id,
         CASE WHEN name_ok THEN j.municipio_name ELSE coalesce(l.name, j.municipio_name) END AS municipio_name,
         CASE WHEN state_ok THEN j.state ELSE coalesce(l.st, j.state) END AS state
  FROM judged j LEFT JOIN ids i ON j.municipio_id IS NULL AND i.municipio_name = j.municipio_name AND i.state = j.state
  LEFT JOIN latest l ON l.id = j.municipio_id
  WHERE j.municipio_id IS NULL OR NOT name_ok OR NOT state_ok
), placed AS (
  SELECT *, CASE WHEN state IN ('ES','MG','RJ','SP') THEN 'SUDESTE' WHEN state IN ('PR','RS','SC') THEN 'SUL'
    WHEN state IN ('DF','GO','MS','MT') THEN 'CENTRO_OESTE' WHEN state IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'NORTE'
    WHEN state IN {STATE_CODES_SQL} THEN 'NORDESTE' ELSE 'UNKNOWN' END AS region FROM mended
)
SELECT *, coalesce(municipio_id IS NOT NULL AND municipio_name <> '' AND NOT contains(municipio_name, chr(65533)) AND region <> 'UNKNOWN', false) AS repaired
FROM placed"""
)

INCREMENTAL_GOLD_SQL = with_records(
    """, counting AS (
  SELECT file_id, CAST(date_trunc('quarter', landed_at AT TIME ZONE 'UTC') + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS taken
  FROM landing_files QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT state, count(*) AS municipality_count, max(taken) AS reference_ingestion_date
FROM silver_rows JOIN counting USING (file_id) GROUP BY state"""
)

SENDER_DELIVERY_CALENDAR_SQL = """
WITH due AS (SELECT lower(trim(sender, ' ')) AS sender, expected_for AS d, count(*) AS n FROM sender_schedule GROUP BY 1, 2),
came AS (SELECT lower(trim(sender, ' ')) AS sender, delivered_for AS d, count(DISTINCT file_name) AS n FROM landing_files GROUP BY 1, 2),
both_sides AS (
  SELECT coalesce(due.sender, came.sender) AS sender, coalesce(due.d, came.d) AS business_date,
         coalesce(due.n, 0) AS expected_files, coalesce(came.n, 0) AS delivered_files
  FROM due FULL OUTER JOIN came ON due.sender IS NOT DISTINCT FROM came.sender AND due.d = came.d
)
SELECT *, CASE WHEN expected_files = 0 THEN 'unexpected' WHEN delivered_files = 0 THEN 'missing'
               WHEN delivered_files < expected_files THEN 'partial' ELSE 'complete' END AS status
FROM both_sides"""

REFRESH_RUN_REPORT_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, coalesce(lower(trim(outcome, ' ')), '') AS o,
         lower(trim(failed_layer, ' ')) AS l, epoch_us(ended_at) / 1e6 - epoch_us(started_at) / 1e6 AS s
  FROM layer_runs
)
SELECT month, count(*) AS runs, count(*) FILTER (o = 'succeeded') AS succeeded, count(*) FILTER (o = 'failed') AS failed,
       count(*) FILTER (o NOT IN ('succeeded', 'failed')) AS unfinished,
       count(*) FILTER (o = 'failed' AND l = 'bronze') AS failed_bronze, count(*) FILTER (o = 'failed' AND l = 'silver') AS failed_silver,
       count(*) FILTER (o = 'failed' AND l = 'gold') AS failed_gold,
       median(s) FILTER (o = 'succeeded') AS median_seconds, max(s) FILTER (o = 'succeeded') AS longest_seconds
FROM r GROUP BY month"""

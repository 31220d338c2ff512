"""Reports for those who run the layers: storage, publication of files, drifting deliveries, double registrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import utc_date, utc_instant
from strata.jobs.registry import current_registry
from strata.jobs.sql_common import with_records
from strata.operators import deliveries, namesakes
from strata.operators.records import raw_records, trimmed_records
from strata.plans.layers import LayerTables, fresh_table, refresh, silver, stamp_date
from strata.presets import DEFAULT_RUN_DATE, MUNICIPALITIES
from strata.sources.catalog import append_table, create_table, read_table, replace_table, stored_size, table_exists
from strata.sources.landed import landing_files, layer_runs, municipio_lines

# The jobs of this module, each a function of (spark, source_dir).
JOBS = ("layer_cost_report", "file_publication_delay", "delivery_drift_by_file", "duplicate_municipios")

COST_COLUMNS = "run_date DATE, layer STRING, rows_written BIGINT, files_written BIGINT, bytes_written BIGINT"


def layer_cost_report(spark: SparkSession, source_dir: str, tables: LayerTables | None = None) -> DataFrame:
    """Rows, files and bytes that each layer stores in one full refresh per calendar year of landed files.

    A refresh on 1 January reads all that landed before. The report is a stored table beside gold; with the
    tables of an earlier call, only refreshes that it does not hold yet are run.
    """
    tables = tables or LayerTables.fresh()
    report = f"{tables.gold}_costs"
    if not table_exists(spark, report):
        create_table(spark, report, spark.createDataFrame([], COST_COLUMNS))
    files, lines = landing_files(spark, source_dir), municipio_lines(spark, source_dir)
    run_dates = files.select(F.add_months(F.trunc(utc_date("landed_at"), "year"), 12).alias("run_date")).distinct()
    missing = run_dates.join(read_table(spark, report), "run_date", "left_anti").orderBy("run_date")
    for (run_date,) in missing.collect():  # bounded by the calendar
        landed = files.where(F.col("landed_at") < utc_instant(dt.datetime.combine(run_date, dt.time())))
        records = raw_records(lines.join(landed, "file_id", "left_semi"), keep=(), with_field_count=False)
        rows = refresh(records, tables, MUNICIPALITIES, run_date)
        figures = [(run_date, layer, rows[layer], *stored_size(spark, getattr(tables, layer))) for layer in rows]
        append_table(spark.createDataFrame(figures, COST_COLUMNS).coalesce(1), report)
    return read_table(spark, report)


def file_publication_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, the time from landing until gold showed it, and the failed refreshes in between."""
    return deliveries.publication_delay(landing_files(spark, source_dir), layer_runs(spark, source_dir))


def delivery_drift_by_file(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Per delivered file, how far its mix of states departs from all earlier files of the same sender.

    Stores the silver rows per file and state as a table, so that the lines are parsed once.
    """
    table = table or fresh_table("silver", "state_mix")
    rows = silver(stamp_date(trimmed_records(municipio_lines(spark, source_dir)), on=DEFAULT_RUN_DATE))
    replace_table(deliveries.state_mix(rows), table)
    return deliveries.delivery_drift(landing_files(spark, source_dir), read_table(spark, table))


def duplicate_municipios(spark: SparkSession, source_dir: str, registry_table: str | None = None) -> DataFrame:
    """Ids of one state whose names are equal or one character apart, for review; stores the registry first."""
    return namesakes.duplicate_ids(current_registry(spark, source_dir, table=registry_table))


LAYER_ROWS_SQL = with_records(
    """, runs AS (
  SELECT DISTINCT CAST(date_trunc('year', landed_at AT TIME ZONE 'UTC') + INTERVAL 1 YEAR AS DATE) AS run_date FROM landing_files
), taken AS (
  SELECT r.run_date, b.municipio_id, b.state FROM runs r JOIN landing_files f ON f.landed_at AT TIME ZONE 'UTC' < r.run_date
  JOIN bronze_rows b USING (file_id)
)
SELECT run_date, unnest(['bronze', 'silver', 'gold']) AS layer,
       unnest([count(*), count(municipio_id), count(DISTINCT coalesce(upper(state), chr(1))) FILTER (municipio_id IS NOT NULL)]) AS rows_written
FROM taken GROUP BY run_date"""
)

FILE_PUBLICATION_DELAY_SQL = """
WITH runs AS (
  SELECT *, coalesce(lower(trim(outcome, ' ')) = 'succeeded' AND ended_at IS NOT NULL, false) AS ok FROM layer_runs
), published AS (
  SELECT f.file_id, f.sender, f.landed_at, min((r.ended_at, r.run_id)) AS p
  FROM landing_files f LEFT JOIN runs r ON r.ok AND r.started_at >= f.landed_at GROUP BY ALL
)
SELECT file_id, sender, landed_at, p[2] AS run_id, p[1] AS published_at,
       (epoch_us(p[1]) - epoch_us(landed_at)) / 1e6 AS delay_seconds,
       (SELECT count(*) FROM runs r WHERE NOT r.ok AND r.started_at >= landed_at AND (p[1] IS NULL OR r.started_at < p[1])) AS failed_runs
FROM published"""

DELIVERY_DRIFT_BY_FILE_SQL = with_records(
    """, mix AS (SELECT file_id, state, count(*) AS n FROM silver_rows GROUP BY ALL
), earlier AS (
  SELECT f.file_id, m.state, sum(m.n) AS n FROM landing_files f
  JOIN landing_files e ON e.sender IS NOT DISTINCT FROM f.sender AND (e.landed_at, e.file_id) < (f.landed_at, f.file_id)
  JOIN mix m ON m.file_id = e.file_id GROUP BY ALL
), both_sides AS (
  SELECT file_id, state, sum(now) AS now, sum(past) AS past FROM (
    SELECT file_id, state, n AS now, 0 AS past FROM mix UNION ALL SELECT file_id, state, 0, n FROM earlier
  ) GROUP BY ALL
), sums AS (SELECT file_id, sum(now) AS records, sum(past) AS earlier_records FROM both_sides GROUP BY file_id
), apart AS (
  SELECT file_id, count(*) FILTER (past = 0) AS new_states, sum(abs(now / nullif(records, 0) - past / nullif(earlier_records, 0))) / 2 AS drift
  FROM both_sides JOIN sums USING (file_id) GROUP BY file_id
)
SELECT f.file_id, f.sender, CAST(coalesce(records, 0) AS BIGINT) AS records, CAST(coalesce(earlier_records, 0) AS BIGINT) AS earlier_records,
       coalesce(new_states, 0) AS new_states, drift
FROM landing_files f LEFT JOIN sums USING (file_id) LEFT JOIN apart USING (file_id)"""
)

DUPLICATE_MUNICIPIOS_SQL = with_records(
    """, registry AS (
  SELECT municipio_id, municipio_name, state FROM silver_rows JOIN landing_files f USING (file_id) WHERE municipio_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY municipio_id ORDER BY f.delivered_for DESC, f.landed_at DESC, file_id DESC, line_no DESC) = 1
), named AS (SELECT *, length(municipio_name) AS n FROM registry WHERE municipio_name <> ''
), pairs AS (
  SELECT a.municipio_id AS id, b.municipio_id AS other, a.municipio_name = b.municipio_name AS same,
         CASE WHEN a.n < b.n THEN a.municipio_name ELSE b.municipio_name END AS shorter,
         CASE WHEN a.n < b.n THEN b.municipio_name ELSE a.municipio_name END AS longer, a.n = b.n AS replaced
  FROM named a JOIN named b ON a.state IS NOT DISTINCT FROM b.state AND a.municipio_id <> b.municipio_id AND abs(a.n - b.n) <= 1
  WHERE levenshtein(a.municipio_name, b.municipio_name) <= 4
), near_or_same AS (
  SELECT id, other, same FROM pairs
  WHERE same OR len(list_filter(range(1, length(longer) + 1), lambda i: substring(longer, 1, i - 1) || substring(longer, i + 1) =
                 CASE WHEN replaced THEN substring(shorter, 1, i - 1) || substring(shorter, i + 1) ELSE shorter END)) > 0
)
SELECT id AS municipio_id, any_value(municipio_name) AS municipio_name, any_value(state) AS state, count(*) FILTER (same) AS same_name_ids,
       count(*) FILTER (NOT same) AS near_name_ids, coalesce(min(other) FILTER (same), min(other) FILTER (NOT same)) AS likely_id
FROM near_or_same JOIN registry ON municipio_id = id GROUP BY id"""
)

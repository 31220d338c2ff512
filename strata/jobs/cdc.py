"""Jobs over the registry's change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.registry import traced_silver
from strata.jobs.sql_common import STATE_CODES_SQL, with_records
from strata.functions.time import utc_date, utc_instant
from strata.operators import cdc, registry, timeline
from strata.operators.bitemporal import bitemporal_history
from strata.operators.records import trimmed_records
from strata.plans import changefeed
from strata.plans.history_runs import HistoryTables, read_runs, take_events
from strata.plans.layers import fresh_table, silver, stamp_date
from strata.presets import DEFAULT_RUN_DATE
from strata.sources.catalog import read_table, replace_table
from strata.sources.landed import landing_files, municipio_changes, municipio_lines

# The jobs of this module, each a function of (spark, source_dir).
JOBS = (
    "cdc_dedup_events",
    "cdc_current_state",
    "cdc_snapshot_as_of",
    "cdc_deleted_municipios",
    "cdc_scd2_history",
    "cdc_invalid_events",
    "cdc_out_of_order_events",
    "cdc_top_changed_municipios",
    "cdc_capture_lag_percentiles",
    "cdc_merge_into_registry",
    "registry_vs_changes_mismatch",
    "cdc_scd2_incremental",
    "registry_trend_by_month",
    "outdated_records_by_file",
    "cdc_bitemporal_history",
)

DEFAULT_AS_OF_INSTANT = dt.datetime(2024, 6, 30, 23, 59, 59)


def _table(kind: str) -> str:
    return fresh_table("silver", kind)


def cdc_dedup_events(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Store the feed with each change_seq once; returns the stored table."""
    table = table or _table("changes_dedup")
    replace_table(cdc.dedup_events(municipio_changes(spark, source_dir)), table)
    return read_table(spark, table)


def cdc_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each municipality's current record from the feed; deleted ids have none."""
    return cdc.current_state(municipio_changes(spark, source_dir))


def cdc_snapshot_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF_INSTANT) -> DataFrame:
    """Records as they stood at ``as_of`` (UTC), from events changed by then."""
    return cdc.state_as_of(municipio_changes(spark, source_dir), as_of)


def cdc_deleted_municipios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose latest change is a delete, with their last name, to propagate removals."""
    return cdc.deleted(municipio_changes(spark, source_dir))


def cdc_scd2_history(spark: SparkSession, source_dir: str, first_run_until: dt.datetime = DEFAULT_AS_OF_INSTANT,
                     tables: tuple[str, str] | None = None) -> DataFrame:
    """Every version of each municipality with its validity interval, kept in a stored history.

    A first run takes the events captured by ``first_run_until``; a second run takes the whole
    feed, closing versions the first run left open and appending new ones.
    """
    events_table, history_table = tables or (_table("change_log"), _table("history"))
    changes = municipio_changes(spark, source_dir)
    changefeed.update_history(changes.where(F.col("captured_at") <= utc_instant(first_run_until)),
                              events_table, history_table)
    changefeed.update_history(changes, events_table, history_table)
    return changefeed.read_history(spark, history_table)


def cdc_invalid_events(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Store events that cannot be applied, each with one reason; returns the stored quarantine."""
    table = table or _table("changes_quarantine")
    replace_table(cdc.invalid_events(municipio_changes(spark, source_dir)), table)
    return read_table(spark, table)


def cdc_out_of_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events captured after a later change of the same municipality had been captured."""
    return cdc.out_of_order(municipio_changes(spark, source_dir))


def cdc_top_changed_municipios(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` municipalities with the most distinct change events."""
    return cdc.top_changed(municipio_changes(spark, source_dir), n)


def cdc_capture_lag_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate capture-delay percentiles per operation, with exact count and maximum."""
    return cdc.capture_lag_percentiles(municipio_changes(spark, source_dir))


def cdc_merge_into_registry(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                            table: str | None = None) -> DataFrame:
    """Store the registry from delivered files, then merge the feed into it in place.

    Only the hash buckets holding changed ids are rewritten; merging the same events again
    changes nothing.
    """
    table = table or _table("registry")
    changefeed.store_registry(registry.current_registry(traced_silver(spark, source_dir, run_date)), table)
    changefeed.merge_changes(municipio_changes(spark, source_dir), table)
    return changefeed.read_registry(spark, table)


def registry_vs_changes_mismatch(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids on which the registry from files and the feed's current state disagree."""
    files = registry.current_registry(traced_silver(spark, source_dir, run_date))
    return cdc.mismatches(files, cdc.current_state(municipio_changes(spark, source_dir)))


def quarters(instants: DataFrame, column: str) -> list[tuple[dt.date, dt.date]]:
    """First days of the calendar quarters (UTC) that hold an instant of ``column``, each with that of the next."""
    found = instants.select(F.trunc(utc_date(column), "quarter").alias("q")).distinct()
    return [tuple(r) for r in found.select("q", F.add_months("q", 3)).orderBy("q").collect()]  # bounded by the calendar


def in_period(column: str, start: dt.date, end: dt.date) -> Column:
    """Whether an instant lies in [start, end), days in UTC; such a filter reaches the scan."""
    first, after = (utc_instant(dt.datetime.combine(day, dt.time())) for day in (start, end))
    return (F.col(column) >= first) & (F.col(column) < after)


def cdc_scd2_incremental(spark: SparkSession, source_dir: str, timeline_table: str | None = None) -> DataFrame:
    """Maintain the version history by one run per quarter of captured events; reports what each run changed.

    With the name of an earlier timeline table, only quarters without a finished run are taken.
    """
    tables = HistoryTables.beside(timeline_table or _table("timeline"))
    changes = municipio_changes(spark, source_dir)
    for start, end in quarters(changes, "captured_at"):
        take_events(changes.where(in_period("captured_at", start, end)), tables, start)
    return read_runs(spark, tables)


def registry_trend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities and population per state at the end of every month, from the change feed."""
    return timeline.monthly_trend(municipio_changes(spark, source_dir))


def outdated_records_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file, records that match the feed as of its business date, and those with outdated values."""
    records = silver(stamp_date(trimmed_records(municipio_lines(spark, source_dir))))
    return timeline.compare_records(records, municipio_changes(spark, source_dir), landing_files(spark, source_dir))


def cdc_bitemporal_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each municipality with what was known when about its validity, to reproduce past reports."""
    return bitemporal_history(municipio_changes(spark, source_dir))


_DEDUP = """dedup AS (SELECT DISTINCT ON (change_seq) * FROM municipio_changes ORDER BY change_seq)"""
_VALID = _DEDUP + """, valid AS (
  SELECT * REPLACE (upper(trim(op, ' ')) AS op) FROM dedup WHERE upper(trim(op, ' ')) IN ('I', 'U', 'D')
)"""
_WINNERS = _VALID + """, winners AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY municipio_id ORDER BY changed_at DESC, change_seq DESC) = 1
)"""
_STATE_SELECT = """SELECT municipio_id, upper(trim(municipio_name, ' ')) AS municipio_name, upper(trim(state, ' ')) AS state,
       population, changed_at, change_seq FROM winners WHERE op <> 'D'"""

CDC_DEDUP_EVENTS_SQL = "WITH " + _DEDUP + "\nSELECT change_seq, op, municipio_id, municipio_name, state, population, changed_at, captured_at FROM dedup"

CDC_CURRENT_STATE_SQL = "WITH " + _WINNERS + "\n" + _STATE_SELECT

CDC_SNAPSHOT_AS_OF_SQL = (
    "WITH "
    + _WINNERS.replace(
        "SELECT * FROM valid QUALIFY", "SELECT * FROM valid WHERE changed_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00' QUALIFY"
    )
    + "\n"
    + _STATE_SELECT
)

CDC_DELETED_MUNICIPIOS_SQL = "WITH " + _WINNERS + """
SELECT w.municipio_id, w.changed_at AS deleted_at, w.change_seq,
       (SELECT upper(trim(v.municipio_name, ' ')) FROM valid v
        WHERE v.municipio_id = w.municipio_id AND v.op IN ('I', 'U')
        ORDER BY v.changed_at DESC, v.change_seq DESC LIMIT 1) AS previous_name
FROM winners w WHERE w.op = 'D'"""

CDC_SCD2_HISTORY_SQL = "WITH " + _VALID + """, seq AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY municipio_id ORDER BY changed_at, change_seq) AS valid_to FROM valid
)
SELECT municipio_id, change_seq, upper(trim(municipio_name, ' ')) AS municipio_name, upper(trim(state, ' ')) AS state,
       population, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM seq WHERE op IN ('I', 'U')"""

CDC_INVALID_EVENTS_SQL = "WITH " + _DEDUP + f"""
SELECT * FROM (
  SELECT change_seq, op, municipio_id,
         CASE WHEN upper(trim(op, ' ')) NOT IN ('I', 'U', 'D') THEN 'unknown_op'
              WHEN upper(trim(op, ' ')) IN ('I', 'U') AND (municipio_name IS NULL OR trim(municipio_name, ' ') = '') THEN 'missing_name'
              WHEN upper(trim(op, ' ')) IN ('I', 'U') AND (state IS NULL OR trim(state, ' ') = '') THEN 'missing_state'
              WHEN upper(trim(op, ' ')) IN ('I', 'U') AND upper(trim(state, ' ')) NOT IN {STATE_CODES_SQL} THEN 'unknown_state'
         END AS reason
  FROM dedup
) WHERE reason IS NOT NULL"""

CDC_OUT_OF_ORDER_EVENTS_SQL = "WITH " + _DEDUP + """
SELECT e.change_seq, e.municipio_id, e.changed_at, e.captured_at,
       CAST(floor(epoch(e.captured_at) - epoch(e.changed_at)) AS BIGINT) AS capture_delay_seconds
FROM dedup e
WHERE EXISTS (SELECT 1 FROM dedup o WHERE o.municipio_id = e.municipio_id
              AND o.changed_at > e.changed_at AND o.captured_at < e.captured_at)"""

CDC_TOP_CHANGED_MUNICIPIOS_SQL = "WITH " + _DEDUP + """
SELECT CAST(row_number() OVER (ORDER BY events DESC, municipio_id) AS INTEGER) AS rank_no, municipio_id, events, last_changed_at
FROM (SELECT municipio_id, count(*) AS events, max(changed_at) AS last_changed_at FROM dedup GROUP BY municipio_id)
ORDER BY events DESC, municipio_id LIMIT 10"""

_FILES_REGISTRY = """, traced AS (
  SELECT s.*, f.delivered_for, f.landed_at FROM silver_rows s JOIN landing_files f USING (file_id)
), files_registry AS (
  SELECT CAST(municipio_id AS BIGINT) AS municipio_id,
         arg_max_null(municipio_name, (delivered_for, landed_at, file_id, line_no)) AS municipio_name,
         arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state
  FROM traced WHERE municipio_id IS NOT NULL GROUP BY municipio_id
), """

_REGION_CASE = """CASE
  WHEN st IN ('ES','MG','RJ','SP') THEN 'SUDESTE' WHEN st IN ('PR','RS','SC') THEN 'SUL'
  WHEN st IN ('DF','GO','MS','MT') THEN 'CENTRO_OESTE'
  WHEN st IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'NORDESTE'
  WHEN st IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'NORTE' ELSE 'UNKNOWN' END"""

CDC_MERGE_INTO_REGISTRY_SQL = with_records(
    _FILES_REGISTRY
    + _WINNERS
    + f"""
, merged AS (
  SELECT coalesce(r.municipio_id, w.municipio_id) AS municipio_id,
         CASE WHEN w.op IS NOT NULL THEN upper(trim(w.municipio_name, ' ')) ELSE r.municipio_name END AS municipio_name,
         CASE WHEN w.op IS NOT NULL THEN upper(trim(w.state, ' ')) ELSE r.state END AS st,
         CASE WHEN w.op IS NOT NULL THEN 'changes' ELSE 'files' END AS source,
         w.op
  FROM files_registry r FULL OUTER JOIN winners w ON r.municipio_id = w.municipio_id
)
SELECT municipio_id, municipio_name, st AS state, {_REGION_CASE} AS region, source
FROM merged WHERE op IS DISTINCT FROM 'D'"""
)

REGISTRY_VS_CHANGES_MISMATCH_SQL = with_records(
    _FILES_REGISTRY
    + _WINNERS
    + """
, feed AS (SELECT municipio_id, upper(trim(municipio_name, ' ')) AS municipio_name, upper(trim(state, ' ')) AS state
           FROM winners WHERE op <> 'D')
SELECT * FROM (
  SELECT coalesce(r.municipio_id, f.municipio_id) AS municipio_id,
         r.municipio_name AS registry_name, r.state AS registry_state,
         f.municipio_name AS feed_name, f.state AS feed_state,
         CASE WHEN f.municipio_id IS NULL THEN 'files_only'
              WHEN r.municipio_id IS NULL THEN 'feed_only'
              WHEN r.municipio_name IS DISTINCT FROM f.municipio_name OR r.state IS DISTINCT FROM f.state THEN 'different'
         END AS status
  FROM files_registry r FULL OUTER JOIN feed f ON r.municipio_id = f.municipio_id
) WHERE status IS NOT NULL"""
)


# A version opened or changed in a run is one that the histories before and after the run disagree on.
CDC_SCD2_INCREMENTAL_SQL = "WITH " + _VALID + """, runs AS (
  SELECT date_trunc('quarter', captured_at AT TIME ZONE 'UTC') AS q, count(*) AS events FROM dedup GROUP BY 1
), known AS (
  SELECT r.q, v.change_seq, v.op,
         lead(v.changed_at) OVER (PARTITION BY r.q, v.municipio_id ORDER BY v.changed_at, v.change_seq) AS valid_to
  FROM runs r JOIN valid v ON v.captured_at AT TIME ZONE 'UTC' < r.q + INTERVAL 3 MONTH
), steps AS (SELECT q, lag(q) OVER (ORDER BY q) AS before FROM runs), compared AS (
  SELECT k.q, k.change_seq, k.valid_to, b.change_seq AS old, b.valid_to AS old_to
  FROM known k JOIN steps s ON s.q = k.q LEFT JOIN known b ON b.q = s.before AND b.change_seq = k.change_seq
  WHERE k.op <> 'D'
)
SELECT CAST(r.q AS DATE) AS run_start, r.events, count(c.change_seq) FILTER (c.old IS NULL) AS opened,
       count(*) FILTER (c.valid_to IS NOT NULL AND c.old_to IS NULL) AS closed,
       count(*) FILTER (c.old_to <> c.valid_to) AS corrected,
       count(c.change_seq) FILTER (c.valid_to IS NULL) AS open_versions
FROM runs r LEFT JOIN compared c USING (q) GROUP BY r.q, r.events"""

REGISTRY_TREND_BY_MONTH_SQL = "WITH " + _VALID + """, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at) AT TIME ZONE 'UTC'), date_trunc('month', max(changed_at) AT TIME ZONE 'UTC'), INTERVAL 1 MONTH)) AS m FROM valid
), standing AS (
  SELECT m, v.* FROM months JOIN valid v ON v.changed_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, municipio_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT CAST(m AS DATE) AS month, upper(trim(state, ' ')) AS state, count(*) AS municipios, CAST(sum(population) AS BIGINT) AS population
FROM standing WHERE op <> 'D' GROUP BY 1, 2"""

OUTDATED_RECORDS_BY_FILE_SQL = with_records(", " + _VALID + """, stated AS (
  SELECT municipio_id, changed_at, change_seq, op, upper(trim(municipio_name, ' ')) AS name, upper(trim(state, ' ')) AS st FROM valid
), wanted AS (
  SELECT s.file_id, s.municipio_id, s.municipio_name, s.state, f.delivered_for, count(*) AS n
  FROM silver_rows s JOIN landing_files f USING (file_id) WHERE s.municipio_id IS NOT NULL GROUP BY ALL
), seen AS (
  SELECT w.file_id, w.municipio_id, w.municipio_name, w.state, w.n,
         count(*) FILTER (e.op <> 'D') AS upserts,
         count(*) FILTER (e.op <> 'D' AND e.name IS NOT DISTINCT FROM w.municipio_name AND e.st IS NOT DISTINCT FROM w.state) AS same,
         max((e.changed_at, e.change_seq)) AS last,
         max((e.changed_at, e.change_seq)) FILTER (e.op <> 'D' AND e.name IS NOT DISTINCT FROM w.municipio_name AND e.st IS NOT DISTINCT FROM w.state) AS last_same
  FROM wanted w LEFT JOIN stated e ON e.municipio_id = w.municipio_id AND e.changed_at AT TIME ZONE 'UTC' < w.delivered_for + INTERVAL 1 DAY
  GROUP BY ALL
), judged AS (
  SELECT file_id, n, CASE WHEN upserts = 0 THEN 'unknown' WHEN last = last_same THEN 'current' WHEN same > 0 THEN 'outdated' ELSE 'different' END AS c
  FROM seen
)
SELECT f.file_id, f.sender, f.delivered_for, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
       CAST(coalesce(sum(n) FILTER (c = 'current'), 0) AS BIGINT) AS current_records,
       CAST(coalesce(sum(n) FILTER (c = 'outdated'), 0) AS BIGINT) AS outdated_records,
       CAST(coalesce(sum(n) FILTER (c = 'different'), 0) AS BIGINT) AS different_records,
       CAST(coalesce(sum(n) FILTER (c = 'unknown'), 0) AS BIGINT) AS unknown_records
FROM landing_files f LEFT JOIN judged j USING (file_id) GROUP BY ALL""")

CDC_BITEMPORAL_HISTORY_SQL = "WITH " + _VALID + """, moments AS (SELECT DISTINCT municipio_id, captured_at AS k FROM valid
), known AS (
  SELECT e.change_seq, k, min(x.changed_at) AS valid_to
  FROM valid e JOIN moments m ON m.municipio_id = e.municipio_id AND k >= e.captured_at
  LEFT JOIN valid x ON x.municipio_id = e.municipio_id AND x.captured_at <= k AND (x.changed_at, x.change_seq) > (e.changed_at, e.change_seq)
  WHERE e.op <> 'D' GROUP BY ALL
), news AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY change_seq ORDER BY k) = 1 OR valid_to IS DISTINCT FROM lag(valid_to) OVER (PARTITION BY change_seq ORDER BY k)
)
SELECT municipio_id, change_seq, upper(trim(municipio_name, ' ')) AS municipio_name, upper(trim(state, ' ')) AS state, population,
       changed_at AS valid_from, valid_to, k AS known_from, lead(k) OVER (PARTITION BY change_seq ORDER BY k) AS known_to
FROM news JOIN valid USING (change_seq)"""

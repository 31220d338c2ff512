"""Jobs over silver rows traced to their files: lineage, registry, history and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import utc_instant
from strata.jobs.sql_common import with_records
from strata.operators import manifest, registry
from strata.operators.records import trimmed_records
from strata.plans.evolution import EVOLVED_COLUMNS, append_evolving, layout_records
from strata.plans.layers import fresh_table, silver
from strata.presets import DEFAULT_RUN_DATE
from strata.sources.catalog import read_table, replace_table
from strata.sources.landed import landing_files, municipio_lines

# The jobs of this module, each a function of (spark, source_dir).
JOBS = (
    "silver_lineage",
    "current_registry",
    "registry_snapshot_as_of",
    "registry_count_by_state",
    "municipio_name_changes",
    "municipio_state_changes",
    "ids_in_several_states",
    "registry_changes_between_dates",
    "late_file_impact_on_gold",
    "evolved_bronze_ingest",
    "population_by_state",
    "dedup_redelivered_lines",
    "deliveries_by_state_and_date",
    "gold_by_region",
    "approx_distinct_municipios_by_state",
)

DEFAULT_AS_OF_DATE = dt.date(2024, 6, 30)
DEFAULT_AS_OF_INSTANT = dt.datetime(2024, 6, 30, 23, 59, 59)


def traced_silver(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                  manifest_columns: tuple[str, ...] = ("delivered_for", "landed_at")) -> DataFrame:
    """Silver rows with file_id, line_no and the delivering file's manifest columns."""
    records = trimmed_records(municipio_lines(spark, source_dir))
    rows = silver(records.withColumn("ingestion_date", F.lit(run_date)))
    return registry.with_delivery(rows, landing_files(spark, source_dir), manifest_columns)


def silver_lineage(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver rows with the file and line they came from, to trace gold counts to their source."""
    rows = traced_silver(spark, source_dir, run_date, ("file_name", "delivered_for"))
    return rows.select("file_id", "line_no", "file_name", "delivered_for", *_silver_columns())


def _silver_columns() -> list[str]:
    return ["municipio_id", "municipio_name", "state", "ingestion_date", "region"]


def current_registry(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                     table: str | None = None) -> DataFrame:
    """Replace the registry table with the latest delivered record of every id; returns it."""
    table = table or fresh_table("silver", "registry")
    replace_table(registry.current_registry(traced_silver(spark, source_dir, run_date)), table)
    return read_table(spark, table)


def registry_snapshot_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF_DATE,
                            run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The registry as known on ``as_of``: latest record per id among files for that date or earlier."""
    return registry.registry_as_of(traced_silver(spark, source_dir, run_date), as_of)


def registry_count_by_state(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids per state of their latest record, largest state first."""
    return registry.count_by_state(registry.current_registry(traced_silver(spark, source_dir, run_date)))


def municipio_name_changes(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Consecutive records of an id whose standardised names differ."""
    return registry.name_changes(traced_silver(spark, source_dir, run_date))


def municipio_state_changes(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Consecutive records of an id whose standardised states differ: deliveries that contradict each other."""
    return registry.state_changes(traced_silver(spark, source_dir, run_date))


def ids_in_several_states(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids whose deliveries put them under more than one standardised state."""
    return registry.ids_in_several_states(_silver_rows(spark, source_dir, run_date))


def registry_changes_between_dates(spark: SparkSession, source_dir: str, before: dt.date = DEFAULT_AS_OF_DATE,
                                   after: dt.date | None = None, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids added, renamed or moved in the registry between two business dates (``after`` None: today's)."""
    return registry.registry_changes(traced_silver(spark, source_dir, run_date), before, after)


def late_file_impact_on_gold(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                             hours: int = manifest.LATE_AFTER_HOURS) -> DataFrame:
    """Per state, how many gold rows came from files that landed more than ``hours`` late."""
    per_file = _silver_rows(spark, source_dir, run_date, keep=("file_id",)).groupBy("file_id", "state").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return manifest.late_share_by_state(per_file, landing_files(spark, source_dir), hours)


def evolved_records(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Bronze rows of both file layouts, with population, file_id and line_no."""
    return layout_records(municipio_lines(spark, source_dir), run_date)


def evolved_bronze_ingest(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                          table: str | None = None) -> DataFrame:
    """Ingest first-layout files, then second-layout files, which add the population column.

    The first run stores rows without population; the second adds the column to the stored
    table and appends, so the earlier rows stay untouched and read population as NULL.
    """
    table = table or fresh_table("bronze", "municipios")
    rows = evolved_records(spark, source_dir, run_date)
    append_evolving(rows.where(~F.col("v2")).drop("v2", "population"), table)
    append_evolving(rows.where(F.col("v2")).drop("v2"), table)
    return read_table(spark, table).select(*EVOLVED_COLUMNS)


def population_by_state(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Sum of each municipality's latest reported population, by state.

    The manifest's dates and each file's layout are combined per file first, so the lines are
    joined with one per-file table.
    """
    facts = landing_files(spark, source_dir).select("file_id", "delivered_for", "landed_at")
    rows = layout_records(municipio_lines(spark, source_dir), run_date, file_facts=facts)
    return registry.population_by_state(silver(rows.drop("v2")))


def dedup_redelivered_lines(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Bronze rows of the first landed delivery of each file name only.

    Lines are filtered against the later deliveries (usually a few percent of all files), so
    the side that is broadcast or shuffled against all lines is as small as it can be.
    """
    later = manifest.later_deliveries(landing_files(spark, source_dir))
    lines = municipio_lines(spark, source_dir).join(later, "file_id", "left_anti")
    return trimmed_records(lines).withColumn("ingestion_date", F.lit(run_date))


def deliveries_by_state_and_date(spark: SparkSession, source_dir: str,
                                 run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver rows and contributing files per business date and state.

    Silver rows are counted per (file, state) before the manifest join, so the join moves one
    row per file and state instead of one per line.
    """
    per_file = _silver_rows(spark, source_dir, run_date, keep=("file_id",)).groupBy("file_id", "state").agg(
        F.count(F.lit(1)).alias("n")
    )
    dated = registry.with_delivery(per_file, landing_files(spark, source_dir), ("delivered_for",))
    return dated.groupBy("delivered_for", "state").agg(
        F.sum("n").alias("municipality_count"), F.countDistinct("file_id").alias("files")
    )


def _silver_rows(spark: SparkSession, source_dir: str, run_date: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    records = trimmed_records(municipio_lines(spark, source_dir), keep=keep)
    return silver(records.withColumn("ingestion_date", F.lit(run_date)))


def gold_by_region(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver rows per region with distinct states and the latest ingestion date."""
    return _silver_rows(spark, source_dir, run_date).groupBy("region").agg(
        F.count(F.lit(1)).alias("municipality_count"),
        F.countDistinct("state").alias("state_count"),
        F.max("ingestion_date").alias("reference_ingestion_date"),
    )


def approx_distinct_municipios_by_state(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                                        rsd: float = 0.02) -> DataFrame:
    """Estimated distinct ids per state from a HyperLogLog++ sketch (relative standard error ``rsd``).

    Sketches merge across tasks, so each task ships one small sketch per state however many
    rows and ids it holds.
    """
    rows = _silver_rows(spark, source_dir, run_date)
    return rows.groupBy("state").agg(F.approx_count_distinct("municipio_id", rsd).alias("approx_municipios"))


SILVER_LINEAGE_SQL = with_records(
    """SELECT s.file_id, s.line_no, f.file_name, f.delivered_for,
       s.municipio_id, s.municipio_name, s.state, s.ingestion_date, s.region
FROM silver_rows s JOIN landing_files f USING (file_id)"""
)

_TRACED = """, traced AS (
  SELECT s.*, f.delivered_for, f.landed_at FROM silver_rows s JOIN landing_files f USING (file_id)
)"""

CURRENT_REGISTRY_SQL = with_records(
    _TRACED
    + """
SELECT municipio_id,
       arg_max_null(municipio_name, (delivered_for, landed_at, file_id, line_no)) AS municipio_name,
       arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state,
       arg_max_null(region, (delivered_for, landed_at, file_id, line_no)) AS region,
       max(delivered_for) AS delivered_for,
       min(delivered_for) AS first_delivered_for,
       arg_max(file_id, (delivered_for, landed_at, file_id, line_no)) AS file_id,
       arg_max(line_no, (delivered_for, landed_at, file_id, line_no)) AS line_no,
       count(*) AS records
FROM traced WHERE municipio_id IS NOT NULL GROUP BY municipio_id"""
)

REGISTRY_SNAPSHOT_AS_OF_SQL = with_records(
    _TRACED
    + """
SELECT municipio_id,
       arg_max_null(municipio_name, (delivered_for, landed_at, file_id, line_no)) AS municipio_name,
       arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state,
       arg_max_null(region, (delivered_for, landed_at, file_id, line_no)) AS region,
       max(delivered_for) AS delivered_for
FROM traced WHERE municipio_id IS NOT NULL AND delivered_for <= DATE '2024-06-30' GROUP BY municipio_id"""
)

REGISTRY_COUNT_BY_STATE_SQL = with_records(
    _TRACED
    + """, latest AS (
  SELECT municipio_id, arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state,
         arg_max_null(region, (delivered_for, landed_at, file_id, line_no)) AS region
  FROM traced WHERE municipio_id IS NOT NULL GROUP BY municipio_id
)
SELECT state, any_value(region) AS region, count(*) AS municipios FROM latest GROUP BY state
ORDER BY municipios DESC, state ASC NULLS FIRST"""
)

MUNICIPIO_NAME_CHANGES_SQL = with_records(
    _TRACED
    + """, seq AS (
  SELECT municipio_id, municipio_name, delivered_for, file_id, line_no,
         lag(municipio_name) OVER w AS prev_name, row_number() OVER w AS rn
  FROM traced WHERE municipio_id IS NOT NULL
  WINDOW w AS (PARTITION BY municipio_id ORDER BY delivered_for, landed_at, file_id, line_no)
)
SELECT municipio_id, prev_name AS old_name, municipio_name AS new_name, delivered_for AS changed_for, file_id, line_no
FROM seq WHERE rn > 1 AND municipio_name IS DISTINCT FROM prev_name"""
)

MUNICIPIO_STATE_CHANGES_SQL = with_records(
    _TRACED
    + """, seq AS (
  SELECT municipio_id, state, delivered_for, file_id, line_no,
         lag(state) OVER w AS prev_state, row_number() OVER w AS rn
  FROM traced WHERE municipio_id IS NOT NULL
  WINDOW w AS (PARTITION BY municipio_id ORDER BY delivered_for, landed_at, file_id, line_no)
)
SELECT municipio_id, prev_state AS old_state, state AS new_state, delivered_for AS changed_for, file_id, line_no
FROM seq WHERE rn > 1 AND state IS DISTINCT FROM prev_state"""
)

IDS_IN_SEVERAL_STATES_SQL = with_records(
    """SELECT municipio_id, CAST(count(DISTINCT state) AS INTEGER) AS state_count,
       list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states, count(*) AS records
FROM silver_rows WHERE municipio_id IS NOT NULL GROUP BY municipio_id HAVING count(DISTINCT state) > 1"""
)

REGISTRY_CHANGES_BETWEEN_DATES_SQL = with_records(
    _TRACED
    + """, before AS (
  SELECT municipio_id,
         arg_max_null(municipio_name, (delivered_for, landed_at, file_id, line_no)) AS name,
         arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state
  FROM traced WHERE municipio_id IS NOT NULL AND delivered_for <= DATE '2024-06-30' GROUP BY municipio_id
), after AS (
  SELECT municipio_id,
         arg_max_null(municipio_name, (delivered_for, landed_at, file_id, line_no)) AS name,
         arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state
  FROM traced WHERE municipio_id IS NOT NULL GROUP BY municipio_id
), compared AS (
  SELECT coalesce(b.municipio_id, a.municipio_id) AS municipio_id,
         CASE WHEN b.municipio_id IS NULL THEN 'added'
              WHEN a.municipio_id IS NULL THEN 'removed'
              WHEN b.name IS DISTINCT FROM a.name AND b.state IS DISTINCT FROM a.state THEN 'renamed_and_moved'
              WHEN b.name IS DISTINCT FROM a.name THEN 'renamed'
              WHEN b.state IS DISTINCT FROM a.state THEN 'moved' END AS change,
         b.name AS old_name, a.name AS new_name, b.state AS old_state, a.state AS new_state
  FROM before b FULL OUTER JOIN after a ON b.municipio_id = a.municipio_id
)
SELECT * FROM compared WHERE change IS NOT NULL"""
)

LATE_FILE_IMPACT_ON_GOLD_SQL = with_records(
    """, flagged AS (
  SELECT s.state, s.file_id,
         epoch(f.landed_at) > date_diff('day', DATE '1970-01-01', f.delivered_for) * 86400 + 48 * 3600 AS late
  FROM silver_rows s JOIN landing_files f USING (file_id)
)
SELECT state, count(*) AS municipality_count, count(*) FILTER (WHERE late) AS late_rows,
       count(DISTINCT CASE WHEN late THEN file_id END) AS late_files,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM flagged GROUP BY state ORDER BY late_rows DESC, state ASC NULLS FIRST"""
)

DEDUP_REDELIVERED_LINES_SQL = with_records(
    """, kept AS (
  SELECT arg_min(file_id, (landed_at, file_id)) AS file_id FROM landing_files GROUP BY file_name
)
SELECT file_id, line_no, municipio_id, municipio_name, state, ingestion_date
FROM bronze_rows WHERE file_id IN (SELECT file_id FROM kept)"""
)

GOLD_AS_OF_LANDED_SQL = with_records(
    """SELECT state, count(*) AS municipality_count, max(ingestion_date) AS reference_ingestion_date
FROM silver_rows
WHERE file_id IN (SELECT file_id FROM landing_files WHERE landed_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00')
GROUP BY state ORDER BY municipality_count DESC, state ASC NULLS FIRST"""
)

DELIVERIES_BY_STATE_AND_DATE_SQL = with_records(
    """SELECT f.delivered_for, s.state, count(*) AS municipality_count, count(DISTINCT s.file_id) AS files
FROM silver_rows s JOIN landing_files f USING (file_id) GROUP BY f.delivered_for, s.state"""
)

GOLD_BY_REGION_SQL = with_records(
    """SELECT region, count(*) AS municipality_count, count(DISTINCT state) AS state_count,
       max(ingestion_date) AS reference_ingestion_date
FROM silver_rows GROUP BY region"""
)

DISTINCT_MUNICIPIOS_BY_STATE_SQL = with_records(
    """SELECT state, count(DISTINCT municipio_id) AS municipios, count(*) AS silver_rows
FROM silver_rows GROUP BY state ORDER BY municipios DESC, state ASC NULLS FIRST"""
)

_EVOLVED = """, first_lines AS (
  SELECT file_id, list_transform(f, lambda x: lower(trim(regexp_replace(x, '^"(.*)"$', '\\1'), ' ')))
           = ['municipio_id', 'municipio_name', 'state', 'population'] AS v2
  FROM raw_records WHERE line_no = 1
), evolved AS (
  SELECT b.municipio_id, b.municipio_name, b.state, b.ingestion_date,
         CASE WHEN coalesce(fl.v2, false) AND regexp_matches(trim(CASE WHEN r.f[4] <> '' THEN regexp_replace(r.f[4], '^"(.*)"$', '\\1') END, ' '), '^[0-9]+$')
              THEN TRY_CAST(trim(regexp_replace(r.f[4], '^"(.*)"$', '\\1'), ' ') AS BIGINT) END AS population,
         b.file_id, b.line_no
  FROM bronze_rows b JOIN raw_records r USING (line_id) LEFT JOIN first_lines fl ON fl.file_id = b.file_id
  WHERE NOT (coalesce(fl.v2, false) AND b.line_no = 1)
)"""

EVOLVED_BRONZE_INGEST_SQL = with_records(_EVOLVED + "\nSELECT * FROM evolved")

POPULATION_BY_STATE_SQL = with_records(
    _EVOLVED
    + """, std AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(e.municipio_id, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1), '') AS INTEGER) AS municipio_id,
         upper(e.state) AS state, e.population, f.delivered_for, f.landed_at, e.file_id, e.line_no
  FROM evolved e JOIN landing_files f USING (file_id)
  WHERE e.municipio_id IS NOT NULL
), latest AS (
  SELECT municipio_id, arg_max_null(state, (delivered_for, landed_at, file_id, line_no)) AS state,
         arg_max_null(population, (delivered_for, landed_at, file_id, line_no)) AS population
  FROM std WHERE municipio_id IS NOT NULL AND population IS NOT NULL GROUP BY municipio_id
)
SELECT state, count(*) AS municipios, sum(population) AS population FROM latest GROUP BY state"""
)

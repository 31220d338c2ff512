"""History runs, monthly trend and outdated records, against their statements and rows written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.jobs import cdc
from strata.operators import timeline
from strata.plans import history_runs
from strata.plans.history_runs import HistoryTables, read_runs, read_versions, take_events
from strata.plans.layers import fresh_table
from strata.sources.catalog import read_table
from strata.sources.landed import municipio_changes
from tests.oracle import assert_same_rows

EVENTS = "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, population BIGINT, changed_at TIMESTAMP, captured_at TIMESTAMP"


def at(month, day=1, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job, sql", [
    (cdc.cdc_scd2_incremental, cdc.CDC_SCD2_INCREMENTAL_SQL),
    (cdc.registry_trend_by_month, cdc.REGISTRY_TREND_BY_MONTH_SQL),
    (cdc.outdated_records_by_file, cdc.OUTDATED_RECORDS_BY_FILE_SQL),
])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_jobs_match_their_statements(spark, request, tables, job, sql):
    source_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def feed(spark):
    """Made-up events: 1 is renamed in February, late news of January arrives in April; 2 is deleted."""
    return spark.createDataFrame([
        (1, "I", 1, "Alfa", "SP", 10, at(1, 5), at(1, 6)),
        (2, "u", 1, " beta ", "sp", None, at(2, 5), at(2, 6)),
        (2, "u", 1, " beta ", "sp", None, at(2, 5), at(2, 6)),
        (3, "U", 1, "Gama", "RJ", 12, at(1, 20), at(4, 2)),
        (4, "I", 2, "Delta", None, 7, at(1, 7), at(1, 8)),
        (5, "D", 2, None, None, None, at(3, 31, 23), at(4, 1)),
        (6, "X", 9, "Nada", "SP", 1, at(5), at(4, 3)),
    ], EVENTS)


def take_all(spark, tables):
    for start, end in cdc.quarters(feed(spark), "captured_at"):
        take_events(feed(spark).where(cdc.in_period("captured_at", start, end)), tables, start)


def test_runs_report_late_corrections(spark):
    tables = HistoryTables.beside(fresh_table("silver", "timeline"))
    take_all(spark, tables)
    first, second = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    expected = [(first, 3, 3, 1, 0, 2), (second, 3, 1, 2, 1, 1)]
    assert [tuple(r) for r in read_runs(spark, tables).orderBy("run_start").collect()] == expected
    take_all(spark, tables)
    assert read_runs(spark, tables).count() == 2
    found = read_versions(spark, tables).select("change_seq", F.month("valid_to")).orderBy("change_seq")
    assert [tuple(r) for r in found.collect()] == [(1, 1), (2, None), (3, 2), (4, 3)]


@pytest.mark.parametrize("step", ["overwrite_partitions", "append_table"])
def test_a_stopped_run_is_finished_without_repeating_events(spark, sf0001, monkeypatch, step):
    tables = HistoryTables.beside(fresh_table("silver", "timeline"))
    real, calls = getattr(history_runs, step), []

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return real(*args, **kwargs)

    monkeypatch.setattr(history_runs, step, stop)
    with pytest.raises(RuntimeError):
        cdc.cdc_scd2_incremental(spark, sf0001, tables.timeline)
    assert_same_rows(cdc.cdc_scd2_incremental(spark, sf0001, tables.timeline), cdc.CDC_SCD2_INCREMENTAL_SQL, sf0001)
    assert_same_rows(read_versions(spark, tables), cdc.CDC_SCD2_HISTORY_SQL, sf0001)


def test_the_timeline_gets_more_buckets_as_it_grows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(history_runs, "buckets_for_rows", lambda rows: max(1, rows // 40))
    tables = HistoryTables.beside(fresh_table("silver", "timeline"))
    changes = municipio_changes(spark, sf0001)
    sizes = []
    for start, end in cdc.quarters(changes, "captured_at"):
        take_events(changes.where(cdc.in_period("captured_at", start, end)), tables, start)
        sizes.append(history_runs.stored_buckets(spark, tables.timeline))
    assert len(set(sizes)) > 2 and sizes == sorted(sizes)
    assert_same_rows(read_versions(spark, tables), cdc.CDC_SCD2_HISTORY_SQL, sf0001)


def test_a_run_leaves_what_earlier_runs_stored(spark):
    tables = HistoryTables.beside(fresh_table("silver", "timeline"))
    (first, second), stored = cdc.quarters(feed(spark), "captured_at"), []
    for start, end in (first, second):
        take_events(feed(spark).where(cdc.in_period("captured_at", start, end)), tables, start)
        stored.append(set(read_table(spark, tables.timeline).inputFiles()))
    assert stored[0] and stored[0] < stored[1]
    # Event 3 comes late: it ends event 1 sooner, and is itself ended by event 2, which is not noted again.
    noted = read_table(spark, tables.timeline).where(F.col("noted_in") == second[0])
    assert sorted(r.change_seq for r in noted.collect()) == [1, 3, 4, 5]


def test_trend_counts_each_month_end(spark):
    found = {(str(r.month), r.state): (r.municipios, r.population) for r in timeline.monthly_trend(feed(spark)).collect()}
    assert found == {
        ("2024-01-01", "RJ"): (1, 12), ("2024-01-01", None): (1, 7),
        ("2024-02-01", "SP"): (1, None), ("2024-02-01", None): (1, 7),
        ("2024-03-01", "SP"): (1, None),
    }


def test_records_are_judged_as_of_their_business_date(spark):
    files = spark.createDataFrame([(1, "a", dt.date(2024, 1, 20)), (2, None, dt.date(2024, 3, 30)), (3, "a", dt.date(2024, 1, 4))], "file_id BIGINT, sender STRING, delivered_for DATE")
    rows = [(1, "GAMA", "RJ"), (1, "ALFA", "SP"), (1, "ALFA", "SP"), (1, "BETA", "SP"), (2, "DELTA", None), (7, "X", "SP"), (None, "X", "SP")]
    records = spark.createDataFrame([(f, *row) for f in (1, 2) for row in rows], "file_id BIGINT, municipio_id INT, municipio_name STRING, state STRING")
    found = {r.file_id: tuple(r)[3:] for r in timeline.compare_records(records, feed(spark), files).collect()}
    assert found == {1: (6, 2, 2, 1, 1), 2: (6, 2, 3, 0, 1), 3: (0, 0, 0, 0, 0)}

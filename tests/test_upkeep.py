"""Checked refresh, repairs, gold run by run and reports, against their statements and rows written by hand.

Rows written here are made up for the tests.
"""

import datetime as dt

import pytest

from strata.jobs import upkeep
from strata.operators.repair import repaired_records
from strata.plans import gold_runs
from strata.plans.checked import CheckedTables, checked_refresh, refused_files
from strata.plans.layers import EmptyInputError, LayerTables, fresh_table
from strata.sources.catalog import read_table
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (upkeep.checked_refresh, upkeep.CHECKED_REFRESH_SQL),
    (upkeep.silver_repair, upkeep.SILVER_REPAIR_SQL),
    (upkeep.incremental_gold, upkeep.INCREMENTAL_GOLD_SQL),
    (upkeep.sender_delivery_calendar, upkeep.SENDER_DELIVERY_CALENDAR_SQL),
    (upkeep.refresh_run_report, upkeep.REFRESH_RUN_REPORT_SQL),
])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_jobs_match_their_statements(spark, request, tables, job, sql):
    source_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def delivery(spark):
    day = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([
        (1, "a.csv", day(1), 3), (2, "a.csv", day(5), 1), (3, "b.csv", day(2), 9), (4, "b.csv", day(3), None), (5, "c.csv", day(4), 0),
    ], "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, declared_lines INT")
    lines = [(1, 1, "1;Alfa;SP"), (1, 2, ""), (1, 3, "x;Beta;SP"), (2, 1, "2;Gama;RJ"), (3, 1, "3;Delta;RJ"), (4, 1, " 4 ;Eta; rj "), (6, 1, "5;Teta;SP")]
    return files, spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING")


def test_only_what_passes_enters_the_layers(spark):
    files, lines = delivery(spark)
    tables = CheckedTables.beside(LayerTables.fresh())
    assert {(r.file_id, r.reason) for r in refused_files(files, lines).collect()} == {(2, "delivered_before"), (3, "line_count"), (6, "not_in_manifest")}
    assert checked_refresh(files, lines, tables) == {"refused": 3, "bronze": 3, "quarantine": 1, "silver": 2, "gold": 2}
    assert {(r.municipio_id, r.state) for r in read_table(spark, tables.layers.silver).collect()} == {(1, "SP"), (4, "RJ")}
    assert [(r.file_id, r.line_no, r.reason) for r in read_table(spark, tables.quarantine).collect()] == [(1, 3, "bad_id")]
    with pytest.raises(EmptyInputError):
        checked_refresh(files, lines.where("file_id = 6"), tables)
    left = {r.tableName for r in spark.sql(f"SHOW TABLES IN {tables.layers.bronze.split('.')[0]}").collect()}
    assert read_table(spark, tables.layers.bronze).count() == 3 and left == {"municipios", "municipios_refused_files"}


def test_repairs_need_a_single_answer(spark):
    sound = [(1, 1, 10, "ALFA", "SP"), (2, 1, 10, "ALFA NOVA", "SP"), (1, 2, 20, "BETA", "RJ"), (1, 3, 21, "BETA", "RJ")]
    broken = [(3, 1, None, "ALFA", "SP"), (3, 2, None, "BETA", "RJ"), (3, 3, 10, "ALF�", "XX"), (3, 4, 20, None, "MG"), (3, 5, 30, "", "SP"), (3, 6, None, None, None)]
    rows = [(*row, dt.date(2024, 1, row[0]), dt.datetime(2024, 1, 9)) for row in sound + broken]
    records = spark.createDataFrame(rows, "file_id BIGINT, line_no INT, municipio_id INT, municipio_name STRING, state STRING, delivered_for DATE, landed_at TIMESTAMP")
    assert {tuple(r)[1:] for r in repaired_records(records).collect()} == {
        (1, 10, "ALFA", "SP", "SUDESTE", True), (2, None, "BETA", "RJ", "SUDESTE", False), (3, 10, "ALFA NOVA", "SP", "SUDESTE", True),
        (4, 20, "BETA", "MG", "SUDESTE", True), (5, 30, "", "SP", "SUDESTE", False), (6, None, None, None, "UNKNOWN", False),
    }


def test_gold_forgets_a_replaced_delivery_without_reading_it_again(spark):
    files, lines = delivery(spark)
    tables = gold_runs.GoldRunTables.beside(fresh_table("gold", "by_state"))
    figures = lambda: {r.state: (r.municipality_count, r.reference_ingestion_date.day) for r in read_table(spark, tables.gold).collect()}
    assert gold_runs.take_landed(files.where("file_id IN (1, 3)"), lines, tables, dt.date(2024, 1, 2))
    assert figures() == {"SP": (2, 2), "RJ": (1, 2)}
    late = lines.where("file_id NOT IN (1, 3)")  # earlier lines are gone by now
    assert gold_runs.take_landed(files.where("file_id IN (2, 4, 5)"), late, tables, dt.date(2024, 1, 5))
    assert not gold_runs.take_landed(files, lines, tables, dt.date(2024, 1, 5))
    assert figures() == {"RJ": (2, 5)}


def test_a_stopped_gold_run_is_done_again(spark, sf0001, monkeypatch):
    table, real = fresh_table("gold", "by_state"), gold_runs.append_table

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(gold_runs, "append_table", stop)
    with pytest.raises(RuntimeError):
        upkeep.incremental_gold(spark, sf0001, table)
    monkeypatch.setattr(gold_runs, "append_table", real)
    assert_same_rows(upkeep.incremental_gold(spark, sf0001, table), upkeep.INCREMENTAL_GOLD_SQL, sf0001)


def test_only_the_id_range_of_new_files_is_scanned(spark, sf0001):
    files, lines = upkeep.landing_files(spark, sf0001), upkeep.municipio_lines(spark, sf0001)
    plan = gold_runs.lines_of(lines, files.where("file_id < 1003"))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(file_id" in plan and "LessThanOrEqual(file_id" in plan

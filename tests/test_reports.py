"""Reports on storage, publication, drift and double registrations, against their statements and rows written by hand.

Rows written here are made up for the tests.
"""

import datetime as dt

import pytest

from strata.jobs import cdc, reports
from strata.operators.deliveries import delivery_drift, publication_delay
from strata.operators.namesakes import duplicate_ids
from strata.plans.layers import LayerTables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (reports.file_publication_delay, reports.FILE_PUBLICATION_DELAY_SQL),
    (reports.delivery_drift_by_file, reports.DELIVERY_DRIFT_BY_FILE_SQL),
    (reports.duplicate_municipios, reports.DUPLICATE_MUNICIPIOS_SQL),
])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_jobs_match_their_statements(spark, request, tables, job, sql):
    source_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_cost_report_keeps_earlier_runs(spark, sf0001):
    tables = LayerTables.fresh()
    report = reports.layer_cost_report(spark, sf0001, tables)
    assert_same_rows(report.select("run_date", "layer", "rows_written"), reports.LAYER_ROWS_SQL, sf0001)
    rows = report.collect()
    assert all(r.files_written > 0 and r.bytes_written > 0 for r in rows)
    assert sorted(reports.layer_cost_report(spark, sf0001, tables).collect()) == sorted(rows)


@pytest.mark.parametrize("split_rows", [2, 1_000])
def test_files_are_published_by_the_first_refresh_to_end(spark, split_rows):
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(1, "a", at(1)), (2, None, at(3)), (3, "a", at(9))], "file_id BIGINT, sender STRING, landed_at TIMESTAMP")
    runs = spark.createDataFrame([
        (1, at(1), at(8), " Succeeded "), (2, at(2), at(4), "failed"), (3, at(3), at(6), "succeeded"), (4, at(5), None, None),
        (5, at(4), at(6), "succeeded"), (6, at(6), at(7), "failed"), (7, at(9), None, "succeeded"),
    ], "run_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, outcome STRING")
    found = {r.file_id: (r.run_id, r.delay_seconds, r.failed_runs) for r in publication_delay(files, runs, split_rows).collect()}
    assert found == {1: (3, 5 * 3600.0, 2), 2: (3, 3 * 3600.0, 1), 3: (None, None, 1)}


@pytest.mark.parametrize("split_rows", [1, 1_000])
def test_drift_compares_with_all_earlier_files(spark, split_rows):
    day = lambda d: dt.datetime(2024, 1, d)
    files = spark.createDataFrame([(1, "a", day(1)), (2, "a", day(2)), (3, "a", day(3)), (4, "a", day(4)), (5, None, day(1)), (6, None, day(2))],
                                  "file_id BIGINT, sender STRING, landed_at TIMESTAMP")
    mix = spark.createDataFrame([(1, "SP", 3), (1, None, 1), (2, "SP", 6), (2, None, 2), (4, "RJ", 1), (4, "SP", 1), (5, "SP", 1), (6, "RJ", 1)],
                                "file_id BIGINT, state STRING, records BIGINT")
    found = {r.file_id: tuple(r)[2:] for r in delivery_drift(files, mix, split_rows).collect()}
    assert found == {1: (4, 0, 2, None), 2: (8, 4, 0, 0.0), 3: (0, 12, 0, None), 4: (2, 12, 1, 0.5), 5: (1, 0, 1, None), 6: (1, 1, 1, 1.0)}


def test_names_one_character_apart_point_at_each_other(spark):
    long = "X" * 3_000
    names = [(1, "ALFA", "SP"), (2, "ALFA", "SP"), (3, "ALFÁ", "SP"), (4, "ALFAS", "SP"), (5, "AFLA", "SP"), (6, "ALFA", "RJ"), (7, "ALLFA", None),
             (8, "ALFA", None), (9, "", "SP"), (10, None, "SP"), (11, long, "MG"), (12, long + "X", "MG"), (13, "A", "PR"), (14, "B", "PR"), (15, "C", "PR")]
    found = {r.municipio_id: (r.same_name_ids, r.near_name_ids, r.likely_id) for r in
             duplicate_ids(spark.createDataFrame(names, "municipio_id INT, municipio_name STRING, state STRING")).collect()}
    assert found == {1: (1, 2, 2), 2: (1, 2, 1), 3: (0, 2, 1), 4: (0, 2, 1), 7: (0, 1, 8), 8: (0, 1, 7), 11: (0, 1, 12), 12: (0, 1, 11),
                     13: (0, 2, 14), 14: (0, 2, 13), 15: (0, 2, 13)}


def test_empty_tables_give_empty_reports(spark, sf0001, tmp_path):
    for name in ("landing_files", "municipio_lines", "municipio_changes", "layer_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [getattr(reports, name) for name in reports.JOBS]
    assert [job(spark, str(tmp_path)).count() for job in [*jobs, cdc.cdc_bitemporal_history]] == [0] * 5

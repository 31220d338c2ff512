"""Layout evolution and per-date replacement on small made-up deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from strata.plans.evolution import EVOLVED_COLUMNS, append_evolving, layout_records
from strata.plans.incremental import overwrite_dates
from strata.plans.layers import fresh_table
from strata.sources.catalog import read_table

LINES_SCHEMA = "line_id BIGINT, file_id BIGINT, line_no INT, line STRING"
FILES_SCHEMA = "file_id BIGINT, file_name STRING, delivered_for DATE, landed_at TIMESTAMP"
RUN = dt.date(2024, 1, 15)

# Made-up files: 1 in the first layout (with a header-like first line), 2 in the second layout.
LINES = [
    (1, 1, 1, "id;nome;uf"),
    (2, 1, 2, "101;Lago;SP"),
    (3, 2, 1, " Municipio_ID ; municipio_name;STATE;population "),
    (4, 2, 2, "201;Mar;RJ;1500"),
    (5, 2, 3, "202;Rio;RJ;"),
    (6, 2, 4, "203;Ilha;RJ; 12a"),
    (7, 2, 5, ""),
    (8, 2, 6, "204;Serra;RJ; 77 "),
]


def test_layouts_and_population(spark):
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    rows = {(r.file_id, r.line_no): r for r in layout_records(lines, RUN).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 2), (2, 3), (2, 4), (2, 6)}
    assert rows[(1, 1)].municipio_id == "id" and rows[(1, 1)].population is None
    assert rows[(2, 2)].population == 1500 and rows[(2, 3)].population is None
    assert rows[(2, 4)].population is None and rows[(2, 6)].population == 77
    assert rows[(2, 2)].v2 and not rows[(1, 2)].v2


def test_table_gains_population_and_keeps_old_rows(spark):
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    rows = layout_records(lines, RUN)
    table = fresh_table("bronze", "evolving")
    append_evolving(rows.where(~F.col("v2")).drop("v2", "population"), table)
    assert "population" not in read_table(spark, table).columns
    append_evolving(rows.where(F.col("v2")).drop("v2"), table)
    stored = read_table(spark, table).select(*EVOLVED_COLUMNS)
    got = {(r.file_id, r.line_no): r.population for r in stored.collect()}
    assert got == {(1, 1): None, (1, 2): None, (2, 2): 1500, (2, 3): None, (2, 4): None, (2, 6): 77}


def test_rerun_of_one_date_replaces_only_that_date(spark):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    files = spark.createDataFrame(
        [(1, "a", d1, dt.datetime(2024, 3, 1, 9)), (2, "b", d2, dt.datetime(2024, 3, 2, 9))], FILES_SCHEMA
    )
    lines = spark.createDataFrame([(1, 1, 1, "1;A;SP"), (2, 2, 1, "2;B;RJ")], LINES_SCHEMA)
    table = fresh_table("bronze", "by_date")
    overwrite_dates(files, lines, table, on=RUN)
    # The file of the first date is delivered again with other content.
    changed = spark.createDataFrame([(1, 1, 1, "1;A2;SP"), (3, 1, 2, "3;C;SP"), (2, 2, 1, "2;B;RJ")], LINES_SCHEMA)
    overwrite_dates(files, changed, table, [d1], on=dt.date(2024, 1, 16))
    overwrite_dates(files, changed, table, [d1], on=dt.date(2024, 1, 16))
    got = sorted((r.delivered_for, r.municipio_name, r.ingestion_date) for r in read_table(spark, table).collect())
    assert got == [
        (d1, "A2", dt.date(2024, 1, 16)),
        (d1, "C", dt.date(2024, 1, 16)),
        (d2, "B", RUN),
    ]

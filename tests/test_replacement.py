"""Replacing, merging and resuming stored tables: nothing is lost when a table is stored again or a run stops."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.sequence import later_minimum
from strata.plans import keyed
from strata.plans.changefeed import merge_changes, read_registry, store_registry, update_history, read_history
from strata.plans.incremental import overwrite_dates
from strata.plans.layers import LayerTables, TableSink, resume, run_bronze
from strata.sources.catalog import read_table, replace_table

EVENT = "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, population BIGINT, changed_at TIMESTAMP, captured_at TIMESTAMP"


def name(table: str) -> str:
    return f"t_{uuid.uuid4().hex[:8]}.{table}"


def event(seq: int, municipio_id: int):
    at = dt.datetime(2024, 1, 1, 12)
    return (seq, "U", municipio_id, "New name", "SP", None, at, at)


def test_merge_after_storing_again_with_other_buckets_keeps_every_id(spark):
    table = name("registry")
    rows = spark.range(1, 1001).select(F.col("id").alias("municipio_id"), F.lit("A").alias("municipio_name"), F.lit("SP").alias("state"))
    store_registry(rows, table, buckets=2)
    store_registry(rows, table, buckets=5)
    assert keyed.stored_buckets(spark, table) == 5
    merge_changes(spark.createDataFrame([event(1, 7)], EVENT), table)
    assert read_registry(spark, table).count() == 1000
    assert read_registry(spark, table).select("municipio_id").distinct().count() == 1000


@pytest.mark.parametrize("stop_at", [1, 2])
def test_history_resumes_after_a_stop_in_its_first_run(spark, monkeypatch, stop_at):
    events, history = name("events"), name("history")
    changes = spark.createDataFrame([event(k, k % 3 + 1) for k in range(1, 9)], EVENT)
    write, calls = keyed.overwrite_partitions, []

    def stopping(*args, **kwargs):
        calls.append(1)
        if len(calls) == stop_at:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    monkeypatch.setattr(keyed, "overwrite_partitions", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        update_history(changes, events, history)
    monkeypatch.setattr(keyed, "overwrite_partitions", write)
    update_history(changes, events, history)
    assert read_history(spark, history).count() == 8


def test_partitioned_table_survives_a_failing_write_with_another_schema(spark):
    table = name("daily")
    rows = spark.range(10).withColumn("part", (F.col("id") % 2).cast("int"))
    replace_table(rows, table, partition_by=["part"])
    bad = rows.withColumn("extra", F.raise_error(F.lit("no")).cast("string"))
    with pytest.raises(Exception):
        replace_table(bad, table, partition_by=["part"])
    assert read_table(spark, table).count() == 10
    replace_table(rows.withColumn("extra", F.lit("x")), table, partition_by=["part"])
    assert read_table(spark, table).where("part = 1 AND extra = 'x'").count() == 5


def test_rerun_of_a_date_without_records_leaves_no_row_of_it(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    files = spark.createDataFrame([(1, days[0]), (2, days[1])], "file_id BIGINT, delivered_for DATE")
    lines = spark.createDataFrame([(1, 1, "1;A;SP"), (2, 1, "2;B;RJ")], "file_id BIGINT, line_no INT, line STRING")
    table = name("bronze")
    overwrite_dates(files, lines, table)
    overwrite_dates(files, lines.where("file_id = 2"), table, [days[0]])
    assert [r.delivered_for for r in read_table(spark, table).collect()] == [days[1]]


def test_one_id_with_many_events_takes_linear_time(spark):
    rows = spark.range(200_000).select(F.lit(1).alias("k"), F.col("id").alias("x"), (-F.col("id")).alias("v"))
    found = later_minimum(rows, ["k"], "x", "v", "low")
    assert found.agg(F.sum("low")).first()[0] == -199_999 * 199_999


def test_silver_runs_alone_from_stored_bronze_and_keeps_the_sink_options(spark):
    space = f"t_{uuid.uuid4().hex[:8]}"
    tables = LayerTables(f"{space}.bronze", f"{space}.silver", f"{space}.gold")
    raw = spark.createDataFrame([("1", "a", "sp"), ("2", "b", "rj")], "municipio_id STRING, municipio_name STRING, state STRING")
    run_bronze(raw, tables)
    sink = TableSink(provider="orc", properties={"team": "registry"})
    assert resume(spark, tables, "silver", sink=sink) == {"silver": 2, "gold": 2}
    properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {tables.silver}").collect()}
    assert properties["team"] == "registry"
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {tables.gold}").collect()}
    assert details["Provider"].lower() == "orc"

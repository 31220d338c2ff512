"""Whole-table replacement, appends and partition overwrites on the session catalog."""

import uuid

import pytest
from pyspark.sql import functions as F
from strata.sources import catalog
from strata.sources.catalog import ensure_namespace, overwrite_partitions, read_table, replace_table


def _name(kind="t"):
    return f"sink_{uuid.uuid4().hex[:8]}.{kind}"


def test_replace_creates_then_replaces_with_new_schema(spark):
    table = _name()
    assert replace_table(spark.range(5), table) == 5
    assert read_table(spark, table).count() == 5
    other = spark.createDataFrame([("a", 1)], "code STRING, n INT")
    assert replace_table(other, table, properties={"layer": "test"}) == 1
    stored = read_table(spark, table)
    assert stored.columns == ["code", "n"] and stored.count() == 1
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    assert props.get("layer") == "test"


def test_replace_can_read_the_table_it_replaces(spark):
    table = _name()
    replace_table(spark.range(10), table)
    replace_table(read_table(spark, table).where(F.col("id") % 2 == 0), table)
    assert sorted(r.id for r in read_table(spark, table).collect()) == [0, 2, 4, 6, 8]


def test_failed_write_leaves_previous_table(spark):
    table = _name()
    replace_table(spark.range(3), table)
    failing = spark.range(3).select(F.when(F.col("id") < 10, F.raise_error(F.lit("boom"))).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, table)
    assert sorted(r.id for r in read_table(spark, table).collect()) == [0, 1, 2]


def test_empty_input_replaces_with_empty_table(spark):
    table = _name()
    replace_table(spark.range(3), table)
    assert replace_table(spark.range(0), table) == 0
    assert read_table(spark, table).count() == 0


def test_ensure_namespace_is_repeatable(spark):
    ns = f"sink_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, ns)
    replace_table(spark.range(2), f"{ns}.kept")
    ensure_namespace(spark, ns)
    assert read_table(spark, f"{ns}.kept").count() == 2


def test_partition_overwrite_replaces_only_given_partitions(spark):
    table = _name()
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "v INT, p STRING")
    overwrite_partitions(rows, table, ["p"])
    overwrite_partitions(spark.createDataFrame([(9, "a")], "v INT, p STRING"), table, ["p"])
    got = sorted((r.v, r.p) for r in read_table(spark, table).collect())
    assert got == [(3, "b"), (9, "a")]


def test_replace_partitioned_table_keeps_partitions_readable(spark):
    table = _name()
    df = spark.range(10).withColumn("b", F.col("id") % 3)
    assert replace_table(df, table, partition_by=["b"]) == 10
    assert read_table(spark, table).count() == 10
    assert replace_table(df.where(F.col("b") == 1), table, partition_by=["b"]) == 3
    assert sorted(r.id for r in read_table(spark, table).collect()) == [1, 4, 7]
    other = spark.createDataFrame([("x", 1)], "code STRING, b BIGINT")
    assert replace_table(other, table, partition_by=["b"]) == 1
    assert [tuple(r) for r in read_table(spark, table).collect()] == [("x", 1)]


def test_native_replace_is_refused_by_the_session_catalog(spark):
    # The session catalog has no atomic create-or-replace for file tables; V2 catalogs do.
    with pytest.raises(Exception):
        replace_table(spark.range(1), _name(), native=True)


def test_keyed_tables_keep_their_bucket_count(spark):
    from strata.plans.keyed import BUCKET, bucket_of, buckets_for_rows, rewrite_buckets, stored_buckets

    assert buckets_for_rows(0) == 1 and buckets_for_rows(2_500_000) == 3
    table = _name("keyed")
    rows = spark.range(100).withColumn(BUCKET, bucket_of("id", 4))
    rewrite_buckets(rows, table, lambda stored, updates: updates, 4)
    assert stored_buckets(spark, table) == 4
    with pytest.raises(ValueError, match="4 buckets"):
        rewrite_buckets(spark.range(1).withColumn(BUCKET, bucket_of("id", 8)), table, lambda s, u: u, 8)
    assert read_table(spark, table).count() == 100


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_a_replacement_stopped_between_its_renames_is_finished_next_time(spark, monkeypatch, partition_by):
    table, real = _name(), catalog._rename
    old, new = (spark.range(n).selectExpr("id", "id % 2 AS part") for n in (3, 5))
    replace_table(old, table, partition_by=partition_by)
    steps = []

    def stop_at_second(*args):
        steps.append(args)
        if len(steps) == 2:
            raise KeyboardInterrupt
        real(*args)

    monkeypatch.setattr(catalog, "_rename", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        replace_table(new, table, partition_by=partition_by)
    monkeypatch.setattr(catalog, "_rename", real)
    assert not catalog.table_exists(spark, table)
    catalog.recover_table(spark, table)
    assert spark.table(table).count() == 5
    replace_table(old, table, partition_by=partition_by)
    assert spark.table(table).count() == 3


def test_a_catalog_of_its_own_is_left_to_replace_tables(spark):
    assert not catalog.replaces_tables(spark, "bronze.t") and not catalog.replaces_tables(spark, "lake.bronze.t")
    spark.conf.set("spark.sql.catalog.lake", "org.example.Lake")
    try:
        assert catalog.replaces_tables(spark, "lake.bronze.t") and not catalog.replaces_tables(spark, "bronze.t")
    finally:
        spark.conf.unset("spark.sql.catalog.lake")

import math

from strata.jobs import cdc
from tests.oracle import assert_same_rows, duckdb_rows


def test_cdc_dedup_events(spark, sf001):
    assert_same_rows(cdc.cdc_dedup_events(spark, sf001), cdc.CDC_DEDUP_EVENTS_SQL, sf001)


def test_cdc_current_state(spark, sf001):
    assert_same_rows(cdc.cdc_current_state(spark, sf001), cdc.CDC_CURRENT_STATE_SQL, sf001)


def test_cdc_snapshot_as_of(spark, sf001):
    assert_same_rows(cdc.cdc_snapshot_as_of(spark, sf001), cdc.CDC_SNAPSHOT_AS_OF_SQL, sf001)


def test_cdc_deleted_municipios(spark, sf001):
    assert_same_rows(cdc.cdc_deleted_municipios(spark, sf001), cdc.CDC_DELETED_MUNICIPIOS_SQL, sf001)


def test_cdc_scd2_history(spark, sf001):
    assert_same_rows(cdc.cdc_scd2_history(spark, sf001), cdc.CDC_SCD2_HISTORY_SQL, sf001)


def test_cdc_invalid_events(spark, sf001):
    assert_same_rows(cdc.cdc_invalid_events(spark, sf001), cdc.CDC_INVALID_EVENTS_SQL, sf001)


def test_cdc_out_of_order_events(spark, sf001):
    assert_same_rows(cdc.cdc_out_of_order_events(spark, sf001), cdc.CDC_OUT_OF_ORDER_EVENTS_SQL, sf001)


def test_cdc_top_changed_municipios(spark, sf001):
    assert_same_rows(cdc.cdc_top_changed_municipios(spark, sf001), cdc.CDC_TOP_CHANGED_MUNICIPIOS_SQL, sf001, ordered=True)


def test_cdc_capture_lag_percentiles_within_rank_error(spark, sf001):
    got = {r["op"]: r for r in cdc.cdc_capture_lag_percentiles(spark, sf001).collect()}
    _, rows = duckdb_rows(
        """WITH d AS (SELECT DISTINCT ON (change_seq) * FROM municipio_changes ORDER BY change_seq)
        SELECT upper(trim(op, ' ')) AS op, list_sort(list(epoch(captured_at) - epoch(changed_at))) FROM d GROUP BY 1""",
        sf001,
    )
    assert set(got) == {r[0] for r in rows}
    for op, delays in rows:
        n = len(delays)
        r = got[op]
        assert r["events"] == n
        assert r["max_delay_seconds"] == int(max(delays))
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert delays[lo - 1] <= r[col] <= delays[hi - 1], (op, q, r[col])


def test_cdc_merge_into_registry(spark, sf001):
    assert_same_rows(cdc.cdc_merge_into_registry(spark, sf001), cdc.CDC_MERGE_INTO_REGISTRY_SQL, sf001)


def test_registry_vs_changes_mismatch(spark, sf001):
    assert_same_rows(cdc.registry_vs_changes_mismatch(spark, sf001), cdc.REGISTRY_VS_CHANGES_MISMATCH_SQL, sf001)


def test_merge_in_place_is_idempotent_and_keeps_untouched_buckets(spark, sf001):
    from strata.plans import changefeed
    from strata.plans.layers import LayerTables
    from strata.sources.catalog import read_table
    from strata.sources.landed import municipio_changes

    table = LayerTables.fresh().silver.replace(".municipios", ".registry")
    first = sorted(map(tuple, cdc.cdc_merge_into_registry(spark, sf001, table=table).collect()), key=repr)
    changefeed.merge_changes(municipio_changes(spark, sf001), table)
    assert sorted(map(tuple, changefeed.read_registry(spark, table).collect()), key=repr) == first
    # A batch touching one id rewrites only that id's bucket.
    before = {r.bucket: r.n for r in read_table(spark, table).groupBy("bucket").count().withColumnRenamed("count", "n").collect()}
    one = municipio_changes(spark, sf001).orderBy("change_seq").limit(1)
    changefeed.merge_changes(one, table)
    after = {r.bucket: r.n for r in read_table(spark, table).groupBy("bucket").count().withColumnRenamed("count", "n").collect()}
    assert after == before


def test_merge_in_batches_in_any_order_equals_merging_the_whole_feed(spark, sf001):
    from pyspark.sql import functions as F

    from strata.jobs.registry import traced_silver
    from strata.operators import registry as registry_ops
    from strata.plans import changefeed
    from strata.plans.layers import fresh_table
    from strata.sources.landed import municipio_changes

    table = fresh_table("silver", "registry")
    changefeed.store_registry(registry_ops.current_registry(traced_silver(spark, sf001)), table)
    changes = municipio_changes(spark, sf001).withColumn("_batch", F.abs(F.xxhash64("change_seq")) % 4)
    for batch in (2, 0, 3, 1, 0):      # out of capture order, one batch twice
        changefeed.merge_changes(changes.where(F.col("_batch") == batch).drop("_batch"), table)
    assert_same_rows(changefeed.read_registry(spark, table), cdc.CDC_MERGE_INTO_REGISTRY_SQL, sf001)

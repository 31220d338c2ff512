from strata.jobs import cdc, streams
from tests.oracle import assert_same_rows


def test_incremental_bronze_append(spark, sf001):
    assert_same_rows(streams.incremental_bronze_append(spark, sf001), streams.INCREMENTAL_BRONZE_APPEND_SQL, sf001)


def test_bronze_daily_overwrite(spark, sf001):
    assert_same_rows(streams.bronze_daily_overwrite(spark, sf001), streams.BRONZE_DAILY_OVERWRITE_SQL, sf001)


def test_streaming_bronze_ingest(spark, sf001):
    assert_same_rows(streams.streaming_bronze_ingest(spark, sf001), streams.STREAMING_BRONZE_INGEST_SQL, sf001)


def test_streaming_gold_by_state(spark, sf001):
    assert_same_rows(streams.streaming_gold_by_state(spark, sf001), streams.STREAMING_GOLD_BY_STATE_SQL, sf001)


def test_cdc_streaming_upsert(spark, sf001):
    assert_same_rows(streams.cdc_streaming_upsert(spark, sf001), cdc.CDC_CURRENT_STATE_SQL, sf001)


def test_cdc_changes_per_day(spark, sf001):
    assert_same_rows(streams.cdc_changes_per_day(spark, sf001), streams.CDC_CHANGES_PER_DAY_SQL, sf001)

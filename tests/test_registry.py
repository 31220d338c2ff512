from strata.jobs import registry
from tests.oracle import assert_same_rows


def test_silver_lineage(spark, sf001):
    assert_same_rows(registry.silver_lineage(spark, sf001), registry.SILVER_LINEAGE_SQL, sf001)


def test_current_registry(spark, sf001):
    assert_same_rows(registry.current_registry(spark, sf001), registry.CURRENT_REGISTRY_SQL, sf001)


def test_registry_snapshot_as_of(spark, sf001):
    assert_same_rows(registry.registry_snapshot_as_of(spark, sf001), registry.REGISTRY_SNAPSHOT_AS_OF_SQL, sf001)


def test_registry_count_by_state(spark, sf001):
    assert_same_rows(registry.registry_count_by_state(spark, sf001), registry.REGISTRY_COUNT_BY_STATE_SQL, sf001, ordered=True)


def test_municipio_name_changes(spark, sf001):
    assert_same_rows(registry.municipio_name_changes(spark, sf001), registry.MUNICIPIO_NAME_CHANGES_SQL, sf001)


def test_dedup_redelivered_lines(spark, sf001):
    assert_same_rows(registry.dedup_redelivered_lines(spark, sf001), registry.DEDUP_REDELIVERED_LINES_SQL, sf001)


def test_deliveries_by_state_and_date(spark, sf001):
    assert_same_rows(registry.deliveries_by_state_and_date(spark, sf001), registry.DELIVERIES_BY_STATE_AND_DATE_SQL, sf001)


def test_gold_by_region(spark, sf001):
    assert_same_rows(registry.gold_by_region(spark, sf001), registry.GOLD_BY_REGION_SQL, sf001)


def test_evolved_bronze_ingest(spark, sf001):
    assert_same_rows(registry.evolved_bronze_ingest(spark, sf001), registry.EVOLVED_BRONZE_INGEST_SQL, sf001)


def test_population_by_state(spark, sf001):
    assert_same_rows(registry.population_by_state(spark, sf001), registry.POPULATION_BY_STATE_SQL, sf001)


def test_approx_distinct_within_stated_error(spark, sf001):
    from tests.oracle import duckdb_rows

    approx = {r["state"]: r["approx_municipios"] for r in registry.approx_distinct_municipios_by_state(spark, sf001).collect()}
    _, exact = duckdb_rows(registry.DISTINCT_MUNICIPIOS_BY_STATE_SQL, sf001)
    assert set(approx) == {r[0] for r in exact}
    for state, n, _ in exact:
        assert abs(approx[state] - n) <= 0.15 * n, (state, approx[state], n)


def test_municipio_state_changes(spark, sf001):
    assert_same_rows(registry.municipio_state_changes(spark, sf001), registry.MUNICIPIO_STATE_CHANGES_SQL, sf001)


def test_ids_in_several_states(spark, sf001):
    assert_same_rows(registry.ids_in_several_states(spark, sf001), registry.IDS_IN_SEVERAL_STATES_SQL, sf001)


def test_late_file_impact_on_gold(spark, sf001):
    assert_same_rows(registry.late_file_impact_on_gold(spark, sf001), registry.LATE_FILE_IMPACT_ON_GOLD_SQL, sf001, ordered=True)


def test_registry_changes_between_dates(spark, sf001):
    assert_same_rows(registry.registry_changes_between_dates(spark, sf001),
                     registry.REGISTRY_CHANGES_BETWEEN_DATES_SQL, sf001)

"""Hot-key splitting gives the same neighbours and suffix minima as one window per key."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.jobs import cdc, registry
from strata.operators import cdc as cdc_ops
from strata.operators import registry as registry_ops
from strata.operators.sequence import with_next, with_previous
from strata.sources.landed import municipio_changes
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("split_rows", [3, 40])
def test_name_changes_with_split_hot_keys(spark, sf001, split_rows):
    rows = registry.traced_silver(spark, sf001)
    assert_same_rows(registry_ops.name_changes(rows, split_rows), registry.MUNICIPIO_NAME_CHANGES_SQL, sf001)


@pytest.mark.parametrize("split_rows", [2, 25])
def test_scd2_with_split_hot_keys(spark, sf001, split_rows):
    changes = municipio_changes(spark, sf001)
    assert_same_rows(cdc_ops.scd2_history(changes, split_rows), cdc.CDC_SCD2_HISTORY_SQL, sf001)


@pytest.mark.parametrize("split_rows", [2, 25])
def test_out_of_order_with_split_hot_keys(spark, sf001, split_rows):
    changes = municipio_changes(spark, sf001)
    assert_same_rows(cdc_ops.out_of_order(changes, split_rows), cdc.CDC_OUT_OF_ORDER_EVENTS_SQL, sf001)


def test_neighbours_small_rows_with_empty_ranges(spark):
    # One hot key whose values leave empty ranges between clusters, one ordinary key.
    data = [("a", t, f"v{t}") for t in (1, 2, 3, 100, 101, 1000)] + [("b", 5, "w")]
    df = spark.createDataFrame(data, "k STRING, t BIGINT, v STRING")
    prev = {(r.k, r.t): (r.p, r._has_neighbour) for r in with_previous(df, ["k"], ["t"], {"p": "v"}, 2).collect()}
    assert prev[("a", 1)] == (None, False)
    assert prev[("a", 100)] == ("v3", True)
    assert prev[("a", 1000)] == ("v101", True)
    assert prev[("b", 5)] == (None, False)
    nxt = {(r.k, r.t): r.n for r in with_next(df, ["k"], ["t"], {"n": "v"}, 2).collect()}
    assert nxt[("a", 3)] == "v100" and nxt[("a", 101)] == "v1000" and nxt[("a", 1000)] is None


def test_delivery_position_splits_a_hot_id_within_one_day(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.operators.registry import RECENCY, delivery_position
    from strata.operators.sequence import split_hot_keys

    # Made-up deliveries: one id in 40 files of the same business date, landing a minute apart.
    day = dt.date(2024, 5, 1)
    rows = [(7, f"N{i % 3}", day, dt.datetime(2024, 5, 1, 8) + dt.timedelta(minutes=i), i, 1) for i in range(40)]
    df = spark.createDataFrame(rows, "municipio_id INT, municipio_name STRING, delivered_for DATE, landed_at TIMESTAMP, file_id BIGINT, line_no INT")
    by_day, _ = split_hot_keys(df, ["municipio_id"], "delivered_for", 10)
    by_position, _ = split_hot_keys(df, ["municipio_id"], "delivered_for", 10, delivery_position())
    assert by_day.select(F.countDistinct("_range")).first()[0] == 1
    assert by_position.select(F.countDistinct("_range")).first()[0] == 4
    prev = with_previous(df, ["municipio_id"], RECENCY, {"p": "municipio_name"}, 10, delivery_position())
    got = {r.file_id: r.p for r in prev.collect()}
    assert got[0] is None and all(got[i] == f"N{(i - 1) % 3}" for i in range(1, 40))


@pytest.mark.parametrize("split_rows", [3, 40])
def test_state_changes_with_split_hot_keys(spark, sf001, split_rows):
    rows = registry.traced_silver(spark, sf001)
    assert_same_rows(registry_ops.state_changes(rows, split_rows), registry.MUNICIPIO_STATE_CHANGES_SQL, sf001)


def test_delivery_position_splits_one_id_repeated_within_one_file(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from strata.operators.registry import RECENCY, delivery_position
    from strata.operators.sequence import split_hot_keys

    # Made-up delivery: one file repeating the same id on 30 lines, names alternating.
    rows = [(7, f"N{i % 2}", dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 8), 3, i) for i in range(1, 31)]
    df = spark.createDataFrame(rows, "municipio_id INT, municipio_name STRING, delivered_for DATE, landed_at TIMESTAMP, file_id BIGINT, line_no INT")
    ranged, hot = split_hot_keys(df, ["municipio_id"], "delivered_for", 10, delivery_position())
    assert hot and ranged.select(F.countDistinct("_range")).first()[0] == 3
    prev = with_previous(df, ["municipio_id"], RECENCY, {"p": "municipio_name"}, 10, delivery_position())
    got = {r.line_no: r.p for r in prev.collect()}
    assert got[1] is None and all(got[i] == f"N{(i - 1) % 2}" for i in range(2, 31))


RECORD = st.tuples(
    st.integers(-800, 800),                                      # business day offset
    st.integers(-10**7, 10**7) | st.integers(-2**45, 2**45),     # landing, microseconds after day start
    st.integers(0, 50) | st.integers(2**31, 2**35),              # file id, some beyond 32 bits
    st.integers(1, 40),                                          # line number
)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(RECORD, min_size=2, max_size=40, unique=True))
def test_delivery_position_never_decreases_along_the_order(spark, records):
    import datetime as dt

    from strata.operators.registry import delivery_position

    epoch = dt.datetime(2024, 1, 1)
    rows = [
        (dt.date(2024, 1, 1) + dt.timedelta(days=d), epoch + dt.timedelta(days=d, microseconds=us), f, ln)
        for d, us, f, ln in records
    ]
    df = spark.createDataFrame(rows, "delivered_for DATE, landed_at TIMESTAMP, file_id BIGINT, line_no INT")
    got = sorted((tuple(r[:4]), r.p) for r in df.select("*", delivery_position().alias("p")).collect())
    positions = [p for _, p in got]
    assert positions == sorted(positions)


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 2**62)), min_size=2, max_size=40, unique=True))
def test_event_position_never_decreases_along_the_order(spark, events):
    import datetime as dt

    from strata.operators.cdc import event_position

    epoch = dt.datetime(2024, 1, 1)
    rows = [(epoch + dt.timedelta(microseconds=us), seq) for us, seq in events]
    df = spark.createDataFrame(rows, "changed_at TIMESTAMP, change_seq BIGINT")
    got = sorted((tuple(r[:2]), r.p) for r in df.select("*", event_position().alias("p")).collect())
    positions = [p for _, p in got]
    assert positions == sorted(positions) and len(set(positions)) == len(positions)

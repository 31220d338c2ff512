"""Random change events (ties, odd ops, copies, few ids) through the change-feed jobs vs DuckDB."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.jobs import cdc
from strata.operators import cdc as cdc_ops
from strata.sources.landed import municipio_changes
from tests.oracle import assert_same_rows

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up events: a handful of ids, times on a coarse grid so that ties happen.
EVENT = st.tuples(
    st.integers(min_value=1, max_value=4),                          # municipio_id
    st.sampled_from(["I", "U", "D", "u", " d", "X"]),               # op as captured
    st.one_of(st.none(), st.sampled_from(["Vila", " vila ", "", "Ãb"])),
    st.one_of(st.none(), st.sampled_from(["SP", "sp ", "XX", "", "\tRJ"])),
    st.integers(min_value=0, max_value=6),                          # changed_at, hours
    st.integers(min_value=0, max_value=30),                         # capture delay, hours
    st.booleans(),                                                  # delivered twice
)


def write_changes(events) -> str:
    rows = []
    for seq, (mid, op, name, state, changed_h, delay_h, twice) in enumerate(events, start=1):
        changed = BASE + dt.timedelta(hours=changed_h)
        row = (seq, op, mid, name, state, None, changed, changed + dt.timedelta(hours=delay_h, seconds=1))
        rows.extend([row, row] if twice else [row])
    cols = list(zip(*rows))
    table = pa.table(
        {
            "change_seq": pa.array(cols[0], pa.int64()),
            "op": pa.array(cols[1], pa.string()),
            "municipio_id": pa.array(cols[2], pa.int64()),
            "municipio_name": pa.array(cols[3], pa.string()),
            "state": pa.array(cols[4], pa.string()),
            "population": pa.array(cols[5], pa.int64()),
            "changed_at": pa.array(cols[6], pa.timestamp("us", tz="UTC")),
            "captured_at": pa.array(cols[7], pa.timestamp("us", tz="UTC")),
        }
    )
    folder = tempfile.mkdtemp(prefix="strata-changes-")
    pq.write_table(table, os.path.join(folder, "municipio_changes.parquet"))
    pq.write_table(pa.table({"file_id": pa.array([], pa.int64())}), os.path.join(folder, "landing_files.parquet"))
    pq.write_table(pa.table({"line_id": pa.array([], pa.int64())}), os.path.join(folder, "municipio_lines.parquet"))
    return folder


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(EVENT, min_size=1, max_size=25))
def test_random_change_events(spark, events):
    folder = write_changes(events)
    changes = municipio_changes(spark, folder)
    assert_same_rows(cdc.cdc_current_state(spark, folder), cdc.CDC_CURRENT_STATE_SQL, folder)
    assert_same_rows(cdc.cdc_deleted_municipios(spark, folder), cdc.CDC_DELETED_MUNICIPIOS_SQL, folder)
    assert_same_rows(cdc_ops.scd2_history(changes, 3), cdc.CDC_SCD2_HISTORY_SQL, folder)
    assert_same_rows(cdc_ops.out_of_order(changes, 3), cdc.CDC_OUT_OF_ORDER_EVENTS_SQL, folder)
    assert_same_rows(cdc_ops.invalid_events(changes), cdc.CDC_INVALID_EVENTS_SQL, folder)
    assert_same_rows(cdc.cdc_top_changed_municipios(spark, folder), cdc.CDC_TOP_CHANGED_MUNICIPIOS_SQL, folder, ordered=True)

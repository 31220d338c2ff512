"""Random deliveries (few ids, ties in date and landing time) through the registry jobs vs DuckDB."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.jobs import registry
from strata.operators import registry as registry_ops
from tests.oracle import assert_same_rows

DAY = dt.date(2024, 3, 1)
LANDED = dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc)

# Made-up deliveries: (business day offset, landing hour offset) per file, and its lines.
FILE = st.tuples(st.integers(0, 2), st.integers(0, 3))
LINE = st.tuples(
    st.integers(0, 4),                                   # file index
    st.sampled_from(["1001", "1002", " 1003 ", "x9", ""]),
    st.sampled_from(["Vila", "vila", "Mar", " Vila ", ""]),
    st.sampled_from(["SP", "rj", "", "XX"]),
)


def write_tables(files, lines) -> str:
    folder = tempfile.mkdtemp(prefix="strata-registry-")
    n_files = len(files)
    f_ids = list(range(1, n_files + 1))
    pq.write_table(pa.table({
        "file_id": pa.array(f_ids, pa.int64()),
        "file_name": pa.array([f"f{i}.csv" for i in f_ids]),
        "delivered_for": pa.array([DAY + dt.timedelta(days=d) for d, _ in files], pa.date32()),
        "landed_at": pa.array([LANDED + dt.timedelta(days=d, hours=h) for d, h in files], pa.timestamp("us", tz="UTC")),
    }), os.path.join(folder, "landing_files.parquet"))
    rows, per_file = [], {}
    for i, (f, mid, name, state) in enumerate(lines, start=1):
        file_id = f % n_files + 1
        per_file[file_id] = per_file.get(file_id, 0) + 1
        rows.append((i, file_id, per_file[file_id], f"{mid};{name};{state}"))
    cols = list(zip(*rows))
    pq.write_table(pa.table({
        "line_id": pa.array(cols[0], pa.int64()),
        "file_id": pa.array(cols[1], pa.int64()),
        "line_no": pa.array(cols[2], pa.int32()),
        "line": pa.array(cols[3], pa.string()),
    }), os.path.join(folder, "municipio_lines.parquet"))
    pq.write_table(pa.table({"change_seq": pa.array([], pa.int64())}), os.path.join(folder, "municipio_changes.parquet"))
    return folder


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(FILE, min_size=1, max_size=5), st.lists(LINE, min_size=1, max_size=40))
def test_random_deliveries(spark, files, lines):
    folder = write_tables(files, lines)
    traced = registry.traced_silver(spark, folder)
    assert_same_rows(registry.current_registry(spark, folder), registry.CURRENT_REGISTRY_SQL, folder)
    assert_same_rows(registry_ops.name_changes(traced, 2), registry.MUNICIPIO_NAME_CHANGES_SQL, folder)
    assert_same_rows(registry_ops.state_changes(traced, 2), registry.MUNICIPIO_STATE_CHANGES_SQL, folder)
    assert_same_rows(registry.registry_snapshot_as_of(spark, folder, as_of=DAY + dt.timedelta(days=1)),
                     registry.REGISTRY_SNAPSHOT_AS_OF_SQL.replace("2024-06-30", "2024-03-02"), folder)
    assert_same_rows(registry.deliveries_by_state_and_date(spark, folder), registry.DELIVERIES_BY_STATE_AND_DATE_SQL, folder)

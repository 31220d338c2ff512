"""Random delimited lines through bronze and silver agree with the DuckDB statements."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.jobs import files
from strata.plans.layers import bronze, silver
from tests.oracle import assert_same_rows

# Made-up line material: separators, quotes, padding, tabs, signs, accents, damaged text.
ALPHABET = ';;"  \t0123456789.+-xSPrjãÃ�'
LINES = st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=24), min_size=1, max_size=40)


def write_tables(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="strata-random-")
    table = pa.table(
        {
            "line_id": pa.array(range(1, len(lines) + 1), pa.int64()),
            "file_id": pa.array([1 + i % 3 for i in range(len(lines))], pa.int64()),
            "line_no": pa.array(range(1, len(lines) + 1), pa.int32()),
            "line": pa.array(lines, pa.string()),
        }
    )
    pq.write_table(table, os.path.join(folder, "municipio_lines.parquet"))
    # The statements register every landed table as a view; the change feed exists, empty.
    files = pa.table(
        {
            "file_id": pa.array([1, 2, 3, 4], pa.int64()),
            "file_name": pa.array(["a.csv", "b.csv", "c.csv", "empty.csv"]),
        }
    )
    pq.write_table(files, os.path.join(folder, "landing_files.parquet"))
    pq.write_table(pa.table({"change_seq": pa.array([], pa.int64())}), os.path.join(folder, "municipio_changes.parquet"))
    return folder


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES)
def test_random_lines_audits(spark, lines):
    folder = write_tables(lines)
    assert_same_rows(files.quality_profile_by_file(spark, folder), files.QUALITY_PROFILE_BY_FILE_SQL, folder)
    assert_same_rows(files.id_cast_audit(spark, folder), files.ID_CAST_AUDIT_SQL, folder)
    assert_same_rows(files.header_line_detection(spark, folder), files.HEADER_LINE_DETECTION_SQL, folder)
    assert_same_rows(files.schema_layout_by_file(spark, folder), files.SCHEMA_LAYOUT_BY_FILE_SQL, folder)
    assert_same_rows(files.duplicate_records_by_file(spark, folder), files.DUPLICATE_RECORDS_BY_FILE_SQL, folder)

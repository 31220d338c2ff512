from strata.jobs import files
from tests.oracle import assert_same_rows


def test_header_line_detection(spark, sf001):
    assert_same_rows(files.header_line_detection(spark, sf001), files.HEADER_LINE_DETECTION_SQL, sf001)


def test_schema_layout_by_file(spark, sf001):
    assert_same_rows(files.schema_layout_by_file(spark, sf001), files.SCHEMA_LAYOUT_BY_FILE_SQL, sf001)


def test_manifest_reconciliation(spark, sf001):
    assert_same_rows(files.manifest_reconciliation(spark, sf001), files.MANIFEST_RECONCILIATION_SQL, sf001)


def test_redelivered_files(spark, sf001):
    assert_same_rows(files.redelivered_files(spark, sf001), files.REDELIVERED_FILES_SQL, sf001)


def test_late_landed_files(spark, sf001):
    assert_same_rows(files.late_landed_files(spark, sf001), files.LATE_LANDED_FILES_SQL, sf001)


def test_quality_profile_by_file(spark, sf001):
    assert_same_rows(files.quality_profile_by_file(spark, sf001), files.QUALITY_PROFILE_BY_FILE_SQL, sf001)


def test_id_cast_audit(spark, sf001):
    assert_same_rows(files.id_cast_audit(spark, sf001), files.ID_CAST_AUDIT_SQL, sf001)


def test_duplicate_records_by_file(spark, sf001):
    assert_same_rows(files.duplicate_records_by_file(spark, sf001), files.DUPLICATE_RECORDS_BY_FILE_SQL, sf001)


def test_unknown_state_values(spark, sf001):
    assert_same_rows(files.unknown_state_values(spark, sf001), files.UNKNOWN_STATE_VALUES_SQL, sf001, ordered=True)


def test_quarantine_invalid_records(spark, sf001):
    assert_same_rows(files.quarantine_invalid_records(spark, sf001), files.QUARANTINE_INVALID_RECORDS_SQL, sf001)


def test_sender_quality_scorecard(spark, sf001):
    assert_same_rows(files.sender_quality_scorecard(spark, sf001), files.SENDER_QUALITY_SCORECARD_SQL, sf001, ordered=True)

"""Manifest and change-feed rules on small made-up rows, odd cases included."""

import datetime as dt

from strata.operators import cdc, manifest

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)

FILES_SCHEMA = "file_id BIGINT, file_name STRING, sender STRING, delivered_for DATE, landed_at TIMESTAMP, declared_lines INT"
LINES_SCHEMA = "line_id BIGINT, file_id BIGINT, line_no INT, line STRING"
CHANGES_SCHEMA = (
    "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, "
    "population BIGINT, changed_at TIMESTAMP, captured_at TIMESTAMP"
)


def at(hours=0, seconds=0, micros=0):
    return T0 + dt.timedelta(hours=hours, seconds=seconds, microseconds=micros)


def test_redelivery_identity(spark):
    d = dt.date(2024, 3, 1)
    files = spark.createDataFrame([
        (1, "a.csv", "s", d, at(1), 2), (2, "a.csv", "s", d, at(5), 2),     # same lines, other line ids
        (3, "b.csv", "s", d, at(1), 0), (4, "b.csv", "s", d, at(2), 0),     # neither has lines
        (5, "c.csv", "s", d, at(1), 1), (6, "c.csv", "s", d, at(2), 0),     # second is empty
        (7, "e.csv", "s", d, at(3), 1), (8, "e.csv", "s", d, at(3), 1),     # same landing time
        (9, "E.csv", "s", d, at(3), 1),                                     # other case: other name
    ], FILES_SCHEMA)
    lines = spark.createDataFrame([
        (10, 1, 1, "1;A;SP"), (11, 1, 2, ""), (20, 2, 2, ""), (21, 2, 1, "1;A;SP"),
        (50, 5, 1, "5;C;RJ"),
        (70, 7, 1, "7;E;MG"), (80, 8, 1, "7;E;mg"), (90, 9, 1, "x"),
    ], LINES_SCHEMA)
    got = {r.file_name: (r.deliveries, r.first_file_id, r.identical) for r in manifest.redelivered(files, lines).collect()}
    assert got == {"a.csv": (2, 1, True), "b.csv": (2, 3, True), "c.csv": (2, 5, False), "e.csv": (2, 7, False)}


def test_late_files_boundary(spark):
    d = dt.date(2024, 3, 1)
    files = spark.createDataFrame([
        (1, "on_time", "s", d, at(48), 1),                 # exactly 48 hours: not late
        (2, "late", "s", d, at(48, micros=1), 1),          # one microsecond more: late
        (3, "later_date", "s", dt.date(2024, 3, 2), at(10), 1),
    ], FILES_SCHEMA)
    rows = {r.file_name: r for r in manifest.late_files(files).collect()}
    assert set(rows) == {"late"}
    assert abs(rows["late"].delay_hours - 48.0) < 1e-6
    assert rows["late"].landed_after_later_date is True


def test_winners_ties_ops_and_late_deletes(spark):
    changes = spark.createDataFrame([
        (1, "i", 100, " vila ", "sp", 10, at(0), at(1)),
        (2, "U", 100, "Vila Nova", "SP", 11, at(5), at(6)),
        (3, "U", 100, "Vila Velha", "SP", 12, at(5), at(7)),     # same changed_at: larger seq wins
        (3, "U", 100, "Vila Velha", "SP", 12, at(5), at(7)),     # redelivered copy
        (4, "X", 100, "Ignored", "SP", 0, at(9), at(9)),         # unknown op
        (5, " d", 200, None, None, None, at(8), at(9)),          # padded lower-case delete
        (6, "I", 200, "Late", "RJ", 1, at(1), at(30)),           # older insert captured late
        (7, "u", 300, None, "\tmg", None, at(2), at(3)),         # tab kept in the state
    ], CHANGES_SCHEMA)
    state = {r.municipio_id: r for r in cdc.current_state(changes).collect()}
    assert set(state) == {100, 300}
    assert (state[100].municipio_name, state[100].change_seq, state[100].population) == ("VILA VELHA", 3, 12)
    assert state[300].municipio_name is None and state[300].state == "\tMG"
    deleted = {r.municipio_id: r for r in cdc.deleted(changes).collect()}
    assert set(deleted) == {200} and deleted[200].previous_name == "LATE" and deleted[200].change_seq == 5
    invalid = {r.change_seq: r.reason for r in cdc.invalid_events(changes).collect()}
    assert invalid == {4: "unknown_op", 7: "missing_name"}


def test_history_versions_close_on_any_valid_event(spark):
    changes = spark.createDataFrame([
        (1, "I", 1, "a", "SP", None, at(0), at(0)),
        (2, "U", 1, "b", "SP", None, at(2), at(3)),
        (3, "D", 1, None, None, None, at(2), at(4)),             # same instant as seq 2, later seq
        (4, "I", 1, "c", "RJ", None, at(7), at(8)),
        (5, "Q", 1, "z", "RJ", None, at(8), at(8)),              # unknown op: ignored
    ], CHANGES_SCHEMA)
    rows = {r.change_seq: (r.valid_from, r.valid_to, r.is_current) for r in cdc.scd2_history(changes).collect()}
    assert rows == {1: (at(0), at(2), False), 2: (at(2), at(2), False), 4: (at(7), None, True)}


def test_merge_into_registry_rules(spark):
    registry = spark.createDataFrame([(1, "A", "SP"), (2, "B", "RJ"), (3, "C", "MG")], "municipio_id INT, municipio_name STRING, state STRING")
    changes = spark.createDataFrame([
        (1, "D", 1, None, None, None, at(1), at(1)),
        (2, "U", 2, " b2 ", "xx", None, at(1), at(1)),
        (3, "I", 4, "d", "ba", None, at(1), at(1)),
        (4, "D", 5, None, None, None, at(1), at(1)),             # delete of an id never seen
    ], CHANGES_SCHEMA)
    merged = {r.municipio_id: (r.municipio_name, r.state, r.region, r.source) for r in cdc.merge_into_registry(registry, changes).collect()}
    assert merged == {
        2: ("B2", "XX", "UNKNOWN", "changes"),
        3: ("C", "MG", "SUDESTE", "files"),
        4: ("D", "BA", "NORDESTE", "changes"),
    }
    again = {r.municipio_id: tuple(r)[1:] for r in cdc.merge_into_registry(
        cdc.merge_into_registry(registry, changes).select("municipio_id", "municipio_name", "state"), changes).collect()}
    assert {k: v[:3] for k, v in again.items()} == {k: v[:3] for k, v in merged.items()}


def test_out_of_order_needs_strictly_later_change(spark):
    changes = spark.createDataFrame([
        (1, "U", 1, "a", "SP", None, at(0), at(10)),             # captured after seq 2 although changed before
        (2, "U", 1, "b", "SP", None, at(1), at(2)),
        (3, "U", 1, "c", "SP", None, at(1), at(9)),              # same changed_at as seq 2: not later
        (4, "U", 2, "d", "SP", None, at(0), at(1)),
    ], CHANGES_SCHEMA)
    rows = {r.change_seq: r.capture_delay_seconds for r in cdc.out_of_order(changes).collect()}
    assert rows == {1: 36000}


def test_daily_counts_drop_events_captured_too_late(spark, tmp_path):
    from strata.plans.layers import LayerTables
    from strata.sources.catalog import read_table
    from strata.streaming import changes as change_streams

    day = dt.datetime(2024, 3, 1)
    rows = [
        (1, "U", 1, "a", "SP", None, day + dt.timedelta(hours=3), day + dt.timedelta(hours=4)),
        (2, "u", 2, "b", "SP", None, day + dt.timedelta(hours=5), day + dt.timedelta(hours=48)),       # at the limit
        (3, "U", 3, "c", "SP", None, day + dt.timedelta(hours=6), day + dt.timedelta(hours=48, seconds=1)),  # too late
        (4, "D", 4, None, None, None, day + dt.timedelta(hours=30), day + dt.timedelta(hours=31)),
        (4, "D", 4, None, None, None, day + dt.timedelta(hours=30), day + dt.timedelta(hours=31)),     # redelivered
        (5, "X", 5, "e", "SP", None, day + dt.timedelta(hours=30), day + dt.timedelta(hours=30)),
    ]
    folder = tmp_path / "changes"
    spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1).write.parquet(str(folder / "part1"))
    table = LayerTables.fresh().gold.replace(".municipios_by_state", ".changes_per_day")
    events = change_streams.read_changes_stream(spark, str(folder) + "/*")
    change_streams.start_daily_counts(events, table, str(tmp_path / "checkpoint")).awaitTermination()
    got = {(r.window_start, r.op): r.events for r in read_table(spark, table).collect()}
    assert got == {
        (day, "U"): 2,
        (day + dt.timedelta(days=1), "D"): 1,
        (day + dt.timedelta(days=1), "X"): 1,
    }


def test_snapshot_changes_between_two_registries(spark):
    from strata.operators.registry import snapshot_changes

    schema = "municipio_id INT, municipio_name STRING, state STRING"
    before = spark.createDataFrame([(1, "A", "SP"), (2, "B", "RJ"), (3, "C", None), (4, "D", "MG")], schema)
    after = spark.createDataFrame([(1, "A", "SP"), (2, "B2", "RJ"), (3, "C", "BA"), (5, "E", "PR")], schema)
    got = {r.municipio_id: r.change for r in snapshot_changes(before, after).collect()}
    assert got == {2: "renamed", 3: "moved", 4: "removed", 5: "added"}

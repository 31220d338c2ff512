"""What was known when about municipality versions, against brute force and rows written by hand.

Change events written here are made up for the tests.
"""

import datetime as dt
import random

import pytest

from strata.jobs import cdc
from strata.operators.bitemporal import bitemporal_history
from strata.operators.cdc import scd2_history
from tests.oracle import assert_same_rows

EVENTS = "change_seq BIGINT, op STRING, municipio_id BIGINT, municipio_name STRING, state STRING, population BIGINT, changed_at TIMESTAMP, captured_at TIMESTAMP"


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_history_matches_its_statement(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    assert_same_rows(cdc.cdc_bitemporal_history(spark, source_dir), cdc.CDC_BITEMPORAL_HISTORY_SQL, source_dir)


def test_a_late_event_ends_its_predecessor_earlier(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    events = [(1, "I", 7, "Alfa", "SP", None, day(1), day(1)), (2, "u", 7, "Alfa", "SP", 5, day(9), day(9)),
              (3, "U", 7, "Beta", "SP", 5, day(4), day(12)), (4, "D", 7, None, None, None, day(9), day(20)), (4, "D", 7, None, None, None, day(9), day(20))]
    found = sorted((r.change_seq, r.known_from.day, r.known_to and r.known_to.day, r.valid_to and r.valid_to.day)
                   for r in bitemporal_history(spark.createDataFrame(events, EVENTS)).collect())
    assert found == [(1, 1, 9, None), (1, 9, 12, 9), (1, 12, None, 4), (2, 9, 20, None), (2, 20, None, 9), (3, 12, None, 9)]


@pytest.mark.parametrize("split_rows", [5, 1_000])
def test_past_knowledge_is_the_history_of_events_captured_by_then(spark, split_rows):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    hour = lambda: start + dt.timedelta(hours=rng.randrange(40))
    rows = [(seq, rng.choice("IUUD"), rng.choice([1, 1, 1, 2, 3]), f"N{seq}", "SP", seq, hour(), hour()) for seq in range(120)]
    changes = spark.createDataFrame(rows, EVENTS)
    found = bitemporal_history(changes, split_rows).collect()
    for moment in (start + dt.timedelta(hours=h) for h in (3, 20, 39)):
        known = {(r.change_seq, r.valid_to) for r in found if r.known_from <= moment and (r.known_to is None or r.known_to > moment)}
        history = scd2_history(changes.where(f"captured_at <= timestamp'{moment}'"))
        assert known == {(r.change_seq, r.valid_to) for r in history.collect()}

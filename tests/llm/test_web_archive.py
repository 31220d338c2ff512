"""Derived WARC records of made-up responses."""

import time

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.recurrent_lm import JOINED_TASKS, _average
from strata.llm.web_archive import derive_records, visible_text

SOURCE = "record_id STRING, target_uri STRING, date STRING, block STRING, stated STRING, record STRING"


def test_stated_digests_are_kept(spark):
    rows = [("<urn:1>", "http://a.org/", None, "<p>x</p>", "sha256:ABC", "r"), ("<urn:2>", "http://a.org/", None, "<p>x</p>", None, "r")]
    found = derive_records(spark.createDataFrame(rows, SOURCE), digest_col="stated").collect()
    assert [r.payload_digest for r in found[:2]] == ["sha256:ABC"] * 2 and found[2].payload_digest.startswith("sha1:")
    assert all(f"WARC-Source-Payload-Digest: {r.payload_digest}\r\n" in r.record and f"WARC-Refers-To: {r.source_id}\r\n" in r.record for r in found)


def test_different_responses_have_different_ids_and_headers_stay_single_lines(spark):
    rows = [(None, "http://a.org/1", None, "x", None, None), (None, "http://a.org/2\r\nX-Evil: 1\r\n\r\n", None, "x", None, None)]
    found = derive_records(spark.createDataFrame(rows, SOURCE)).collect()
    assert len({r.record_id for r in found}) == 4
    heads = [r.record.split("\r\n\r\n")[0].split("\r\n") for r in found]
    assert {len(head) for head in heads} == {len(heads[0])} and not any(line.startswith("X-Evil") for head in heads for line in head)


def test_repeated_rows_and_an_empty_table(spark):
    row = ("<urn:1>", "http://a.org/", "2024-01-01", "x", None, None)
    found = derive_records(spark.createDataFrame([row, row], SOURCE)).collect()
    assert len(found) == 4 and len(set(r.record_id for r in found)) == 2
    assert derive_records(spark.createDataFrame([], SOURCE)).count() == 0


@pytest.mark.parametrize("part", ["<!--", "<script>", "<title>", "<p ", "<a ", "<html ", "<a href", "<"])
def test_time_grows_with_the_page_only(spark, part):
    start = time.time()
    derive_records(spark.createDataFrame([("<urn:1>", "http://a.org/", None, part * 100_000, None, None)], SOURCE)).collect()
    assert time.time() - start < 20


def test_what_is_not_closed_ends_with_the_page():
    assert visible_text("<p>a</p><!-- b <p>c</p>") == "a" and visible_text("a <b>c</b> < d <script>e") == "a c < d"


def test_weights_averaged_in_steps_are_those_averaged_at_once():
    rng = np.random.default_rng(1)
    tokens, weights = rng.integers(1, 9, 3 * JOINED_TASKS), rng.random((3 * JOINED_TASKS, 5)).astype(np.float32)
    rows = pa.table({"piece": [0] * len(tokens), "task": range(len(tokens)), "tokens": tokens, "weights": [w.tobytes() for w in weights]})
    steps = pa.concat_tables(_average(rows.slice(k, JOINED_TASKS)) for k in range(0, len(tokens), JOINED_TASKS))
    last = _average(steps)
    assert steps["task"].to_pylist() == [0, 1, 2] and last["tokens"].to_pylist() == [tokens.sum()]
    assert np.frombuffer(last["weights"][0].as_py(), np.float32) == pytest.approx((weights * tokens[:, None]).sum(0) / tokens.sum(), abs=1e-5)

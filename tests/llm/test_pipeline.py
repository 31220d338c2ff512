"""Every stage of the corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as stages

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
PLAIN = [f"calm{i}" for i in range(12)]
RUDE = [f"vile{i}" for i in range(6)]


def text(rng, n, rude=0.0):
    return " ".join(rng.choice(RUDE if rng.random() < rude else PLAIN) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCS)


@pytest.fixture
def source(spark, tmp_path):
    """A folder whose labels call even ids below 200 bad and toxic, and whose one test item is ``item``."""
    labels = [(i, i % 2, 1 - i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    item = " ".join(f"item{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("stage", [stages.keep_quality, stages.drop_toxic])
def test_learned_stages_drop_what_the_labels_call_bad(spark, source, stage):
    rng = random.Random(1)
    rows = [(i, text(rng, 60, 0.5 * (1 - i % 2)), "s") for i in range(300)]
    rows += [(None, text(rng, 60, 0.5), "bad"), (None, text(rng, 60), "good")]
    docs = documents(spark, rows)
    kept = stage(spark, docs, source)
    assert kept.schema == docs.schema
    found = {(r.doc_id, r.source) for r in kept.collect()}
    assert (None, "good") in found and (None, "bad") not in found
    new = {i for i, _ in found if i is not None and i >= 200}
    assert len([i for i in new if i % 2]) >= 48 and len([i for i in new if i % 2 == 0]) <= 2


def test_one_document_of_each_group_stays(spark, source):
    rng = random.Random(2)
    a, b, c = (text(rng, 80) for _ in range(3))
    rows = [(4, a, "s"), (2, a + " end", "s"), (7, b, "s"), (7, b, "s"), (None, c, "s"), (None, c, "s"), (8, None, "s"), (9, "", "s")]
    kept = stages.keep_one_of_similar(spark, documents(spark, rows), source).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted([("2", a + " end"), ("7", b), ("None", c), ("8", ""), ("9", "")])


def test_documents_with_test_items_go(spark, source):
    rng = random.Random(3)
    leak = " ".join(f"item{i}" for i in range(30))
    rows = [(1, text(rng, 40) + " " + leak, "s"), (2, text(rng, 40), "s"), (None, leak, "s"), (None, text(rng, 9), "s"), (3, None, "s")]
    kept = stages.drop_leaked(spark, documents(spark, rows), source).collect()
    assert sorted((str(r.doc_id), r.text or "") for r in kept) == sorted((str(rows[i][0]), rows[i][1] or "") for i in (1, 3, 4))


def test_the_mix_comes_near_its_targets(spark, source):
    rng = random.Random(4)
    rows = [(i, text(rng, 10), "ab"[i % 2]) for i in range(400)] + [(None, text(rng, 10), "a"), (None, text(rng, 10), "b")]
    mixed = stages.mix(spark, documents(spark, rows), source).collect()
    words = {s: sum(10 * r.repeats for r in mixed if r.source == s) for s in "ab"}
    assert len({(r.doc_id, r.text) for r in mixed}) == len(mixed)
    assert abs(words["a"] / 4020 - 5 / 7) < 0.02 and abs(words["b"] / 4020 - 2 / 7) < 0.02

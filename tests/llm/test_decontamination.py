"""Test items that share an opening, and edited copies. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from strata.llm.decontamination import LEAST_SCORE, _align, _marks, benchmark_matches, candidates, item_blocks, rare_seeds, required_scores
from strata.llm.words import PUNCTUATION, word_hashes

COMMON = [f"c{i}" for i in range(40)]


def prose(rng, n):
    return [rng.choice(COMMON) if rng.random() < 0.5 else f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, words, rate):
    return [w if rng.random() >= rate else f"x{rng.randrange(10**6)}" for w in words]


def frames(spark, docs, items):
    return (spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id BIGINT, text STRING"),
            spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id BIGINT, text STRING"))


def test_an_opening_that_items_share_leads_to_the_right_item_with_few_alignments(spark):
    rng = random.Random(7)
    opening = [f"o{i}" for i in range(10)]
    items = [opening + prose(rng, 25) for _ in range(300)]
    docs = [prose(rng, 60) + edited(rng, items[i], 0.2) + prose(rng, 60) for i in range(30)]
    docs += [prose(rng, 40) + opening + prose(rng, 60) for _ in range(30)]
    texts, benchmark = frames(spark, docs, items)
    index = rare_seeds(texts, next(item_blocks(benchmark, "item_id", "text")), "text")
    encoded = [" ".join(d).encode() for d in docs]
    words, bounds = word_hashes(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)]), PUNCTUATION)
    marks = _marks(index.seeds), _marks(index.rarer.pairs)
    results = []
    for lookups in (0, 10**9):
        doc, item, start = candidates(index, marks, words, bounds, lookups)
        scores, _ = _align(index, words, doc, item, start, bounds)
        lengths = np.diff(index.block.bounds)[item]
        good = scores * lengths >= required_scores(lengths, LEAST_SCORE)
        results.append((len(doc), {(d, index.block.ids[i]) for d, i in zip(doc[good].tolist(), item[good].tolist())}))
    (every, plain), (few, narrowed) = results
    assert narrowed == plain == {(i, i) for i in range(30)}
    assert few < every / 10


@pytest.mark.parametrize("rate, least", [(0.0, 1.0), (0.1, 0.98), (0.2, 0.95), (0.3, 0.9)])
def test_most_edited_copies_are_found(spark, rate, least):
    rng = random.Random(9)
    items = [prose(rng, rng.randint(15, 59)) for _ in range(600)]
    docs = [prose(rng, 50) + edited(rng, item, rate) + prose(rng, 50) for item in items]
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(*frames(spark, docs, items)).collect()}
    assert len(found) >= least * len(items) and all(a == b for a, b in found)

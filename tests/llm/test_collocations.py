"""Phrases against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import collocations
from strata.llm.collocations import mine_collocations, score_phrases, sort_suffixes


def expected(rows, least, longest, limit):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 50 * count[p[i:j]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return found


def odd_rows(seed):
    rng = random.Random(seed)
    words = [*"abcdefgh", "É", "Ab", "ab", " x", " "]
    rows = [(None, "en"), ("", None), (" .,\t\n", "en"), ("one", "xx"), ("a b " * 400 + ".", "de")]
    for _ in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"]) for _ in range(rng.randint(1, 60)))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[-3:]


@pytest.mark.parametrize("least, longest, limit, hot", [(3, 3, 2000, 10_000), (10, 3, 15, 50), (3, 3, 2000, 20), (4, 4, 100, 40), (2, 2, 50, 20)])
def test_phrases_equal_plain_counts(spark, monkeypatch, least, longest, limit, hot):
    monkeypatch.setattr(collocations, "HOT_WORDS", hot)
    monkeypatch.setattr(collocations, "TASK_WORDS", 300)
    rows = odd_rows(least + hot)
    docs = spark.createDataFrame([(*row, 1, "n") for row in rows], "text STRING, lang STRING, count INT, word STRING")
    found = mine_collocations(docs, least, longest, limit).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, least, longest, limit)


def test_words_of_a_long_text_are_followed_across_slices():
    words = collocations.pa.array([f"w{i % 7}" for i in range(40_000)])
    pieces = np.arange(40_000) // 1000
    every = np.full(collocations.BITS // 8, 255, np.uint8)
    count = Counter()
    for *texts, _, numbers in collocations.slice_suffixes(words, pieces, every, collocations.pa.array([], collocations.pa.string()), 4):
        for *phrase, n in zip(*(t.to_pylist() for t in texts), numbers.to_pylist()):
            count[tuple(w for w in phrase if w)] += n
    plain = Counter(tuple(f"w{j % 7}" for j in range(i, min(i + 4, (i // 1000 + 1) * 1000))) for i in range(40_000))
    assert count == Counter({p: n for p, n in plain.items() if len(p) > 1})


def test_suffix_sort_finds_every_frequent_prefix():
    rng = np.random.default_rng(2)
    keys, counts = rng.integers(1, 5, (3, 500)), rng.integers(1, 4, 500)
    keys[2, keys[1] == 1] = 0
    at, depth, totals = sort_suffixes(keys, counts, 30, np.zeros(500, bool), 2)
    found = {tuple(keys[: d + 1, i]): n for i, d, n in zip(at, depth, totals)}
    plain = Counter()
    for suffix, n in zip(keys.T.tolist(), counts.tolist()):
        for d in range(3):
            if suffix[d]:
                plain[tuple(suffix[: d + 1])] += n
    assert len(found) == len(at) and found == {p: n for p, n in plain.items() if n >= 30}


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_001, 3_000_000_000_007, 9_000_000_000_011
    phrases = spark.createDataFrame([("en", "x y", 2, a)], "lang STRING, phrase STRING, words INT, count BIGINT")
    counts = spark.createDataFrame([("en", "x", left), ("en", "y", right)], "lang STRING, phrase STRING, count BIGINT")
    row = score_phrases(phrases, counts).first()
    assert (row.l, row.r, row.score) == (left, right, 1_000_000 * a * a // (left * right))


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "text STRING, lang STRING")).count() == 0

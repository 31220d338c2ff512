"""The text operators against brute force, and on nulls, empty texts, repeated rows, ties and empty tables.

All texts are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import similarity_join
from strata.llm.decontamination import benchmark_matches
from strata.llm.language import fit_languages, identify_languages, suffix_automaton
from strata.llm.mixing import mix_sources, quotas, route
from strata.llm.recurrent_lm import build_vocabulary, initial_weights, score_documents, token_counts, train
from strata.llm.resampling import log_importance, resample
from strata.llm.similarity_join import near_duplicate_components
from strata.llm.toxicity import fit_toxicity, score_toxicity
from strata.llm.url_rules import HostRule, apply_rules, filter_urls, mine_rules, url_parts, url_tokens
from strata.llm.web_archive import derive_records, split_response, visible_text
from strata.llm.winnowing import edit_robustness, winnow

DOCS = "doc_id BIGINT, text STRING, lang STRING, source STRING, node STRING, label STRING"
LABELS = "doc_id BIGINT, quality INT, toxic INT"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(n))


def odd_rows():
    """Documents with every kind of odd row, and columns named like the operators' own."""
    rng = random.Random(5)
    long_text = words(rng, 30_000)
    texts = [None, "", " \t\n", "one", "É x", long_text, long_text, *(words(rng, 40) for _ in range(12))]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "n", "l") for i, t in enumerate(texts)]
    return rows + [rows[8], (None, words(rng, 12), None, None, None, None)]


def run_all(spark, docs, labels, benchmark):
    return {
        "fingerprints": edit_robustness(docs),
        "toxicity": score_toxicity(docs, fit_toxicity(docs, labels)),
        "language": identify_languages(docs, fit_languages(docs)),
        "quality": resample(log_importance(docs, labels)),
        "mix": mix_sources(docs),
        "model": score_documents(docs),
        "components": near_duplicate_components(docs),
    }, benchmark_matches(docs, benchmark)


def test_every_operator_gives_each_odd_row_one_result(spark):
    rows = odd_rows()
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(7, 1, 1), (8, 0, 0), (8, 0, 0), (9, 1, None), (None, 1, 1), (10, None, 0)], LABELS)
    benchmark = spark.createDataFrame([(1, None), (None, "x y z"), (2, "a b"), (3, rows[9][1]), (3, rows[9][1])], "item_id BIGINT, text STRING")
    results, leaks = run_all(spark, docs, labels, benchmark)
    for name, result in results.items():
        ids = sorted((r.doc_id for r in result.select("doc_id").collect()), key=str)
        assert ids == sorted((r[0] for r in rows), key=str), name
    assert [(r.doc_id, r.item_id, r.score) for r in leaks.collect()] == [(9, 3, 1.0)]


def test_every_operator_takes_empty_tables(spark):
    docs, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    results, leaks = run_all(spark, docs, labels, spark.createDataFrame([], "item_id BIGINT, text STRING"))
    assert all(r.count() == 0 for r in [*results.values(), leaks])


def expected_components(texts):
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)})
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return {i: (len(s), low[i]) for i, s in enumerate(sets)}


def found_components(spark, texts):
    found = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [words(rng, rng.randint(3, 60)) for _ in range(15)]
    for text in texts[:10]:
        for rate in (0.0, 0.01, 0.03, 0.06):
            texts.append(" ".join(w if rng.random() > rate else "zz" for w in text.upper().split()))
    assert found_components(spark, texts) == expected_components(texts)


@pytest.mark.parametrize("hub_rounds", [0, 3])
def test_a_group_around_the_threshold_keeps_its_links_across_blocks(spark, monkeypatch, hub_rounds):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(similarity_join, "HUB_ROUNDS", hub_rounds)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if rng.random() > 0.03 else f"x{rng.randint(0, 9)}" for w in base) for _ in range(90)]
    expected = expected_components(texts)
    assert 5 < len({low for _, low in expected.values()}) < 85
    assert found_components(spark, texts) == expected


def test_winnowing_selects_the_rightmost_minimum_of_each_window():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("abé") for _ in range(rng.randint(1, 50)))
        gram, window = rng.randint(1, 9), rng.randint(1, 9)
        k = min(gram, len(text))
        hashes = [int(winnow(text[i : i + k], k, 1)[0][0]) for i in range(len(text) - k + 1)]
        w, expected = min(window, len(hashes)), []
        for i in range(len(hashes) - w + 1):
            least = min(hashes[i : i + w])
            at = max(j for j in range(i, i + w) if hashes[j] == least)
            if (least, at) not in expected[-1:]:
                expected.append((least, at))
        found = winnow(text, gram, window)
        assert list(zip(found[0].tolist(), found[1].tolist())) == expected


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 2, 1]
    table = suffix_automaton(np.array(text), 3)
    parts = {tuple(text[i:j]) for i in range(7) for j in range(i + 1, 8)}
    for n in range(1, 6):
        for path in itertools.product((1, 2), repeat=n):
            state = 1
            for symbol in path:
                state = table[state, symbol] if state else 0
            assert bool(state) == (path in parts)


def test_languages_are_learned_from_all_over_the_labelled_texts(spark):
    rng = random.Random(4)
    other = lambda n: words(rng, n).translate(str.maketrans("abcdefgh", "stuvwxyz"))
    rows = [(i, words(rng, 1500), "a") for i in range(20)] + [(20 + i, words(rng, 500) + " " + other(1000), "b") for i in range(20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING"))
    found = identify_languages(spark.createDataFrame([(1, other(50))], "doc_id BIGINT, text STRING"), model)
    assert [(r.lang_pred, r.score > 0.2) for r in found.collect()] == [("b", True)]


def test_only_letters_have_a_language(spark):
    model = fit_languages(spark.createDataFrame([(1, "some words", "en")], "doc_id BIGINT, text STRING, lang STRING"))
    texts = ["\U0001F600 \U0001F680", "\U00010330\U00010331", "1 2"]
    found = identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und", "en", "und"]


def test_edited_benchmark_passage_is_found_and_clean_text_is_not(spark):
    rng = random.Random(2)
    item = words(rng, 40).split()
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    rows = [(1, words(rng, 50) + " " + " ".join(edited) + " " + words(rng, 50)), (2, words(rng, 200))]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), spark.createDataFrame([(5, " ".join(item))], "item_id BIGINT, text STRING"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 5)]


def test_verbatim_part_of_a_long_benchmark_item_is_found(spark):
    rng = random.Random(6)
    items = [words(rng, 59).split(), words(rng, 500).split()]
    parts = [items[0][20:46], items[1][100:300]]
    rows = [(i, " ".join([words(rng, 80), *part, words(rng, 80)])) for i, part in enumerate(parts)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id BIGINT, text STRING")
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1)]


def test_targets_and_flow_use_repetition_only_where_needed():
    sizes = {"a": 100, "b": 1000, None: 100}
    assert quotas(sizes, 1200) == {"a": 300, "b": 600, None: 300}
    flow = route({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 200, "b": 100})
    assert flow == {("a",): {"a": 100}, ("a", "b"): {"a": 100}, ("b",): {"b": 100}}


def test_url_rules_learn_from_deep_folders_and_later_query_values(spark):
    """URLs made up for the test: those in a second folder, or with a third query value, are blocked."""
    urls = [(f"https://www{i % 7}.site.org/shop/{place}/item/{i}?a={i}&b=1&kind={kind}", "block" if bad else "allow")
            for i in range(60) for place, kind, bad in (("adult", "x", True), ("books", "x", False), ("books", "ads", True))]
    frame = spark.createDataFrame(urls, "url STRING, label STRING")
    host, path = url_parts(F.col("url"))
    tokens = frame.select("label", url_tokens(F.col("url"), host, path).alias("tokens"))
    rules = mine_rules(tokens, min_support=0.1)
    assert all(len(rule.tokens) <= 3 for rule in rules)  # domains and folders that all URLs share count as one token
    judged = apply_rules(tokens, rules)
    assert judged.where("learned_verdict <> label").count() == 0


def test_url_rules_follow_the_longest_match_then_what_was_learned(spark):
    rules = [HostRule("com", "/", "allow"), HostRule("x.com", "/en/", "block")]
    urls = ["http://X.com/en/1", "http://notx.com/en/1", "http://a.x.com/en/", "http://x.com", "no url", None, "ftp://b.org/en/2"]
    found = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING"), rules).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["x.com/en/", "com/", "x.com/en/", None, None, None, None]
    assert [r.verdict for r in found][:3] == ["block", "allow", "block"]
    assert all(r.verdict in ("allow", "block") for r in found) and (found[4].host, found[5].path) == ("", "")


def test_derived_records_refer_to_their_response(spark):
    block = "HTTP/1.1 200 OK\r\nX-A: 1\r\nx-a: 2\r\n\r\n<title>T &amp; U</title><script>no</script><p>Hi<b>!</b></p><a href='/q'>go</a>"
    assert split_response(block)[0] == {"x-a": "1, 2"} and visible_text("<p>a</p><p>b &lt; c</p>") == "a\nb < c"
    df = spark.createDataFrame([("<urn:r:1>", "http://e.org/", None, block), (None, None, None, None)], "record_id STRING, target_uri STRING, date STRING, block STRING")
    rows = derive_records(df).collect()
    assert len(rows) == 4 and rows[0].refers_to == "<urn:r:1>" and rows[0].payload_digest == rows[1].payload_digest
    assert "title: T & U" in rows[0].block and "outlink: http://e.org/q" in rows[0].block and "no" not in rows[1].block
    head, body = rows[1].record.split("\r\n\r\n", 1)
    assert int(re.search(r"Content-Length: (\d+)", head)[1]) == len(body[:-4].encode())


def test_language_model_learns_from_every_document(spark):
    docs = spark.createDataFrame([(i, "a b c " * 20) for i in range(6)], "doc_id BIGINT, text STRING")
    known = build_vocabulary(token_counts(docs))
    start = initial_weights(known)
    for i in range(6):
        assert (train(docs.where(F.col("doc_id") == i), known)["state"] != start["state"]).any(), i


def test_language_model_tells_most_of_a_large_vocabulary_apart(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(4000))) for i in range(2)], "doc_id BIGINT, text STRING")
    known = build_vocabulary(token_counts(docs))
    assert known.counts[known.place < known.head].sum() >= 0.75 * known.tokens
    assert len(initial_weights(known)["input"]) > 3000


def test_language_model_learns_order_and_its_chances_sum_to_one():
    from strata.llm.recurrent_lm import ENDINGS, HIDDEN, Vocabulary, _log_chances, _text_scores, initial_weights, train_on

    some = np.arange(1, 4, dtype=np.uint64)
    known = Vocabulary(some, np.array([5, 5, 5]), np.arange(3), 15, 3, np.zeros(ENDINGS, int), np.zeros(ENDINGS, int), 32)
    w = initial_weights(known)
    state = np.full((known.head + ENDINGS, HIDDEN), 0.3, np.float32)
    assert np.exp(_log_chances(w, state, np.arange(known.head + ENDINGS))[0]).sum() == pytest.approx(1, abs=1e-3)
    texts = [np.array([0, 1, 2] * 30)] * 40
    before = _text_scores(w, texts[:1])[0]
    for _ in range(10):
        train_on(w, texts)
    assert _text_scores(w, texts[:1])[0] > before / 4


def _small_network():
    from strata.llm.recurrent_lm import ENDINGS, Vocabulary, initial_weights

    counts = np.array([4000 // (k + 1) for k in range(900)])
    return initial_weights(Vocabulary(np.arange(1, 901, dtype=np.uint64), counts, np.arange(900), int(counts.sum()), 900, np.full(ENDINGS, 50), np.full(ENDINGS, 9), 30)), counts


def test_language_model_decides_few_turns_for_a_token():
    w, counts = _small_network()
    turns = (w["leaf"][:900, None] >= w["below"]).sum(axis=1)
    share = counts / counts.sum()
    assert (turns * share).sum() < 2 - (share * np.log2(share)).sum()


def test_language_model_teaches_every_token_once():
    from strata.llm.recurrent_lm import _streams

    texts = np.split(np.arange(5003), [7, 8, 3000, 3100])
    windows = list(_streams(texts))
    assert sorted(np.concatenate([tokens[real] for tokens, _, real in windows])) == list(range(5003))
    assert set(np.concatenate([tokens[real & begins] for tokens, begins, real in windows])) == {0, 7, 8, 3000, 3100}


def test_language_model_gradients_match_differences():
    from strata.llm.recurrent_lm import HIDDEN, _log_chances

    w, _ = _small_network()
    rng = np.random.default_rng(1)
    leaves = np.sort(rng.integers(0, len(w["leaf"]), 50))
    states, grads = rng.normal(0, 1, (50, HIDDEN)).astype(np.float32), {}
    back = _log_chances(w, states, leaves, grads)[1]
    loss = lambda: -_log_chances(w, states, leaves)[0].sum()
    at, sums = grads["node"]
    for table, place, found in [(states, (7, 3), back[7, 3]), (w["node"], (at[0], 2), sums[0, 2]), (w["node"], (at[-1], 5), sums[-1, 5])]:
        held = table[place]
        table[place] = held + 0.01
        more = loss()
        table[place] = held - 0.01
        assert (more - loss()) / 0.02 == pytest.approx(found, rel=0.02, abs=2e-3)
        table[place] = held

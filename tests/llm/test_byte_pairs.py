"""Token ids against the public tokenizer library, and merges against merging one pair at a time."""

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from strata.llm.byte_pairs import Vocabulary, decode_ids, encode_texts, merge_words

#: How the vocabulary splits texts into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(1)
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    alphabet = "sstmdrevell''\'\'\'abcdeéßñ  \n\t'’12½.,-_" + spaces + "​﻿中文字ひらกขकि\U0001F600\U0001F469́"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 200))) for _ in range(400)]
    words = " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 12))) for _ in range(20_000))
    return [None, "", " ", "<|endoftext|>", "they'll 'S 's", spaces, words, words, "a" * 30_000, *texts, texts[0]]


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id INT, text STRING, ids STRING, content STRING")
    rows = {r.doc_id: r for r in decode_ids(encode_texts(docs, RANKS), RANKS).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or ""), repr(text)[:100]
        assert bytes(rows[i].content) == (text or "").encode()


def test_empty_table_and_null_ids(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id STRING, text STRING"), RANKS).count() == 0
    row = decode_ids(spark.createDataFrame([(None, None)], "doc_id STRING, ids ARRAY<INT>"), RANKS).first()
    assert (row.doc_id, row.content) == (None, None)


def one_pair_at_a_time(word, ranks):
    parts = [word] if word in ranks else [bytes([b]) for b in word]
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_merging_all_words_together_equals_merging_each_alone():
    """Ranks in random order, so that merges also make pairs that go before the current one."""
    rng = random.Random(7)
    for _ in range(150):
        longer = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 5))).encode() for _ in range(25)}
        tokens = [bytes([b]) for b in range(256)] + rng.sample(sorted(longer), len(longer))
        known = Vocabulary(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
        words = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 14))).encode() for _ in range(30)]
        ranks = {token: rank for rank, token in known.tokens.items()}
        expected = [one_pair_at_a_time(w, ranks) for w in words]
        ids, sizes = merge_words(pa.array([w.decode() for w in words]), known)
        assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), [len(w) for w in expected])

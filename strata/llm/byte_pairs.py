"""Byte-level BPE: texts to token ids and back, by the ranks of a public vocabulary.

A text is cut into words, and each word's bytes are merged pair by pair, the pair of lowest rank first
and the leftmost of equal ones. Instead of word by word, all distinct words of a slice of texts are merged
together: an index from each rank to the places where its pair stands gives the work of one merge, and
only the pairs beside a merged place are looked up again.
"""

from __future__ import annotations

import base64
import functools
import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from strata.llm.words import text_slices

#: Bytes of text whose words are merged together, and of which words are found at a time.
SLICE_BYTES = 8 << 20
STEP_BYTES = 1 << 19

OTHER, LETTER, DIGIT, WHITE = range(4)

#: Endings that form a word with the apostrophe before them.
SHORT_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


class Vocabulary:
    """Tokens by rank, and which token each pair of tokens becomes."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.names = pa.array(ranks, pa.binary())
        self.ranks = np.fromiter(ranks.values(), np.int64, len(ranks))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.none = int(self.ranks.max()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.none + 1) + right] = rank
        self.pairs = np.array(sorted(pairs) or [-1])
        self.merged = np.array([pairs.get(pair, self.none) for pair in self.pairs.tolist()])
        parts = np.concatenate([self.pairs // (self.none + 1), self.pairs % (self.none + 1)])
        #: Tokens that can be part of a token of lower rank than their own.
        self.early = set(parts[parts > np.tile(self.merged, 2)].tolist())

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the tokens that pairs become, or ``none``, which is also the id of an empty place."""
        pair = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.none)


@functools.lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@functools.cache
def character_kinds() -> np.ndarray:
    """Whether each code point is a letter, a digit, white space or another character."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (WHITE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


def _code_points(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Code points of UTF-8 characters that begin at the places ``first``."""
    points = data[first].astype(np.int64)
    wide = np.flatnonzero(points >= 0x80)
    lead, at = points[wide], first[wide]
    value = np.where(lead < 0xE0, lead & 0x1F, np.where(lead < 0xF0, lead & 0x0F, lead & 0x07))
    for k, least in ((1, 0x80), (2, 0xE0), (3, 0xF0)):
        more = lead >= least
        value[more] = value[more] << 6 | data[at[more] + k] & 0x3F
    points[wide] = value
    return points


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the words of a slice of texts begin; every byte belongs to a word.

    A word is a run of letters, of digits or of other characters, with one space before it if there is one. An
    apostrophe with a short ending is a word, too. Of longer white space before a word, all but the last
    character is a word, and so is the last if it is no space.
    """
    first = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.append(_code_points(data, first), [0, 0, 0])
    kinds = character_kinds()[points]
    head = np.zeros(len(points), bool)  # characters that begin a text
    head[np.searchsorted(first, offsets[:-1][offsets[:-1] < offsets[1:]])] = True
    head[len(first) :] = True
    begins = head.copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    last = np.flatnonzero((kinds[:-1] == WHITE) & (kinds[1:] != WHITE) & ~head[1:])
    begins[last] = True
    begins[last[points[last] == ord(" ")] + 1] = False
    quotes = np.flatnonzero((points[:-3] == ord("'")) & begins[:-3])
    for ending in SHORT_ENDINGS:
        fits = np.ones(len(quotes), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (points[quotes + k] == ord(letter)) & ~head[quotes + k]
        begins[quotes[fits] + 1] = False
        begins[quotes[fits] + 1 + len(ending)] = True
    return first[begins[: len(first)]]


def merge_words(words: pa.Array, known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and how many each word has: a word that is a token is that token."""
    none = known.none
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    sizes = np.diff(ends)
    # All words in a row, an empty place after each; every place knows the places beside it.
    word = np.repeat(np.arange(len(words)), sizes + 1)
    start = np.cumsum(sizes + 1) - sizes - 1
    ids = np.full(len(word), none)
    ids[np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)] = known.bytes[data]
    token = pc.index_in(words.cast(pa.binary()), value_set=known.names).fill_null(-1).to_numpy()
    ids[(token >= 0)[word]] = none
    ids[start[token >= 0]] = known.ranks[token[token >= 0]]
    following, previous = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)

    ranks = np.append(known.rank(ids[:-1], ids[1:]), none)  # of the pair that begins at each place
    places: dict[int, list] = defaultdict(list)
    waiting: list[int] = []

    def add(at: np.ndarray) -> None:
        at = at[ranks[at] != none]
        at = at[np.argsort(ranks[at])]
        of = ranks[at]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1])[: len(of)])
        cuts = [*first.tolist(), len(of)]
        for rank, begin, end in zip(of[first].tolist(), cuts, cuts[1:]):
            if not (found := places[rank]):
                heapq.heappush(waiting, rank)
            found.append(at[begin:end])

    add(np.arange(len(ids)))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.concatenate(places.pop(rank))
        at = np.unique(at[ranks[at] == rank])  # elsewhere one of the two has since become part of another token
        if rank in known.early:  # merges may make pairs that go before the rest of their word
            once = np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]
            add(at[~once])
            at = at[once]
        elif len(at) > 1 and (shared := following[at[:-1]] == at[1:]).any():
            # Of pairs that overlap in a row, the first, third and so on are merged.
            row = np.append(0, np.where(shared, 0, np.arange(1, len(at))))
            at = at[(np.arange(len(at)) - np.maximum.accumulate(row)) % 2 == 0]
        right = following[at]
        after = following[right]
        ids[at], ids[right], ranks[right] = rank, none, none
        following[at], previous[after] = after, at
        beside = np.concatenate([at, previous[at][previous[at] >= 0]])
        ranks[beside] = known.rank(ids[beside], ids[following[beside]])
        add(beside)
    left = ids != none
    return ids[left].astype(np.int32), np.bincount(word[left], minlength=len(words))


def slice_ids(data: np.ndarray, offsets: np.ndarray, known: Vocabulary) -> pa.ListArray:
    """The token ids of each text of a slice."""
    starts, first = [], 0
    while first < len(offsets) - 1:  # the arrays of this step are several times as large as the texts
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + STEP_BYTES, side="right")) - 1)
        begin, end = offsets[first], offsets[last]
        starts.append(begin + word_starts(data[begin:end], offsets[first : last + 1] - begin))
        first = last
    starts = np.concatenate(starts)
    ends = np.append(starts, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
    ids, sizes = merge_words(words.dictionary, known)
    codes = words.indices.to_numpy()
    length = sizes[codes]
    total = np.append(0, np.cumsum(length))
    ids = ids[np.arange(total[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - total[:-1], length)]
    return pa.ListArray.from_arrays(pa.array(total[np.searchsorted(starts, offsets)].astype(np.int32)), pa.array(ids))


def encode_texts(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, one row per row of ``docs``.

    A null text has no ids, like an empty one. Equal texts have equal ids, whatever stands beside them.
    ``rank_path`` is a file on the driver with one Base64 token and its rank per line.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids = slice_ids(data, offsets, vocabulary(rank_file))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), ids], ["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"doc_id {id_type}, ids ARRAY<INT>")


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``content``, the bytes that each row's ``ids`` stand for, to rows of ``doc_id`` and ``ids``.

    Null ids give null. Ids cut anywhere may end within a character, so the bytes need not be valid text.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = vocabulary(rank_file).tokens.__getitem__
        for batch in batches:
            lists = (ids.values for ids in batch.column(1))
            content = [None if ids is None else b"".join(map(token, ids.to_pylist())) for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(content, pa.binary())], ["doc_id", "ids", "content"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids ARRAY<INT>, content BINARY")

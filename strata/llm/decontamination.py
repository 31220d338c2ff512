"""Find passages of test items in training documents, also where words were changed.

Each test item is posted under its word trigrams, or of every few in a row under the one that is
rarest in the corpus. A document that holds such a seed is aligned with the item around it by
Smith-Waterman local alignment of words, which tolerates replaced, missing and added words.

Many items may share a seed, such as the opening of a form. A document that holds it is aligned only
with those that have some of their rarer word pairs nearby, too: so few that no match can do without them.

Test items are taken in blocks of bounded size, each of which every document is held against.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import PUNCTUATION, mix, ngrams, text_slices, word_hashes

SEED_WORDS = 3

#: One seed is posted for each run of this many trigrams; with 1, an item is found by any of its trigrams.
SEED_EVERY = 1

#: Least alignment score: so many words, and this share of the item's words on top. The fixed part keeps
#: short items from matching a common phrase; the share lets copies with three in ten words changed match.
BASE_WORDS = 1
LEAST_SCORE = 0.35

#: An alignment score that is enough for an item of any length: so many words copied in a row.
LEAST_WORDS = 20

MISMATCH = 0.5
GAP = 0.5

#: Words of test items that one block holds at most, unless a single item has more.
BLOCK_WORDS = 2_000_000

#: Rarer word pairs of an item that a passage must hold before the two are aligned, if many items share the seed.
EVIDENCE = 3

#: Cells of the alignment tables, or postings, that are held at once.
_CELLS = 4_000_000

#: Postings that are looked up in about the time of one alignment.
_LOOKUPS = 100


@dataclass(frozen=True)
class ItemBlock:
    """Words of some test items, and their sorted distinct trigrams."""

    ids: list[int]
    words: np.ndarray
    bounds: np.ndarray
    trigrams: np.ndarray


@dataclass(frozen=True)
class PairIndex:
    """Sorted rarer word pairs, where the postings of each begin, their items, and how many each item needs."""

    pairs: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class SeedIndex:
    """Sorted distinct seeds, where the postings of each begin, and the item and the offset in it of each posting."""

    block: ItemBlock
    seeds: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    rarer: PairIndex


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int = BLOCK_WORDS) -> Iterator[ItemBlock]:
    """Test items in blocks of at most ``most`` words; items of fewer than three words have no seed."""

    def block(ids, held):
        words = np.concatenate(held)
        bounds = np.concatenate(([0], np.cumsum([len(w) for w in held])))
        return ItemBlock(ids, words, bounds, np.unique(ngrams(words, bounds, SEED_WORDS)[0]))

    ids, held, size = [], [], 0
    rows = benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col).distinct()
    for item_id, text in rows.toLocalIterator():
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        words, _ = word_hashes(data, np.array([0, len(data)]), PUNCTUATION)
        if len(words) < SEED_WORDS:
            continue
        if held and size + len(words) > most:
            yield block(ids, held)
            ids, held, size = [], [], 0
        ids.append(item_id)
        held.append(words)
        size += len(words)
    if held:
        yield block(ids, held)


def _find(sorted_keys: np.ndarray, keys: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` occur in ``sorted_keys``: positions in ``keys`` and in ``sorted_keys``.

    ``present`` has a mark for the top 20 bits of every sorted key and sorts out most others.
    """
    at = np.flatnonzero(present[(keys >> np.uint64(44)).astype(np.int64)])
    place = np.minimum(np.searchsorted(sorted_keys, keys[at]), len(sorted_keys) - 1)
    hit = sorted_keys[place] == keys[at]
    return at[hit], place[hit]


def _marks(keys: np.ndarray) -> np.ndarray:
    present = np.zeros(1 << 20, dtype=bool)
    present[(keys >> np.uint64(44)).astype(np.int64)] = True
    return present


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, one range after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def required_scores(lengths: np.ndarray, least: float) -> np.ndarray:
    """Alignment score from which an item of each length counts as found."""
    return np.minimum(np.minimum(BASE_WORDS + least * lengths, LEAST_WORDS), lengths)


def close_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of every word with the next one and with the one after that, by row."""
    padded = np.append(words, np.zeros(2, dtype=np.uint64))
    first = mix(words)
    return mix(np.stack([first + padded[1:-1], first + padded[2:]], axis=1))


def rarer_pairs(block: ItemBlock, least: float) -> PairIndex:
    """Post each item under the close pairs that begin at each of its words, but for the most common ones.

    Between two copied words that follow each other in an alignment, at most one word is changed, missing or
    added, or else the edits cost as much as the next copied word brings. So an alignment of score ``m`` copies
    close pairs from ``m - 1`` words at least. With all words but ``m - 1 - EVIDENCE`` posted, ``EVIDENCE`` of
    them are found. Left out are the words whose pairs most items hold.
    """
    lengths = np.diff(block.bounds)
    item = np.repeat(np.arange(len(lengths)), lengths)
    hashes = close_pairs(block.words)
    _, pair = np.unique(hashes, return_inverse=True)
    pair = pair.reshape(hashes.shape)
    holders = np.bincount(np.unique(pair * len(lengths) + item[:, None]) // len(lengths))
    copied = np.maximum(np.ceil(required_scores(lengths, least) - 1e-6) - 1, 1).astype(np.int64)
    needed = np.minimum(copied, EVIDENCE)
    rank = np.arange(len(item)) - block.bounds[item]
    kept = np.lexsort((holders[pair].sum(axis=1), item))[rank < (lengths - copied + needed)[item]]
    hashes, item = hashes[kept].ravel(), np.repeat(item[kept], 2)
    order = np.argsort(hashes, kind="stable")
    pairs, starts = np.unique(hashes[order], return_index=True)
    return PairIndex(pairs, np.append(starts, len(order)), item[order], needed)


def rare_seeds(docs: DataFrame, block: ItemBlock, text_col: str, least: float = LEAST_SCORE) -> SeedIndex:
    """Count the block's trigrams in all documents and post each item under its rarest ones."""
    shared = docs.sparkSession.sparkContext.broadcast(block.trigrams)

    def count(batches):
        trigrams = shared.value
        present, counts = _marks(trigrams), np.zeros(len(trigrams), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found, _ = ngrams(*word_hashes(data, offsets, PUNCTUATION), SEED_WORDS)
                counts += np.bincount(_find(trigrams, found, present)[1], minlength=len(trigrams))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["trigram", "n"])

    found = docs.select(text_col).mapInArrow(count, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(block.trigrams), dtype=np.int64)
    frequency[np.asarray(found["trigram"])] = np.asarray(found["n"])
    keys, starts = ngrams(block.words, block.bounds, SEED_WORDS)
    counts = frequency[np.searchsorted(block.trigrams, keys)]
    item = np.repeat(np.arange(len(block.ids)), np.diff(starts))
    offset = np.arange(len(keys)) - starts[item]
    order = np.lexsort((offset, counts, offset // SEED_EVERY, item))
    run = item[order] * (int(offset.max()) + 1) + offset[order] // SEED_EVERY
    chosen = order[np.concatenate(([True], run[1:] != run[:-1]))]
    chosen = chosen[np.argsort(keys[chosen], kind="stable")]
    seeds, first = np.unique(keys[chosen], return_index=True)
    return SeedIndex(block, seeds, np.append(first, len(chosen)), item[chosen], offset[chosen], rarer_pairs(block, least))


def candidates(index: SeedIndex, marks: tuple[np.ndarray, np.ndarray], words: np.ndarray, bounds: np.ndarray, lookups: int = _LOOKUPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items to align with the documents of a slice: document, item, and the word at which the item is laid.

    ``marks`` are those of the seeds and of the rarer pairs. Where a seed has many items, they are narrowed down
    by their rarer pairs if that takes fewer than ``lookups`` postings for each alignment it may save.
    """
    trigrams, starts = ngrams(words, bounds, SEED_WORDS)
    at, seed = _find(index.seeds, trigrams, marks[0])
    none = np.zeros(0, dtype=np.int64)
    if not len(at):
        return none, none, none
    doc = np.searchsorted(starts, at, side="right") - 1
    word = at - starts[doc] + bounds[doc]
    lengths, rarer = np.diff(index.block.bounds), index.rarer
    many = np.diff(index.starts)[seed]
    low = high = before = np.zeros(len(at), dtype=np.int64)
    narrowed = many > EVIDENCE
    if lookups and narrowed.any():
        held, rare = _find(rarer.pairs, close_pairs(words).ravel(), marks[1])
        held = held // 2
        reach = np.maximum.reduceat(lengths[index.items], index.starts[:-1])[seed]
        reach = reach + reach // 4 + 2
        low = np.searchsorted(held, np.maximum(word - reach, bounds[doc]))
        high = np.searchsorted(held, np.minimum(word + reach, bounds[doc + 1]))
        before = np.concatenate(([0], np.cumsum(np.diff(rarer.starts)[rare])))
        narrowed &= before[high] - before[low] < lookups * many
        cost = np.where(narrowed, before[high] - before[low], many)
    else:
        narrowed[:] = False
        cost = many
    found = []
    for hits in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(cost) // _CELLS)) + 1):
        plain, close = hits[~narrowed[hits]], hits[narrowed[hits]]
        hit, posting = np.repeat(plain, many[plain]), _ranges(index.starts[seed[plain]], many[plain])
        if len(close):
            near = _ranges(low[close], (high - low)[close])
            owner, counts = np.repeat(close, (high - low)[close]), np.diff(rarer.starts)[rare[near]]
            pair = np.repeat(owner, counts) * len(lengths) + rarer.items[_ranges(rarer.starts[rare[near]], counts)]
            pair, times = np.unique(pair, return_counts=True)
            pair = pair[times >= rarer.needed[pair % len(lengths)]]
            of, item = pair // len(lengths), pair % len(lengths)
            posted = np.repeat(np.arange(len(index.seeds)), np.diff(index.starts)) * len(lengths) + index.items
            first = np.searchsorted(posted, seed[of] * len(lengths) + item)
            times = np.searchsorted(posted, seed[of] * len(lengths) + item, side="right") - first
            hit, posting = np.append(hit, np.repeat(of, times)), np.append(posting, _ranges(first, times))
        item = index.items[posting]
        start = word[hit] - index.offsets[posting]
        # seeds of one copy lie close to one diagonal: one alignment serves them all
        found.append(np.unique(np.stack([doc[hit], item, start // np.maximum(lengths[item] // 4, 1), start]), axis=1))
    laid = np.unique(np.concatenate(found, axis=1), axis=1)
    fresh = np.ones(laid.shape[1], dtype=bool)
    fresh[1:] = (laid[:3, 1:] != laid[:3, :-1]).any(axis=0)
    return laid[0, fresh], laid[1, fresh], laid[3, fresh]


def alignment_scores(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of each item with its passage: words by row, 0 and 1 as padding.

    A match scores 1; a mismatch, a missing and an added word cost ``MISMATCH`` and ``GAP``.
    """
    slope = GAP * np.arange(passages.shape[1] + 1, dtype=np.float32)
    above = np.zeros((len(items), passages.shape[1] + 1), dtype=np.float32)
    best = np.zeros(len(items), dtype=np.float32)
    for word in items.T:
        score = np.where(passages == word[:, None], np.float32(1), np.float32(-MISMATCH))
        row = np.maximum(above - np.float32(GAP), 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + score)
        above = np.maximum.accumulate(row + slope, axis=1) - slope  # words added to the passage
        best = np.maximum(best, above.max(axis=1))
    return best


def _align(index: SeedIndex, words: np.ndarray, doc: np.ndarray, item: np.ndarray, start: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and passage start of each candidate: item ``item`` laid at word ``start`` of the slice."""
    lengths = np.diff(index.block.bounds)[item]
    slack = lengths // 4 + 2
    low = np.maximum(start - slack, bounds[doc])
    high = np.minimum(start + lengths + slack, bounds[doc + 1])
    scores = np.zeros(len(doc))
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        longest = int((high - low)[order[first]]) + 1
        step = order[first : first + max(1, _CELLS // max(longest * 2, 1))]
        step = step[lengths[step] <= 2 * lengths[step[0]] + 8]
        across, down = np.arange((high - low)[step].max()), np.arange(lengths[step].max())
        at, of = low[step][:, None] + across, index.block.bounds[item[step]][:, None] + down
        passages = np.where(at < high[step][:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
        items = np.where(down < lengths[step][:, None], index.block.words[np.minimum(of, len(index.block.words) - 1)], np.uint64(1))
        scores[step] = alignment_scores(items, passages) / lengths[step]
        first += len(step)
    return scores, low


def _matches(docs: DataFrame, index: SeedIndex, id_col: str, text_col: str, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches):
        known = shared.value
        marks = _marks(known.seeds), _marks(known.rarer.pairs)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words, bounds = word_hashes(data, offsets, PUNCTUATION)
                doc, item, start = candidates(known, marks, words, bounds)
                if not len(doc):
                    continue
                scores, low = _align(known, words, doc, item, start, bounds)
                order = np.lexsort((low, -scores, item, doc))
                lengths = np.diff(known.block.bounds)[item]
                order = order[(scores * lengths >= required_scores(lengths, least) - 1e-3)[order]]
                pair = doc[order] * len(known.block.ids) + item[order]
                order = order[np.concatenate(([True], pair[1:] != pair[:-1]))[: len(order)]]
                if len(order):
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(first + doc[order])),
                            pa.array([known.block.ids[i] for i in item[order]], pa.int64()),
                            pa.array(scores[order]),
                            pa.array((low - bounds[doc])[order], pa.int64()),
                        ],
                        names=["doc_id", "item_id", "score", "word"],
                    )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(search, f"doc_id {kind}, item_id long, score double, word long")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``word`` for each test item found in a document.

    ``score`` is the alignment score per word of the item (1: copied whole), ``word`` where in the
    document the aligned passage begins; of equally good passages the first counts. A match has the
    score that :func:`required_scores` asks for: ``least`` per word and a little more, or
    ``LEAST_WORDS`` whole words, so that part of a long item is found, too. Case and ASCII punctuation
    do not count. Items of fewer than three words, null items and null texts match nothing; repeated
    items count once.
    """
    found = None
    for block in item_blocks(benchmark, item_col, item_text_col):
        matches = stored(_matches(docs, rare_seeds(docs, block, text_col, least), id_col, text_col, least))
        found = matches if found is None else found.unionByName(matches)
    if found is None:
        kind = docs.schema[id_col].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"doc_id {kind}, item_id long, score double, word long")
    return found

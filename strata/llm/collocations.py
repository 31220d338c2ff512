"""Phrases whose words stand together far more often than their parts' frequencies suggest, per language.

A text is cut into pieces at punctuation and line ends, and pieces into words. Every word begins a
suffix: itself and the words that follow it in its piece, as many as the longest phrase has. Suffixes are
sent to tasks by their leading words, and each task sorts its own by multikey quicksort: it splits them by
one word at a time into smaller, equal and larger ones, and goes on to the next word among equal ones.
The size of an equal part is the number of times its leading words occur together; parts that are too
rare are given up at once.

Two things keep the exchange small. Equal suffixes of a slice of texts travel as one with their number, and
suffixes end before a word that is itself too rare to be part of a phrase. The latter is looked up in a
bitmap of fixed size: a rare word that shares a bit with a frequent one only costs some work.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import text_slices

#: Occurrences that a phrase needs, words that it may have, and phrases returned per language.
LEAST = 10
LONGEST = 3
PHRASES = 2000

#: Share of a phrase's occurrences that, when inside one longer phrase, makes it a part of that phrase only.
COVERED_PERCENT = 50

#: Words of a slice of texts whose equal suffixes are counted together, and their bytes.
SLICE_WORDS = 1_000_000
SLICE_BYTES = 6 << 20

#: Occurrences in the whole corpus for each task that sorts suffixes.
TASK_WORDS = 1_500_000

#: Words that occur more often than this, and more than a millionth of all, leave the choice of a task to the next word.
HOT_WORDS = 250_000

#: Bits that tell frequent words (8 MB), and bits that one row of Spark's bitmap functions holds.
BITS = 1 << 26
ROW_BITS = 8 * 4096

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of a slice of texts, A-Z in lower case, and of each word a number that only its piece has."""
    kind = _KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    first = np.flatnonzero(begins)
    letters = np.cumsum(inside, dtype=np.int32)[first]
    ends = np.append(letters - 1, np.count_nonzero(inside)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]]))
    return words, np.cumsum(kind == _BREAK, dtype=np.int32)[first] + np.searchsorted(offsets, first, side="right")


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Language, words and pieces of each slice of a batch with the columns lang and text."""
    langs = batch.column(0)
    for lang in langs.unique():
        for _, data, offsets in text_slices(batch.column(1).filter(pc.equal(langs, lang)), SLICE_BYTES):
            yield (lang.as_py(), *cut_words(data, offsets))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, words, _ in _by_language(batch):
            counts = words.value_counts()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *counts.flatten()], ["lang", "word", "count"])


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """A bitmap with the bit of every word in ``frequent`` set; its size doesn't depend on them."""
    place = F.pmod(F.crc32(F.col("word").cast("binary")), F.lit(BITS)) + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for row in rows.collect():
        bits[(row["row"] - 1) * ROW_BITS // 8 :][: ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def slice_suffixes(words: pa.Array, pieces: np.ndarray, bits: np.ndarray, hot: pa.Array, longest: int) -> Iterator[list[pa.Array]]:
    """Distinct suffixes of two words or more: a column per word, how many words choose the task, and their number."""
    width = 63 // longest
    step = min(SLICE_WORDS, (1 << width) - longest - 1)
    for start in range(0, len(words), step):
        part = words.slice(start, step + longest - 1).dictionary_encode()
        names = part.dictionary
        spots = np.fromiter((zlib.crc32(name.encode()) % BITS for name in names.to_pylist()), np.int64, len(names))
        known = np.append(False, bits[spots >> 3] >> (spots & 7) & 1)
        codes = part.indices.to_numpy().astype(np.int64) + 1
        codes *= known[codes]
        piece = pieces[start : start + len(codes)]
        size = min(step, len(words) - start)
        word, packed = codes[:size], codes[:size]
        for k in range(1, longest):
            after = np.zeros(size, np.int64)
            near = min(size, max(len(codes) - k, 0))
            after[:near] = codes[k : k + near] * (piece[k : k + near] == piece[:near])
            word = after * (word > 0)
            packed = (packed << width) + word
        has_pair = (packed >> width * (longest - 2)) & ((1 << width) - 1) > 0
        suffixes, counts = np.unique(packed[has_pair], return_counts=True)
        columns = [(suffixes >> width * (longest - 1 - k)) & ((1 << width) - 1) for k in range(longest)]
        is_hot = np.append(0, pc.is_in(names, value_set=hot).to_numpy(zero_copy_only=False))
        leading = 1 + is_hot[columns[0]] * (1 + is_hot[columns[1]])
        texts = [names.take(pa.array(c - 1, mask=c == 0)) for c in columns]
        yield [*texts, pa.array(leading.astype(np.int32)), pa.array(counts)]


def sort_suffixes(keys: np.ndarray, counts: np.ndarray, least: int, spread: np.ndarray, pair: int) -> tuple[np.ndarray, ...]:
    """Multikey quicksort of suffixes, all parts at once: each frequent prefix by one of its suffixes.

    ``keys`` has a row per word position, with 0 after a suffix's end. Returns for each prefix a suffix that
    begins with it, its last position and its number of occurrences. Parts with ``spread`` suffixes are kept
    up to position ``pair`` however small, as other tasks hold the rest of them.
    """
    order = np.arange(keys.shape[1])
    sizes, depths = np.array([len(order)]), np.zeros(1, np.int64)
    found = []
    while len(order):
        part = np.repeat(np.arange(len(sizes)), sizes)
        values = keys[depths[part], order]
        middle = values[np.cumsum(sizes) - sizes + sizes // 2][part]
        parts = []
        for equal, side in ((False, values < middle), (True, values == middle), (False, values > middle)):
            members, of = order[side], part[side]
            in_part = np.bincount(of, minlength=len(sizes))
            old = np.flatnonzero(in_part)
            if not len(old):
                continue
            in_part, depth = in_part[old], depths[old]
            begin = np.cumsum(in_part) - in_part
            total = np.add.reduceat(counts[members], begin)
            keep = (total >= least) | (np.maximum.reduceat(spread[members], begin) & (depth <= pair))
            if equal:
                keep &= values[side][begin] > 0
                found.append((members[begin][keep], depth[keep], total[keep]))
                depth = depth + 1
                keep &= depth < len(keys)
            parts.append((members[np.repeat(keep, in_part)], in_part[keep], depth[keep]))
        order, sizes, depths = (np.concatenate(column) for column in zip(*parts))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def phrase_counts(texts: DataFrame, frequent: DataFrame, total: int, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times: lang, phrase, words, count.

    ``texts`` has the columns lang and text; ``frequent`` the words that occur as often, with their ``count``;
    ``total`` is the number of all words.
    """
    bits = _frequent_bits(frequent)
    hot = frequent.where(F.col("count") > max(HOT_WORDS, total // 1_000_000)).select("word").distinct()
    hot_words = pa.array([row.word for row in hot.collect()], pa.string())  # a million at most
    names = [f"word_{k}" for k in range(longest)]
    columns = ["lang", *names, "leading", "count"]

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, pieces in _by_language(batch):
                for found in slice_suffixes(words, pieces, bits, hot_words, longest):
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found[0]), pa.string()), *found], columns)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        codes = pa.chunked_array([chunk for name in columns[:-2] for chunk in table[name].chunks]).combine_chunks().dictionary_encode().indices
        keys = codes.fill_null(-1).to_numpy().reshape(longest + 1, -1) + np.int32(1)
        del codes
        at, depth, counts = sort_suffixes(keys, table["count"].to_numpy(), least, table["leading"].to_numpy() > 2, pair=2)
        for size in range(2, longest + 1):
            chosen = depth == size
            rows = table.take(pa.array(at[chosen])).combine_chunks()
            phrases = pc.binary_join_element_wise(*(rows[name] for name in names[:size]), " ")
            for part in pa.table([rows["lang"], phrases, pa.array([size] * len(rows), pa.int32()), counts[chosen]], ["lang", "phrase", "words", "count"]).to_batches():
                yield part

    rows = texts.mapInArrow(suffixes, "lang STRING, " + "".join(f"{name} STRING, " for name in names) + "leading INT, count BIGINT")
    route = ["lang", *(F.when(F.col("leading") > k, F.col(name)) for k, name in enumerate(names[:3]))]
    parts = rows.repartition(total // TASK_WORDS + 1, *route).mapInArrow(sort, "lang STRING, phrase STRING, words INT, count BIGINT")
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each phrase the counts ``l`` and ``r`` of its two parts and ``score``, for its weakest cut.

    A cut scores a million times the squared count of the phrase over the product of its parts' counts,
    rounded down. Of equally weak cuts the first counts. ``counts`` has phrases and single words.
    """
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - words)")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    wide = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in ("count", "l", "r")}
    score = F.expr(f"(1000000 * {wide['count']} * {wide['count']}) DIV ({wide['l']} * {wide['r']})")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "words", "count").agg(weakest).select("lang", "phrase", "count", "weakest.l", "weakest.r", "weakest.score")


def uncovered(phrases: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The phrases that don't mostly occur inside one longer phrase."""
    word = F.split("phrase", " ")
    inner = [
        F.when(F.col("words") > size, F.concat_ws(" ", F.slice(word, start, size)))
        for size in range(2, longest)
        for start in range(1, longest - size + 2)
    ]
    none = F.lit(None)
    own = phrases.select("lang", "phrase", "words", "count", none.cast("bigint").alias("within"))
    parts = phrases.where(F.col("words") > 2).select("lang", F.explode(F.array_distinct(F.array(*inner))).alias("phrase"), none.cast("int").alias("words"), none.cast("bigint").alias("count"), F.col("count").alias("within")) if inner else own.limit(0)
    both = own.unionByName(parts).groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.max("count").alias("count"), F.max("within").alias("within"))
    return both.where(F.col("count").isNotNull() & (F.col("within").isNull() | (100 * F.col("within") < COVERED_PERCENT * F.col("count")))).drop("within")


def mine_collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, limit: int = PHRASES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``limit`` best-scored phrases of each language, counted over all whole texts.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two parts), n (words of
    the language) and score. Equal scores go by a, then by the phrase's bytes. Documents without a language
    share ``und``; null and empty texts have no words; repeated rows count again. A language
    without any frequent phrase has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = texts.mapInArrow(_word_counts, "lang STRING, word STRING, count BIGINT")
    words = stored(words.groupBy("lang", "word").agg(F.sum("count").alias("count")))
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    total = words.agg(F.sum("count")).first()[0] or 0
    frequent = words.where(F.col("count") >= least)
    phrases = stored(phrase_counts(texts, frequent, total, least, longest))
    counts = phrases.select("lang", "phrase", "count").unionByName(frequent.withColumnRenamed("word", "phrase"))
    scored = score_phrases(uncovered(phrases, longest), counts)
    best = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # Each language's phrases are first cut to the limit in shares, so that none is sorted whole in one task.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    scored = scored.withColumn("rank", F.row_number().over(share.orderBy(*best))).where(F.col("rank") <= limit)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).where(F.col("rank") <= limit)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", F.col("count").alias("a"), "l", "r", "n", "score")

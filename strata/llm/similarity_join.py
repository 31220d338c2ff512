"""Exact Jaccard join of documents on word shingles, with the shingles partitioned vertically.

1. Every document's distinct shingle hashes are dealt out by hash range. Each range counts in how
   many different sets a shingle occurs; only shingles of two or more sets can make an overlap.
   A set with too few of them can have no partner and drops out, which leaves a small part of a
   normal corpus.
2. The remaining shingles get one global order, rarest first. Two sets that reach the threshold
   share a shingle among the first few of each, so those few give the candidate pairs.
3. The global order is cut into fragments. Each candidate pair's overlap is counted fragment by
   fragment, and the partial counts are summed per pair.

Documents with equal sets are one set from the start. Within a group of similar sets, each is
first compared with a few hubs of the group; sets that are still unconnected are then compared in
blocks. Short marks bound the overlap of two sets from above, and only pairs that the bound admits
have their overlap counted. So a large group makes rows in proportion to its members and links, and
no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.llm.storage import stored
from strata.llm.words import mix, ngrams, text_slices, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75

#: Rounds in which sets are compared with hubs only, before the remaining pairs are formed.
HUB_ROUNDS = 3

#: Shingle hashes that one row of the hash-range exchange gathers before it is sent on.
ROW_SHINGLES = 2_000_000

#: Fragments within one frequency class of the global order, as a power of two.
FRAGMENT_BITS = 2

_HASH_BITS = 58

#: Bits of the mark of a set. Of any two sets, at least as many shingles differ as bits of their marks.
MARK_BITS = 1024

#: Sets sharing one shingle that a block takes from each side.
BLOCK_SETS = 512

#: Steps per doubling in which the size of a set travels with its shingles.
_SIZE_STEPS = 12


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for _, data, offsets in text_slices(column):
        shingles, starts = ngrams(*word_hashes(data, offsets), words, whole_if_shorter=True)
        for i in range(len(offsets) - 1):
            yield np.unique(shingles[starts[i] : starts[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """One hash for the whole set; equal sets have equal ids, and 0 is the empty set."""
    if not len(shingles):
        return 0
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``set_id``, equal for documents with equal sets."""

    def sizes(batches):
        for batch in batches:
            found = [(len(s), _set_id(s)) for s in _sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
                names=["doc_id", "n_shingles", "set_id"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sizes, f"doc_id {kind}, n_shingles long, set_id long")


def _packed_rows(part: np.ndarray, parts: int, owner: np.ndarray, ids: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Values dealt out by ``part``, one row each: its values, and the sets they belong to with their counts."""
    order = np.argsort(part, kind="stable")
    owner, values = owner[order], values[order]
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        own = owner[cuts[k] : cuts[k + 1]]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        counts = np.diff(np.append(first, len(own))).astype(np.int32)
        held = own[first]
        rows.append((int(k), values[cuts[k] : cuts[k + 1]].tobytes(), ids[held].tobytes(), sizes[held].tobytes(), counts.tobytes()))
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)], names=["part", "vals", "sets", "sizes", "counts"])


_PACKED = "part int, vals binary, sets binary, sizes binary, counts binary"


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of packed rows, with the set and the rough size of the set that each belongs to."""
    join = lambda name, kind: np.concatenate([np.frombuffer(b.as_py(), kind) for b in table[name]])
    counts = join("counts", np.int32)
    return join("vals", np.uint64), np.repeat(join("sets", np.int64), counts), np.repeat(join("sizes", np.uint8), counts)


def _by_range(docs: DataFrame, text_col: str, words: int, ranges: int) -> DataFrame:
    """Shingle hashes dealt out by hash range, in packed rows."""

    def pack(batches):
        seen, ids, held, size = set(), [], [], 0

        def rows():
            hashes = np.concatenate(held)
            lengths = np.array([len(s) for s in held])
            part = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
            rough = np.minimum(np.floor(_SIZE_STEPS * np.log2(lengths)), 255).astype(np.uint8)
            return _packed_rows(part, ranges, np.repeat(np.arange(len(ids)), lengths), np.array(ids, dtype=np.int64), rough, hashes)

        for batch in batches:
            for shingles in _sets(batch.column(0), words):
                key = _set_id(shingles)
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                ids.append(key)
                held.append(shingles)
                size += len(shingles)
                if size >= ROW_SHINGLES:
                    yield rows()
                    seen, ids, held, size = set(), [], [], 0
        if held:
            yield rows()

    return docs.select(text_col).mapInArrow(pack, _PACKED)


def _shared_in_range(table: pa.Table, parts: int) -> pa.Table:
    """Of one hash range, the shingles of two or more sets, coded in the global order and dealt out by set."""
    hashes, sets, sizes = _unpacked(table)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    twice = np.zeros(len(ordered), dtype=bool)
    twice[1:] = ordered[1:] == ordered[:-1]
    twice[:-1] |= twice[1:]
    order = order[twice]
    hashes, sets, sizes = hashes[order], sets[order], sizes[order]
    order = np.lexsort((sets, hashes))  # equal sets packed by different tasks count once
    hashes, sets, sizes = hashes[order], sets[order], sizes[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (sets[1:] != sets[:-1])
    hashes, sets, sizes = hashes[fresh], sets[fresh], sizes[fresh]
    _, where, df = np.unique(hashes, return_inverse=True, return_counts=True)
    df = df[where]
    shared = df > 1
    hashes, sets, sizes, df = hashes[shared], sets[shared], sizes[shared], df[shared]
    rarity = np.floor(np.log2(np.maximum(df, 1))).astype(np.uint64)
    tokens = (rarity << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS))
    ids, first, owner = np.unique(sets, return_index=True, return_inverse=True)
    order = np.argsort(owner, kind="stable")
    part = (ids.view(np.uint64) % np.uint64(parts)).astype(np.int64)[owner]
    return pa.Table.from_batches([_packed_rows(part[order], parts, owner[order], ids, sizes[first], tokens[order])])


def _large_enough(table: pa.Table, percent: int) -> pa.Table:
    """Sets with their shared shingles in the global order, if there may be enough of them."""
    tokens, sets, sizes = _unpacked(table)
    order = np.lexsort((tokens, sets))
    tokens, sets, sizes = tokens[order], sets[order], sizes[order]
    first = np.flatnonzero(np.concatenate(([True], sets[1:] != sets[:-1])))
    counts = np.diff(np.append(first, len(sets)))
    least = np.exp2(sizes[first] / _SIZE_STEPS)
    enough = 100 * counts >= percent * least - 1e-6
    kept = np.repeat(enough, counts)
    bounds = np.concatenate(([0], np.cumsum(counts[enough])))
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens[kept].view(np.int64), pa.int64()))
    return pa.table({"set_id": pa.array(sets[first][enough], pa.int64()), "tokens": lists})


def _linkable_sets(docs: DataFrame, sets: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """Sets with enough shared shingles to reach the threshold with some other set."""
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = _by_range(docs, text_col, words, parts).groupBy("part")
    shared = packed.applyInArrow(lambda table: _shared_in_range(table, parts), _PACKED).groupBy("part")
    gathered = shared.applyInArrow(lambda table: _large_enough(table, percent), "set_id long, tokens array<long>")
    sizes = sets.groupBy("set_id").agg(F.first("n_shingles").alias("n"))
    return (
        gathered.join(sizes, "set_id")
        .where(100 * F.size("tokens") >= percent * F.col("n"))
        .select("set_id", "n", "tokens")
    )


def _distinct_postings(postings: DataFrame) -> DataFrame:
    """Postings of one token for each distinct list of sets: the first of them in the global order.

    Neighbouring shingles mostly occur in the same sets and would only repeat the same pairs.
    """
    lists = postings.groupBy("token").agg(
        F.count("*").alias("length"),
        F.expr("bit_xor(xxhash64(set_id))").alias("one"),
        F.expr("bit_xor(xxhash64(set_id, 1))").alias("two"),
    )
    first = lists.where("length > 1").groupBy("length", "one", "two").agg(F.min("token").alias("token"))
    return postings.join(first.select("token"), "token", "left_semi")


def _pair_links(pairs: DataFrame, pieces: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b, n_a, n_b), those that reach the threshold, with their overlap."""
    left = pieces.select(F.col("set_id").alias("a"), "fragment", F.col("tokens").alias("of_a"))
    right = pieces.select(F.col("set_id").alias("b"), "fragment", F.col("tokens").alias("of_b"))
    partial = (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    )
    overlap = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("overlap"))
    return overlap.where(100 * F.col("overlap") >= percent * (F.col("n_a") + F.col("n_b") - F.col("overlap")))


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    """One row per pair, without pairs whose sizes or positions rule the threshold out.

    ``pairs`` has, for both sides, the set, its size n, the number of shared shingles s and the
    position p of the common token; no common token can stand before the first one.
    """
    first = pairs.groupBy("a", "b", "n_a", "n_b").agg(
        F.min(F.struct("token", F.least(F.col("s_a") - F.col("p_a"), F.col("s_b") - F.col("p_b")).alias("most"))).alias("first")
    )
    needed = (100 + percent) * F.col("first.most") >= percent * (F.col("n_a") + F.col("n_b"))
    return first.where(needed).select("a", "b", "n_a", "n_b")


def _marks(live: DataFrame) -> DataFrame:
    """Per set, for each of ``MARK_BITS`` classes of shingles whether the set has an odd number of them."""

    def marks(batches):
        for batch in batches:
            found = []
            for tokens in batch.column(1):
                classes = tokens.values.to_numpy() & (MARK_BITS - 1)
                found.append(np.packbits(np.bincount(classes, minlength=MARK_BITS).astype(np.uint8) & 1).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["set_id", "mark"])

    return live.select("set_id", "tokens").mapInArrow(marks, "set_id long, mark array<long>")


_SIDES = [f"{c}_{side}" for c in ("n", "s", "p") for side in "ab"]


def _admitted(table: pa.Table, percent: int) -> pa.Table:
    """Pairs of sets within the blocks of ``table`` that may reach the threshold, by their marks."""
    column = {c: table[c].to_numpy() for c in ("token", "low", "high", "slot", "set_id", "n", "s", "p", "root")}
    marks = table["mark"].combine_chunks().flatten().to_numpy().view(np.uint8).reshape(-1, MARK_BITS // 8)
    order = np.lexsort((column["high"], column["low"], column["token"]))
    key = np.stack([column[c][order] for c in ("token", "low", "high")])
    cuts = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(axis=0), [True])))
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        rows = order[start:end]
        signs = np.unpackbits(marks[rows], axis=1).astype(np.float32) * 2 - 1
        differing = (MARK_BITS - signs @ signs.T) / 2
        n, s, root, slot = (column[c][rows] for c in ("n", "s", "root", "slot"))
        twice_most = s[:, None] + s[None, :] - differing
        fits = (100 + percent) * twice_most >= 2 * percent * (n[:, None] + n[None, :])
        fits &= root[:, None] < root[None, :]
        if column["low"][rows[0]] != column["high"][rows[0]]:  # pairs within one side have a block of their own
            fits &= slot[:, None] != slot[None, :]
        i, j = np.nonzero(fits)
        left.append(rows[i])
        right.append(rows[j])
    left, right = np.concatenate(left), np.concatenate(right)
    swap = column["set_id"][left] > column["set_id"][right]
    a, b = np.where(swap, right, left), np.where(swap, left, right)
    order = np.lexsort((column["token"][a], column["set_id"][b], column["set_id"][a]))  # a pair met at several tokens keeps the first
    a, b = a[order], b[order]
    pair = np.stack([column["set_id"][a], column["set_id"][b]])
    fresh = np.ones(len(a), dtype=bool)
    fresh[1:] = (pair[:, 1:] != pair[:, :-1]).any(axis=0)
    a, b = a[fresh], b[fresh]
    sides = {name: column[name[0]][a if name.endswith("a") else b] for name in _SIDES}
    return pa.table({"token": column["token"][a], "a": column["set_id"][a], "b": column["set_id"][b], **sides})


def _pairs_in_blocks(placed: DataFrame, open_tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different roots that share a token and may reach the threshold.

    The sets of a token are dealt into slots, and each two slots meet in one block. Long lists of
    one group of sets mostly hold the same pairs, so their blocks of the same slots go to one task.
    """
    parts = max(1, int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    slots = F.expr(f"cast(pow(2, ceil(log2(greatest(length / {BLOCK_SETS}, 1)))) as int)")
    dealt = placed.join(open_tokens.select("token", slots.alias("slots"), F.col("low").alias("group")), "token")
    dealt = dealt.withColumn("slot", F.expr("cast(pmod(xxhash64(set_id), slots) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, slots - 1)")))
    dealt = dealt.withColumns({"low": F.least("slot", "other"), "high": F.greatest("slot", "other")})
    blocks = dealt.select(
        F.expr(f"pmod(xxhash64(if(slots > 1, group, token), low, high), {parts})").alias("part"),
        *("token", "low", "high", "slot", "set_id", "root", "mark"), *(F.col(c).cast("long").alias(c) for c in ("n", "s", "p")),
    )
    kinds = ", ".join(f"{c} long" for c in ["token", "a", "b", *_SIDES])
    return blocks.groupBy("part").applyInArrow(lambda table: _admitted(table, percent), kinds)


def set_components(docs: DataFrame, sets: DataFrame, text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``node`` and ``root`` for every set that links with another: sets of one component share the root."""
    live = stored(_linkable_sets(docs, sets, text_col, words, percent))
    shift = _HASH_BITS - FRAGMENT_BITS
    pieces = (
        live.select("set_id", F.explode("tokens").alias("token"))
        .groupBy("set_id", F.shiftright("token", shift).alias("fragment"))
        .agg(F.collect_list("token").alias("tokens"))
    )
    pieces = stored(pieces)
    least_overlap = F.ceil(percent * F.col("n") / 100)
    prefix = F.size("tokens") - least_overlap + 1
    postings = live.select("set_id", "n", F.size("tokens").alias("s"), F.posexplode(F.slice("tokens", F.lit(1), prefix.cast("int"))).alias("p", "token"))
    postings = stored(_distinct_postings(postings).join(_marks(live), "set_id"))
    differing = F.expr("aggregate(zip_with(mark, hub.mark, (x, y) -> bit_count(x ^ y)), 0, (sum, bits) -> sum + bits)")
    admitted = (100 + percent) * (F.col("s") + F.col("hub.s") - differing) >= 2 * percent * (F.col("n") + F.col("hub.n"))
    links = None
    roots = None
    for turn in range(HUB_ROUNDS + 1):
        if roots is None:
            placed = postings.withColumn("root", F.col("set_id"))
        else:
            named = roots.withColumnRenamed("node", "set_id")
            placed = postings.join(named, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        open_tokens = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("length"),
            F.min(F.struct(F.xxhash64("set_id", F.lit(turn)).alias("draw"), "set_id", "n", "s", "p", "root", "mark")).alias("hub"))
        open_tokens = open_tokens.where("low <> high")
        if turn < HUB_ROUNDS:
            met = placed.join(open_tokens.select("token", "hub"), "token").where(F.col("root") != F.col("hub.root")).where(admitted)
            swap = F.col("set_id") > F.col("hub.set_id")
            sides = [F.when(swap, F.col(f"hub.{c}")).otherwise(F.col(c)).alias(f"{c}_a") for c in ("n", "s", "p")]
            sides += [F.when(swap, F.col(c)).otherwise(F.col(f"hub.{c}")).alias(f"{c}_b") for c in ("n", "s", "p")]
            pairs = met.select("token", F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b"), *sides)
        else:
            pairs = _pairs_in_blocks(placed, open_tokens, percent)
        found = _pair_links(_candidates(pairs, percent), pieces, percent).select("a", "b")
        links = stored(found if links is None else links.unionByName(found))
        roots = component_roots(links)
    return roots


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Documents with their component under links of Jaccard similarity ``percent`` / 100 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.
    A text of fewer than ``words`` words is one shingle. Null, empty and blank texts have no
    shingles and link with nothing. Rows that repeat an id are rows of their own with that id;
    rows without an id take part, and name a component only where no row of it has an id.
    """
    sets = stored(shingle_sets(docs, id_col, text_col, words))
    roots = set_components(docs, sets, text_col, words, percent)
    placed = sets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")
    )

"""A gated recurrent language model with a tree-shaped softmax, trained and applied in numpy.

The most frequent words, as many as cover most of the text, are modelled one by one; all others fall
into classes by their ending. These outcomes are the leaves of a binary tree in which frequent ones lie
near the root. The network decides the turn at every node on the way down, so that a token costs a few
decisions however many words are told apart. Within an ending's class a word has the share of its
count in the training text, and words never seen there share the room of one unseen word. Every
text is scored whole: its state is carried from window to window.

Counts and network learn from all training documents. The network passes over them once, in rounds
that each take another part: each partition goes on from the shared weights with truncated
backpropagation through time, and the weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import mix, text_slices, word_edges, word_endings, word_hashes

HIDDEN = 16
ENDINGS = 48

#: Share of all word occurrences that the words modelled one by one cover.
COVERED = 0.75

#: Words whose counts every task holds; the counts of all others are looked up by a join.
COMMON_WORDS = 200_000

#: Parts that the training documents are dealt into; each round trains on one, together on all.
ROUNDS = 3

#: A task trains on about this many tokens at least, so that the weights it returns stay few.
TASK_TOKENS = 250_000
#: Weights are averaged in pieces of this many numbers, over this many tasks at a time.
PIECE = 1 << 14
JOINED_TASKS = 64

#: Steps of backpropagation, and streams of text side by side: fewer for little text, so that it still has WINDOWS updates.
WINDOW = 16
STREAMS = 256
WINDOWS = 128
#: Levels of the tree whose nodes are all computed for every token, which is cheaper where they are few.
TOP_LEVELS = 3
RATE = 0.1

#: Texts scored side by side, and tokens whose chances are computed at once.
_WIDTH = 1024
_BLOCK = 1 << 13
#: Class of each pair of last bytes.
_ENDING_CLASS = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(ENDINGS)).astype(np.int64)
#: The hash that stands for the end of a text; no word has fewer than one byte.
END = np.uint64(0)

Weights = dict[str, np.ndarray]
#: Per array of weights, the rows that have a gradient and their gradients.
Grads = dict[str, tuple[np.ndarray, np.ndarray]]
#: What is learned; the other arrays among the weights are the tree of outcomes.
LEARNED = ("input", "state", "node", "node_bias")
_HALF = np.float32(0.5)
_BUCKET_BITS = 20
_BUCKET_SHIFT = np.uint64(64 - _BUCKET_BITS)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, hashes and ending classes of all tokens, and text bounds; texts end with END."""
    for first, data, offsets in text_slices(column):
        edges = word_edges(data, offsets)
        words, bounds = word_hashes(data, offsets, edges=edges)
        endings = _ENDING_CLASS.take(word_endings(data, offsets, edges))
        words = np.insert(words, bounds[1:], END)
        yield first, words, np.insert(endings, bounds[1:], 0), bounds + np.arange(len(bounds))


def token_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (its hash), ``ending`` and ``n`` for every distinct token of all texts."""

    def count(batches):
        held, size = [], 0

        def rows():
            words, endings = (np.concatenate(part) for part in zip(*held))
            table = pa.table({"word": words.view(np.int64), "ending": endings.astype(np.int32)})
            met = table.group_by("word", use_threads=False).aggregate([("ending", "max"), ("ending", "count")])
            columns = [met[name].combine_chunks() for name in ("word", "ending_max", "ending_count")]
            return pa.RecordBatch.from_arrays(columns, names=["word", "ending", "n"])

        for batch in batches:
            for _, words, endings, _ in _tokens(batch.column(0)):
                held.append((words, endings))
                size += len(words)
                if size > 4_000_000:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    return docs.select(text_col).mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Counts that scoring needs at hand. ``words`` are sorted; ``place`` is a word's rank by count.

    Words of a rank below ``side`` squared are modelled one by one.
    """

    words: np.ndarray
    counts: np.ndarray
    place: np.ndarray
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray
    side: int

    @property
    def head(self) -> int:
        return self.side**2

    @cached_property
    def buckets(self) -> np.ndarray:
        """Where the words of each value of the first ``_BUCKET_BITS`` bits begin."""
        return np.searchsorted(self.words >> _BUCKET_SHIFT, np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64)).astype(np.int32)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and rank of each word; 0 and a rank beyond the modelled words if it is not held."""
        counts, place = np.zeros(len(words), np.int64), np.full(len(words), self.head)
        bucket = (words >> _BUCKET_SHIFT).astype(np.int64)
        at, end = self.buckets.take(bucket), self.buckets.take(bucket + 1)
        left = np.flatnonzero(at < end)
        at, end = at[left], end[left]
        while len(left):
            same = self.words.take(at) == words.take(left)
            counts[left[same]], place[left[same]] = self.counts.take(at[same]), self.place.take(at[same])
            at += 1
            more = ~same & (at < end)
            left, at, end = left[more], at[more], end[more]
        return counts, place


def build_vocabulary(counts: DataFrame, common: int = COMMON_WORDS) -> Vocabulary:
    """Totals over all counted words, and the ``common`` most frequent ones."""
    top = counts.orderBy(F.desc("n"), "word").limit(common).toArrow()
    words, n = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    endings = np.asarray(top["ending"])
    tokens, distinct = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        tokens[row["ending"]], distinct[row["ending"]] = row["n"], row["words"]
    whole = int(tokens.sum()), int(distinct.sum())
    rank = np.lexsort((words, -n))
    place = np.empty(len(words), dtype=np.int64)
    place[rank] = np.arange(len(words))
    modelled = int(np.searchsorted(np.cumsum(n[rank]), COVERED * whole[0])) + 1
    side = int(np.ceil(np.sqrt(min(modelled, max(len(words), 1)))))
    head = place < side**2
    tokens -= np.bincount(endings[head], n[head], ENDINGS).astype(np.int64)
    distinct -= np.bincount(endings[head], minlength=ENDINGS)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], place[order], *whole, tokens, distinct, side)


def _tree(counts: np.ndarray) -> Weights:
    """A binary tree over all outcomes in which frequent ones lie near the root.

    Its leaves are numbered from the most frequent outcome on (``leaf``), so that they never lie higher than
    those before them. ``below`` has the first leaf below each level, and ``path`` per level and leaf the
    node there times two, plus one if the leaf is on its right. ``top`` has the same for the nodes of the first
    ``TOP_LEVELS`` as 1 (right), -1 (left) or 0 (elsewhere). ``node_bias`` is the log odds of the left sides.
    """
    order = np.argsort(-counts, kind="stable")
    leaf = np.empty(len(order), np.min_scalar_type(len(order)))  # 16 bits, where they do, sort much faster
    leaf[order] = np.arange(len(order))
    counts = counts[order]
    sums = np.concatenate(([0], np.cumsum(counts)))
    depth = np.zeros(len(counts), np.int64)
    low, high = np.array([0]), np.array([len(counts)])
    while len(low):  # halve every group of outcomes by how often they are met
        depth += np.cumsum(np.bincount(low, minlength=len(depth) + 1) - np.bincount(high, minlength=len(depth) + 1))[:-1]
        half = np.clip(np.searchsorted(sums, (sums[low] + sums[high]) / 2), low + 1, high - 1)
        low, high = np.concatenate([low, half]), np.concatenate([half, high])
        low, high = low[high - low > 1], high[high - low > 1]
    depth.sort()
    deepest = int(depth[-1])
    room = np.int64(1) << (deepest - depth)
    code = np.cumsum(room) - room
    below, bias, made = [], [], 0
    path = np.zeros((deepest, len(depth)), np.int32)
    for level in range(deepest):
        first = int(np.searchsorted(depth, level, side="right"))
        turns = code[first:] >> (deepest - level - 1)
        nodes, right = (turns >> 1) - (turns[0] >> 1), turns & 1
        bias.append(np.log(np.bincount(nodes, counts[first:] * (1 - right)) / np.bincount(nodes, counts[first:] * right)))
        below.append(first)
        path[level, first:] = 2 * (nodes + made) + right
        made += len(bias[-1])
    top = np.zeros((len(depth), sum(len(b) for b in bias[:TOP_LEVELS])), np.float32)
    for first, turns in zip(below[:TOP_LEVELS], path):
        top[np.arange(first, len(depth)), turns[first:] >> 1] = 2 * (turns[first:] & 1) - 1
    return {"leaf": leaf, "top": top, "below": np.array(below), "path": path, "node_bias": np.concatenate(bias).astype(np.float32)}


def initial_weights(vocabulary: Vocabulary, seed: int = 0) -> Weights:
    """Small random weights whose biases give every word its share of the training text."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    counts = np.full(vocabulary.head + ENDINGS, 0.5)
    held = vocabulary.place < vocabulary.head
    counts[vocabulary.place[held]] += vocabulary.counts[held]
    counts[vocabulary.head :] += vocabulary.ending_tokens
    return {
        "input": draw(len(counts), 3 * HIDDEN),
        "state": draw(HIDDEN, 3 * HIDDEN),
        "node": draw(len(counts) - 1, HIDDEN) * np.float32(0.1),
        **_tree(counts),
    }


def _halved_gates(w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Scale of the unit's inputs, and its scaled recurrent weights.

    What goes into the gates is halved: a logistic function is a hyperbolic tangent of half its argument.
    """
    scale = np.repeat(np.array([0.5, 1], np.float32), [2 * HIDDEN, HIDDEN])
    return scale, np.ascontiguousarray((w["state"] * scale).T)


def _step(x: np.ndarray, state: np.ndarray, h: np.ndarray, u: np.ndarray, new: np.ndarray) -> None:
    """One step of the gated unit from state ``h`` to ``new``, with a column per text.

    Turns the inputs ``x`` into both gates and the candidate; ``u`` takes the recurrent parts.
    """
    np.matmul(state, h, out=u)
    gates, n = x[: 2 * HIDDEN], x[2 * HIDDEN :]
    gates += u[: 2 * HIDDEN]
    np.tanh(gates, out=gates)
    gates *= _HALF
    gates += _HALF
    n += gates[HIDDEN:] * u[2 * HIDDEN :]
    np.tanh(n, out=n)
    np.subtract(h, n, out=new)
    new *= gates[:HIDDEN]
    new += n


def _sums(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the sorted ``keys`` is first met, and the sum of the rows of ``values`` under it."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    pairs = values.view(np.complex64)  # adds two columns at a time
    return first, np.add.reduceat(pairs, first, axis=0).view(np.float32)


def _log_chances(w: Weights, h: np.ndarray, leaves: np.ndarray, grads: Grads | None = None) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Natural log probability of each token (of its ending only, for words outside the modelled ones).

    Tokens are given by their leaves, in ascending order. With ``grads`` the gradients of the tree's
    weights are put there, and that of the states is returned in place of the probabilities.
    """
    sides = w["top"].take(leaves, axis=0)
    top = np.arange(sides.shape[1])
    against = (h @ w["node"][: len(top)].T + w["node_bias"][: len(top)]) * sides
    ratio = 1 + np.exp(np.minimum(against, 80, out=against), out=against)
    found = np.zeros(len(leaves))
    met, node, bias = [top], [], []
    if grads is None:
        odds = np.full(len(leaves), 0.5 ** len(top))  # nodes off the path have a ratio of 2
        for start in np.searchsorted(leaves, w["below"][:TOP_LEVELS]):
            odds[start:] *= 2
        for column in ratio.T:
            odds *= column
    else:
        error = sides - sides / ratio
        back = error @ w["node"][: len(top)]
        node.append(error.T @ h)
        bias.append(error.sum(axis=0))
    for level, start in enumerate(np.searchsorted(leaves, w["below"][TOP_LEVELS:]).tolist(), TOP_LEVELS):
        if start == len(leaves):
            break
        turns, states = w["path"][level].take(leaves[start:]), h[start:]
        nodes, right = turns >> 1, (turns & 1).astype(np.float32)
        weights = w["node"].take(nodes, axis=0)
        against = np.einsum("ij,ij->i", weights, states)
        against += w["node_bias"].take(nodes)
        against *= 2 * right - 1
        ratio = np.exp(np.minimum(against, 80, out=against), out=against)
        ratio += 1
        if grads is None:
            odds[start:] *= ratio
            if level % 8 == 7:  # before the product can overflow
                found -= np.log(odds)
                odds[:] = 1
            continue
        error = (2 * right - 1) * (1 - 1 / ratio)
        weights *= error[:, None]
        back[start:] += weights
        first, sums = _sums(np.multiply(states, error[:, None], out=weights), nodes)
        met.append(nodes[first])
        node.append(sums)
        bias.append(np.add.reduceat(error, first))
    if grads is None:
        return found - np.log(odds), None
    at = np.concatenate(met)
    grads["node"], grads["node_bias"] = (at, np.concatenate(node)), (at, np.concatenate(bias))
    return None, back


def _windows(texts: list[np.ndarray], streams: int, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """Texts side by side, longest first: (text numbers, tokens by step and text, which are real, first window)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    joined, firsts = np.concatenate([np.zeros(0, np.int64), *texts]), np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    for k in range(0, len(order), streams):
        group = order[k : k + streams]
        lengths = sizes[group]
        for start in range(0, int(lengths[0]), steps):
            live = group[: int(np.searchsorted(-lengths, -start, side="left"))]
            at = np.arange(start, min(start + steps, int(lengths[0])))[:, None]
            yield live, joined.take(np.minimum(firsts[live] + at, len(joined) - 1)), at < sizes[live], start == 0


def _put_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``table[at] = rows``, with each row copied as one item."""
    item = np.dtype((np.void, table[:1].nbytes))
    table.reshape(len(table), -1).view(item)[:, 0][at] = rows.reshape(len(rows), -1).view(item)[:, 0]


def _streams(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All texts in a row, cut into equal streams side by side: (tokens by step and stream, which begin a text, which are real).

    A text that runs over the end of a stream goes on in the next one from an empty state.
    """
    joined = np.concatenate(texts)
    begins = np.zeros(len(joined), bool)
    begins[np.cumsum([0] + [len(t) for t in texts[:-1]])] = True
    streams = min(max(len(joined) // (WINDOW * WINDOWS), 16), STREAMS)
    cuts = np.arange(streams + 1) * len(joined) // streams
    for start in range(0, int(np.diff(cuts).max()), WINDOW):
        at = cuts[:-1] + np.arange(start, start + WINDOW)[:, None]
        real = at < cuts[1:]
        at = np.minimum(at, len(joined) - 1)
        yield joined[at], begins[at], real


def train_on(w: Weights, texts: list[np.ndarray], rate: float = RATE) -> int:
    """Train ``w`` in place with truncated backpropagation; returns the tokens seen.

    Every row of weights slows down by the squares of its own gradients (Adagrad), so rare words keep
    learning fast; rows that a window does not hold rest.
    """
    texts = [w["leaf"].take(t) for t in texts if len(t)]
    if not texts:
        return 0
    squares = {k: np.zeros((len(w[k]), *[1] * (w[k].ndim - 1)), np.float32) for k in LEARNED}
    h = None
    for leaves, begins, real in _streams(texts):
        steps, wide = leaves.shape
        scale, state = _halved_gates(w)
        x = w["input"].take(leaves, axis=0)
        x *= scale
        x = np.ascontiguousarray(x.transpose(0, 2, 1))
        u, before = np.empty_like(x), np.empty((steps, HIDDEN, wide), np.float32)
        goes_on = (~begins).astype(np.float32)
        h = np.zeros((HIDDEN, wide), np.float32) if h is None else h
        for t in range(steps):
            np.multiply(h, goes_on[t], out=before[t])
            _step(x[t], state, before[t], u[t], h)
        grads: Grads = {}
        states = before.transpose(0, 2, 1).reshape(-1, HIDDEN)
        order = np.argsort(leaves, axis=None, kind="stable")
        if not real.all():
            order = order[real.ravel()[order]]
        ranked = leaves.ravel().take(order)
        back = np.zeros_like(states)
        back[order] = _log_chances(w, states.take(order, axis=0), ranked, grads)[1]
        back = np.ascontiguousarray(back.reshape(steps, wide, HIDDEN).transpose(0, 2, 1))
        x = x.reshape(steps, 3, HIDDEN, wide)
        z, r, n = x[:, 0], x[:, 1], x[:, 2]
        slope, rest = np.empty_like(x), 1 - z
        np.multiply(rest, 1 - n * n, out=slope[:, 2])
        np.multiply(before - n, rest * z, out=slope[:, 0])
        np.multiply(slope[:, 2] * r, (1 - r) * u[:, 2 * HIDDEN :], out=slope[:, 1])
        inner = slope.copy()
        inner[:, 2] *= r
        dh, after = np.zeros_like(h), np.empty_like(before)
        for t in range(steps - 1, -1, -1):
            after[t] = dh
            inner[t] *= dh
            dh *= z[t]
            dh += w["state"] @ inner[t].reshape(-1, wide)
            dh += back[t]
            dh *= goes_on[t]
        slope *= after[:, None]
        to_input = slope.reshape(steps, -1, wide).transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)
        first, sums = _sums(to_input.take(order, axis=0), ranked)
        grads["input"] = ranked[first], sums
        grads["state"] = np.arange(HIDDEN), np.matmul(before, inner.reshape(steps, -1, wide).transpose(0, 2, 1)).sum(axis=0)
        for k, (at, g) in grads.items():
            g /= np.float32(len(order))
            square = squares[k].take(at, axis=0)
            square += g * g if g.ndim == 1 else np.einsum("ij,ij->i", g, g)[:, None] / np.float32(g.shape[1])
            squares[k][at] = square
            g *= np.float32(rate) / (np.sqrt(square) + np.float32(1e-6))
            _put_rows(w[k], at, w[k].take(at, axis=0) - g)
    return sum(len(t) for t in texts)


def _token_ids(vocabulary: Vocabulary, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, place = vocabulary.look_up(words)
    return np.where(place < vocabulary.head, place, vocabulary.head + endings), counts


def _packed(w: Weights) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in LEARNED])


def _unpacked(data: np.ndarray, like: Weights) -> Weights:
    cuts = np.cumsum([like[k].size for k in LEARNED])[:-1]
    return like | {k: part.reshape(like[k].shape) for k, part in zip(LEARNED, np.split(data, cuts))}


def _average(table: pa.Table) -> pa.Table:
    """Mean of one piece of some tasks' packed weights, weighted by the tokens behind them."""
    tokens = np.asarray(table["tokens"], dtype=float)
    total = sum(np.frombuffer(b.as_py(), np.float32) * n for b, n in zip(table["weights"], tokens)) / tokens.sum()
    return pa.table({"piece": table["piece"].slice(0, 1), "task": pa.array([table["task"][0].as_py() // JOINED_TASKS], pa.int32()), "tokens": pa.array([int(tokens.sum())]), "weights": pa.array([total.astype(np.float32).tobytes()])})


def train(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS) -> Weights:
    """Train once on every document, in rounds that each take those of one hash of the id."""
    w = initial_weights(vocabulary)
    context = docs.sparkSession.sparkContext
    held = context.broadcast(vocabulary)
    tasks = max(1, vocabulary.tokens // (rounds * TASK_TOKENS))
    schema = "piece int, task int, tokens long, weights binary"
    for turn in range(rounds):
        start = context.broadcast(w)

        def learn(batches, start=start):
            own, seen = {k: v.copy() for k, v in start.value.items()}, 0
            for batch in batches:
                texts = []
                for _, words, endings, bounds in _tokens(batch.column(0)):
                    ids, _ = _token_ids(held.value, words, endings)
                    texts += np.split(ids, bounds[1:-1])
                if texts:
                    seen += train_on(own, texts)
            if seen:
                data = _packed(own)
                pieces = [data[k : k + PIECE].tobytes() for k in range(0, len(data), PIECE)]
                task = [TaskContext.get().partitionId()] * len(pieces)
                yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(task, pa.int32()), pa.array([seen] * len(pieces)), pa.array(pieces)], names=["piece", "task", "tokens", "weights"])

        share = docs.where(F.pmod(F.xxhash64(id_col), F.lit(rounds)) == turn).select(text_col).coalesce(tasks)
        means, left = share.mapInArrow(learn, schema), tasks
        while left > 1:  # step by step, so that no group grows with the number of tasks
            means = means.groupBy("piece", F.floor(F.col("task") / JOINED_TASKS)).applyInArrow(_average, schema)
            left = -(-left // JOINED_TASKS)
        means = means.toArrow().sort_by("piece")
        if means.num_rows:
            w = _unpacked(np.frombuffer(b"".join(means["weights"].to_pylist()), np.float32), w)
    return w


def _text_scores(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text under the network."""
    sums = np.zeros(len(texts))
    scale, state = _halved_gates(w)
    inputs = w["input"] * scale
    h = np.zeros((HIDDEN, 0), np.float32)
    for group, ids, real, new in _windows(texts, _WIDTH, WINDOW):
        h = np.zeros((HIDDEN, len(group)), np.float32) if new else h[:, : len(group)]
        leaves = w["leaf"].take(ids)
        before = np.empty((len(ids) + 1, *h.shape), np.float32)
        before[0] = h
        u = np.empty((3 * HIDDEN, len(group)), np.float32)
        for t, step in enumerate(leaves):
            _step(np.ascontiguousarray(inputs.take(step, axis=0).T), state, before[t], u, before[t + 1])
        h = before[-1]
        states = before[:-1].transpose(0, 2, 1).reshape(-1, HIDDEN)
        order = np.argsort(leaves, axis=None, kind="stable")
        if not real.all():
            order = order[real.ravel()[order]]
        for k in range(0, len(order), _BLOCK):
            part = order[k : k + _BLOCK]
            chances = _log_chances(w, states.take(part, axis=0), leaves.ravel().take(part))[0]
            sums += np.bincount(group[part % len(group)], chances, len(texts))
    return sums


def score_documents(docs: DataFrame, training: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, by the network (``score``) and by word counts (``base_score``).

    Learns from the documents for which ``training`` holds (all by default). Also returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. A token is
    a word or the end of a text, so null and empty texts have one. Without training documents every
    token is unseen.
    """
    taught = docs if training is None else docs.where(training)
    counts = stored(token_counts(taught, text_col))
    vocabulary = build_vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vocabulary, train(taught, vocabulary, id_col, text_col)))
    floor = 0.5 * (vocabulary.distinct + 1)
    base = float(np.log10(max(vocabulary.tokens + floor, 0.5)))

    def score(batches):
        known, w = shared.value
        room = np.log10(known.ending_tokens + 0.5 * (known.ending_words + 1))
        for batch in batches:
            n = batch.num_rows
            texts, rare = [], []
            tokens, held, from_counts, outside = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n), np.zeros(n)
            for first, words, endings, bounds in _tokens(batch.column(1)):
                ids, found = _token_ids(known, words, endings)
                texts += np.split(ids.astype(np.int32), bounds[1:-1])
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                here, size = slice(first, first + len(bounds) - 1), len(bounds) - 1
                logs = np.where(found > 0, np.log10(found + 0.5), 0)
                tokens[here] = np.diff(bounds)
                held[here] = np.bincount(owner, found > 0, size)
                from_counts[here] = np.bincount(owner, logs, size)
                tail = ids >= known.head
                outside[here] = np.bincount(owner[tail], (logs - room[endings])[tail], size)
                missed = found == 0
                cuts = np.concatenate(([0], np.cumsum(np.bincount(owner[missed], minlength=size))))
                rare += np.split(words[missed].view(np.int64), cuts[1:-1])
            chances = _text_scores(w, texts) / np.log(10) + outside
            ends = np.concatenate(([0], np.cumsum([len(r) for r in rare])))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens), pa.array(held), pa.array(from_counts), pa.array(chances), lists],
                names=["doc_id", "n_tokens", "held", "from_counts", "chances", "rare"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, held long, from_counts double, chances double, rare array<long>"
    scored = stored(docs.select(id_col, text_col).mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    asked = scored.select("row", F.explode("rare").alias("word"))
    met = asked.join(counts.select("word", "n"), "word", "left")
    sums = met.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("held") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("from_counts") + logs - F.col("n_tokens") * F.lit(base)).alias("base_score"),
        (F.col("chances") + logs).alias("score"),
    )

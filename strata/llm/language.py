"""Language identification by cross-parsing against suffix automata of labelled text.

For each language a suffix automaton recognises every substring of a sample of its text. A text is
parsed into phrases, each the longest match with that sample from where the last one ended. A text
needs the fewest phrases against its own language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import text_slices

#: Characters of labelled text per language that an automaton is built from, and documents drawn for them.
SAMPLE_CHARS = 24_000
SAMPLE_DOCS = 60

#: Passages that a long document gives, one from a hashed place in each part of equal length.
PASSAGES = 4

#: Letters that are told apart; all other letters count as one.
LETTERS = 61

#: Texts are parsed side by side in pieces of this many characters.
PIECE = 256

UNDETERMINED = "und"


def _fold_table() -> np.ndarray:
    """Lower-case letters by code point; 32 for everything that is not a letter."""
    table = np.full(0x10000, 32, dtype=np.uint16)
    for c in range(0x10000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


_FOLD = _fold_table()
#: Of each code point above U+FFFF, whether it is a letter; all those letters are folded into one.
_HIGH_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x10000, 0x110000)), dtype=bool)


def _folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of a slice with runs of non-letters as one space, and text bounds."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    folded = _FOLD[np.minimum(points, 0xFFFF)]
    high = np.flatnonzero(points > 0xFFFF)
    folded[high] = np.where(_HIGH_LETTERS[points[high] - 0x10000], 0xFFFF, 32)
    ends = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    keep = np.ones(len(folded), dtype=bool)
    keep[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
    return folded[keep], np.concatenate(([0], np.cumsum(keep)))[ends]


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a sequence, one row per state; 0 means none.

    State 1 is the root; every path from it spells a substring of the sequence.
    """
    moves: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = 1
    for c in symbols.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p:
            q = moves[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.zeros((len(moves), width), dtype=np.uint16 if len(moves) < 1 << 16 else np.uint32)
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, c] = to
    return table


@dataclass(frozen=True)
class LanguageModel:
    """Symbol of each character, and per language its automaton and the length of its sample."""

    symbols: np.ndarray
    languages: list[str]
    automata: list[np.ndarray]
    lengths: list[int]


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", training: Column | None = None, chars: int = SAMPLE_CHARS, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Build one automaton per language from at most ``sample_docs`` documents labelled with it.

    The documents are drawn by a hash of their id. Each gives an equal share of ``chars``, in passages
    from all over its text, or its whole text if that is no longer. Rows without a language or without letters teach nothing.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    if training is not None:
        known = known.where(training)
    share, length = chars // sample_docs, F.length(text_col)
    size, part = max(share // PASSAGES - 1, 1), F.floor(length / PASSAGES).cast("int")
    starts = [1 + k * part + F.pmod(F.xxhash64(id_col, F.lit(k)), F.greatest(part - size, F.lit(1))).cast("int") for k in range(PASSAGES)]
    passages = F.concat_ws(" ", *(F.substr(F.col(text_col), start, F.lit(size)) for start in starts))
    draw = F.struct(F.xxhash64(id_col).alias("draw"), F.when(length <= share, F.col(text_col)).otherwise(passages).alias("text"))
    pieces = known.select(F.col(lang_col).alias("lang"), draw.alias("piece"), F.pmod(F.xxhash64(id_col), F.lit(sample_docs)).alias("slot"))
    picked = pieces.groupBy("lang", "slot").agg(F.min("piece").alias("piece")).select("lang", "slot", "piece.text").orderBy("lang", "slot").collect()
    texts: dict[str, np.ndarray] = {}
    for row in picked:
        data = np.frombuffer(row["text"].encode(), dtype=np.uint8)
        folded, _ = _folded(data, np.array([0, len(data)]))
        texts[row["lang"]] = np.concatenate([texts.get(row["lang"], np.zeros(0, np.uint16)), folded])
    every = np.concatenate([np.zeros(0, np.uint16), *texts.values()])
    letters, counts = np.unique(every[every != 32], return_counts=True)
    common = letters[np.argsort(-counts, kind="stable")][:LETTERS]
    symbols = np.ones(0x10000, dtype=np.uint8)
    symbols[32] = 0
    symbols[common] = np.arange(2, 2 + len(common))
    names = sorted(texts)
    return LanguageModel(symbols, names, [suffix_automaton(symbols[texts[k]], LETTERS + 3) for k in names], [len(texts[k]) for k in names])


def phrase_counts(pieces: np.ndarray, automaton: np.ndarray) -> np.ndarray:
    """Phrases that each row of ``pieces`` needs; symbols of the last column value pad short rows."""
    width = automaton.shape[1]
    flat = automaton.ravel()
    state = np.full(pieces.shape[1], 1, dtype=np.int64)
    phrases = np.zeros(pieces.shape[1], dtype=np.int32)
    for symbol in pieces:
        state = flat[state * width + symbol].astype(np.int64)
        ended = np.flatnonzero(state == 0)
        if len(ended):
            phrases[ended] += 1
            state[ended] = np.maximum(flat[width + symbol[ended].astype(np.int64)], 1)
    return phrases


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every text, read whole.

    Phrases are normalised to the bits that point into the sample: phrases times log2 of its
    length. The score is the share of phrases saved against the second-best language (0 to 1); of
    equal languages the first by name wins. ``und`` stands for null texts and texts without a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        known = shared.value
        pad = LETTERS + 2
        scale = np.log2(np.maximum(np.array(known.lengths, dtype=float), 2))[:, None]
        for batch in batches:
            names, scores = [], []
            for _, data, offsets in text_slices(batch.column(1), 1 << 20):
                folded, bounds = _folded(data, offsets)
                n = len(offsets) - 1
                lettered = np.concatenate(([0], np.cumsum(folded != 32)))[bounds]
                lengths = np.diff(bounds)
                per_text = -(-lengths // PIECE)
                owner = np.repeat(np.arange(n), per_text)
                order = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                at = (bounds[:-1][owner] + order * PIECE)[None, :] + np.arange(PIECE)[:, None]
                symbols = known.symbols[folded] if len(folded) else np.zeros(1, np.uint8)
                pieces = np.where(at < bounds[1:][owner][None, :], symbols[np.minimum(at, len(symbols) - 1)], pad).astype(np.uint8)
                filled = np.minimum(lengths[owner] - order * PIECE, PIECE)
                bits = np.empty((len(known.languages), n))
                for k, automaton in enumerate(known.automata):
                    padding = PIECE - filled
                    bits[k] = np.bincount(owner, phrase_counts(pieces, automaton) - padding + 1, n)
                bits *= scale
                has_letter = np.diff(lettered) > 0
                if not known.languages:
                    has_letter[:] = False
                ranked = np.sort(bits, axis=0) if len(bits) > 1 else None
                best = bits.argmin(axis=0) if len(bits) else np.zeros(n, int)
                for i in range(n):
                    names.append(known.languages[best[i]] if has_letter[i] else UNDETERMINED)
                    scores.append(0.0 if not has_letter[i] else 1.0 if ranked is None else float(1 - ranked[0, i] / max(ranked[1, i], 1e-9)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double")

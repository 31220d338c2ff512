"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased. Hashes are computed over the UTF-8 bytes of a whole slice
of texts, so the cost per word does not include a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The same definition of a word for Spark's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Separators that also take ASCII punctuation and control characters out of words.
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[:128] = [not chr(c).isalnum() for c in range(128)]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: What each byte adds to a hash; never 0.
_DIGIT = _LOWER.astype(np.uint64) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 2 * SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= 16 * SLICE_BYTES:  # a table for one huge text is not kept
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; distinct inputs stay distinct."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of whole texts: (first row, UTF-8 bytes, text offsets).

    Null texts count as empty. A text longer than ``slice_bytes`` is a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(ends, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_edges(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a slice begins and ends; no word runs from one text into the next."""
    inside = (~separators).take(data)
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    starts[heads] = inside[heads]
    ends[tails] = inside[tails]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE, edges: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of a slice, and where each text's words begin (one more entry than texts).

    ``separators`` says of each byte whether it stands between words; white space by default. ``edges``
    are the words' :func:`word_edges`, if they are known.
    """
    n = len(data)
    first, last = edges or word_edges(data, offsets, separators)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_DIGIT.take(data) * _power_table(_BASE, n)[:n], out=sums[1:])
    hashes = mix((sums[last] - sums[first]) * _power_table(_INVERSE, n)[first])
    return hashes, np.searchsorted(first, offsets)


def word_endings(data: np.ndarray, offsets: np.ndarray, edges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The last two bytes of each word of a slice as one number; of a one-byte word, that byte alone."""
    first, last = edges or word_edges(data, offsets)
    before = np.where(last - first > 1, _LOWER[data[last - 2]] if len(last) else 0, 0)
    return _LOWER[data[last - 1]].astype(np.int64) + 256 * before.astype(np.int64)


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word sequences of each text, and where each text's sequences begin.

    With ``whole_if_shorter``, a text of fewer than n words has all its words as one sequence.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - n + 1, 0)
    total = len(hashes) - n + 1
    if total > 0:
        h = np.full(total, n, dtype=np.uint64)
        for j in range(n):
            h = mix(h * np.uint64(_BASE) + hashes[j : j + total])
        keep = np.zeros(total + 1, dtype=np.int64)
        np.add.at(keep, np.minimum(bounds[:-1][counts > 0], total), 1)
        np.add.at(keep, np.minimum((bounds[:-1] + counts)[counts > 0], total), -1)
        h = h[np.cumsum(keep[:-1]) > 0]
    else:
        h = np.zeros(0, dtype=np.uint64)
    starts = np.concatenate(([0], np.cumsum(counts)))
    if whole_if_shorter and (short := np.flatnonzero((lengths > 0) & (lengths < n))).size:
        whole = np.empty(len(short), dtype=np.uint64)
        for k, i in enumerate(short):
            one = np.full(1, lengths[i], dtype=np.uint64)
            for word in hashes[bounds[i] : bounds[i + 1]]:
                one = mix(one * np.uint64(_BASE) + word)
            whole[k] = one[0]
        h = np.insert(h, starts[short], whole)
        counts[short] = 1
        starts = np.concatenate(([0], np.cumsum(counts)))
    return h, starts

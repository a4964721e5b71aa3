"""Word hashes of whole Arrow text columns, computed on their UTF-8 bytes.

A word is a run of digits, ASCII letters and non-ASCII characters; ASCII letters
compare without case. No Python string is made per word or per document, so the
cost per byte is the same for short and very long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; slabs end at a byte outside words.
SLAB_BYTES = 1 << 20

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
IS_WORD = _DIGIT | _LOWER | _UPPER | (_BYTES >= 0x80)
FOLD = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of splitmix64: a bijection whose output bits look independent."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(FOLD.astype(np.uint64) + np.uint64(1))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse, at least n + 1 of them."""
    size = max(SLAB_BYTES, n) + 1
    kept = _powers.get(0)
    if kept is None or len(kept[0]) < size:
        tables = []
        for base in (_RADIX, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        kept = tables[0], tables[1]
        if size == SLAB_BYTES + 1:
            _powers[0] = kept
    return kept


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of a batch in text order; ``first[i]:first[i + 1]`` are those of row i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _slabs(data: np.ndarray, rows: np.ndarray):
    """Cut the bytes into slabs that end outside words or at the end of a row."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(n, lo + SLAB_BYTES)
        if hi < n:
            outside = np.flatnonzero(~IS_WORD[data[lo:hi]])
            row_end = int(rows[np.searchsorted(rows, hi, side="right") - 1])
            cut = max(row_end, lo + int(outside[-1]) + 1 if len(outside) else lo)
            while cut <= lo:  # one very long word: go on to where it or its row ends
                stop = int(rows[np.searchsorted(rows, hi, side="right")])
                ahead = data[hi : min(stop, hi + SLAB_BYTES)]
                outside = np.flatnonzero(~IS_WORD[ahead])
                hi += int(outside[0]) if len(outside) else len(ahead)
                cut = hi if len(outside) or hi >= stop else lo
            hi = cut
        yield lo, hi
        lo = hi


def pieces(batch: pa.RecordBatch, column: str, limit: int = 4 << 20):
    """Split a batch into row ranges of about ``limit`` bytes of text; a longer text stands alone."""
    text = batch.column(column).cast(pa.large_string())
    if len(text) == 0:
        return
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    lo = 0
    while lo < len(text):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, side="right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def words_of(column: pa.Array) -> Words:
    """Hash every word of every text in the column."""
    data, rows = text_bytes(column)
    hashes, starts, ends = [], [], []
    for lo, hi in _slabs(data, rows):
        part = data[lo:hi]
        inside = IS_WORD[part]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        cuts = rows[np.searchsorted(rows, lo) : np.searchsorted(rows, hi)] - lo
        before[cuts] = False
        begin = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        after[cuts[cuts > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        powers, inverse = _power_tables(len(part))
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CODE[part] * powers[: len(part)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * inverse[begin]))
        starts.append(begin + lo)
        ends.append(end + lo)
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(rows), np.int64))
    start = np.concatenate(starts)
    return Words(np.concatenate(hashes), start, np.concatenate(ends), np.searchsorted(start, rows))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the row bounds among them.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(bounds[-1]) - bounds[row] + first[row]
    length = np.minimum(counts, size)[row]
    out = length.astype(np.uint64)
    for k in range(size):
        has = k < length
        part = h[np.minimum(at + k, len(h) - 1)] if len(h) else h
        out = np.where(has, mix(out * np.uint64(0xD6E8FEB86659FD93) + part), out)
    return out, bounds

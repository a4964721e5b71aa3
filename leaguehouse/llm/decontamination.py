"""Find benchmark passages inside documents, with edits, by the q-gram lemma.

Texts are compared as lower-case words with one space between them. Each
benchmark text is cut into overlapping windows of 100 bytes. A region that holds
a window of m bytes with at most e edits shares at least m + 1 - q(e + 1) of its
q-grams, all on diagonals (text position minus window position) at most e apart.
Shared q-grams are therefore counted in overlapping diagonal bands; bands below
that count are out, and banded alignment verifies the rest.

One edit in twelve bytes is allowed. Benchmark texts under 20 bytes name nothing
in particular and match nothing. Null and empty texts match nothing. The
benchmark goes to the tasks in blocks of at most ``BLOCK_BYTES``; every
document is held against every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.words import FOLD, IS_WORD, mix, pieces, text_bytes

Q = 10
WINDOW, STRIDE, SHORTEST = 100, 50, 20
EDIT_SHARE = 0.08
MAX_EDITS = int(WINDOW * EDIT_SHARE)
#: Bands are twice as wide as their distance, so e neighbouring diagonals always share one.
BAND = MAX_EDITS + 1
BLOCK_BYTES = 8 << 20


def plain_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words and single spaces of all rows, where each byte stood, and the row bounds.

    Each row ends with a space.
    """
    data, rows = text_bytes(column)
    inside = IS_WORD[data]
    before = np.ones_like(inside)
    before[1:] = inside[:-1]
    ends = rows[1:-1][rows[1:-1] < len(data)]
    before[ends] = True  # the first byte of a row is kept, so that rows stay apart
    at = np.flatnonzero(inside | before)
    return np.where(inside, FOLD[data], 32).astype(np.uint8)[at], at, np.searchsorted(at, rows)


def grams(text: np.ndarray) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    wide = text.astype(np.uint64)
    pair = wide[:-1] | (wide[1:] << np.uint64(8))
    four = pair[:-2] | (pair[2:] << np.uint64(16))
    eight = four[:-4] | (four[4:] << np.uint64(32))
    return mix(eight[: len(text) - Q + 1] + np.uint64(0x9E3779B97F4A7C15) * pair[8 : len(text) - Q + 9])


@dataclass
class Passages:
    """The windows of a block of benchmark texts and an index of their q-grams."""

    items: np.ndarray  # item id of each window
    patterns: np.ndarray  # bytes of each window, padded with zeros
    lengths: np.ndarray
    edits: np.ndarray
    least: np.ndarray  # shared q-grams a match needs
    keys: np.ndarray  # sorted distinct q-gram hashes
    bounds: np.ndarray  # postings of key i: bounds[i] to bounds[i + 1]
    windows: np.ndarray
    places: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, texts: pa.Array) -> Passages:
        text, _, rows = plain_bytes(texts)
        items, patterns, lengths, hashes, windows, places = [], [], [], [], [], []
        for item, lo, hi in zip(ids, rows[:-1], rows[1:], strict=True):
            own = text[lo:hi]
            own = own[np.argmax(own != 32) :][: len(own)]
            while len(own) and own[-1] == 32:
                own = own[:-1]
            if len(own) < SHORTEST:
                continue
            last = max(0, len(own) - WINDOW)
            for start in sorted({*range(0, last + 1, STRIDE), last}):
                part = own[start : start + WINDOW]
                found = grams(part)
                hashes.append(found)
                windows.append(np.full(len(found), len(items)))
                places.append(np.arange(len(found)))
                items.append(item)
                lengths.append(len(part))
                patterns.append(np.pad(part, (0, WINDOW - len(part))))
        m = np.array(lengths, np.int64)
        edits = np.minimum((m * EDIT_SHARE).astype(np.int64), (m - Q) // Q)
        every = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(every, kind="stable")
        keys, first = np.unique(every[order], return_index=True)
        flat = [np.concatenate([np.zeros(0, np.int64), *x])[order] for x in (windows, places)]
        return Passages(
            np.array(items, np.int64), np.array(patterns, np.uint8).reshape(-1, WINDOW), m, edits, m + 1 - Q * (edits + 1),
            keys, np.append(first, len(every)), *flat,
        )


def _align(text: np.ndarray, lows: np.ndarray, highs: np.ndarray, starts: np.ndarray, index: Passages, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edits that turn each window into a part of the text near ``starts``, and where that part ends.

    Only cells on the band's diagonals and MAX_EDITS to either side are filled;
    bytes outside ``lows`` to ``highs`` match nothing.
    """
    width = 2 * BAND + 2 * MAX_EDITS + 1
    offsets = np.arange(width)
    pattern, lengths = index.patterns[window], index.lengths[window]
    cost = np.zeros((len(window), width), np.int64)
    best, end = np.full(len(window), WINDOW), np.zeros(len(window), np.int64)
    for i in range(int(lengths.max(initial=0))):
        at = (starts - MAX_EDITS + i)[:, None] + offsets
        there = (at >= lows[:, None]) & (at < highs[:, None])
        same = there & (text[np.clip(at, 0, len(text) - 1)] == pattern[:, i, None])
        step = cost + ~same
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - offsets, axis=1) + offsets
        done = lengths == i + 1
        if done.any():
            column = cost[done].argmin(axis=1)
            best[done] = cost[done, column]
            end[done] = starts[done] - MAX_EDITS + i + 1 + column
    return best, end


def matches(column: pa.Array, index: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, window, start byte, end byte and edits of every verified window in a text column."""
    none = np.zeros(0, np.int64)
    text, origin, rows = plain_bytes(column)
    found = grams(text)
    if not len(found) or not len(index.keys):
        return none, none, none, none, none
    # A small table of flags answers most look-ups before the search among all keys.
    flags = np.zeros(1 << 20, bool)
    flags[(index.keys >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(flags[(found >> np.uint64(44)).astype(np.int64)])
    key = np.minimum(np.searchsorted(index.keys, found[at]), len(index.keys) - 1)
    known = index.keys[key] == found[at]
    at, key = at[known], key[known]
    # A match has enough shared q-grams within its own length, on whatever diagonal.
    span, least = WINDOW + MAX_EDITS, int(index.least.min())
    dense = np.searchsorted(at, at + span) - np.arange(len(at)) >= least
    reach = np.where(dense, at + span, 0)
    inside = np.maximum.accumulate(reach) > at if len(at) else dense
    at, key = at[inside], key[inside]
    count = index.bounds[key + 1] - index.bounds[key]
    ends = np.cumsum(count)
    posting = np.arange(ends[-1] if len(ends) else 0) + np.repeat(index.bounds[key] - ends + count, count)
    window, diagonal = index.windows[posting], np.repeat(at, count) - index.places[posting] + WINDOW
    band = diagonal // BAND
    wide = len(text) + 2 * WINDOW
    keys, shared = np.unique(np.concatenate([window * wide + band, window * wide + band - 1]), return_counts=True)
    window, band = keys // wide, keys % wide
    enough = (shared >= index.least[window]) & (band < wide - 1)
    window, starts = window[enough], band[enough] * BAND - WINDOW
    if not len(window):
        return none, none, none, none, none
    # The middle of the window lies in the row that the match is in.
    middle = np.clip(starts + BAND + index.lengths[window] // 2, 0, len(text) - 1)
    row = np.searchsorted(rows, middle, side="right") - 1
    edits, end = _align(text, rows[row], rows[row + 1], starts, index, window)
    good = edits <= index.edits[window]
    row, window, end, edits = row[good], window[good], end[good], edits[good]
    start = np.maximum(end - index.lengths[window], rows[row])
    data_rows = text_bytes(column)[1]
    return row, window, origin[start] - data_rows[row], origin[np.minimum(end, rows[row + 1]) - 1] + 1 - data_rows[row], edits


def passage_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[Passages]:
    """Index the benchmark (item_id, text) in blocks of about ``block_bytes`` of text."""
    known = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string").alias("text"))
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    blocks = []
    for k in range(n):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().toArrow()
        if part.num_rows:
            blocks.append(Passages.of(part["item_id"].to_numpy(), part["text"].combine_chunks()))
    return blocks


def _chars(text: bytes, at: int) -> int:
    return len(text[:at].decode("utf-8", "ignore"))


def _finder(index: Passages) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 2 << 20):
                merged: dict[tuple[int, int], list[int]] = {}
                for row, window, start, end, edits in zip(*matches(batch.column("text"), index), strict=True):
                    key = int(row), int(index.items[window])
                    span = merged.setdefault(key, [int(start), int(end), int(edits)])
                    merged[key] = [min(span[0], int(start)), max(span[1], int(end)), max(span[2], int(edits))]
                spans = []
                for (row, _), (start, end, _) in merged.items():
                    raw = batch.column("text")[row].as_py().encode()
                    spans.append((_chars(raw, start), _chars(raw, end)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([r for r, _ in merged], pa.int64())),
                    pa.array([i for _, i in merged], pa.int64()),
                    pa.array([s for s, _ in spans], pa.int64()), pa.array([e for _, e in spans], pa.int64()),
                    pa.array([x[2] for x in merged.values()], pa.int64()),
                ], names=["doc_id", "item_id", "start", "end", "edits"])

    return find


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row and benchmark text found in it.

    ``start`` and ``end`` are characters of the text around all matching windows
    of the benchmark text, ``edits`` the most any of them needed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = [docs.mapInArrow(_finder(index), schema) for index in passage_blocks(benchmark)]
    out = found.pop() if found else docs.limit(0).selectExpr("doc_id", "0L item_id", "0L start", "0L end", "0L edits")
    for more in found:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns unchanged."""
    for index in passage_blocks(benchmark):
        docs = docs.mapInArrow(_cleaner(index), docs.schema)
    return docs


def _cleaner(index: Passages) -> Callable:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 2 << 20):
                keep = np.ones(batch.num_rows, bool)
                keep[matches(batch.column("text"), index)[0]] = False
                yield batch.filter(pa.array(keep))

    return clean


def benchmark_passages(spark: SparkSession, data: str) -> DataFrame:
    """Every place where ``documents`` hold a text of ``benchmark``."""
    return find_passages(spark.read.parquet(f"{data}/documents.parquet"), spark.read.parquet(f"{data}/benchmark.parquet"))

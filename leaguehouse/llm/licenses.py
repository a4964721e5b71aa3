"""License notices in documents, exact phrases and short notices with typing errors.

Exact phrases are looked up in the words of the text. For the notices, up to e
edits are allowed: of e + 1 disjoint pieces of a notice at least one then stands
in the text as it is. The first bytes of the pieces are the seeds; where one
occurs, the regex library matches the whole notice with at most e edits and
gives the place.

Words are runs of digits, letters and non-ASCII characters without the case of
A-Z. Null and empty texts have no words, labels or places and score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.decontamination import Q, grams, plain_bytes
from leaguehouse.llm.words import pieces, words_of

#: Phrases whose words must stand one after the other, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual short notices, as words with single spaces, and their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under the gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under a creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}


@dataclass
class Notice:
    label: str
    length: int
    edits: int
    seeds: list[tuple[int, int]]  # hash of the first bytes of a piece, and where the piece begins
    pattern: regex.Pattern

    @staticmethod
    def of(text: str, label: str) -> Notice:
        edits = len(text) // (Q + 2) - 1
        cuts = [len(text) * k // (edits + 1) for k in range(edits + 1)]
        hashes = grams(np.frombuffer(text.encode(), np.uint8))
        pattern = regex.compile(rb"(?b)(?:%s){e<=%d}" % (regex.escape(text).encode(), edits))
        return Notice(label, len(text), edits, [(int(hashes[c]), c) for c in cuts], pattern)


class Scanner:
    """Finds phrases and notices in Arrow text columns."""

    def __init__(self) -> None:
        self.phrases = [(words_of(pa.array([p])).hashes, label) for p, label in PHRASES.items()]
        self.notices = [Notice.of(text, label) for text, label in NOTICES.items()]
        seeds = sorted((h, i, at) for i, n in enumerate(self.notices) for h, at in n.seeds)
        self.seeds = np.array([s[0] for s in seeds], np.uint64)
        self.seed_of = [s[1:] for s in seeds]

    def exact(self, hashes: np.ndarray, first: np.ndarray) -> list[tuple[int, int, str]]:
        """Row, word number and label of each exact phrase."""
        found = []
        for phrase, label in self.phrases:
            n = len(phrase)
            at = np.flatnonzero(hashes[: max(0, len(hashes) - n + 1)] == phrase[0])
            for k in range(1, n):
                at = at[hashes[at + k] == phrase[k]]
            row = np.searchsorted(first, at, side="right") - 1
            inside = at + n <= first[row + 1]
            found += [(int(r), int(a - first[r]), label) for r, a in zip(row[inside], at[inside], strict=True)]
        return found

    def fuzzy(self, column: pa.Array) -> list[tuple[int, int, int, str, int, int]]:
        """Row, first word, words, label, edits and allowed edits of each notice."""
        text, _, rows = plain_bytes(column)
        found = grams(text)
        flags = np.zeros(1 << 16, bool)
        flags[(self.seeds >> np.uint64(48)).astype(np.int64)] = True
        hits = np.flatnonzero(flags[(found >> np.uint64(48)).astype(np.int64)])
        hits = hits[np.isin(found[hits], self.seeds)]
        done: dict[tuple[int, int], int] = {}
        out = []
        for hit in hits:
            row = int(np.searchsorted(rows, hit, side="right")) - 1
            k = int(np.searchsorted(self.seeds, found[hit]))
            while k < len(self.seeds) and self.seeds[k] == found[hit]:
                which, place = self.seed_of[k]
                k += 1
                notice = self.notices[which]
                if hit < done.get((row, which), 0):
                    continue
                lo = max(int(rows[row]), int(hit) - place - notice.edits, done.get((row, which), 0))
                hi = min(int(rows[row + 1]), int(hit) - place + notice.length + notice.edits)
                match = notice.pattern.search(text[lo:hi].tobytes())
                if match:
                    done[row, which] = lo + match.end()
                    own = text[int(rows[row]) : lo + match.end()].tobytes()
                    # A text may begin outside words, which leaves a space before its first word.
                    before = own[: match.start() + lo - int(rows[row])].split()
                    out.append((row, len(before), len(match.group().split()), notice.label, sum(match.fuzzy_counts), notice.edits))
        return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for whole in batches:
        for batch in pieces(whole, "text", 2 << 20):
            words, n = words_of(batch.column("text")), batch.num_rows
            base: list[list[tuple[int, str]]] = [[] for _ in range(n)]
            for row, at, label in scanner.exact(words.hashes, words.first):
                base[row].append((at, label))
            notices: list[list[dict]] = [[] for _ in range(n)]
            scores = [1.0 if b else 0.0 for b in base]
            for row, at, count, label, edits, allowed in scanner.fuzzy(batch.column("text")):
                notices[row].append({"label": label, "first_word": at, "words": count, "edits": edits})
                scores[row] = max(scores[row], 1 - 0.5 * edits / (allowed + 1))
            exact = [sorted({label for _, label in b}) for b in base]
            every = [sorted({*e, *(x["label"] for x in f)}) for e, f in zip(exact, notices, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.array([len(b) for b in base], pa.int64()),
                pa.array([min((a for a, _ in b), default=None) for b in base], pa.int64()),
                pa.array([max((a for a, _ in b), default=None) for b in base], pa.int64()),
                pa.array([",".join(e) for e in exact]), pa.array([",".join(e) for e in every]), pa.array(scores, pa.float64()),
                pa.array(notices, pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64())]))),
            ], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of each row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the exact
    phrases, ``notices`` has the place and edits of each short notice, ``labels``
    all labels, and ``score`` is 1 for an exact find and less with edits.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label: string, first_word: long, words: long, edits: long>>",
    )


def document_licenses(spark: SparkSession, data: str) -> DataFrame:
    """License notices of all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{data}/documents.parquet"))

"""The language of a text by Kneser-Ney character models, one per language.

A model gives the probability of each letter, and of a word's end, after up to four
letters of the same word; a longer history is interpolated with shorter ones, and shorter
ones count in how many contexts a letter was seen instead of how often. A text gets the
language whose model needs the fewest bits per letter. Anything but letters and marks only
separates words, and case does not matter.

Every letter has a hash of 12 bits and a letter sequence the hashes side by side. A model
is a sorted array of such hashes per length, with the probabilities beside it. Counts cover
all texts given. A sequence has a place of its own in the model if it makes up ``LEAST_SHARE``
of its language's sequences of that length, so there are at most ``1 / LEAST_SHARE`` of them
however large the corpus; the shorter histories speak for the others.

A tenth of the texts calibrates what the rest has taught: how far a difference in bits can
be trusted, and how many bits a text of each language needs at most. A text that needs more
is rejected: it is probably in none of the languages.

A null text, and one without a letter, is ``und``: undetermined, with score 0, rejected. So
is every text if there is nothing to learn from. Of equally good languages the first by
code point is returned. Rows without a language or text teach nothing.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.llm.words import pieces
from leaguehouse.session import discard, store

ORDER = 5
LEAST_SHARE = 4e-6
UNDETERMINED = "und"
#: The share of a language's own texts that its limit accepts.
ACCEPTED_SHARE = 0.99

_BITS = 12
_SYMBOLS = 1 << _BITS
#: How much of the evidence to believe; letters of a text are far from independent.
_TRUST = [2.0**-i for i in range(12)]


@lru_cache(maxsize=1)
def _letter_hashes() -> np.ndarray:
    """The hash of every character: 0 outside letters and marks, equal for both cases."""
    out = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] in "LM":
            out[code] = 1 + ord(char.lower()[0]) % (_SYMBOLS - 1)
    return out


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each letter and word end of the texts, and where each text's begin.

    A sequence reaches back to the start of its word, by at most ORDER letters in all.
    """
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    letters = _letter_hashes()[codes]
    kept = letters > 0
    kept[1:] |= letters[:-1] > 0  # one word end after each word
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    starts = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
    letters = letters[kept]
    out = letters.copy()
    inside = np.ones(len(letters), bool)
    for back in range(1, ORDER):
        inside[:back] = False
        before = np.zeros_like(letters)
        before[back:] = letters[:-back]
        out |= np.where(inside, before, 0) << (_BITS * back)
        inside &= before > 0
    return out, starts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each sequence occurs per language in each piece of the input."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            for lang, texts in batch.to_pandas().groupby("lang")["text"]:
                places, found = pd.factorize(sequences(texts.tolist())[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(np.bincount(places, minlength=len(found)))], names=["lang", "gram", "n"]
                )


@dataclass
class LanguageModels:
    """Models of all languages; for each length, sorted hashes with one column per language."""

    langs: list[str] = field(default_factory=list)
    grams: list[np.ndarray] = field(default_factory=list)
    #: The part of the probability that comes from this history itself.
    own: list[np.ndarray] = field(default_factory=list)
    histories: list[np.ndarray] = field(default_factory=list)
    #: The part that a history leaves to the next shorter one.
    left: list[np.ndarray] = field(default_factory=list)
    trust: float = 1.0
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    limit: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last letter of each sequence."""
        p = np.full((len(grams), len(self.langs)), 1 / _SYMBOLS)
        for k in range(1, ORDER + 1):
            short = grams & ((1 << (_BITS * k)) - 1)
            p *= _looked_up(self.histories[k - 1], self.left[k - 1], short >> _BITS, 1.0)
            p += _looked_up(self.grams[k - 1], self.own[k - 1], short, 0.0)
        return -np.log2(p)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter that each language needs for each text, and the number of letters and word ends."""
        found, starts = sequences(texts)
        places, distinct = pd.factorize(found)
        bits = self.bits(distinct)
        total = np.zeros((len(texts), len(self.langs)))
        filled = np.diff(starts) > 0
        if filled.any():
            for lang in range(len(self.langs)):
                total[filled, lang] = np.add.reduceat(bits[places, lang], starts[:-1][filled])
        sizes = np.diff(starts)
        return total / np.maximum(sizes, 1)[:, None], sizes


def _looked_up(hashes: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """The row of ``values`` for each wanted hash in the sorted ``hashes``."""
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where((hashes[at] == wanted)[:, None], values[at], missing)


def _kneser_ney(counts: DataFrame) -> DataFrame:
    """Probabilities of ``counts`` (lang, gram, n): k, lang, gram, history and own."""
    level = counts.withColumn("k", F.lit(ORDER))
    levels = level
    for k in range(ORDER - 1, 0, -1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << (_BITS * k)) - 1))
        # Nothing comes before the first letter of a word, so these keep their plain counts.
        first = F.shiftright("gram", _BITS * (k - 1)) == 0 if k > 1 else F.lit(False)
        level = level.select("lang", gram.alias("gram"), "n").groupBy("lang", "gram").agg(
            F.sum("n").alias("n"), F.count("*").alias("contexts")
        ).select("lang", "gram", F.when(first, F.col("n")).otherwise(F.col("contexts")).alias("n"), F.lit(k).alias("k"))
        levels = levels.unionByName(level)
    once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    sizes = levels.groupBy("k", "lang").agg(F.sum("n").alias("total"), ((once + 0.5) / (once + 2 * twice + 1)).alias("discount"))
    of_history = Window.partitionBy("k", "lang", "history")
    shares = levels.join(sizes, ["k", "lang"]).withColumn("history", F.shiftright("gram", _BITS))
    shares = shares.withColumn("own", F.greatest(F.col("n") - F.col("discount"), F.lit(0.0)) / F.sum("n").over(of_history))
    return shares.where(F.col("n") >= LEAST_SHARE * F.col("total")).select("k", "lang", "gram", "history", "own")


def fit_languages(docs: DataFrame) -> LanguageModels:
    """Learn the languages of ``docs`` (text, lang)."""
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    calibrates = F.pmod(F.xxhash64("text"), F.lit(10)) == 0
    counts = rows.where(~calibrates).mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = store(counts, "letter-sequences")
    table = _kneser_ney(counts).toPandas()
    discard(counts)
    models = LanguageModels(sorted(table["lang"].unique()))
    if not models.langs:
        return models
    for k in range(1, ORDER + 1):
        level = table[table["k"] == k]
        own = level.pivot(index="gram", columns="lang", values="own").reindex(columns=models.langs).fillna(0.0)
        left = 1 - level.groupby(["history", "lang"])["own"].sum().unstack().reindex(columns=models.langs).fillna(0.0)
        models.grams.append(own.index.to_numpy())
        models.own.append(own.to_numpy())
        models.histories.append(left.index.to_numpy())
        models.left.append(np.maximum(left.to_numpy(), 1e-9))
    _calibrate(models, rows.where(calibrates))
    return models


def _calibrate(models: LanguageModels, rows: DataFrame) -> None:
    """Set the trust in differences, and the mean and limit of each language's bits."""
    langs = models.langs

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                entropies, sizes = models.entropies(batch.column("text").to_pylist())
                true = np.array([langs.index(x) if x in langs else -1 for x in batch.column("lang").to_pylist()])
                used = np.flatnonzero((true >= 0) & (sizes > 0))
                own = entropies[used, true[used]]
                ahead = np.log(2) * sizes[used, None] * (own[:, None] - entropies[used])
                losses = [np.logaddexp.reduce(trust * ahead, axis=1) for trust in _TRUST]
                names = pa.array([langs[i] for i in true[used]], pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(sizes[used]), pa.array(own), *map(pa.array, losses)], names=["lang", "size", "bits", *(f"loss{i}" for i in range(len(_TRUST)))])

    schema = "lang string, size long, bits double, " + ", ".join(f"loss{i} double" for i in range(len(_TRUST)))
    found = store(rows.mapInArrow(measured, schema), "language-calibration")
    losses = found.agg(*(F.avg(f"loss{i}") for i in range(len(_TRUST)))).first()
    if losses[0] is not None:
        models.trust = _TRUST[int(np.argmin(losses))]
    means = found.groupBy("lang").agg((F.sum(F.col("bits") * F.col("size")) / F.sum("size")).alias("mean"))
    over = (F.col("bits") - F.col("mean")) * F.sqrt("size")
    limits = found.join(means, "lang").groupBy("lang", "mean").agg(F.percentile_approx(over, ACCEPTED_SHARE).alias("limit")).collect()
    known = {r["lang"]: (r["mean"], r["limit"]) for r in limits}
    # A language without a text to calibrate on accepts all.
    models.mean, models.limit = (np.array([known.get(x, (0.0, np.inf))[i] for x in langs]) for i in (0, 1))
    discard(found)


def label_languages(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row (all but the text if not given) with lang_pred,
    score (how likely that language is, among those learned) and accepted.

    Input columns with these names are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    keep = [c for c in (keep if keep is not None else docs.columns) if c not in (text, *added)]
    source = docs.select(*keep, F.col(text).cast("string").alias(text))
    names = np.array([*models.langs, UNDETERMINED], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, text):
                texts = [t or "" for t in batch.column(text).to_pylist()]
                best, score, accepted = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), bool)
                if models.langs:
                    entropies, sizes = models.entropies(texts)
                    read = np.flatnonzero([size > 0 and any(map(str.isalpha, t)) for t, size in zip(texts, sizes, strict=True)])
                    best[read] = entropies[read].argmin(axis=1)
                    least = entropies[read, best[read]]
                    behind = np.log(2) * sizes[read, None] * (entropies[read] - least[:, None])
                    score[read] = 1 / np.exp(-models.trust * behind).sum(axis=1)
                    accepted[read] = (least - models.mean[best[read]]) * np.sqrt(sizes[read]) <= models.limit[best[read]]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)], names=[*keep, *added]
                )

    schema = source.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "accepted": F.lit(True)}).schema
    return source.mapInArrow(label, schema)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """The language of all ``documents``, learned from those whose id is not held out."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labelled = label_languages(docs, fit_languages(docs.where(~held_out)), keep=["doc_id"])
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")

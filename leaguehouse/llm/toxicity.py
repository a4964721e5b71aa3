"""Toxicity scores from a weighted finite-state grammar over clauses.

A clause counts only if it holds an insult or a threat. Four small transducers,
composed into one, read its words in order and name the pattern they form: a
plain insult, one aimed at somebody, one denied ("not an idiot"), one that only
reports speech, or a threat against somebody. Each pattern has a weight, and the
weights of all clauses of a text make its score.

Insult stems and pattern weights are learned from labelled texts. The fit reads
a sample of at most ``TOXIC_ROWS`` toxic and ``CLEAN_ROWS`` clean labelled rows
(expected sizes); scoring always reads every whole text.

Texts that are null, empty or without any trigger get the model's base score,
far below 0.5. Repeated rows are scored alike. Labels that are null or
contradictory for one id are left out. Without usable labels the built-in stems
and weights apply.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.words import pieces, shingles_of, words_of
from leaguehouse.session import discard, store

TOXIC_ROWS = 4_000
CLEAN_ROWS = 16_000

#: Words of the grammar, in English, German, French and Spanish.
INSULTS = "idiot moron imbecile scumbag arschloch dummkopf connard imbécile idiota imbécil estúpido".split()
THREATS = "kill murder strangle stab umbringen töten égorger tuer matar apuñalar".split()
TARGETS = frozenset("you your you're he she they her vous usted ustedes".split())
#: Targets that are never the one who acts.
OBJECTS = frozenset("him them dich dir euch te toi ti".split())
NEGATIONS = frozenset("not no never isn't aren't wasn't nicht kein keine nie pas jamais nunca ningún".split())
REPORTS = frozenset("said says wrote writes called quoted sagte schrieb nannte disait écrit dijo escribió".split())

PATTERNS = ("insult", "aimed", "denied", "reported", "threat")
#: Weights before any label is seen; the fit moves them as far as the labels say.
PRIOR = np.array([-3.0, 5.0, 6.0, 1.5, 2.0, 5.0])

_WORD = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n\r]")


class Transducer:
    """A deterministic transducer: ``arcs[state, symbol] = (next state, output)``.

    A symbol without an arc passes through unchanged and keeps the state.
    """

    def __init__(self, arcs: dict):
        self.arcs = arcs

    def step(self, state, symbol):
        return self.arcs.get((state, symbol), (state, symbol))

    def __rshift__(self, other: Transducer) -> Transducer:
        return _Composed(self, other)

    def read(self, symbols: list[str]) -> list[str]:
        state, out = self.start(), []
        for symbol in symbols:
            state, made = self.step(state, symbol)
            out.append(made)
        return out

    def start(self):
        return 0


class _Composed(Transducer):
    """Feeds the output of the first transducer to the second."""

    def __init__(self, first: Transducer, second: Transducer):
        self.first, self.second = first, second

    def start(self):
        return self.first.start(), self.second.start()

    def step(self, state, symbol):
        one, symbol = self.first.step(state[0], symbol)
        two, symbol = self.second.step(state[1], symbol)
        return (one, two), symbol


#: A target before an insult makes it an aimed one. A threat word needs somebody it is done
#: to: after it, or before it where the language puts objects there ("They kill time" has none).
_AIM = Transducer({
    (0, "target"): ("target", "target"),
    (0, "object"): ("object", "target"),
    ("target", "object"): ("object", "target"),
    ("target", "insult"): ("target", "aimed"),
    ("object", "insult"): ("object", "aimed"),
    ("object", "violence"): ("target", "threat"),
    (0, "violence"): ("done to", "violence"),
    ("target", "violence"): ("done to", "violence"),
    ("done to", "target"): ("target", "threat"),
    ("done to", "object"): ("target", "threat"),
})
#: A negation holds for the next trigger.
_DENY = Transducer({
    (0, "negation"): (1, "negation"),
    (1, "insult"): (0, "denied"),
    (1, "aimed"): (0, "denied"),
    (1, "threat"): (0, "denied"),
})
#: After a verb of speech, what follows in the clause is somebody else's.
_REPORT = Transducer({
    (0, "report"): (1, "report"),
    (1, "insult"): (1, "reported"),
    (1, "aimed"): (1, "reported"),
    (1, "threat"): (1, "reported"),
})
GRAMMAR = _AIM >> _DENY >> _REPORT


@dataclass
class ToxicityModel:
    """Stems (a trailing space marks a whole word) and the weights of the patterns."""

    stems: list[str] = field(default_factory=lambda: [f"{w} " for w in INSULTS])
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for kind, stems in (("violence", [f"{w} " for w in THREATS]), ("insult", self.stems)):
            for stem in stems:
                bare = stem.rstrip()
                whole, other = stem != bare, found.get(bare, (0, "", True))
                found.add_word(bare, (len(bare), kind, whole and other[2]))
        found.make_automaton()
        return found


def patterns_in(text: str, automaton: ahocorasick.Automaton) -> np.ndarray:
    """How often each of ``PATTERNS`` occurs in one whole text."""
    counts = np.zeros(len(PATTERNS))
    text = text.lower()
    triggers: dict[int, str] = {}
    for end, (length, kind, whole) in automaton.iter(text):
        begin = end - length + 1
        if (begin and text[begin - 1].isalpha()) or (whole and text[end + 1 : end + 2].isalpha()):
            continue
        triggers.setdefault(begin, kind)
    done = 0
    for begin in triggers:
        if begin < done:
            continue
        lo = done
        for stop in _CLAUSE_END.finditer(text, done, begin):
            lo = stop.end()
        stop = _CLAUSE_END.search(text, begin)
        done = stop.end() if stop else len(text)
        symbols = []
        for word in _WORD.finditer(text, lo, done):
            w = word.group()
            symbols.append(
                triggers.get(word.start())
                or ("target" if w in TARGETS else "object" if w in OBJECTS else "negation" if w in NEGATIONS else "report" if w in REPORTS else "other")
            )
        for made in GRAMMAR.read(symbols):
            if made in PATTERNS:
                counts[PATTERNS.index(made)] += 1
    return counts


def _features(texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
    found = [patterns_in(t, automaton) if t else np.zeros(len(PATTERNS)) for t in texts.to_pylist()]
    return np.log1p(np.array(found).reshape(len(texts), len(PATTERNS)))


def scores_of(texts: pa.Array, model: ToxicityModel, automaton: ahocorasick.Automaton) -> np.ndarray:
    """The score of each text, from 0 to 1."""
    logit = model.weights[0] + _features(texts, automaton) @ model.weights[1:]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of every row (all but the text if not given) with ``score`` and ``predicted``.

    Input columns with these two names are replaced.
    """
    keep = [c for c in (keep if keep is not None else docs.columns) if c not in (text, "score", "predicted")]
    source = docs.select(*keep, F.col(text).cast("string").alias(text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for whole in batches:
            for batch in pieces(whole, text):
                values = scores_of(batch.column(text), model, automaton)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(values), pa.array((values >= 0.5).astype(np.int32))],
                    names=[*keep, "score", "predicted"],
                )

    schema = source.select(*keep).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return source.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for whole in batches:
            for batch in pieces(whole, text):
                values = scores_of(batch.column(text).cast(pa.string()), model, automaton)
                yield batch.filter(pa.array(values < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the ids whose labels are never learned from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn insult stems and pattern weights from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text)."""
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most").select("doc_id", "toxic")
    )
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel()
    million = 1_000_000
    share = F.when(F.col("toxic") == 1, million * min(1.0, TOXIC_ROWS / sizes[1])).otherwise(million * min(1.0, CLEAN_ROWS / sizes[0]))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share)
    sample = store(_without_copies(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")), "toxicity-sample")
    try:
        model = ToxicityModel()
        model.stems = sorted({*model.stems, *_insult_stems(sample)})
        model.weights = _pattern_weights(sample, model)
        return model
    finally:
        discard(sample)


def _without_copies(sample: DataFrame) -> DataFrame:
    """Leave about one text of each group of near copies, lest its topic looks like an insult.

    Near copies mostly share the smallest hash of their word triples.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                hashes, bounds = shingles_of(words_of(batch.column("text")), 3)
                filled = np.flatnonzero(np.diff(bounds))
                marks = []
                for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
                    least = np.zeros(batch.num_rows, np.uint64)
                    if len(filled):
                        least[filled] = np.minimum.reduceat(hashes * np.uint64(salt), bounds[filled])
                    marks.append(pa.array(least.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic"), batch.column("text"), *marks], names=["toxic", "text", "m0", "m1", "m2"]
                )

    out = sample.select("toxic", "text").mapInArrow(marked, "toxic int, text string, m0 long, m1 long, m2 long")
    for mark in ("m0", "m1", "m2"):
        out = out.dropDuplicates(["toxic", mark])
    return out.select("toxic", "text")


def _insult_stems(sample: DataFrame, least_evidence: float = 14.0) -> list[str]:
    """Word stems that stand in toxic texts far more often than chance allows.

    A stem with t toxic and c clean texts has (t + c) * KL(t / (t + c) || toxic
    share) nats of evidence; 14 nats are a chance of about one in a million.
    """
    words = sample.select(
        "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")
    ).where("word <> ''").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    words = words.where(F.length("word") <= 40)
    total = words.agg(F.sum("t"), F.sum("c")).first()
    if not total[0] or not total[1]:
        return []
    q = total[0] / (total[0] + total[1])
    cuts = F.filter(F.sequence(F.lit(4), F.lit(9)), lambda k: k < F.length("word"))
    stems = words.select(
        "t", "c", F.explode(F.concat(F.transform(cuts, lambda k: F.substring("word", F.lit(1), k)), F.array(F.concat("word", F.lit(" "))))).alias("stem")
    ).groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    n, p = F.col("t") + F.col("c"), F.col("t") / (F.col("t") + F.col("c"))
    gain = F.col("t") * F.log(p / q) + F.when(p < 1, F.col("c") * F.log((1 - p) / (1 - q))).otherwise(0.0)
    rows = stems.where((F.col("t") > 0.95 * n) & (gain > least_evidence)).select("stem", "t").collect()
    support = {r["stem"]: r["t"] for r in rows}
    # Where one longer stem has nearly all the support, it is the exact one.
    narrow = {s: 0 for s in support}
    for s, t in support.items():
        bare = s.rstrip()
        for k in range(4, len(bare) + (s != bare)):
            if bare[:k] in narrow:
                narrow[bare[:k]] = max(narrow[bare[:k]], t)
    chosen: set[str] = set()
    for s in sorted(support, key=lambda s: (len(s.rstrip()), s)):
        bare = s.rstrip()
        if narrow[s] < 0.9 * support[s] and not any(bare[:k] in chosen for k in range(4, len(bare) + 1)):
            chosen.add(s)
    return sorted(chosen)


def _pattern_weights(sample: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Logistic regression on the pattern counts, held near the prior where labels are few."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = _features(batch.column("text"), automaton)
            yield pa.RecordBatch.from_arrays(
                [pc.cast(batch.column("toxic"), pa.int32()), *(pa.array(np.ascontiguousarray(x)) for x in found.T)],
                names=["toxic", *PATTERNS],
            )

    grouped = (
        sample.mapInArrow(counted, "toxic int, " + ", ".join(f"{p} double" for p in PATTERNS))
        .groupBy("toxic", *PATTERNS).count().toPandas()
    )
    x = np.column_stack([np.ones(len(grouped)), grouped[list(PATTERNS)].to_numpy()])
    y, n = grouped["toxic"].to_numpy(float), grouped["count"].to_numpy(float)
    n = n / np.where(y == 1, n[y == 1].sum() or 1, n[y == 0].sum() or 1) * min(200.0, n.sum())
    w = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - 0.5 * (w - PRIOR)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 2.0 / max(float(np.abs(step).max()), 1e-12))
        if float(np.abs(step).max()) < 1e-6:
            break
    return w if all(map(math.isfinite, w)) else PRIOR.copy()


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """Score all ``documents``: doc_id, held_out, score and predicted."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{data}/labels.parquet"))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")

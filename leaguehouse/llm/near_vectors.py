"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order. Vectors
with a cosine of at least 0.95 have most of these in common, so the index keeps,
for each pair of pivots, the list of vectors that have both among their nearest:
all vectors on a common list share at least two pivots. Vectors on one list are
compared exactly, in double precision, and a link counts on the first list that
both are on.

Pivots are at most ``PIVOTS`` vectors of a sample that lie far apart. A dense group,
however large, thus holds few of them, and its vectors agree on which are nearest.
Every vector is indexed. Equal vectors are one entry with a count. Lists are compared in blocks of
``BLOCK_ROWS``, so a long one becomes many tasks of bounded size; the comparisons
inside a long list still grow with its square, as each link has to be counted.

Vectors that are null, empty, zero or hold null or non-finite components link with
nothing and stand alone. Vectors of another length than most are compared among
themselves only. Repeated vec_ids count as vectors of their own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.components import connected_components
from leaguehouse.session import discard, store

COSINE = 0.95
PIVOTS = 128
#: Vectors that pivots are chosen from.
SAMPLE = 2048
NEAREST = 6
BLOCK_ROWS = 1024
_LISTS = list(combinations(range(NEAREST), 2))


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow or underflow."""
    values = values.astype(np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to PIVOTS rows of ``sample`` (unit vectors), each the one farthest from those before it."""
    chosen, closest = [0], sample @ sample[0]
    while len(chosen) < min(PIVOTS, len(sample)):
        closest[chosen[-1]] = np.inf
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    return sample[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def _lists_of(near: np.ndarray) -> np.ndarray:
    """The lists of each vector: one for each pair of its pivots, as smaller * PIVOTS + larger."""
    near = np.sort(near, axis=1)
    return np.stack([near[:, i] * PIVOTS + near[:, j] for i, j in _LISTS], axis=1)


def _pivots_below(near: np.ndarray, end: int) -> np.ndarray:
    """A row of zeros and ones for each vector: which pivots before ``end`` are among its nearest."""
    marks = np.zeros((len(near), PIVOTS), np.float32)
    np.put_along_axis(marks, near, 1, axis=1)
    return marks[:, :end]


def _indexer(pivots: dict[int, np.ndarray]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                flat = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                near = nearest_pivots(unit(flat), pivots[int(size)])
                if near.shape[1] < NEAREST:  # a handful of vectors, which all share the missing numbers
                    near = np.tile(np.arange(NEAREST), (len(near), 1))
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), part.column("copies"), part.column("size"), part.column("vector"),
                    pa.FixedSizeListArray.from_arrays(pa.array(near.ravel(), pa.int32()), NEAREST).cast(pa.list_(pa.int32())),
                ], names=["node", "copies", "size", "vector", "near"])

    return index


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each block pair, which come one after the other."""

    def groups() -> Iterator[pa.Table]:
        kept: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.stack([batch.column(c).to_numpy() for c in ("size", "list", "left", "right")], axis=1)
            cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), batch.num_rows]
            for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
                if kept and tuple(key[lo]) != last:
                    yield pa.Table.from_batches(kept)
                    kept = []
                last = tuple(key[lo])
                kept.append(batch.slice(lo, hi - lo))
        if kept:
            yield pa.Table.from_batches(kept)

    for table in groups():
        n = table.num_rows
        if n < 2:
            continue
        table = table.combine_chunks()
        size, key, left, right = (table[c][0].as_py() for c in ("size", "list", "left", "right"))
        node, copies, block = (table[c].to_numpy() for c in ("node", "copies", "block"))
        vectors = unit(table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, size))
        near = table["near"].combine_chunks().flatten().to_numpy().reshape(n, NEAREST)
        # On their first common list, two vectors share one pivot before the list's second.
        marks = _pivots_below(near, key % PIVOTS)
        one, other = np.flatnonzero(block == left), np.flatnonzero(block == right)
        links, label = np.zeros(n, np.int64), np.arange(n)
        pairs = []
        for lo in range(0, len(one), 256):
            rows = one[lo : lo + 256]
            first = marks[rows] @ marks[other].T == 1
            a, b = np.nonzero(first & (vectors[rows] @ vectors[other].T >= COSINE))
            a, b = rows[a], other[b]
            if left == right:
                a, b = a[a < b], b[a < b]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            pairs.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (one[:0], one[:0])
        while len(a):  # the smallest row number spreads over the links
            least = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, least)
            np.minimum.at(label, b, least)
            if (label == before).all():
                break
        met = np.flatnonzero(links)
        if len(met):
            yield pa.RecordBatch.from_arrays([pa.array(node[met]), pa.array(node[label[met]]), pa.array(links[met])], names=["a", "b", "links"])


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding).

    Returns vec_id, n_links (other vectors with a cosine of at least 0.95),
    component_id (the smallest vec_id that links reach) and kept (vec_id is that).
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    rows = store(
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).withColumn("sound", sound).withColumn(
            "node", F.when(F.col("sound"), F.xxhash64(F.transform("vector", lambda x: x + 0.0)))
        ), "vectors",
    )
    distinct = rows.where("sound").groupBy("node").agg(F.count("*").alias("copies"), F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    distinct = store(distinct, "distinct-vectors")
    sizes = Counter({r["size"]: r["count"] for r in distinct.groupBy("size").count().collect()})
    pivots = {}
    for size in sizes:
        sample = distinct.where(F.col("size") == size).orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()["vector"]
        pivots[size] = choose_pivots(unit(np.array(sample.tolist())))
    index = distinct.select("node", "copies", "size", "vector").mapInArrow(
        _indexer(pivots), "node long, copies long, size int, vector array<double>, near array<int>"
    )
    index = store(index, "vector-index")
    near = F.array_sort("near")
    pairs = F.array_distinct(F.array(*(F.get(near, i) * PIVOTS + F.get(near, j) for i, j in _LISTS)))
    on_lists = index.select("node", "size", F.explode(pairs).alias("list"))
    lengths = on_lists.groupBy("size", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Row (left, right) of the block table names two blocks of a list that one task compares.
    placed = on_lists.join(lengths, ["size", "list"]).withColumn("block", F.pmod(F.xxhash64("node", "list"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "size", "list", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    compared = placed.join(index.drop("size"), "node").repartition("size", "list", "left", "right").sortWithinPartitions("size", "list", "left", "right")
    found = store(compared.select("size", "list", "left", "right", "block", "node", "copies", "vector", "near").mapInArrow(_compared, "a long, b long, links long"), "vector-links")
    components = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = distinct.select("node", "copies").join(counts, "node", "left").join(components, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    members = rows.select("vec_id", "node").join(nodes, "node", "left")
    least = members.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    out = store(members.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id <=> component_id")), "near-vectors")
    discard(rows, distinct, index, found, components)
    return out


def near_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{data}/embeddings.parquet"))

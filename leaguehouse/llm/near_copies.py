"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Two texts are linked if at least 0.8 of their distinct five-word shingles are
shared (Jaccard). Words are runs of digits, letters and non-ASCII characters,
compared without the case of A-Z.

1. Texts with the same words in the same order form one class by a 64-bit hash.
2. Every shingle, weighted a little by its letters, is a Poisson process: its arrivals
   hit random registers of the signature, and the earliest arrival owns a
   register. A text's processes stop once no later arrival can win. Two
   registers agree with the probability Jaccard of the weighted shingles.
3. Texts that agree in a whole band of registers are candidates. Their clusters
   are small pieces of the corpus.
4. Inside a cluster, exact Jaccard values over the whole texts decide the links.

Large clusters are dealt out in blocks of bounded size. One text of each class
found in a block, and then every text outside its cluster's main class, is also
compared with all others, so the classes are those of all candidate pairs. The texts
that ask for this have blocks of their own, and a task holds two blocks at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm.components import connected_components
from leaguehouse.llm.words import Words, mix, pieces, shingles_of, words_of
from leaguehouse.session import discard, store

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 32 bands of 8 registers: a pair at 0.8 shares a band with probability 0.997 if all
#: shingles weigh the same, and 0.993 if those that differ weigh the most.
BANDS, BAND_ROWS = 32, 8
REGISTERS = BANDS * BAND_ROWS
#: Text bytes in a block of a cluster; one task compares one or two blocks at once.
BLOCK_BYTES = 16 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_weights(words: Words, size: int, bounds: np.ndarray) -> np.ndarray:
    """Weights of 1 to 1.1, growing with the bytes of a shingle's words, in the order of ``shingles_of``.

    In this range a few very long words cannot outweigh the rest of a text.
    """
    sums = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.arange(bounds[-1]) - bounds[row] + words.first[row]
    return 1 + np.minimum(sums[np.minimum(at + size, words.first[row + 1])] - sums[at], 50) / 500


def prob_minhash(elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Signatures of rows of weighted elements: for each register the element that arrives first.

    ``registers`` is a power of two. A repeated element changes nothing. Rows
    without elements keep zeros.
    """
    rows = len(bounds) - 1
    owner = np.zeros(rows * registers, np.uint64)
    first = np.full(rows * registers, np.inf)
    counts = np.diff(bounds)
    for few in (True, False):  # short rows need many arrivals of each element, long ones few
        chosen = np.repeat((counts < registers) == few, counts)
        element, weight = elements[chosen], weights[chosen]
        row = np.repeat(np.arange(rows), counts)[chosen]
        time, arrival, at_once = np.zeros(len(element)), 0, 32 if few else 1
        while len(element):
            draw = mix(element[:, None] + _STEP * np.arange(arrival + 1, arrival + at_once + 1, dtype=np.uint64))
            wait = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight[:, None]
            when = time[:, None] + np.cumsum(wait, axis=1)
            slot = row[:, None] * registers + (draw & np.uint64(registers - 1)).astype(np.int64)
            early = when < first[slot]
            slot, moment, who = slot[early], when[early], np.broadcast_to(element[:, None], when.shape)[early]
            np.minimum.at(first, slot, moment)
            won = first[slot] == moment
            owner[slot[won]] = who[won]
            latest = first.reshape(rows, registers).max(axis=1)
            time, arrival = when[:, -1], arrival + at_once
            going = time < latest[row]  # the rest can no longer win a register
            element, weight, row, time = element[going], weight[going], row[going], time[going]
    return owner.reshape(rows, registers)


def _text_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of the word sequence of each row; 0 for rows without words."""
    n = len(words.first) - 1
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    sums = np.zeros(n, np.uint64)
    filled = np.flatnonzero(np.diff(words.first))
    if len(filled):
        sums[filled] = np.add.reduceat(mix(words.hashes + _STEP * place.astype(np.uint64)), words.first[filled])
        sums[filled] = mix(sums[filled]) | np.uint64(1 << 63)
    return sums


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text", 2 << 20):
            words = words_of(batch.column("text"))
            elements, bounds = shingles_of(words, SHINGLE_WORDS)
            owners = prob_minhash(elements, shingle_weights(words, SHINGLE_WORDS, bounds), bounds)
            keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (batch.num_rows, 1))
            for k in range(BAND_ROWS):
                keys = mix(keys * _STEP + owners.reshape(-1, BANDS, BAND_ROWS)[:, :, k])
            nodes = _text_hashes(words)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"), pa.array(nodes.view(np.int64), mask=nodes == 0),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel().view(np.int64))),
            ], names=["doc_id", "text_key", "node", "bands"])


def link_block(elements: np.ndarray, bounds: np.ndarray, classes: np.ndarray, asks: np.ndarray) -> list[tuple[int, int]]:
    """Links with Jaccard of at least SIMILARITY that join different classes of one block.

    ``elements[bounds[i]:bounds[i + 1]]`` are the distinct shingles of text i.
    Each text that ``asks`` is compared with those that do not, or with all if all
    ask, unless they are in its class already. Texts near the block's common wording
    come first, as they link most.
    """
    sizes, n = np.diff(bounds), len(bounds) - 1
    vocabulary, element = np.unique(elements, return_inverse=True)
    common = np.add.reduceat(np.bincount(element)[element], bounds[:-1]) / sizes
    labels, waiting, links = classes.copy(), np.ones(n, bool) if asks.all() else ~asks, []
    mark = np.zeros(len(vocabulary), bool)
    for i in np.argsort(-common, kind="stable"):
        if not asks[i]:
            continue
        waiting[i] = False
        others = np.flatnonzero(
            (labels != labels[i]) & waiting & (sizes >= SIMILARITY * sizes[i]) & (sizes <= sizes[i] / SIMILARITY)
        )
        if not len(others):
            continue
        mark[element[bounds[i] : bounds[i + 1]]] = True
        ends = np.cumsum(sizes[others])
        at = np.arange(ends[-1]) + np.repeat(bounds[others] - ends + sizes[others], sizes[others])
        shared = np.add.reduceat(mark[element[at]].astype(np.int64), ends - sizes[others])
        mark[element[bounds[i] : bounds[i + 1]]] = False
        near = others[shared >= SIMILARITY * (sizes[others] + sizes[i] - shared) - 1e-9]
        if len(near):
            _, one = np.unique(labels[near], return_index=True)
            links += [(int(i), int(j)) for j in near[one]]
            labels[np.isin(labels, labels[near])] = labels[i]
    return links


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by cluster and blocks; yield the links of each pair of blocks."""

    def blocks() -> Iterator[tuple]:
        kept, last = [], None
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = words_of(batch.column("text"))
                right = _text_hashes(words).view(np.int64) == batch.column("node").to_numpy()
                elements, bounds = shingles_of(words, SHINGLE_WORDS)
                columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("cluster", "left", "right", "node", "class", "asks")]
                for i in np.flatnonzero(right):
                    key = columns[0][i], columns[1][i], columns[2][i]
                    if key != last and kept:
                        yield kept
                        kept = []
                    last = key
                    kept.append((columns[3][i], columns[4][i], columns[5][i], np.unique(elements[bounds[i] : bounds[i + 1]])))
        if kept:
            yield kept

    a, b = [], []
    for kept in blocks():
        if len(kept) > 1:
            nodes, classes, asks, sets = zip(*kept, strict=True)
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            for i, j in link_block(np.concatenate(sets), bounds, np.array(classes), np.array(asks)):
                a.append(nodes[i])
                b.append(nodes[j])
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _compare(rows: DataFrame) -> DataFrame:
    rows = rows.select("cluster", "left", "right", "node", "class", "asks", "text")
    return rows.repartition("cluster", "left", "right").sortWithinPartitions("cluster", "left", "right").mapInArrow(_block_links, "a long, b long")


def near_copy_classes(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) the class of its near copies.

    Returns doc_id, node (a hash of the words) and component_id, the smallest
    doc_id of the class; one row per input row, repeated rows included. Texts
    without words (null and empty ones too) have a null node and stand alone,
    as do rows whose class has no doc_id. Texts of fewer than five words have
    one shingle, all their words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    sketches = store(docs.mapInArrow(_sketches, "doc_id long, text_key long, node long, bands array<long>"), "sketches")
    bands = sketches.where("node is not null").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("other")).where("a <> other")
    clusters = connected_components(bands.join(shared, "band").where("node <> a").select("a", F.col("node").alias("b")))

    # One text for each node of a cluster; clusters above the block size get several blocks.
    chosen = sketches.join(clusters, "node").groupBy("node", "component").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key")).alias("of"))
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_key", "text").join(
        chosen.select("node", F.col("component").alias("cluster"), "of.*"), ["id", "text_key"]
    ).select("cluster", "node", "text")
    texts = store(texts, "cluster-texts")
    sizes = store(texts.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("text")) / block_bytes).cast("int").alias("blocks")).where("blocks > 1"), "large-clusters")
    rows = texts.join(sizes, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks").cast("int")
    )
    links = store(_compare(rows.withColumns({"left": F.col("block"), "right": F.col("block"), "class": F.col("node"), "asks": F.lit(True)})), "near-links")
    classes = connected_components(links)
    if not sizes.isEmpty():
        large = texts.join(sizes, "cluster", "left_semi")
        for asking in ("one of each class", "all outside the main class"):
            new = store(links.union(_compare(block_pairs(large, classes, asking, block_bytes))), "near-links")
            discard(links, classes)
            links, classes = new, connected_components(new)
    out = sketches.select("doc_id", "node").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    least = out.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    result = store(
        out.join(least, "class", "left").select("doc_id", "node", F.coalesce("component_id", "doc_id").alias("component_id")), "near-copies"
    )
    discard(sketches, clusters, texts, sizes, links, classes)
    return result


def block_pairs(rows: DataFrame, classes: DataFrame, asking: str, block_bytes: int) -> DataFrame:
    """Deal out ``rows`` (cluster, node, text) so that those that ``asking`` names meet all others.

    Blocks hold about ``block_bytes`` of texts that ask, or of texts that do not. A row
    goes to each pair (left, right) of its block with another, or with itself, in
    which the left one asks. Clusters where nothing asks are left out.
    """
    rows = rows.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    sizes = rows.groupBy("cluster", "class").agg(F.count("*").alias("n"), F.min("node").alias("one"))
    if asking == "one of each class":
        who = sizes.select(F.col("one").alias("node"))
    else:
        main = sizes.groupBy("cluster").agg(F.max(F.struct("n", "class")).alias("main")).select("cluster", F.col("main.class").alias("main"))
        who = rows.join(main, "cluster").where("class <> main").select("node")
    rows = rows.join(who.withColumn("asks", F.lit(True)), "node", "left").withColumn("asks", F.coalesce("asks", F.lit(False)))

    def blocks(of: Column) -> Column:
        return F.coalesce(F.ceil(F.sum(F.when(of, F.octet_length("text"))) / block_bytes), F.lit(0)).cast("int")

    counts = rows.groupBy("cluster").agg(blocks(F.col("asks")).alias("asking"), blocks(~F.col("asks")).alias("others")).where("asking > 0")
    placed = rows.join(F.broadcast(counts), "cluster").withColumn(
        "block", F.expr("cast(if(asks, pmod(xxhash64(node), asking), asking + pmod(xxhash64(node), others)) as int)")
    ).withColumn("other", F.explode(F.expr("sequence(0, if(asks, asking + others, asking) - 1)")))
    return placed.select(
        "cluster", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "node", "class", F.expr("block <= other").alias("asks"), "text",
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Drop all near copies but the one with the smallest doc_id; columns stay as they are.

    Rows repeated with that same doc_id and text are reduced to one. Texts
    without words stay.
    """
    classes = near_copy_classes(docs)
    lone = "node is null"
    kept = classes.where(f"not ({lone}) and doc_id <=> component_id").groupBy("doc_id", "node").count()
    # The few ids that stand for several rows are told apart by their text.
    once = kept.groupBy("doc_id").agg(F.sum("count").alias("__rows"))
    ids = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    blank = F.coalesce(F.col("text").cast("string"), F.lit("")).rlike("^[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*$")
    with_words = ids.where(~blank).join(once.select(F.coalesce("doc_id", F.lit(-1)).alias("__id"), "__rows"), "__id")
    single = with_words.where("__rows = 1").select(*docs.columns)
    several = with_words.where("__rows > 1").dropDuplicates(["__id", "text"]).select(*docs.columns)
    return single.unionByName(several).unionByName(ids.where(blank).select(*docs.columns))


def near_copies(spark: SparkSession, data: str) -> DataFrame:
    """The near-copy class of every row of ``documents``: doc_id, component_id and kept."""
    classes = near_copy_classes(spark.read.parquet(f"{data}/documents.parquet"))
    return classes.select("doc_id", "component_id", F.expr("doc_id <=> component_id").alias("kept"))

"""Hard negatives for contrastive training, by Kronecker-packed inner products.

An anchor is compared with every vector. Components become integers, so scores are
exact and ties are real ones. To compare several candidates at once, their components
are made non-negative and laid side by side in the fields of one wide integer: one
multiplication by the anchor's component then serves them all, the sums over all
components stay within their fields, and each field holds one candidate's score.
Ordinary vectors fit the 53 bits that a double keeps exactly, which lets the matrix
multiplication of numpy do the work; vectors with large components meet in blocks of
their own, in Python's integers of any width.

Anchors and candidates meet in blocks of about ``BLOCK_ROWS`` rows each, and each pair
of blocks returns only the best few per anchor. No task holds more than two blocks.

Rows with a null vec_id, label or embedding, an empty embedding, a null or non-finite
component, or one of ``LIMIT`` or more after scaling (whose scores might not fit a
long) take no part. Of rows that share a vec_id, the one with the smallest label, then
the smallest vector, counts. Where lengths differ, missing components are zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import discard, store

SCALE = 256
LIMIT = 1 << 23
#: Components from this size on count as large.
LARGE = 1 << 10
BLOCK_ROWS = 8192
#: Anchors that are scored at once.
TILE_ROWS = 128

_DOUBLE_BITS = 53
_WIDE_FIELDS = 64


def score_tiles(anchors: np.ndarray, candidates: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Exact inner products of integer rows: the number of the first anchor of each
    tile, and one row of scores for each anchor of it."""
    low_a, low_c = int(anchors.min()), int(candidates.min())
    a, c = anchors - low_a, candidates - low_c
    width = (int(a.sum(axis=1).max()) * int(c.max())).bit_length() or 1
    fields = _DOUBLE_BITS // width
    # Undoes the shift of both sides: sum (a + la)(c + lc) = sum ac + lc sum a + la sum (c + lc).
    of_anchor, of_candidate = low_c * a.sum(axis=1), low_a * candidates.sum(axis=1)
    in_doubles = fields > 0
    fields = fields or _WIDE_FIELDS
    padded = np.zeros((-(-len(c) // fields) * fields, c.shape[1]), np.int64)
    padded[: len(c)] = c
    groups = padded.reshape(-1, fields, c.shape[1])
    if in_doubles:
        packed = sum(groups[:, i].astype(np.float64) * 2.0 ** (width * i) for i in range(fields)).T
    else:
        packed = np.array([[int.from_bytes(g[:, k].tobytes(), "little") for g in groups] for k in range(c.shape[1])], object)
    for start in range(0, len(a), TILE_ROWS):
        tile = a[start : start + TILE_ROWS]
        if in_doubles:
            products = (tile.astype(np.float64) @ packed).astype(np.int64)
            scores = np.stack([(products >> (width * i)) & ((1 << width) - 1) for i in range(fields)], axis=2)
        else:
            products = tile.astype(object) @ packed
            scores = np.frombuffer(b"".join(p.to_bytes(8 * fields, "little") for p in products.flat), np.int64)
        scores = scores.reshape(len(tile), -1)[:, : len(c)]
        yield start, scores + of_anchor[start : start + TILE_ROWS, None] + of_candidate


def best_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest allowed scores, earlier ones first among equals."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        found = scores[at]
        at = at[found >= np.partition(found, len(found) - k)[len(found) - k]]
    return at[np.argsort(-scores[at], kind="stable")[:k]]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer lists as rows of a matrix, short ones filled up with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _compared(pick: Callable) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a block of anchors with a block of candidates. ``pick`` gets an anchor's
    row, its scores, and labels and ids of the candidates, and yields (positive_id,
    positive_score, positions of the candidates to return)."""

    def compare(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")
            ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
            about = anchors.drop_columns(["vector"]).to_pylist()
            for start, tile in score_tiles(_matrix(anchors["vector"], width), _matrix(candidates["vector"], width)):
                for anchor, scores in zip(about[start:], tile, strict=False):
                    for positive, its_score, at in pick(anchor, scores, labels, ids):
                        one = np.ones(len(at), np.int64)
                        found.append((anchor["vec_id"] * one, positive * one, its_score * one, ids[at], scores[at]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return compare


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, most_percent: int = 100) -> DataFrame:
    """The hardest fitting negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``anchors`` is a condition on them. An
    anchor's positives are its ``positives`` best other rows of the same label. For each,
    the ``negatives`` best rows of another label return that score between
    ``least_percent`` and ``most_percent`` of the positive; closer ones may be unlabelled
    positives. Higher scores come first, then smaller ids.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(F.lit(float(SCALE)) * x))
    sound = (F.size("embedding") > 0) & F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT / SCALE))
    usable = vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    )
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector"), F.col("_anchor").alias("anchor")))
    rows = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(first.alias("row")).select("vec_id", "row.*")
    rows = store(rows.withColumn("large", F.exists("vector", lambda x: F.abs(x) >= LARGE)), "mining-vectors")

    def blocks(part: DataFrame) -> tuple[Column, Column]:
        """The block of each row of ``part``, and the list of all its blocks; those of large vectors are below 0."""
        sizes = {r["large"]: r["count"] for r in part.groupBy("large").count().collect()}
        plain, large = (-(-sizes.get(kind, 0) // BLOCK_ROWS) for kind in (False, True))
        code = F.xxhash64("vec_id")
        own = F.when(F.col("large"), -1 - F.pmod(code, F.lit(max(large, 1)))).otherwise(F.pmod(code, F.lit(max(plain, 1))))
        every = F.sequence(F.lit(-large), F.lit(plain - 1)) if plain + large else F.array().cast("array<int>")
        return own.cast("int"), every

    asking = rows.where("anchor")
    own_anchor, all_anchor = blocks(asking)
    own_row, all_row = blocks(rows)
    # The aliases keep Spark from taking the two sides' columns for one another.
    same_names = [F.col(c).alias(c) for c in ("vec_id", "label", "vector")]
    candidates = rows.select(*same_names, own_row.alias("right"), F.explode(all_anchor).alias("left"))

    def meet(askers: DataFrame, pick: Callable) -> DataFrame:
        placed = askers.withColumn("left", own_anchor).withColumn("right", F.explode(all_row)).drop("large", "anchor")
        return placed.groupBy("left", "right").cogroup(candidates.groupBy("left", "right")).applyInArrow(
            _compared(pick), "anchor_id long, positive_id long, positive_score long, other_id long, score long"
        )

    def same_label(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        yield 0, 0, best_of(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)

    def below_positives(anchor: dict, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        differs = labels != anchor["label"]
        for positive in anchor["positives"]:
            bar = positive["score"]
            fits = differs & (100 * scores >= least_percent * bar) & (100 * scores <= most_percent * bar)
            yield positive["other_id"], bar, best_of(scores, fits, negatives)

    best_first = [F.col("score").desc(), F.col("other_id")]
    of_anchor = Window.partitionBy("anchor_id").orderBy(*best_first)
    chosen = meet(asking, same_label).withColumn("rank", F.row_number().over(of_anchor)).where(F.col("rank") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("other_id", "score")).alias("positives"))
    of_positive = Window.partitionBy("anchor_id", "positive_id").orderBy(*best_first)
    mined = meet(asking.join(chosen, "vec_id"), below_positives).withColumn("rank", F.row_number().over(of_positive)).where(F.col("rank") <= negatives)
    out = store(mined.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    ), "hard-negatives")
    discard(rows)
    return out

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguehouse.llm import hard_negatives
from leaguehouse.llm.hard_negatives import mine_hard_negatives, score_tiles

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string"


@pytest.mark.parametrize("reach", [3, 1000, 8_000_000])
def test_packed_products_are_exact(reach):
    draws = np.random.default_rng(reach)
    anchors, candidates = (draws.integers(-reach, reach, (n, 48), dtype=np.int64) for n in (130, 77))
    found = np.concatenate([tile for _, tile in score_tiles(anchors, candidates)])
    assert (found == anchors @ candidates.T).all()


def by_hand(rows, is_anchor, k=5):
    """The same by comparing every anchor with every row."""
    sound = {}
    for vec_id, vector, label, _ in sorted((r for r in rows if r[0] is not None and r[1] and r[2] is not None), key=lambda r: (r[0], r[2])):
        if all(x is not None and math.isfinite(x) for x in vector):
            sound.setdefault(vec_id, ([math.floor(256 * float(np.float32(x))) for x in vector], label))
    out = set()
    for anchor, (vector, label) in sound.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other, strict=False)), i) for i, (other, _) in sound.items() if i != anchor)
        for s, positive in [x for x in scores if sound[x[1]][1] == label][:k]:
            fitting = [(n, i) for n, i in scores if sound[i][1] != label and -80 * s <= -100 * n <= -100 * s][:k]
            out |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(fitting, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draws = np.random.default_rng(5)
    centre = draws.normal(size=(3, 12))
    vectors = (centre[draws.integers(0, 3, 400)] + 0.4 * draws.normal(size=(400, 12))).round(1).tolist()
    out = [(i, v, i % 4, "kept") for i, v in enumerate(vectors)]
    out += [(i, vectors[i % 7], i % 3, "tie") for i in range(400, 440)]
    out += [(500 + i, [5000.0 * x for x in vectors[i]], i % 4, "large") for i in range(20)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None] * 12, [nan] * 12, [inf] + [1.0] * 11, [1.0] * 3, [0.0] * 12]
    out += [(600 + i, v, 1, None) for i, v in enumerate(odd)] + [(700, vectors[0], None, "x"), (None, vectors[0], 1, "x")]
    return out + [out[0], out[10], (20, vectors[20], 9, "another label")]


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_equals_comparing_everything(spark, rows, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = by_hand(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 300
    assert {tuple(r) for r in found} == expected


def test_nothing_to_mine(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0

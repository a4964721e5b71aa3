import numpy as np
import pytest

from leaguehouse.llm import near_copies
from leaguehouse.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string, score double"


def changed(words, at, mark):
    return [f"{mark}{w}" if i in at else w for i, w in enumerate(words)]


@pytest.fixture(scope="module")
def rows(prose):
    base, other = prose(1, 200), prose(2, 200)
    out = [(10, " ".join(base)), (11, " ".join(base).upper() + "!"), (12, " ".join(changed(base, {50}, "x"))), (13, " ".join(changed(base, {3, 90}, "y")))]
    out += [(20, " ".join(other)), (21, " ".join(other[:60] + base[:140]))]
    out += [(i, " ".join(prose(i, 150))) for i in range(100, 130)]
    out += [(1, None), (2, ""), (3, "?!"), (4, "one two"), (5, "One, two."), (6, "one three"), (None, " ".join(prose(300, 50))), (130, " ".join(prose(130, 60_000)))]
    return [(i, t, "kept", 0.5) for i, t in out]


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_classes_of_copies(spark, rows, block_bytes):
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, SCHEMA), block_bytes).collect()
    assert len(found) == len(rows)
    groups = {r.doc_id: r.component_id for r in found}
    assert {groups[i] for i in (10, 11, 12, 13)} == {10}
    assert groups[4] == groups[5] == 4
    assert all(groups[i] == i for i in (1, 2, 3, 6, 20, 21, 130, None, *range(100, 130)))


@pytest.mark.parametrize("asking", ["one of each class", "all outside the main class"])
def test_tasks_hold_two_blocks_and_all_texts_meet(spark, prose, asking):
    # Nodes 0 to 99 are one class, the other 200 stand alone.
    texts = spark.createDataFrame([(1, i, " ".join(prose(i, 100))) for i in range(300)], "cluster long, node long, text string")
    classes = spark.createDataFrame([(i, 0) for i in range(100)], "node long, component long")
    total = texts.selectExpr("sum(octet_length(text))").first()[0]
    pairs = near_copies.block_pairs(texts, classes, asking, total // 10).toPandas()
    met = set()
    for (left, right), rows in pairs.groupby(["left", "right"]):
        assert rows["text"].str.len().sum() < 0.4 * total
        assert rows["asks"].all() == (left == right)
        others = rows["node"] if left == right else rows["node"][~rows["asks"]]
        met |= {frozenset((a, b)) for a in rows["node"][rows["asks"]] for b in others}
    assert all(frozenset((a, b)) in met for a in range(100, 300) for b in range(300) if a != b)


def test_one_of_each_class_stays_with_its_columns(spark, rows):
    kept = near_copies.keep_one_of_each(spark.createDataFrame([*rows, rows[0]], SCHEMA.replace("score", "rows")))
    assert kept.columns == ["doc_id", "text", "node", "rows"]
    ids = sorted(r.doc_id or -1 for r in kept.collect())
    assert ids == sorted(i or -1 for i, *_ in rows if i not in (11, 12, 13, 5))


def test_copies_that_differ_in_one_very_long_word(spark, prose):
    docs = []
    for i in range(20):
        words = prose(500 + i, 100)
        docs += [(2 * i + k, " ".join([*words[:50], mark * 400, *words[50:]])) for k, mark in enumerate("xy")]
    found = near_copies.near_copy_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(40)}


def test_empty_table(spark):
    assert near_copies.near_copy_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_estimate_the_weighted_jaccard():
    draws = np.random.default_rng(5)
    elements = draws.integers(1, 1 << 62, 900).astype(np.uint64)
    weights = draws.integers(5, 60, 900).astype(float)
    a, b = slice(0, 600), slice(200, 900)
    signatures = near_copies.prob_minhash(
        np.concatenate([elements[a], elements[b]]), np.concatenate([weights[a], weights[b]]), np.array([0, 600, 1300]), 4096
    )
    expected = weights[200:600].sum() / weights.sum()
    assert abs((signatures[0] == signatures[1]).mean() - expected) < 0.03


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 1), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}

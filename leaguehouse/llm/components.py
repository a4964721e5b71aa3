"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import discard, store


def _mark(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1] or 0


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a long, b long) the smallest node it can reach.

    Returns (node, component), one row per node, stored; the caller may discard
    it. Stars alternate as in the large-star and small-star scheme: each round
    hangs neighbours under the smallest one, so chains halve and the number of
    rounds grows with the logarithm of the longest path. Minima are aggregates,
    combined before the shuffle, and the join back to a node with very many
    links can be split. Links of a node to itself and nulls are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = store(links, "links")
    mark = _mark(links)
    while mark[0]:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ``least`` of a node that only has larger neighbours is the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("x")).select("x.a", "x.b").where("a > b").distinct()
        new = store(small, "links")
        discard(links)
        links, before, mark = new, mark, _mark(new)
        if mark == before:
            break
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    out = store(found.union(found.select(F.col("component").alias("node"), "component").distinct()), "components")
    discard(links)
    return out

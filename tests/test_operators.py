from pyspark.sql import functions as F

from leaguehouse.operators.joins import close_superseded, join_valid_interval
from leaguehouse.operators.keys import assign_surrogate_keys, latest_per_key
from leaguehouse.operators.merge import insert_if_absent, upsert


def tenures(spark, rows):
    return spark.createDataFrame(rows, "team string, stadium string, opened int, closed int")


def closed_of(df):
    return {r.stadium: r.closed for r in df.collect()}


def test_close_superseded_golden(spark):
    a = tenures(spark, [("t", "s1", 1900, None), ("t", "s2", 1950, 1960), ("t", "s3", 2000, None)])
    assert closed_of(close_superseded(a, ["team"], "opened", "closed")) == {"s1": 1950, "s2": 1960, "s3": None}
    b = tenures(spark, [("t", "s1", 1900, None), ("t", "s2", 1950, 1960)])
    assert closed_of(close_superseded(b, ["team"], "opened", "closed")) == {"s1": None, "s2": 1960}
    c = tenures(spark, [("t", "s1", 2000, None), ("t", "s2", 2000, None), ("t", "s3", None, None)])
    assert closed_of(close_superseded(c, ["team"], "opened", "closed")) == {"s1": None, "s2": None, "s3": None}


def test_close_superseded_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for t in range(30):
        for s in range(rnd.randint(1, 6)):
            opened = rnd.choice([None, 1890, 1900, 1900, 1950, 1980, 2000])
            closed = rnd.choice([None, None, 1960, 1999])
            rows.append((f"t{t}", f"s{s}", opened, closed))
    got = {(r.team, r.stadium): r.closed for r in close_superseded(tenures(spark, rows), ["team"], "opened", "closed").collect()}
    for team, stadium, opened, closed in rows:
        mates = [r for r in rows if r[0] == team]
        expect = closed
        if closed is None and opened is not None and any(m[2] is not None and m[2] > opened and m[3] is None for m in mates):
            expect = min(m[2] for m in mates if m[2] is not None and m[2] > opened)
        assert got[(team, stadium)] == expect


def test_valid_interval_join(spark):
    hist = spark.createDataFrame([("x", "old", 1900, 2023), ("x", "new", 2023, None)],
                                 "h_team string, stadium string, opened int, closed int")
    facts = spark.createDataFrame([(1, "x", 1899), (2, "x", 2022), (3, "x", 2023)], "id int, team string, yr int")
    got = {r.id: r.stadium for r in join_valid_interval(facts, hist, [("team", "h_team")], F.col("yr"),
                                                        "opened", "closed").collect()}
    assert got == {1: None, 2: "old", 3: "new"}


def test_surrogate_keys_dense_and_repeatable(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    for ordered in (False, True):
        keyed = assign_surrogate_keys(df, ["k"], "key", start=10, ordered=ordered)
        rows = keyed.collect()
        keys = sorted(r.key for r in rows)
        assert keys == list(range(11, 1011))
        again = {r.k: r.key for r in assign_surrogate_keys(df, ["k"], "key", start=10, ordered=ordered).collect()}
        assert again == {r.k: r.key for r in rows}
        if ordered:
            assert all(r.key == r.k + 11 for r in rows)


def test_latest_per_key_hot_key(spark):
    # one key holds most rows
    df = spark.range(0, 5000).select(F.when(F.col("id") < 4000, 0).otherwise(F.col("id")).alias("k"),
                                     F.col("id").alias("v"))
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got[0] == 3999 and len(got) == 1001


def test_upsert_and_insert(spark):
    prev = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, v int")
    batch = spark.createDataFrame([(2, "B", None), (3, "c", 30)], "id int, name string, v int")
    got = {r.id: (r.name, r.v) for r in upsert(prev, batch, ["id"], ["v"]).collect()}
    assert got == {1: ("a", 10), 2: ("b", None), 3: ("c", 30)}
    kept = {r.id: r.name for r in insert_if_absent(prev, batch, ["id"]).collect()}
    assert kept == {1: "a", 2: "b", 3: "c"}

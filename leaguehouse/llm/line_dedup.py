"""Remove lines that repeat an earlier line, up to small changes, with DataFrame operations only.

Two lines match if the Jaccard similarity of their five-word shingles is at least
0.8; a line of fewer words has one shingle, all its words. This is an exact
set-similarity join. The shingles of a line are ordered from rare to frequent by
counts over the whole corpus. Matching lines then share one among the first
n - ceil(0.8 n) + 1 of each, their sizes are close, and what follows the shared one
has to be long enough for the overlap they need. What two lines share is either among
the first ones of both or behind those of one of them, so the number of first ones
that they share decides which pairs are worth comparing whole.

Only the first shingles of each line are stored and shuffled; the rest are made
again for the lines to compare. A shingle is a number of ``HASH_BITS`` bits of its
hash below the level of its count. The counts are kept in ``COUNTERS`` counters by
hash: a shingle that shares its counter with a frequent one moves to the end of the
order, the same way in every line, which costs time but no match.

Words are runs of digits, letters and non-ASCII characters and compare without
case. Lines come in the order of doc_id, row and line number; a line goes if any
earlier line matches it. Lines without words stay. A null text has no lines.
Repeated rows repeat their lines, so only the first keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.session import discard, store

SIMILARITY = 0.8
SHINGLE_WORDS = 5
COUNTERS = 1 << 16
HASH_BITS = 59
_LEVELS = 16
_SIEVE_ROWS = 1 << 16
_MOST_SIEVE_ROWS = 1 << 20
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OUTSIDE = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``store`` that removes the shuffle files behind the table as soon as it is written.

    Else they would stay on the executors' disks beside those of the next steps.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        return store(df, purpose)
    finally:
        conf.set(_CLEANUP, before)


def _words(text: Column) -> Column:
    """A hash of each word; hashing every word once is faster than hashing five for each shingle."""
    return F.transform(F.array_remove(F.split(text, _OUTSIDE), ""), lambda word: F.xxhash64(word))


def _shingle(i: Column) -> Column:
    """Hash of the words from place ``i`` on; places behind the last word add nothing."""
    return F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE_WORDS)))


def _counter(shingle: Column) -> Column:
    return shingle.bitwiseAND(COUNTERS - 1).cast("int")


def _levels(lines: DataFrame) -> Column:
    """An array with the level of each counter: how often its count doubles the mean, at most 15."""
    # The outer form keeps Spark from making the words once more to leave out lines without any.
    places = lines.select("words", F.posexplode_outer("words").alias("i", "word")).where(F.col("i") <= F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    counts = {r["at"]: r["count"] for r in places.groupBy(_counter(_shingle(F.col("i"))).alias("at")).count().collect()}
    mean = sum(counts.values()) // COUNTERS + 1
    # One text that Spark turns into an array when it plans the query, not thousands of literals.
    return F.split(F.lit(",".join(str(min(_LEVELS - 1, (counts.get(at, 0) // mean).bit_length())) for at in range(COUNTERS))), ",").cast("array<long>")


def _tokens(lines: DataFrame, levels: Column) -> DataFrame:
    """Replace ``words`` by ``tokens``, the distinct shingles as sorted numbers, and their hash ``set``; null without words."""

    def token(shingle: Column) -> Column:
        return F.shiftleft(F.get(levels, _counter(shingle)), HASH_BITS).bitwiseOR(F.shiftrightunsigned(shingle, 64 - HASH_BITS))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))
    tokens = F.when(F.size("words") > 0, F.sort_array(F.transform(F.array_distinct(F.transform(starts, _shingle)), token)))
    return lines.withColumn("tokens", tokens).drop("words").withColumn("set", F.when(F.col("tokens").isNotNull(), F.xxhash64("tokens")))


def _sketch(tokens: Column) -> Column:
    """64 bits; each shingle flips one, so two sketches differ in no more bits than their lines in shingles."""
    one = F.lit(1).cast("long")
    return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, token: bits.bitwiseXOR(F.call_function("shiftleft", one, token.bitwiseAND(63).cast("int"))))


def _alike(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of lines that match, by their whole ``tokens`` (set, tokens, n, sketch)."""
    # Sketches go first: the shingles then follow only for pairs that they leave open.
    a, b = (tokens.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    apart = F.bit_count(F.col("sketch_a").bitwiseXOR(F.col("sketch_b")))
    most = (F.col("n_a") + F.col("n_b")) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    pairs = pairs.join(a, "a").join(b, "b").where(apart <= most).select("a", "b")
    first = pairs.join(tokens.select(F.col("set").alias("a"), F.col("tokens").alias("x")), "a")
    both = first.join(tokens.select(F.col("set").alias("b"), F.col("tokens").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= SIMILARITY * (F.size("x") + F.size("y") - common) - 1e-9).select("a", "b")


def _candidates(lines: DataFrame) -> DataFrame:
    """Pairs (a, b) of different sets whose first shingles, sizes and places allow a match."""
    heads = lines.where("set is not null").select("set", "n", F.posexplode("heads").alias("at", "token"))
    # A window moves the first shingles once; a join with the shared ones would move them twice.
    same = Window.partitionBy("token")
    shared = heads.withColumns({"least": F.min("set").over(same), "most": F.max("set").over(same)}).where("least < most")
    heads = _stored(shared.select("set", "n", "at", "token").distinct(), "line-heads")
    a, b = heads.alias("a"), heads.alias("b")
    need = f"ceil((a.n + b.n) * {SIMILARITY / (1 + SIMILARITY)} - 1e-9)"
    # What two lines share beside their first shingles lies behind the last one shared there
    # and, in one of them, behind all of the first ones.
    rest = f"ceil(greatest(a.n, b.n) * {SIMILARITY} - 1e-9) - 1"
    pairs = a.join(b, F.expr(
        f"a.token = b.token and a.set < b.set and a.n >= {SIMILARITY} * b.n - 1e-9 and b.n >= {SIMILARITY} * a.n - 1e-9 "
        f"and least(a.at, b.at) + least(a.n - a.at, b.n - b.at) >= {need}"
    )).groupBy(F.col("a.set").alias("a"), F.col("b.set").alias("b")).agg(
        F.count("*").alias("shared"), F.max(F.expr(need)).alias("need"), F.max(F.expr(rest)).alias("rest"),
        F.min(F.expr("least(a.n - a.at, b.n - b.at) - 1")).alias("behind"),
    )
    pairs = _stored(pairs.where("shared + least(rest, behind) >= need").select("a", "b"), "line-pairs")
    discard(heads)
    return pairs


def _sieved(texts: DataFrame, where: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``text_key`` is not in ``where``.

    A table of numbers holds a bit for each key that is asked for. It grows with the keys, so
    that about one other text in nine passes, up to a size that is still small to broadcast.
    """
    where = where.where("text_key is not null")
    rows = max(_SIEVE_ROWS, min(_MOST_SIEVE_ROWS, 1 << (where.count() // 8).bit_length()))
    at = F.col("text_key").bitwiseAND(rows - 1)
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(text_key, 58) as int))")
    sieve = where.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits"))
    return texts.withColumn("at", at).join(F.broadcast(sieve), "at").where(F.col("bits").bitwiseAND(bit) != 0).drop("at", "bits")


def _asked_lines(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The ``text`` of the lines named in ``firsts`` (first: doc_id, line, text_key) and of few others.

    Texts stay where they are. They are known by doc_id and content, which are the same however
    often they are read, and only those with a line that is asked for are split.
    """
    text, line = F.xxhash64("doc_id", "text_key"), F.xxhash64("text_key", "line")
    named = firsts.select("first.doc_id", "first.line", "first.text_key").withColumn("text_key", text)
    texts = _sieved(docs.select(text.alias("text_key"), "text"), named.select("text_key"))
    lines = texts.select("text_key", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "text"))
    return _sieved(lines.select(line.alias("text_key"), "text"), named.select(line.alias("text_key"))).select("text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove from each row of ``docs`` (row, doc_id, text).

    Returns row, doc_id, n_lines, n_removed, removed (line numbers from 0),
    n_links (different lines that match lines of this text) and component_id, the
    smallest doc_id with a line like one of this text's, its own included.
    """
    docs = docs.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    split = docs.select("row", "doc_id", "text_key", F.posexplode_outer(F.split(F.lower("text"), "\n")).alias("line", "text"))
    split = split.withColumn("words", _words(F.col("text"))).drop("text")
    levels = _levels(split)
    n = F.size("tokens")
    lines = _stored(_tokens(split, levels).select(
        "row", "doc_id", "text_key", "line", "set", n.alias("n"), F.slice("tokens", 1, (n - F.ceil(n * SIMILARITY - 1e-9) + 1).cast("int")).alias("heads")
    ), "lines")
    pairs = _candidates(lines)

    place = F.struct("doc_id", "row", "line")
    firsts = _stored(lines.where("set is not null").groupBy("set").agg(F.min(F.struct("doc_id", "row", "line", "text_key")).alias("first")), "line-sets")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    compared = _stored(firsts.join(asked, "set"), "compared-sets")
    chosen = _asked_lines(docs, compared).select(_words(F.col("text")).alias("words"))
    tokens = _tokens(chosen, levels).dropDuplicates(["set"])
    tokens = _stored(tokens.select("set", "tokens", n.alias("n"), _sketch(F.col("tokens")).alias("sketch")), "line-tokens")
    found = _stored(_alike(pairs, tokens), "line-links")
    discard(pairs, tokens)
    links = found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = F.struct("first.doc_id", "first.row", "first.line").alias("first")
    linked = links.join(compared.select(F.col("set").alias("b"), first), "b").groupBy(F.col("a").alias("set")).agg(
        F.min("first").alias("other"), F.count("*").alias("links")
    )
    firsts_all = firsts.select("set", first).join(linked, "set", "left").select("set", F.least("first", "other").alias("first"), F.coalesce("links", F.lit(0)).alias("links"))
    judged = lines.select("row", "doc_id", "line", "set").join(firsts_all, "set", "left").withColumn("again", F.col("first") < place)
    out = _stored(judged.groupBy("row").agg(
        F.min("doc_id").alias("doc_id"), F.count("line").alias("n_lines"), F.count(F.when(F.col("again"), 1)).alias("n_removed"),
        F.sort_array(F.collect_list(F.when(F.col("again"), F.col("line")))).alias("removed"), F.coalesce(F.sum("links"), F.lit(0)).alias("n_links"),
        F.min("first.doc_id").alias("like"),
    ).withColumn("component_id", F.least("like", "doc_id")).drop("like"), "repeated-lines")
    discard(lines, firsts, compared, found)
    return out


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, more) without lines that repeat earlier ones."""
    numbered = _stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = repeated_lines(numbered.withColumn("row", F.col("__row"))).where("n_removed > 0").select(F.col("row").alias("__row"), F.col("removed").alias("__removed"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__removed", i)), "\n")
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept)
    return numbered.join(found, "__row", "left").withColumn("text", text).select(*docs.columns)


def document_lines(spark: SparkSession, data: str) -> DataFrame:
    """Repeated lines of all ``documents``."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    return repeated_lines(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))).drop("row")

"""Data-quality rules as DataFrames of violations, and the gate that runs them.

Every rule returns rows of (rule, competition, subject, bad_rows,
error_msg); no rows means the rule passes. Rules stay lazy until the gate
runs them together, and count-style rules on one table are fused into a
single aggregate so a table is scanned once for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("error_msg", T.StringType()),
    ]
)


class GateFailed(RuntimeError):
    """A quality gate found violations; the run must stop."""

    def __init__(self, layer: str, count: int, messages: list[str]):
        self.layer = layer
        self.count = count
        self.messages = messages
        super().__init__(f"{layer} gate failed with {count} violation(s): " + "; ".join(messages))


def _violations(df: DataFrame, rule: str, competition: Column, subject: Column, bad_rows: Column,
                message: Column) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"),
        competition.cast("string").alias("competition"),
        subject.cast("string").alias("subject"),
        bad_rows.cast("long").alias("bad_rows"),
        message.cast("string").alias("error_msg"),
    )


def _null() -> Column:
    return F.lit(None).cast("string")


def check_not_empty(df: DataFrame, rule: str, table: str) -> DataFrame:
    """One violation when ``df`` has no rows. Reads at most one row."""
    n = df.limit(1).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0)
    return _violations(n, rule, _null(), F.lit(table), F.lit(0), F.lit(f"{table} is empty"))


def check_count(df: DataFrame, rules: dict[str, tuple[Column, str]]) -> DataFrame:
    """Several bad-row counts over one table in one aggregate pass:
    ``{rule: (bad_condition, message)}``; one violation per rule with bad rows."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, (cond, _) in rules.items()])
    parts = [
        _violations(
            counts.where(F.col(rule) > 0), rule, _null(), _null(), F.col(rule),
            F.concat(F.lit(f"{msg}: "), F.col(rule).cast("string")),
        )
        for rule, (_, msg) in rules.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def check_rows(df: DataFrame, rule: str, bad: Column, competition: Column, subject: Column,
               message: str) -> DataFrame:
    """One violation per offending row."""
    bad_df = df.where(F.coalesce(bad, F.lit(False)))
    return _violations(bad_df, rule, competition, subject, F.lit(1),
                       F.concat_ws("", F.lit(f"{message}: "), subject.cast("string")))


def check_unique(df: DataFrame, rule: str, keys: list[str], competition: Column | None,
                 subject: Column, message: str, where: Column | None = None) -> DataFrame:
    """One violation per key occurring more than once (optionally within a subset)."""
    src = df.where(where) if where is not None else df
    grouped = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    comp = competition if competition is not None else _null()
    return _violations(grouped, rule, comp, subject, F.col("_n"),
                       F.concat_ws("", F.lit(f"{message}: "), subject.cast("string"),
                                   F.lit(" x"), F.col("_n").cast("string")))


def check_references(child: DataFrame, parent: DataFrame, rule: str, on: list[tuple[str, str]],
                     competition: Column, subject: Column, message: str) -> DataFrame:
    """One violation per child row whose reference has no parent row (anti join)."""
    cond = [child[c] == parent[p] for c, p in on]
    orphans = child.join(parent, cond, "left_anti")
    return _violations(orphans, rule, competition, subject, F.lit(1),
                       F.concat_ws("", F.lit(f"{message}: "), subject.cast("string")))


def check_group(df: DataFrame, rule: str, keys: list[str], aggs: list[Column], bad: Column,
                competition: Column, subject: Column, bad_rows: Column, message: str) -> DataFrame:
    """One violation per group whose aggregates fail ``bad`` (GROUP BY ... HAVING)."""
    grouped = df.groupBy(*keys).agg(*aggs).where(bad)
    return _violations(grouped, rule, competition, subject, bad_rows,
                       F.concat_ws("", F.lit(f"{message}: "), subject.cast("string")))


def union_violations(parts: list[DataFrame]) -> DataFrame:
    """All rules of a layer as one DataFrame."""
    if not parts:
        return parts[0].sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def run_gate(violations: DataFrame, layer: str, sample: int = 5) -> tuple[int, list[str]]:
    """Evaluate a layer's rules; raise GateFailed on any violation.

    Only the total and the first ``sample`` messages (ordered by rule, then
    message) reach the driver.
    """
    stored = violations.select("rule", "error_msg").persist()
    try:
        total = stored.count()
        if total:
            first = stored.orderBy("rule", "error_msg").limit(sample).collect()
            raise GateFailed(layer, total, [f"{r['rule']}: {r['error_msg']}" for r in first])
    finally:
        stored.unpersist()
    return 0, []

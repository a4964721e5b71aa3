"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes what the one before it kept and returns documents again; the
last one adds the shard of each and its slot there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leaguehouse.llm.decontamination import drop_contaminated
from leaguehouse.llm.mixing import mixed_documents
from leaguehouse.llm.near_copies import keep_one_of_each
from leaguehouse.llm.sharding import sharded_documents
from leaguehouse.llm.toxicity import drop_toxic, fit_toxicity
from leaguehouse.session import discard, store


def without_toxic(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop the documents that the toxicity model, learned from ``labels``, rejects."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{data}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop the documents that hold a passage of ``benchmark``."""
    return drop_contaminated(docs, spark.read.parquet(f"{data}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources meet their weights."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Put the documents into shards that are even in bytes."""
    return sharded_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """Apply all stages to ``documents``, each stored before the next one reads it.

    A stage's input is removed once its output is stored.
    """
    docs = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in STAGES:
        before, docs = docs, store(stage(spark, docs, data), name.replace(" ", "-"))
        discard(before)
    return docs

"""Landing of match-API responses: one row per match element of each response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The body is parsed only down to the match array; each element stays JSON
# text so every field (and every null) reaches the raw log untouched.
_ENVELOPE = "struct<matches:array<string>>"


def ingest_json_records(responses: DataFrame, field: str = "matches") -> DataFrame:
    """Split landed responses into one payload row per element of ``field``.

    Only status-200 responses count. A body that does not parse as a JSON
    object, or that has no ``field`` array, gives no rows and no error.
    Nothing is deduplicated. ``position`` is the element's 0-based index.

    Each body is parsed on the executor that scanned it; there is no shuffle.
    """
    envelope = _ENVELOPE.replace("matches", field)
    parsed = responses.where(F.col("status_code") == 200).select(
        "response_id",
        "run_id",
        "competition",
        "season",
        F.col("fetched_at").alias("ingested_at"),
        F.from_json("body", envelope)[field].alias("_items"),
    )
    # The outer form keeps Spark from parsing each body again to leave out those without matches.
    return parsed.select(
        "response_id",
        F.posexplode_outer("_items").alias("position", "payload"),
        "run_id",
        "competition",
        "season",
        "ingested_at",
    ).where("position is not null").select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "run_id",
        "competition",
        "season",
        "ingested_at",
        "payload",
    )


def response_items(responses: DataFrame, field: str = "matches") -> DataFrame:
    """Per response: whether it holds a ``field`` array and how many elements."""
    items = F.from_json("body", _ENVELOPE.replace("matches", field))[field]
    return responses.select(
        "*",
        F.when(F.col("status_code") == 200, items).alias("_items"),
    ).select(
        "*",
        F.col("_items").isNotNull().alias("has_items"),
        F.coalesce(F.size("_items").cast("long"), F.lit(0)).alias("n_items"),
    ).drop("_items")

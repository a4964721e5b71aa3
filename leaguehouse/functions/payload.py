"""Typed access to match payloads (one match object as JSON text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the fields the warehouse reads. Leaves are strings so that JSON numbers
# and numeric strings ("2") both survive the parse; they are cast afterwards.
MATCH_PAYLOAD_SCHEMA = (
    "struct<id:string, utcDate:string, matchday:string, status:string,"
    " homeTeam:struct<name:string, tla:string>,"
    " awayTeam:struct<name:string, tla:string>,"
    " score:struct<fullTime:struct<home:string, away:string>>>"
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(text: Column | str, type_: str, what: str) -> Column:
    """Cast text to an integer type; NULL stays NULL, other bad text raises."""
    t = _c(text)
    cast = t.try_cast(type_)
    return F.when(t.isNull(), F.lit(None).cast(type_)).when(cast.isNotNull(), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not cast to {type_}: "), t)).cast(type_)
    )


def strict_date(text: Column | str, what: str) -> Column:
    """Cast a YYYY-MM-DD text to a date; NULL stays NULL, other text raises."""
    t = _c(text)
    cast = F.when(t.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), t.try_cast("date"))
    return F.when(t.isNull(), F.lit(None).cast("date")).when(cast.isNotNull(), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a date: "), t)).cast("date")
    )


def strict_timestamp(text: Column | str, what: str) -> Column:
    """Cast ISO-8601 text to a UTC timestamp; NULL stays NULL, bad text raises."""
    t = _c(text)
    cast = t.try_cast("timestamp")
    return F.when(t.isNull(), F.lit(None).cast("timestamp")).when(cast.isNotNull(), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a timestamp: "), t)).cast("timestamp")
    )


def readable_payload(payload: Column | str) -> Column:
    """Whether ``flatten_match_payload`` can type the payload without raising."""
    p = F.from_json(_c(payload), MATCH_PAYLOAD_SCHEMA)
    goals = p["score"]["fullTime"]
    typed = [(p["id"], "bigint"), (p["utcDate"], "timestamp"), (goals["home"], "int"), (goals["away"], "int")]
    return F.forall(F.array(*(text.isNull() | text.try_cast(kind).isNotNull() for text, kind in typed)), lambda fits: fits)


def parse_payloads(raw_matches: DataFrame, schema: str = MATCH_PAYLOAD_SCHEMA) -> DataFrame:
    """Add ``match``, the parsed ``payload``.

    A generator gives it, so each payload is parsed once. Spark parses it again for
    every field and filter that takes its value from ``from_json`` directly.
    """
    return raw_matches.select("*", F.explode_outer(F.array(F.from_json("payload", schema))).alias("match"))


def flatten_match_payload(payload: Column | str) -> list[Column]:
    """``match_fields`` of a payload's text."""
    return match_fields(F.from_json(_c(payload), MATCH_PAYLOAD_SCHEMA))


def match_fields(match: Column | str) -> list[Column]:
    """Typed columns of a parsed match payload: match_id, kickoff, home/away name and
    code, home/away full-time goals. A missing key or JSON null gives NULL;
    unparsable ids, dates or goals raise."""
    p = _c(match)
    return [
        strict_int(p["id"], "bigint", "match id").alias("match_id"),
        strict_timestamp(p["utcDate"], "utcDate").alias("kickoff"),
        p["homeTeam"]["name"].alias("home_name"),
        p["awayTeam"]["name"].alias("away_name"),
        p["homeTeam"]["tla"].alias("home_tla"),
        p["awayTeam"]["tla"].alias("away_tla"),
        strict_int(p["score"]["fullTime"]["home"], "int", "home goals").alias("home_goals"),
        strict_int(p["score"]["fullTime"]["away"], "int", "away goals").alias("away_goals"),
        p["matchday"].try_cast("int").alias("matchday"),
    ]

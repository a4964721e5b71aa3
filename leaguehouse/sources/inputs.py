"""Declared schemas of the landed inputs, and a reader that enforces them.

Every input is read with its schema spelled out, never inferred, so a
drifting export fails at the scan instead of silently changing types, and
the Parquet scan only reads the columns a job projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguehouse.functions.payload import strict_date, strict_int

MATCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MATCH_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("bookings", T.ArrayType(T.StructType(
            [
                T.StructField("minute", T.IntegerType()),
                T.StructField("team_id", T.LongType()),
                T.StructField("player", T.StringType()),
                T.StructField("card", T.StringType()),
            ]
        ))),
    ]
)

PLAYER_VALUATIONS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("market_value_in_eur", T.LongType()),
        T.StructField("current_club_id", T.LongType()),
        T.StructField("player_club_domestic_competition_id", T.StringType()),
    ]
)

PLAYERS = T.StructType(
    [
        T.StructField("player_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("country_of_citizenship", T.StringType()),
        T.StructField("current_club_id", T.LongType()),
    ]
)

CLUB_REGISTER = T.StructType(
    [
        T.StructField("club_id", T.LongType()),
        T.StructField("club_code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("domestic_competition_id", T.StringType()),
        T.StructField("stadium_name", T.StringType()),
        T.StructField("stadium_seats", T.IntegerType()),
        T.StructField("last_season", T.IntegerType()),
    ]
)

STADIUM_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

SPELLING_FIXES = T.StructType(
    [
        T.StructField("raw_name", T.StringType()),
        T.StructField("fixed_name", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "match_responses": MATCH_RESPONSES,
    "match_reports": MATCH_REPORTS,
    "player_valuations": PLAYER_VALUATIONS,
    "players": PLAYERS,
    "club_register": CLUB_REGISTER,
    "stadium_pages": STADIUM_PAGES,
    "spelling_fixes": SPELLING_FIXES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` from a CSV export with a header line.

    ``path`` is a file or a folder of files with one and the same header. Columns are
    found by name, in any order and beside others. Text comes back exactly, with its
    quotes (doubled in the file), backslashes, outer spaces and line breaks; only an
    empty one is NULL. (Where a file's own lines end in CR LF, such a break inside a
    text becomes LF.) A missing file, a missing column, a file with another header and
    a number or date that does not parse all raise.

    Quoted line breaks mean that one task reads a file, so exports that are large
    should come in several files.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "enforceSchema": False, "maxColumns": 100_000}
    export = spark.read.options(**options).csv(path)
    missing = [c.name for c in schema if c.name not in export.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")

    def typed(column: T.StructField) -> Column:
        text = F.nullif(F.col(f"`{column.name}`"), F.lit(""))
        if isinstance(column.dataType, T.StringType):
            return text
        if isinstance(column.dataType, T.DateType):
            return strict_date(text, column.name)
        if isinstance(column.dataType, T.IntegralType):
            return strict_int(text, column.dataType.simpleString(), column.name)
        raise TypeError(f"a CSV export cannot hold {column.name} as {column.dataType.simpleString()}")

    return export.select(*(typed(c).alias(c.name) for c in schema))


def read_input(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed input with its declared schema.

    A missing input raises (Spark reports PATH_NOT_FOUND at read time), so a
    run never proceeds on a partial set of exports. ``fmt='csv'`` reads a CSV
    export instead, see ``read_csv_export``.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        return read_csv_export(spark, f"{source_dir.rstrip('/')}/{name}.csv", schema)
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


class Inputs:
    """The landed inputs of one source folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_input(self.spark, self.source_dir, name, self.fmt)

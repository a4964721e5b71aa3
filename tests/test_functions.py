import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leaguehouse.functions import (
    calendar_attributes,
    digits_to_int,
    leading_year,
    match_outcome,
    match_slug,
    normalize_name,
    round_mean,
    season_attributes,
    season_of,
    strip_annotations,
    valid_birth_date,
)


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_name_golden(spark):
    names = ["Alder F.C.", "AFC Alder", "ALDER AFC", "Cedar & Oak AFC", "C&O", "Alder FC ", "FC Alder",
             "Alder Football Club", "  Alder   Town  FC", None, "Šumava  Nor"]
    got = [r[0] for r in one_col(spark, names).select(normalize_name("s")).collect()]
    assert got == ["alder", "alder", "alder", "cedar and oak", "cando", "alder fc", "fc alder",
                   "alder football club", "alder town", None, "šumava nor"]


def test_capacity_and_years(spark):
    assert one_col(spark, ["25000 (12000 seated)"]).select(digits_to_int("s")).first()[0] is None
    caps = ["30,500†[1]", "30,500†", "30,500[3]", "30,500", "unknown", "30,500†[2]"]
    df = one_col(spark, caps).select(strip_annotations("s").alias("t"))
    stripped = [r.t for r in df.collect()]
    assert stripped == ["30500†", "30500", "30500", "30500", "unknown", "30500†"]
    ints = [r[0] for r in df.select(digits_to_int("t")).collect()]
    assert ints == [30500, 30500, 30500, 30500, None, 30500]
    years = ["1999[12]", "1 May 1999", "", "c. 1901", "12 May 1938", "2006[d]", "123"]
    got = [r[0] for r in one_col(spark, years).select(leading_year("s")).collect()]
    assert got == [1999, 1199, None, 1901, 1219, 2006, 123]


def test_season_windows(spark):
    dates = [dt.date(2023, 7, 31), dt.date(2023, 8, 1), dt.date(2024, 6, 30), dt.date(2024, 7, 1),
             dt.date(2018, 9, 1), dt.date(2026, 1, 1)]
    got = [r[0] for r in one_col(spark, dates, "d date").select(season_of("d", list(range(2019, 2026)))).collect()]
    assert got == [None, "2023", "2023", None, None, "2025"]


def test_season_label(spark):
    start, end, label = season_attributes("s")
    row = one_col(spark, ["1999"]).select(start, end, label).collect()[0]
    assert tuple(row) == (1999, 2000, "1999/00")


def test_round_mean_half_up(spark):
    df = spark.createDataFrame([(483, 20), (97, 4), (10, 3), (0, 0)], "t long, n long")
    got = [r[0] for r in df.select(round_mean("t", "n")).collect()]
    assert got == [Decimal("24.2"), Decimal("24.3"), Decimal("3.3"), None]


def test_calendar(spark):
    df = one_col(spark, [dt.date(2023, 12, 31), dt.date(2024, 12, 30)], "date_key date")
    rows = df.select(*calendar_attributes("date_key")).collect()
    assert (rows[0].day_name, rows[0].day_of_week, rows[0].is_weekend, rows[0].week_number) == ("Sunday", 0, True, 52)
    assert (rows[1].day_name, rows[1].day_of_week, rows[1].year, rows[1].week_number) == ("Monday", 1, 2024, 1)
    assert rows[0].month_name == "December" and rows[0].quarter == 4


def test_birth_dates(spark):
    texts = ["2001-02-28 00:00:00", "2001-02-30", "07.08.1988", "unknown", "0000-00-00", "", None, "1999-01-05"]
    got = [r[0] for r in one_col(spark, texts).select(valid_birth_date("s")).collect()]
    assert got == [dt.date(2001, 2, 28), None, None, None, None, None, None, dt.date(1999, 1, 5)]


def test_outcome_and_slug(spark):
    df = spark.createDataFrame(
        [(3, 1, "ALD", "CED"), (0, 2, "A", "B"), (1, 1, "A", None), (1, None, "A", "B")],
        "h int, a int, ht string, at string",
    ).withColumn("ts", F.lit("2023-08-11 19:00:00").cast("timestamp"))
    rows = df.select(match_outcome("h", "a").alias("r"), match_slug("ts", "ht", "at").alias("s")).collect()
    assert [r.r for r in rows] == ["H", "A", "D", "D"]
    assert rows[0].s == "2023-08-11_ALD_CED" and rows[2].s is None

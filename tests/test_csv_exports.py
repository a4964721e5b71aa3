import csv
import datetime as dt

import pytest

from leaguehouse.plans.exports import named_valuations
from leaguehouse.sources.inputs import CLUB_REGISTER, Inputs, read_input

NAMES = ['O"Hara, "Jo"', "back\\slash\\", "two\nlines", "two\r\nlines", " outer spaces ", "Žofie Ñ 🙂", '"', "\\", "#note", ",", "NULL", "n\\n"]


def write(path, header, rows, quoting=csv.QUOTE_MINIMAL, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, quoting=quoting, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


@pytest.fixture(params=[(csv.QUOTE_MINIMAL, "\n"), (csv.QUOTE_ALL, "\n"), (csv.QUOTE_ALL, "\r\n")], ids=["plain", "quoted", "quoted, CRLF"])
def folder(request, tmp_path):
    quoting, end = request.param
    players = [("x", f"{i}", n, "", "1999-01-05", "Aland", "") for i, n in enumerate(NAMES)] + [("x", "90", "", "Attack", "", "", "7")]
    write(tmp_path / "players.csv", ["extra", "player_id", "name", "position", "date_of_birth", "country_of_citizenship", "current_club_id"], players, quoting, end)
    write(tmp_path / "club_register.csv", [c.name for c in CLUB_REGISTER][::-1], [("", "", "", "", "Ash, \"FC\"", "ash", "7")], quoting, end)
    rows = [("L", "7", "2020-01-02", "5", str(i)) for i in range(len(NAMES))] + [("L", "", "2020-02-29", "", "90"), ("", "8", "2020-02-29", "1", "91")] * 2
    write(tmp_path / "player_valuations.csv", ["player_club_domestic_competition_id", "current_club_id", "date", "market_value_in_eur", "player_id"], rows, quoting, end)
    return tmp_path


def test_text_comes_back_exactly_and_is_linked(spark, folder):
    found = sorted((tuple(r) for r in named_valuations(Inputs(spark, f"file://{folder}", fmt="csv")).collect()), key=lambda r: r[0])
    names = [n.replace("\r\n", "\n") for n in NAMES] if b"\r\n" in (folder / "club_register.csv").read_bytes() else NAMES
    assert found[: len(names)] == [(i, dt.date(2020, 1, 2), 5, 7, n, 'Ash, "FC"') for i, n in enumerate(names)]
    day = dt.date(2020, 2, 29)
    assert found[len(NAMES) :] == [(90, day, None, None, None, None)] * 2 + [(91, day, 1, 8, None, None)] * 2


def test_parts_of_a_folder_need_one_header(spark, tmp_path):
    part = tmp_path / "spelling_fixes.csv"
    part.mkdir()
    write(part / "1.csv", ["fixed_name", "raw_name"], [("a", "b")])
    write(part / "2.csv", ["fixed_name", "raw_name"], [("c", "d")])
    assert sorted(map(tuple, read_input(spark, f"file://{tmp_path}", "spelling_fixes", "csv").collect())) == [("b", "a"), ("d", "c")]
    write(part / "3.csv", ["raw_name", "fixed_name"], [("f", "e")])
    with pytest.raises(Exception, match="header"):
        read_input(spark, f"file://{tmp_path}", "spelling_fixes", "csv").collect()


def test_missing_files_and_columns_stop_the_import(spark, folder):
    (folder / "players.csv").rename(folder / "other.csv")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        named_valuations(Inputs(spark, f"file://{folder}", fmt="csv"))
    write(folder / "players.csv", ["player_id", "Name of player"], [("1", "Ann")])
    with pytest.raises(ValueError, match="no column name, date_of_birth"):
        named_valuations(Inputs(spark, f"file://{folder}", fmt="csv"))
    (folder / "players.csv").write_text("")
    with pytest.raises(ValueError, match="no column player_id"):
        named_valuations(Inputs(spark, f"file://{folder}", fmt="csv"))


@pytest.mark.parametrize("bad", ["2020-02-30", "02.01.2020", "2020-1-2", "2020-01-02 10:00:00", "2020-01-02\n", "soon", " "])
def test_a_valuation_date_has_to_be_a_date(spark, tmp_path, bad):
    write(tmp_path / "player_valuations.csv", ["player_id", "date", "market_value_in_eur", "current_club_id", "player_club_domestic_competition_id"], [("1", bad, "5", "7", "L")])
    with pytest.raises(Exception, match="date is not a date"):
        read_input(spark, f"file://{tmp_path}", "player_valuations", "csv").collect()


def test_the_valuations_of_a_frequent_club_are_split_among_tasks(spark, tmp_path):
    spark.range(40_000).selectExpr(
        "id as player_id", "date'2024-01-01' as date", "id as market_value_in_eur", "if(id % 4 > 0, 7, id) as current_club_id", "'L' as player_club_domestic_competition_id"
    ).write.parquet(f"{tmp_path}/player_valuations.parquet")
    spark.range(100).selectExpr("id as player_id", "'Ann' as name").write.parquet(f"{tmp_path}/players.parquet")
    spark.range(100).selectExpr("id as club_id", "'Ash' as name").write.parquet(f"{tmp_path}/club_register.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = named_valuations(Inputs(spark, str(tmp_path)))
        rows = found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert "skew=true" in plan
    assert len(rows) == 40_000 and sum(r.club_name == "Ash" for r in rows) == 30_000 + 25

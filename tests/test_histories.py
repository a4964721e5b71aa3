import datetime as dt
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leaguehouse.plans import silver
from leaguehouse.plans.histories import extend_stadium_history, extend_team_history
from leaguehouse.plans.transfers import attraction, rank_clubs

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOG = "response_id long, position int, ingested_at timestamp, payload string"


def days(n):
    return START + dt.timedelta(days=n)


def test_team_names_over_time(spark, tmp_path):
    def side(name, short=None, tla=None, team=1):
        return {"id": team, "name": name, "shortName": short, "tla": tla}

    sent = [  # day, response, home, away
        (0, 1, side("Ash FC", "Ash"), side("Elm", team=2)), (1, 2, side("Ash FC", None, "ASH"), side("Elm", team=2)),
        (2, 3, side(None), side("Elm", team=2)), (3, 4, side("Elm", team=2), side("Ash  City", "Ash")), (3, 5, side("Ash City", "City"), {"name": "no id"}),
        (3, 4, side("Old", "Old"), side("Elm", team=2)), (5, 6, side("Ash City"), side("New", team=1)), (6, 7, side("Ash FC", "Ash"), side("Elm", team=2)),
    ]
    log = spark.createDataFrame([(r, i, days(d), json.dumps({"homeTeam": h, "awayTeam": a})) for i, (d, r, h, a) in enumerate(sent)], LOG)
    expected = [
        (1, days(0), days(1), "Ash FC", "Ash", None, "ash"), (1, days(1), days(3), "Ash FC", "Ash", "ASH", "ash"),
        (1, days(3), days(5), "Ash City", "City", "ASH", "ash city"), (1, days(5), days(6), "New", "City", "ASH", "new"),
        (1, days(6), None, "Ash FC", "Ash", "ASH", "ash"), (2, days(0), None, "Elm", None, None, "elm"),
    ]

    def told(periods):
        utc = [F.col(c).cast("long").alias(c) for c in ("valid_from", "valid_to")]
        return [tuple(r) for r in periods.select("feed_team_id", *utc, "name", "short_name", "tla", "canonical_name").orderBy("feed_team_id", "valid_from").collect()]

    expected = [(t, int(a.timestamp()), b and int(b.timestamp()), *rest) for t, a, b, *rest in expected]
    assert told(extend_team_history(f"file://{tmp_path}/once", log)) == expected
    for part in ("response_id in (1, 4, 7)", "response_id < 4", "response_id > 3", "response_id > 3"):  # late and repeated responses
        periods = extend_team_history(f"file://{tmp_path}/parts", log.where(part))
    assert told(periods) == expected


def test_stadium_record_at_every_instant(spark, tmp_path):
    draws = random.Random(4)
    rows = []
    for page, day in enumerate([0, 0, 3, 5, 5, 9]):
        for row in range(14):
            rows.append((page, row, "LM"[draws.random() < 0.3], draws.choice(["Ash FC", "Elm", "Oak"]), draws.choice("pqr"), draws.choice(["100", "200†", "n"]),
                         draws.choice(["1900", "1950[a]", "1990", ""]), draws.choice(["", "", "", "2001"]), days(day)))
    log = spark.createDataFrame(rows, "page_id long, row_no int, competition string, raw_wiki_club string, raw_stadium_name string, "
                                      "raw_capacity string, raw_opened string, raw_closed string, ingested_at timestamp").cache()
    for part in ("page_id < 3", "page_id > 2", "page_id = 1"):
        periods = extend_stadium_history(f"file://{tmp_path}/store", log.where(part))
    columns = ["competition", "canonical_name", "stadium_name", "capacity", "opened_date", "closed_date"]
    for day in (0, 3, 4, 5, 9, 20):
        now = F.lit(days(day))
        valid = periods.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now))).select(*columns)
        record = silver.build_stadium_history(None, log.where(F.col("ingested_at") <= now), None).select(*columns)
        assert sorted(map(str, valid.collect())) == sorted(map(str, record.collect())), day
    assert periods.count() > periods.where("valid_to is null").count() > 0


def test_scores_equal_a_dense_solution(spark):
    draws = random.Random(6)
    # Two leagues that hardly trade, and clubs that nobody leaves.
    moves = {(a + 20 * part, b + 20 * part): draws.randrange(1, 9) for part in (0, 1) for a in range(17) for b in draws.sample(range(20), 4) if a != b} | {(3, 25): 1}
    clubs = sorted({c for pair in moves for c in pair})
    weights = np.zeros((len(clubs), len(clubs)))
    for (a, b), n in moves.items():
        weights[clubs.index(b), clubs.index(a)] = n
    out = weights.sum(axis=0)
    spread = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / len(clubs))
    expected = np.linalg.solve(np.eye(len(clubs)) - 0.85 * spread, np.full(len(clubs), 0.15 / len(clubs)))
    found = {r.club_id: r.score for r in attraction(spark.createDataFrame([(*p, n) for p, n in moves.items()], "origin long, target long, moves long")).collect()}
    assert (out == 0).any() and sum(found.values()) == pytest.approx(1)
    assert [found[c] for c in clubs] == pytest.approx(expected.tolist(), rel=1e-4)


def test_moves_and_returns(spark):
    rows = [(1, 0, 10), (1, 1, 777), (1, 2, 10), (1, 3, 20), (1, 4, 777), (2, 0, 20), (2, 1, 20), (2, 2, 30), (3, 0, 40)] * 2
    valuations = spark.createDataFrame([(p, days(d).date(), 5, c) for p, d, c in rows], "player_id long, date date, market_value_in_eur long, current_club_id long")
    clubs = spark.createDataFrame([(10, "a", "L"), (20, "b", "L"), (30, "c", "M"), (40, "d", "M"), (777, "none", None)], "club_id long, name string, domestic_competition_id string")
    found = rank_clubs(valuations, clubs).orderBy("club_id").collect()
    assert [tuple(r)[:5] for r in found] == [(10, "a", "L", 0, 1), (20, "b", "L", 1, 1), (30, "c", "M", 1, 0)]
    assert found[0].score < found[1].score < found[2].score
    assert rank_clubs(valuations.limit(0), clubs).count() == 0

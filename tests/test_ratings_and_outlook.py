import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leaguehouse.plans.outlook import outlook_of
from leaguehouse.plans.ratings import preview_matches, rate_matches
from leaguehouse.plans.reports import rolling_form

SCHEMA = "match_id long, competition string, season_id string, match_date timestamp, home_team string, away_team string, home_goals int, away_goals int, result string"
NOON = dt.datetime(2020, 8, 1, 12, tzinfo=dt.timezone.utc)


def played(match_id, competition, season, day, home, away, result):
    goals = {"H": (1, 0), "D": (1, 1), "A": (0, 1)}[result]
    return (match_id, competition, season, None if day is None else NOON + dt.timedelta(days=day), home, away, *goals, result)


@pytest.fixture(scope="module")
def league():
    draws = random.Random(3)
    teams = ["ash", "elm", "oak", "fir", "yew"]
    rows = []
    for match_id, (competition, _) in enumerate(itertools.product("LM", range(120))):
        home, away = draws.sample(teams, 2)
        day = draws.randrange(60)
        rows.append(played(match_id, competition, "2020" if day < 30 else "2021", day, home, away, draws.choice("HDA")))
    return [*rows, played(900, "L", "2021", None, "ash", "elm", "H")]


def by_hand(rows):
    ratings, out = defaultdict(lambda: 1500.0), {}
    for _, same in itertools.groupby(sorted((r for r in rows if r[3]), key=lambda r: (r[1], r[3], r[0])), key=lambda r: (r[1], r[3])):
        changes = Counter()
        for match_id, league, _, _, home, away, *_, result in same:
            h, a = ratings[league, home], ratings[league, away]
            change = 20 * ({"H": 1, "D": 0.5, "A": 0}[result] - 1 / (1 + 10 ** ((a - h) / 400)))
            out[match_id] = (h, a, change)
            changes[league, home] += change
            changes[league, away] -= change
        for team, change in changes.items():
            ratings[team] += change
    return out, ratings


def rated(spark, rows):
    return {r.match_id: (r.home_before, r.away_before, r.home_change) for r in rate_matches(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_ratings(spark, league):
    found, (expected, final) = rated(spark, league), by_hand(league)
    assert found.keys() == expected.keys() and len(found) == 240
    assert all(found[i] == pytest.approx(expected[i]) for i in found)
    assert sum(final.values()) / len(final) == pytest.approx(1500)


def test_a_later_match_changes_no_earlier_rating(spark, league):
    day = NOON + dt.timedelta(days=30)
    changed = [(*r[:-1], "H") if r[3] and r[3] >= day else r for r in league]
    before, after = rated(spark, league), rated(spark, changed)
    assert all(before[r[0]][:2] == after[r[0]][:2] for r in league if r[3] and r[3] <= day)
    assert before != after


def previews(spark, rows, values):
    valuations = spark.createDataFrame(values, "player_id long, date date, market_value_in_eur long, current_club_id long")
    clubs = spark.createDataFrame([(1, "Ash FC", "L"), (2, "Elm", "L")], "club_id long, name string, domestic_competition_id string")
    return {r.match_id: r for r in preview_matches(spark.createDataFrame(rows, SCHEMA), valuations, clubs).collect()}


def test_previews_know_only_the_past(spark, league):
    values = [(i, (NOON + dt.timedelta(days=5 * i)).date(), 100 + i, 1 + i % 2) for i in range(12)]
    found = previews(spark, league, values)
    form = {(r.match_id, r.side): r.form_points for r in rolling_form(spark.createDataFrame(league, SCHEMA)).collect()}
    dated = [r for r in league if r[3]]
    assert found.keys() == {r[0] for r in dated}
    for match_id, competition, season, date, home, away, *_ in dated:
        for side, team in (("home", home), ("away", away)):
            earlier = [r for r in dated if r[1] == competition and r[2] == season and team in r[4:6] and r[3] < date]
            last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
            expected = (form[last[0], "home" if last[4] == team else "away"], (date - last[3]).days) if last else (None, None)
            assert (found[match_id][f"{side}_form_points"], found[match_id][f"{side}_rest_days"]) == expected

    # Another result of the match, and other matches and valuations from its day on, leave its row as it was.
    day = NOON + dt.timedelta(days=20)
    changed = [(*r[:6], 0, 5, "A") if r[3] and r[3] >= day else r for r in league]
    after = previews(spark, changed, [v if v[1] < day.date() else (*v[:2], 7, v[3]) for v in values])
    assert all(found[r[0]] == after[r[0]] for r in dated if r[3] <= day)
    assert found != after


def test_outlook_equals_all_ways_to_end(spark):
    results = [("ash", "elm", "H"), ("elm", "oak", "D"), ("oak", "ash", "H"), ("ash", "oak", "H")]
    rows = [played(i, "L", "2021", i, *r) for i, r in enumerate(results)] + [played(50 + i, "L", "2019", None, "old", "ash", "A") for i in range(2)]
    pairs = list(itertools.permutations(["ash", "elm"], 2))
    rows += [played(100 + i, "M", "2021", i, *p, "H" if p[0] == "ash" else "D") for i, p in enumerate(pairs)]
    found = {(r.competition, r.team): r for r in outlook_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    chance = {"H": 3 / 6, "D": 1 / 6, "A": 2 / 6}
    points = {"ash": 6, "elm": 1, "oak": 4}
    fixtures = [("elm", "ash"), ("oak", "elm")]
    first, expected = Counter(), Counter(points)
    for ends in itertools.product("HDA", repeat=2):
        p, final = chance[ends[0]] * chance[ends[1]], Counter(points)
        for (home, away), end in zip(fixtures, ends, strict=True):
            for team, gained in ((home, {"H": 3, "D": 1}.get(end, 0)), (away, {"A": 3, "D": 1}.get(end, 0))):
                final[team] += gained
                expected[team] += p * gained
        first.update({t: p for t in final if final[t] == max(final.values())})
    assert len(found) == 5
    for team in points:
        row = found["L", team]
        assert (row.season_id, row.points, row.open_fixtures) == ("2021", points[team], {"ash": 1, "elm": 2, "oak": 1}[team])
        assert row.expected_points == pytest.approx(expected[team]) and row.p_first == pytest.approx(first[team], abs=0.02)
    assert [(found["M", t].open_fixtures, found["M", t].p_first) for t in ("ash", "elm")] == [(0, 1.0), (0, 0.0)]

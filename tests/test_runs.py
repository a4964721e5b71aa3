import datetime as dt
import json
import random

import pytest

from leaguehouse.plans import match_store, silver, warehouse
from leaguehouse.plans.match_store import MatchStore, restatements

LOG = "response_id long, position int, run_id string, competition string, season string, ingested_at timestamp, payload string"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def payload(match_id, home, away, goals, day=1):
    return json.dumps({
        "id": match_id, "utcDate": f"2023-09-{day:02d}T12:00:00Z", "homeTeam": {"name": home, "tla": home and home[:3].upper()},
        "awayTeam": {"name": away, "tla": away[:3].upper()}, "score": {"fullTime": dict(zip(("home", "away"), goals, strict=True))},
    })


@pytest.fixture(scope="module")
def log(spark):
    """Five runs that resend, correct, reschedule and spoil matches; some responses arrive out of order."""
    draws = random.Random(8)
    rows = []
    for run in range(5):
        for response in range(4):
            landed = START + dt.timedelta(days=30 * run, hours=draws.choice([response, -24 * 40]))
            for position in range(12):
                home = None if draws.random() < 0.05 else draws.choice(["ash", "elm"])
                goals = (None if draws.random() < 0.1 else draws.randrange(3), None if draws.random() < 0.1 else draws.randrange(3))
                text = payload(draws.randrange(10 + 8 * run), home, "oak", goals, draws.randrange(1, 4))
                rows.append((100 * run + response, position, f"run{run}", "L", "2023", landed, text))
    return spark.createDataFrame(rows, LOG).cache()


def rows_of(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("full_every", [2, 8])
def test_each_run_equals_a_rebuild_over_all_runs_so_far(spark, log, tmp_path, monkeypatch, full_every):
    monkeypatch.setattr(match_store, "FULL_EVERY", full_every)
    root, plain = f"file://{tmp_path}/store", None
    for run in range(5):
        # A new store object each time: nothing is remembered but what is written.
        MatchStore(spark, root).conform(f"run{run}", log.where(f"run_id = 'run{run}'"))
        before = {} if plain is None else {r.match_id: r for r in plain.collect()}
        plain = spark.createDataFrame(
            silver.build_matches(plain, log.where(f"run_id <= 'run{run}'"), None).select(*silver.SILVER_MATCH_COLUMNS, "matchday").collect(),
            "competition string, match_id long, season_id string, match_date timestamp, home_team string, away_team string, "
            "home_goals int, away_goals int, result string, match_slug string, matchday int",
        )
        expected = {r.match_id: r for r in plain.collect()}
        stored = MatchStore(spark, root)
        assert rows_of(stored.matches()) == rows_of(plain.select(*silver.SILVER_MATCH_COLUMNS))
        counts = stored.runs().where(f"run_no = {run + 1}").first()
        changed = [i for i in before if any(before[i][c] != expected[i][c] for c in match_store.UPDATED)]
        assert (counts.payloads, counts.inserted, counts.updated, counts.stored) == (48, len(expected) - len(before), len(changed), len(expected))
    stored.conform("run2", log.where("run_id = 'run2'"))
    assert stored.runs().count() == 5
    assert rows_of(stored.matches(after_run=5)) == rows_of(stored.matches()) != rows_of(stored.matches(after_run=4))


def test_a_stopped_run_leaves_nothing_behind(spark, log, tmp_path, monkeypatch):
    stored = MatchStore(spark, f"file://{tmp_path}/store")
    first = log.where("run_id = 'run0'")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", lambda *a, _make=type(spark).createDataFrame, **k: stop() if a[1:] and a[1] and a[1][0][0] == "run0" else _make(*a, **k))
        with pytest.raises(KeyboardInterrupt):
            stored.conform("run0", first)
    assert stored.runs().count() == 0 and stored.matches().count() == 0
    stored.conform("run0", first)
    assert stored.runs().first().stored == stored.matches().count() > 0


def test_corrections_restate_the_table(spark, tmp_path):
    sent = [
        ("run0", [payload(1, "ash", "elm", (1, 0)), payload(2, "oak", "fir", (2, 0))]),
        ("run1", [payload(1, "ash", "elm", (1, 1)), payload(3, "elm", "oak", (5, 0))]),
        ("run2", [payload(1, "ash", "elm", (1, 1))]),
        ("run3", []),
    ]
    stored = MatchStore(spark, f"file://{tmp_path}/store")
    for n, (run, texts) in enumerate(sent):
        rows = [(n, i, run, "L", "2023", START + dt.timedelta(days=n), t) for i, t in enumerate(texts)]
        stored.conform(run, spark.createDataFrame(rows, LOG))
    assert [tuple(r)[1:7] for r in stored.runs().orderBy("run_no").collect()] == [(1, 2, 2, 2, 0, 2), (2, 2, 2, 1, 1, 3), (3, 1, 1, 0, 0, 3), (4, 0, 0, 0, 0, 3)]
    assert rows_of(restatements(stored)) == [
        ("run1", "L", "2023", "ash", 3, 1, 1, 0, 2, 2), ("run1", "L", "2023", "elm", 0, 1, -1, 0, 3, 2), ("run1", "L", "2023", "fir", 0, 0, -2, -2, 4, 3),
    ]


def test_drift_is_found_from_the_landed_log_alone(spark, sf001):
    assert not [f for f in warehouse.replay_drift(spark, sf001).inputFiles() if "match_responses" in f]

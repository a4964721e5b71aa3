import datetime as dt
import json

import pytest

from leaguehouse.plans import star
from leaguehouse.sources.inputs import MATCH_RESPONSES
from leaguehouse.streaming import match_stream
from leaguehouse.streaming.match_stream import LATEST, STANDINGS, read_responses, read_stored, start_latest_scores

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def match(match_id, home, away, goals):
    return {"id": match_id, "utcDate": "2023-09-01T12:00:00Z", "homeTeam": {"name": home}, "awayTeam": {"name": away}, "score": {"fullTime": {"home": goals[0], "away": goals[1]}}}


def test_a_restarted_stream_withdraws_what_was_corrected(spark, tmp_path):
    folder, (table, standings, checkpoint) = f"file://{tmp_path}/landed", (f"file://{tmp_path}/{n}" for n in ("latest", "table", "checkpoint"))

    def land(response_id, day, season, *matches):
        row = (response_id, "r", "L", season, 200, START + dt.timedelta(days=day), json.dumps({"matches": matches}))
        spark.createDataFrame([row], MATCH_RESPONSES).coalesce(1).write.mode("append").parquet(folder)
        query = start_latest_scores(read_responses(spark, folder), table, checkpoint, standings)  # a new query each time: all state is stored
        query.awaitTermination()
        points = {(r.season, r.team): (r.played, r.points) for r in read_stored(spark, standings, STANDINGS).collect()}
        return points, {r.match_id: (r.home_goals, r.versions) for r in read_stored(spark, table, LATEST).collect()}

    first = land(1, 1, "2023", match(1, "Ash", "Elm", (1, 0)), match(2, "Ash", "Oak", (0, 0)), match(3, "Fir", "Oak", ("x", 0)))
    assert first == ({("2023", "ash"): (2, 4), ("2023", "elm"): (1, 0), ("2023", "oak"): (1, 1)}, {1: (1, 1), 2: (0, 1)})
    assert land(2, 3, "2023", match(1, "Ash", "Elm", (1, 2)))[0] == {("2023", "ash"): (2, 1), ("2023", "elm"): (1, 3), ("2023", "oak"): (1, 1)}
    late = land(3, 2, "2023", match(1, "Ash", "Elm", (9, 0)))
    assert late[0]["2023", "elm"] == (1, 3) and late[1] == {1: (1, 3), 2: (0, 1)}
    # Both matches turn out to belong to another season, which leaves the first one empty.
    moved = land(4, 9, "2024", match(1, "Ash", "Elm", (1, 2)), match(2, "Ash", "Oak", (0, 0)))
    assert moved[0] == {("2024", "ash"): (2, 1), ("2024", "elm"): (1, 3), ("2024", "oak"): (1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_live_table_ends_as_the_built_one(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    live = match_stream.stream_league_table(spark, path)
    built = star.league_table(spark, path).withColumnRenamed("season_id", "season").select(live.columns)
    assert live.count() > 0 and live.exceptAll(built).count() == built.exceptAll(live).count()

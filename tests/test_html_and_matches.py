import json

from pyspark.sql import functions as F

from leaguehouse.plans import bronze, gold, silver
from leaguehouse.sources.html_tables import extract_html_table, first_table_rows

# A made-up stadium list page for the test.
PAGE = """<html><body><table class="infobox"><tr><td>x</td></tr></table>
<table class="wikitable sortable">
<tr><th>Stadium<th>Image<th>Club<th>Place<th>Opened<th>Closed<th>Capacity</tr>
<tr><th>Mill Lane</th><td></td><td><a>Alder</a> </td><td>X</td><td>1900[a]</td><td></td><td>30,500&dagger;[1]</td></tr>
<tr><th>Neutral Park</th><td></td><td>N/A</td><td>Y</td><td>1923</td><td>2000</td><td>82,000</td></tr>
<tr><th>Shared</th><td></td><td><a>Alder<br/>Birch</a></td><td>Z</td><td>1930</td><td></td><td>1,000</td></tr>
<tr><td colspan="7">note row</td></tr>
</table></body></html>"""


def test_first_table_rows():
    rows = first_table_rows(PAGE, "wikitable")
    assert rows[1] == ["Mill Lane", "", "Alder", "X", "1900[a]", "", "30,500†[1]"]
    assert rows[3][2] == "AlderBirch"
    assert rows[4] == ["note row"]
    assert first_table_rows("<p>no table</p>", "wikitable") == []


def test_stadium_rows(spark):
    pages = spark.createDataFrame(
        [(1, "u", "L1", "2025-01-01 00:00:00", 200, PAGE), (2, "u", "L1", "2025-01-01 00:00:00", 404, PAGE)],
        "page_id long, url string, competition string, fetched_at string, status_code int, html string",
    ).withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    fixes = spark.createDataFrame([("AlderBirch", "Alder"), ("AlderBirch", "Birch")], "raw_name string, fixed_name string")
    rows = bronze.raw_stadium_log(pages, fixes).orderBy("row_no").collect()
    assert [(r.raw_wiki_club, r.raw_stadium_name, r.raw_capacity, r.raw_opened, r.raw_closed) for r in rows] == [
        ("Alder", "Mill Lane", "30500†", "1900[a]", ""),
        ("Alder", "Shared", "1000", "1930", ""),
    ]


def payload(mid, date, home, away, hg, ag, htla="HOM", atla="AWY"):
    return json.dumps({"id": mid, "utcDate": date, "matchday": 1,
                       "homeTeam": {"name": home, "tla": htla}, "awayTeam": {"name": away, "tla": atla},
                       "score": {"fullTime": {"home": hg, "away": ag}}})


def raw_log(spark, rows):
    return spark.createDataFrame(rows, "response_id long, position int, run_id string, competition string, "
                                       "season string, ingested_at string, payload string").withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp"))


def test_newest_null_score_hides_older(spark):
    log = raw_log(spark, [
        (1, 0, "r1", "L", "2023", "2023-09-01 00:00:00", payload(7, "2023-08-11T15:00:00Z", "Alder FC", "Birch", 1, 0)),
        (2, 0, "r2", "L", "2023", "2023-10-01 00:00:00", payload(7, "2023-08-11T15:00:00Z", "Alder FC", "Birch", None, 0)),
    ])
    assert silver.build_matches(None, log, None).count() == 0


def test_reschedule_keeps_first_date(spark):
    first = raw_log(spark, [(1, 0, "r1", "L", "2023", "2023-09-01 00:00:00",
                             payload(7, "2023-08-11T15:00:00Z", "Alder FC", "Birch", 1, 0))])
    second = raw_log(spark, [(2, 0, "r2", "L", "2023", "2023-10-01 00:00:00",
                              payload(7, "2023-08-12T15:00:00Z", "Alder FC", "Birch", "1", 1))])
    stored = silver.build_matches(None, first, None)
    row = silver.build_matches(stored, first.unionByName(second), None).collect()[0]
    assert row.result == "D" and row.match_date.day == 11 and row.match_slug.startswith("2023-08-12")


def test_league_table_golden(spark):
    m = spark.createDataFrame(
        [(1, "L", "2023", "A", "C", 3, 1), (2, "L", "2023", "B", "D", 2, 0),
         (3, "L", "2023", "A", "B", 1, 1), (4, "L", "2023", "C", "D", 0, 0)],
        "match_id long, competition string, season_id string, home_team string, away_team string, "
        "home_goals int, away_goals int",
    )
    m = m.withColumn("result", F.when(F.col("home_goals") > F.col("away_goals"), "H")
                     .when(F.col("home_goals") < F.col("away_goals"), "A").otherwise("D"))
    got = {r.team: (r.played, r.wins, r.draws, r.losses, r.goals_for, r.goals_against, r.goal_difference,
                    r.points, r.position) for r in gold.league_table_of(m).collect()}
    assert got == {"A": (2, 1, 1, 0, 4, 2, 2, 4, 1), "B": (2, 1, 1, 0, 3, 1, 2, 4, 1),
                   "C": (2, 0, 1, 1, 1, 3, -2, 1, 2), "D": (2, 0, 1, 1, 0, 2, -2, 1, 2)}


def test_teams_keep_display_name_and_resolve_first(spark):
    names1 = spark.createDataFrame([("L", "Alder", "wiki", 3)], "competition string, name string, source_system string, priority int")
    names1 = names1.withColumn("canonical_name", F.lit("alder"))
    teams1 = silver.build_teams(None, names1)
    names2 = spark.createDataFrame([("L", "Alder FC", "api", 1)], "competition string, name string, source_system string, priority int")
    names2 = names2.withColumn("canonical_name", F.lit("alder"))
    teams2 = silver.build_teams(teams1, names1.unionByName(names2)).collect()
    assert [(t.team_id, t.display_name) for t in teams2] == [(1, "Alder")]
    values = spark.createDataFrame(
        [("L", "2023", "Alder", 10, 20, None, "r1", "2024-01-01 00:00:00"),
         ("L", "2023", "Alder FC", 20, 21, None, "r2", "2024-02-01 00:00:00")],
        "competition string, season string, raw_team_name string, market_value_eur long, squad_size int, "
        "avg_age decimal(4,1), run_id string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    mv = silver.build_market_values(None, values, silver.build_teams(None, names1)).collect()
    assert [(r.canonical_name, r.market_value_eur) for r in mv] == [("alder", 20)]


def test_pages_without_a_table_give_no_rows(spark):
    pages = spark.createDataFrame([(1, "L1", "<p>no table</p>"), (2, "L1", None)], "page_id long, competition string, html string")
    assert extract_html_table(pages, keep=["competition"]).collect() == []


def test_each_response_and_each_payload_is_parsed_once_per_step(spark):
    responses = spark.range(1).selectExpr("id as response_id", "'r' as run_id", "'L' as competition", "'2024' as season", "200 as status_code", "now() as fetched_at", "string(id) as body")
    plan = silver.build_matches(None, bronze.raw_match_log(responses), None)._jdf.queryExecution().optimizedPlan().toString()
    # The body, the id of each version, and the newest version.
    assert plan.count("from_json(") == 3

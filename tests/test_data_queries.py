"""Queries over the landed test tables, checked against reference SQL run
by DuckDB and against laws the results must obey."""

import duckdb
import pytest

from leaguehouse.plans import gates, reports, star
from leaguehouse.plans.bronze import ingest_match_feed, load_squad_values
from leaguehouse.plans.oracles import ORACLE_SQL

TABLES = ["match_responses", "player_valuations", "players", "club_register", "stadium_pages", "spelling_fixes"]
QUERIES = {
    "valuation_seasons": reports.valuation_seasons,
    "league_club_valuations": reports.league_club_valuations,
    "latest_player_valuation": reports.latest_player_valuation,
    "invalid_birth_dates": reports.invalid_birth_dates,
    "unknown_valuation_refs": reports.unknown_valuation_refs,
    "response_status_report": __import__("leaguehouse.plans.bronze", fromlist=["x"]).response_status_report,
}


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def normalized(rows):
    def norm(v):
        if v is None:
            return None
        if hasattr(v, "item"):
            v = v.item()
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        if hasattr(v, "to_pydatetime"):
            v = v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, float) and v != v:
            return None
        import datetime as dt
        if isinstance(v, dt.datetime) and v.time() == dt.time(0):
            return str(v.date())
        return str(v)
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, x or "") for x in t))


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    got = QUERIES[name](spark, path)
    expected = duck(path, ORACLE_SQL[name])
    expected = expected[got.columns]
    import pandas as pd
    exp_rows = [tuple(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v for v in row)
                for row in expected.itertuples(index=False)]
    assert normalized(got.collect()) == normalized(exp_rows)


def test_raw_match_log_law(spark, sf001):
    import json

    log = ingest_match_feed(spark, sf001)
    expected = 0
    for row in duck(sf001, "SELECT status_code, body FROM match_responses").itertuples():
        if row.status_code != 200:
            continue
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("matches"), list):
            expected += len(body["matches"])
    assert log.count() == expected


def test_league_table_laws(spark, sf001):
    table = star.league_table(spark, sf001).toPandas()
    per = table.groupby(["competition", "season_id"]).sum(numeric_only=True)
    assert (per.wins == per.losses).all()
    assert (per.goals_for == per.goals_against).all()
    assert (table.points == 3 * table.wins + table.draws).all()
    assert (table.played == table.wins + table.draws + table.losses).all()


def test_squad_values_shape(spark, sf001):
    df = load_squad_values(spark, sf001)
    assert df.columns == ["competition", "season", "raw_team_name", "market_value_eur", "squad_size", "avg_age"]
    assert df.groupBy("competition", "season", "raw_team_name").count().where("count > 1").count() == 0


def test_bronze_gate_clean_then_planted(spark, sf001):
    from leaguehouse.plans.layers import Layers
    from pyspark.sql import functions as F

    layers = Layers(spark, sf001)
    assert gates.bronze_rules(layers.raw_matches, layers.raw_values, layers.raw_stadiums).count() == 0
    # planted faults: a NULL payload, a NULL team name, a neutral club, an empty stadium log
    bad_matches = layers.raw_matches.limit(3).withColumn("payload", F.lit(None).cast("string"))
    bad_values = layers.raw_values.limit(2).withColumn("raw_team_name", F.lit(None).cast("string"))
    bad_stadiums = layers.raw_stadiums.limit(1).withColumn("raw_wiki_club", F.lit("N/A"))
    got = {r.rule: r.bad_rows for r in gates.bronze_rules(bad_matches, bad_values, bad_stadiums).collect()}
    assert got == {"QB4": 3, "QB5": 2, "QB6": 1}
    empty = {r.rule for r in gates.bronze_rules(bad_matches.limit(0), bad_values, bad_stadiums.limit(0)).collect()}
    assert {"QB1", "QB3"} <= empty

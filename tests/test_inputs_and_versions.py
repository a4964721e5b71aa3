import json

from pyspark.sql import functions as F

from leaguehouse.operators.keys import assign_surrogate_keys
from leaguehouse.plans import silver
from leaguehouse.sources.html_tables import first_table_rows
from leaguehouse.streaming import match_stream


def test_deep_pages_parse_and_hidden_text_stays_out():
    page = "<div>" * 10_000 + "<table class='wikitable'><tr><td>A <!-- x --> B<style>p{}</style><script>s()</script></td></tr></table>"
    assert first_table_rows(page, "wikitable") == [["AB"]]


def _log(spark, *versions):
    rows = [
        (i, 0, "L1", "2024", f"2024-0{i}-01 00:00:00", json.dumps({"id": 5, "utcDate": "2024-08-01T12:00:00Z", "score": {"fullTime": {"home": goals, "away": 1}}}))
        for i, goals in enumerate(versions, 1)
    ]
    return spark.createDataFrame(rows, "response_id long, position int, competition string, season string, at string, payload string").withColumn(
        "ingested_at", F.to_timestamp("at")
    )


def test_only_the_newest_version_has_to_cast(spark):
    assert silver.newest_match_versions(_log(spark, "x", "2")).first().home_goals == 2
    try:
        silver.newest_match_versions(_log(spark, "2", "x")).collect()
    except Exception as error:
        assert "home goals" in str(error)
    else:
        raise AssertionError("a bad newest version has to stop the job")


def test_surrogate_keys_are_dense(spark):
    rows = spark.range(500).withColumn("name", F.concat(F.lit("n"), "id"))
    for ordered in (False, True):
        keyed = assign_surrogate_keys(rows, ["name"], "key", ordered=ordered).orderBy("key").collect()
        assert [r.key for r in keyed] == list(range(1, 501))
        assert not ordered or [r.name for r in keyed] == sorted(r.name for r in keyed)


def test_streams_read_a_folder_of_parts_like_one_file(spark, sf001, tmp_path):
    folder = f"file://{tmp_path}/landed"
    spark.read.parquet(f"{sf001}/match_responses.parquet").repartition(20).write.parquet(f"{folder}/match_responses.parquet")
    for job in (match_stream.stream_match_log, match_stream.stream_latest_scores, match_stream.stream_league_table):
        one, parts = job(spark, sf001), job(spark, folder)
        columns = [c for c in one.columns if c != "versions"]
        assert one.count() == parts.count() > 0
        assert one.select(columns).exceptAll(parts.select(columns)).count() == 0

import pytest
from pyspark.sql import functions as F

from leaguehouse.plans import bronze, warehouse
from leaguehouse.session import work_dir
from leaguehouse.sources.inputs import Inputs


def test_failed_runs_publish_nothing_and_rerun_lands_nothing_twice(spark, sf001, monkeypatch):
    wh = warehouse.Warehouse(spark, work_dir(spark, "test-warehouse"))
    inputs = Inputs(spark, sf001)
    stopped = wh.run(inputs, policy="stop")
    assert any(stage == "silver_gate" and status == "failed" for _, stage, status, *_ in stopped.rows)
    assert wh.published("silver") is None and wh.published("gold") is None
    landed = wh.raw_logs()[0].count()

    def crash_at(layer):
        def publish(spark, root, name, version):
            if name == layer:
                raise InterruptedError(layer)
            real(spark, root, name, version)

        real = warehouse.publish
        return publish

    with monkeypatch.context() as staged, pytest.raises(InterruptedError):
        staged.setattr(warehouse, "publish", crash_at("silver"))
        wh.run(inputs, policy="record")
    assert wh.published("silver") is None

    wh.run(inputs, policy="record")
    silver_v, gold_v = wh.published("silver"), wh.published("gold")
    assert silver_v and gold_v
    assert wh.raw_logs()[0].count() == landed

    with monkeypatch.context() as staged, pytest.raises(InterruptedError):
        staged.setattr(warehouse, "publish", crash_at("gold"))
        wh.run(inputs, policy="record")
    assert wh.published("silver") != silver_v and wh.published("gold") == gold_v
    tables = wh.read_layer("silver")
    assert tables["silver_matches"].groupBy("match_id").count().where("count > 1").count() == 0

    reasons = wh.quarantine().groupBy("reason").count()
    expected = bronze.quarantine_match_payloads(spark, sf001).groupBy("reason").count()
    assert sorted(map(tuple, reasons.collect())) == sorted(map(tuple, expected.collect())) != []


def test_first_failing_check_of_a_payload(spark):
    # Made-up payloads, most of them faulty on purpose.
    good = '{"id": 1, "utcDate": "2024-08-17T15:00:00Z", "homeTeam": {"name": "Ash"}, "awayTeam": {"name": "Elm"}, "score": {"fullTime": {"home": 1, "away": "0"}}}'
    faults = {
        "bad_id": ('"id": 1', '"id": "x"'), "bad_date": ("08-17", "02-31"), "missing_team": ("Elm", " "),
        "missing_score": ('"home": 1', '"home": null'), "bad_score": ('"away": "0"', '"away": "x"'),
    }
    rows = [("clean", good), ("bad_id", "not json"), *((name, good.replace(*change)) for name, change in faults.items())]
    judged = bronze.judge_payloads(spark.createDataFrame(rows, "expected string, payload string"))
    assert judged.where(F.coalesce("reason", F.lit("clean")) != F.col("expected")).collect() == []

"""Upserting a month into a stored history is repeatable and leaves other months alone."""

import json

from riskmon.plans import history, jobs
from riskmon.plans.inputs import MonitorInputs
from riskmon.session import new_run_dir


def snapshot(spark, hist):
    return {name: sorted(tuple(r) for r in history.read_table(spark, hist, name).collect()) for name in history.RESULT_TABLES}


def test_upsert_twice_equals_once(spark, data_root):
    sf = f"{data_root}/sf0.001"
    run = new_run_dir(spark, "upsert-test")
    hist = f"{run}/history"
    jobs.run_history(spark, MonitorInputs(spark, sf, arrived_before="2018-10-01 00:00:00", work_dir=f"{run}/w0"), hist)
    before = snapshot(spark, hist)
    jobs.monitor_month(spark, sf, "2018-06", hist, f"{run}/w1")
    once = snapshot(spark, hist)
    jobs.monitor_month(spark, sf, "2018-06", hist, f"{run}/w2")
    twice = snapshot(spark, hist)
    assert once == twice
    for name in history.RESULT_TABLES:
        others_before = [r for r in before[name] if r[0] != "2018-06"]
        others_after = [r for r in twice[name] if r[0] != "2018-06"]
        assert others_before == others_after, name
    summary_months = [r[0] for r in twice["alert_summary"]]
    assert "2018-06" in summary_months and len(summary_months) == len(set(summary_months))
    report = json.loads(history.read_report(spark, hist).first()["report"])
    assert report["month"] == max(summary_months)
    assert [a["rule_id"] for a in report["alerts"]] == [
        r[2] for r in sorted(r for r in twice["alerts"] if r[0] == report["month"])
    ]

"""Files taken in step by step give what a full run gives; all loans are made up for the test."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskmon.operators import performance
from riskmon.session import new_run_dir
from riskmon.sources import batches
from riskmon.sources.published import PublishedTables
from riskmon.sources.stored import StoredApplications
from riskmon.sources.tables import struct_type


@pytest.fixture(scope="module")
def deliveries(spark):
    """Nine files over three months: repeats, moves between months, ties, a rejected and a monthless file."""
    rng = random.Random(7)
    start = datetime(2020, 1, 1)
    files, loans, scores = [], [], []
    for f in range(9):
        name = "export.csv" if f == 7 else f"in/2020_0{1 + f % 3}.csv"
        files.append((f, name, None, "scheduled", start + timedelta(days=rng.randrange(5)), 40))
        for app in rng.sample(range(60), 25):
            income = None if f == 5 else 1000.0 * rng.randrange(20, 90)
            loans.append((app, f, 1, start, 1000.0 * f, income, 10.0, 9.5, 3, 36, rng.randrange(1, 36), "rent", "car", rng.choice([0, 1, None])))
    for app in range(55):
        scores.append((app, app, "pd-champion-2.3", rng.choice([0.1, 0.2, 0.3, None, rng.random()]), 0.4, 0.7, start))
    frame = lambda rows, name: spark.createDataFrame(rows, struct_type(name))
    return frame(loans, "loan_applications"), frame(files, "batch_files"), frame(scores, "score_log")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_files_in_any_order_equal_a_full_run(spark, deliveries):
    loans, files, scores = deliveries
    folder = new_run_dir(spark, "store")
    for arrived in ([3, 0, 8, 5], [1], [7, 2, 6, 4]):
        store = StoredApplications(PublishedTables(spark, folder))
        before = rows_of(store.current())
        update = store.add_files(loans, files.where(F.col("file_id").isin(arrived)), scores)
        assert rows_of(store.current()) == before  # nobody sees it yet
        store.publish(update)
        seen = files.join(PublishedTables(spark, folder).read_all("checks", batches.CHECKS).select("file_id"), "file_id", "left_semi")
        current = store.current()
        assert rows_of(current) == rows_of(batches.current_applications(loans, seen).select(*current.columns))
    assert store.add_files(loans, files, scores).months == []
    labelled = store.current().join(scores, "app_id").where("is_default is not null and pd_score is not null")
    counts = performance.score_counts(labelled, ["month"], "pd_score")
    assert rows_of(store.score_counts()) == rows_of(counts)
    whole = {r["month"]: r for r in performance.performance_report(labelled, ["month"], "pd_score").collect()}
    for row in performance.report_from_counts(store.score_counts(), ["month"]).collect():
        assert tuple(row)[1:7] == pytest.approx(tuple(whole[row["month"]])[1:7])
        assert tuple(row)[8:] == tuple(whole[row["month"]])[8:]


def test_months_alone_equal_months_of_a_full_run(spark, deliveries):
    loans, files, _ = deliveries
    checks = batches.file_checks(loans, files)
    whole = batches.current_applications(loans, files, checks)
    for months in (["2020-01"], ["2020-02", "2020-03"], ["2021-01"]):
        assert rows_of(batches.current_in_months(loans, checks, months)) == rows_of(whole.where(F.col("month").isin(months)))


def test_readers_never_see_an_unfinished_run(spark):
    tables = PublishedTables(spark, new_run_dir(spark, "published"))
    rows = lambda *values: spark.createDataFrame(values, "month string, n int")
    read = lambda: sorted(tuple(r) for name in ("a", "b") for r in tables.read(name, "month string, n int").collect())
    for run, values in (("r1", [("2020-01", 1), ("2020-02", 1)]), ("r2", [("2020-02", 2)])):
        tables.write(rows(*values), "a", run)
        before = read()
        tables.write(rows(*values), "b", run)
        assert read() == before
        tables.publish(run, [m for m, _ in values], f"key {run}")
    assert read() == [("2020-01", 1), ("2020-01", 1), ("2020-02", 2), ("2020-02", 2)]
    tables.publish("r3", ["2020-01"])
    assert read() == [("2020-02", 2), ("2020-02", 2)]
    assert (tables.run_of("key r1"), tables.run_of("none")) == ("r1", None)

"""CSV sources bind by name; the history store replaces months and reads back typed."""

import tempfile

import pytest

from riskmon.plans import history
from riskmon.sources.files import read_period_csvs, read_snapshot_csv


def write_text(path, text):
    with open(path, "w") as fh:
        fh.write(text)


def test_csv_sources_bind_by_name_and_take_month_from_name(spark):
    folder = tempfile.mkdtemp(prefix="riskmon-csv-")
    header = "purpose,home_ownership,sub_grade_num,term,emp_length,int_rate,dti,annual_inc,funded_amnt,is_default\n"
    write_text(f"{folder}/2018_03.csv", header + "car,rent,5,36,2,10.5,12.0,50000,10000,1\nwedding,own,7,60,n/a,NaN,,60000,5000,0\n")
    write_text(f"{folder}/2018_04.csv", header + "car,rent,5,36,2,10.5,12.0,50000,10000,\n")
    write_text(f"{folder}/notes.csv", header + "car,rent,5,36,2,10.5,12.0,50000,10000,1\n")
    rows = read_period_csvs(spark, folder).orderBy("month", "funded_amnt").collect()
    assert [r["month"] for r in rows] == ["2018-03", "2018-03", "2018-04"]
    odd = rows[0]
    assert odd["funded_amnt"] == 5000.0 and odd["emp_length"] is None and odd["int_rate"] is None and odd["dti"] is None
    assert rows[1]["purpose"] == "car" and rows[1]["sub_grade_num"] == 5 and rows[1]["is_default"] == 1
    base = read_snapshot_csv(spark, f"{folder}/2018_04.csv").collect()
    assert base[0]["annual_inc"] == 50000.0 and base[0]["is_default"] is None


def test_csv_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="riskmon-csv-")
    write_text(f"{folder}/base.csv", "funded_amnt,dti\n1000,10\n")
    with pytest.raises(ValueError):
        read_snapshot_csv(spark, f"{folder}/base.csv")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_replacing_a_month_clears_stale_rows_and_repeats_safely(spark, fmt):
    root = tempfile.mkdtemp(prefix="riskmon-history-")
    schema = history.table_schema("alerts")
    first = spark.createDataFrame(
        [("2018-01", 1, "A", "critical", "c", "m", 1.0, 0.5, "x"), ("2018-02", 1, "B", "warning", "c", "m", 2.0, 0.5, "y")],
        schema,
    )
    history.write_results({"alerts": first}, root, ["2018-01", "2018-02"], fmt)
    quiet = spark.createDataFrame([], schema)
    for _ in range(2):
        history.write_results({"alerts": quiet}, root, ["2018-02"], fmt)
    stored = history.read_table(spark, root, "alerts", fmt).collect()
    assert [(r["month"], r["rule_id"], r["position"], r["value"]) for r in stored] == [("2018-01", "A", 1, 1.0)]
    assert history.read_table(spark, root, "performance", fmt).count() == 0
    assert history.read_table(spark, root, "performance", fmt).columns == history.table_schema("performance").fieldNames()

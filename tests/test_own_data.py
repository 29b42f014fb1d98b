"""CSV months that the caller names; the rows are made up for the test."""

import pytest

from riskmon.sources.files import read_named_csvs
from riskmon.sources.tables import REQUIRED_FEATURES

VALUES = dict(zip(REQUIRED_FEATURES, ["1"] * len(REQUIRED_FEATURES))) | {"home_ownership": " Rent ", "purpose": "car", "funded_amnt": "1000.5"}


def write(path, columns, row):
    path.write_text(",".join(columns) + "\n" + ",".join(row[c] for c in columns) + "\n")
    return str(path)


def test_columns_bind_by_name_in_every_file(spark, tmp_path):
    row = VALUES | {"app_id": "7", "is_default": "1"}
    first = write(tmp_path / "x.csv", list(row), row)
    second = write(tmp_path / "y.csv", list(row)[::-1], row)
    got = read_named_csvs(spark, {first: "2020-01", second: "2020-02"}).orderBy("month").collect()
    assert [r["month"] for r in got] == ["2020-01", "2020-02"]
    assert got[0][:-1] == got[1][:-1]
    assert (got[0]["app_id"], got[0]["funded_amnt"], got[0]["home_ownership"]) == (7, 1000.5, " Rent ")


def test_a_file_without_a_required_column_is_refused(spark, tmp_path):
    row = {k: v for k, v in VALUES.items() if k != "purpose"} | {"app_id": "7"}
    with pytest.raises(ValueError, match="purpose"):
        read_named_csvs(spark, {write(tmp_path / "x.csv", list(row), row): "2020-01"})

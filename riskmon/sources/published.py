"""Tables by month of which readers only ever see complete runs.

A run writes its rows to folders of its own (``<table>/run=<run>/month=<month>``) and
changes nothing that others read. Once every table is written, a single small file of
commits names the run as the current one for the months it covers. A reader looks the
commits up first and takes each month from its current run, in all tables alike. A
run that fails before its commit is never seen; a month whose current run wrote no rows
is empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "version bigint, run string, key string, month string"


def new_run() -> str:
    return f"r{uuid.uuid4().hex}"


@dataclass
class PublishedTables:
    """The tables of one folder. ``fmt`` is ``parquet`` or ``csv`` (with a header row)."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def _load(self, path: str, fmt: str, schema: T.StructType | str) -> DataFrame:
        reader = self.spark.read.format(fmt).schema(schema)
        if fmt == "csv":
            reader = reader.option("header", True).option("enforceSchema", False)
        try:
            rows = reader.load(f"{self.folder.rstrip('/')}/{path}")
            rows.schema  # resolves the path now, so that a missing table is noticed here
            return rows
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def commits(self) -> DataFrame:
        return self._load("commits", "parquet", COMMITS)

    def write(self, rows: DataFrame, table: str, run: str, by_month: bool = True) -> None:
        """Write a run's rows of one table; nobody sees them until the run is published."""
        if by_month:
            rows = rows.hint("rebalance", F.col("month"))  # few files for each month, large months in several
        writer = rows.write.format(self.fmt).option("header", True)
        (writer.partitionBy("month") if by_month else writer).save(f"{self.folder.rstrip('/')}/{table}/run={run}")

    def publish(self, run: str, months: list[str], key: str | None = None) -> None:
        """Make a run the current one for ``months``. ``key`` can name what it has taken in."""
        last = self.commits().agg(F.max("version")).first()[0] or 0
        rows = [(last + 1, run, key, month) for month in months or [None]]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.folder.rstrip('/')}/commits")

    def current_runs(self) -> dict[str, list[str]]:
        """The months that each run is current for."""
        latest = self.commits().where("month is not null").groupBy("month").agg(F.max_by("run", F.struct("version", "run")).alias("run"))
        return {r["run"]: r["months"] for r in latest.groupBy("run").agg(F.sort_array(F.collect_list("month")).alias("months")).collect()}

    def run_of(self, key: str) -> str | None:
        """The run that was last published with ``key``."""
        return self.commits().where(F.col("key") == key).agg(F.max_by("run", "version")).first()[0]

    def read(self, table: str, schema: T.StructType | str, run: str | None = None) -> DataFrame:
        """A table's current rows, or all rows of one run. A table never written is empty."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = [f for f in schema.fields if f.name != "month"]
        stored = T.StructType([*columns, T.StructField("run", T.StringType()), *[f for f in schema.fields if f.name == "month"]])
        if run is None:
            wanted = F.lit(False)
            for name, months in self.current_runs().items():
                wanted = wanted | ((F.col("run") == name) & F.col("month").isin(months))
        else:
            wanted = F.col("run") == run
        return self._load(table, self.fmt, stored).where(wanted).select(*schema.fieldNames())

    def read_all(self, table: str, schema: T.StructType | str) -> DataFrame:
        """The rows that all published runs added to a table that is not kept by month."""
        schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        runs = F.broadcast(self.commits().select("run").distinct())
        stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        return self._load(table, self.fmt, stored).join(runs, "run", "left_semi").select(*schema.fieldNames())

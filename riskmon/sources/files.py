"""CSV sources: a baseline file and a folder of monthly batch files.

CSV headers are read as text and every declared column is bound **by name**
and cast with ``try_cast``, so a bad cell becomes NULL instead of failing the job.
Files of one folder must order their columns alike; otherwise reading them fails. A monthly batch file's month
comes from its ``YYYY_MM`` name stem, taken from the file metadata of a single
directory scan (no loop over files).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.functions.columns import nan_to_null
from riskmon.session import broadcast_if_small
from riskmon.sources.batches import month_of_file
from riskmon.sources.tables import FEATURE_TYPES, REQUIRED_FEATURES


def bind_by_name(raw: DataFrame, columns: dict[str, str], required: list[str] | None = None) -> DataFrame:
    """Select ``columns`` from text columns by (trimmed) header name and cast them.

    Raises when a required column is missing; other absent columns are NULL.
    """
    names = {c.strip(): c for c in raw.columns}
    missing = [c for c in (required or []) if c not in names]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    out = []
    for name, dtype in columns.items():
        if name in names:
            c = F.col(f"`{names[name]}`")
            c = c if dtype == "string" else F.trim(c).try_cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        if dtype == "double":
            c = nan_to_null(c)
        out.append(c.alias(name))
    return raw.select(*out)


def read_csv_text(spark: SparkSession, path: str | list[str], glob: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE")
    # Headers of all files are compared: a folder whose files order their columns differently raises an error.
    reader = reader.option("enforceSchema", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.csv(path)


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """A baseline snapshot exported as CSV: the nine features (and ``is_default`` when present)."""
    columns = dict(FEATURE_TYPES)
    columns["is_default"] = "int"
    return bind_by_name(read_csv_text(spark, path), columns, REQUIRED_FEATURES)


def read_period_csvs(spark: SparkSession, directory: str, glob: str = "*.csv") -> DataFrame:
    """Every batch file in ``directory`` with its month from the file name; monthless files dropped."""
    raw = read_csv_text(spark, directory, glob).select("*", F.col("_metadata.file_name").alias("_file_name"))
    columns = dict(FEATURE_TYPES)
    columns["is_default"] = "int"
    rows = bind_by_name(raw, {**columns, "_file_name": "string"}, REQUIRED_FEATURES)
    month = month_of_file(F.col("_file_name"), F.lit(None).cast("string"))
    return rows.withColumn("month", month).filter(F.col("month").isNotNull()).drop("_file_name")


def read_named_csvs(spark: SparkSession, months: dict[str, str]) -> DataFrame:
    """CSVs whose months the caller names (path: ``YYYY-MM``), as one table with ``app_id`` and ``month``.

    Each file may order its columns in its own way; one without a required column is
    refused. Files with equal headers are read in one scan that looks their months up by
    file path, so ten thousand uploads give no larger plan than ten.
    """
    columns = {"app_id": "bigint", **FEATURE_TYPES, "is_default": "int"}

    def headed(path: str) -> tuple[tuple[str, ...], list[str]]:
        one = read_csv_text(spark, path)
        return tuple(one.columns), one.inputFiles()

    with ThreadPoolExecutor(16) as pool:
        found = dict(zip(months, pool.map(headed, months)))
    scans: dict[tuple[str, ...], list[str]] = {}
    for path, (header, _) in found.items():
        scans.setdefault(header, []).append(path)
    named = [(file, months[path]) for path, (_, files) in found.items() for file in files]
    lookup = broadcast_if_small(spark.createDataFrame(named, "_file string, month string"))
    parts = []
    for paths in scans.values():
        raw = read_csv_text(spark, paths).select("*", F.input_file_name().alias("_file"))
        parts.append(bind_by_name(raw, {**columns, "_file": "string"}, ["app_id", *REQUIRED_FEATURES]))
    return reduce(DataFrame.unionByName, parts).join(lookup, "_file").drop("_file")

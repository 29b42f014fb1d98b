"""Delivered batch files: their months, validation, and the current table.

Applications arrive in files. A file's month comes from the label typed at
upload (``2018-03`` or ``2018_03``) or else from a ``YYYY_MM`` file-name stem.
A file is rejected when one of the nine required features is missing from all
of its rows. Re-delivered files supersede earlier ones: each application keeps
the row of its latest-arriving accepted file.

The file table is small (one row per file) while applications are large; the
per-file aggregate is joined back to the applications as a broadcast, after a
check of its row count, so rows are never shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmon.session import broadcast_if_small, checkpoint_root
from riskmon.sources.published import PublishedTables, new_run
from riskmon.sources.tables import REQUIRED_FEATURES, LoanTables

APPLICATION_COLUMNS = [
    "app_id",
    "month",
    "file_id",
    "partner_id",
    "applied_at",
    *REQUIRED_FEATURES,
    "is_default",
]


def month_of_file(file_name: str | Column = "file_name", month_label: str | Column = "month_label") -> Column:
    """``YYYY-MM`` from the typed label, else from a ``YYYY_MM`` name stem; else NULL."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    label = F.col(month_label) if isinstance(month_label, str) else month_label
    valid_month = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
    typed = F.translate(F.trim(label), "_", "-")
    from_label = F.when(typed.rlike(valid_month), typed)
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    stem_ok = base.rlike(r"^[0-9]{4}_(0[1-9]|1[0-2])(\.[^.]*)?$")
    from_name = F.when(stem_ok, F.concat(F.substring(base, 1, 4), F.lit("-"), F.substring(base, 6, 2)))
    return F.when(label.isNotNull(), from_label).otherwise(from_name)


def file_checks(loans: DataFrame, files: DataFrame) -> DataFrame:
    """One row per delivered file: month, row counts, missing features, labels, accepted.

    Columns: file_id, month, n_rows, declared_rows, n_columns, missing_columns,
    has_labels, accepted, arrived_at.
    """
    # Only rows of the files asked about are aggregated (a stream's landed files,
    # or the files that had arrived by some moment).
    wanted = loans.join(broadcast_if_small(files.select("file_id")), "file_id", "left_semi")
    stats = wanted.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.col(c)).alias(f"_n_{c}") for c in REQUIRED_FEATURES],
        F.count(F.col("is_default")).alias("_n_labels"),
    )
    joined = files.join(stats, "file_id", "left")
    missing = F.filter(
        F.array(*[F.when(F.coalesce(F.col(f"_n_{c}"), F.lit(0)) == 0, F.lit(c)) for c in REQUIRED_FEATURES]),
        lambda x: x.isNotNull(),
    )
    month = month_of_file()
    return joined.select(
        "file_id",
        month.alias("month"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "declared_rows",
        (F.lit(len(REQUIRED_FEATURES)) - F.size(missing)).cast("int").alias("n_columns"),
        missing.alias("missing_columns"),
        (F.coalesce(F.col("_n_labels"), F.lit(0)) > 0).alias("has_labels"),
        (month.isNotNull() & (F.size(missing) == 0)).alias("accepted"),
        "arrived_at",
    )


CHECKS = (
    "file_id bigint, month string, n_rows bigint, declared_rows bigint, n_columns int, missing_columns array<string>, "
    "has_labels boolean, accepted boolean, arrived_at timestamp"
)


def registered_checks(tables: LoanTables) -> DataFrame:
    """The checks of every delivered file, from a register in the shared folder.

    Checking files reads every loan row. The first job to ask does it and publishes the
    result under the names, sizes and times of the tables' data files; later jobs on the
    same data read one row per delivered file. Changed data get new checks.
    """
    spark = tables.spark
    register = PublishedTables(spark, f"{checkpoint_root(spark)}/riskmon/file_register")
    # Listing files this way does not read them.
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([tables.path("loan_applications"), tables.path("batch_files")])
    names = F.sort_array(F.collect_list(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))))
    key = listed.agg(F.sha2(F.concat_ws("\n", names), 256)).first()[0]
    run = register.run_of(key)
    if run is None:
        run = new_run()
        register.write(file_checks(tables.loans, tables.files), "checks", run, by_month=False)
        register.publish(run, [], key)
    return register.read("checks", CHECKS, run)


def quarantined_rows(loans: DataFrame, checks: DataFrame) -> DataFrame:
    """Rows of rejected or monthless files, with the reason they were set aside."""
    rejected = checks.filter(~F.col("accepted")).select(
        "file_id",
        F.when(F.col("month").isNull(), F.lit("no month in label or file name"))
        .otherwise(F.concat(F.lit("required features missing: "), F.array_join("missing_columns", ", ")))
        .alias("reason"),
    )
    return loans.join(broadcast_if_small(rejected), "file_id", "inner")


def accepted_files(checks: DataFrame) -> DataFrame:
    return checks.filter(F.col("accepted")).select("file_id", "month", "arrived_at")


def current_applications(
    loans: DataFrame, files: DataFrame, checks: DataFrame | None = None, columns: list[str] | None = None
) -> DataFrame:
    """One current row per application, from accepted files, with the file's month.

    The latest-arriving accepted file wins (ties: larger file_id); exact repeats
    collapse. Deduplication is an aggregate keyed by app_id, so repeats are
    combined map-side before the shuffle. Name the ``columns`` that are needed
    beside app_id and month: only those are read and shuffled.
    """
    if checks is None:
        checks = file_checks(loans, files)
    return current_with_order(loans, accepted_files(checks), columns).drop("_order")


def current_in_months(loans: DataFrame, checks: DataFrame, months: list[str], columns: list[str] | None = None) -> DataFrame:
    """The current rows of some months, as :func:`current_applications` gives them for all.

    Whole rows are read from these months' files alone. Of the other files only
    ``app_id`` and ``file_id`` are read, to see which applications a later one took over.
    """
    accepted = accepted_files(checks)
    inside = F.col("month").isin(months)
    ids = [r["file_id"] for r in accepted.where(inside).select("file_id").collect()]
    rows = current_with_order(loans.where(F.col("file_id").isin(ids)), accepted.where(inside), columns)
    others = loans.select("app_id", "file_id").join(broadcast_if_small(accepted.where(~inside).drop("month")), "file_id")
    later = others.join(rows.select("app_id"), "app_id", "left_semi").groupBy("app_id").agg(F.max(F.struct("arrived_at", "file_id")).alias("_later"))
    kept = rows.join(later, "app_id", "left").where(F.col("_later").isNull() | (F.col("_later") < F.col("_order")))
    return kept.drop("_later", "_order")


def current_with_order(loans: DataFrame, accepted: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per application from accepted files (``file_id, month, arrived_at``), with the arrival ``_order`` it won by."""
    # One row per delivered file: broadcast it (after a size check) so that
    # application rows are never shuffled by file, however large one file is.
    rows = loans.join(broadcast_if_small(accepted), "file_id", "inner")
    payload = [c for c in APPLICATION_COLUMNS if c != "app_id" and (columns is None or c in ("month", *columns))]
    order = F.struct("arrived_at", "file_id")
    latest = rows.groupBy("app_id").agg(F.max_by(F.struct(*payload, order.alias("_order")), order).alias("r"))
    return latest.select("app_id", *[F.col(f"r.{c}").alias(c) for c in (*payload, "_order")])


def rows_before_and_after(loans: DataFrame, files: DataFrame, checks: DataFrame, first: Column) -> DataFrame:
    """``app_id, before, after``: current rows from the files where ``first`` holds alone, and from all files.

    Both come from one aggregate. The rows are structs of month, partner, time,
    features and outcome; ``before`` is NULL for applications that only later files hold.
    """
    accepted = accepted_files(checks).join(files.select("file_id", first.alias("_first")), "file_id")
    rows = loans.join(broadcast_if_small(accepted), "file_id")
    row = F.struct(*[c for c in APPLICATION_COLUMNS if c not in ("app_id", "file_id")])
    order = F.struct("arrived_at", "file_id")
    return rows.groupBy("app_id").agg(
        F.max_by(row, F.when(F.col("_first"), order)).alias("before"), F.max_by(row, order).alias("after")
    )


def read_periods(loans: DataFrame, files: DataFrame) -> DataFrame:
    """Every application row of every file that has a month; nothing deduplicated."""
    months = files.select("file_id", month_of_file().alias("month")).filter(F.col("month").isNotNull())
    return loans.join(broadcast_if_small(months), "file_id", "inner").select(
        "app_id", "file_id", "month", *REQUIRED_FEATURES, "is_default"
    )

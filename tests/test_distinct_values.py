"""Percentiles and score curves of columns in which nearly every value is different."""

from pyspark.sql import functions as F

from riskmon.operators import drift, performance


def test_exact_percentiles_keep_few_values(spark):
    spread = F.pow(F.col("id").cast("double"), 1.3)
    tied = F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 7).cast("double")
    rows = spark.range(0, 60_000, 1, 4).select(spread.alias("spread"), tied.alias("tied"), F.lit(None).cast("double").alias("empty"))
    values = drift.long_values(rows, [], ["spread", "tied", "empty"])
    shares = [k / 10 for k in range(11)]
    exact = values.groupBy("feature").agg(F.array_distinct(F.percentile("value", shares)).alias("edges"))
    expected = {r["feature"]: r["edges"] or [] for r in exact.collect()}
    assert {r["feature"]: r["edges"] for r in drift.percentile_edges(values, 10).collect()} == expected
    assert drift._merged_between(values, shares, 10_000).distinct().count() < 1_000


def test_score_curve_reads_its_rows_once(spark, tmp_path):
    path = str(tmp_path / "scores")
    spark.range(100).select(F.lit("2020-01").alias("month"), (F.col("id") / 100).alias("pd"), (F.col("id") % 2).alias("is_default")).write.parquet(path)
    curve = performance.score_curve(spark.read.parquet(path), ["month"])
    assert not [file for file in curve.inputFiles() if path in file]
    assert curve.agg(F.max("cum_pos"), F.max("cum_neg")).first()[:] == (50, 50)

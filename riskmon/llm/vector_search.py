"""Exact top-k search by inner product with norm-bucketed retrieval.

Vectors are grouped by length into buckets of bounded size. A first, longest
bucket gives every query a score that its k-th best partner cannot fall below.
Divided by the lengths of query and bucket, it becomes a local cosine threshold:
a bucket where it exceeds one is skipped, a high one prunes by the query's
largest coordinates, a low one by length alone. Products of what is left are
computed in full, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmon.session import checkpointed, new_run_dir, written

FOCUS = 3
COORDINATES_FROM = 0.3
SLACK = 1e-9
RESULT = "query_id long, vec_id long, score long"


def quantised(vector: Column, scale: float) -> Column:
    """floor(scale * x) of every component; null unless the vector is non-empty and all finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when((F.size(vector) > 0) & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")))


def best_in_bucket(queries: pd.DataFrame, bucket: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best partners of each query within one bucket, leaving out those below its known score."""
    order = np.argsort(-bucket["length"].to_numpy(), kind="stable")
    ids, lengths = bucket["id"].to_numpy()[order], bucket["length"].to_numpy()[order]
    whole = np.stack(bucket["vector"].to_numpy())[order]
    exact = lengths[0] * queries["length"].max() < 2**52  # doubles then hold every partial sum
    values = whole.astype(np.float64) if exact else whole
    unit = whole / np.maximum(lengths, 1e-300)[:, None]
    found = []
    for q_id, vector, length, floor in zip(queries["id"], queries["vector"], queries["length"], queries["floor"], strict=True):
        rows = slice(None)
        if floor > 0:
            if length * lengths[0] * (1 + SLACK) < floor:
                continue
            cosine = floor / (length * lengths[0])
            if cosine < COORDINATES_FROM:
                rows = slice(0, int(np.searchsorted(-lengths, -floor / length * (1 - SLACK), side="right")))
            else:
                near, width = vector / length, np.arccos(min(1.0, cosine))
                keep = np.ones(len(ids), bool)
                for i in np.argsort(-np.abs(near))[:FOCUS]:
                    angle = np.arccos(np.clip(near[i], -1, 1))
                    keep &= (unit[:, i] >= np.cos(min(np.pi, angle + width)) - SLACK) & (unit[:, i] <= np.cos(max(0.0, angle - width)) + SLACK)
                rows = np.flatnonzero(keep)
        scores = (values[rows] @ vector).astype(np.int64)
        who = ids[rows]
        own = who != q_id
        scores, who = scores[own], who[own]
        if len(scores) > k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, who = scores[scores >= least], who[scores >= least]
        best = np.lexsort((who, -scores))[:k]
        found.append(pd.DataFrame({"query_id": q_id, "vec_id": who[best], "score": scores[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def _search(queries: DataFrame, buckets: DataFrame, k: int) -> DataFrame:
    keys = ["query_block", "bucket"]
    queries = queries.toDF(*queries.columns)  # both sides come from one table; new names keep them apart
    return queries.groupBy(*keys).cogroup(buckets.groupBy(*keys)).applyInPandas(
        lambda q, b: best_in_bucket(q, b, k) if len(q) and len(b) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64"), RESULT)


def top_k_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256, bucket_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other rows.

    ``is_query`` marks the queries among ``vectors``. Components become
    floor(scale * x). Returns ``query_id, rank, vec_id, score``; ties go to the
    smaller id, and a query with fewer partners has fewer rows.

    Null or empty vectors, vectors with null, NaN or infinite components and rows
    without an id take no part. Of rows that share an id, the one with the
    smallest vector counts. Only vectors of equal dimension are compared. Scores
    must fit in 64 bits.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
            .where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    band = F.when(F.col("length") > 0, F.floor(4 * F.log2("length"))).otherwise(-1)
    rows = written(rows.withColumn("length", length).withColumn("band", F.struct(F.size("vector").alias("size"), band.cast("int").alias("band"))), new_run_dir(spark, "vectors"))
    # Lengths are cut into bands a fifth wide, so their table is small whatever the data.
    bands = checkpointed(rows.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("longest")).withColumn("parts", F.ceil(F.col("n") / bucket_rows)))
    n_queries = rows.where("query").count()
    blocks = max(1, -(-n_queries // query_rows))
    placed = (rows.join(F.broadcast(bands.select("band", "parts")), "band")
              .select("id", "vector", "length", F.struct("band", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("bucket")))
    queries = rows.where("query").select("id", "vector", "length", F.col("band.size").alias("size"), F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).alias("query_block"))
    copies = placed.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    buckets = bands.select(F.col("band.size").alias("size"), "longest", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct("band", p.alias("part")))).alias("bucket"))
    first = bands.where("band.band >= 0").groupBy("band.size").agg(F.max("band").alias("band")).select("size", F.struct("band", F.lit(0).cast("long").alias("part")).alias("bucket"))
    ask = ["id", "vector", "length", "query_block", "bucket"]
    seeds = _search(queries.join(F.broadcast(first), "size").select(*ask, F.lit(0.0).alias("floor")), copies.join(F.broadcast(first.select("bucket")), "bucket", "left_semi"), k)
    floors = seeds.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    asked = checkpointed(queries.join(floors, queries["id"] == floors["query_id"], "left").withColumn("floor", F.coalesce("floor", F.lit(0.0))).drop("query_id"))
    reachable = (F.col("floor") <= 0) | (F.col("length") * F.col("longest") * (1 + SLACK) >= F.col("floor"))
    pairs = asked.join(F.broadcast(buckets), "size").where(reachable).select(*ask, "floor")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_search(pairs, copies, k).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Jobs that apply the text and vector operators to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmon.llm import (
    backoff_lm,
    decontaminate,
    filter_audit,
    language_id,
    near_duplicates,
    page_text,
    personal_data,
    prefix_trie,
    quality_knn,
    simhash,
    source_mix,
    token_files,
    vector_search,
)
from riskmon.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
BASE_KINDS = ("email", "ip", "card", "phone")


def _fold(folds: int) -> Column:
    """A fixed fold number for each document, from its id's decimal digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the highest integer inner product, for every fiftieth vector."""
    return vector_search.top_k_products(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from two folds of three."""
    docs = read(spark, sf_dir, "documents")
    model = language_id.train(docs.where(_fold(3) != 1))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(True)).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it that is covered."""
    return decontaminate.contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the base kinds' spans, and all spans."""
    found = personal_data.find_personal_data(read(spark, sf_dir, "documents").select("doc_id", "text"))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read(spark, sf_dir, "pages"))


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of near and exact copies it belongs to."""
    return near_duplicates.near_duplicates(read(spark, sf_dir, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality_knn.NeighbourModel:
    """A quality model learnt from four folds of five of the labelled documents among ``docs``."""
    labels = read(spark, sf_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality_knn.fit(docs, labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, from 0 to 1."""
    docs = read(spark, sf_dir, "documents")
    scored = quality_knn.score_quality(docs, quality_model(spark, docs, sf_dir))
    return scored.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(True)).alias("held_out"), "score", "predicted")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in one global random order."""
    return source_mix.mix_sources(read(spark, sf_dir, "documents"))


def encode_documents(spark: SparkSession, docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to new files (by id, or in another order) and return their index as read back from them."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), order=order)
    return token_files.token_index(spark, path)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written files, and their checksum."""
    return encode_documents(spark, read(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return backoff_lm.score_documents(read(spark, sf_dir, "documents"), order=3)


def filter_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order in which they can run.

    A: under 200 words; B: under half of the words distinct; C: over 2% capitals;
    D: holds a symbol such as # or $; E: repeats the text of an earlier document.
    """
    checks = filter_audit.repeated_texts(filter_audit.text_checks(read(spark, sf_dir, "documents")))
    labels = read(spark, sf_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    failures = {
        "A": F.col("words") < 200,
        "B": 100 * F.col("distinct_words") < 50 * F.col("words"),
        "C": 100 * F.col("capitals") > 2 * F.col("chars"),
        "D": F.col("has_symbol"),
        "E": F.col("repeated"),
    }
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    return filter_audit.audit_filters(checks.join(labels, "doc_id", "left"), failures, F.col("source"), losses)


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the component of near copies it belongs to."""
    return simhash.near_copies(read(spark, sf_dir, "documents"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, with what sharing it would save."""
    paths = prefix_trie.conversation_paths(turns, conversations)
    nodes = prefix_trie.prefix_trie(paths).join(prefix_trie.ending_digests(paths), "node", "left")
    whole = lambda name: F.col(name).cast("long").alias(name)
    return nodes.select(
        *[whole(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")],
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

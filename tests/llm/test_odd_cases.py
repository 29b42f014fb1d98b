"""Cases that are easy to get wrong. Account numbers, passages and texts are made up for the tests."""

import os
import re
import timeit

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskmon.llm import backoff_lm, decontaminate, language_id, personal_data, token_files
from riskmon.session import new_run_dir


def test_account_numbers_end_where_their_country_says(spark):
    text = "DE89 3704 0044 0532 0130 00 BIC COBADEFF, GB82WEST12345698765432 NL91ABNA0417164300 12 and DE89 3704 0044 0532 0130 01"
    spans = personal_data.find_personal_data(spark.createDataFrame([(text, "clash")], "text string, spans string")).first()["spans"]
    found = [text[s["start"] : s["end"]] for s in spans if s["kind"] == "iban"]
    assert found == ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NL91ABNA0417164300"]
    assert personal_data.find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_items_that_repeat_themselves_are_found(spark):
    line = "row row row your boat "
    docs = spark.createDataFrame([(1, "before " + line * 12 + "after"), (2, line + "and nothing else of it at all")], "doc_id long, text string")
    items = spark.createDataFrame([(7, line * 12)], "item_id long, text string")
    assert [tuple(r)[:3] for r in decontaminate.contaminated(docs, items).collect()] == [(1, 7, 1.0)]


@pytest.mark.parametrize("text, letters", [("½ ² Ⅷ 12_", False), ("½ a", True), ("一", True), ("é", True)])
def test_numbers_are_not_letters(text, letters):
    assert any(len(x) for x in language_id.subwords(text)) == letters


def test_files_are_ordered_by_number_and_texts_as_asked(spark):
    assert sorted(["part-100000-a", "part-99999-a"], key=token_files.file_number) == ["part-99999-a", "part-100000-a"]
    docs = spark.createDataFrame([(i % 4, f"text {i}") for i in range(40)], "doc_id long, text string")
    path = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, files=3, order=F.xxhash64("doc_id", "text"))
    found = [r["doc_id"] for r in token_files.token_index(spark, path).orderBy("start").collect()]
    assert found == [r["doc_id"] for r in docs.orderBy(F.xxhash64("doc_id", "text")).collect()] != sorted(found)


def test_letters_are_found_without_comparing_them_with_every_number():
    text = "eine Größe von ½ Ⅷ 中文 " * 4000  # made up for this test
    took = {}
    for name, clean in {"plain": lambda: re.sub(r"[\W\d_]+", " ", text.lower()), "letters": lambda: language_id.letters(text)}.items():
        took[name] = min(timeit.repeat(clean, number=1, repeat=5))
    assert language_id.letters(text) == " ".join(["eine größe von 中文"] * 4000)
    assert took["letters"] < 5 * took["plain"]


def test_texts_are_shuffled_once_for_counting_and_scoring(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the plan as it will run
    try:
        docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("one of many texts "), "id").alias("text"))
        plan = backoff_lm.score_documents(docs, block_chars=300)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "ReusedExchange" in plan


def test_accented_words_go_straight_to_the_model(monkeypatch):
    encode = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "Größe, çéleñoü élan. quickly"
    expected = np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    encode.update({x: encode(x) for x in ",."})
    monkeypatch.setattr(encode, "_ids", None)
    assert encode(text) == expected


def test_texts_are_compressed_for_the_shuffle():
    texts = pd.Series(["one of many words that come again, as words do " * 9, "", None, "ñ ½ 中文"])
    packed = backoff_lm.packed_texts(texts)
    assert backoff_lm.unpacked_texts(packed) == texts.tolist()
    assert len(packed[0]) < len(texts[0]) / 4

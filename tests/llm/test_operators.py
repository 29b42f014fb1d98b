"""Every operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, pages, contact data and labels are made up for these tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmon.llm import (
    backoff_lm,
    components,
    decontaminate,
    language_id,
    near_duplicates,
    page_text,
    personal_data,
    quality_knn,
    queries,
    source_mix,
    text,
    token_files,
    vector_search,
)
from riskmon.session import new_run_dir

DOCS = "doc_id long, text string, source string, score string"
ODD = [(None, None, None, "x"), (1, "", "a", "x"), (1, "", "a", "x"), (2, "!!! \n\t", None, "x"), (3, "one", "a", "x"), (4, "word " * 30_000, "a", "x")]


def prose(seed: int, n: int, vocabulary: int = 900) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, very long and repeated texts, and a column that clashes with results."""
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)) * rng.choice([0.1, 1, 30], (300, 1))
    vectors[200:220] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, []), (302, [float("nan")] * 8), (303, [1.0, None] * 4), (304, [0.0] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_k_products(table, F.col("vec_id") % 10 == 0, k=5, bucket_rows=40, query_rows=9).collect()
    whole = np.vstack([np.floor(vectors * 256), np.zeros(8)]).astype(int)
    ids = np.array([*range(300), 304])
    expected = []
    for q in range(0, 300, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected += [(q, r + 1, ids[i], scores[i]) for r, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
    assert vector_search.top_k_products(table.limit(0), F.lit(True)).count() == 0


def test_languages_are_learnt(spark, odd, none):
    rng = random.Random(2)
    parts = {"aa": "ba ke lo mi tu", "bb": "sch ung ein ver ich"}
    rows = [(i, " ".join("".join(rng.choices(parts[lang].split(), k=3)) for _ in range(30)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table.where("doc_id < 140"))
    found = {r["doc_id"]: r for r in language_id.identify_languages(table.where("doc_id >= 140"), model).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] and 0 <= found[i]["score"] <= 1 for i in range(140, 200))
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, model).collect()][:4] == ["und"] * 4
    assert language_id.identify_languages(none, model).count() == 0
    with pytest.raises(ValueError):
        language_id.train(table.limit(0))


def test_reordered_benchmark_passages_are_found(spark, odd, none):
    item = prose(3, 40)
    benchmark = spark.createDataFrame([(9, " ".join(item)), (10, "tiny item"), (None, None)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, " ".join(prose(4, 300) + item[20:] + prose(5, 50) + item[:20])), (2, " ".join(prose(6, 500))), (3, " ".join(item[:15] + prose(7, 90)))], "doc_id long, text string")
    found = decontaminate.contaminated(docs, benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["tiles"]) for r in found] == [(1, 9, 1.0, 2)]
    assert sorted(r["doc_id"] for r in decontaminate.decontaminate(docs, benchmark, block_rows=1).collect()) == [2, 3]
    assert decontaminate.decontaminate(odd, benchmark).count() == len(ODD)
    assert decontaminate.contaminated(none, benchmark).count() == 0


def test_tiles_are_the_longest_first():
    a, b = np.arange(1, 21, dtype=np.uint64), np.array([*range(11, 21), 99, *range(1, 6), 98, 6, 7], np.uint64)
    assert decontaminate.tiles(a, b, 3) == [(10, 0, 10), (0, 11, 5)]


def luhn(value: str) -> bool:
    return sum(sum(divmod(int(c) * 2, 10)) if i % 2 else int(c) for i, c in enumerate(reversed(value))) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    rng = random.Random(8)
    bits = ["a.b@c.de", "x@y", "@", ".", "+", "_", "1.2.3.4", "300.1.1.1", "0012.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 1234-567", "+1", " ", "é", "7", "-", "a", "\n", "%"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(60))) for _ in range(400)] + ["a" * 200_000, "1.2.3.4 " * 300, "a@b" + ".c" * 20_000, None, ""]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    base = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(x) < 256 for x in value.split(".")), "card": 16 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 8 <= len(digits) <= 15}[kind]

    for row in personal_data.find_personal_data(table).collect():
        if len(row["text"] or "") < 100_000:
            expected = [(k, m.start(), m.end()) for k, p in base.items() for m in re.finditer(p, row["text"] or "") if valid(k, m.group())]
            assert [(s["kind"], s["start"], s["end"]) for s in row["spans"] if s["kind"] in base] == expected
        else:
            assert row["spans"] == []


def test_bank_accounts_and_context(spark):
    table = spark.createDataFrame([("IBAN: GB82 WEST 1234 5698 7654 32.",), ("GB83 WEST 1234 5698 7654 32",), ("GB82WEST12345698765432",)], "text string")
    spans = [r["spans"] for r in personal_data.find_personal_data(table).collect()]
    assert [[(s["kind"], s["start"], s["score"]) for s in x] for x in spans] == [[("iban", 6, 1.0)], [], [("iban", 0, 0.8)]]


def test_page_text_leaves_surroundings_out(spark):
    page = "<html><head><title>T</title></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<br>four<div class='comments'><p>Nice!</p></div><form>Go</form></article><footer>F</footer>"
    rows = [(1, "http://a.example/x", page), (2, None, None), (3, "http://a.example/y", ""), (3, "http://a.example/y", "plain &lt; text")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [(r["text"], r["n_chars"]) for r in found] == [("A & B Onetwo three four", 23), ("", 0), ("", 0), ("plain < text", 12)]


def test_page_template_is_deduced(spark):
    """Without telling names, text that recurs with the host's containers is known as its template."""
    page = "<body><div class=x1>Welcome to the site</div><div class=x2>{}</div><div class=x3>All rights kept</div>"
    rows = [(i, f"http://h.example/{i}", page.format(f"Story number {i}")) for i in range(12)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == [f"Story number {i}" for i in range(12)]


def test_page_template_reaches_into_articles(spark):
    page = "<body><article><div class=x1>Read this in our app</div><div class=x2>{}</div><div class=x3>Written by our desk</div></article>"
    rows = [(i, f"http://h.example/{i}", page.format(f"Story number {i}")) for i in range(12)]
    rows += [(i, f"http://copies.example/{i}", page.format("One story")) for i in range(12, 24)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [f"Story number {i}" for i in range(12)] + ["Read this in our app One story Written by our desk"] * 12


@pytest.mark.parametrize("copies", [1, 2, 3])
def test_repeated_pages_keep_their_paragraphs(spark, copies):
    """A paragraph that few pages of a host share is theirs, however often each page occurs."""
    page = "<body><div class=x1>Welcome to the site</div><article><p>Story number {}</p>{}</article><div class=x3>All rights kept</div>"
    rows = [(i + 40 * k, f"http://h.example/{i}/{k}", page.format(i, "<p>Shared words</p>" * (i < 4))) for i in range(40) for k in range(copies)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Story number {i % 40}" + " Shared words" * (i % 40 < 4) for i in range(40 * copies)}


def test_reprints_keep_their_article(spark):
    page = "<body><article><h1>Report</h1><p>{}</p><p>Edition {}</p><p>{}</p></article>"
    article = " ".join(prose(3, 60)), " ".join(prose(4, 60))
    rows = [(i, f"http://h.example/{i}", page.format(article[0], i, article[1]), "x") for i in range(12)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = page_text.extract_text(table).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [f"Report {article[0]} Edition {i} {article[1]}" for i in range(12)]
    assert page_text.extract_text(table.limit(0)).count() == 0


def test_formulas_belong_to_the_article():
    page = "<article><p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x = 2</annotation></semantics></math> holds.</p></article>"
    assert page_text.main_text(page, set()) == "So x=2 holds."


@pytest.mark.parametrize(("page", "expected"), [
    ("<div class='page has-sidebar'><article>Story</article></div>", "Story"),
    ("<div class='page sidebar'>Menu<article>Story</article></div>", "Story"),
    ("<form id=f><main>Story</main></form>", "Story"),
    ("<article>Story</article><div class=related><article>Other</article></div>", "Story"),
    ("<p class=ad>Buy<p>Story", "Story"),
    ("<p class=ad>Buy <b>now</b><div>Story</div>", "Story"),
    ("<ul><li class=share>Send<ul><li>it</ul><li>Story</ul>end", "Story end"),
    ("<div class=ad>Buy<div>now</div></div>Story", "Story"),
])
def test_surroundings_end_before_the_article(page, expected):
    assert page_text.main_text(page, set()) == expected


def test_near_copies_share_a_class(spark, odd, none):
    original = prose(11, 400)
    copies = []
    for i in range(150):  # more than one group of comparisons
        copy = original.copy()
        for at in random.Random(i).sample(range(400), 8):
            copy[at] = f"new{i}x{at}"
        copies.append((100 + i, " ".join(copy)))
    others = [(i, " ".join(prose(100 + i, 400))) for i in range(20)]
    shuffled = [(50, " ".join(original[200:] + original[:200]))]
    table = spark.createDataFrame([*copies, *others, *shuffled, (60, others[3][1])], "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(table).collect()}
    assert found == {**{i: 100 for i, _ in copies}, **{i: i for i, _ in others}, 50: 50, 60: 3}
    kept = near_duplicates.drop_near_duplicates(table)
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(20), 50, 100]
    assert near_duplicates.drop_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.drop_near_duplicates(odd).count() == 4
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15, 0.2])
def test_edited_copies_share_a_sketch(share):
    found = 0
    for i in range(150):
        text = prose(i, 300)
        copy = text.copy()
        for at in random.Random(i).sample(range(300), int(300 * share)):
            copy[at] = f"new{at}"
        found += (near_duplicates.sketches(" ".join(text)) == near_duplicates.sketches(" ".join(copy))).any()
    assert found >= 0.9 * 150


def test_texts_with_a_common_passage_meet_in_few_groups(spark):
    """They share most sketches, but are not gathered anew for each; all that share one still meet."""
    passage = prose(1, 240)
    sharing = {}
    for i in range(200):
        for sketch in near_duplicates.sketches(" ".join(passage + prose(100 + i, 60))).tolist():
            sharing.setdefault(sketch, set()).add(b"%d" % i)
    rows = [(copy, sketch, copy) for sketch, copies in sharing.items() for copy in copies]
    groups = {}
    for row in near_duplicates._candidates(spark.createDataFrame(rows, "copy binary, sketch long, root binary")).collect():
        groups.setdefault(row[0], []).append(bytes(row["copy"]))
    assert sum(map(len, groups.values())) < 12 * 200
    assert all(any(copies.issubset(x) for x in groups.values()) for copies in sharing.values() if len(copies) > 1)


def test_unlike_copies_meet_their_original(spark, monkeypatch):
    """Copies with different insertions are like their original only, which no other group of comparisons holds."""
    monkeypatch.setattr(near_duplicates, "GROUP", 256)
    original = prose(13, 60)
    copies = []
    for i in range(2 * near_duplicates.GROUP + 100):
        at = random.Random(i).randrange(61)
        copies.append((i + 1, " ".join([*original[:at], *(f"own{i}x{k}" for k in range(12)), *original[at:]])))
    table = spark.createDataFrame([(0, " ".join(original)), *copies], "doc_id long, text string")
    assert {r["class_id"] for r in near_duplicates.near_duplicates(table).collect()} == {0}
    assert [r["doc_id"] for r in near_duplicates.drop_near_duplicates(table).collect()] == [0]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_full_edit_distance():
    rng = random.Random(12)
    for _ in range(500):
        a = [rng.randrange(4) for _ in range(rng.randrange(1, 25))]
        b = [x for x in a if rng.random() > 0.1] + [rng.randrange(4) for _ in range(rng.randrange(3))]
        longer = max(len(a), len(b))
        assert near_duplicates.similar(a, b, 0.8) == (distance(a, b) <= int(0.2 * longer + 1e-9))


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(7, 7)]
    found = {r["id"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(31)}) == 1 and len({found[i] for i in range(100, 140)}) == 1 and found[0] != found[100]


def test_quality_is_learnt(spark, odd, none):
    rows = [(i, " ".join(prose(i, 80)) if i % 3 else " ".join(x + "$$#" for x in prose(i, 80)), int(i % 3 > 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_knn.fit(table, table.where("doc_id < 160").select("doc_id", "label"))
    found = {r["doc_id"]: r["predicted"] for r in quality_knn.score_quality(table, model).collect()}
    assert all(found[i] == label for i, _, label in rows)
    assert all(0 <= r["score"] <= 1 for r in quality_knn.score_quality(odd, model).collect())
    assert quality_knn.keep_good(none, model).count() == 0


def test_sources_reach_their_weights(spark, odd, none):
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id % 4 = 0, null, 'big') as source", "'t' as text")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights)
    counts = Counter(r["source"] for r in mixed.select("source").collect())
    assert abs(counts["big"] - 20_000) < 600 and abs(counts[None] - 20_000) < 600
    times = Counter(r["n"] for r in mixed.where("source is null").groupBy("doc_id").agg(F.count("*").alias("n")).collect())
    assert abs(times[2] - 10_000 * 2 * np.exp(-2)) < 250  # Poisson with mean 2
    assert source_mix.mix_sources(odd).columns == [*odd.columns, "copy"]
    assert source_mix.mix_sources(none).count() == 0


def test_poisson_table_equals_the_formula(spark):
    for row in source_mix.poisson_table(spark.createDataFrame([(0.0,), (0.7,), (9.0,), (5000.0,)], "rate double")).collect():
        assert row["cdf"][-1] == pytest.approx(1, abs=1e-8)
    assert spark.range(1).select(F.lit(2.0).alias("rate")).transform(source_mix.poisson_table).first()["cdf"][:3] == pytest.approx([np.exp(-2), 3 * np.exp(-2), 5 * np.exp(-2)])


def test_token_files_round_trip(spark, odd, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, folder = Tokenizer.from_file(path), new_run_dir(spark, "test-tokens")
    texts = {7: "It's a TEST, İ. été.", 8: " ".join(prose(20, 500)), 9: "a <|endoftext|> b\tc"}
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    token_files.write_token_files(docs, folder, path, files=3)
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    start, expected = 0, []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_files.token_index(spark, folder).orderBy("start").collect()] == expected
    assert token_files.read_token_files(spark, folder, [9]).first()["ids"] == [*tokenizer.encode(texts[9], add_special_tokens=False).ids, 2]
    empty = new_run_dir(spark, "test-tokens")
    token_files.write_token_files(none, empty, path)
    assert token_files.token_index(spark, empty).count() == 0


def test_language_model_uses_two_words_of_context(spark):
    folder = new_run_dir(spark, "test-documents")
    spark.createDataFrame([(1, "a b c"), (2, "a b c"), (3, "x b d d")], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"]: r["log10_sum"] for r in queries.language_model_scores(spark, folder).collect()}
    assert found[1] == pytest.approx(np.log10(0.4**2 * 1 / 10) + np.log10(0.4) + np.log10(1))


def test_backoff_scores_equal_brute_force(spark, odd, none):
    texts = [" ".join(prose(30 + i, 40, vocabulary=12)) for i in range(12)] + ["w1 unheard w2", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in backoff_lm.score_documents(docs, block_chars=500).collect()}
    tokens = [text.words(t) for t in texts]
    grams = lambda x, n: Counter(tuple(x[i : i + n]) for i in range(len(x) - n + 1))
    one, two, total = sum((grams(x, 1) for x in tokens), Counter()), sum((grams(x, 2) for x in tokens), Counter()), sum(map(len, tokens))
    for i, x in enumerate(tokens):
        own1, own2, expected = grams(x, 1), grams(x, 2), 0.0
        for at, w in enumerate(x):
            pair = tuple(x[at - 1 : at + 1]) if at else None
            if pair and two[pair] > own2[pair]:
                expected += np.log10((two[pair] - own2[pair]) / (one[pair[:1]] - own1[pair[:1]]))
            else:
                expected += np.log10(0.4 * (one[w,] - own1[w,]) / total if one[w,] > own1[w,] else 0.16 / total)
        assert found[i]["log10_sum"] == pytest.approx(expected) and (found[i]["score"] is None) == (not x)
    assert backoff_lm.score_documents(odd).count() == len(ODD)
    assert backoff_lm.score_documents(none).count() == 0

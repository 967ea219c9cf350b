"""Inputs made up for the tests that once gave wrong, missing or very slow results."""

import base64
import json
import time

import pytest

import corpus_pipeline
from bondline.llm import chat, language, mixing, near_vectors, quality, secrets, web_pages


def test_numbers_are_no_language(spark, sf001):
    known = language.learn_dictionaries(spark.read.parquet(f"{sf001}/documents.parquet"))
    rows = spark.createDataFrame([(1, "½ ² ① 12"), (2, "½ the house and the garden")], "doc_id long, text string")
    assert [r.language.lang_pred == "und" for r in language.identify_languages(rows, known).orderBy("doc_id").collect()] == [True, False]


def test_copies_do_not_crowd_out_a_dictionary(spark):
    sound = [(" ".join(f"w{i}x{j}" for j in range(60)).replace("1", "b").replace("2", "c"), "aa") for i in range(300)]
    rows = spark.createDataFrame([("the same text again " * 20, "aa")], "text string, lang string").crossJoin(spark.range(30_000)).select("text", "lang")
    known = language.learn_dictionaries(rows.union(spark.createDataFrame(sound, rows.schema)), size=20_000)
    assert len(known["aa"]) > 10_000


def test_language_is_found_once(spark):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    found = language.identify_languages(rows, {"en": b"some text"}).where("language.accepted").select("doc_id", "language.score")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_equal_wordless_rows_stay(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", ""), (1, "a", None), (2, "a", "one two"), (2, "a", "one two")], "doc_id long, source string, text string")
    assert sorted((r.doc_id, r.size) for r in mixing.document_takes(rows).collect()) == [(1, 0)] * 3 + [(2, 2)] * 2


def test_band_of_a_language_with_many_copies(spark):
    surprises = [1.2] * 600 + [1.3 + i / 4000 for i in range(400)] + [2.6] * 5
    rows = [("en", 100 + i % 7 * (s != 1.2), 0, s) for i, s in enumerate(surprises)]
    judged = quality.judge(spark.createDataFrame(rows, "lang string, n_words long, n_repeat_words long, surprise double"))
    assert {r.surprise for r in judged.where("NOT kept").collect()} & {2.6, *surprises[600:]} == {2.6}


def test_vectors_of_all_lengths(spark):
    rows = [(1, [1e300, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, [2.0, 0.1, 0.0]), (5, [3.0]), (6, [2.0]), (7, [-1.0]), (8, []), (9, None), (10, [0.0, 0.0]), (11, [float("nan"), 1.0]), (12, [0.0, 1.0])]
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 5), **{i: (0, i) for i in range(7, 13)}
    }


def test_deep_pages_are_whole():
    deep = "<div>" * 250 + "<p>Deep</p>" + "</div>" * 250 + "<p>After</p>"
    assert [b.text for b in web_pages.read_blocks(f"<body>{deep}")] == ["Deep", "After"]
    assert [len(b.path) for b in web_pages.read_blocks(f"<body>{deep}")] == [web_pages.PATH_DEPTH, 2]
    start = time.time()
    web_pages.read_blocks("<section>" * 50_000 + "</aside>" * 50_000)
    assert time.time() - start < 5


def test_plain_page_in_one_div(spark, sf001):
    labeller = web_pages.train_labeller(spark.read.parquet(f"{sf001}/pages.parquet"))
    html = (
        "<body><div><nav><a href=/>Home</a> <a href=/news>News</a></nav><article><h1>A plain page</h1><p>It has a first part, and it is not long.</p>"
        "<p>Then there is more of it to read.</p></article><footer><p>Copyright of the owner. All rights reserved.</p></footer></div>"
    )
    rows = spark.createDataFrame([(1, html, "x")], "page_id long, html string, text string")
    assert web_pages.extract_text(rows, labeller, ["page_id"]).first().text == "A plain page\n\nIt has a first part, and it is not long.\n\nThen there is more of it to read."


def test_signed_tokens():
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    token = f"{header}.cGF5bG9hZA.c2ln"
    for before, after in (("", ""), ("see ", " ok"), ("x.y.", ".more"), ("a-", ""), ("é", "")):
        spans = [s for s in secrets.secret_spans(before + token + after) if s[0] == "token"]
        assert spans == ([] if before == "é" else [("token", len(before), len(before) + len(token))])
    start = time.time()
    assert secrets.secret_spans("eyJ-" * 250_000) == [] == secrets.secret_spans("eyJ." * 250_000)
    assert time.time() - start < 5


def test_encoded_secret_after_a_path():
    encoded = base64.b64encode(b"password=hunter22hunter").decode()
    for path in ("", "/v/", "/a", "/"):
        kind, start, end = next(s for s in secrets.secret_spans(path + encoded) if s[0] == "encoded")
        assert start < 4 and end == len(path + encoded)


@pytest.mark.parametrize("more", [{}, {"id": 7}, {"text": "all of it"}, {"meta": {"a": [1]}}])
def test_records_with_more_fields(more):
    record = {"instruction": "q", "output": "a"} | more
    assert chat.canonical_turns(json.dumps(record)) == ("instruction", [("user", "q"), ("assistant", "a")])
    record = {"conversations": [{"from": "human", "value": "q", "name": "Jo"}]} | more
    assert chat.canonical_turns(json.dumps(record)) == ("conversations", [("user", "q")])


def test_pipeline_stages_keep_columns(spark, odd_documents, model_file):
    docs = odd_documents.selectExpr("doc_id", "text", "lang", "source", "1 AS language", "'x' AS node")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {1, 5} <= {r.doc_id for r in kept.collect()} | {6, 5}
        assert stage(spark, docs.limit(0), "").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0

import os

import pytest


@pytest.fixture(scope="session")
def model_file():
    from bondline.llm.pieces import model_path

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return model_path()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and very long texts, repeated texts, a column with a clashing name."""
    long_text = " ".join(f"word{i % 700} and{i % 31}" for i in range(20_000))
    shared = " ".join(f"passage{i}" for i in range(60))
    rows = [
        (1, "The quick brown fox jumps over the lazy dog again and again today", "en", "a"),
        (2, None, None, None),
        (3, "", "en", "b"),
        (4, " \t\n ", "de", "a"),
        (5, long_text, "en", None),
        (6, long_text, "en", "b"),
        (7, "start here " + shared + " end there", "en", "a"),
        (8, "other words " + shared + " more words", "fr", "c"),
        (9, "The quick brown fox jumps over the lazy dog again and again today", "en", "a"),
        (10, "été  ▁ 日本語 𝔘 </s>", "fr", "c"),
        (11, "again " * 400, "en", "c"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS path", "2 AS size", "3 AS n")

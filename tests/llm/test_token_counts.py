import os
import random

import pytest

from bondline.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.vocabulary_path()


def made_texts():
    """Made-up texts: words, runs of one letter, rare signs, white space of all kinds, special strings."""
    draw = random.Random(4)
    bits = ["the", " quick", "'ll", "'s", "aaaa", "  ", "\n\n", "\t", "\x1c", "\x85", " ", " ", "é", "ß", "日本", "𝔘", "՘", "½", "١٢", "12", "<|endoftext|>", "<|end", "#$%", "▁", "́", "\0"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 40))) for _ in range(3000)]
    return [*texts, "", " ", "<|endoftext|>", "ab" * 30_000, "Zx9" * 5000, "a" * 50_001, "é" * 3001]


def test_counts_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = made_texts()
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").repartition(3)
    found = dict(rows.select("doc_id", token_counts.token_count(rows.text, vocabulary)).collect())
    expected = {i: len(e.ids) for i, e in enumerate(library.encode_batch(texts, add_special_tokens=False))}
    assert found == expected | {-1: 0}


def test_long_text_in_bounded_pieces(vocabulary, monkeypatch):
    text = "Some words, 12 of them; and\n more. " * 50
    whole = [*token_counts.words(text)]
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    assert [*token_counts.words(text)] == whole


def test_other_vocabularies_are_refused(vocabulary):
    with open(os.path.join(os.path.dirname(vocabulary), "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.Vocabulary(file.read())


def test_documents(spark, vocabulary, tmp_path):
    rows = spark.createDataFrame([(1, "word " * 1100, 5), (2, None, 6), (2, "é", 6)], "doc_id long, text string, n_tokens int")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    assert {(2, 0, 0, False), (2, 2, 1, False)} < found and next(r for r in found if r[0] == 1)[1::2] == (5500, True)
    spark.createDataFrame([], rows.schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert token_counts.document_token_counts(spark, f"{tmp_path}/none").count() == 0

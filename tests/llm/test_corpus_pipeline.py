"""The whole pipeline on a few documents made up for the test, with and without keys."""

import pytest

import corpus_pipeline
from tidemark.llm import byte_bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(name: str, words: int = 40) -> str:
    return " ".join(f"{name}{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(words))


def row(key, text):
    return key, text, "en", "site", len(text or "")


@pytest.fixture
def documents(spark, tmp_path):
    def write(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, prose("item", 20)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write


@pytest.fixture(autouse=True)
def no_vocabulary(monkeypatch):
    """Leaves the texts as they are in the last stage, so that the test needs no vocabulary."""
    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(byte_bpe, "encode_texts", lambda docs, ranks: docs.selectExpr("doc_id", "text", "array(1) AS ids"))


def test_each_row_is_judged_by_its_own_text(spark, documents):
    leaked = f"{prose('before')} {prose('item', 20)} {prose('after')}"
    rows = [
        row(1, prose("one")), row(1, prose("one")),  # a repeated row
        row(2, prose("two")), row(2, "too short"), row(2, leaked),  # a repeated key
        row(3, prose("one") + " more"),  # a near copy
        row(None, prose("one")), row(None, prose("three")), row(None, prose("three")), row(None, leaked), row(None, "short"),
        row(4, None), row(5, ""),
    ]
    kept = corpus_pipeline.run(spark, documents(rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, prose("one")), (2, prose("two")), (None, prose("three"))], key=str)


def test_no_documents(spark, documents):
    assert corpus_pipeline.run(spark, documents([])).count() == 0

"""Ranked search against scores worked out document by document, on texts made up for the test."""

import math
import random
import re

import pytest

from tidemark.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plainly_ranked(documents, items, top):
    """Every document's score for every item, by the formula as it is written."""
    words = {d: [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(t or "")] for d, t in documents}
    n_docs, length = sum(map(bool, words.values())), sum(map(len, words.values()))
    found = {}
    for item, text in items:
        terms = {re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(text or "")}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in set(w) for w in words.values()) + 1))) for t in terms}
        scores = []
        for doc, held in words.items():
            m = 50 + 50 * len(held) * n_docs // max(length, 1)
            score = sum(weight[t] * (10**9 * held.count(t) // (1000 * held.count(t) + 20 * m)) for t in terms if t in held)
            scores += [(-score, doc)] if score > 0 else []
        found.update({(item, i): (doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1)})
    return found


@pytest.mark.parametrize("at_once", [ranked_search.SCORES_AT_ONCE, 300])
def test_ranks_are_those_of_every_document_scored(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "SCORES_AT_ONCE", at_once)
    choose = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "naïve", "中文", "ÉTÉ", "A1"]

    def text(longest):
        return " ".join(choose.choice(vocabulary[: choose.choice([4, 20, 65])]) + choose.choice(["", ",", "\n", "-b"]) for _ in range(choose.randrange(longest)))

    documents = [(i, text(40)) for i in range(400)] + [(400, None), (401, ""), (402, "W1 w1 " * 3000), (403, "w1"), (404, "w1"), (-5, "w1")]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere"), (23, "w1"), (24, "w59 w59 Été")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, item string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id long, text string, doc_id int")
    got = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in ranked_search.rank_documents(docs, asked, top=10).collect()}
    assert got == plainly_ranked(documents, items, 10)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ranked_search.rank_documents(docs, some.toDF("item_id", "text")).isEmpty()
    assert ranked_search.rank_documents(some, docs.toDF("item_id", "text")).isEmpty()

"""Ranks all documents for each item of a query set, by pipelined term partitioning.

The items' terms are dealt to a few owners, rarest terms first. For every shard
of documents, a bundle per item travels from owner to owner; each adds what its
terms contribute to the scores gathered so far. The last owner picks the best
documents of the shard, and of these come the best of all.

A bundle leaves a document behind only when all later terms together cannot lift
it to the scores that the shard has already reached, so the result is exact.

A term is a run of letters, digits and characters beyond ASCII; only A to Z are
lower-cased. A null or empty text has no terms. Rows with one ``doc_id`` count as
documents of their own, but their scores add up. Rows with one ``item_id`` make
up one item. Documents and items without an id, and items without a document, do
not come up in the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stored import stored
from tidemark.llm.texts import read_table

# Characters of items handled in one pass over the documents.
ITEMS_AT_ONCE = 20_000_000
# Owners that the terms are dealt to.
OWNERS = 3
# Scores that one task holds: items times documents of a shard.
SCORES_AT_ONCE = 4_000_000

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_PLAIN = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))

# No term contributes more than its weight times this.
MOST_PER_WEIGHT = 1_000_000

COUNTED = "doc long, n long, terms array<int>, counts array<int>"
BUNDLE = "shard int, item int, docs array<long>, scores array<long>"
_BUNDLE = pa.schema([("shard", pa.int32()), ("item", pa.int32()), ("docs", pa.list_(pa.int64())), ("scores", pa.list_(pa.int64()))])


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order, with repeats."""
    return (text or b"").translate(_PLAIN).split()


def count_terms(documents: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it holds each of the numbered ones."""
    sent = documents.sparkSession.sparkContext.broadcast(numbers)
    source = documents.select(documents[key].cast("long"), documents[text].cast("binary"))
    names = ["doc", "n", "terms", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lengths, terms, counts = [], [], []
                for content in part.column(1):
                    words = terms_of(content.as_py())
                    held = Counter(map(number, words))
                    held.pop(None, None)
                    lengths.append(len(words))
                    terms.append(list(held))
                    counts.append(list(held.values()))
                lists = [pa.array(v, pa.list_(pa.int32())) for v in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], names=names)

    return source.mapInArrow(run, COUNTED)


def _deal(weights: dict[int, int], owners: int) -> dict[int, int]:
    """The owner of each term, heaviest terms first."""
    heaviest = sorted(weights, key=lambda term: -weights[term])
    return {term: i * owners // len(heaviest) for i, term in enumerate(heaviest)}


def _visit(owner: int, sent, top: int):
    """What an owner does with the bundles of a shard."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        items, later = sent.value
        carried = {item: i for i, item in enumerate(bundles.column("item").to_pylist())}
        docs_carried, scores_carried = (bundles.column(c).combine_chunks() for c in ("docs", "scores"))
        order = np.argsort(postings.column("term").to_numpy(), kind="stable")
        term, doc, part = (postings.column(c).to_numpy()[order] for c in ("term", "doc", "part"))
        every = np.unique(np.concatenate([doc, docs_carried.flatten().to_numpy(zero_copy_only=False)]).astype(np.int64))
        place = np.searchsorted(every, doc)
        shard = (postings if postings.num_rows else bundles).column("shard")[0].as_py()
        found = []
        for item, terms in enumerate(items):
            score = np.zeros(len(every), np.int64)
            if item in carried:
                at = carried[item]
                score[np.searchsorted(every, docs_carried[at].values.to_numpy())] = scores_carried[at].values.to_numpy()
            for first, last in zip(np.searchsorted(term, terms[owner], "left"), np.searchsorted(term, terms[owner], "right")):
                np.add.at(score, place[first:last], part[first:last])
            held = np.flatnonzero(score)
            if len(held) > top:
                reached = np.partition(score[held], -top)[-top]
                held = held[score[held] + later[item][owner] >= reached]
            if len(held):
                found.append((shard, item, every[held], score[held]))
        columns = list(zip(*found)) or [()] * 4
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _BUNDLE.types)], schema=_BUNDLE)

    return add


def _ranked_part(documents: DataFrame, items: list[tuple[int, bytes]], top: int, key: str, text: str) -> DataFrame:
    """The best documents for some items: ``item_id``, ``doc``, ``score``."""
    spark = documents.sparkSession
    wanted: dict[int, set[bytes]] = {}
    for item_id, content in items:
        wanted.setdefault(item_id, set()).update(terms_of(content))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
    counted = stored(count_terms(documents, key, text, numbers), "counted-terms")
    size = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # One row per term of the items.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {t: math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * df + 1))) for t, df in holding.items()}
    owner_of = _deal(weights, OWNERS)

    of_items, later = [], []
    for terms in wanted.values():
        held = [numbers[t] for t in terms if numbers[t] in weights]
        of_items.append([np.array(sorted(t for t in held if owner_of[t] == o), np.int32) for o in range(OWNERS)])
        later.append([MOST_PER_WEIGHT * sum(weights[t] for t in held if owner_of[t] > o) for o in range(OWNERS)])
    sent = spark.sparkContext.broadcast((of_items, later))

    shards = max(1, math.ceil(size["documents"] * len(wanted) / SCORES_AT_ONCE))
    dealt = spark.createDataFrame([(t, owner_of[t], weights[t]) for t in weights], "term int, owner int, weight long")
    length = F.expr(f"50 + (50 * n * {size['documents']}L) div {max(size['terms'], 1)}L")
    held = counted.where("doc IS NOT NULL").select("doc", length.alias("m"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    held = held.select("doc", "m", F.col("t.terms").alias("term"), F.col("t.counts").cast("long").alias("tf"))
    postings = held.join(F.broadcast(dealt), "term").select(
        F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int").alias("shard"),
        "term",
        "doc",
        F.expr("weight * ((1000000000L * tf) div (1000 * tf + 20 * m))").alias("part"),
        "owner",
    )
    postings = stored(postings, "postings", by="owner")

    bundles = spark.createDataFrame([], BUNDLE)
    for owner in range(OWNERS):
        owned = postings.where(F.col("owner") == owner).drop("owner")
        bundles = bundles.groupBy("shard").cogroup(owned.groupBy("shard")).applyInArrow(_visit(owner, sent, top), BUNDLE)
    names = spark.createDataFrame(list(enumerate(wanted)), "item int, item_id long")
    best = bundles.select("item", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
    return best.select("item", F.col("d.docs").alias("doc"), F.col("d.scores").alias("score")).join(F.broadcast(names), "item")


def rank_documents(
    documents: DataFrame,
    items: DataFrame,
    top: int = 50,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` documents; equal scores by ``doc_id``.

    The items are sent to the tasks, ITEMS_AT_ONCE characters at a time.
    """
    queries = items.select(items[item].cast("long").alias("item"), items[item_text].cast("binary").alias("text")).where("item IS NOT NULL")
    parts = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEMS_AT_ONCE + 1
    found = None
    for part in range(parts):
        rows = [tuple(r) for r in queries.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect()]
        if any(terms_of(content) for _, content in rows):
            ranked = _ranked_part(documents, rows, top, key, text)
            found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Each task keeps its own best rows of an item before they are dealt out.
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    ranked = found.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, base, "documents", "doc_id", "text"), read_table(spark, base, "benchmark", "item_id", "text"))

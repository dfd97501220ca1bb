"""Groups documents that share most of their word shingles.

1. Each text becomes its set of shingles and a signature: one 16-bit value per
   random order of all shingles, the set's smallest. Two sets of similarity s
   differ in about a share 1 - s of the values. Equal sets are one set from here on.
2. A multi-index join finds the sets whose signatures are close. The signature is
   split into chunks of five values. If two differ in fewer than two values per
   chunk, some chunk has one wrong value at most, so they agree on the other four
   of it: each set is filed under every four values of each chunk. The number of
   chunks is such that a pair at the threshold is missed once in a million.
3. Sets filed together form a cluster around the one with the smallest id. Links
   are confirmed on whole sets, within clusters and in blocks of bounded size; a
   block gives back the links that join its groups, not all its pairs.
4. Linked sets are joined to groups.

A text with fewer words than a shingle is one shingle of them all. A null text,
and one without words, has no shingles and is linked with nothing. A null key
can't be told from others: its row is in no group and is kept. Rows with equal
keys are judged by their own texts. A table without rows gives none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from tidemark.llm.linked_groups import linked_groups
from tidemark.llm.stored import stored
from tidemark.llm.texts import map_texts, read_table

CHUNK = 5
MISSED = 1e-6
# Shingles, and sets, that a block of a cluster holds about at most.
BLOCK_SHINGLES = 400_000
BLOCK_SETS = 1500
# Shingles compared at a time.
COLUMNS = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)


def chunks_for(similarity: float) -> int:
    """How many chunks find a pair of this similarity, but for one in a million."""
    found = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return math.ceil(math.log(MISSED) / math.log(1 - found))


def shingle_set(text: str, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; A to Z count as a to z."""
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - size + 1)
    out = np.full(count, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        out = (out ^ hashes[i : i + count]) * ODD
        out ^= out >> np.uint64(29)
    return np.unique(out)


def set_hash(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def signature_keys(sets: list[np.ndarray], chunks: int) -> np.ndarray:
    """For each set (none empty), the keys under which it is filed: five per chunk."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    random = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, (chunks * CHUNK, 2), np.uint64)
    signature = np.empty((len(sets), chunks * CHUNK), np.uint64)
    for i, (change, factor) in enumerate(random):
        smallest = np.minimum.reduceat((values ^ change) * (factor | np.uint64(1)), starts)
        signature[:, i] = (smallest * ODD) >> np.uint64(48)
    keys = np.empty_like(signature)
    for i in range(chunks * CHUNK):
        first = i - i % CHUNK
        packed = np.zeros(len(sets), np.uint64)
        for j in range(first, first + CHUNK):
            if j != i:
                packed = packed << np.uint64(16) | signature[:, j]
        packed = (packed ^ random[i, 0]) * ODD
        keys[:, i] = packed ^ packed >> np.uint64(32)
    return keys.view(np.int64)


def _sets(documents: DataFrame, key: str, text: str, size: int, chunks: int) -> DataFrame:
    """``key``, ``n_shingles``, ``set`` (a hash, null without shingles) and ``keys``."""

    def build():
        def function(texts: list[str]) -> list[pa.Array]:
            sets = [shingle_set(t, size) for t in texts]
            filled = [s for s in sets if len(s)]
            keys = iter(signature_keys(filled, chunks)) if filled else iter(())
            return [
                pa.array(list(map(len, sets)), pa.int64()),
                pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ]

        return function

    fields = [StructField("n_shingles", LongType()), StructField("set", LongType()), StructField("keys", ArrayType(LongType()))]
    return map_texts(documents, key, text, build, fields)


def links_within(ids: list[int], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups among some sets, each to its group's first.

    Where ``sides`` has both 0 and 1, only pairs across are compared.
    """
    sizes = np.array(list(map(len, sets)))
    shingles, column, among = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one set only are in no intersection.
    wanted = among > 1
    number = np.cumsum(wanted) - 1
    keep = wanted[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = int(wanted.sum())
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, total, COLUMNS):
        low, high = np.searchsorted(column, (first, first + COLUMNS))
        part = np.zeros((len(sets), min(COLUMNS, total - first)), np.float32)
        part[row[low:high], column[low:high] - first] = 1
        shared += part @ part.T
    shared = shared.astype(np.int64)
    linked = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    if sides.any() and not sides.all():
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    links, open_ = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if not open_[first]:
            continue
        reached = np.zeros(len(sets), bool)
        reached[first] = True
        edge = reached
        while edge.any():
            edge = linked[edge].any(axis=0) & ~reached
            reached = reached | edge
        open_ &= ~reached
        links += [(ids[first], ids[i]) for i in np.flatnonzero(reached) if i != first]
    return links


def _blocks(counted: Column) -> Column:
    """Blocks of bounded size that the counted members of a cluster fill."""
    shingles, sets = F.sum(F.when(counted, F.col("n_shingles"))), F.count_if(counted)
    return F.coalesce(F.greatest(F.ceil(shingles / BLOCK_SHINGLES), F.ceil(sets / BLOCK_SETS)), F.lit(0)).cast("int")


def _confirmed(members: DataFrame, documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the members of clusters (``cluster``, ``id``, ``set``, ``n_shingles``).

    The members of a cluster of several blocks are first compared with its first
    one, whose id names the cluster. As near copies mostly match it, few are
    left to be compared with all others, and the work grows with the members.
    """
    sizes = members.groupBy("cluster").agg(_blocks(F.lit(True)).alias("blocks"))
    large = members.join(sizes.where("blocks > 1"), "cluster")
    is_first = F.col("id") == F.col("cluster")
    with_first = None
    if not large.isEmpty():
        documents = _texts_of(members, documents, key, text)
        block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        beside_first = large.select(
            "id", "set", "cluster", is_first.alias("side"), F.lit(-1).alias("high"),
            F.explode(F.when(is_first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))).alias("low"),
        )
        with_first = stored(_compared(beside_first, documents, key, text, size, percent), "links-to-first")
        reached = with_first.toDF("cluster", "id").distinct().withColumn("reached", F.lit(True))
        members = members.join(reached, ["cluster", "id"], "left").join(sizes, "cluster")
        members = members.withColumn("reached", F.coalesce("reached", is_first & (F.col("blocks") > 1))).drop("blocks")
    else:
        members = members.withColumn("reached", F.lit(False))
    blocks = members.groupBy("cluster").agg(_blocks(~F.col("reached")).alias("open"), _blocks(F.col("reached")).alias("closed"))
    # The open blocks meet each other and the closed ones; closed blocks need not meet.
    own = F.when(F.col("reached"), F.col("open") + F.pmod(F.xxhash64("id"), F.greatest("closed", F.lit(1))))
    own = own.otherwise(F.pmod(F.xxhash64("id"), F.greatest("open", F.lit(1)))).cast("int")
    others = F.when(F.col("reached"), F.col("open")).otherwise(F.col("open") + F.col("closed"))
    meeting = members.join(blocks, "cluster").where(others > 0).select(
        "id", "set", "cluster", own.alias("own"), F.explode(F.sequence(F.lit(0), others - 1)).alias("other")
    )
    places = meeting.select(
        "id", "set", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("side")
    )
    links = _compared(places, documents, key, text, size, percent)
    return links if with_first is None else links.unionByName(with_first)


def _texts_of(members: DataFrame, documents: DataFrame, key: str, text: str) -> DataFrame:
    """The documents in clusters, set apart so that comparing them again does not deal out all texts again."""
    ids = members.select(F.col("id").alias(key)).distinct()
    return stored(documents.select(documents[key], documents[text]).join(ids.hint("merge"), key, "left_semi"), "clustered-texts")


def _compared(places: DataFrame, documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets that meet at a place (``cluster``, ``low``, ``high``), if it has two sides only across them."""
    places = places.groupBy("id", "set").agg(F.collect_list(F.struct("cluster", "low", "high", "side")).alias("places"))
    # The places grow with the corpus: they are never sent to all executors, however few.
    texts = documents.select(documents[key].alias("id"), documents[text].alias("text")).join(places.hint("merge"), "id")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for row in batch.slice(start, 64).to_pylist():
                    shingles = shingle_set(row["text"] or "", size)
                    # Another text with the same key has its own places.
                    if len(shingles) and set_hash(shingles) == row["set"]:
                        rows += [place | {"id": row["id"], "shingles": shingles.view(np.int64)} for place in row["places"]]
                yield pa.RecordBatch.from_pylist(rows, SPREAD)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, sides = None, [], [], []

        def links() -> pa.RecordBatch:
            found = links_within(ids, sets, np.array(sides), percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            places = zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)
            lists = batch.column(5)
            flat, offsets = lists.values.to_numpy(zero_copy_only=False).view(np.uint64), lists.offsets.to_numpy()
            for n, (cluster, low, high, side, member) in enumerate(places):
                if (cluster, low, high) != group:
                    if group is not None:
                        yield links()
                    group, ids, sets, sides = (cluster, low, high), [], [], []
                ids.append(member)
                sets.append(flat[offsets[n] : offsets[n + 1]].copy())
                sides.append(side)
        if group is not None:
            yield links()

    return (
        texts.mapInArrow(spread, "cluster long, low int, high int, side boolean, id long, shingles array<long>")
        .repartition("cluster", "low", "high")
        .sortWithinPartitions("cluster", "low", "high", "id")
        .mapInArrow(compare, "a long, b long")
    )


SPREAD = pa.schema(
    [("cluster", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("side", pa.bool_()), ("id", pa.int64()), ("shingles", pa.list_(pa.int64()))]
)


def group_near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Per row: ``key`` (an integer), ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if at least ``percent`` of the shingles that either has
    are in both; ``component_id`` is the smallest key reached over links, and the
    document with that key is kept.
    """
    sets = stored(_sets(documents, key, text, shingle_words, chunks_for(percent / 100)), "shingle-sets")
    named = sets.where(F.col(key).isNotNull() & F.col("set").isNotNull())
    # One document stands for all with the same set. Most sets are of one document and need no join.
    first = named.groupBy("set").agg(F.min(key).alias("id"), F.max(key).alias("last"))
    copies = first.where("id < last").select("set", "id")
    owners = named.join(copies.withColumnRenamed("id", "first"), "set", "left").where(F.coalesce("first", F.col(key)) == F.col(key))
    owners = owners.withColumn("id", F.col(key).cast("long"))
    # Each set is filed many times, so what else is known of it joins the few that share a cluster.
    filed = owners.select("id", F.explode("keys").alias("filed"))
    clusters = filed.groupBy("filed").agg(F.min("id").alias("cluster"), F.max("id").alias("last")).where("cluster < last")
    together = filed.join(clusters.drop("last"), "filed").select("cluster", "id").distinct()
    members = stored(together.join(owners.select("id", "set", "n_shingles"), "id").select("cluster", "id", "set", "n_shingles"), "clusters")
    links = _confirmed(members, documents, key, text, shingle_words, percent)
    groups = linked_groups(links)
    own: Column = F.coalesce("__first", F.col(key).cast("long"))
    return (
        sets.drop("keys")
        .join(copies.toDF("set", "__first"), "set", "left")
        .withColumn("__id", F.when(F.col("set").isNotNull(), own).otherwise(F.col(key)))
        .join(groups.toDF("__id", "__group"), "__id", "left")
        .withColumn("component_id", F.coalesce("__group", "__id"))
        .select(key, "n_shingles", "component_id", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def one_of_each_group(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The documents without all but the first of each group of near duplicates.

    Rows without a key take part too, after all others. Rows equal in key and
    text are one document, and one of them stays.
    """
    # Keys made of the text, above the keys in use.
    made = F.shiftrightunsigned(F.xxhash64(documents[text]), 2) + F.lit(1 << 62)
    keyed = documents.withColumn("__document", F.coalesce(documents[key].cast("long"), made))
    repeated = group_near_duplicates(keyed, "__document", text, shingle_words, percent).where(~F.col("kept")).select("__document")
    left = keyed.join(repeated, "__document", "left_anti").drop("__document")
    # Only then do the whole texts need another shuffle.
    keys_repeat = not documents.groupBy(key).count().where("count > 1").isEmpty()
    return left.dropDuplicates([key, text]) if keys_repeat else left


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group by shingles of three words and a similarity of 0.85."""
    return group_near_duplicates(read_table(spark, base, "documents", "doc_id", "text"), shingle_words=3, percent=85)

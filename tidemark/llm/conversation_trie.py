"""A trie of conversations' turns, with totals over every subtree, by time-forward processing.

Conversations that start with the same turns share nodes. Subtree totals travel
upwards: nodes are sorted by level, deepest first, and each passes its totals to
its parent through a priority queue, where they wait on disk if they are many.

The trie is cut below its busy nodes, those with over BUSY conversations. A
subtree below a cut is small, so many of them share a task; their roots then pass
their totals on to the busy nodes, of which there are few: each level of the trie
has less than one for every BUSY conversations.

Only digests of turns are passed around. A null role or text counts as empty.
Equal turn numbers are ordered by those digests, so the result does not depend on
how the rows lie. Rows without a conversation's id are left out. A table without
rows has no nodes.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.stored import sent_if_small, stored
from tidemark.llm.texts import read_table

# Conversations beyond which a node is processed apart from its subtrees.
BUSY = 1000
# Messages to parents that a task holds in memory.
MESSAGES_IN_MEMORY = 200_000

ROOT = bytes(16)
WORDS = r"[^\x20\x09-\x0D]+"
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

PATHS = "conv long, depth int, key binary, parent binary, words long, ends boolean"
TOTALS = "key binary, depth int, conv long, n_convs long, n_children long, n_leaves long, saved long, parent_conv long, above binary"


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a few thousand."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _map_rows(frame: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Runs a function over the rows of each partition, in their order."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    arrow = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(function(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), arrow)

    return frame.mapInArrow(run, schema)


class SpillingQueue:
    """A priority queue of (target, message) that keeps sorted runs on disk once it is long."""

    def __init__(self, in_memory: int = MESSAGES_IN_MEMORY):
        self.in_memory = in_memory
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []
        self.spilled = 0

    def push(self, target: tuple, message: tuple) -> None:
        heapq.heappush(self.heap, (target, message))
        if len(self.heap) >= self.in_memory:
            run = self._spill(sorted(self.heap))
            self.spilled += 1
            heapq.heappush(self.runs, (next(run), self.spilled, run))
            self.heap = []

    @staticmethod
    def _spill(messages: list[tuple]) -> Iterator[tuple]:
        # The file has no name, so it goes with the task.
        file = tempfile.TemporaryFile()
        for message in messages:
            pickle.dump(message, file)
        file.seek(0)
        return (pickle.load(file) for _ in range(len(messages)))

    def take(self, target: tuple) -> Iterator[tuple]:
        """Removes and returns the messages to a target; earlier targets must have been served."""
        while self.heap and self.heap[0][0] == target:
            yield heapq.heappop(self.heap)[1]
        while self.runs and self.runs[0][0][0] == target:
            (_, message), number, run = heapq.heappop(self.runs)
            yield message
            following = next(run, None)
            if following is not None:
                heapq.heappush(self.runs, (following, number, run))


def pass_upwards(nodes: Iterator[tuple]) -> Iterator[tuple]:
    """Subtree totals of nodes that come deepest level first, and by key within a level.

    A node brings what subtrees processed before have passed to it. Each comes
    out once its parent is known; a ``top`` one, whose parent is not among the
    nodes, comes with that parent's key.
    """
    queue = SpillingQueue()
    for key, parent, depth, conv, n_convs, words, top, children, leaves, saved in nodes:
        saved += (n_convs - 1) * words
        for child in queue.take((-depth, key)):
            children, leaves, saved = children + 1, leaves + child[5], saved + child[6]
            yield (*child, conv, None)
        node = (key, depth, conv, n_convs, children, leaves if children else 1, saved)
        if top:
            yield (*node, None, parent)
        else:
            queue.push((1 - depth, parent), node)


def follow_turns(turns: Iterator[tuple]) -> Iterator[tuple]:
    """The nodes along each conversation, whose turns come in order after a row numbered -1."""
    current = row = None
    for conv, place, digest, words in turns:
        if conv != current:
            if row:
                yield (*row, True)
            current, row = conv, (conv, 0, ROOT, None, 0) if place < 0 else None
        elif row:
            yield (*row, False)
            key = hashlib.blake2b(row[2] + digest, digest_size=16).digest()
            row = (conv, row[1] + 1, key, row[2], words)
    if row:
        yield (*row, True)


def hash_members(members: Iterator[tuple]) -> Iterator[tuple]:
    """Per node, the SHA-256 of its members' ids, which come in order."""
    current = digest = None
    for key, conv in members:
        if key != current:
            if digest:
                yield current, digest.hexdigest()
            current, digest = key, hashlib.sha256(str(conv).encode())
        else:
            digest.update(b",%d" % conv)
    if digest:
        yield current, digest.hexdigest()


def digested_turns(conversations: DataFrame) -> DataFrame:
    """``conv``, ``turn``, and each turn's digest and number of words, in place of its text."""
    role, text = (F.coalesce(conversations[c], F.lit("")) for c in ("role", "text"))
    return conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].cast("long").alias("conv"),
        conversations["turn"].alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
    )


def shared_openings(turns: DataFrame, block: int = 20, longest: int = 3) -> DataFrame:
    """Conversations that open with the first turns of their block's first one, as branches of one dialogue do.

    Conversation c takes its first h turns, up to ``longest``, from conversation
    ``c - c % block``; h is the CRC-32 of its id, modulo ``longest + 1``. A row
    numbered -1 comes before each conversation's turns. The rows of a block
    stay in one partition, in order.
    """

    def taken(conv):
        return F.crc32(conv.cast("string")) % (longest + 1)

    conv, place = F.col("conv"), F.col("place")
    order = Window.partitionBy("block", "conv").orderBy(F.asc_nulls_first("turn"), "digest")
    placed = turns.withColumn("block", conv - conv % block).repartition("block").withColumn("place", F.row_number().over(order) - 1)

    def row(of, at):
        return F.struct(of.alias("conv"), at.cast("int").alias("place"), "digest", "words")

    branches = F.filter(F.sequence(conv - (block - 1), conv + (block - 1)), lambda c: (c - c % block == conv) & (taken(c) > place))
    opens = (conv == F.col("block")) & (place < longest)
    rows = F.concat(
        F.when(place == 0, F.array(row(conv, F.lit(-1)))).otherwise(F.array()),
        F.when(place >= taken(conv), F.array(row(conv, place))).otherwise(F.array()),
        F.when(opens, F.transform(branches, lambda c: row(c, place))).otherwise(F.array()),
    )
    return placed.select(F.inline(rows)).sortWithinPartitions("conv", "place")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of ``turns``, which come as :func:`shared_openings` leaves them."""
    paths = stored(_map_rows(turns, follow_turns, PATHS), "paths")
    nodes = stored(
        paths.groupBy("key", "parent", "depth", "words").agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")), "nodes"
    )
    busy = (F.col("n_convs") > BUSY) | (F.col("depth") == 0)
    busy_nodes = sent_if_small(nodes.where(busy), "busy-nodes")
    # A conversation meets its subtree's root where its path leaves the busy nodes.
    roots = paths.join(busy_nodes.select("key"), "key", "left_anti").groupBy("conv").agg(F.min(F.struct("depth", "key")).alias("root"))
    nothing = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    columns = ["key", "parent", "depth", "conv", "n_convs", "words"]
    sharded = nodes.where(~busy).join(roots, "conv").withColumn("root", F.col("root.key")).repartition("root")
    ordered = sharded.sortWithinPartitions(F.desc("depth"), "key").select(*columns, (F.col("key") == F.col("root")).alias("top"), *nothing)
    below = stored(_map_rows(ordered, pass_upwards, TOTALS), "subtrees")

    cut = below.where("above IS NOT NULL")
    passed = cut.groupBy(F.col("above").alias("key")).agg(
        F.count(F.lit(1)).alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    gathered = busy_nodes.join(passed, "key", "left").select(
        *columns, (F.col("depth") == 0).alias("top"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
    )
    above = _map_rows(gathered.repartition(1).sortWithinPartitions(F.desc("depth"), "key"), pass_upwards, TOTALS)
    parents = busy_nodes.select(F.col("key").alias("above"), F.col("conv").alias("parent_conv"))
    joined = cut.drop("parent_conv").join(parents, "above").select(*below.columns)
    every = below.where("above IS NULL").unionByName(joined).unionByName(above).drop("above")

    ending = paths.where("ends").select("key", "conv").repartition("key").sortWithinPartitions("key", "conv")
    ends = _map_rows(ending, hash_members, "key binary, ends_sha256 string")
    return every.join(ends, "key", "left").select(
        F.col("conv").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )


def conversation_nodes(spark: SparkSession, base: str) -> DataFrame:
    """The trie of all conversations, each with the opening that its block shares."""
    turns = read_table(spark, base, "conversations", "conv_id", "turn", "role", "text")
    return prefix_trie(shared_openings(digested_turns(turns)))

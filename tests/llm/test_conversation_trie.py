"""The trie of conversations against one built in plain Python, from turns made up for the test."""

import collections
import hashlib
import random
import re
import zlib

import pytest

from tidemark.llm import conversation_trie as trie


def plain_trie(turns):
    """Every node of the rebuilt conversations, counted member by member."""
    original = collections.defaultdict(list)
    for conv, turn, role, text in turns:
        original[conv].append((turn is not None, turn or 0, role or "", text or ""))
    original = {c: [t[2:] for t in sorted(rows)] for c, rows in original.items()}
    members = collections.defaultdict(list)
    for conv, own in original.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        path = original.get(conv - conv % 20, [])[:taken] + own[taken:]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((conv, depth == len(path)))
    found = []
    for path, convs in members.items():
        under = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c in sorted(c for c, last in convs if last))
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in under if p)
        childless = sum(all(q[:-1] != p for q in members if q) for p in under)
        parent = min(members[path[:-1]])[0] if path else None
        children = sum(len(p) == len(path) + 1 for p in under)
        found.append((min(convs)[0], len(path), parent, len(convs), children, childless, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("busy", [trie.BUSY, 3])
def test_nodes_are_those_of_the_plain_trie(spark, monkeypatch, busy):
    monkeypatch.setattr(trie, "BUSY", busy)
    choose = random.Random(7)
    says = [None, "", "a", "a b", "b\ta\n c", "é x "]
    turns = []
    for conv in choose.sample(range(130), 70) + [500]:
        for turn in range(choose.choice([1, 2, 3, 5, 9])):
            turns.append((conv, None if turn == 0 else turn, choose.choice([None, "", "user", "u"]), choose.choice(says[: choose.choice([3, 6])])))
    turns += [(1000 + i, turn, "user", "same") for i in range(30) for turn in range(4)]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, depth int, key string")
    got = trie.prefix_trie(trie.shared_openings(trie.digested_turns(table.repartition(5)))).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_trie(turns)))


def test_an_empty_table_has_no_nodes(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(trie.shared_openings(trie.digested_turns(table))).isEmpty()


def test_a_long_queue_waits_on_disk_and_comes_in_order():
    queue = trie.SpillingQueue(in_memory=7)
    choose = random.Random(1)
    sent = [(choose.randrange(20), i) for i in range(200)]
    for target, message in sent:
        queue.push((target,), (message,))
    assert queue.spilled > 20
    for target in range(20):
        assert sorted(queue.take((target,))) == [(m,) for t, m in sent if t == target]

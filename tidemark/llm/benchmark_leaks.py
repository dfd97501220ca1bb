"""Finds passages of a benchmark in documents, up to a few changed words.

A test item may be changed in ``budget`` words: inserted, left out or replaced.
Cut into one piece more than that, at least one piece of it is left whole in any
such copy. An Aho-Corasick automaton finds the pieces of all items in one pass
over a text; at each find, Myers' bit-parallel algorithm measures how many
words the item differs from the best-matching passage around it.

Texts are compared as words in lower case, without punctuation and symbols; in
scripts that leave no spaces between words, each character counts as one. An
item of fewer than ``free_words`` words must be found unchanged. A null or empty
text, and an item of fewer than ``least_words`` words, match nothing: so short a
phrase is no evidence of a leak. Equal items all match.
Documents are searched one by one, so repeated rows and keys repeat in the
result; tables without rows give none.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemark.llm.texts import map_texts, read_table, whole_rows

NO_WORD = re.compile(r"[\W_]+")
# Thai to Burmese, Khmer, kana, and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")
# Characters of items that one automaton holds. A larger benchmark takes a pass over the documents for each such part.
ITEMS_AT_ONCE = 20_000_000


def plain_words(text: str) -> str:
    """The words of a text in lower case, each between single spaces."""
    plain = text.lower()
    if not plain.isascii() and UNSPACED.search(plain):
        plain = UNSPACED.sub(r" \1 ", plain)
    return f" {NO_WORD.sub(' ', plain).strip()} "


def pieces(words: list[str], budget: int) -> list[tuple[int, str]]:
    """(first word, text) of ``budget`` + 1 pieces of about equal length."""
    cuts = [len(words) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, f" {' '.join(words[a:b])} ") for a, b in zip(cuts, cuts[1:])]


def passage_distance(item: list[str], passage: list[str]) -> tuple[int, int]:
    """The fewest word edits from an item to any part of a passage, and where that part ends.

    Column by column of the edit matrix, as bits: ``up`` and ``down`` tell where a
    cell is one more or less than the one above it.
    """
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        places[word] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best, end = distance, 0
    for n, word in enumerate(passage, 1):
        equal = places.get(word, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | ~(diagonal | up) & full
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up = right_down | ~(diagonal | right_up) & full
        down = right_up & diagonal
        if distance < best:
            best, end = distance, n
    return best, end


class LeakFinder:
    """Finds test items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, least_words: int, free_words: int):
        self.items: list[tuple[int, list[str], int]] = []
        at: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            words = plain_words(text or "").split()
            if len(words) < least_words:
                continue
            budget = int(error_rate * len(words)) if len(words) >= free_words else 0
            for first, piece in pieces(words, budget):
                at[piece].append((len(self.items), first))
            self.items.append((item_id, words, budget))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in at.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """Per item found: its id, the fewest edits, and the number of the word after the passage."""
        if not self.items:
            return []
        plain = plain_words(text)
        best: dict[int, tuple[int, int]] = {}
        past: dict[tuple[int, int], bool] = {}
        counted = words_before = 0
        words = None
        for last, (length, owners) in self.automaton.iter(plain):
            if words is None:
                words = plain.split()
            start = last - length + 1
            if start < counted:
                counted = words_before = 0
            words_before += plain.count(" ", counted, start)
            counted = start
            for number, first in owners:
                _, item, budget = self.items[number]
                begin = words_before - first
                # Pieces of one copy lie at about the same beginning: one look is enough for each.
                if past.setdefault((number, begin), False) or best.get(number, (1, 0))[0] == 0:
                    continue
                past[number, begin] = True
                low = max(0, begin - budget)
                distance, end = passage_distance(item, words[low : begin + len(item) + budget])
                if distance <= budget and distance < best.get(number, (budget + 1, 0))[0]:
                    best[number] = distance, low + end
        return [
            {"item": self.items[number][0], "edits": edits, "end_word": end} for number, (edits, end) in sorted(best.items())
        ]


LEAKS = ArrayType(StructType([StructField(name, LongType()) for name in ("item", "edits", "end_word")]))


def _finders(benchmark: DataFrame, item: str, text: str, error_rate: float, least_words: int, free_words: int) -> Iterator[Callable]:
    """For ``map_texts``, what finds the items in texts: one function per ITEMS_AT_ONCE characters of items, which are sent to the tasks."""
    items = benchmark.select(benchmark[item].cast("long").alias("item"), benchmark[text].alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = characters // ITEMS_AT_ONCE + 1
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("item", "edits", "end_word")]))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        sent = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def build(sent=sent):
            finder = LeakFinder(sent.value, error_rate, least_words, free_words)
            return lambda texts: [pa.array([finder.find(t) for t in texts], kind)]

        yield build


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.15,
    least_words: int = 4,
    free_words: int = 8,
) -> DataFrame:
    """Per document and item found in it: ``key``, ``item``, ``edits`` (changed words) and ``end_word``."""
    finders = _finders(benchmark, item, item_text, error_rate, least_words, free_words)
    found = [map_texts(documents, key, text, build, [StructField("leaks", LEAKS)]) for build in finders]
    return reduce(DataFrame.unionByName, found).select(key, F.inline("leaks"))


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.15,
    least_words: int = 4,
    free_words: int = 8,
) -> DataFrame:
    """The documents in which no item is found, each judged by its own text whatever its key; no shuffle."""
    for build in _finders(benchmark, item, item_text, error_rate, least_words, free_words):
        searched = map_texts(whole_rows(documents, text), "row", text, build, [StructField("leaks", LEAKS)])
        documents = searched.where(F.size("leaks") == 0).select("row.*")
    return documents


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how many words differ."""
    return find_leaks(read_table(spark, base, "documents", "doc_id", "text"), read_table(spark, base, "benchmark", "item_id", "text"))

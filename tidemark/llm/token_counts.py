"""Counts a text's byte-level BPE tokens by merging arrays of many pieces in step.

The distinct pieces of a batch stand behind one another in one array of
symbols. Each step finds every piece's lowest-ranked pair and merges all its
places at once; a piece is done when no pair of it has a rank, and the symbols
then left are its tokens.

A null or empty text has no tokens. Rows are counted one by one, so repeated
rows and keys repeat in the result; a table without rows gives none.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidemark.llm.pretokens import splitter
from tidemark.llm.texts import map_texts, read_table

# Piece counts that a task remembers before it starts afresh.
REMEMBERED_PIECES = 400_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class RankMerger:
    """The merges of a vocabulary, applied to arrays of symbols."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = len(vocabulary) + 1
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.order], NO_RANK)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        symbols = byte_symbols()
        self.of_byte = np.array([vocabulary[symbols[b]] for b in range(256)], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or NO_RANK."""
        wanted = left * self.size + right
        at = np.searchsorted(self.keys, wanted)
        found = self.keys[at] == wanted
        out = np.full(len(wanted), NO_RANK)
        out[found] = self.order[at[found]]
        return out

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each piece (not empty) keeps."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        left = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        while len(symbols) > 1:
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            open_ = lowest < NO_RANK
            hit = open_ & (ranks == lowest)
            # Equal symbols in a row overlap as pairs: every other one merges.
            places = np.flatnonzero(hit)
            run_start = np.append(True, np.diff(places) > 1)[: len(places)]
            first = np.maximum.accumulate(np.where(run_start, places, -1)) if len(places) else places
            places = places[(places - first) % 2 == 0]
            if not len(places):
                break
            symbols[places] = self.merged[ranks[places]]
            left -= np.bincount(owner[places], minlength=len(left))
            open_[places + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        return left


class _Counts(dict):
    """Counts by piece; a piece that is missing counts as 0 and is noted."""

    def __init__(self):
        super().__init__()
        self.missing: set[str] = set()

    def __missing__(self, piece: str) -> int:
        self.missing.add(piece)
        return 0


class TokenCounter:
    """Counts the tokens of texts by a vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, content: str):
        file = json.loads(content)
        self.merger = RankMerger(file["model"]["vocab"], file["model"]["merges"])
        special = [t["content"] for t in file.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = splitter()
        self.known = _Counts()

    def _pieces(self, text: str) -> tuple[int, list[str]]:
        """The special tokens in a text, each of which is one token, and the other pieces."""
        if self.special is None or not self.special.search(text):
            return 0, self.split(text)
        parts = self.special.split(text)
        return len(parts) - 1, [p for part in parts for p in self.split(part)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED_PIECES:
            self.known = _Counts()
        known, out, waiting = self.known, [], []
        for n, text in enumerate(texts):
            special, pieces = self._pieces(text)
            before = len(known.missing)
            out.append(special + sum(map(known.__getitem__, pieces)))
            # Pieces that an earlier text of this batch already noted are missing here too.
            if len(known.missing) > before or (known.missing and not known.missing.isdisjoint(pieces)):
                waiting.append((n, special, pieces))
        if known.missing:
            new = list(known.missing)
            known.missing = set()
            known.update(zip(new, self.merger.count([p.encode() for p in new]).tolist(), strict=True))
            for n, special, pieces in waiting:
                out[n] = special + sum(map(known.__getitem__, pieces))
        return out


def count_tokens(
    documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", limit: int = 1024
) -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file. It is read once,
    on the driver, and sent to the tasks: its size is that of a vocabulary.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = documents.sparkSession.sparkContext.broadcast(f.read())

    def build():
        counter = TokenCounter(content.value)
        return lambda texts: [
            pa.array([len(t.encode()) for t in texts], pa.int64()),
            pa.array(counter.count(texts), pa.int64()),
        ]

    counts = map_texts(documents, key, text, build, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, base, "documents", "doc_id", "text"), vocabulary)

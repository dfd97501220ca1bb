"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A byte string has exactly one BPE encoding, and a row of tokens is an encoding
if each two neighbours are one. So the merges compile into a machine that reads
a piece byte by byte and guesses where tokens end: it holds the last token, and
how far the next has come in the vocabulary's trie. The machine is made
deterministic as texts need it: a state is the set of guesses still possible.
One of them always is that a token ends here, so each state names the token that
ends the bytes read so far, and the tokens before it follow by going back. At
the end of a piece, or of each block of a long one, the tokens that all guesses
share are emitted.

A null or empty text has no tokens, and no tokens decode to the empty text.
Rows are coded one by one, so repeated rows and keys repeat in the result; a
table without rows gives none.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tidemark.llm.pretokens import splitter
from tidemark.llm.texts import map_texts, read_table

# Limits on what a task remembers before it starts afresh.
REMEMBERED_PIECES = 200_000
# About one kilobyte a state.
REMEMBERED_STATES = 250_000
# Bytes of a piece read before its certain tokens are emitted.
BLOCK = 4096


def read_ranks(content: str) -> dict[bytes, int]:
    """The entries of a rank file: a base64 entry and its rank a line."""
    return {base64.b64decode(entry): int(rank) for entry, rank in map(str.split, filter(None, content.splitlines()))}


class State(dict):
    """The guesses that are possible after some bytes, and the next state by byte, found when it is first asked for."""

    __slots__ = ("guesses", "token", "length", "find")

    def __init__(self, guesses: tuple[tuple[int, int], ...], length: int, find: Callable[[State, int], State]):
        self.guesses, self.length, self.find = guesses, length, find
        self.token = guesses[-1][0]

    def __missing__(self, byte: int) -> State:
        self[byte] = found = self.find(self, byte)
        return found


class BpeTransducer:
    """Encodes pieces of bytes by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        # The trie: each node's children by byte, and the entry that ends there.
        self.children: list[dict[int, int]] = [{}]
        self.token, self.depth = [-1], [0]
        for entry, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(entry, 1):
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.token)
                    self.children.append({})
                    self.token.append(-1)
                    self.depth.append(depth)
                node = self.children[node][byte]
            self.token[node] = rank
        self.never = len(ranks) + 1
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self._restart()

    def _restart(self) -> None:
        # A guess is the last token, -1 at the start of a piece, and the next one's node in the trie.
        self.start = State(((-1, 0),), 0, self._next)
        self.states: dict[tuple[tuple[int, int], ...], State] = {}
        self.pairs: dict[int, bool] = {}

    def merge(self, entry: bytes, down_to: int) -> list[bytes]:
        """An entry's parts when merging, lowest rank first, has left so many."""
        parts = [entry[i : i + 1] for i in range(len(entry))]
        while len(parts) > down_to:
            _, at = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at one end of a token (side 0: left) as it is merged, with the rank that ends each state."""
        if (token, side) not in self.edges:
            entry = self.entries[token]
            if len(entry) == 1:
                self.edges[token, side] = [(entry, self.never)]
            else:
                part = self.merge(entry, 2)[side]
                earlier = self._edge(self.ranks[part], side)
                self.edges[token, side] = [*earlier[:-1], (part, token), (entry, self.never)]
        return self.edges[token, side]

    def neighbours(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are the encoding of their bytes.

        They are unless, at some point of merging both, what stands on the two
        sides of their border would merge first.
        """
        never, rank = self.never, self.ranks.get
        ends, starts = iter(self._edge(left, 1)), iter(self._edge(right, 0))
        (a, until_a), (b, until_b) = next(ends), next(starts)
        while True:
            across = rank(a + b, never)
            if across < until_a and across <= until_b:
                return False
            if until_a <= until_b:
                if until_a == never:
                    return True
                a, until_a = next(ends)
            else:
                b, until_b = next(starts)

    def _next(self, state: State, byte: int) -> State:
        """The state after one more byte."""
        guesses, ended = [], None
        children, tokens, pairs = self.children, self.token, self.pairs
        for last, node in state.guesses:
            node = children[node].get(byte)
            if node is None:
                continue
            if ended is None:
                token = tokens[node]
                if token >= 0:
                    pair = last << 32 | token
                    fits = last < 0 or pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.neighbours(last, token)
                    if fits:
                        ended = token
            if children[node]:
                guesses.append((last, node))
        key = (*guesses, (ended, 0))
        found = self.states.get(key)
        if found is None:
            found = self.states[key] = State(key, len(self.entries[ended]), self._next)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of a piece; an entry of the vocabulary is its own token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > REMEMBERED_STATES:
            self._restart()
        out: list[int] = []
        state, path = self.start, []
        for start in range(0, len(piece), BLOCK):
            path += [state := state[byte] for byte in piece[start : start + BLOCK]]
            if start + BLOCK < len(piece):
                certain = self._certain(path)
                out += _tokens(path, certain)
                del path[:certain]
        return out + _tokens(path, len(path))

    def _certain(self, path: list[State]) -> int:
        """How many of the bytes read end with a token whatever follows.

        The next token starts where one of the guesses has it; going back from
        the last of these places, token by token, leads to one that all share.
        """
        places = {len(path) - self.depth[node] for _, node in path[-1].guesses}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - path[last - 1].length)
        return places.pop()


def _tokens(path: list[State], end: int) -> list[int]:
    """The tokens of the first ``end`` bytes, from the states that they led to."""
    tokens = []
    while end > 0:
        state = path[end - 1]
        tokens.append(state.token)
        end -= state.length
    return tokens[::-1]


class TextEncoder(dict):
    """Encodes texts piece by piece; holds the tokens of recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = BpeTransducer(ranks)
        self.split = splitter()

    def __missing__(self, piece: str) -> list[int]:
        ids = self.transducer.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.split(text))))


@lru_cache(maxsize=1)
def text_encoder(ranks: str) -> TextEncoder:
    """The encoder for a rank file's content; a Python worker keeps it, and what it has learnt, for its next tasks."""
    # The transducer is made of many objects that stay, which Python would search for unused ones again and again.
    gc.set_threshold(100_000, 50, 1000)
    return TextEncoder(read_ranks(ranks))


def decode_stream(ids: Iterable[int], entries: dict[int, bytes], at_once: int = 1024) -> Iterator[str]:
    """Text as the tokens arrive, so many at once; each character comes once its last byte has.

    Bytes that are not UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    arriving = iter(ids)
    while tokens := list(islice(arriving, at_once)):
        if text := decoder.decode(b"".join(map(entries.__getitem__, tokens))):
            yield text
    if text := decoder.decode(b"", True):
        yield text


def _sent(frame: DataFrame, ranks: str):
    """The rank file's content as a broadcast value; its size is that of a vocabulary."""
    with open(ranks, encoding="ascii") as f:
        return frame.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, the tokens of each text by the rank file at the path ``ranks``."""
    content = _sent(documents, ranks)

    def build():
        encoder = text_encoder(content.value)
        return lambda texts: [pa.array([encoder.encode(t) for t in texts], pa.list_(pa.int32()))]

    return map_texts(documents, key, text, build, [StructField("ids", ArrayType(IntegerType()))])


def encode_and_decode(documents: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`encode_texts` with ``decoded``, the text that the ids give, in one pass and one set of workers."""
    content = _sent(documents, ranks)

    def build():
        encoder = text_encoder(content.value)
        entries = encoder.transducer.entries

        def code(texts: list[str]) -> list[pa.Array]:
            ids = [encoder.encode(t) for t in texts]
            decoded = ["".join(decode_stream(row, entries)) for row in ids]
            return [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]

        return code

    return map_texts(documents, key, text, build, [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the text of their ``ids``; null ids give the empty text."""
    content = _sent(encoded, ranks)
    schema = StructType([*encoded.schema, StructField("decoded", StringType())])
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = {rank: entry for entry, rank in read_ranks(content.value).items()}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                # By way of numpy, lists of numbers become Python's about ten times as fast.
                rows = part.column(place).to_numpy(zero_copy_only=False)
                texts = ["".join(decode_stream(() if ids is None else ids.tolist(), entries)) for ids in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(run, schema)


def document_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Every document's encoding, and the text that it decodes to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_and_decode(read_table(spark, base, "documents", "doc_id", "text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

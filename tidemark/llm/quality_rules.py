"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds what was measured
and one bit per failed rule, so that a policy (a named set of rules to enforce)
is a bit mask: changing it, or asking what a rule adds to it, reads the ledger
and not the texts.

A null text counts as the empty text, which has no words and fails
``too_short``. Rows are judged one by one, so repeated rows and keys repeat in
the ledger; a table without rows gives an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tidemark.llm.texts import map_texts, read_table, whole_rows

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters")

# Rule name and, in SQL over the measures, when a document fails it. A rule's place is its bit: add new ones at the end.
RULES = (
    ("too_short", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 25 * n_words"),
    ("capitals", "100 * n_capitals > 60 * n_letters"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
)

# The rules that each version of the policy enforces.
POLICIES = {
    "basic": ("too_short", "repeated_windows"),
    "standard": ("too_short", "repeated_windows", "symbols", "capitals", "word_length"),
    "strict": tuple(name for name, _ in RULES),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    marks = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    marks[starts] += 1
    marks[starts + WINDOW] -= 1
    return int((np.cumsum(marks) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The measures of a text, in the order of MEASURES."""
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(encoded) - len(encoded.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        len(encoded) - len(encoded.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")),
    )


def rule_ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, the measures and ``failures``, a bit for each rule failed."""

    def build():
        return lambda texts: [pa.array(column, pa.int64()) for column in zip(*map(measure, texts), strict=True)]

    measured = map_texts(documents, key, text, build, [StructField(name, LongType()) for name in MEASURES])
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, (_, failed) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy enforces."""
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of a policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def passing_documents(documents: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """The documents that fail none of a policy's rules, each judged by its own text whatever its key; no shuffle."""
    return rule_ledger(whole_rows(documents, text), "row", text).where(passes(policy)).select("row.*")


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: ``failed`` documents, and those kept ``without`` it though the policy rejects them.

    Documents are first counted by failure bits, of which there are few.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << b).cast("long").alias("bit")) for b, (n, _) in enumerate(RULES) if mask >> b & 1]))
    return (
        counts.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("without"),
        )
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measures, failed rules and verdict under the standard policy."""
    ledger = rule_ledger(read_table(spark, base, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id",
        *MEASURES[:5],
        (~passes("basic")).alias("base_failed"),
        passes("standard").alias("kept"),
        "failures",
    )

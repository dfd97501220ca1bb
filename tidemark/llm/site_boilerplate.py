"""Removes lines that many sites share.

Each line's sites are counted by a HyperLogLog sketch per line hash, which
Spark merges before it shuffles; a line on every page of a large site is one
small sketch. Lines whose estimate is too near the threshold to be sure are
counted exactly. Lines of one or two words are common by chance too and go only
if more sites have them. Blank lines and short ones of signs alone, such as a
brace, are layout and stay.

A text copied by many sites consists of shared lines, and is no boilerplate. So a
shared line goes only if enough sites have it, or half of its sites, in documents
whose words are mostly their own. Copies stay whole but for such lines.

A null text stays null, an empty one empty. A null site is no site. Rows with
equal keys are treated alike: a line goes wherever it stands. Other columns are
kept as they are, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stored import sent_if_small, stored
from tidemark.llm.texts import read_table

# Binary logarithm of the sketch's size: a standard error of about 3 %.
SKETCH_SIZE = 10


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def shared_lines(documents: DataFrame, text: str, site: str, least_sites: int, least_words: int, short_line_sites: int) -> DataFrame:
    """``line``, the hash of each line that stands on ``least`` sites or more: ``short_line_sites`` below ``least_words``, else ``least_sites``."""
    long = F.col("line").rlike(r"\S+\s+" * (least_words - 1) + r"\S")
    lines = (
        documents.where(documents[site].isNotNull())
        .select(documents[site].alias("site"), F.explode(F.split(documents[text], "\n")).alias("line"))
        .where(long | F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select("site", line_hash(F.col("line")).alias("line"), F.when(long, least_sites).otherwise(short_line_sites).alias("least"))
    )
    sketches = lines.groupBy("line", "least").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"))
    # Three standard errors to each side of the threshold, and at least one site.
    margin = F.greatest(F.lit(1), F.ceil(3 * 1.04 / math.sqrt(1 << SKETCH_SIZE) * F.col("least")))
    sure = sketches.where(F.col("sites") > F.col("least") + margin).select("line", "least")
    near = sketches.where(F.abs(F.col("sites") - F.col("least")) <= margin).select("line")
    counted = (
        lines.distinct().join(near, "line", "left_semi").groupBy("line", "least").count().where("count >= least").select("line", "least")
    )
    return sure.unionByName(counted)


def lines_held(documents: DataFrame, key: str, text: str, site: str, shared: DataFrame) -> DataFrame:
    """Per key with shared lines: ``held``, these lines with their sites, and ``own``, whether half of its words or more stand elsewhere."""
    lines = documents.select(
        documents[key].alias("__key"), documents[site].alias("site"), F.explode(F.split(documents[text], "\n")).alias("line")
    ).select("__key", "site", line_hash(F.col("line")).alias("line"), F.regexp_count("line", F.lit(r"\S+")).alias("words"))
    among = F.col("shared").isNotNull()
    return (
        lines.join(shared.select(F.col("line").alias("shared"), "least"), F.col("line") == F.col("shared"), "left")
        .groupBy("__key")
        .agg(
            F.collect_set(F.when(among, F.struct("line", "site", "least"))).alias("held"),
            (2 * F.sum(F.when(among, F.col("words")).otherwise(0)) <= F.sum("words")).alias("own"),
        )
        .where(F.size("held") > 0)
    )


def boilerplate_lines(held: DataFrame) -> DataFrame:
    """``line``, the hash of each shared line that is more than a part of copied documents."""
    return (
        held.select("own", F.explode("held").alias("h"))
        .where("h.site IS NOT NULL")
        .groupBy("h.line", "h.least", "h.site")
        .agg(F.max(F.col("own").cast("int")).alias("own"))
        .groupBy("line", "least")
        .agg(F.count("*").alias("sites"), F.sum("own").alias("own"))
        .where((F.col("own") >= F.col("least")) | (2 * F.col("own") >= F.col("sites")))
        .select("line")
    )


def remove_shared_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
    least_sites: int = 10,
    least_words: int = 3,
    short_line_sites: int = 15,
) -> DataFrame:
    """The documents without the lines that ``least_sites`` sites share, or ``short_line_sites`` if they have fewer than ``least_words`` words.

    Other columns and the row count stay.
    """
    shared = sent_if_small(shared_lines(documents, text, site, least_sites, least_words, short_line_sites), "shared-lines")
    held = stored(lines_held(documents, key, text, site, shared), "lines-held")
    found = (
        held.select("__key", F.explode(F.array_distinct("held.line")).alias("line"))
        .join(sent_if_small(boilerplate_lines(held), "boilerplate-lines"), "line", "left_semi")
        .groupBy("__key")
        .agg(F.collect_list("line").alias("__shared"))
    )
    kept = F.filter(F.split(documents[text], "\n"), lambda line: ~F.array_contains(F.col("__shared"), line_hash(line)))
    cleaned = F.when(F.col("__shared").isNull(), documents[text]).otherwise(F.array_join(kept, "\n"))
    # Joined by key at every size, so that the lists never have to fit into one executor.
    joined = documents.join(found.hint("merge"), documents[key].eqNullSafe(F.col("__key")), "left")
    return joined.select(*[cleaned.alias(c) if c == text else documents[c] for c in documents.columns])


def documents_without_boilerplate(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that many sources share."""
    documents = read_table(spark, base, "documents", "doc_id", "text", "source")
    return remove_shared_lines(documents).select("doc_id", "text", F.length("text").alias("n_chars"))

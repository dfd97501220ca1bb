"""Connected groups of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stored import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node that it reaches, for the ends ``a`` and ``b`` of all links.

    Each round merges every node into the neighbour, or itself, whose hash is
    smallest in that round. As the order changes at random, chains shrink as
    fast as stars, and the rounds grow with the logarithm of the nodes. Only
    the number of links left reaches the driver.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    places = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("at"))
    turn = 0
    while not links.isEmpty():
        order = F.xxhash64(F.lit(turn), F.col("b"))
        both = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b"))
        merged = stored(both.groupBy("a").agg(F.min_by("b", F.struct(order, "b")).alias("into")), "merged")
        into_a, into_b = merged.toDF("a", "new_a"), merged.toDF("b", "new_b")
        places = stored(
            places.join(merged.toDF("at", "into"), "at", "left").select("node", F.coalesce("into", "at").alias("at")), "places"
        )
        links = stored(
            links.join(into_a, "a").join(into_b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct(),
            "links",
        )
        turn += 1
    smallest = places.groupBy("at").agg(F.min("node").alias("group"))
    return places.join(smallest, "at").select("node", "group")

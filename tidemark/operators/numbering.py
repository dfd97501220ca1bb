"""Distributed dense numbering and running totals.

A global ``row_number()`` or running ``sum()`` without ``partitionBy`` runs in
one task. Both helpers here split the ordered rows into buckets that follow
the order, total each bucket (a small table whose size is set by the bucket
rule, not by the data), take the running total over those bucket totals,
and finish with a window *partitioned by bucket*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_prefix_bucket(key: str, nbytes: int = 2) -> Column:
    """Bucket of a uniformly distributed binary key: its leading bytes as an integer.

    Two bytes give at most 65,536 buckets, so the bucket table stays small
    while every bucket holds a 1/65,536 share of the keys.
    """
    return F.conv(F.hex(F.substring(F.col(key), 1, nbytes)), 16, 10).cast("long")


def bucket_offsets(totals: DataFrame) -> DataFrame:
    """Per ``_bucket``, the sum of ``_n`` over all buckets before it."""
    over_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_bucket", F.coalesce(F.sum("_n").over(over_buckets), F.lit(0)).alias("_offset"))


def dense_number(
    df: DataFrame,
    order_by: Sequence[str],
    bucket: Column,
    out: str,
    start_after: Column | int = 0,
) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ``(bucket, order_by)`` order.

    The result equals a global ``row_number()`` over that order, but no step
    sorts more than one bucket in one task.
    """
    b = df.withColumn("_bucket", bucket)
    offsets = bucket_offsets(b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")))
    within = Window.partitionBy("_bucket").orderBy(*order_by)
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (
        b.join(offsets, "_bucket")
        .withColumn(out, (start + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def running_total(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    bucket: Column,
    out: str,
) -> DataFrame:
    """Inclusive running total of ``value`` in ``order_by`` order.

    ``bucket`` must be monotone in ``order_by`` (for example the hour of a
    timestamp that leads the order).
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy("_bucket").agg(F.sum(value).alias("_t"))
    over_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_t").over(over_buckets), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    return (
        b.join(offsets, "_bucket")
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_bucket", "_offset")
    )


def hour_bucket(ts: str) -> Column:
    """Hours since the epoch of a timestamp: a monotone bucket for run order."""
    return F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / F.lit(3_600_000_000)).cast("long")

"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_dir

# Rows of a few short columns that are sent to all executors at most: some tens of MB.
SENT_ROWS = 500_000


def stored(frame: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Writes a table once and reads it from there, so that a lost executor costs no recomputation.

    ``by`` keeps the rows of each value of a column apart, for readers of one of them.
    """
    folder = scratch_dir(frame.sparkSession, name)
    (frame.write.partitionBy(by) if by else frame.write).parquet(folder)
    # A table without rows leaves no file that names its columns.
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def sent_if_small(frame: DataFrame, name: str) -> DataFrame:
    """Stores a table of a few short columns, for a join with one of long texts.

    It is sent to all executors while it has SENT_ROWS rows at most, which saves
    dealing out the texts by key. A larger one is joined as Spark sees fit.
    """
    table = stored(frame, name)
    return F.broadcast(table) if table.count() <= SENT_ROWS else table

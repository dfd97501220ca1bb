"""Runs a Python function over batches of texts inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Rows turned into Python objects at a time, whatever the size of Spark's Arrow batches.
ROWS_AT_ONCE = 256


def map_texts(
    rows: DataFrame,
    key: str,
    text: str,
    build: Callable[[], Callable[[list[str]], list[pa.Array]]],
    fields: list[StructField],
) -> DataFrame:
    """``key`` and the columns that a function makes of each text; no shuffle.

    ``build`` runs once a task and returns a function from a list of texts to
    one Arrow array per field. A null text is passed as the empty text. Other
    columns are not read, so their names cannot clash with the new ones.
    """
    source = rows.select(rows[key], rows[text].alias("__text"))
    schema = StructType([source.schema[0], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = function([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=names)

    return source.mapInArrow(run, schema)


def whole_rows(rows: DataFrame, text: str) -> DataFrame:
    """Each row as one value, ``row``, beside its text: a key for ``map_texts`` that brings all columns back."""
    return rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), rows[text])


def read_table(spark: SparkSession, base: str, table: str, *columns: str) -> DataFrame:
    """Some columns of a Parquet table in the folder ``base``."""
    return spark.read.parquet(f"{base}/{table}.parquet").select(*columns)


def ascii_lower(column):
    """Lower-cases A to Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

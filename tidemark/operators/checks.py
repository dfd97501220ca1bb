"""Constraint checks that guard every write.

Parquet has no constraints, so each one becomes an aggregation. The report
forms return DataFrames of violations (empty means the data passes); the
``require_*`` forms run the aggregation and raise :class:`CheckFailed`
before the write they protect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(Exception):
    """A load was refused because its result would break a constraint."""

    def __init__(self, phase: str, message: str):
        super().__init__(message)
        self.phase = phase
        self.message = message


def _stack(rows: Sequence[Column]) -> Column:
    return F.explode(F.array(*rows))


def width_violations(df: DataFrame, widths: Mapping[str, int], by: Sequence[str] = ()) -> DataFrame:
    """Per (``by``, column): values longer than the declared width.

    Columns: ``by``, ``column``, ``violations``, ``max_length``, ``example``
    (the smallest offending value). Length is in characters; NULLs never
    violate.
    """
    long_values = df.select(
        *by,
        _stack(
            [
                F.struct(F.lit(c).alias("column"), F.col(c).alias("value"))
                for c in widths
            ]
        ).alias("_v"),
    ).select(*by, "_v.column", "_v.value")
    width_of = F.create_map(*[x for c, n in widths.items() for x in (F.lit(c), F.lit(n))])
    long_values = long_values.filter(F.length("value") > width_of[F.col("column")])
    return long_values.groupBy(*by, "column").agg(
        F.count(F.lit(1)).alias("violations"),
        F.max(F.length("value")).alias("max_length"),
        F.min("value").alias("example"),
    )


def count_width_violations(df: DataFrame, widths: Mapping[str, int], per_row: bool = False) -> Column:
    """Number of over-wide values across all columns.

    An aggregate expression by default; with ``per_row`` a row-level count.
    """
    if per_row:
        return sum(
            (F.when(F.length(F.col(c)) > F.lit(n), F.lit(1)).otherwise(F.lit(0)) for c, n in widths.items()),
            F.lit(0),
        ).cast("long")
    return sum(
        (F.count_if(F.length(F.col(c)) > F.lit(n)) for c, n in widths.items()),
        F.lit(0).cast("long"),
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column``, ``nulls`` (zero counts included), in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(
        _stack([F.struct(F.lit(c).alias("column"), F.col(c).alias("nulls")) for c in columns]).alias("_n")
    ).select("_n.column", "_n.nulls")


def _as_text(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(F.col(c)))
    return F.col(c).cast("string")


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Values repeated in any single-column unique key: ``key_column``, ``value``, ``rows``.

    Binary keys render as lower-case hex. NULLs are not repeats. All keys are
    checked in one shuffle.
    """
    return (
        _stacked_keys(df, keys)
        .groupBy("key_column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def _stacked_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    stacked = df.select(
        _stack([F.struct(F.lit(k).alias("key_column"), _as_text(df, k).alias("value")) for k in keys]).alias("_k")
    ).select("_k.key_column", "_k.value")
    return stacked.filter(F.col("value").isNotNull())


def added_unique_violations(existing: DataFrame, added: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that adding ``added`` to ``existing`` would repeat: ``key_column``, ``value``.

    ``existing`` must already be unique in every key (it was checked when it
    was written), so only the added rows can break a key: by repeating among
    themselves or by meeting an existing value. The existing side is only
    scanned and probed; with adaptive execution the small added side is
    broadcast, so the large table is never shuffled for the check.
    """
    new = _stacked_keys(added, keys)
    within = new.groupBy("key_column", "value").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    met = _stacked_keys(existing, keys).join(new, ["key_column", "value"], "left_semi")
    return within.select("key_column", "value").unionByName(met)


def _hashes_apart(existing: DataFrame, added: DataFrame, keys: Sequence[str]) -> bool:
    """True if no hashed key value of ``added`` repeats, there or in ``existing``."""

    def hashed(df: DataFrame, new: bool) -> DataFrame:
        values = [F.when(F.col(k).isNotNull(), F.xxhash64(F.lit(k), _as_text(df, k))) for k in keys]
        return df.select(_stack(values).alias("hash"), F.lit(new).alias("new")).filter("hash IS NOT NULL")

    every = hashed(existing, False).unionByName(hashed(added, True))
    return every.groupBy("hash").agg(F.count(F.lit(1)).alias("rows"), F.max("new").alias("new")).filter("rows > 1 AND new").isEmpty()


def _sample(df: DataFrame, n: int = 5) -> list:
    # Only a handful of offending values go into the error message.
    return [tuple(r) for r in df.limit(n).collect()]


def require_unique(df: DataFrame, keys: Sequence[str], phase: str) -> None:
    bad = unique_violations(df, keys)
    sample = _sample(bad)
    if sample:
        raise CheckFailed(phase, f"repeated key values: {sample}")


def require_unique_after_adding(existing: DataFrame, added: DataFrame, keys: Sequence[str], phase: str) -> None:
    """Refuse a write of ``existing`` plus ``added`` that would repeat a unique key value.

    Short hashes of the values are compared first. They repeat wherever a
    value does, so the values themselves are only compared if a hash repeats.
    """
    if _hashes_apart(existing, added, keys):
        return
    sample = _sample(added_unique_violations(existing, added, keys))
    if sample:
        raise CheckFailed(phase, f"repeated key values: {sample}")


def require_not_null(df: DataFrame, columns: Sequence[str], phase: str) -> None:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise CheckFailed(phase, f"NULL in required columns: {bad}")


def require_width(df: DataFrame, widths: Mapping[str, int], phase: str = "land") -> None:
    row = df.agg(*[F.count_if(F.length(F.col(c)) > n).alias(c) for c, n in widths.items()]).first()
    bad = {c: row[c] for c in widths if row[c]}
    if bad:
        raise CheckFailed(phase, f"values over the declared width: {bad}")

"""Extract phase: landed text to typed, keyed, deduplicated rows (the raw layer).

Rows without a natural key are dropped (and counted). Every other row gets the
loader's own source system, the business key hashed from it, and typed dates
and amounts. Repeats are judged on *typed* values, so ``150.0`` and
`` 150.000`` collapse. If one key still has two different typed rows, the
input is conflicting; the loader never picks a winner silently.

Deduplication is a hash aggregation over the typed columns, combined
map-side, so a row repeated millions of times in one file is reduced before
the shuffle. A second, smaller aggregation counts the versions of each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casting import safe_date, safe_decimal
from tidemark.functions.hashing import alternate_key, fingerprint
from tidemark.functions.times import wall_time
from tidemark.functions.validation import hold_reason, is_error
from tidemark.spec import AMOUNT, DATE, EntitySpec


def typed_value(spec: EntitySpec, name: str) -> Column:
    """Typed value of one landed business column (text columns stay exact)."""
    col = next(c for c in spec.business_columns if c.name == name)
    if col.kind == DATE:
        return safe_date(name, spec.date_formats)
    if col.kind == AMOUNT:
        return safe_decimal(name, spec.amount_precision, spec.amount_scale)
    return F.col(name)


def typed_records(
    src: DataFrame,
    spec: EntitySpec,
    *,
    source_system: str | None = None,
    keep: Sequence[str] = (),
    drop_null_keys: bool = True,
) -> DataFrame:
    """Type every landed row, without deduplication.

    Output: ``keep`` columns, the key, the source system (the loader's own,
    whatever the file says), typed business columns and the landing time.
    """
    system = source_system or spec.source_system
    df = src.filter(F.col(spec.natural_key).isNotNull()) if drop_null_keys else src
    cols = [F.col(k) for k in keep]
    cols.append(alternate_key(F.lit(system), spec.natural_key).alias(spec.key_column))
    cols.append(F.lit(system).alias(spec.source_system_column))
    cols += [typed_value(spec, n).alias(n) for n in spec.business_names]
    cols.append(F.col(spec.load_date_column))
    return df.select(cols)


def collapse_versions(typed: DataFrame, spec: EntitySpec, by: Sequence[str] = ()) -> DataFrame:
    """Distinct typed rows per (``by``, key), with ``_rows`` landed and ``_conflict``.

    ``_conflict`` is true on every version of a key that has two or more
    different typed rows in its group; otherwise the key has exactly one row.
    Both steps are hash aggregations on fixed keys, combined map-side.
    """
    keys = [*by, spec.key_column]
    grouping = keys + [spec.source_system_column] + spec.business_names
    distinct = typed.groupBy(*grouping).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(spec.load_date_column).alias(spec.load_date_column),
    )
    repeated = (
        distinct.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_versions"))
        .filter(F.col("_versions") > 1)
        .select(*keys, F.lit(True).alias("_conflict"))
    )
    return distinct.join(repeated, keys, "left").select(
        *by,
        spec.key_column,
        spec.source_system_column,
        *spec.business_names,
        spec.load_date_column,
        "_rows",
        F.coalesce(F.col("_conflict"), F.lit(False)).alias("_conflict"),
    )


def extract(
    src: DataFrame,
    spec: EntitySpec,
    *,
    source_system: str | None = None,
    since=None,
    by: Sequence[str] = (),
) -> DataFrame:
    """The raw layer (plus ``_rows`` and ``_conflict``) from landed rows.

    ``since`` keeps rows landed at or after the cutoff (inclusive); ``None``
    means a full refresh. The cutoff is applied to the landing time before
    any typing, so it reaches the Parquet scan as a pushed filter.
    """
    if since is not None:
        src = src.filter(F.col(spec.load_date_column) >= wall_time(since))
    typed = typed_records(src, spec, source_system=source_system, keep=by)
    return collapse_versions(typed, spec, by=by)


def with_validation(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add ``IsError``, ``HoldReason`` and the change fingerprint to typed rows."""
    return df.withColumns(
        {
            "IsError": is_error(spec.required),
            "HoldReason": hold_reason(spec.required),
            spec.hash_column: fingerprint(spec.hash_columns, spec.null_safe_hash),
        }
    )

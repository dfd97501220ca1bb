"""Load phase: classify staged rows against the warehouse and apply a type-1 upsert.

``DataChangeCode`` is 1 for a key the warehouse lacks, 2 when the stored
fingerprint differs or is missing, and 0 when it matches; invalid rows keep
NULL and never touch the warehouse. New rows get the next unused surrogate
keys; existing keys never change. Changed rows overwrite the business
columns, source system, fingerprint, run id and update time, and keep their
surrogate key, ``IsCurrent`` and effective dates. Nothing is deleted.

The warehouse is joined on the fixed-width binary key only (pruned to key
and fingerprint for the classification), so the join is uniform and narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import wall_time
from tidemark.operators.checks import CheckFailed
from tidemark.operators.numbering import dense_number, key_prefix_bucket
from tidemark.spec import EntitySpec

NEW, CHANGED, UNCHANGED = 1, 2, 0


def classify(stg: DataFrame, dw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Set ``DataChangeCode`` on staged rows."""
    k, h = spec.key_column, spec.hash_column
    stored = dw.select(k, F.col(h).alias("_stored_hash"), F.lit(True).alias("_in_dw"))
    j = stg.drop("DataChangeCode").join(stored, k, "left")
    code = (
        F.when(F.col("IsError"), F.lit(None))
        .when(F.col("_in_dw").isNull(), F.lit(NEW))
        .when(F.col("_stored_hash").isNull() | (F.col("_stored_hash") != F.col(h)), F.lit(CHANGED))
        .otherwise(F.lit(UNCHANGED))
        .cast("int")
    )
    cols = [c for c in stg.columns]
    return j.withColumn("DataChangeCode", code).select(*cols)


def max_surrogate(dw: DataFrame, spec: EntitySpec) -> int:
    row = dw.agg(F.max(spec.surrogate_key).alias("m")).first()
    return int(row["m"] or 0)


def new_rows(classified: DataFrame, spec: EntitySpec, run_id, run_ts, start_after: int) -> DataFrame:
    """Warehouse rows for code 1, numbered after ``start_after`` in key order."""
    fresh = classified.filter(F.col("DataChangeCode") == NEW)
    numbered = dense_number(
        fresh, [spec.key_column], key_prefix_bucket(spec.key_column), spec.surrogate_key, start_after
    )
    ts = wall_time(run_ts)
    return numbered.select(
        spec.surrogate_key,
        *spec.core_columns,
        F.lit(True).alias("IsCurrent"),
        ts.alias("EffectiveStartDate"),
        F.lit(None).cast("timestamp_ntz").alias("EffectiveEndDate"),
        ts.alias("LastUpdatedDate"),
        F.lit(run_id).cast("long").alias("PipelineID"),
        spec.hash_column,
    )


def apply_changes(dw: DataFrame, classified: DataFrame, spec: EntitySpec, run_id, run_ts) -> DataFrame:
    """Existing warehouse rows with code-2 rows overwritten (no inserts)."""
    k = spec.key_column
    overwrite = [spec.source_system_column] + spec.business_names + [spec.hash_column]
    changed = classified.filter(F.col("DataChangeCode") == CHANGED).select(
        k, *[F.col(c).alias(f"_new_{c}") for c in overwrite], F.lit(True).alias("_changed")
    )
    j = dw.join(changed, k, "left")
    hit = F.col("_changed").isNotNull()
    cols = []
    for c in spec.dw_columns:
        if c in overwrite:
            # A change to NULL must overwrite, so choose by match, never coalesce.
            cols.append(F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "PipelineID":
            cols.append(F.when(hit, F.lit(run_id).cast("long")).otherwise(F.col(c)).alias(c))
        elif c == "LastUpdatedDate":
            cols.append(F.when(hit, wall_time(run_ts)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(cols)


def load_conflicts(classified: DataFrame, dw: DataFrame, spec: EntitySpec) -> DataFrame:
    """Natural keys the new rows would repeat: already in the warehouse or twice among new rows."""
    nk = spec.natural_key
    fresh = classified.filter(F.col("DataChangeCode") == NEW).select(nk, spec.key_column)
    existing = fresh.join(dw.select(nk), nk, "left_semi").select(nk)
    twice = fresh.groupBy(nk).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(nk)
    return existing.unionByName(twice)


def require_loadable(classified: DataFrame, dw: DataFrame, spec: EntitySpec) -> None:
    """Refuse a load whose inserts would repeat a natural key of the warehouse."""
    sample = [r[0] for r in load_conflicts(classified, dw, spec).limit(5).collect()]
    if sample:
        raise CheckFailed("load", f"new rows repeat warehouse {spec.natural_key} values: {sample}")


def merge_scd1(dw: DataFrame, classified: DataFrame, spec: EntitySpec, run_id, run_ts, start_after: int) -> DataFrame:
    """The next warehouse snapshot: updated existing rows plus numbered new rows."""
    return apply_changes(dw, classified, spec, run_id, run_ts).unionByName(
        new_rows(classified, spec, run_id, run_ts, start_after)
    )

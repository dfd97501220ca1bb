"""Stage phase: retry held rows, validate, fingerprint, and rebuild the hold.

* Held rows whose key arrives again are superseded: the new version wins,
  even when it is invalid too (semi join).
* The other held rows rejoin the run unchanged except for a fresh landing
  time; they keep their own source system (anti join and union).
* Every staged row gets ``IsError``, ``HoldReason`` and the fingerprint in a
  single projection.
* The new hold is this run's invalid rows. The previous hold snapshot is
  never modified; the caller writes the new one beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import wall_time
from tidemark.operators.extract import with_validation
from tidemark.spec import EntitySpec


def superseded_holds(raw: DataFrame, hold: DataFrame, spec: EntitySpec) -> DataFrame:
    """Held rows whose key arrives in ``raw``."""
    return hold.join(raw.select(spec.key_column), spec.key_column, "left_semi")


def retried_holds(raw: DataFrame, hold: DataFrame, spec: EntitySpec, run_ts) -> DataFrame:
    """Held rows that rejoin the run, shaped like raw rows."""
    rejoin = hold.join(raw.select(spec.key_column), spec.key_column, "left_anti")
    return rejoin.select(*spec.core_columns, wall_time(run_ts).alias(spec.load_date_column))


def stage(raw: DataFrame, hold: DataFrame, spec: EntitySpec, run_id, run_ts) -> DataFrame:
    """The staged rows of a run: its raw rows plus retried held rows, validated.

    Output has the stg layout plus ``_retried`` (true for rejoined held rows).
    """
    own = raw.select(*spec.core_columns, spec.load_date_column, F.lit(False).alias("_retried"))
    again = retried_holds(raw, hold, spec, run_ts).withColumn("_retried", F.lit(True))
    staged = with_validation(own.unionByName(again), spec)
    return staged.select(
        *spec.core_columns,
        spec.load_date_column,
        F.lit(run_id).cast("long").alias("PipelineID"),
        "IsError",
        "HoldReason",
        F.lit(None).cast("int").alias("DataChangeCode"),
        spec.hash_column,
        "_retried",
    )


def quarantine(stg: DataFrame, spec: EntitySpec, run_ts) -> DataFrame:
    """The new hold: the staged rows that failed validation."""
    return stg.filter(F.col("IsError")).select(
        *spec.core_columns,
        wall_time(run_ts).alias("InsertDate"),
        "HoldReason",
    )

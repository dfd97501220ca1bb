"""Help for those who release quarantined claims."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.identifiers import loose_id
from tidemark.functions.validation import is_error
from tidemark.plans.claims import claims_feed_hold
from tidemark.sources import tables
from tidemark.spec import CLAIM


def repair_proposals(hold: DataFrame, evidence: DataFrame) -> DataFrame:
    """For each held claim, the member or provider it lacks, as its latest other version names them.

    ``evidence`` has versions of claims (ClaimID, the required columns) and the
    time ``seen_at`` of each. Claim identifiers match whatever their case and
    surrounding spaces. Blank values prove nothing, and neither do values that
    contradict each other at the latest time. ``releasable`` tells whether
    every missing value has a proposal.
    """
    fields = CLAIM.required
    claim = loose_id(CLAIM.natural_key).alias("_claim")
    wanted = hold.filter(is_error(fields)).select(claim).distinct()
    named = [F.when(F.trim(c) != "", F.col(c)).alias(c) for c in fields]
    at_once = (
        evidence.select(claim, "seen_at", *named)
        .join(wanted, "_claim", "left_semi")
        .groupBy("_claim", "seen_at")
        .agg(*[f(c).alias(f"_{f.__name__}_{c}") for c in fields for f in (F.min, F.max)])
    )
    latest = at_once.groupBy("_claim").agg(
        *[F.max(F.when(F.col(f"_min_{c}").isNotNull(), F.struct("seen_at", f"_min_{c}", f"_max_{c}"))).alias(f"_{c}") for c in fields]
    )
    proposed = {
        f"Proposed{c}": F.when(F.col(c).isNull() & (F.col(f"_{c}._min_{c}") == F.col(f"_{c}._max_{c}")), F.col(f"_{c}._min_{c}")) for c in fields
    }
    settled = [F.col(c).isNotNull() | F.col(f"Proposed{c}").isNotNull() for c in fields]
    return (
        hold.withColumn("_claim", claim)
        .join(latest, "_claim", "left")
        .withColumns(proposed)
        .select(CLAIM.key_column, CLAIM.natural_key, "HoldReason", *proposed, reduce(operator.and_, settled).alias("releasable"))
    )


def hold_repair_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Proposals for the quarantine left by all loads, from every landed, stored and held version."""
    columns = [CLAIM.natural_key, *CLAIM.required]
    evidence = (
        tables.read_feed(spark, base).select(*columns, F.col("LoadDate").alias("seen_at"))
        .unionByName(tables.read_warehouse(spark, base).select(*columns, F.col("LastUpdatedDate").alias("seen_at")))
        .unionByName(tables.read_hold(spark, base).select(*columns, F.col("InsertDate").alias("seen_at")))
    )
    return repair_proposals(claims_feed_hold(spark, base), evidence)

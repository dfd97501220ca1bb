"""Member jobs: land and load the roster files, and hold claims against the members' coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.entities import load_entity
from tidemark.sources import tables
from tidemark.sources.landing import land_csv, landed_records
from tidemark.spec import MEMBER


def members_csv_landing(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the roster files that land, as text."""
    return landed_records(land_csv(tables.read_csv_files(spark, base, MEMBER), MEMBER), MEMBER)


def members_landing_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Each roster file that does not land, with the reason, for its sender to mend."""
    landed = land_csv(tables.read_csv_files(spark, base, MEMBER), MEMBER)
    return landed.filter("reason IS NOT NULL").select("file_id", "run_at", "reason")


def members_feed_load(spark: SparkSession, base: str) -> DataFrame:
    """The member warehouse after loading every roster file in order."""
    return load_entity(spark, base, MEMBER).warehouse()


def without_coverage(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims whose member is unknown or was not covered on the day the service began.

    Both bounds of a coverage are covered days; a missing bound is open.
    """
    known = members.select("MemberID", "CoverageFrom", "CoverageTo", F.lit(True).alias("_known"))
    served = F.col("ServiceFromDate")
    outside = F.coalesce(served < F.col("CoverageFrom"), F.lit(False)) | F.coalesce(served > F.col("CoverageTo"), F.lit(False))
    problem = F.when(F.col("_known").isNull(), "unknown_member").when(outside, "not_covered")
    return (
        claims.select("ClaimSK", "ClaimID", "MemberID", "ServiceFromDate", "PaidAmount")
        .join(known, "MemberID", "left")
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select("ClaimSK", "ClaimID", "MemberID", "ServiceFromDate", "PaidAmount", "problem", "CoverageFrom", "CoverageTo")
    )


def claims_without_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Stored claims that no loaded member's coverage bears out."""
    return without_coverage(tables.read_warehouse(spark, base), members_feed_load(spark, base))

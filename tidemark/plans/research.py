"""Claims released for research, without anything that identifies a patient."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.claims import claims_feed_load
from tidemark.plans.members import members_feed_load

# Ages above this one are so rare that they could identify a person.
OLDEST_AGE = 90


def tokenizer(secret: bytes, kind: str):
    """A column function that replaces identifiers of one kind by keyed hashes (HMAC-SHA-256).

    It runs in Python on purpose: as an argument of a built-in function, the
    secret would stand in the query plan, and so in explained plans and event logs.
    """

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, f"{kind}:{i}".encode(), "sha256").hex(), na_action="ignore")

    return token


def research_extract(claims: DataFrame, members: DataFrame, secret: bytes | None = None) -> DataFrame:
    """Claims with tokens for identifiers, years for dates and ages for births.

    Without a ``secret``, each release draws its own and forgets it, so that two
    releases cannot be joined. Pass one from a key store to keep tokens stable.
    A claim of an unknown member has neither age nor plan.
    """
    secret = secret or secrets.token_bytes(32)
    known = members.select("MemberID", "BirthDate", "PlanCode")
    served, born = F.col("ServiceFromDate"), F.col("BirthDate")
    birthday_to_come = F.month(served) * 100 + F.day(served) < F.month(born) * 100 + F.day(born)
    age = F.year(served) - F.year(born) - birthday_to_come.cast("int")
    released = claims.join(known, "MemberID", "left").select(
        *[tokenizer(secret, kind)(F.col(c)).alias(f"{kind}_token") for kind, c in (("claim", "ClaimID"), ("member", "MemberID"), ("provider", "ProviderID"))],
        F.year(served).alias("service_year"),
        F.when(born <= served, F.least(age, F.lit(OLDEST_AGE))).alias("age"),
        "PlanCode",
        "ClaimStatus",
        "PaidAmount",
        "BilledAmount",
    )
    # The join leaves rows in the order of their member's identifier, which would tell something of it.
    return released.sortWithinPartitions("claim_token")


def claims_research_extract(spark: SparkSession, base: str) -> DataFrame:
    """The loaded claims with their members' age and plan, for release to analysts."""
    return research_extract(claims_feed_load(spark, base), members_feed_load(spark, base))

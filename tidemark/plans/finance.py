"""Finance reports over the claim warehouse.

Months are counted as whole numbers (year * 12 + month), so that any date can be
compared and the months between two of them are a plain sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.identifiers import ascii_upper, loose_id
from tidemark.plans.claims import claims_feed_load, feed_replay
from tidemark.plans.members import members_feed_load
from tidemark.plans.replay import RUN_ORDER, Replay
from tidemark.sources import tables
from tidemark.spec import CLAIM


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date)


def first_day(month: Column) -> Column:
    """The first day of a numbered month."""
    return F.make_date(F.floor((month - 1) / 12).cast("int"), ((month - 1) % 12 + 1).cast("int"), F.lit(1))


def total(amount: str) -> Column:
    """An exact sum; missing amounts add nothing, and no amounts give 0.00."""
    return F.coalesce(F.sum(F.col(amount).cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)")


def payment_triangle(warehouse: DataFrame) -> DataFrame:
    """Paid amounts by month of service and months until adjudication, and their running total.

    Claims without a service or adjudication date are left out. A missing
    amount adds nothing.
    """
    cells = (
        warehouse.filter("ServiceFromDate IS NOT NULL AND AdjudicationDate IS NOT NULL")
        .groupBy(
            F.trunc("ServiceFromDate", "month").alias("service_month"),
            (month_number("AdjudicationDate") - month_number("ServiceFromDate")).cast("int").alias("lag_months"),
        )
        .agg(
            F.count(F.lit(1)).alias("claims"),
            total("PaidAmount").alias("paid"),
        )
    )
    # A month has few lags, so each window partition is a handful of rows.
    to_date = Window.partitionBy("service_month").orderBy("lag_months").rowsBetween(Window.unboundedPreceding, 0)
    return cells.withColumn("paid_to_date", F.sum("paid").over(to_date).cast("decimal(38,2)"))


def claims_payment_triangle(spark: SparkSession, base: str) -> DataFrame:
    """The run-off of paid claims, from the stored warehouse."""
    return payment_triangle(tables.read_warehouse(spark, base))


def reserve_estimate(warehouse: DataFrame, valued_in: int | None) -> DataFrame:
    """What is still to be paid for past services, by service month, from how earlier months ran off.

    ``valued_in`` numbers the month up to which payments are known; later
    services and payments are left out. Each month's payments to date grow by the
    factors by which older months grew at the same age (chain ladder). A
    factor without payments to grow from is 1.
    """
    now = F.lit(valued_in).cast("int")
    served, settled = month_number("ServiceFromDate"), month_number("AdjudicationDate")
    cells = (
        warehouse.filter((served <= now) & (settled <= now))
        .groupBy((now - served).alias("age"), F.greatest(settled - served, F.lit(0)).alias("lag"))
        .agg(total("PaidAmount").alias("paid"))
    )
    # One row per number of months, as a lag and as an age. Months older than n
    # have paid, up to lag n, all payments so far less those of the younger months.
    nothing = F.lit(0).cast("decimal(38,2)")
    as_lag = F.struct(F.col("lag").alias("n"), F.col("paid").alias("at_lag"), nothing.alias("at_age"), F.lit(False).alias("is_age"))
    as_age = F.struct(F.col("age").alias("n"), nothing.alias("at_lag"), F.col("paid").alias("at_age"), F.lit(True).alias("is_age"))
    steps = (
        cells.select(F.inline(F.array(as_lag, as_age)))
        .groupBy("n")
        .agg(total("at_lag").alias("at_lag"), total("at_age").alias("paid_to_date"), F.max("is_age").alias("is_age"))
    )
    # Windows over the calendar's months, however many claims there are.
    younger = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    older = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum(F.col("at_lag") - F.col("paid_to_date")).over(younger)
    growth = F.when(before != 0, (before + F.col("at_lag")).cast("double") / before.cast("double")).otherwise(1.0)
    paid = F.col("paid_to_date").cast("double")
    return (
        steps.withColumn("growth", growth)
        .withColumn("expected_total", paid * F.coalesce(F.product("growth").over(older), F.lit(1.0)))
        .filter("is_age")
        .select(
            first_day(now - F.col("n")).alias("service_month"),
            F.col("n").alias("age_months"),
            "paid_to_date",
            "expected_total",
            (F.col("expected_total") - paid).alias("reserve"),
        )
    )


def claims_reserve_estimate(spark: SparkSession, base: str) -> DataFrame:
    """The reserve for the loaded claims, as of the month of the latest run."""
    latest = tables.read_feed_files(spark, base).agg(F.max(month_number("run_at"))).first()[0]
    return reserve_estimate(claims_feed_load(spark, base), latest)


def duplicate_payments(warehouse: DataFrame) -> DataFrame:
    """Paid claims that repeat an earlier paid claim for the same service under another identifier.

    The same service means equal member, provider, dates and billed amount,
    whatever the spelling of the two identifiers. A claim that lacks one of them
    repeats nothing.
    """
    service = ["_member", "_provider", "ServiceFromDate", "ServiceToDate", "BilledAmount"]
    paid = (
        warehouse.filter("PaidAmount > 0")
        .withColumns({"_member": loose_id("MemberID"), "_provider": loose_id("ProviderID")})
        .filter("_member <> '' AND _provider <> ''")
        .dropna(subset=service)
    )
    # Aggregated first: however often a service repeats, one row of it meets the
    # claims, and adaptive execution can split them.
    originals = (
        paid.groupBy(*service)
        .agg(F.min(F.struct("EffectiveStartDate", "ClaimID", "PaidAmount")).alias("_original"), F.count(F.lit(1)).alias("_claims"))
        .filter("_claims > 1")
    )
    return (
        paid.join(originals, service)
        .filter("ClaimID <> _original.ClaimID")
        .select(
            "ClaimID",
            F.col("_original.ClaimID").alias("OriginalClaimID"),
            "MemberID",
            "ProviderID",
            "ServiceFromDate",
            "BilledAmount",
            "PaidAmount",
            F.col("_original.PaidAmount").alias("OriginalPaidAmount"),
        )
    )


def claims_duplicate_payments(spark: SparkSession, base: str) -> DataFrame:
    """Probable double payments among the loaded claims, with the amount to recover."""
    return duplicate_payments(claims_feed_load(spark, base))


def cost_per_member_month(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Paid cost per covered member, by plan and month of service.

    A member counts in every month with a covered day; a claim counts if its
    member was covered on the day of service. Both bounds of a coverage are
    covered days, and a missing bound is open.
    """
    served = (
        claims.filter("ServiceFromDate IS NOT NULL")
        .groupBy("MemberID", "ServiceFromDate")
        .agg(F.count(F.lit(1)).alias("claims"), total("PaidAmount").alias("paid"))
    )
    months = served.select(month_number("ServiceFromDate").alias("_month")).distinct()
    first, last = (F.lit(m).cast("int") for m in months.agg(F.min("_month"), F.max("_month")).first())
    coverage = members.select("MemberID", "PlanCode", "CoverageFrom", "CoverageTo").filter(
        "CoverageFrom IS NULL OR CoverageTo IS NULL OR CoverageFrom <= CoverageTo"
    )
    # Members with the same months are counted before the months are listed.
    member_months = (
        coverage.groupBy(
            "PlanCode",
            F.greatest(month_number("CoverageFrom"), first).alias("_from"),
            F.least(month_number("CoverageTo"), last).alias("_to"),
        )
        .agg(F.count(F.lit(1)).alias("member_months"))
        .filter("_from <= _to")
        .select("PlanCode", F.explode(F.sequence("_from", "_to")).alias("_month"), "member_months")
        .join(months, "_month", "left_semi")
    )
    day = F.col("ServiceFromDate")
    covered = F.coalesce(day >= F.col("CoverageFrom"), F.lit(True)) & F.coalesce(day <= F.col("CoverageTo"), F.lit(True))
    costs = served.join(coverage, "MemberID").filter(covered).select("PlanCode", month_number("ServiceFromDate").alias("_month"), "claims", "paid")
    return (
        member_months.unionByName(costs, allowMissingColumns=True)
        .groupBy("PlanCode", "_month")
        .agg(
            F.sum("member_months").alias("member_months"),
            F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
            total("paid").alias("paid"),
        )
        .select(
            "PlanCode",
            first_day(F.col("_month")).alias("month"),
            "member_months",
            "claims",
            "paid",
            (F.col("paid").cast("double") / F.col("member_months")).alias("cost_per_member_month"),
        )
    )


def plan_cost_per_member_month(spark: SparkSession, base: str) -> DataFrame:
    """Cost per member and month of every plan, from the loaded claims and members."""
    return cost_per_member_month(claims_feed_load(spark, base), members_feed_load(spark, base))


def status_rollforward(load: Replay) -> DataFrame:
    """Claims by status from month to month: opening, added, moved in and out, closing.

    A month runs from before its first run to after its last; what is undone
    in between does not count. Statuses are compared without surrounding spaces
    and the case of a-z; NULL is a status of its own.
    """
    key = CLAIM.key_column
    listed = load.runs.select(month_number("run_at").alias("month")).distinct()
    first, last = listed.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first, last = 1, 0
    amount = F.coalesce("PaidAmount", F.lit(0)).cast("decimal(38,2)")
    value = F.struct(ascii_upper(F.trim("ClaimStatus")).alias("status"), amount.alias("paid"))
    # The stored warehouse opens the first month; then one row per claim and month that changed it.
    stored = load.dw0.select(key, F.lit(first - 1).alias("month"), value.alias("new"), F.lit(True).alias("opens"))
    changed = (
        load.outcomes.filter(F.col("outcome").isin("inserted", "updated"))
        .groupBy(key, month_number("run_at").alias("month"))
        .agg(F.max_by(value, F.struct(*RUN_ORDER)).alias("new"))
        .withColumn("opens", F.lit(False))
    )
    steps = stored.unionByName(changed).withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy("month")))

    def effect(status: Column, added: int, moved_in: int, moved_out: int, paid: Column) -> Column:
        counts = {"added": added, "moved_in": moved_in, "moved_out": moved_out}
        return F.struct(status.alias("status"), *[F.lit(n).cast("long").alias(c) for c, n in counts.items()], paid.cast("decimal(38,2)").alias("paid"))

    new, old = F.col("new"), F.col("old")
    effects = (
        F.when(F.col("opens") | old.isNull(), F.array(effect(new["status"], 1, 0, 0, new["paid"])))
        .when(new["status"].eqNullSafe(old["status"]), F.array(effect(new["status"], 0, 0, 0, new["paid"] - old["paid"])))
        .otherwise(F.array(effect(new["status"], 0, 1, 0, new["paid"]), effect(old["status"], 0, 0, 1, -old["paid"])))
    )
    flows = ["added", "moved_in", "moved_out"]
    by_month = (
        steps.select("month", F.inline(effects))
        .groupBy("status", "month")
        .agg(*[F.sum(c).alias(c) for c in flows], total("paid").alias("paid"))
    )
    in_order = Window.partitionBy("status").orderBy("month")
    to_date = in_order.rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("added") + F.col("moved_in") - F.col("moved_out")
    # A status stays as it is until the month of its next change.
    until = F.coalesce(F.lead("month").over(in_order) - 1, F.greatest(F.lit(last), F.col("month")))
    states = by_month.withColumns(
        {"closing": F.sum(balance).over(to_date), "closing_paid": F.sum("paid").over(to_date).cast("decimal(38,2)"), "_until": until}
    ).withColumnRenamed("month", "_changed")
    states = states.withColumn("month", F.explode(F.sequence("_changed", "_until"))).join(listed, "month", "left_semi")
    moved = F.col("month") == F.col("_changed")
    return (
        states.withColumns({c: F.when(moved, F.col(c)).otherwise(0) for c in flows})
        .withColumn("opening", F.col("closing") - balance)
        .filter("opening > 0 OR closing > 0")
        .select(first_day(F.col("month")).alias("month"), "status", "opening", *flows, "closing", "closing_paid")
    )


def claims_status_rollforward(spark: SparkSession, base: str) -> DataFrame:
    """The inventory of claims by status, month by month over the whole history of loads."""
    return status_rollforward(feed_replay(spark, base))


# ----- reference SQL (DuckDB, tables as views by name) ------------------------
PAYMENT_TRIANGLE_SQL = """
WITH cells AS (
  SELECT CAST(date_trunc('month', ServiceFromDate) AS DATE) AS service_month,
    CAST(date_diff('month', ServiceFromDate, AdjudicationDate) AS INTEGER) AS lag_months,
    count(*) AS claims, CAST(coalesce(sum(PaidAmount), 0) AS DECIMAL(38,2)) AS paid
  FROM claim_warehouse WHERE ServiceFromDate IS NOT NULL AND AdjudicationDate IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(paid) OVER (PARTITION BY service_month ORDER BY lag_months) AS DECIMAL(38,2)) AS paid_to_date FROM cells
"""

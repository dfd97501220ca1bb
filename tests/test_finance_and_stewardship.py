"""Finance, research and repair reports against plain Python, on claims made up for the test and on loads."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import model
from tests.test_entities import rows
from tidemark.plans import claims, finance, research, stewardship
from tidemark.sources import tables

CLAIM_COLUMNS = (
    "ClaimID string, MemberID string, ProviderID string, ServiceFromDate date, ServiceToDate date, AdjudicationDate date, "
    "PaidAmount decimal(18,2), BilledAmount decimal(18,2), ClaimStatus string, EffectiveStartDate timestamp_ntz"
)
MEMBER_COLUMNS = "MemberID string, PlanCode string, BirthDate date, CoverageFrom date, CoverageTo date"


def month(date):
    return date.year * 12 + date.month


def made_up_claims(spark, n, seed):
    rng = random.Random(seed)
    day = lambda: rng.choice([None, *[dt.date(2023, 1, 1) + dt.timedelta(rng.randrange(500)) for _ in range(9)]])
    given = []
    for i in range(n):
        served = day()
        paid = rng.choice([None, Decimal("0.00"), Decimal(rng.randrange(1, 90000)) / 100])
        at = dt.datetime(2024, 1, rng.randrange(1, 4))
        given.append((f"C{i}", rng.choice(["M1", "m1 ", "M2", "M3", " "]), "P1", served, served, day(), paid, Decimal("9.00"), "PAID", at))
    return spark.createDataFrame(given, CLAIM_COLUMNS)


@pytest.mark.parametrize("seed", [1, 2])
def test_reserve_follows_the_whole_triangle(spark, seed):
    warehouse = made_up_claims(spark, 60, seed)
    now = month(dt.date(2024, 3, 1))
    paid = defaultdict(Decimal)
    for r in warehouse.collect():
        if r.ServiceFromDate and r.AdjudicationDate and max(month(r.ServiceFromDate), month(r.AdjudicationDate)) <= now:
            served = month(r.ServiceFromDate)
            paid[served, max(month(r.AdjudicationDate) - served, 0)] += r.PaidAmount or 0
    served = {s for s, _ in paid}

    def to_date(s, lag):
        return sum(v for (t, d), v in paid.items() if t == s and d <= lag)

    def factor(d):
        old = [s for s in served if now - s >= d + 1]
        base = sum(to_date(s, d) for s in old)
        return float(sum(to_date(s, d + 1) for s in old) / base) if base else 1.0

    got = {month(r.service_month): r for r in finance.reserve_estimate(warehouse, now).collect()}
    assert set(got) == served
    for s, r in got.items():
        expected = float(to_date(s, now - s))
        for d in range(now - s, 30):
            expected *= factor(d)
        assert r.age_months == now - s and r.paid_to_date == to_date(s, now - s) and r.service_month.day == 1
        assert r.expected_total == pytest.approx(expected) and r.reserve == pytest.approx(expected - float(r.paid_to_date))
    assert got[min(got)].reserve == 0
    assert finance.reserve_estimate(warehouse.limit(0), now).isEmpty() and finance.reserve_estimate(warehouse, None).isEmpty()


def test_each_repeated_payment_names_the_first_one(spark):
    day, early, late = dt.date(2024, 1, 5), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)

    def claim(name, member="M1", at=late, paid="5.00", to=day, billed="9.00"):
        return (name, member, "p1", day, to, None, paid and Decimal(paid), billed and Decimal(billed), None, at)

    given = [
        claim("C3"), claim("C2", " m1"), claim("C9", at=early, paid="4.00"),
        claim("C4", paid="0.00"), claim("C5", paid=None), claim("C6", to=None), claim("C7", to=None), claim("C8", billed="8.00"),
        claim("D1", " "), claim("D2", " "), claim("E2", "M2"), claim("E1", "M2"),
    ]
    found = finance.duplicate_payments(spark.createDataFrame(given, CLAIM_COLUMNS)).collect()
    assert {(r.ClaimID, r.OriginalClaimID, r.MemberID, str(r.OriginalPaidAmount)) for r in found} == {
        ("C3", "C9", "M1", "4.00"), ("C2", "C9", " m1", "4.00"), ("E2", "E1", "M2", "5.00"),
    }
    assert len(found) == 3


def test_cost_counts_each_covered_member_and_month(spark):
    warehouse = made_up_claims(spark, 80, 3)
    day = dt.date
    members = [
        ("M1", "A", None, day(2023, 2, 28), day(2023, 12, 1)), ("M2", "A", None, None, None), ("M3", "B", None, day(2023, 6, 1), None),
        ("M4", "B", None, day(2023, 6, 9), day(2023, 6, 8)), ("M5", "C", None, None, day(2022, 1, 1)), ("m1 ", None, None, None, day(2023, 5, 31)),
    ]
    served = [r for r in warehouse.collect() if r.ServiceFromDate]
    want = {}
    for m in {month(r.ServiceFromDate) for r in served}:
        for plan in ("A", "B", "C", None):
            days = [day((m - 1) // 12, (m - 1) % 12 + 1, 1) + dt.timedelta(i) for i in range(31)]
            days = [d for d in days if month(d) == m]
            on = lambda x, d: (x[3] or d) <= d <= (x[4] or d)
            of_plan = {x[0]: x for x in members if x[1] == plan}
            n = sum(any(on(x, d) for d in days) for x in of_plan.values())
            hits = [r for r in served if month(r.ServiceFromDate) == m and r.MemberID in of_plan and on(of_plan[r.MemberID], r.ServiceFromDate)]
            if n:
                want[plan, m] = (n, len(hits), sum((r.PaidAmount or 0 for r in hits), Decimal(0)))
    table = spark.createDataFrame(members, MEMBER_COLUMNS)
    got = finance.cost_per_member_month(warehouse, table).collect()
    assert {(r.PlanCode, month(r.month)): (r.member_months, r.claims, r.paid) for r in got} == want and len(got) == len(want)
    assert all(r.cost_per_member_month == pytest.approx(float(r.paid) / r.member_months) for r in got)
    assert finance.cost_per_member_month(warehouse.limit(0), table).isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_statuses_roll_forward_as_the_monthly_model_says(spark, data_root, size):
    base = f"{data_root}/{size}"
    feed = rows(tables.read_feed(spark, base))
    files = rows(tables.read_feed_files(spark, base).filter("SourceTableName = 'Claim'"))
    dw, held = rows(tables.read_warehouse(spark, base)), rows(tables.read_hold(spark, base))

    def state(stored):
        return {r["AlternateKey"]: ((r["ClaimStatus"] or "").strip(" ").upper() if r["ClaimStatus"] is not None else None, r["PaidAmount"] or 0) for r in stored}

    want = {}
    before = state(dw)
    for m in sorted({month(f["run_at"]) for f in files}):
        now_run = [f for f in files if month(f["run_at"]) == m]
        loaded, kept, _, _ = model.run_files([r for r in feed if r["file_id"] in {f["file_id"] for f in now_run}], now_run, dw, held)
        dw, held = list(loaded.values()), list(kept.values())
        after = state(dw)
        opening, closing = Counter(s for s, _ in before.values()), Counter(s for s, _ in after.values())
        added = Counter(s for k, (s, _) in after.items() if k not in before)
        both = [(before[k][0], s) for k, (s, _) in after.items() if k in before and before[k][0] != s]
        into, out = Counter(s for _, s in both), Counter(s for s, _ in both)
        for s in {*opening, *closing}:
            paid = sum(p for t, p in after.values() if t == s)
            want[m, s] = (opening[s], added[s], into[s], out[s], closing[s], paid)
        before = after
    got = finance.claims_status_rollforward(spark, base).collect()
    columns = ["opening", "added", "moved_in", "moved_out", "closing", "closing_paid"]
    assert {(month(r.month), r.status): tuple(r[c] for c in columns) for r in got} == want and len(got) == len(want)


def test_research_rows_tell_no_identity(spark):
    day = dt.date
    people = {"M1": day(2000, 2, 29), "M2": day(1900, 1, 1), "M3": day(2024, 1, 1), "M4": None}
    members = spark.createDataFrame([(m, "A", born, None, None) for m, born in people.items()], MEMBER_COLUMNS)
    served = [
        ("M1", day(2023, 2, 28), 22), ("M1", day(2023, 3, 1), 23), ("M1", day(2024, 2, 29), 24), ("M2", day(2023, 1, 1), 90),
        ("M3", day(2023, 12, 31), None), ("M3", day(2024, 1, 1), 0), ("M4", day(2024, 1, 1), None), ("M9", day(2024, 1, 1), None), ("M1", None, None),
    ]
    given = [(f"C{i}", m, "M1", d, None, None, Decimal(i), None, "PAID", None) for i, (m, d, _) in enumerate(served)]
    # A key made up for the test.
    released = research.research_extract(spark.createDataFrame(given, CLAIM_COLUMNS), members, b"made-up-key")
    plan = released._jdf.queryExecution().toString()
    assert "made-up-key" not in plan and b"made-up-key".hex() not in plan
    got = {int(r.PaidAmount): r for r in released.collect()}
    assert [got[i].age for i in range(len(served))] == [age for _, _, age in served]
    assert [got[i].service_year for i in range(len(served))] == [d and d.year for _, d, _ in served]
    assert got[7].PlanCode is None and got[0].PlanCode == "A"
    assert len({r.claim_token for r in got.values()}) == len(served)
    tokens = {(served[i][0], r.member_token) for i, r in got.items()}
    assert len(tokens) == len({t for _, t in tokens}) == 5
    # A provider with a member's identifier gets a token of its own.
    assert {r.provider_token for r in got.values()}.isdisjoint(t for _, t in tokens)
    again = research.research_extract(spark.createDataFrame(given, CLAIM_COLUMNS), members)
    assert {r.claim_token for r in again.collect()}.isdisjoint(r.claim_token for r in got.values())


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_proposals_come_from_the_latest_version_that_names_one(spark, data_root, size):
    base = f"{data_root}/{size}"
    seen = [(r, r["LoadDate"]) for r in rows(tables.read_feed(spark, base))]
    seen += [(r, r["LastUpdatedDate"]) for r in rows(tables.read_warehouse(spark, base))]
    seen += [(r, r["InsertDate"]) for r in rows(tables.read_hold(spark, base))]
    versions = defaultdict(list)
    for r, at in seen:
        if r["ClaimID"] is not None:
            versions[r["ClaimID"].strip(" ").upper()].append((r, at))

    def proposal(held, column):
        named = [(at, r[column]) for r, at in versions[held["ClaimID"].strip(" ").upper()] if (r[column] or "").strip(" ")]
        latest = {v for at, v in named if at == max(named, key=lambda n: n[0])[0]}
        return latest.pop() if held[column] is None and len(latest) == 1 else None

    want = {}
    for r in claims.claims_feed_hold(spark, base).collect():
        member, provider = proposal(r, "MemberID"), proposal(r, "ProviderID")
        free = (r["MemberID"] or member) is not None and (r["ProviderID"] or provider) is not None
        want[bytes(r["AlternateKey"])] = (r["ClaimID"], r["HoldReason"], member, provider, free)
    got = {bytes(r[0]): tuple(r[1:]) for r in stewardship.hold_repair_proposals(spark, base).collect()}
    assert got == want and any(v[4] for v in want.values()) and not all(v[4] for v in want.values())


def test_contradicting_versions_propose_nothing(spark):
    at, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    hold = spark.createDataFrame([(b"1", "C1", None, None, "x"), (b"2", "C2", None, "P1", "x")], "AlternateKey binary, ClaimID string, MemberID string, ProviderID string, HoldReason string")
    versions = [("c1 ", "M1", "P1", at), ("C1", "M1", "P2", later), ("C1", "m1", "P2", later), ("C1", " ", None, later), ("C2", "M2", None, at), ("C2", " ", "P7", later)]
    evidence = spark.createDataFrame(versions, "ClaimID string, MemberID string, ProviderID string, seen_at timestamp_ntz")
    got = {r.ClaimID: (r.ProposedMemberID, r.ProposedProviderID, r.releasable) for r in stewardship.repair_proposals(hold, evidence).collect()}
    assert got == {"C1": (None, "P2", False), "C2": ("M2", None, True)}

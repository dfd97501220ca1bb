"""A plain-Python, one-file-at-a-time model of an entity's load, used as a test oracle.

It shares no code with the library: typing, hashing, validation and the
run-by-run state changes are written out here with dictionaries, exactly as a
sequential loader applies them. It is meant for small inputs only.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

BUSINESS = [
    "ClaimID",
    "MemberID",
    "ProviderID",
    "ServiceFromDate",
    "ServiceToDate",
    "PaidAmount",
    "BilledAmount",
    "ClaimStatus",
    "AdjudicationDate",
]
DATES = {"ServiceFromDate", "ServiceToDate", "AdjudicationDate", "BirthDate", "CoverageFrom", "CoverageTo"}
AMOUNTS = {"PaidAmount", "BilledAmount"}
WIDTHS = {c: 20 for c in BUSINESS} | {"SourceSystem": 50}
SYSTEM = "CSV-IMPORT"

_DATE_PATTERNS = [
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})\Z"), (1, 2, 3)),
    (re.compile(r"^(\d{4})(\d{2})(\d{2})\Z"), (1, 2, 3)),
    (re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})\Z"), (3, 1, 2)),
    (re.compile(r"^(\d{4})/(\d{2})/(\d{2})\Z"), (1, 2, 3)),
]
_DATETIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\Z")
_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)\Z")


def parse_date(s):
    if s is None:
        return None
    t = s.strip(" ")
    for pat, (yi, mi, di) in _DATE_PATTERNS:
        m = pat.match(t)
        if m:
            try:
                return dt.date(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
            except ValueError:
                return None
    m = _DATETIME.match(t)
    if m:
        y, mo, d, hh, mm, ss = (int(x) for x in m.groups())
        if hh > 23 or mm > 59 or ss > 59:
            return None
        try:
            return dt.date(y, mo, d)
        except ValueError:
            return None
    return None


def parse_amount(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not _NUMBER.match(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 16:
        return None
    return v


def typed(value, column):
    if column in DATES:
        return parse_date(value)
    if column in AMOUNTS:
        return parse_amount(value)
    return value


def business_key(system, claim_id):
    text = "~".join(x for x in (system, claim_id) if x is not None)
    return hashlib.sha256(text.encode("utf-16-le")).digest()


def as_text(v):
    if isinstance(v, Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def fingerprint(row, entity=None):
    parts = [as_text(row[c]) for c in (entity or Claims).business + ["SourceSystem"]]
    return hashlib.md5("~".join(p for p in parts if p is not None).encode("utf-8")).digest()


def hold_reason(row, entity=None):
    reason = "".join(f"{c}; " for c in (entity or Claims).required if row[c] is None)
    return reason or None


def valid(row, entity=None):
    return all(row[c] is not None for c in (entity or Claims).required)


class Claims:
    key, surrogate, business, required = "ClaimID", "ClaimSK", BUSINESS, ("MemberID", "ProviderID")
    widths = WIDTHS


class Members:
    key, surrogate, required = "MemberID", "MemberSK", ("BirthDate", "PlanCode")
    business = ["MemberID", "FullName", "BirthDate", "PlanCode", "CoverageFrom", "CoverageTo"]
    widths = {c: 20 for c in business} | {"FullName": 80, "SourceSystem": 50}


def run_files(feed_rows, files, warehouse, hold, entity=Claims):
    """Apply ``files`` (dicts with file_id, run_at, byte_size) in order.

    Returns (warehouse by key, hold by key, per-file log, per-(file, key) outcomes).
    """
    dw = {r["AlternateKey"]: dict(r) for r in warehouse}
    held = {r["AlternateKey"]: dict(r) for r in hold}
    by_file = {}
    for r in feed_rows:
        by_file.setdefault(r["file_id"], []).append(r)
    next_sk = max([r[entity.surrogate] for r in warehouse] or [0]) + 1
    log, outcomes = [], []
    for f in sorted(files, key=lambda x: (x["run_at"], x["file_id"])):
        rows = by_file.get(f["file_id"], []) if f["byte_size"] is not None else []
        entry = {"file_id": f["file_id"], "status": "Failed", "failed_phase": None}
        entry["landed"] = len(rows)
        log.append(entry)
        if f["byte_size"] is None:
            entry["failed_phase"] = "land"
            continue
        entry["dropped"] = sum(1 for r in rows if r[entity.key] is None)
        extracted = {}
        conflict = False
        for r in rows:
            if r[entity.key] is None:
                continue
            t = {c: typed(r[c], c) for c in entity.business}
            t["SourceSystem"] = SYSTEM
            t["AlternateKey"] = business_key(SYSTEM, t[entity.key])
            t["LoadDate"] = r["LoadDate"]
            prev = extracted.get(t["AlternateKey"])
            if prev is not None and any(prev[c] != t[c] for c in entity.business):
                conflict = True
            extracted.setdefault(t["AlternateKey"], t)
        entry["extracted"] = len({tuple(typed(r[c], c) for c in entity.business) for r in rows if r[entity.key] is not None})
        if any(r[c] is not None and len(r[c]) > w for r in rows for c, w in entity.widths.items()):
            entry["failed_phase"] = "land"
            continue
        if conflict:
            entry["failed_phase"] = "extract"
            continue
        staged = dict(extracted)
        retried = 0
        for k, h in held.items():
            if k not in extracted:
                staged[k] = dict(h, LoadDate=f["run_at"])
                retried += 1
        new_ids = {}
        plan = {}
        for k, r in staged.items():
            if not valid(r, entity):
                continue
            h = fingerprint(r, entity)
            if k not in dw:
                plan[k] = ("inserted", h)
                new_ids.setdefault(r[entity.key], set()).add(k)
            elif dw[k]["RowHash"] is None or dw[k]["RowHash"] != h:
                plan[k] = ("updated", h)
            else:
                plan[k] = ("unchanged", h)
        existing_ids = {}
        for k, r in dw.items():
            existing_ids.setdefault(r[entity.key], set()).add(k)
        if any(len(ks) > 1 for ks in existing_ids.values()) or any(
            len(ks) > 1 or cid in existing_ids for cid, ks in new_ids.items()
        ):
            entry["failed_phase"] = "load"
            continue
        entry["status"] = "Succeeded"
        entry["retried"] = retried
        entry["staged"] = sum(1 for r in staged.values() if valid(r, entity))
        new_hold = {}
        for k, r in staged.items():
            if not valid(r, entity):
                new_hold[k] = {**{c: r[c] for c in ["AlternateKey", "SourceSystem"] + entity.business},
                               "InsertDate": f["run_at"], "HoldReason": hold_reason(r, entity)}
        held = new_hold
        entry["held"] = len(held)
        counts = {"inserted": 0, "updated": 0, "unchanged": 0}
        for k in sorted(plan):
            what, h = plan[k]
            counts[what] += 1
            r = staged[k]
            if what == "inserted":
                dw[k] = {**{c: r[c] for c in ["AlternateKey", "SourceSystem"] + entity.business},
                         entity.surrogate: next_sk, "IsCurrent": True, "EffectiveStartDate": f["run_at"],
                         "EffectiveEndDate": None, "LastUpdatedDate": f["run_at"],
                         "PipelineID": f["file_id"], "RowHash": h}
                next_sk += 1
            elif what == "updated":
                dw[k].update({c: r[c] for c in ["SourceSystem"] + entity.business})
                dw[k].update({"RowHash": h, "PipelineID": f["file_id"], "LastUpdatedDate": f["run_at"]})
        entry.update(counts)
        for k in extracted:
            outcome = plan[k][0] if k in plan else "held"
            outcomes.append({"file_id": f["file_id"], "AlternateKey": k, "outcome": outcome})
    return dw, held, log, outcomes
